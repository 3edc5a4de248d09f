-- uses: annual_indicators
WITH usable AS (
    SELECT entity_id, entity_name, admissions, bed_days,
           beds_public * days_in_period AS capacity, population::DOUBLE * days_in_period AS exposure
    FROM annual_indicators
    WHERE admissions > 0 AND bed_days > 0 AND beds_public > 0 AND population > 0
),
shares AS (
    SELECT entity_id, entity_name,
           admissions / sum(admissions) OVER () AS admissions,
           bed_days / sum(bed_days) OVER () AS bed_days,
           capacity / sum(capacity) OVER () AS capacity,
           exposure / sum(exposure) OVER () AS exposure
    FROM usable
),
indices AS (
    SELECT entity_id, entity_name, bed_days / capacity AS occupancy_index,
           admissions / exposure AS demand_index, bed_days / admissions AS stay_index,
           capacity / exposure AS supply_index,
           greatest(abs(ln(demand_index)), abs(ln(stay_index)), abs(ln(supply_index))) AS farthest
    FROM shares
)
SELECT * EXCLUDE (farthest),
       CASE WHEN farthest - abs(ln(demand_index)) <= 1e-9 THEN 'demand'
            WHEN farthest - abs(ln(stay_index)) <= 1e-9 THEN 'stay'
            ELSE 'supply' END AS main_driver
FROM indices
