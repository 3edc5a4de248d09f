-- Both versions of both tables are taken apart into single figures, which are then compared.
-- uses: monthly_fact, merged_fact, annual_indicators, monthly_refresh
WITH versions AS (
    SELECT 'monthly_fact' AS object_name, true AS is_stored, * FROM monthly_fact
    UNION ALL BY NAME
    SELECT 'monthly_fact' AS object_name, false AS is_stored,
           printf('%04d-%02d', ref_year, ref_month) AS period,
           * EXCLUDE (state_code, outcome, population_year)
    FROM merged_fact
    UNION ALL BY NAME
    SELECT 'annual_indicators' AS object_name, true AS is_stored, '2025' AS period, *
    FROM annual_indicators
    UNION ALL BY NAME
    SELECT 'annual_indicators' AS object_name, false AS is_stored, '2025' AS period, *
    FROM monthly_refresh
),
numbers AS (
    SELECT object_name, entity_id, entity_name, period, is_stored,
           COLUMNS(* EXCLUDE (object_name, entity_id, entity_name, period, is_stored))::DOUBLE
    FROM versions
),
figures AS (
    SELECT object_name, entity_id, entity_name, period, figure,
           CASE WHEN bool_and(is_stored) THEN 'extra' WHEN bool_or(is_stored) THEN 'different'
                ELSE 'missing' END AS finding,
           count(value) = 1
           OR max(value) - min(value)
              > if(figure IN ('amount', 'population'), 0, 1e-9) * max(abs(value)) AS differs
    FROM numbers UNPIVOT INCLUDE NULLS (
        value FOR figure
        IN (COLUMNS(* EXCLUDE (object_name, entity_id, entity_name, period, is_stored)))
    )
    GROUP BY object_name, entity_id, entity_name, period, figure
)
SELECT object_name, entity_id, entity_name, period, finding,
       string_agg(figure, ',' ORDER BY figure) FILTER (WHERE finding = 'different') AS differing
FROM figures
WHERE differs OR finding <> 'different'
GROUP BY object_name, entity_id, entity_name, period, finding
