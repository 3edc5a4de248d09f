-- uses: feed_months
WITH merged AS (
    SELECT entity_id, ref_year, ref_month,
           coalesce(p.entity_name, feed_name) AS entity_name,
           coalesce(p.state_code, feed_state) AS state_code,
           if('admissions' IN sent, sent['admissions'], admissions) AS admissions,
           if('stays' IN sent, sent['stays'], stays) AS stays,
           if('bed_days' IN sent, sent['bed_days'], bed_days) AS bed_days,
           if('published_avg_stay' IN sent, sent['published_avg_stay'], published_avg_stay)
               AS published_avg_stay,
           if('amount' IN sent, sent['amount'], amount) AS amount,
           if('deaths' IN sent, sent['deaths'], deaths) AS deaths,
           if('ward_public' IN sent, sent['ward_public'], ward_public) AS ward_public,
           if('ward_all' IN sent, sent['ward_all'], ward_all) AS ward_all,
           if('icu_public' IN sent, sent['icu_public'], icu_public) AS icu_public,
           if('icu_all' IN sent, sent['icu_all'], icu_all) AS icu_all
    FROM (SELECT DISTINCT * FROM monthly_panel) p
    FULL JOIN feed_months USING (entity_id, ref_year, ref_month)
),
before AS (
    SELECT entity_id, ref_year, ref_month, * EXCLUDE (entity_id, ref_year, ref_month)
    FROM monthly_panel
),
different AS (FROM merged EXCEPT FROM before)
SELECT *, 'unchanged' AS outcome FROM (FROM merged INTERSECT FROM before)
UNION ALL
SELECT *, 'updated' FROM different SEMI JOIN before USING (entity_id, ref_year, ref_month)
UNION ALL
SELECT *, 'inserted' FROM different ANTI JOIN before USING (entity_id, ref_year, ref_month)
