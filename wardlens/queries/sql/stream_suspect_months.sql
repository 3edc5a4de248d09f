-- uses: panel_fact, newest_editions
WITH revisions AS (FROM newest_editions WHERE metric = 'admissions'),
figures AS (
    SELECT entity_id, period, if(release_id IS NULL, admissions, metric_value) AS admissions,
           coalesce(suspect, false) AS was_suspect
    FROM panel_fact FULL JOIN revisions USING (entity_id, period)
)
SELECT entity_id, period, admissions,
       admissions / nullif(median(admissions) OVER (PARTITION BY entity_id), 0) AS median_ratio,
       was_suspect,
       admissions IS NULL OR coalesce(median_ratio < 0.6::DOUBLE, false) AS suspect
FROM figures SEMI JOIN revisions USING (entity_id)
QUALIFY was_suspect OR suspect
