-- uses: panel_fact
WITH grid AS (
    SELECT state_code, unnest((SELECT list(DISTINCT period) FROM panel_fact)) AS period
    FROM (SELECT DISTINCT state_code FROM panel_fact)
),
arrivals AS (SELECT state_code, entity_id, min(period) AS since FROM panel_fact GROUP BY ALL),
counts AS (
    SELECT state_code, period,
           (SELECT count(*) FROM arrivals a WHERE a.state_code = g.state_code AND since <= g.period)
               AS expected,
           count(*) FILTER (NOT f.suspect) AS valid,
           count(*) FILTER (f.suspect) AS suspect
    FROM grid g LEFT JOIN panel_fact f USING (state_code, period)
    GROUP BY state_code, period
)
SELECT *, expected - valid - suspect AS absent, 100 * valid / nullif(expected, 0) AS valid_pct
FROM counts
