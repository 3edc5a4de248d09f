SELECT published_at::DATE AS published_day, state_code, count(*) AS releases,
       count(*) FILTER (received_at > published_at + INTERVAL 24 HOURS) AS late_releases,
       floor(max(epoch_us(received_at) - epoch_us(published_at)) / 1e6)::BIGINT
           AS max_delay_seconds,
       avg(published_at::DATE - last_day(make_date(ref_year, ref_month, 1))) AS mean_lag_days
FROM (SELECT DISTINCT * FROM metric_releases)
GROUP BY ALL
