WITH arrivals AS (
    SELECT *, floor((epoch_us(landed_at) - epoch_us(timestamp_utc)) / 1000000)::BIGINT AS delay,
           max(timestamp_utc) OVER (
               PARTITION BY abbr ORDER BY landed_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS newest_before
    FROM (SELECT DISTINCT * FROM archive)
)
SELECT landed_at::DATE AS landed_date, coalesce(doc_kind, 'unknown') AS doc_kind, count(*) AS row_count,
       avg(delay) AS mean_delay_s, max(delay) AS max_delay_s, count(*) FILTER (delay > 86400) AS over_a_day,
       count(abbr) FILTER (newest_before > timestamp_utc) AS out_of_order
FROM arrivals
GROUP BY ALL
