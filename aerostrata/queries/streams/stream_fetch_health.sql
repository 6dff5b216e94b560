SELECT endpoint, date_trunc('hour', make_timestamp(epoch_us(called_at))) AS hour_utc, count(*) AS calls,
       count(*) - count(http_status) AS no_answer, count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status >= 400 AND http_status <> 429) AS other_errors,
       avg(elapsed_ms) AS mean_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM api_calls
GROUP BY ALL
