SELECT endpoint, lat, lon, count(*) AS requests, count(attempt) AS succeeded,
       count(*) FILTER (attempt > 1) AS recovered, count(*) - count(attempt) AS failed,
       sum(coalesce(attempt, 3))::BIGINT AS attempts, sum([0, 2, 6][coalesce(attempt, 3)])::BIGINT AS wait_seconds
FROM answers
GROUP BY ALL
