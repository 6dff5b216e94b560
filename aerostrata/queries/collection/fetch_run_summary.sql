SELECT endpoint, range_start, range_end, count(*) AS requests, count(attempt) AS succeeded,
       count(*) - count(attempt) AS failed, sum(coalesce(attempt, 3))::BIGINT AS attempts
FROM answers
GROUP BY ALL
