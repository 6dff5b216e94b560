SELECT count(*) AS total, min(date_utc) AS first_date, max(date_utc) AS last_date
FROM facts
