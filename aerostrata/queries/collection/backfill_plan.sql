WITH plan AS (
    SELECT *, TIMESTAMP '2023-02-01' + to_months(month_no::INT) AS start,
           start + INTERVAL 1 MONTH - INTERVAL 1 SECOND AS finish,
           abbr || '/' || abbr || strftime(start, '_history_%Y%m%d') || strftime(finish, '_%Y%m%d.json') AS doc_path
    FROM villes, generate_series(1, 12) AS numbers(month_no)
)
SELECT abbr, month_no::INT AS month_no, lat, lon, epoch(start)::BIGINT AS start_epoch,
       epoch(finish)::BIGINT AS end_epoch, doc_path, doc_path IN (SELECT doc_path FROM raw_documents) AS landed
FROM plan
