WITH RECURSIVE offers AS (
    SELECT delivery, row_number() OVER (ORDER BY delivery) AS turn, count(*) AS offered,
           count(*) FILTER (faults <> '') AS invalid_rows,
           count(*) FILTER (faults = '') - count(DISTINCT (abbr, date_utc, heure_utc)) FILTER (faults = '') AS repeats,
           coalesce(list(DISTINCT abbr) FILTER (faults = ''), []) AS cities,
           coalesce(list(DISTINCT date_utc) FILTER (faults = ''), []) AS dates,
           coalesce(list(DISTINCT heure_utc) FILTER (faults = ''), []) AS times
    FROM typed_rows
    GROUP BY delivery
),
turns(turn, known, accepted, held_cities, held_dates, held_times, facts_after) AS (
    SELECT 0::BIGINT, []::BIGINT[], false, []::VARCHAR[], []::DATE[], []::VARCHAR[], 0::BIGINT
    UNION ALL
    SELECT offers.turn,
           [len(list_intersect(cities, held_cities)), len(list_intersect(dates, held_dates)),
            len(list_intersect(times, held_times))] AS met,
           invalid_rows + repeats + list_sum(met) = 0 AS fits,
           held_cities || if(fits, cities, []), held_dates || if(fits, dates, []), held_times || if(fits, times, []),
           facts_after + if(fits, offered, 0)
    FROM turns JOIN offers ON offers.turn = turns.turn + 1
)
SELECT delivery, if(accepted, 'loaded', 'refused') AS status, offered, invalid_rows, repeats AS duplicate_facts,
       known[1] AS known_cities, known[2] AS known_dates, known[3] AS known_times, facts_after
FROM offers JOIN turns USING (turn)
