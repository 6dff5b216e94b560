SELECT abbr, pollutant, n, sorted[(50 * n + 99) // 100] AS p50, sorted[(90 * n + 99) // 100] AS p90,
       sorted[(98 * n + 99) // 100] AS p98, sorted[n] AS maximum
FROM (SELECT abbr, pollutant, count(*) AS n, list_sort(list(value)) AS sorted FROM clean_values WHERE value >= 0 GROUP BY ALL)
