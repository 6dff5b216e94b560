SELECT abbr, (row_number() OVER (PARTITION BY abbr ORDER BY round(km * 1000), other))::INT AS neighbour_no,
       other AS neighbour_abbr, round(km * 1000)::BIGINT AS distance_m
FROM distances
WHERE origin = 'registry'
QUALIFY neighbour_no <= 3
