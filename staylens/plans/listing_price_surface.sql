WITH l AS (
  SELECT latitude, longitude, price, CAST(floor(latitude / 0.01e0) AS BIGINT) + a.s AS cell_lat,
         CAST(floor(longitude / 0.01e0) AS BIGINT) + b.s AS cell_lon
  FROM listings, (SELECT unnest(range(-4, 5)) AS s) AS a, (SELECT unnest(range(-4, 5)) AS s) AS b
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), w AS (
  SELECT cell_lat, cell_lon, price,
         1 - ((latitude - (cell_lat + 0.5e0) * 0.01e0) ** 2 + (longitude - (cell_lon + 0.5e0) * 0.01e0) ** 2) / 0.03e0 ** 2 AS weight
  FROM l
)
SELECT cell_lat, cell_lon, sum(weight) AS heat, sum(weight * price) / sum(weight) AS price
FROM w WHERE weight > 0 GROUP BY cell_lat, cell_lon
