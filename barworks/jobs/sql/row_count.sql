SELECT count(*) AS n, count(*) = 0 AS is_empty FROM price_bars
