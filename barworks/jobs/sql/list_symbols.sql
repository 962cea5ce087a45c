SELECT symbol, CAST(row_number() OVER (ORDER BY symbol) - 1 AS INTEGER) AS position
FROM (SELECT DISTINCT symbol FROM price_bars)
