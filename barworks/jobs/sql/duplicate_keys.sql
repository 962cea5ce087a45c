WITH {{payload_entries}}
SELECT 'price_bars' AS source, symbol, date, count(*) AS n FROM price_bars GROUP BY symbol, date HAVING count(*) > 1
UNION ALL
SELECT 'clean_bars' AS source, symbol, date, count(*) AS n FROM clean GROUP BY symbol, date HAVING count(*) > 1
