WITH calendar AS (SELECT DISTINCT date FROM price_bars),
spans AS (SELECT symbol, min(date) AS first_date, max(date) AS last_date FROM price_bars GROUP BY symbol)
SELECT s.symbol, c.date
FROM spans s JOIN calendar c ON c.date BETWEEN s.first_date AND s.last_date
WHERE NOT EXISTS (SELECT 1 FROM price_bars b WHERE b.symbol = s.symbol AND b.date = c.date)
