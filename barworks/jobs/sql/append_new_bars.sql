WITH {{payload_entries}},
offers AS (
    SELECT DISTINCT symbol, date FROM clean c
    WHERE NOT EXISTS (SELECT 1 FROM price_bars b WHERE b.symbol = c.symbol AND b.date = c.date)
)
SELECT count(*) AS rows_inserted FROM offers
