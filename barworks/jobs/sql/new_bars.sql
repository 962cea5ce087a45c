WITH {{payload_entries}},
offers AS (
    SELECT * FROM clean c
    WHERE NOT EXISTS (SELECT 1 FROM price_bars b WHERE b.symbol = c.symbol AND b.date = c.date)
)
SELECT symbol, date, open, high, low, close, volume, request_seq
FROM offers
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY request_seq) = 1
