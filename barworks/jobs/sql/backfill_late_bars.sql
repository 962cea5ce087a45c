WITH {{payload_entries}},
offers AS (
    SELECT * FROM clean c
    WHERE NOT EXISTS (SELECT 1 FROM price_bars b WHERE b.symbol = c.symbol AND b.date = c.date)
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY request_seq) = 1
),
latest AS (SELECT symbol, max(date) AS last_date FROM price_bars GROUP BY symbol)
SELECT o.symbol, o.date, o.open, o.high, o.low, o.close, o.volume, o.request_seq
FROM offers o JOIN latest l ON o.symbol = l.symbol
WHERE o.date < l.last_date
