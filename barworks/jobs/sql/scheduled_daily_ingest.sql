WITH {{payload_entries}},
days AS (SELECT request_seq, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day FROM quote_requests),
offers AS (
    SELECT c.*, d.day FROM clean c JOIN days d ON d.request_seq = c.request_seq
    WHERE NOT EXISTS (SELECT 1 FROM price_bars b WHERE b.symbol = c.symbol AND b.date = c.date)
    QUALIFY row_number() OVER (PARTITION BY c.symbol, c.date ORDER BY d.day, c.request_seq) = 1
)
SELECT symbol, date, open, high, low, close, volume, CAST(NULL AS BIGINT) AS request_seq FROM price_bars
UNION ALL
SELECT symbol, date, open, high, low, close, volume, request_seq FROM offers
