{{payload_entries}},
arrivals AS (SELECT DISTINCT request_seq, fetched_at FROM quote_responses),
stream_offers AS (
    SELECT c.*, a.fetched_at FROM clean c JOIN arrivals a ON a.request_seq = c.request_seq
    WHERE NOT EXISTS (SELECT 1 FROM price_bars b WHERE b.symbol = c.symbol AND b.date = c.date)
    QUALIFY row_number() OVER (PARTITION BY c.symbol, c.date ORDER BY a.fetched_at, c.request_seq) = 1
)
