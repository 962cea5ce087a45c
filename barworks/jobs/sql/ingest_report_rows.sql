{{payload_entries}},
offers AS (
    SELECT * FROM clean c
    WHERE NOT EXISTS (SELECT 1 FROM price_bars b WHERE b.symbol = c.symbol AND b.date = c.date)
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY request_seq) = 1
),
saved AS (SELECT request_seq, count(*) AS n FROM offers GROUP BY request_seq),
verdict AS (SELECT DISTINCT request_seq, error_kind, http_status, body FROM response_verdicts),
report AS (
SELECT q.request_seq, q.symbol,
       CAST(CASE WHEN v.request_seq IS NULL OR v.error_kind IS NOT NULL THEN 0 ELSE coalesce(s.n, 0) END AS BIGINT) AS rows_saved,
       CASE WHEN v.request_seq IS NULL OR v.error_kind IS NOT NULL THEN 'failed' ELSE 'success' END AS status,
       CASE WHEN v.request_seq IS NULL THEN 'no response'
            WHEN v.error_kind = 'http' THEN 'HTTP error ' || CAST(v.http_status AS VARCHAR)
            WHEN v.error_kind = 'error_message' THEN v.body ->> '$."Error Message"'
            WHEN v.error_kind = 'information' THEN v.body ->> '$."Information"'
            WHEN v.error_kind = 'invalid_json' THEN CASE WHEN v.body IS NULL THEN 'empty body' ELSE 'body is not a JSON object' END
            WHEN v.error_kind = 'no_series' THEN 'no ''Time Series (Daily)'' entries in the body'
       END AS error
FROM quote_requests q
LEFT JOIN verdict v ON v.request_seq = q.request_seq
LEFT JOIN saved s ON s.request_seq = q.request_seq
)
