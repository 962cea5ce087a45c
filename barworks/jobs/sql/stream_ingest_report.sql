WITH {{stream_arrivals}},
saved AS (SELECT request_seq, count(*) AS n FROM stream_offers GROUP BY request_seq),
responses AS (SELECT DISTINCT request_seq, symbol, error_kind FROM response_verdicts)
SELECT r.request_seq, r.symbol, CAST(coalesce(s.n, 0) AS BIGINT) AS rows_saved,
       CASE WHEN r.error_kind IS NULL THEN 'success' ELSE 'failed' END AS status
FROM responses r LEFT JOIN saved s ON s.request_seq = r.request_seq
