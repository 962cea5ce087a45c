WITH {{payload_entries}},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY request_seq ORDER BY date DESC) AS newest,
              row_number() OVER (PARTITION BY request_seq ORDER BY date) AS oldest
    FROM clean
)
SELECT request_seq, 'newest' AS edge, symbol, date, open, high, low, close, volume FROM ranked WHERE newest = 1
UNION ALL
SELECT request_seq, 'oldest' AS edge, symbol, date, open, high, low, close, volume FROM ranked WHERE oldest = 1
