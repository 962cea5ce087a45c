WITH {{payload_entries}}
SELECT request_seq, symbol, date, close,
       CAST(row_number() OVER (PARTITION BY request_seq ORDER BY date DESC) - 1 AS INTEGER) AS row_index
FROM clean
