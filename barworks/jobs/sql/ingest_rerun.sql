WITH {{ingest_report_rows}}
SELECT request_seq, symbol, CAST(0 AS BIGINT) AS rows_saved, status FROM report
