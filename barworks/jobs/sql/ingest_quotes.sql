WITH {{ingest_report_rows}}
SELECT request_seq, symbol, rows_saved, status, error FROM report
