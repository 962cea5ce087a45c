WITH {{ingest_report_rows}}
SELECT CAST(coalesce(sum(rows_saved), 0) AS BIGINT) AS total_rows_saved FROM report
