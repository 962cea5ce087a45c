WITH {{ingest_report_rows}}
SELECT symbol, count(*) AS requests, count(*) FILTER (WHERE status = 'failed') AS failed,
       CAST(coalesce(sum(rows_saved), 0) AS BIGINT) AS rows_saved
FROM report GROUP BY symbol
