WITH {{payload_entries}}
SELECT 'request_seq' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE request_seq IS NULL) AS null_count,
       count(*) AS row_count, 8 AS column_count
FROM clean
UNION ALL
SELECT 'symbol' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE symbol IS NULL) AS null_count,
       count(*) AS row_count, 8 AS column_count
FROM clean
UNION ALL
SELECT 'date' AS column_name, 'date' AS data_type, count(*) FILTER (WHERE date IS NULL) AS null_count,
       count(*) AS row_count, 8 AS column_count
FROM clean
UNION ALL
SELECT 'open' AS column_name, 'decimal(10,4)' AS data_type, count(*) FILTER (WHERE open IS NULL) AS null_count,
       count(*) AS row_count, 8 AS column_count
FROM clean
UNION ALL
SELECT 'high' AS column_name, 'decimal(10,4)' AS data_type, count(*) FILTER (WHERE high IS NULL) AS null_count,
       count(*) AS row_count, 8 AS column_count
FROM clean
UNION ALL
SELECT 'low' AS column_name, 'decimal(10,4)' AS data_type, count(*) FILTER (WHERE low IS NULL) AS null_count,
       count(*) AS row_count, 8 AS column_count
FROM clean
UNION ALL
SELECT 'close' AS column_name, 'decimal(10,4)' AS data_type, count(*) FILTER (WHERE close IS NULL) AS null_count,
       count(*) AS row_count, 8 AS column_count
FROM clean
UNION ALL
SELECT 'volume' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE volume IS NULL) AS null_count,
       count(*) AS row_count, 8 AS column_count
FROM clean
