WITH analysis_source AS (SELECT * FROM price_bars),
{{bar_analysis}},
latest AS (
    SELECT * FROM analysis
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC, close DESC, volume DESC) = 1
),
cents AS (
    SELECT *,
           sign(CAST(close * 10000 AS HUGEINT)) * ((2 * abs(CAST(close * 10000 AS HUGEINT)) + 100) // 200) AS c2,
           (2 * abs(ret_i) + 100) // 200 AS r2
    FROM latest
)
SELECT symbol,
       CASE signal WHEN 'BUY' THEN '🟢' WHEN 'SELL' THEN '🔴' ELSE '🟡' END AS marker,
       '$' || CASE WHEN c2 < 0 THEN '-' ELSE '' END || CAST(abs(c2) // 100 AS VARCHAR) || '.'
           || lpad(CAST(abs(c2) % 100 AS VARCHAR), 2, '0') AS price_label,
       CASE WHEN ret_i IS NULL THEN 'N/A'
            ELSE CASE WHEN ret_i >= 0 THEN '+' ELSE '-' END || CAST(r2 // 100 AS VARCHAR) || '.'
                 || lpad(CAST(r2 % 100 AS VARCHAR), 2, '0') || '%' END AS return_label,
       CASE WHEN volume >= 1000000 THEN
                CAST(((2 * volume + 10000) // 20000) // 100 AS VARCHAR) || '.'
                || lpad(CAST(((2 * volume + 10000) // 20000) % 100 AS VARCHAR), 2, '0') || 'M'
            WHEN volume >= 1000 THEN
                CAST(((2 * volume + 100) // 200) // 10 AS VARCHAR) || '.'
                || CAST(((2 * volume + 100) // 200) % 10 AS VARCHAR) || 'K'
            ELSE CAST(volume AS VARCHAR) END AS volume_label,
       signal
FROM cents
