WITH analysis_source AS (SELECT * FROM price_bars),
{{bar_analysis}},
cents AS (
    SELECT symbol, date, ret_i,
           sign(CAST(close * 10000 AS HUGEINT)) * ((2 * abs(CAST(close * 10000 AS HUGEINT)) + 100) // 200) AS c2,
           (2 * abs(ret_i) + 100) // 200 AS r2
    FROM analysis
)
SELECT symbol, date,
       '$' || CASE WHEN c2 < 0 THEN '-' ELSE '' END || CAST(abs(c2) // 100 AS VARCHAR) || '.'
           || lpad(CAST(abs(c2) % 100 AS VARCHAR), 2, '0') AS price_label,
       CASE WHEN ret_i IS NULL THEN 'N/A'
            ELSE CASE WHEN ret_i >= 0 THEN '+' ELSE '-' END || CAST(r2 // 100 AS VARCHAR) || '.'
                 || lpad(CAST(r2 % 100 AS VARCHAR), 2, '0') || '%' END AS return_label
FROM cents
