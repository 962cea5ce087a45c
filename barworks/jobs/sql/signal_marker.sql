WITH analysis_source AS (SELECT * FROM price_bars),
{{bar_analysis}}
SELECT symbol, date, signal,
       CASE signal WHEN 'BUY' THEN '🟢' WHEN 'SELL' THEN '🔴' ELSE '🟡' END AS marker
FROM analysis
