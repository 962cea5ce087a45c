WITH analysis_source AS (SELECT * FROM price_bars),
{{bar_analysis}}
SELECT symbol, date, daily_return, CASE WHEN daily_return < 0 THEN 'down' ELSE 'up' END AS direction
FROM analysis
