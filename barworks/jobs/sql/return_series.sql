WITH analysis_source AS (SELECT * FROM price_bars),
{{bar_analysis}}
SELECT date, daily_return, CASE WHEN daily_return < 0 THEN 'down' ELSE 'up' END AS direction
FROM analysis WHERE symbol = (SELECT min(symbol) FROM price_bars) AND daily_return IS NOT NULL
