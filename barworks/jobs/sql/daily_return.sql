WITH analysis_source AS (SELECT * FROM price_bars),
{{bar_analysis}}
SELECT symbol, date, close, daily_return FROM analysis
