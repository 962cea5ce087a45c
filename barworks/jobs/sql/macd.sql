WITH analysis_source AS (SELECT * FROM price_bars),
{{bar_analysis}}
SELECT symbol, date, macd FROM analysis
