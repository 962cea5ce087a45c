WITH analysis_source AS (SELECT * FROM price_bars),
{{bar_analysis}}
SELECT symbol, date, sma_5, sma_20, signal FROM analysis
