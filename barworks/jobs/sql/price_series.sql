WITH analysis_source AS (SELECT * FROM price_bars),
{{bar_analysis}}
SELECT date, close, sma_5, sma_20 FROM analysis WHERE symbol = (SELECT min(symbol) FROM price_bars)
