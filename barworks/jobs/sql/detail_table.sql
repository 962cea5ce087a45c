WITH analysis_source AS (SELECT * FROM price_bars),
{{bar_analysis}}
SELECT date, close, sma_5, sma_20, daily_return, daily_range, signal, volume,
       CAST(row_number() OVER (ORDER BY date DESC, close DESC) - 1 AS INTEGER) AS position
FROM analysis
WHERE symbol = (SELECT min(symbol) FROM price_bars)
