WITH analysis_source AS (SELECT * FROM price_bars),
{{bar_analysis}}
SELECT symbol, date, open, high, low, close, volume, sma_5, sma_20, daily_return, daily_range, signal,
       CAST(row_number() OVER (ORDER BY symbol, date, close, volume) - 1 AS BIGINT) AS position
FROM analysis
