WITH {{stream_arrivals}},
analysis_source AS (
    SELECT id, symbol, date, open, high, low, close, volume FROM price_bars
    UNION ALL
    SELECT CAST(NULL AS BIGINT), symbol, date, open, high, low, close, volume FROM stream_offers
),
{{bar_analysis}}
SELECT symbol, date, open, high, low, close, volume, sma_5, sma_20, daily_return, daily_range, signal, rsi_14, macd FROM analysis
