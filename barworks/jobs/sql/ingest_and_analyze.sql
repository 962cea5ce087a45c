WITH {{payload_entries}},
offers AS (
    SELECT * FROM clean c
    WHERE NOT EXISTS (SELECT 1 FROM price_bars b WHERE b.symbol = c.symbol AND b.date = c.date)
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY request_seq) = 1
),
analysis_source AS (
    SELECT id, symbol, date, open, high, low, close, volume FROM price_bars
    UNION ALL
    SELECT CAST(NULL AS BIGINT), symbol, date, open, high, low, close, volume FROM offers
),
{{bar_analysis}}
SELECT symbol, date, open, high, low, close, volume, sma_5, sma_20, daily_return, daily_range, signal, rsi_14, macd FROM analysis
