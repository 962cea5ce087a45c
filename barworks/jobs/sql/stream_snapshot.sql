WITH {{stream_arrivals}},
analysis_source AS (
    SELECT id, symbol, date, open, high, low, close, volume FROM price_bars
    UNION ALL
    SELECT CAST(NULL AS BIGINT), symbol, date, open, high, low, close, volume FROM stream_offers
),
{{bar_analysis}}
SELECT symbol, date, close, daily_return, volume, signal
FROM analysis
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC, close DESC, volume DESC) = 1
