WITH analysis_source AS (SELECT * FROM price_bars),
{{bar_analysis}}
SELECT symbol, date, close, daily_return, volume, signal
FROM analysis
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC, close DESC, volume DESC) = 1
