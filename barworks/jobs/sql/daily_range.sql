SELECT symbol, date, high, low, CAST(high - low AS DECIMAL(12,4)) AS daily_range FROM price_bars
