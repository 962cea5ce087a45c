WITH {{stream_arrivals}}
SELECT symbol, date, open, high, low, close, volume FROM price_bars
UNION ALL
SELECT symbol, date, open, high, low, close, volume FROM stream_offers
