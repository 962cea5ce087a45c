SELECT id, symbol, date, open, high, low, close, volume FROM price_bars WHERE symbol = 'QZX'
