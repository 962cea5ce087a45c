SELECT symbol, date, close FROM price_bars
