SELECT min(date) AS first_date, max(date) AS last_date FROM price_bars
