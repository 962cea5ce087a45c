"""barworks: daily market bars on Spark.

Saved quote-service responses are parsed, validated and inserted into a bar
store without duplicates; per-symbol indicators (moving averages, daily
return and range, RSI, MACD, a buy/sell/hold signal) are computed over the
whole history; and the dashboard's report tables are derived from the
result. Every step is a DataFrame function that composes with
``DataFrame.transform``.
"""
