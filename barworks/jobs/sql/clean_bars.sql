WITH {{payload_entries}}
SELECT request_seq, symbol, date, open, high, low, close, volume FROM clean
