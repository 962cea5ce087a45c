WITH {{payload_entries}}
SELECT request_seq, pos, date_key, open, high, low, close, volume FROM payload_entries WHERE pos < 5
