WITH {{payload_entries}}
SELECT request_seq, pos, symbol, date_key, reason FROM payload_entries
