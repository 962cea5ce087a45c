WITH {{payload_entries}}
SELECT request_seq, symbol, pos, date_key, open, high, low, close, volume, reason
FROM payload_entries WHERE reason IS NOT NULL AND reason <> 'superseded'
