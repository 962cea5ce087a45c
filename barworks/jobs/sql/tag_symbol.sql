WITH {{payload_entries}}
SELECT request_seq, pos, symbol FROM payload_entries
