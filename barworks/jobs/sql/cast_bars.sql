WITH {{payload_entries}}
SELECT request_seq, pos, t_date AS date, t_open AS open, t_high AS high, t_low AS low, t_close AS close, t_volume AS volume
FROM payload_entries
