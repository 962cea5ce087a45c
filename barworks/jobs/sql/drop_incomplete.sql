WITH {{payload_entries}}
SELECT request_seq, pos, symbol, t_date AS date, t_open AS open, t_high AS high, t_low AS low, t_close AS close,
       t_volume AS volume
FROM payload_entries
WHERE t_date IS NOT NULL AND t_open IS NOT NULL AND t_high IS NOT NULL AND t_low IS NOT NULL
  AND t_close IS NOT NULL AND t_volume IS NOT NULL
