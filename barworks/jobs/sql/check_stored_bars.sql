WITH keyed AS (
    SELECT *, count(*) OVER (PARTITION BY symbol, date) AS n FROM price_bars
),
checked AS (
    SELECT id, symbol, date,
        CASE WHEN id IS NULL OR symbol IS NULL OR date IS NULL OR open IS NULL OR high IS NULL
                  OR low IS NULL OR close IS NULL OR volume IS NULL THEN 'null_field'
             WHEN length(symbol) > 10 THEN 'symbol_too_long'
             WHEN abs(open) >= 1000000 OR abs(high) >= 1000000 OR abs(low) >= 1000000 OR abs(close) >= 1000000
                  THEN 'price_out_of_range'
             WHEN symbol IS NOT NULL AND date IS NOT NULL AND n > 1 THEN 'duplicate_key'
        END AS reason
    FROM keyed
)
SELECT id, symbol, date, reason FROM checked WHERE reason IS NOT NULL
