SELECT symbol, date, volume,
       CASE WHEN volume >= 1000000 THEN
                CAST(((2 * volume + 10000) // 20000) // 100 AS VARCHAR) || '.'
                || lpad(CAST(((2 * volume + 10000) // 20000) % 100 AS VARCHAR), 2, '0') || 'M'
            WHEN volume >= 1000 THEN
                CAST(((2 * volume + 100) // 200) // 10 AS VARCHAR) || '.'
                || CAST(((2 * volume + 100) // 200) % 10 AS VARCHAR) || 'K'
            ELSE CAST(volume AS VARCHAR) END AS volume_label
FROM price_bars
