WITH frames AS (
    SELECT symbol, date, id,
        CAST(close * 10000 AS HUGEINT) AS k,
        sum(CAST(close * 10000 AS HUGEINT)) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS s10,
        count(*) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS c10,
        sum(CAST(close * 10000 AS HUGEINT)) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS s50,
        count(*) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS c50,
        sum(CAST(close * 10000 AS HUGEINT)) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s5,
        count(*) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS c5,
        sum(CAST(close * 10000 AS HUGEINT)) OVER (w ROWS BETWEEN 34 PRECEDING AND CURRENT ROW) AS s35,
        count(*) OVER (w ROWS BETWEEN 34 PRECEDING AND CURRENT ROW) AS c35,
        lag(CAST(close * 10000 AS HUGEINT)) OVER w AS pk
    FROM price_bars
    WINDOW w AS (PARTITION BY symbol ORDER BY date, id)
),
means AS (
    SELECT *,
        sign(s10) * ((2 * abs(s10 * 10000) + c10) // (2 * c10)) AS m10,
        sign(s50) * ((2 * abs(s50 * 10000) + c50) // (2 * c50)) AS m50,
        sign(s5) * ((2 * abs(s5 * 10000) + c5) // (2 * c5)) AS m5,
        sign(s35) * ((2 * abs(s35 * 10000) + c35) // (2 * c35)) AS m35,
        CASE WHEN pk IS NULL OR pk = 0 THEN NULL
             ELSE sign((k - pk) * sign(pk)) * ((2 * abs((k - pk) * 1000000) + abs(pk)) // (2 * abs(pk)))
        END AS ret
    FROM frames
),
strength AS (
    SELECT *,
        sum(CASE WHEN ret > 0 THEN ret ELSE 0 END) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS gs,
        sum(CASE WHEN ret < 0 THEN -ret ELSE 0 END) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS ls,
        count(*) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS gc
    FROM means
    WINDOW w AS (PARTITION BY symbol ORDER BY date, id)
),
ints AS (
    SELECT *,
        sign(m10) * ((2 * abs(m10) + 10000) // 20000) AS sma10_i,
        sign(m50) * ((2 * abs(m50) + 10000) // 20000) AS sma50_i,
        sign(m5 - m35) * ((2 * abs(m5 - m35) + 10000) // 20000) AS macd_i,
        CASE WHEN gc = 0 THEN NULL ELSE (2 * gs * 10000 + gc) // (2 * gc) END AS g8,
        CASE WHEN gc = 0 THEN NULL ELSE (2 * ls * 10000 + gc) // (2 * gc) END AS l8
    FROM strength
)
SELECT symbol, date,
    CAST(CAST(sma10_i AS DOUBLE) / 10000 AS DECIMAL(11,4)) AS sma_10,
    CAST(CAST(sma50_i AS DOUBLE) / 10000 AS DECIMAL(11,4)) AS sma_50,
    CASE WHEN sma10_i > sma50_i THEN 'BUY' WHEN sma10_i < sma50_i THEN 'SELL' ELSE 'HOLD' END AS signal,
    CAST(CAST(CASE WHEN l8 IS NULL OR l8 = 0 THEN 1000000
                   ELSE (2 * 1000000 * g8 + (g8 + l8)) // (2 * (g8 + l8)) END AS DOUBLE) / 10000 AS DECIMAL(22,4)) AS rsi_7,
    CAST(CAST(macd_i AS DOUBLE) / 10000 AS DECIMAL(12,4)) AS macd
FROM ints
