-- Indicators of every bar of analysis_source in exact integer arithmetic.
-- rd(a, b) = sign(a) * ((2 * |a| + b) // (2 * b)) divides and rounds half away from zero.
analysis_frames AS (
    SELECT
        symbol, date, open, high, low, close, volume, id,
        CAST(close * 10000 AS HUGEINT) AS k,
        sum(CAST(close * 10000 AS HUGEINT)) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s5,
        count(*) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS c5,
        sum(CAST(close * 10000 AS HUGEINT)) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s20,
        count(*) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS c20,
        sum(CAST(close * 10000 AS HUGEINT)) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS s12,
        count(*) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS c12,
        sum(CAST(close * 10000 AS HUGEINT)) OVER (w ROWS BETWEEN 25 PRECEDING AND CURRENT ROW) AS s26,
        count(*) OVER (w ROWS BETWEEN 25 PRECEDING AND CURRENT ROW) AS c26,
        lag(CAST(close * 10000 AS HUGEINT)) OVER w AS pk
    FROM analysis_source
    WINDOW w AS (PARTITION BY symbol ORDER BY date, id)
),
analysis_means AS (
    SELECT *,
        sign(s5 * 10000) * ((2 * abs(s5 * 10000) + c5) // (2 * c5)) AS m5,
        sign(s20 * 10000) * ((2 * abs(s20 * 10000) + c20) // (2 * c20)) AS m20,
        sign(s12 * 10000) * ((2 * abs(s12 * 10000) + c12) // (2 * c12)) AS m12,
        sign(s26 * 10000) * ((2 * abs(s26 * 10000) + c26) // (2 * c26)) AS m26,
        CASE WHEN pk IS NULL OR pk = 0 THEN NULL
             ELSE sign((k - pk) * 1000000 * sign(pk)) * ((2 * abs((k - pk) * 1000000) + abs(pk)) // (2 * abs(pk)))
        END AS ret
    FROM analysis_frames
),
analysis_rsi AS (
    SELECT *,
        sum(CASE WHEN ret > 0 THEN ret ELSE 0 END) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS gs,
        sum(CASE WHEN ret < 0 THEN -ret ELSE 0 END) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS ls,
        count(*) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS gc
    FROM analysis_means
    WINDOW w AS (PARTITION BY symbol ORDER BY date, id)
),
analysis_int AS (
    SELECT *,
        sign(m5) * ((2 * abs(m5) + 10000) // 20000) AS sma5_i,
        sign(m20) * ((2 * abs(m20) + 10000) // 20000) AS sma20_i,
        sign(m12 - m26) * ((2 * abs(m12 - m26) + 10000) // 20000) AS macd_i,
        CASE WHEN gc = 0 THEN NULL ELSE (2 * gs * 10000 + gc) // (2 * gc) END AS g8,
        CASE WHEN gc = 0 THEN NULL ELSE (2 * ls * 10000 + gc) // (2 * gc) END AS l8
    FROM analysis_rsi
),
analysis AS (
    SELECT
        symbol, date, open, high, low, close, volume, id,
        CAST(CAST(sma5_i AS DOUBLE) / 10000 AS DECIMAL(11,4)) AS sma_5,
        CAST(CAST(sma20_i AS DOUBLE) / 10000 AS DECIMAL(11,4)) AS sma_20,
        CAST(CAST(ret AS DOUBLE) / 10000 AS DECIMAL(20,4)) AS daily_return,
        CAST(high - low AS DECIMAL(12,4)) AS daily_range,
        CASE WHEN sma5_i > sma20_i THEN 'BUY' WHEN sma5_i < sma20_i THEN 'SELL' ELSE 'HOLD' END AS signal,
        CAST(CAST(CASE WHEN l8 IS NULL OR l8 = 0 THEN 1000000
                       ELSE (2 * 1000000 * g8 + (g8 + l8)) // (2 * (g8 + l8)) END AS DOUBLE) / 10000 AS DECIMAL(22,4)) AS rsi_14,
        CAST(CAST(macd_i AS DOUBLE) / 10000 AS DECIMAL(12,4)) AS macd,
        ret AS ret_i
    FROM analysis_int
)
