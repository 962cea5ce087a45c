WITH history AS (
    SELECT symbol, date, CAST(close * 10000 AS HUGEINT) AS k,
        row_number() OVER w AS pos,
        sum(CAST(close * 10000 AS HUGEINT)) OVER (w ROWS UNBOUNDED PRECEDING) AS total,
        lag(CAST(close * 10000 AS HUGEINT)) OVER w AS pk
    FROM price_bars
    WINDOW w AS (PARTITION BY symbol ORDER BY date, id)
),
returns AS (
    SELECT symbol, pos, date_trunc('month', date)::DATE AS month,
        CASE WHEN pk IS NULL OR pk = 0 THEN 0
             ELSE sign((k - pk) * sign(pk)) * ((2 * abs((k - pk) * 1000000) + abs(pk)) // (2 * abs(pk)))
        END AS ret
    FROM history
),
sums AS (
    SELECT h.symbol, h.pos, n, least(n, h.pos) AS c, h.total - coalesce(p.total, 0) AS s
    FROM history h
    CROSS JOIN (SELECT unnest([3, 5, 8, 10, 15, 20, 30, 50, 100]) AS n)
    LEFT JOIN history p ON p.symbol = h.symbol AND p.pos = h.pos - n
),
means AS (
    SELECT symbol, pos, n, (2 * ((2 * s * 10000 + c) // (2 * c)) + 10000) // 20000 AS mean
    FROM sums
),
gains AS (
    SELECT r.month, a.n AS short_period, b.n AS long_period, sum(CASE WHEN a.mean > b.mean THEN r.ret ELSE 0 END) AS gain
    FROM means a
    JOIN means b ON b.symbol = a.symbol AND b.pos = a.pos AND a.n < 20 AND b.n >= 20
    JOIN returns r ON r.symbol = a.symbol AND r.pos = a.pos + 1
    GROUP BY ALL
),
months AS (
    SELECT month, sum(ret) AS hold_gain FROM returns GROUP BY month
),
pairs AS (
    SELECT DISTINCT short_period, long_period FROM gains
),
tried AS (
    SELECT month, short_period, long_period, hold_gain, coalesce(gain, 0) AS gain,
        sum(coalesce(gain, 0)) OVER (PARTITION BY short_period, long_period ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS past_gain,
        max(CASE WHEN short_period = 5 AND long_period = 20 THEN coalesce(gain, 0) END) OVER (PARTITION BY month) AS default_gain
    FROM months CROSS JOIN pairs LEFT JOIN gains USING (month, short_period, long_period)
)
SELECT month, short_period, long_period,
    CAST(CAST(past_gain AS DOUBLE) / 10000 AS DECIMAL(38,4)) AS past_gain,
    CAST(CAST(gain AS DOUBLE) / 10000 AS DECIMAL(38,4)) AS gain,
    CAST(CAST(default_gain AS DOUBLE) / 10000 AS DECIMAL(38,4)) AS default_gain,
    CAST(CAST(hold_gain AS DOUBLE) / 10000 AS DECIMAL(38,4)) AS hold_gain
FROM tried
WHERE past_gain IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY month ORDER BY past_gain DESC, short_period, long_period) = 1
