"""Dashboard labels and the golden indicator series."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from barworks.functions import price_label, return_direction, return_label, signal_marker, volume_label
from barworks.operators import indicators
from barworks.schema import BAR_SCHEMA


def test_volume_labels(spark):
    volumes = [999, 1000, 1150, 999_999, 1_000_000, 1_125_000, 0, None]
    df = spark.createDataFrame([(v,) for v in volumes], "volume bigint")
    got = [r.label for r in df.select(volume_label("volume").alias("label")).collect()]
    assert got == ["999", "1.0K", "1.2K", "1000.0K", "1.00M", "1.13M", "0", None]


def test_price_and_return_labels(spark):
    df = spark.createDataFrame(
        [(Decimal("123.4550"), Decimal("1.2340")), (Decimal("0"), Decimal("0")), (Decimal("5.0049"), Decimal("-0.0010")),
         (Decimal("7"), None), (Decimal("7"), Decimal("-2.3450"))],
        "close decimal(10,4), r decimal(20,4)",
    )
    got = [(a, b) for a, b in df.select(price_label("close"), return_label("r")).collect()]
    assert got == [("$123.46", "+1.23%"), ("$0.00", "+0.00%"), ("$5.00", "-0.00%"), ("$7.00", "N/A"), ("$7.00", "-2.35%")]


def test_markers_and_direction(spark):
    df = spark.createDataFrame([("BUY", 1.0), ("SELL", -1.0), ("HOLD", 0.0), (None, None), ("buy", -0.5)], "s string, r double")
    got = df.select(signal_marker("s").alias("m"), return_direction("r").alias("d")).collect()
    assert [(r.m, r.d) for r in got] == [("🟢", "up"), ("🔴", "down"), ("🟡", "up"), ("🟡", "up"), ("🟡", "down")]


def _series(spark, name, closes, start=dt.date(2024, 1, 1), dates=None):
    dates = dates or [start + dt.timedelta(days=i) for i in range(len(closes))]
    rows = [(name, d, *(Decimal(str(c)),) * 4, 100) for d, c in zip(dates, closes)]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def _analysed(df):
    return {r.date: r for r in indicators.analyze(df).collect()}


def test_golden_mixed_series(spark):
    dates = [dt.date(2024, 1, d) for d in (2, 3, 4, 5, 8, 9, 10, 11)]
    got = _analysed(_series(spark, "MIX", [100, 110, 99, 99, 108, 120, 60, 30], dates=dates))
    expected = [
        ("100", "100", None, "HOLD", "100"),
        ("105", "105", "10", "HOLD", "100"),
        ("103", "103", "-10", "HOLD", "100"),
        ("102", "102", "0", "HOLD", "50"),
        ("103.2", "103.2", "9.0909", "HOLD", "50"),
        ("107.2", "106", "11.1111", "BUY", "65.625"),
        ("97.2", "99.4286", "-50", "SELL", "75.1256"),
        ("83.4", "90.75", "-50", "SELL", "33.4826"),
    ]
    for d, (s5, s20, ret, sig, rsi) in zip(dates, expected):
        row = got[d]
        assert row.sma_5 == Decimal(s5) and row.sma_20 == Decimal(s20)
        assert row.daily_return == (Decimal(ret) if ret is not None else None)
        assert row.signal == sig and row.rsi_14 == Decimal(rsi) and row.macd == 0


def test_golden_trends_zero_close_and_flat(spark):
    up = list(_analysed(_series(spark, "UP", list(range(1, 31)))).values())
    up.sort(key=lambda r: r.date)
    assert (up[12].sma_5, up[12].sma_20, up[12].daily_return, up[12].macd, up[12].rsi_14) == (11, 7, Decimal("8.3333"), Decimal("0.5"), 100)
    assert (up[29].sma_5, up[29].sma_20, up[29].daily_return, up[29].macd) == (28, Decimal("20.5"), Decimal("3.4483"), 7)
    down = sorted(_analysed(_series(spark, "DOWN", list(range(30, 0, -1)))).values(), key=lambda r: r.date)
    assert (down[1].daily_return, down[1].rsi_14) == (Decimal("-3.3333"), 100)
    assert (down[2].daily_return, down[2].rsi_14) == (Decimal("-3.4483"), 0)
    assert (down[29].sma_5, down[29].sma_20, down[29].macd, down[29].rsi_14) == (3, Decimal("10.5"), -7, 0)
    zero = sorted(_analysed(_series(spark, "ZERO", [10, 0, 5])).values(), key=lambda r: r.date)
    assert zero[1].daily_return == -100 and zero[2].daily_return is None and zero[2].rsi_14 == 0
    flat = indicators.analyze(_series(spark, "FLAT", [5] * 30))
    assert flat.where((F.col("signal") != "HOLD") | (F.col("rsi_14") != 100)).count() == 0
    single = indicators.analyze(_series(spark, "ONE", [3]).where(F.lit(True))).collect()
    assert single[0].daily_return is None and single[0].rsi_14 == 100 and single[0].signal == "HOLD"
    assert indicators.analyze(_series(spark, "NONE", [3]).where(F.lit(False))).count() == 0


def test_symbols_do_not_affect_each_other(spark):
    a = _series(spark, "AAA", [1, 2, 3, 2, 5, 8, 1, 4])
    b = _series(spark, "aaa", [9, 7, 8, 9, 9, 1, 2, 3])
    alone = {r.date: r for r in indicators.analyze(a).collect()}
    together = {r.date: r for r in indicators.analyze(a.unionByName(b)).where("symbol = 'AAA'").collect()}
    assert alone == together
    rsis = [r.rsi_14 for r in indicators.analyze(a.unionByName(b)).collect()]
    assert all(0 <= v <= 100 for v in rsis)


def test_spread_windows_equal_whole_history(spark, data_root):
    from barworks.sources.tables import scan_table

    bars = scan_table(spark, f"{data_root}/sf0.1/price_bars.parquet")
    whole = indicators.add_indicators(bars, tiebreak="id")
    for span in (7, 30, 366):
        spread = indicators.add_indicators_spread(bars, span_days=span, tiebreak="id")
        assert sorted(spread.collect()) == sorted(whole.collect()), span
    custom = dict(short=10, long=50, rsi_period=7, macd_short=5, macd_long=35)
    assert sorted(indicators.add_indicators_spread(bars, span_days=20, tiebreak="id", **custom).collect()) == sorted(
        indicators.add_indicators(bars, tiebreak="id", **custom).collect()
    )
