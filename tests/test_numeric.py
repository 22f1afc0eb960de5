"""Exact rounding of integer ratios against Python's Decimal, and UTC calendar helpers."""

from __future__ import annotations

import datetime
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from chainlens.functions import numeric, timeutil


def test_ratio_rounding_matches_decimal_half_away_from_zero(spark):
    rng = random.Random(3)
    pairs = [(rng.randint(-10**6, 10**6), rng.randint(1, 10**4)) for _ in range(3000)]
    # Exact ties at each precision, and tiny denominators.
    pairs += [(23, 160), (-23, 160), (1, 8), (-1, 8), (5, 2), (-5, 2), (1, 40), (0, 7)]
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = df.select(
        "n", "d",
        numeric.round_div(F.col("n"), F.col("d")).alias("r0"),
        numeric.ratio_rounded(F.col("n"), F.col("d"), 1).alias("r1"),
        numeric.ratio_rounded(F.col("n"), F.col("d"), 2).alias("r2"),
        numeric.percent_2dp(F.col("n"), F.col("d")).alias("pct"),
    ).collect()
    for r in got:
        exact = Decimal(r["n"]) / Decimal(r["d"])
        assert r["r0"] == int(exact.quantize(Decimal("1"), rounding=ROUND_HALF_UP))
        assert r["r1"] == float(exact.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))
        assert r["r2"] == float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert r["pct"] == float((exact * 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_zero_denominators(spark):
    r = spark.range(1).select(
        numeric.round_div(F.lit(5), F.lit(0)).alias("a"),
        numeric.percent_2dp(F.lit(5), F.lit(0)).alias("b"),
    ).collect()[0]
    assert r["a"] is None and r["b"] == 0.0


def test_utc_helpers_around_midnight(spark):
    ms = [0, 86_399_999, 86_400_000, -1, 1_700_000_000_123]
    df = spark.createDataFrame([(m,) for m in ms], "ms bigint").withColumn("ts", F.timestamp_millis("ms"))
    got = df.select(
        "ms",
        timeutil.utc_date_of_ms(F.col("ms")).alias("d1"),
        timeutil.utc_date(F.col("ts")).alias("d2"),
        timeutil.utc_hour_of_day(F.col("ts")).alias("h"),
        timeutil.utc_day_start(F.col("ts")).alias("day"),
    ).collect()
    for r in got:
        t = datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=r["ms"])
        assert r["d1"] == t.date() and r["d2"] == t.date() and r["h"] == t.hour
        assert r["day"] == datetime.datetime(t.year, t.month, t.day)
