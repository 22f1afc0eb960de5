"""Reports over stored offline-operator events.

Every report starts from `stored_offline`: one row per (block_number,
domain_id, operator_id), the earliest written copy. All are `groupBy().agg()`
with map-side partial aggregation; bucket labels are `when` chains where the
first matching condition wins. Means of `shortfall_pct` are taken over exact
hundredths, and rounded results use integer arithmetic (ties away from zero).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions import numeric, timeutil
from chainlens.sources.tables import stored_offline

# Bucket labels of the shortfall-percentage report, in order of their upper bounds.
SEVERITY_BUCKETS = [
    (10, "0-10% shortfall"),
    (25, "10-25% shortfall"),
    (50, "25-50% shortfall"),
    (75, "50-75% shortfall"),
]
SEVERITY_TOP = "75%+ shortfall"

# Labels of the severity report that puts silent operators first.
SILENT_LABEL = "0 bundles (offline)"
SEVERITY_WITH_OFFLINE_BUCKETS = [
    (10, "< 10% shortfall"),
    (25, "10-25% shortfall"),
    (50, "25-50% shortfall"),
]
SEVERITY_WITH_OFFLINE_TOP = "50%+ shortfall"

# Labels of the production report: submitted share of expected bundles.
PRODUCTION_SILENT = "0 bundles (completely offline)"
PRODUCTION_BUCKETS = [
    (0.25, "< 25% of expected"),
    (0.50, "25-50% of expected"),
    (0.75, "50-75% of expected"),
]
PRODUCTION_TOP = "75%+ of expected (marginal miss)"

# Labels of the absolute-shortfall report, by inclusive upper bound in bundles.
MISS_BUCKETS = [
    (2, "marginal (1-2 bundles)"),
    (5, "moderate (3-5 bundles)"),
    (10, "significant (6-10 bundles)"),
]
MISS_TOP = "severe (10+ bundles)"


def _avg_pct(col: str = "shortfall_pct") -> Column:
    """Mean of a 2-decimal percentage, from exact hundredths."""
    return F.sum(numeric.hundredths(F.col(col))) / F.count(F.col(col)) / F.lit(100.0)


def offline_summary(off: DataFrame) -> DataFrame:
    """Headline numbers: events, distinct operators and domains, time range, mean shortfall %."""
    rows = stored_offline(off, ["timestamp_utc", "shortfall_pct"])
    return rows.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("operator_id").alias("unique_operators"),
        F.count_distinct("domain_id").alias("unique_domains"),
        F.min("timestamp_utc").alias("first_event"),
        F.max("timestamp_utc").alias("last_event"),
        _avg_pct().alias("avg_shortfall_pct"),
    )


def offline_by_domain(off: DataFrame) -> DataFrame:
    """Per domain: events, distinct operators, distinct non-zero epochs, mean shortfall %, silent events."""
    rows = stored_offline(off, ["epoch_index", "shortfall_pct", "submitted_bundles"])
    return rows.groupBy("domain_id").agg(
        F.count(F.lit(1)).alias("offline_events"),
        F.count_distinct("operator_id").alias("unique_operators"),
        F.count_distinct(F.when(F.col("epoch_index") != 0, F.col("epoch_index"))).alias("epochs"),
        _avg_pct().alias("avg_shortfall_pct"),
        F.count_if(F.col("submitted_bundles") == 0).alias("silent_events"),
    )


def offline_daily(off: DataFrame) -> DataFrame:
    """Per UTC day: events, distinct operators, distinct blocks that had an offline event."""
    rows = stored_offline(off, ["timestamp_utc"])
    return rows.groupBy(timeutil.utc_day_start(F.col("timestamp_utc")).alias("day")).agg(
        F.count(F.lit(1)).alias("offline_events"),
        F.count_distinct("operator_id").alias("unique_operators"),
        F.count_distinct("block_number").alias("epoch_transitions"),
    )


def _rank_desc(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("times_flagged").desc(), F.col("operator_id").asc())


def operator_flag_frequency(off: DataFrame) -> DataFrame:
    """Per operator: times flagged, mean and total shortfall, first and last flagged; most flagged first."""
    rows = stored_offline(off, ["timestamp_utc", "shortfall", "shortfall_pct"])
    agg = rows.groupBy("operator_id").agg(
        F.count(F.lit(1)).alias("times_flagged"),
        F.avg("shortfall").alias("avg_shortfall"),
        _avg_pct().alias("avg_shortfall_pct"),
        F.sum("shortfall").cast("bigint").alias("total_shortfall"),
        F.min("timestamp_utc").alias("first_flagged"),
        F.max("timestamp_utc").alias("last_flagged"),
    )
    return _rank_desc(agg)


def operator_performance(off: DataFrame) -> DataFrame:
    """Per operator: mean submitted, expected and required bundles, and mean production rate %."""
    rows = stored_offline(off, ["submitted_bundles", "expected_bundles", "min_required_bundles"])
    rate = F.when(
        F.col("expected_bundles") > 0,
        F.col("submitted_bundles").cast("double") / F.col("expected_bundles") * F.lit(100.0),
    )
    agg = rows.groupBy("operator_id").agg(
        F.count(F.lit(1)).alias("times_flagged"),
        F.avg("submitted_bundles").alias("avg_submitted"),
        F.avg("expected_bundles").alias("avg_expected"),
        F.avg("min_required_bundles").alias("avg_threshold"),
        F.avg(rate).alias("avg_production_rate_pct"),
    )
    return _rank_desc(agg)


def operator_leaderboard(off: DataFrame) -> DataFrame:
    """Per operator: times flagged, mean shortfall % (1 decimal), mean submitted and expected (whole)."""
    rows = stored_offline(
        off, ["timestamp_utc", "shortfall_pct", "submitted_bundles", "expected_bundles"]
    )
    agg = rows.groupBy("operator_id").agg(
        F.count(F.lit(1)).alias("times_flagged"),
        F.sum(numeric.hundredths(F.col("shortfall_pct"))).alias("_pct_h"),
        F.sum("submitted_bundles").alias("_sub"),
        F.sum("expected_bundles").alias("_exp"),
        F.min("timestamp_utc").alias("first_flagged"),
        F.max("timestamp_utc").alias("last_flagged"),
    )
    n = F.col("times_flagged")
    out = agg.select(
        "operator_id",
        "times_flagged",
        # hundredths / n, to 1 decimal: round(hundredths / (10 n)) / 10
        (numeric.round_div(F.col("_pct_h"), n * 10).cast("double") / F.lit(10.0)).alias(
            "avg_shortfall_pct"
        ),
        numeric.round_div(F.col("_sub"), n).cast("double").alias("avg_submitted"),
        numeric.round_div(F.col("_exp"), n).cast("double").alias("avg_expected"),
        "first_flagged",
        "last_flagged",
    )
    return _rank_desc(out)


def _bucket(value: Column, bounds: list[tuple], top: str, inclusive: bool = False) -> Column:
    expr = None
    for bound, label in bounds:
        cond = value <= F.lit(bound) if inclusive else value < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(top))


def share_of_total(count_col: str, digits: int) -> Column:
    """count * 100 / total at `digits` decimals, ties away from zero.

    The total is summed over the grouped counts (one row per group), so the
    events are scanned once and only the small grouped result meets in one
    partition.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return numeric.ratio_rounded(F.col(count_col) * 100, total, digits)


def shortfall_severity(off: DataFrame) -> DataFrame:
    """Events per shortfall-percentage bucket, with each bucket's share of all events."""
    rows = stored_offline(off, ["shortfall_pct"])
    grouped = rows.groupBy(
        _bucket(F.col("shortfall_pct"), SEVERITY_BUCKETS, SEVERITY_TOP).alias("severity_bucket")
    ).agg(F.count(F.lit(1)).alias("event_count"))
    return grouped.select(
        "severity_bucket", "event_count", share_of_total("event_count", 2).alias("pct_of_total")
    )


def severity_with_offline(off: DataFrame) -> DataFrame:
    """Severity buckets with zero-bundle events first in their own bucket."""
    rows = stored_offline(off, ["shortfall_pct", "submitted_bundles"])
    label = F.when(F.col("submitted_bundles") == 0, F.lit(SILENT_LABEL)).otherwise(
        _bucket(F.col("shortfall_pct"), SEVERITY_WITH_OFFLINE_BUCKETS, SEVERITY_WITH_OFFLINE_TOP)
    )
    grouped = rows.groupBy(label.alias("severity")).agg(F.count(F.lit(1)).alias("events"))
    return grouped.select("severity", "events", share_of_total("events", 1).alias("pct"))


def production_buckets(off: DataFrame) -> DataFrame:
    """Events per submitted share of expected bundles, with the mean shortfall."""
    rows = stored_offline(off, ["submitted_bundles", "expected_bundles", "shortfall"])
    sub = F.col("submitted_bundles")
    exp = F.col("expected_bundles")
    label = F.when(sub == 0, F.lit(PRODUCTION_SILENT))
    for frac, text in PRODUCTION_BUCKETS:
        label = label.when(sub < exp * F.lit(frac), F.lit(text))
    label = label.otherwise(F.lit(PRODUCTION_TOP))
    return rows.groupBy(label.alias("production_bucket")).agg(
        F.count(F.lit(1)).alias("event_count"), F.avg("shortfall").alias("avg_shortfall")
    )


def miss_categories(off: DataFrame) -> DataFrame:
    """Events per absolute bundle shortfall bucket, with the mean shortfall %."""
    rows = stored_offline(off, ["shortfall", "shortfall_pct"])
    label = _bucket(F.col("shortfall"), MISS_BUCKETS, MISS_TOP, inclusive=True)
    return rows.groupBy(label.alias("miss_category")).agg(
        F.count(F.lit(1)).alias("events"), _avg_pct().alias("avg_shortfall_pct")
    )


def shortfall_histogram(off: DataFrame) -> DataFrame:
    """Events per exact shortfall value, ascending."""
    rows = stored_offline(off, ["shortfall"])
    return (
        rows.groupBy(F.col("shortfall").alias("bundles_below_threshold"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .orderBy("bundles_below_threshold")
    )


def _threshold_aggs(rows: DataFrame) -> DataFrame:
    buffer = F.col("expected_bundles") - F.col("min_required_bundles")
    pct = F.when(
        F.col("expected_bundles") > 0,
        buffer.cast("double") / F.col("expected_bundles") * F.lit(100.0),
    )
    return rows.agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("expected_bundles").alias("_exp"),
        F.sum("min_required_bundles").alias("_req"),
        F.sum(buffer).alias("_buf"),
        F.avg(pct).alias("avg_buffer_pct"),
    )


def threshold_summary(off: DataFrame) -> DataFrame:
    """Mean expected bundles, required threshold, buffer between them and buffer %; unrounded."""
    rows = stored_offline(off, ["expected_bundles", "min_required_bundles"])
    a = _threshold_aggs(rows)
    n = F.col("_n").cast("double")
    return a.select(
        (F.col("_exp") / n).alias("avg_expected"),
        (F.col("_req") / n).alias("avg_threshold"),
        (F.col("_buf") / n).alias("avg_buffer_size"),
        "avg_buffer_pct",
    )


def threshold_summary_rounded(off: DataFrame) -> DataFrame:
    """The threshold summary rounded to 1 decimal (ties away from zero)."""
    rows = stored_offline(off, ["expected_bundles", "min_required_bundles"])
    a = _threshold_aggs(rows)
    n = F.col("_n")
    return a.select(
        numeric.ratio_rounded(F.col("_exp"), n, 1).alias("avg_expected"),
        numeric.ratio_rounded(F.col("_req"), n, 1).alias("avg_threshold"),
        numeric.ratio_rounded(F.col("_buf"), n, 1).alias("avg_buffer"),
        F.round("avg_buffer_pct", 1).alias("avg_buffer_pct"),
    )


def offline_by_hour(off: DataFrame) -> DataFrame:
    """Events and distinct operators per UTC hour of day, ascending."""
    rows = stored_offline(off, ["timestamp_utc"])
    return (
        rows.groupBy(timeutil.utc_hour_of_day(F.col("timestamp_utc")).alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("offline_events"),
            F.count_distinct("operator_id").alias("unique_operators"),
        )
        .orderBy("hour_of_day")
    )


def rolling_daily_avg(off: DataFrame, rows_back: int = 6) -> DataFrame:
    """Daily event counts with the mean of this and up to `rows_back` preceding days that had events.

    The window runs over the daily aggregate (one row per day with events), so
    it orders days, not events.
    """
    daily = offline_daily(off).select("day", F.col("offline_events").alias("daily_count"))
    w = Window.orderBy("day").rowsBetween(-rows_back, 0)
    return daily.select("day", "daily_count", F.avg("daily_count").over(w).alias("rolling_7d_avg"))


def recent_offline_events(off: DataFrame, n: int = 50) -> DataFrame:
    """The `n` most recent events by height (ties by domain, operator), all stored columns."""
    rows = stored_offline(off)
    return rows.orderBy(
        F.col("block_number").desc(), F.col("domain_id").asc(), F.col("operator_id").asc()
    ).limit(n)


def recent_offline_brief(off: DataFrame, n: int = 20) -> DataFrame:
    """The short list: `n` most recent events with the columns of the documented form."""
    cols = [
        "timestamp_utc",
        "block_number",
        "domain_id",
        "operator_id",
        "submitted_bundles",
        "expected_bundles",
        "min_required_bundles",
        "shortfall",
        "shortfall_pct",
    ]
    rows = stored_offline(off, cols)
    return (
        rows.orderBy(F.col("block_number").desc(), F.col("domain_id").asc(), F.col("operator_id").asc())
        .limit(n)
        .select(*cols)
    )


def operator_flag_streaks(off: DataFrame) -> DataFrame:
    """Per (domain, operator): flagged epochs, the longest run of consecutive epochs and its start.

    Gaps-and-islands: epoch - dense rank is constant along a run. The window is
    partitioned by (domain, operator), so a task sorts one operator's flagged
    epochs, never a whole domain.
    """
    rows = (
        stored_offline(off, ["epoch_index"])
        .where(F.col("epoch_index") != 0)
        .select("domain_id", "operator_id", "epoch_index")
        .distinct()
    )
    w = Window.partitionBy("domain_id", "operator_id").orderBy("epoch_index")
    islands = rows.withColumn("_run", F.col("epoch_index") - F.row_number().over(w))
    runs = islands.groupBy("domain_id", "operator_id", "_run").agg(
        F.count(F.lit(1)).alias("_len"), F.min("epoch_index").alias("_start")
    )
    best = runs.groupBy("domain_id", "operator_id").agg(
        F.sum("_len").alias("flagged_epochs"),
        # Longest run first, then the lowest start: max over (len, -start).
        F.max(F.struct(F.col("_len"), (-F.col("_start")).alias("_neg_start"))).alias("_best"),
    )
    return best.select(
        "domain_id",
        "operator_id",
        F.col("flagged_epochs").cast("bigint").alias("flagged_epochs"),
        F.col("_best._len").cast("bigint").alias("longest_streak"),
        (-F.col("_best._neg_start")).alias("streak_start_epoch"),
    )


def offline_recurrence(off: DataFrame) -> DataFrame:
    """Per domain and pair of months with events: how many operators were flagged in each, and in both.

    Repeated events count once from the start: an operator is one row per month, so even a
    domain with most events shuffles few rows, and an operator meets itself at most once per pair of months.
    """
    month = F.trunc(timeutil.utc_date(F.col("timestamp_utc")), "month")
    flagged = off.select("domain_id", month.alias("month"), "operator_id").distinct()
    months = flagged.groupBy("domain_id", "month").agg(F.count("*").alias("operators"))
    side = lambda df, s: df.select("domain_id", *[F.col(c).alias(f"{c}_{s}") for c in df.columns if c not in ("domain_id", "operator_id")], *[c for c in df.columns if c == "operator_id"])
    both = side(flagged, "a").join(side(flagged, "b"), ["domain_id", "operator_id"]).where("month_a < month_b")
    both = both.groupBy("domain_id", "month_a", "month_b").agg(F.count("*").alias("operators_both"))
    pairs = side(months, "a").join(side(months, "b"), "domain_id").where("month_a < month_b")
    return pairs.join(both, ["domain_id", "month_a", "month_b"], "left").select(
        "domain_id", "month_a", "month_b", "operators_a", "operators_b",
        F.coalesce("operators_both", F.lit(0)).alias("operators_both"),
        (F.coalesce("operators_both", F.lit(0)) / F.col("operators_a")).alias("recurrence"),
    )
