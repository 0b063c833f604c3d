"""Data-quality checks on candles: OHLC rules, duplicates, freshness, gaps, coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake import schemas as S
from marketlake.functions.time import interval_minutes, seconds_between
from marketlake.operators.versions import visible_by_source

# OHLC and volume rules, in the order their labels are reported.
OHLC_RULES = (
    ("low > open", lambda: F.col("low") > F.col("open")),
    ("low > close", lambda: F.col("low") > F.col("close")),
    ("high < open", lambda: F.col("high") < F.col("open")),
    ("high < close", lambda: F.col("high") < F.col("close")),
    ("volume is negative", lambda: F.coalesce(F.col("volume"), F.lit(0.0)) < 0),
)


def ohlc_errors() -> Column:
    """Labels of the OHLC and volume rules a candle breaks, in fixed order."""
    return F.array_compact(F.array(*[F.when(rule(), F.lit(label)) for label, rule in OHLC_RULES]))


def ohlc_broken() -> Column:
    out = F.lit(False)
    for _, rule in OHLC_RULES:
        out = out | F.coalesce(rule(), F.lit(False))
    return out


def ohlc_violation_rows(candles: DataFrame) -> DataFrame:
    """Every candle breaking at least one rule, with the rules it breaks."""
    return (candles.filter(ohlc_broken())
            .select("symbol", "interval", "timestamp", "source", "event_id",
                    ohlc_errors().alias("errors")))


def age_minutes(latest: Column, as_of) -> Column:
    """Minutes from ``latest`` to ``as_of`` (negative when latest is later)."""
    return seconds_between(F.lit(as_of).cast("timestamp"), latest) / F.lit(60.0)


def candle_freshness(log: DataFrame, as_of, max_age_minutes: float = 10.0) -> DataFrame:
    """Per (symbol, interval, source): newest bar, its age at ``as_of`` rounded
    half-even to 2 decimals, and whether the unrounded age is within the limit.

    Versioning never changes which bar times a series holds, so the newest bar
    is a plain ``max`` over the log without resolving versions first.
    """
    latest = log.groupBy("symbol", "interval", "source").agg(F.max("timestamp").alias("latest"))
    age = age_minutes(F.col("latest"), as_of)
    return latest.select("symbol", "interval", "source", "latest",
                         F.bround(age, 2).alias("age_minutes"),
                         (age <= F.lit(float(max_age_minutes))).alias("passed"))


def duplicate_candle_keys(log: DataFrame) -> DataFrame:
    """Per (symbol, interval, source): stored rows, distinct bar times, duplicate
    keys and exact repeats before versioning.

    Three stacked aggregations (whole row, then bar time, then series) each
    combine map-side, so a key or row written many times is reduced early and
    no distinct aggregate is needed.
    """
    whole = log.groupBy(*S.CANDLE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_key = (whole.groupBy("symbol", "interval", "source", "timestamp")
               .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct_rows")))
    out = (per_key.groupBy("symbol", "interval", "source")
           .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_keys"),
                F.sum("distinct_rows").alias("distinct_rows")))
    return out.select(
        "symbol", "interval", "source", "rows", "distinct_keys",
        (F.col("rows") - F.col("distinct_keys")).alias("duplicates"),
        (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
        (F.col("rows") == F.col("distinct_keys")).alias("passed"),
    )


def missing_bars(candles: DataFrame) -> DataFrame:
    """Bar times missing inside each (symbol, interval, source) and UTC day.

    Expected bars run every interval step from the day's first bar to its
    last. Each bar looks back at the previous bar of its day and lists the
    expected steps strictly between the two, so no grid is built and no join
    is needed; a (series, day) holds at most one day of bars.
    """
    minutes = interval_minutes(F.col("interval"))
    bars = candles.filter(F.col("interval") != "1d").withColumn("minutes", minutes).filter(
        F.col("minutes").isNotNull())
    bars = bars.withColumn("day", F.to_date("timestamp"))
    w = Window.partitionBy("symbol", "interval", "source", "day").orderBy("timestamp")
    step = F.col("minutes").cast("long") * 60_000_000
    with_prev = bars.select(
        "symbol", "interval", "source", "timestamp", "minutes", step.alias("step"),
        F.unix_micros(F.min("timestamp").over(w.rowsBetween(Window.unboundedPreceding, 0))).alias("first"),
        F.unix_micros(F.lag("timestamp").over(w)).alias("prev"),
        F.unix_micros("timestamp").alias("cur"),
    ).filter(F.col("prev").isNotNull())
    k_lo = F.floor((F.col("prev") - F.col("first")) / F.col("step")) + 1
    k_hi = F.ceil((F.col("cur") - F.col("first")) / F.col("step")) - 1
    gaps = with_prev.filter(k_hi >= k_lo).select(
        "symbol", "interval", "source", "first", "step",
        F.explode(F.sequence(k_lo.cast("long"), k_hi.cast("long"))).alias("k"))
    return gaps.select(
        "symbol", "interval", "source",
        F.timestamp_micros(F.col("first") + F.col("k") * F.col("step")).alias("timestamp"))


def session_coverage(log: DataFrame, target: float = 0.99) -> DataFrame:
    """Per (symbol, interval, UTC day): visible official candles, those with a
    visible reconciled candle at the same bar, their ratio and the target check."""
    sides = visible_by_source(log, {"off": S.OFFICIAL, "rec": S.RECONCILED})
    sides = sides.filter(F.col("off").isNotNull()).withColumn("day", F.to_date("timestamp"))
    agg = sides.groupBy("symbol", "interval", "day").agg(
        F.count(F.lit(1)).alias("official"),
        F.count_if(F.col("rec").isNotNull()).alias("reconciled"))
    ratio = F.col("reconciled") / F.col("official").cast("double")
    return agg.select("*", ratio.alias("ratio"), (ratio >= F.lit(target)).alias("passed"))
