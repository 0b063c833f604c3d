"""Queries and jobs that fill gaps, catch up after an outage, or rebuild the candle store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas as S
from marketlake.operators import dead_letters, reconcile, recovery, series, versions
from marketlake.plans import clock, monitoring
from marketlake.plans.jobs import Store, store_vendor_candles, write_reconciled
from marketlake.session import cut_lineage
from marketlake.sinks import lake, tables as table_sink, topics
from marketlake.sinks.batches import BATCH, add_rows
from marketlake.sources import tables


def repair_gaps(spark: SparkSession, data_dir: str, symbols: str | None = None, as_of=None) -> DataFrame:
    """Official bars missing from the candle table, and what the vendor has for each."""
    bars = tables.vendor_bars(spark, data_dir)
    as_of = as_of if as_of is not None else clock.column_max(bars, "fetched_at")
    log = series.only_symbols(tables.candle_log(spark, data_dir), symbols)
    return recovery.repair_gaps(versions.visible_candles(log), bars, as_of)


def catch_up_history(spark: SparkSession, data_dir: str, symbols: str | None = None,
                     intervals: Sequence[str] = S.INTERVALS, as_of=None) -> DataFrame:
    """Every official bar since the newest stored one, for the listed or all active symbols."""
    bars = tables.vendor_bars(spark, data_dir)
    as_of = as_of if as_of is not None else clock.column_max(bars, "fetched_at")
    wanted = (series.active_symbols(tables.instruments(spark, data_dir)) if symbols is None else
              spark.createDataFrame([(s,) for s in series.normalized_symbols(symbols)], "symbol string"))
    return recovery.catch_up(tables.candle_log(spark, data_dir), bars, wanted, intervals, as_of).drop("chunk")


def rebuild_candle_history(spark: SparkSession, data_dir: str, run_time=None, intervals: Sequence[str] = ("1m", "5m"),
                           symbols: str | None = None) -> DataFrame:
    """Reconciled candles rebuilt from archived ticks and vendor history alone."""
    bars = series.only_symbols(tables.vendor_bars(spark, data_dir), symbols)
    run_time = run_time if run_time is not None else clock.column_max(tables.vendor_bars(spark, data_dir), "fetched_at")
    sides = recovery.rebuilt_sides(tables.tick_messages(spark, data_dir), bars, intervals, run_time)
    return reconcile.reconcile(series.only_symbols(sides, symbols), run_time)


def recover_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message that breaks its contract, mended where only its form was broken."""
    return mended_messages(monitoring.all_messages(spark, data_dir))


def mended_messages(messages: DataFrame) -> DataFrame:
    """Rejected ``messages`` (msg_offset, topic, value) judged anew after their form was mended.

    ``value`` is the mended text if the message is now valid (``recovered``), else the original.
    """
    columns = ["msg_offset", "topic", "value"]
    checked = cut_lineage(monitoring.checked_messages(messages.select(*columns)))
    dead = checked.filter(F.size("violations") > 0)
    mended = dead.select("msg_offset", "topic", F.col("value").alias("original"),
                         F.coalesce(dead_letters.mend(F.col("value"), F.col("entity")), "value").alias("value"))
    again = cut_lineage(monitoring.checked_messages(cut_lineage(mended)))
    recovered = F.size("violations") == 0
    return again.select("msg_offset", "topic", recovered.alias("recovered"), "violations",
                        F.when(recovered, F.col("value")).otherwise(F.col("original")).alias("value"))


def recover_dead_letters_job(messages: DataFrame, store: Store, name: str, at) -> DataFrame:
    """Publishes recovered messages to their own topics, keyed by symbol, and keeps the rest as
    dead letters. A run repeated under its name replaces what it wrote. Returns both counts per topic."""
    rows = cut_lineage(mended_messages(messages))
    good, bad = rows.filter("recovered"), rows.filter("not recovered")
    key = F.get_json_object("value", "$.symbol").alias("key")
    add_rows(good.select("topic", key, "value"), f"{store.topics}/recovered", ["topic"], name)
    reason = F.array_join("violations", ",")
    topics.write_dead_letters(topics.dead_letters(bad, reason, F.col("value"), at), store.errors, name)
    return rows.groupBy("topic").agg(F.count_if("recovered").alias("recovered"), F.count_if(~F.col("recovered")).alias("remaining"))


def repair_gaps_job(spark: SparkSession, store: Store, bars: DataFrame, as_of, symbols: str | None = None) -> dict[str, int]:
    """Refetches missing official bars, stores the valid ones and reconciles them anew; the
    others go to the dead letters. Returns the gaps by outcome. Once it has run, a second
    run finds no gap that it could fill."""
    log = series.only_symbols(table_sink.read_table(spark, store.table("candles"), S.CANDLE).drop(table_sink.PARTITION), symbols)
    gaps = cut_lineage(recovery.repair_gaps(versions.visible_candles(log), bars, as_of))
    known = gaps.filter("outcome != 'unavailable'").select(*recovery.KEY)
    store_vendor_candles(recovery.official_bars(bars, as_of).join(known, recovery.KEY, "left_semi"), store)
    filled = gaps.filter("outcome = 'filled'").select(*recovery.KEY)
    stored = table_sink.read_table(spark, store.table("candles"), S.CANDLE).drop(table_sink.PARTITION)
    write_reconciled(reconcile.classify(reconcile.pair_candles(stored.join(filled, recovery.KEY, "left_semi")), as_of), store)
    return {r["outcome"]: r["count"] for r in gaps.groupBy("outcome").count().collect()}


def catch_up_job(spark: SparkSession, store: Store, bars: DataFrame, symbols: DataFrame, as_of,
                 intervals: Sequence[str] = S.INTERVALS) -> DataFrame:
    """Stores what ``catch_up`` finds. Returns the bars fetched per symbol and interval, 0 for
    symbols without any."""
    log = table_sink.read_table(spark, store.table("candles"), S.CANDLE).drop(table_sink.PARTITION)
    found = cut_lineage(recovery.catch_up(log, bars, symbols, intervals, as_of).drop("chunk"))
    store_vendor_candles(found, store)
    every = symbols.select("symbol", F.explode(F.lit(list(intervals))).alias("interval"))
    return every.join(found, ["symbol", "interval"], "left").groupBy("symbol", "interval").agg(F.count("event_id").alias("bars"))


def rebuild_job(spark: SparkSession, messages: DataFrame, bars: DataFrame, store: Store, name: str, run_time,
                intervals: Sequence[str] = ("1m", "5m")) -> dict:
    """Rebuilds the candle store under ``<store>/rebuilds/<name>`` from raw data.

    The table and the lake zones count once the last step has listed the run; readers ask
    ``newest_rebuild``. A run stopped half-way is repeated under its name and replaces what it
    left. Returns the counts per status and the coverage.
    """
    target = Store(f"{store.root.rstrip('/')}/rebuilds/{name}")
    sides = cut_lineage(recovery.rebuilt_sides(messages, bars, intervals, run_time))
    classified = cut_lineage(reconcile.classify(reconcile.pair_candles(sides), run_time))
    rows = sides.unionByName(classified.filter("emitted").drop("emitted", "official"))
    table_sink.upsert_candles(rows, target.table("candles"), name)
    lake.write_candles(rows, target.lake, batch=name)
    rejected = recovery.rejected_inputs(messages, bars)
    topics.write_dead_letters(topics.dead_letters(rejected, F.col("reason"), F.col("original"), run_time), target.errors, name)
    counts = reconcile.outcome_counts(classified).withColumn("coverage", reconcile.coverage(F.col("official"), F.col(S.RAW_ONLY)))
    done = spark.createDataFrame([(name,)], "run string").withColumn("run_time", F.lit(run_time).cast("timestamp"))
    add_rows(done, store.table("rebuilds"), batch=name)
    return counts.drop("official").first().asDict()


def newest_rebuild(spark: SparkSession, store: Store) -> Store | None:
    """The newest complete rebuild; None if nothing is listed yet."""
    listed = spark.read.schema("run string, run_time timestamp").parquet(store.table("rebuilds")).drop(BATCH)
    run = listed.agg(F.max_by("run", F.struct("run_time", "run"))).first()[0]
    return Store(f"{store.root.rstrip('/')}/rebuilds/{run}") if run else None
