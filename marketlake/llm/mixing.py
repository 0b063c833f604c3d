"""Mixing documents of several sources to target weights that change over training.

Each source has a schedule of its weight over training time. Its integral says how
many words of the source have been asked for by any time; inverted, it gives each
pass over each document the time at which its words are due. Sorted by it, the
passes of all sources form one training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.text import WORD
from marketlake.session import cut_lineage

#: Ranges of an order whose words are summed apart.
_RANGES = 1024


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_passes: int) -> DataFrame:
    """Adds to (source, source_size) the words to take from each source.

    Sources in the order of their names, null last, weigh ``weights`` in turn, and
    share all words by weight. No target exceeds ``most_passes`` times its source;
    the excess goes to the others by weight, again and again. That ends with every
    source at its cap or at one common rate, which running sums over the sources in
    the order of cap by weight find at once.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1) % len(weights)
    cap, weight = most_passes * F.col("source_size"), F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_room.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    rated = sizes.withColumns({"cap": cap, "weight": weight}).withColumn("rate", left / F.sum("weight").over(from_here))
    # capping one more source raises the rate of the rest until the first that needs no cap
    common = F.max("rate").over(Window.partitionBy())
    return rated.select("source", "source_size",
                        F.least(F.col("cap").cast("double"), common * F.col("weight")).alias("target"))


def due_time(share: Column, ramp: Column) -> Column:
    """When a source has given ``share`` of its target, with a weight that runs from
    1 - ramp to 1 + ramp over training: inverts (1 - ramp) t + ramp t**2 = share."""
    start = 1 - ramp
    return F.when(F.abs(ramp) < 1e-6, share).otherwise(
        2 * share / (start + F.sqrt(F.greatest(start * start + 4 * ramp * share, F.lit(0.0)))))


def words_before(rows: DataFrame, words: str, group: list[str], order: list[str]) -> DataFrame:
    """Adds ``before``, the words of the rows that come earlier in the same group.

    ``range`` numbers stretches of the order. They are summed apart, so no task needs
    all rows of a group.
    """
    earlier = lambda keys, by: Window.partitionBy(*keys).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    keys = [*group, "range"]
    sums = rows.groupBy(*keys).agg(F.sum(words).alias("sum"))
    offsets = sums.select(*[F.col(k).alias(f"_{k}") for k in keys],
                          F.coalesce(F.sum("sum").over(earlier(group, ["range"])), F.lit(0)).alias("_offset"))
    inside = rows.withColumn("before", F.coalesce(F.sum(words).over(earlier(keys, order)), F.lit(0)))
    return inside.join(offsets, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]).select(
        *rows.columns, (F.col("_offset") + F.col("before")).alias("before"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), ramps: tuple[float, ...] = (-0.5, 0.0, 0.5),
                most_passes: int = 3, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes, and when.

    Returns a row per row of ``docs`` (doc_id, source, text): doc_id, ``size`` in
    words, ``source_size``, the source's ``target``, the words ``taken`` and
    ``passes``, an array with the position, time (0 to 1) and words of each pass over
    the document. A source is passed over until its target is full, each time in a new
    seeded shuffle order; the last pass can stop inside a document. So no document is
    taken over ``most_passes`` times, and reruns agree. The time at which they are due
    merges the sources into one order, in which ``position`` counts the words before.

    ``ramps`` says, in turn like ``weights``, how a source's weight changes: from
    1 - ramp to 1 + ramp times its mean. A null text has no words and null sources
    form one source. Repeated rows count each time.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = cut_lineage(docs.select("doc_id", "source", size.alias("size"), F.monotonically_increasing_id().alias("row")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_passes)
    turn = (F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1) % len(ramps)
    # written first, so that Spark knows their size when it chooses the join
    targets = cut_lineage(targets.withColumns({
        "ramp": F.element_at(F.array(*[F.lit(float(r)) for r in ramps]), (turn + 1).cast("int")),
        "goal": F.round("target").cast("long")}))

    last = F.greatest(F.ceil(F.col("goal") / F.greatest("source_size", F.lit(1))), F.lit(1)) - 1
    passes = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"]).withColumn(
        "pass", F.explode(F.sequence(F.lit(0).cast("long"), last))).withColumn(
        "place", F.xxhash64((seed + F.col("pass")).cast("int"), "doc_id")).withColumn(
        "range", F.pmod(F.shiftright("place", 40), F.lit(_RANGES)))
    shuffled = words_before(passes, "size", ["source", "pass"], ["place", "doc_id", "size", "row"])
    due = shuffled.withColumn("start", F.col("pass") * F.col("source_size") + F.col("before")).withColumns({
        "words": F.greatest(F.least(F.col("size"), F.col("goal") - F.col("start")), F.lit(0)),
        "time": due_time(F.col("start") / F.greatest("goal", F.lit(1)), F.col("ramp"))})

    # passes that take no words stay spread over all ranges
    stretch = F.when(F.col("words") > 0, F.least(F.floor(F.col("time") * _RANGES), F.lit(_RANGES - 1))).otherwise(F.col("range"))
    due = cut_lineage(due.select("row", "doc_id", "source", "size", "source_size", "target", "start", "words", "time",
                                 stretch.alias("range")))
    ordered = words_before(due, "words", [], ["time", "source", "start"])
    taken = F.when(F.col("words") > 0, F.struct(F.col("before").alias("position"), "time", "words"))
    return ordered.groupBy("row", "doc_id", "size", "source_size", "target").agg(
        F.sum("words").alias("taken"), F.sort_array(F.collect_list(taken)).alias("passes")).drop("row")


def training_order(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of ``docs`` as often as the mix takes them, range-sorted by their
    positions in the mix. Documents it takes nothing of are left out."""
    due = mix.select("doc_id", F.explode("passes.position").alias("__due"))
    return docs.join(due, "doc_id").orderBy("__due").drop("__due")


def stored_position() -> Column:
    """The place of a row in a sorted table that was written to files, ascending with gaps.

    Spark numbers the files in the order of the rows but may read them in another one.
    """
    file = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("long")
    return F.shiftleft(file, 40) + F.col("_metadata.row_index")
