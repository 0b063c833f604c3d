"""Join of documents whose word n-grams overlap, exact for a Jaccard threshold.

Two sets whose Jaccard similarity reaches the threshold differ in a bounded
number of elements. Elements are hashed into more segments than that bound, so
the sets agree fully in some segment. Documents are indexed by the content of
their segments. Those that share an entry are first held against each other by small
sketches, which bound what two sets can share, and only compared in full where that
could be enough.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.sieve import Filter, build_filter
from marketlake.llm.text import find_words, list_array, map_texts, mix, shingles, spans, text_bytes
from marketlake.session import cut_lineage, short_lived_rows

_U = np.uint64
#: Assumed share of documents that carry the same long passage, the part of such
#: a document that the passage fills, and the cost of comparing two documents in
#: index entries. They steer the cost of the index, not its results.
SHARERS, PASSAGE, PAIR_COST = 1e-5, 0.25, 50
#: Text that a task indexes at a time. Index entries take some 30 times as much memory.
INDEXED_BYTES = 1 << 20
#: Documents under an index entry that are paired with each other directly.
FEW = 8


class Bands(NamedTuple):
    """Size bands and how each divides its sets. ``low`` and ``high`` bound the
    sizes, ``differ`` is the largest difference of a linked pair whose smaller set
    lies in the band. ``loose`` segments also match with one element more or less,
    ``exact`` ones only as a whole."""

    low: np.ndarray
    high: np.ndarray
    differ: np.ndarray
    exact: np.ndarray
    loose: np.ndarray


def plan_bands(percent: int, documents: int, largest: int = 1 << 40) -> Bands:
    """Bands for all sizes up to ``largest``, each with the cheapest division.

    A band needs segments worth ``differ + 1``: an exact one counts one, a loose
    one two but adds an entry for every element. More documents mean more chance
    matches, which larger and looser segments avoid.
    """
    rows, low = [], 1
    while low <= largest:
        high = max(low, math.floor(low * 1.38))
        while 100 * (high + 1) // percent == high + 1:  # no room for a difference yet
            high += 1
        differ = (100 - percent) * high // percent
        best = None
        for share in range(9):
            loose = (differ + 1) // 2 * share // 8
            exact = differ + 1 - 2 * loose
            per = low / (loose + exact)
            empty = (loose + exact) * math.exp(-per)
            exact += math.ceil(empty + 2 * math.sqrt(empty)) if differ and per > 1 else 0
            chance = math.exp(-per * (1 - PASSAGE)) * (1 - math.exp(-per * PASSAGE))
            cost = exact + loose * (1 + per) + PAIR_COST * documents * SHARERS * (loose + exact) * chance**2
            if best is None or cost < best[0]:
                best = cost, exact, loose
        rows.append((low, high, differ, *best[1:]))
        low = high + 1
    return Bands(*np.array(rows, dtype=np.int64).T)


def index_entries(values: np.ndarray, bounds: np.ndarray, bands: Bands, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of the sets ``values[bounds[i]:bounds[i + 1]]`` and the set of each.

    A set is divided as its own band asks, to meet sets of that band or larger
    ones, and as the band below asks, if that can hold a partner. Empty segments
    are no entries; a set left with too few is divided again under the next seed.
    Of two partners, one has enough entries first, and the other one is then
    still there under that seed.
    """
    sizes = np.diff(bounds)
    home = np.searchsorted(bands.low, sizes, side="right") - 1
    keys, owners = [np.zeros(0, _U)], [np.zeros(0, np.int64)]
    for below in (0, 1):
        band = home - below
        todo = np.flatnonzero((sizes > 0) & (band >= 0))
        if below:
            todo = todo[-(-percent * sizes[todo] // 100) <= bands.high[band[todo]]]
        seed = 0
        while len(todo):
            n, b = sizes[todo], band[todo]
            loose, parts = bands.loose[b], bands.loose[b] + bands.exact[b]
            first = spans(parts)
            element = np.arange(n.sum()) + np.repeat(bounds[todo] - spans(n)[:-1], n)
            scrambled = mix(values[element] + _U(0x9E3779B97F4A7C15 * (seed + 1) & 0xFFFFFFFFFFFFFFFF))
            segment = ((scrambled >> _U(32)) * np.repeat(parts, n).astype(_U) >> _U(32)).astype(np.int64)
            at = segment + np.repeat(first[:-1], n)
            content = np.zeros(first[-1], _U)
            np.add.at(content, at, scrambled)
            count = np.bincount(at, minlength=first[-1])
            of = np.repeat(np.arange(len(todo)), parts)
            index = np.arange(first[-1]) - first[of]
            name = mix((b[of] * 1_000_003 + seed).astype(_U) * _U(0x9E3779B97F4A7C15) + index.astype(_U))
            is_loose = index < loose[of]
            full = np.flatnonzero(count)
            less = np.flatnonzero((is_loose & (count > 1))[at])
            keys += [mix(content[full] + name[full]), mix(content[at[less]] - scrambled[less] + name[at[less]])]
            owners += [todo[of[full]], todo[of[at[less]]]]
            worth = np.bincount(of, weights=(count > 0) * 1 + (is_loose & (count > 1)), minlength=len(todo))
            todo = todo[worth < bands.differ[b] + 1]
            seed += 1
    return np.concatenate(keys), np.concatenate(owners)


def _entries(batch: pa.RecordBatch, width: int, percent: int, bands: Bands) -> pa.RecordBatch:
    """Index entries of some documents, and a row for each with its set's size and
    fingerprint, of which 31 bits lie above the size."""
    ids = batch.column("id").to_numpy(zero_copy_only=False)
    values, bounds = shingles(find_words(*text_bytes(batch.column("text"))), width)
    keys, owners = index_entries(values, bounds, bands, percent)
    own = mix(ids.astype(_U) ^ _U(0x5851F42D4C957F2D))
    prints = [mix(_sums(mix(values + _U(seed)), bounds)) for seed in (3, 5)]
    size = np.diff(bounds) + ((prints[1] >> _U(33)) << _U(32)).astype(np.int64)
    none = pa.nulls(len(keys), pa.int64())
    return pa.record_batch([pa.array(np.concatenate([keys, own]).view(np.int64)), pa.array(np.concatenate([ids[owners], ids])),
                            pa.concat_arrays([none, pa.array(size)]), pa.concat_arrays([none, pa.array(prints[0].view(np.int64))])],
                           ["key", "id", "size", "print"])


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between consecutive bounds, which wraps around."""
    so_far = np.concatenate([[_U(0)], np.cumsum(values, dtype=_U)])
    return so_far[bounds[1:]] - so_far[bounds[:-1]]


def _wanted_sets(batch: pa.RecordBatch, width: int, wanted: Filter) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Ids and sets of the wanted documents, and of a few others."""
    batch = batch.filter(pa.array(wanted.has(mix(batch.column("id").to_numpy(zero_copy_only=False).astype(_U)))))
    return batch.column("id"), *shingles(find_words(*text_bytes(batch.column("text"))), width)


def _sets(batch: pa.RecordBatch, width: int, wanted: Filter) -> pa.RecordBatch:
    ids, values, bounds = _wanted_sets(batch, width, wanted)
    return pa.record_batch([ids, list_array(values.view(np.int64), bounds)], ["id", "grams"])


def _sketches(batch: pa.RecordBatch, width: int, wanted: Filter) -> pa.RecordBatch:
    """The size of each wanted set and a sketch: a bit for the place of each element among
    two to four times as many. Numbers of places are powers of two, 64 at least."""
    ids, values, bounds = _wanted_sets(batch, width, wanted)
    sizes = np.diff(bounds)
    places = 1 << np.maximum(6, np.ceil(np.log2(np.maximum(2 * sizes, 1))).astype(np.int64))
    first = spans(places)
    bits = np.zeros(first[-1], dtype=bool)
    bits[np.repeat(first[:-1], sizes) + (values & np.repeat(places - 1, sizes).astype(_U)).astype(np.int64)] = True
    packed = np.packbits(bits, bitorder="little").tobytes()
    cut = (first // 8).tolist()
    return pa.record_batch([ids, pa.array(sizes), pa.array([packed[x:y] for x, y in zip(cut[:-1], cut[1:], strict=True)], pa.binary())],
                           ["id", "size", "sketch"])


def most_common(one: bytes, two: bytes, size_one: int, size_two: int) -> int:
    """The most elements that two sets can share, by their sketches. Each shared element has a
    shared place, but for those that fall on the place of another one of their own set."""
    a, b = np.frombuffer(one, _U), np.frombuffer(two, _U)
    places = min(len(a), len(b))
    a, b = (np.bitwise_or.reduce(x.reshape(-1, places), axis=0) for x in (a, b))
    count = lambda x: int(np.bitwise_count(x).sum())
    return count(a & b) + min(size_one - count(a), size_two - count(b))


def _may_link(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        na, nb = (batch.column(c).to_numpy() for c in ("na", "nb"))
        most = np.array([most_common(*x) for x in zip(*(batch.column(c).to_pylist() for c in ("sa", "sb", "na", "nb")), strict=True)],
                        dtype=np.int64)
        yield batch.select(["a", "b"]).filter(pa.array(100 * most >= percent * (na + nb - most)))


def possible_links(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) without those that their sizes or sketches rule out."""
    for side in "ab":
        pairs = pairs.join(sketches.toDF(side, f"n{side}", f"s{side}"), side)
    return pairs.filter(100 * F.least("na", "nb") >= percent * F.greatest("na", "nb")).mapInArrow(
        partial(_may_link, percent=percent), "a long, b long")


def compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Adds to the pairs (a, b) how many elements they have in ``common``, the
    ``size`` of b, and whether they are ``linked``."""
    one, two = (sets.select(F.col("id").alias(x), F.col("grams").alias(f"g{x}")) for x in "ab")
    counted = pairs.join(two, "b").join(one, "a").select(
        "a", "b", F.size(F.array_intersect("ga", "gb")).alias("common"), F.size("ga").alias("other"),
        F.size("gb").alias("size"))
    return counted.select("a", "b", "common", "size", reaches(F.col("common"), F.col("other") + F.col("size"), percent)
                          .alias("linked"))


def reaches(common: Column, sizes: Column, percent: int) -> Column:
    """Whether two sets, of ``sizes`` elements together, are similar enough."""
    return 100 * common >= percent * (sizes - common)


def _sets_of(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets of the documents in the pairs. They are written first, as few pairs
    would otherwise move all sets."""
    ids = cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    return cut_lineage(sets.join(ids, "id", "left_semi"))


def _several_groups(rows: DataFrame) -> DataFrame:
    """The keys that documents of several groups have, and how many documents."""
    return rows.groupBy("key").agg(F.count("*").alias("n"), F.min("group.id").alias("x"),
                                   F.max("group.id").alias("y")).filter("x != y").select("key", "n")


def _links_between(unsure: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between documents (id, group, size) of different groups.

    Elements are put in one order: first those that only one component here has, then
    from rare to frequent. What two linked sets share begins with an element after which
    both still have enough others, so only documents that meet in such an element can be
    linked. Each is first compared with the centre, the smallest id, of any larger
    component it meets. What it shares with the centre bounds what it can share with
    each member, so most members need no comparison of their own.
    """
    here = sets.drop("size").join(unsure, "id").select("id", "group", F.explode("grams").alias("key"))
    # only ids and elements travel; what else is known of a document joins its finished list
    met = here.select("id", "key").join(cut_lineage(_several_groups(here)), "key").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("n", "key"))).alias("met")).join(unsure, "id")
    # left: elements from this one on that another component has too
    placed = cut_lineage(met.select("id", "group", "size", F.size("met").alias("all"), F.posexplode("met").alias("at", "gram"))
                         .select("id", "group", "size", F.expr("all - at").alias("left"), "gram.key")
                         .filter(100 * F.col("left") >= percent * F.col("size")))

    larger = placed.groupBy("key", F.col("group").alias("other")).agg(
        F.min("size").alias("least"), F.max("size").alias("most"), F.max("left").alias("other_left"))
    can_link = ((F.col("group") < F.col("other")) & (100 * F.col("size") >= percent * F.col("least"))
                & (100 * F.col("most") >= percent * F.col("size"))
                & reaches(F.least("left", "other_left"), F.col("size") + F.col("least"), percent))
    outside = cut_lineage(placed.join(larger, "key").filter(can_link).select(
        "key", F.col("other.id").alias("a"), F.col("id").alias("b"), "left"))
    inside = placed.select("key", F.col("group.id").alias("a"), F.col("id").alias("b"), "left").join(
        outside.select("key", "a").distinct(), ["key", "a"], "left_semi")
    centres = cut_lineage(outside.union(inside).select("a", "b").distinct())
    measured = cut_lineage(compare(centres, _sets_of(centres, sets), percent))

    one = outside.join(measured.filter("not linked"), ["a", "b"]).alias("l")
    two = inside.join(measured, ["a", "b"]).alias("r")
    # what two sets share lies inside the centre's set or outside it
    most = F.least(F.least("l.common", "r.common") + F.least(F.expr("l.size - l.common"), F.expr("r.size - r.common")),
                   "l.left", "r.left")
    rest = one.join(two, ["key", "a"]).filter(reaches(most, F.col("l.size") + F.col("r.size"), percent)).select(
        F.col("l.b").alias("a"), F.col("r.b").alias("b")).distinct()
    rest = cut_lineage(rest)
    direct = measured.join(outside, ["a", "b"], "left_semi")
    return direct.union(compare(rest, _sets_of(rest, sets), percent)).filter("linked").select("a", "b")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Groups of documents joined by links of at least ``percent`` per cent Jaccard
    similarity between their sets of ``width``-word runs.

    Returns one row per document id: the id, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id that links lead to, its own included. A null
    text, or one without words, has an empty set and no links; a text with fewer
    words than ``width`` has all of them as its one run. Rows with a null id are
    left out; rows that repeat an id must repeat the text too and count once. Other
    columns are ignored. Sets are compared as 64-bit hashes of their runs.

    Documents with equal sets are one from the start: only the smallest id of them is
    compared. Large groups never meet pair by pair either: every document under an index
    entry is compared with the first one there. Only entries that this leaves with several
    components are looked at again.
    """
    with short_lived_rows(docs.sparkSession) as keep:
        return keep(_group_documents(docs, width, percent, id_column, text_column))


def _group_documents(docs: DataFrame, width: int, percent: int, id_column: str, text_column: str) -> DataFrame:
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).filter(
        "id is not null")
    if not texts.groupBy("id").count().filter("count > 1").isEmpty():
        texts = texts.dropDuplicates(["id"])
    bands = plan_bands(percent, texts.count())
    entries = map_texts(texts, "text", partial(_entries, width=width, percent=percent, bands=bands),
                        "key long, id long, size long, print long", INDEXED_BYTES)
    first = F.first("id").over(Window.partitionBy("key").orderBy("id").rowsBetween(Window.unboundedPreceding, 0))
    found = cut_lineage(entries.withColumn("first", first).filter("id != first or size is not null"))
    own = found.filter("size is not null").select("id", "print", "size", F.col("size").bitwiseAND(0xFFFFFFFF).alias("n_shingles"))
    equal = own.filter("n_shingles > 0").groupBy("print", "size").agg(F.min("id").alias("same_as"), F.count("*").alias("n"))
    copies = cut_lineage(own.join(equal.filter("n > 1").drop("n"), ["print", "size"]).filter("id != same_as").select("id", "same_as"))
    shared = cut_lineage(found.filter("size is null").select("key", "first", "id").join(copies, "id", "left_anti"))

    pairs = cut_lineage(shared.select(F.col("first").alias("a"), F.col("id").alias("b")).distinct())

    def read_again(work: Callable[..., pa.RecordBatch], ids: DataFrame, schema: str) -> DataFrame:
        wanted = build_filter(cut_lineage(ids.distinct().mapInArrow(_id_codes, "code long")))
        return cut_lineage(map_texts(texts, "text", partial(work, width=width, wanted=wanted), schema))

    both = F.explode(F.array("a", "b")).alias("id")
    sketches = read_again(_sketches, pairs.select(both), "id long, size long, sketch binary")

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = cut_lineage(possible_links(pairs, sketches, percent))
        if pairs.isEmpty():
            return pairs
        return cut_lineage(compare(pairs, read_again(_sets, pairs.select(both), "id long, grams array<long>"), percent)
                           .filter("linked").select("a", "b"))

    links = linked(pairs)
    groups = cut_lineage(connected_components(links))

    # entries whose documents are still in several components
    known = groups.join(groups.groupBy("component").agg(F.count("*").alias("weight")), "component")
    placed = shared.join(known.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "id", F.struct(F.coalesce("weight", F.lit(1)).alias("weight"), F.coalesce("component", "id").alias("id"))
        .alias("group"))
    placed = cut_lineage(placed.join(_several_groups(placed), "key"))
    few = placed.filter(F.col("n") <= FEW).select("key", "id", F.col("group.id").alias("group"))
    more = linked(few.toDF("key", "a", "ga").join(few.toDF("key", "b", "gb"), "key").filter("a < b and ga != gb")
                  .select("a", "b").distinct())
    unsure = cut_lineage(placed.filter(F.col("n") > FEW).select("id", "group").distinct().join(sketches.select("id", "size"), "id"))
    if not unsure.isEmpty():
        sets = read_again(_sets, unsure.select(F.explode(F.array("id", "group.id")).alias("id")), "id long, grams array<long>")
        more = cut_lineage(more.union(_links_between(unsure, sets.withColumn("size", F.size("grams")), percent)))
    if not more.isEmpty():
        groups = connected_components(links.union(more))
    kept = own.join(copies, "id", "left").withColumn("node", F.coalesce("same_as", "id"))
    return kept.join(groups, "node", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "node").alias("component_id"))


def _id_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("id").to_numpy(zero_copy_only=False).astype(_U)
        yield pa.record_batch([pa.array(mix(ids).view(np.int64))], ["code"])
