"""Exact top-k search by inner product over vectors grouped around pivots.

Every vector belongs to the cell of its nearest pivot. A small summary of the
cells bounds the scores a cell can hold for a query. Vectors lie in slices of
bounded size; a block of queries goes to each slice that may hold one of its best,
and there only meets the cells that may.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import cut_lineage

#: Vectors in a block, queries that are scored against a block at once, and the largest number of cells.
BLOCK, AT_ONCE, MOST_CELLS = 4096, 512, 1024
#: Bytes of vectors in a slice, and how many slices share the vectors of a cell.
SLICE_BYTES, SPREAD = 64 << 20, 16
_RESULT = "query_id long, rank int, vec_id long, score long"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.int64).reshape(-1, width)


def _as_integers(batches: Iterable[pa.RecordBatch], scale: float, width: int) -> Iterator[pa.RecordBatch]:
    """Vectors as ``width`` integers each, floor(scale * x); shorter ones end in zeros."""
    for batch in batches:
        lists = batch.column("v")
        numbers = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(sizes)), sizes)
        finite = np.bincount(row, weights=~np.isfinite(numbers), minlength=len(sizes)) == 0
        out = np.zeros((len(sizes), width))
        out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = numbers
        out = np.floor(scale * out[finite]).astype(np.int64)
        ids = batch.column("id").filter(pa.array(finite))
        yield pa.record_batch([ids, pa.array([x.tobytes() for x in out], pa.binary())], ["id", "v"])


def _to_cells(batches: Iterable[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    norms = (pivots**2).sum(axis=1)
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            x = _matrix(part.column("v"), pivots.shape[1]).astype(np.float64)
            cell = (norms - 2 * x @ pivots.T).argmin(axis=1)
            distance = np.linalg.norm(x - pivots[cell], axis=1)
            yield pa.record_batch([part.column("id"), part.column("v"), pa.array(cell), pa.array(distance)],
                                  ["id", "v", "cell", "distance"])


def _pack_data(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of at most ``BLOCK`` rows of one slice, from rows sorted by slice."""
    for batch in batches:
        slices = batch.column("slice").to_numpy()
        edges = np.flatnonzero(np.diff(slices, prepend=-1, append=-1))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            for at in range(a, b, BLOCK):
                part = batch.slice(at, min(b - at, BLOCK))
                ids, cells = (part.column(c).to_numpy().tobytes() for c in ("id", "cell"))
                yield pa.record_batch([[int(slices[a])], [ids], [cells], [b"".join(part.column("v").to_pylist())]],
                                      ["slice", "x_ids", "x_cells", "x"])


def _most(q: np.ndarray, pivots: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """What each query can score in each cell at most: q.p + |q| * radius."""
    middle, reach = q @ pivots.T, np.linalg.norm(q, axis=1)[:, None] * radius
    return middle + reach + 1e-9 * (np.abs(middle) + reach) + 1e-6


def _pack_queries(batches: Iterable[pa.RecordBatch], pivots: np.ndarray, radius: np.ndarray,
                  near: np.ndarray, k: int, slices: int) -> Iterator[pa.RecordBatch]:
    """Blocks of queries with the score that each one's ``k`` best reach at ``least``,
    a row for each slice that may hold one of them.

    ``near[j]`` has the k + 1 smallest distances from pivot j (inf where there are
    fewer). Each of those vectors scores q.p - |q| * distance at least.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            q, least = _matrix(part.column("v"), pivots.shape[1]), []
            needed = np.zeros(len(pivots), dtype=bool)
            for at in range(0, len(q), AT_ONCE // 4):
                some = q[at:at + AT_ONCE // 4]
                with np.errstate(invalid="ignore"):
                    floor = np.nan_to_num((some @ pivots.T)[:, :, None] - np.linalg.norm(some, axis=1)[:, None, None] * near,
                                          nan=-np.inf).reshape(len(some), -1)
                least.append(-np.partition(-floor, k, axis=1)[:, k])  # one of the k + 1 may be the query itself
                needed |= (_most(some, pivots, radius) >= least[-1][:, None]).any(axis=0)
            to = np.unique((np.flatnonzero(needed)[:, None] + np.arange(SPREAD)) % slices)
            block = [part.column("id").to_numpy().tobytes(), q.tobytes(), np.concatenate(least).tobytes()]
            for one in to.tolist():
                yield pa.record_batch([[one], *[[x] for x in block]], ["slice", "q_ids", "q", "least"])


def _solve(batches: Iterable[pa.RecordBatch], pivots: np.ndarray, radius: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best of a slice for each query. The rows of a block of queries follow each other."""
    width, none = pivots.shape[1], np.zeros(0, np.int64)
    ids, who, what, value = none, none, none, none
    found = lambda: pa.record_batch([pa.array(ids[who]), pa.array(what), pa.array(value)], ["query_id", "vec_id", "score"])
    for batch in batches:
        for row in range(batch.num_rows):
            read = lambda c, kind=np.int64: np.frombuffer(batch.column(c)[row].as_py(), dtype=kind)
            q_ids, q, x_ids, x, cells = read("q_ids"), read("q").reshape(-1, width), read("x_ids"), read("x").reshape(-1, width), read("x_cells")
            if not np.array_equal(q_ids, ids):
                yield found()
                ids, who, what, value = q_ids, none, none, none
                least = read("least", np.float64).copy()
            here, cell = np.unique(cells, return_inverse=True)
            small = float(np.abs(q).max(initial=0)) * float(np.abs(x).max(initial=0)) * width < 2**53
            new = [(who, what, value)]
            for at in range(0, len(q), AT_ONCE):
                some = q[at:at + AT_ONCE]
                may = _most(some, pivots[here], radius[here]) >= least[at:at + AT_ONCE, None]
                rows, columns = np.flatnonzero(may.any(axis=1)), np.flatnonzero(may.any(axis=0)[cell])
                if not len(rows):
                    continue
                some, there, names = some[rows], x[columns], x_ids[columns]
                if small:
                    score = (some.astype(np.float64) @ there.T.astype(np.float64)).astype(np.int64)  # exact, and faster
                else:
                    score = some @ there.T
                own = q_ids[at + rows][:, None] == names
                score[own] = np.iinfo(np.int64).min
                place = max(0, len(names) - k)
                i, j = np.nonzero((score >= np.partition(score, place, axis=1)[:, place, None]) & ~own)
                new.append((at + rows[i], names[j], score[i, j]))
            who, what, value = (np.concatenate(x) for x in zip(*new, strict=True))
            order = np.lexsort((what, -value, who))
            rank = np.arange(len(who)) - np.searchsorted(who[order], who[order])
            last = order[rank == k - 1]
            least[who[last]] = np.maximum(least[who[last]], value[last])
            who, what, value = (x[order[rank < k]] for x in (who, what, value))
    yield found()


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors of highest inner product for each query, exactly.

    Components count as floor(scale * x). Queries are the rows where ``is_query``
    holds; each is scored against every row with another id, ties going to the
    smaller id. Returns (query_id, rank from 1, vec_id, score), with fewer than
    ``k`` rows where there are fewer vectors. Vectors that are null, or that hold a
    null or a value that isn't finite, take no part, nor do rows without an id; a
    shorter vector counts as filled up with zeros. A repeated row is a candidate
    each time. Other columns are ignored.

    Of equal vectors only the k + 1 of smallest id can be among the best, so the
    rest are left behind before any exchange of blocks.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("v"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query")).filter(
        "id is not null and v is not null and not exists(v, x -> x is null)")
    width = max(1, rows.agg(F.max(F.size("v"))).first()[0] or 0)
    whole = partial(_as_integers, scale=scale, width=width)
    copies = Window.partitionBy("v").orderBy("id")
    data = cut_lineage(rows.select("id", "v").mapInArrow(whole, "id long, v binary")
                       .withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy"))
    queries = rows.filter("is_query").select("id", "v").mapInArrow(whole, "id long, v binary").dropDuplicates()

    cells = min(MOST_CELLS, 1 + data.count() // BLOCK)
    chosen = data.select("v").distinct().orderBy(F.xxhash64("v"), "v").limit(cells).collect()
    if not chosen:
        return spark.createDataFrame([], _RESULT)
    pivots = np.array([np.frombuffer(r.v, dtype=np.int64) for r in chosen], dtype=np.float64)

    assign = partial(_to_cells, pivots=pivots)
    placed = cut_lineage(data.mapInArrow(assign, "id long, v binary, cell long, distance double"))
    radius, near = np.zeros(len(pivots)), np.full((len(pivots), k + 1), np.inf)
    for r in placed.groupBy("cell").agg(F.max("distance").alias("r")).collect():
        radius[r.cell] = r.r
    closest = Window.partitionBy("cell").orderBy("distance", "id")
    for r in placed.select("cell", "distance", F.row_number().over(closest).alias("n")).filter(
            F.col("n") <= k + 1).collect():
        near[r.cell, r.n - 1] = r.distance

    asked = cut_lineage(queries.mapInArrow(assign, "id long, v binary, cell long, distance double"))
    parallel = min(2 * spark.sparkContext.defaultParallelism, cells)
    slices = max(parallel, 1 + data.count() * width * 8 // SLICE_BYTES)
    own = F.pmod(F.col("cell") + F.pmod(F.xxhash64("id"), F.lit(SPREAD)), F.lit(slices))
    blocks = placed.select("id", "v", "cell", own.alias("slice")).repartition("slice").sortWithinPartitions("slice", "cell").mapInArrow(
        _pack_data, "slice long, x_ids binary, x_cells binary, x binary")
    groups = asked.repartition(1 + asked.count() // BLOCK, "cell").sortWithinPartitions("cell").mapInArrow(
        partial(_pack_queries, pivots=pivots, radius=radius, near=near, k=k, slices=slices),
        "slice long, q_ids binary, q binary, least binary")
    # packed blocks are far larger than the rows Spark judges them by, so none may be broadcast
    best = groups.join(blocks.hint("merge"), "slice").drop("slice").mapInArrow(
        partial(_solve, pivots=pivots, radius=radius, k=k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
