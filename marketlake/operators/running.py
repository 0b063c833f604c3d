"""Running totals over long ordered groups, in two levels.

A window over a whole group (every trade of a symbol, say) puts the group in
one task. Here each group is cut into buckets (UTC days): the running total
inside a bucket is a window over that bucket only, and the total of all
earlier buckets comes from a small table of bucket sums, one row per group
and bucket, whose own window is bounded by the number of buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import cut_lineage


def running_sum(df: DataFrame, part: Sequence[str], bucket: str, order: Sequence[str | Column],
                sums: Mapping[str, str]) -> DataFrame:
    """Adds, for each ``out: value`` in ``sums``, the inclusive running sum of
    ``value`` per ``part`` in the order (bucket, *order). Bucket order must agree
    with the row order.

    The input appears twice in the plan (rows and bucket totals); callers that
    chain several levels materialise between them.
    """
    inside = Window.partitionBy(*part, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    totals = df.groupBy(*part, bucket).agg(*[F.sum(v).alias(f"__t_{o}") for o, v in sums.items()])
    earlier = Window.partitionBy(*part).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, bucket, *[F.coalesce(F.sum(f"__t_{o}").over(earlier), F.lit(0)).alias(f"__o_{o}")
                                            for o in sums])
    joined = df.join(offsets, [*part, bucket])
    return joined.select("*", *[(F.col(f"__o_{o}") + F.sum(v).over(inside)).alias(o) for o, v in sums.items()]).drop(
        *[f"__o_{o}" for o in sums])


def running_recurrence(df: DataFrame, part: Sequence[str], bucket: str, order: Sequence[str], keep: str, add: str,
                       out: str) -> DataFrame:
    """Adds ``out``, the value before each row of ``x' = keep * x + add``, which starts at 0
    in every ``part`` and follows the order (bucket, *order).

    A row turns the value at the start of its bucket into ``scale * start + shift``. Each
    bucket is walked once for these two, then the few buckets of a part for their starts.
    """
    def walk(rows: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
        def steps(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values(list(by))
            scale, shift, scales, shifts = 1.0, 0.0, [], []
            for k, a in zip(group[keep], group[add], strict=True):
                scales.append(scale)
                shifts.append(shift)
                scale, shift = k * scale, k * shift + a
            return group.assign(__scale=scales, __shift=shifts)

        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
        return rows.groupBy(*keys).applyInPandas(steps, f"{schema}, __scale double, __shift double")

    inside = cut_lineage(walk(df, [*part, bucket], order))
    last = F.max_by(F.struct(keep, add, "__scale", "__shift"), F.struct(*order))
    totals = inside.groupBy(*part, bucket).agg(last.alias("v")).select(
        *part, bucket, (F.col(f"v.{keep}") * F.col("v.__scale")).alias(keep),
        (F.col(f"v.{keep}") * F.col("v.__shift") + F.col(f"v.{add}")).alias(add))
    starts = walk(totals, part, [bucket]).select(*part, bucket, F.col("__shift").alias("__start"))
    return inside.join(starts, [*part, bucket]).select(
        *df.columns, (F.col("__scale") * F.col("__start") + F.col("__shift")).alias(out))
