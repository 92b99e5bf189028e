"""Exact order statistics per group that stay correct and balanced under skew.

A link-bin can hold a large share of all samples, so no step may gather one
group's values in one task.  Ranks are found in two levels:

1. Values are counted per ``(group, bucket, value)``, combined map-side.  The
   bucket is a coarse, order-preserving key of the value (:func:`value_bucket`).
2. Bucket totals per group are ordered by a window.  A group has a bounded
   number of buckets whatever its size, so this window stays small; it gives
   each bucket the rank of its first value.
3. Values are ranked inside their own ``(group, bucket)`` only.  Order
   statistics first join the counts to the few buckets that hold a wanted rank,
   and rank no other values.

A hot group is thus spread over as many tasks as it has buckets, and the
largest sort is one bucket's distinct values.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopdelta.functions.columns import median_of_sorted

BUCKET = "_bucket"

#: Groups of more values than this are never gathered; see :func:`small_group_order_stats`.
LARGE_GROUP = 10_000

#: Buckets per doubling of ``1 + |v| / QUANTUM``: each bucket spans about
#: 0.27 % of its values (2.7 µs at 1 ms).
BUCKETS_PER_OCTAVE = 256

#: Below this magnitude buckets are linear (1 µs for values in ms).
QUANTUM = 1e-3

#: Upper bound of the scaled log of a finite double (about 1,035 octaves),
#: also the bucket of infinities and NaN.  A group has at most
#: ``2 * CAP + 2`` buckets.
CAP = 1035 * BUCKETS_PER_OCTAVE


def value_bucket(v: Column) -> Column:
    """Coarse key of a double that never decreases as the value grows.

    ``log1p``, scaling by a positive constant and ``floor`` all keep order,
    so every value of a lower bucket sorts before every value of a higher
    one, ties included.  Negative values mirror positive ones below zero;
    NaN sorts last as in Spark, null first.
    """
    scaled = F.least(F.log1p(F.abs(v) / F.lit(QUANTUM)) * F.lit(BUCKETS_PER_OCTAVE / math.log(2.0)), F.lit(float(CAP)))
    up = F.floor(scaled)
    signed = F.when(v >= F.lit(0.0), up).otherwise(F.lit(-1) - up)
    return F.coalesce(signed, F.lit(-CAP - 2)).cast("bigint")


def value_counts(df: DataFrame, keys: list[str], value: str, weight: str | None = None) -> DataFrame:
    """Occurrences of each value per group: ``keys, value, cnt``; combined map-side.

    With ``weight``, rows already carry counts and these are summed.
    """
    cnt = F.sum(weight).cast("bigint") if weight else F.count(F.lit(1))
    return df.groupBy(*keys, value).agg(cnt.alias("cnt"))


def bucketed_counts(df: DataFrame, keys: list[str], value: str, weight: str | None = None) -> DataFrame:
    """``keys, _bucket, value, cnt``: value counts tagged with their bucket."""
    cnt = F.sum(weight).cast("bigint") if weight else F.count(F.lit(1))
    return df.groupBy(*keys, value_bucket(F.col(value)).alias(BUCKET), value).agg(cnt.alias("cnt"))


def bucket_offsets(counted: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group and bucket: ``bcnt`` values, ``before`` (rank of its first value), ``n``, ``lo``, ``hi``."""
    per_bucket = counted.groupBy(*keys, BUCKET).agg(
        F.sum("cnt").alias("bcnt"), F.min(value).alias("lo"), F.max(value).alias("hi")
    )
    ordered = Window.partitionBy(*keys).orderBy(BUCKET)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return per_bucket.select(
        *keys,
        BUCKET,
        "bcnt",
        (F.sum("bcnt").over(running) - F.col("bcnt")).alias("before"),
        F.sum("bcnt").over(whole).alias("n"),
        "lo",
        "hi",
    )


def _ranked_in_buckets(counted: DataFrame, buckets: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Rows of ``counted`` in the buckets listed by ``buckets``, with their rank range.

    ``buckets`` holds ``keys, _bucket, before, n``.  The join keeps the values of
    these buckets only, so no others are ranked; while the list of buckets is small
    Spark sends it to the values, which then stay where they are.  Groups with null
    keys are kept.  Output columns: ``keys, value, cnt, first_rank, last_rank, n``.
    """
    place = [*keys, BUCKET]
    listed = buckets.select(*[F.col(c).alias(f"_of_{c}") for c in place], "before", "n")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in place])
    running = Window.partitionBy(*place).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = F.col("before") + F.sum("cnt").over(running)
    return counted.join(listed, same).select(
        *keys,
        value,
        "cnt",
        (upto - F.col("cnt")).alias("first_rank"),
        (upto - F.lit(1)).alias("last_rank"),
        "n",
    )


def value_ranks(df: DataFrame, keys: list[str], value: str, weight: str | None = None) -> DataFrame:
    """Distinct values per group with the 0-based rank range each one covers.

    Columns: ``keys, value, cnt, first_rank, last_rank, n``.
    """
    counted = bucketed_counts(df, keys, value, weight)
    offsets = bucket_offsets(counted, keys, value).select(*keys, BUCKET, "before", "n")
    return _ranked_in_buckets(counted, offsets, keys, value)


def pick_rank(value: str, rank: Column) -> Column:
    """Aggregate picking the value whose rank range holds ``rank``."""
    hit = (rank >= F.col("first_rank")) & (rank <= F.col("last_rank"))
    return F.max(F.when(hit, F.col(value)))


def exact_order_stats(
    df: DataFrame,
    keys: list[str],
    value: str,
    ranks: Mapping[str, Callable[[Column], Column]],
    median: str | None = "median",
    minimum: str | None = None,
    maximum: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Per group: ``n``, the exact median and the values at the given 0-based ranks.

    ``ranks`` maps an output name to a function of ``n`` giving a rank.  The
    median is the middle value, or the mean of the two middle values.
    ``minimum`` and ``maximum`` name optional columns for the extremes.  Every
    group appears once; a rank outside ``[0, n)`` gives null.
    """
    counted = bucketed_counts(df, keys, value, weight)
    offsets = bucket_offsets(counted, keys, value)
    n = F.col("n")
    wanted: dict[str, Column] = {}
    if median:
        wanted["_m1"] = F.floor((n - F.lit(1)) / F.lit(2))
        wanted["_m2"] = F.floor(n / F.lit(2))
    wanted.update({name: fn(n) for name, fn in ranks.items()})

    none = F.lit(None).cast("bigint")
    vtype = counted.schema[value].dataType
    groups = offsets.select(
        *keys, F.lit(None).cast(vtype).alias(value), none.alias("first_rank"), none.alias("last_rank"),
        "n", "lo", "hi",
    )
    if wanted:
        holds = [(r >= F.col("before")) & (r < F.col("before") + F.col("bcnt")) for r in wanted.values()]
        targets = offsets.where(reduce(lambda a, b: a | b, holds)).select(*keys, BUCKET, "before", "n")
        ranked = _ranked_in_buckets(counted, targets, keys, value).select(
            *keys, value, "first_rank", "last_rank", "n",
            F.lit(None).cast(vtype).alias("lo"), F.lit(None).cast(vtype).alias("hi"),
        )
        groups = groups.unionByName(ranked)
    aggs = [F.max("n").alias("n")]
    if minimum:
        aggs.append(F.min("lo").alias(minimum))
    if maximum:
        aggs.append(F.max("hi").alias(maximum))
    aggs += [pick_rank(value, r).alias(name) for name, r in wanted.items()]
    out = groups.groupBy(*keys).agg(*aggs)
    if median:
        odd = F.pmod(F.col("n"), F.lit(2)) == 1
        mid = F.when(odd, F.col("_m2")).otherwise((F.col("_m1") + F.col("_m2")) / F.lit(2.0))
        out = out.withColumn(median, mid).drop("_m1", "_m2")
    return out


def small_group_order_stats(
    df: DataFrame, keys: list[str], value: str, ranks: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """:func:`exact_order_stats` for data whose groups are mostly small; values must not be null.

    A small group is sorted as one array, which takes a single shuffle.  The groups of more
    than ``LARGE_GROUP`` values are few, so their keys are sent to all tasks; their values
    go through buckets and stay spread.
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    large = F.broadcast(sizes.where(F.col("n") > F.lit(LARGE_GROUP)).select(*keys))
    small = df.join(large, keys, "left_anti")
    arrays = small.groupBy(*keys).agg(F.sort_array(F.collect_list(value)).alias("_values"))
    n = F.size("_values").cast("bigint")
    stats = arrays.select(
        *keys,
        n.alias("n"),
        *[F.get("_values", fn(n).cast("int")).alias(name) for name, fn in ranks.items()],
        median_of_sorted(F.col("_values")).alias("median"),
    )
    return stats.unionByName(exact_order_stats(df.join(large, keys, "left_semi"), keys, value, ranks))
