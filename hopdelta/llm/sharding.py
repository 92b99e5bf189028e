"""Sharding by weighted rendezvous hashing, in built-in column functions only.

Every shard draws a number from the hash of (record key, shard) and the shard
with the best draw takes the record.  A shard's draws don't depend on the other
shards, so a new shard takes over just the records it wins, a removed one gives
away just its own, and all others stay where they are.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of a record key; ``weights`` has a positive weight per shard.

    Each shard's expected share of the keys is its share of the total weight.
    Keys are compared as text; all null keys go to one shard, and equal keys
    always to the same one.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("every shard needs a positive weight")
    text = F.coalesce(key.cast("string"), F.lit(""))

    def draw(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(text, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(-shard).alias("shard"))

    return -F.array_max(F.array(*[draw(s, w) for s, w in sorted(weights.items())]))["shard"]


def number_rows(rows: DataFrame, group: str, slot: str = "slot", chunks: int = 1024) -> DataFrame:
    """Number each group's rows from 0 without gaps, in column ``slot``.

    Rows are dealt to ``chunks`` chunks of their group by the hash of all their
    columns, numbered inside their chunk, and moved up by the rows of the chunks
    before, so that no task sorts a whole group.  Pass narrow rows.
    """
    columns = [c for c in rows.columns if c != slot]
    dealt = rows.select(*columns, F.pmod(F.xxhash64(*columns), F.lit(chunks)).alias("slot chunk"))
    place = [group, "slot chunk"]
    before = F.sum("n").over(Window.partitionBy(group).orderBy("slot chunk")) - F.col("n")
    sizes = dealt.groupBy(place).agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.select(*[F.col(c).alias(f"{c} of offset") for c in place], before.alias("slots before"))
    same = F.lit(True)
    for c in place:
        same &= F.col(c).eqNullSafe(F.col(f"{c} of offset"))
    inside = F.row_number().over(Window.partitionBy(place).orderBy(*[c for c in columns if c != group]))
    numbered = dealt.withColumn("slot inside", inside).join(offsets, same)
    return numbered.select(*columns, (F.col("slots before") + F.col("slot inside") - 1).alias(slot))
