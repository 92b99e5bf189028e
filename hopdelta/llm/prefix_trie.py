"""The trie of conversation prefixes, with sums over every subtree.

Conversations that start with the same turns share the tokens of these turns, if a
trainer or a cache keeps each prefix once.  Every distinct prefix is a node, known
by a digest of its turns.  What a node's own members tell (how many, the smallest)
is a grouping; what its subtree tells goes through a node table:

A shard's digests get slots by a minimal perfect hash, so counts, parents' slots and
sums are flat numpy arrays without gaps.  Sums move from each depth to the one
above it through the parents' slots.  A slot keeps its digest, so a digest that isn't in
the shard is told from one that is.

A subtree lies in one shard as long as it is small; the few nodes above these
subtrees have a table of their own, whose size has a fixed bound, and take the
subtrees' sums over.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopdelta.session import checkpoint_root

TURNS = "array<struct<digest:binary,size:bigint>>"
PREFIXES = (
    "conv_id long, digest binary, parent binary, depth long, size long, below long, top binary, above_shards boolean, ends boolean"
)
#: Digest of the root, the prefix without turns.
ROOT = bytes(16)
#: At most so many nodes lie above the subtrees that are dealt to shards.
TOP_NODES = 4096
#: Shards of a small table, and the turns for each of which a larger one gets another.
SHARDS, SHARD_TURNS = 64, 500_000
#: Ids that are joined to one text before they are hashed in order.
IDS_PER_TEXT = 10_000


def gather_turns(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` in order: a digest of role and text, and the text's UTF-8 bytes.

    Turns without a number come first, turns of equal number in the order of role and
    text.  Null roles and texts count as empty; rows without ``conv_id`` belong to none.
    """
    said = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = conversations.where(F.col("conv_id").isNotNull()).select("conv_id", said.alias("t"))

    def digested(t: Column) -> Column:
        whole = F.sha2(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]), 256)
        size = F.octet_length(t["text"]).cast("bigint")
        return F.struct(F.unhex(F.substring(whole, 1, 32)).alias("digest"), size.alias("size"))

    turns = F.transform(F.sort_array(F.collect_list("t")), digested).cast(TURNS)
    return rows.groupBy("conv_id").agg(turns.alias("turns"))


def list_prefixes(top: frozenset[bytes] = frozenset()):
    """Arrow function from conversations to their prefixes, the root included.

    ``below`` is what a conversation adds to the size of a prefix's subtree at most.  Column
    ``top`` is the highest prefix that isn't in the set ``top``, and null for those in it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in PREFIXES.split(", ")]
        types = [pa.int64(), pa.binary(), pa.binary(), *[pa.int64()] * 3, pa.binary(), pa.bool_(), pa.bool_()]
        for batch in batches:
            rows: list[tuple] = []
            for conv, turns in zip(batch["conv_id"].to_pylist(), batch["turns"].to_pylist(), strict=True):
                here, above, size, unit = ROOT, None, 0, None
                for depth in range(len(turns) + 1):
                    if depth:
                        above, size = here, turns[depth - 1]["size"]
                        here = hashlib.blake2b(above + turns[depth - 1]["digest"], digest_size=16).digest()
                    if unit is None and here not in top:
                        unit = here
                    rows.append((conv, here, above, depth, size, len(turns) - depth + 1, unit, unit is None, depth == len(turns)))
                if len(rows) > 50_000:
                    yield _batch(rows, names, types)
                    rows = []
            yield _batch(rows, names, types)

    return run


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


class SlotTable:
    """A minimal perfect hash of distinct 16-byte keys: each has a slot below their number.

    Each level hashes the keys left over to twice as many places.  Keys alone at their
    place get the next slots, in the order of the places; the others go on.
    """

    def __init__(self, keys: np.ndarray):
        self.keys, self.levels, left, taken = np.empty_like(keys), [], keys, 0
        while len(left):
            place = self._places(left, len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            slots = np.where(alone, taken + np.cumsum(alone) - 1, -1)
            self.levels.append(slots)
            won = slots[place]
            self.keys[won[won >= 0]] = left[won >= 0]
            left, taken = left[won < 0], taken + int(alone.sum())

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys[:, 0] ^ (keys[:, 1] * np.uint64(2 * level + 1))) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot, or -1 for a key that isn't in the table."""
        found, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for level, slots in enumerate(self.levels):
            won = slots[self._places(keys[open_], level, len(slots))]
            found[open_[won >= 0]] = won[won >= 0]
            open_ = open_[won < 0]
        wrong = found >= 0
        wrong[wrong] = (self.keys[found[wrong]] != keys[wrong]).any(1)
        found[wrong] = -1
        return found


SUMS = ["n_children", "n_leaves", "saved"]
TREE = (
    "digest binary, parent binary, depth long, conv_id long, n_convs long, size long, "
    "parent_conv_id long, n_children long, n_leaves long, saved long"
)


def _keys(digests: pa.Array) -> np.ndarray:
    """Digests as pairs of numbers; null ones as a pair that no digest has."""
    filled = digests.combine_chunks().fill_null(b"\xff" * 16)
    return np.frombuffer(b"".join(filled.to_pylist()), np.uint64).reshape(-1, 2)


def sum_subtrees(nodes: pa.Table) -> pa.Table:
    """Sums over each node's subtree, from the nodes of one table.

    ``nodes`` has each digest once.  ``n_children``, ``n_leaves`` and ``saved`` hold what
    subtrees outside the table bring in.
    """
    keys = _keys(nodes["digest"])
    table = SlotTable(keys)
    slot, above = table.slots(keys), table.slots(_keys(nodes["parent"]))
    order = np.argsort(slot)
    nodes, parent = nodes.take(pa.array(order)), above[order]
    depth, conv, n, size, children, leaves, saved = (
        nodes[c].to_numpy().copy() for c in ("depth", "conv_id", "n_convs", "size", *SUMS)
    )
    np.add.at(children, parent[parent >= 0], 1)
    leaves += children == 0
    saved += (n - 1) * size
    by_depth = np.argsort(-depth, kind="stable")
    for level in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
        inner = level[parent[level] >= 0]
        np.add.at(leaves, parent[inner], leaves[inner])
        np.add.at(saved, parent[inner], saved[inner])
    columns = [nodes[c] for c in ("digest", "parent", "depth", "conv_id", "n_convs", "size")]
    columns += [pa.array(conv[parent], mask=parent < 0), *map(pa.array, (children, leaves, saved))]
    return pa.table(columns, [field.split()[0] for field in TREE.split(", ")])


def hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each digest's texts joined by commas; rows come sorted by digest and place."""
    names, types = ["digest", "ends_sha256"], [pa.binary(), pa.string()]
    now, state = None, hashlib.sha256()
    for batch in batches:
        done = []
        for digest, ids in zip(batch["digest"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if digest == now:
                state.update(b",")
            else:
                done.append((now, state.hexdigest()))
                now, state = digest, hashlib.sha256()
            state.update(ids.encode())
        yield _batch([d for d in done if d[0] is not None], names, types)
    yield _batch([(now, state.hexdigest())] if now is not None else [], names, types)


def digest_ends(prefixes: DataFrame) -> DataFrame:
    """Per prefix at which conversations end: the SHA-256 of their ids, ascending, comma-joined.

    Many equal conversations end at one prefix.  Their ids are joined to texts in
    ranges of ids first, so that one task only has to hash these texts in order.
    """
    part = F.floor(F.col("conv_id") / IDS_PER_TEXT).alias("part")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    texts = prefixes.where("ends").groupBy("digest", part).agg(ids.alias("ids"))
    ordered = texts.repartition("digest").sortWithinPartitions("digest", "part")
    return ordered.select("digest", "ids").mapInArrow(hash_in_order, "digest binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, top_nodes: int = TOP_NODES) -> DataFrame:
    """Every distinct prefix of the conversations, with its members and its subtree's sums.

    ``turns`` has a row per conversation as ``gather_turns`` gives it; ``conv_id`` is a whole
    number and occurs once, and conversations may have no turns.  Columns: the
    smallest member's ``conv_id``, ``depth``, ``parent_conv_id`` (null for the root),
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved`` (UTF-8 bytes of last turns that equal
    prefixes needn't repeat) and ``ends_sha256`` (over the members that end there).
    No conversations give no rows.
    """
    checkpoint_root(turns.sparkSession)
    turns = turns.select("conv_id", "turns").checkpoint()
    length = F.size("turns").cast("bigint") + 1
    size = turns.agg(F.sum(length).alias("rows"), F.sum(length * (length + 1) / 2).alias("below")).first()
    shards = SHARDS + (size["rows"] or 0) // SHARD_TURNS
    # The sizes of all prefixes add up to the total, so fewer than ``top_nodes`` are above the limit.
    sizes = turns.mapInArrow(list_prefixes(), PREFIXES).groupBy("digest").agg(F.sum("below").alias("below"))
    large = sizes.where(F.col("below") > (size["below"] or 0) / top_nodes)
    top = frozenset(bytes(r["digest"]) for r in large.select("digest").collect())

    prefixes = turns.mapInArrow(list_prefixes(top), PREFIXES)
    own = ["digest", "parent", "depth", "size", "above_shards", F.pmod(F.xxhash64("top"), F.lit(shards)).alias("shard")]
    nodes = prefixes.groupBy(*own).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).checkpoint()
    none = {name: F.lit(0).cast("bigint") for name in SUMS}
    dealt = nodes.where(~F.col("above_shards")).withColumns(none)
    low = dealt.groupBy("shard").applyInArrow(sum_subtrees, TREE).checkpoint()

    brought = (
        low.where(F.col("parent_conv_id").isNull() & F.col("parent").isNotNull())
        .groupBy(F.col("parent").alias("digest"))
        .agg(F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    )
    few = nodes.where("above_shards").join(brought, "digest", "left").na.fill(0, SUMS)
    high = few.groupBy("above_shards").applyInArrow(sum_subtrees, TREE).checkpoint()

    above = high.select(F.col("digest").alias("parent"), F.col("conv_id").alias("above"))
    joined = low.join(F.broadcast(above), "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    tree = high.unionByName(joined.drop("above")).join(digest_ends(prefixes), "digest", "left")
    return tree.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
