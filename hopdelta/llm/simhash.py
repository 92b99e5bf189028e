"""SimHash near-duplicate detection with one-wildcard segment signatures.

A text's fingerprint has 64 bits: bit *i* is set if it is set in more than half
of the hashes of the text's word shingles.  Texts whose fingerprints differ in
at most ``distance`` bits are linked.

Candidates come from deletion variants.  The fingerprint is cut into so few
segments that, by the pigeonhole principle, one segment of two linked
fingerprints differs in at most one bit.  Each segment is indexed once per bit,
with that bit masked, so such a pair shares at least one masked segment.  An
equality shuffle on the masked segments brings candidates together, where the
whole fingerprints are compared.  Equal fingerprints are one row throughout, and
a group of candidates returns the edges of a spanning forest, never all its
pairs, so a group of copies costs as many links as it has members.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopdelta.llm.columns import bytes_column, free_name
from hopdelta.operators.graph import connected_components
from hopdelta.session import checkpoint_root

BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
BYTE_OFFSETS = np.arange(8) * 256
#: Fingerprints of one group that are compared in one task at once.
BLOCK = 8192


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """The text's SimHash as a signed 64-bit number; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(line, 42)]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = [0, *ends[:-shingle].tolist()]
        digest = xxhash.xxh64_intdigest
        hashes = [digest(line[a:b], 42) for a, b in zip(starts, (ends[shingle - 1 :] - 1).tolist(), strict=True)]
    octets = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
    ones = np.bincount((octets + BYTE_OFFSETS).ravel(), minlength=2048).reshape(8, 256) @ BITS_OF_BYTE
    return int.from_bytes(np.packbits(ones.ravel() * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprint_column(shingle: int = 4):
    """Column function from a text to its fingerprint (see ``fingerprint``)."""
    return bytes_column("bigint", lambda: lambda text: fingerprint(text, shingle))


def masks(distance: int) -> list[tuple[int, int]]:
    """(segment's mask without one of its bits, that bit) for every bit.

    With ``distance // 2 + 1`` segments, one of them holds at most one of
    ``distance`` differing bits.
    """
    segments = distance // 2 + 1
    cuts = [64 * i // segments for i in range(segments + 1)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    return [
        (signed(sum(1 << b for b in range(low, high) if b != bit)), bit)
        for low, high in zip(cuts, cuts[1:], strict=False)
        for bit in range(low, high)
    ]


def linked(left: np.ndarray, right: np.ndarray, distance: int) -> np.ndarray:
    return np.bitwise_count(left[:, None] ^ right[None]) <= distance


def forest(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Edges that connect the distinct fingerprints exactly as all their links do."""
    if len(prints) <= 64 and linked(prints, prints, distance).sum() == len(prints):
        return []
    edges, rest = [], prints
    while len(rest):
        root, reached, rest = rest[0], rest[:1], rest[1:]
        while len(reached) and len(rest):
            step = max(1, 4_000_000 // len(rest))
            near = np.zeros(len(rest), bool)
            for i in range(0, len(reached), step):
                near |= linked(reached[i : i + step], rest, distance).any(0)
            reached, rest = rest[near], rest[~near]
            edges += [(int(root), int(x)) for x in reached]
    return edges


def forests_of_groups(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Spanning edges of each group in a stream of (group, print) sorted by group."""
    names = ["src", "dst"]

    def edges_of(groups: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
        sizes = np.diff(np.append(starts, len(groups)))
        pairs = starts[sizes == 2]
        near = np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= distance
        found = [np.stack([prints[pairs[near]], prints[pairs[near] + 1]], 1)]
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
            if edges := forest(prints[start : start + size], distance):
                found.append(np.array(edges, np.uint64))
        both = np.concatenate(found).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names)

    groups, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in batches:
        groups = np.concatenate([groups, batch.column("group").to_numpy()])
        prints = np.concatenate([prints, batch.column("print").to_numpy().view(np.uint64)])
        borders = np.flatnonzero(groups[1:] != groups[:-1])
        if len(borders):
            cut = borders[-1] + 1
            yield edges_of(groups[:cut], prints[:cut])
            groups, prints = groups[cut:], prints[cut:]
    if len(groups):
        yield edges_of(groups, prints)


def fingerprint_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Edges (src, dst) that connect distinct fingerprints as all their links do.

    ``prints`` has one distinct ``print`` per row.  A group larger than a block
    is dealt out: every pair of its blocks is compared in a group of its own.
    """
    variants = prints.select(
        "print",
        F.explode(
            F.array(*[F.xxhash64(F.col("print").bitwiseAND(F.lit(mask)), F.lit(bit)) for mask, bit in masks(distance)])
        ).alias("group"),
    )
    size = F.count(F.lit(1)).over(Window.partitionBy("group"))
    blocks = F.ceil(F.col("size") / BLOCK)
    block = F.pmod(F.xxhash64("print"), blocks)
    candidates = (
        variants.withColumn("size", size)
        .where("size > 1")
        .withColumn("block", block)
        .select(
            "print",
            F.explode(
                F.transform(
                    F.sequence(F.lit(0).cast("bigint"), blocks - 1),
                    lambda other: F.xxhash64("group", F.least("block", other), F.greatest("block", other)),
                )
            ).alias("group"),
        )
    )
    return (
        candidates.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(lambda batches: forests_of_groups(batches, distance), "src bigint, dst bigint")
        .distinct()
    )


def near_duplicate_groups(
    documents: DataFrame, key: str, text: str, shingle: int, distance: int
) -> tuple[DataFrame, DataFrame]:
    """Every row's (key, hash, print), and every print's group and first row.

    A row is named by its key and the hash of its text; ``first`` is the group's
    smallest (key is null, key, hash).  The fingerprints are checkpointed, so
    texts are read once, and components are found among the distinct
    fingerprints that have a link at all.
    """
    checkpoint_root(documents.sparkSession)
    rows = documents.select(
        F.col(key).alias("key"), F.xxhash64(text).alias("hash"), fingerprint_column(shingle)(F.col(text)).alias("print")
    ).checkpoint()
    prints = rows.groupBy("print").agg(F.min(F.struct(F.isnull("key").alias("no_key"), "key", "hash")).alias("first"))
    links = fingerprint_links(prints.select("print"), distance).checkpoint()
    ends = links.select(F.explode(F.array("src", "dst")).alias("print")).distinct()
    groups = connected_components(links, ends, node="print").select("print", F.col("component").alias("group"))
    grouped = prints.join(groups, "print", "left").withColumn("group", F.coalesce("group", "print"))
    firsts = grouped.groupBy("group").agg(F.min("first").alias("first"))
    return rows, grouped.select("print", "group").join(firsts, "group")


def near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """``key``, ``fingerprint`` and ``component`` of every document.

    ``component`` is the smallest key reachable over links, the row's own
    included.  Null, empty and blank texts have fingerprint 0 and are linked like
    any other; repeated rows stay repeated; a component is null only if all its
    keys are.  Other columns of the documents are not returned.
    """
    rows, groups = near_duplicate_groups(documents, key, text, shingle, distance)
    return rows.join(groups, "print").select(
        F.col("key").alias(key), F.col("print").alias("fingerprint"), F.col("first.key").alias("component")
    )


def keep_first_of_each(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest key.

    Of different texts under this key, the one with the smallest hash stays, and
    of rows that repeat key and text any one.  The columns are those of
    ``documents``.
    """
    _, groups = near_duplicate_groups(documents, key, text, shingle, distance)
    firsts = groups.select("first.key", "first.hash").distinct()
    hashed = free_name(documents, "text hash")
    named = documents.withColumn(hashed, F.xxhash64(text))
    same = named[key].eqNullSafe(firsts["key"]) & (named[hashed] == firsts["hash"])
    kept = named.join(firsts, same, "left_semi").dropDuplicates([key, hashed])
    return kept.select(documents.columns)
