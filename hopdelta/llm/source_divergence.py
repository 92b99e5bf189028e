"""How far the word use of a language's sources lies apart, in exact integers.

Each source gives every kept term a price from how often it uses it.  Two sources
differ by the sum, over all terms, of their prices' distance.  That sum needs no
list of terms, only how many terms have each pair of counts in the two sources.
These joint tables are products of matrices: in a matrix with a row per term and
a column per (source, count level), each row marks one level of every source, and
its transpose times itself counts, for every pair of columns, the terms that have both.

Terms are cut into blocks of like frequency, whose sources share few levels, and
Spark multiplies the blocks side by side.  Each block prices its joint tables, and
the sums of all blocks add up.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopdelta.session import checkpoint_root

#: For ``bytes.translate`` on UTF-8: A-Z become a-z, and every other ASCII
#: character that is no letter becomes a space.
LETTER_BYTES = bytes(c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in bytes(range(256)).lower())

#: Different terms that a task counts before it passes them on.
HELD_TERMS = 400_000
#: Terms of a block, about; the float32 products stay exact up to 2**24.
BLOCK_TERMS = 1024
#: Columns of one product; wider blocks are multiplied in parts.
PRODUCT_COLUMNS = 2048

COUNTS = "lang string, source string, term string, n long, n_docs long"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents that have it, by language and source.

    Each group also gets a row without a term, so that groups without words stay.
    """
    used: dict[tuple, Counter] = defaultdict(Counter)
    had: dict[tuple, Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in used.items():
            docs, size = had[lang, source], len(terms) + 1
            columns = [[lang] * size, [source] * size, [None, *terms], [0, *terms.values()], [0, *map(docs.get, terms)]]
            types = [pa.string()] * 3 + [pa.int64()] * 2
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["lang", "source", "term", "n", "n_docs"]
            )
        used.clear()
        had.clear()

    for batch in batches:
        for start in range(0, len(batch), 512):
            part = batch.slice(start, 512)
            texts = part["text"].cast(pa.binary()).to_pylist()
            for text, *group in zip(texts, part["lang"].to_pylist(), part["source"].to_pylist(), strict=True):
                terms = text.translate(LETTER_BYTES).split()
                used[tuple(group)].update(terms)
                had[tuple(group)].update(set(terms))
            if sum(map(len, used.values())) > HELD_TERMS:
                yield from counted()
    yield from counted()


def price(n: Column, total: Column, terms: Column, smoothing: int, scale: int) -> Column:
    """One more than the whole part of ``scale`` times the smoothed share of a term, in whole numbers."""
    above = (n + smoothing).cast("decimal(19,0)") * F.lit(scale).cast("decimal(10,0)")
    below = F.greatest(total + smoothing * terms, F.lit(1)).cast("decimal(19,0)")
    return F.call_function("div", above, below) + 1


def priced_joint_tables(block: pa.Table) -> pa.Table:
    """Per pair of sources, the prices' distance summed over the block's terms.

    ``block`` has ``lang, source, term, n, price``: a row for each term that a source
    uses, and one without a term for each source's level 0.
    """
    sources = block["source"].combine_chunks().dictionary_encode()
    source, names = sources.indices.to_numpy(), sources.dictionary
    terms = block["term"].combine_chunks().dictionary_encode()
    term, used = terms.indices.to_numpy(zero_copy_only=False), terms.is_valid().to_numpy(zero_copy_only=False)
    counts, level = np.unique(block["n"].to_numpy(), return_inverse=True)
    columns, first, column = np.unique(source * len(counts) + level, return_index=True, return_inverse=True)
    prices = block["price"].to_numpy()[first].astype(np.float64)
    of = columns // len(counts)
    starts = np.searchsorted(of, np.arange(len(names) + 1))

    marks = np.zeros((len(terms.dictionary), len(columns)), np.float32)
    marks[term[used].astype(int), column[used]] = 1
    # A source's first column is its level 0: the terms that it doesn't use.
    marks[:, starts[:-1]] = 1 - np.add.reduceat(marks, starts[:-1], axis=1)

    cuts = [0]
    for i in range(1, len(names) + 1):
        if i == len(names) or starts[i + 1] - starts[cuts[-1]] > PRODUCT_COLUMNS:
            cuts.append(i)
    parts = [(a, b, slice(starts[a], starts[b])) for a, b in zip(cuts, cuts[1:], strict=False)]
    apart = np.zeros((len(names), len(names)))
    for a, b, rows in parts:
        for c, d, cols in parts:
            if a <= c:
                joint = marks[:, rows].T @ marks[:, cols]
                cost = joint * np.abs(prices[rows, None] - prices[None, cols])
                sums = np.add.reduceat(np.add.reduceat(cost, starts[a:b] - starts[a], axis=0), starts[c:d] - starts[c], axis=1)
                apart[a:b, c:d], apart[c:d, a:b] = sums, sums.T
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table(
        {
            "lang": pa.repeat(block["lang"][0], len(one)),
            "source": names.take(pa.array(one)),
            "item": names.take(pa.array(other)),
            "value": pa.array(apart[one, other].astype(np.int64)),
        }
    )


def audit_sources(
    documents: DataFrame, min_docs: int = 30, smoothing: int = 5, scale: int = 1_000_000_000, top: int = 50
) -> DataFrame:
    """Each source's distance from its language's other sources, and the terms it overuses.

    ``documents`` has ``text``, ``lang`` and ``source``; nulls count as empty, and every
    row is a document.  Terms are runs of letters and non-ASCII characters, A-Z in
    lower case; a language keeps those in at least ``min_docs`` of its documents.  Part
    ``pair`` has all other sources, with 0 where a language keeps no term; part
    ``term`` has the ``top`` terms that the source uses more than the language does.
    Ranks go by value, then by item.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counted = (
        texts.mapInArrow(count_terms, COUNTS)
        .groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
        .checkpoint()
    )
    magnitude = F.floor(4 * F.log2("lang_n")).alias("magnitude")
    kept = (
        counted.where(F.col("term").isNotNull())
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("n_docs"))
        .where(F.col("n_docs") >= min_docs)
        .select("lang", "term", "lang_n", magnitude)
        .checkpoint()
    )
    uses = counted.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n", "magnitude")
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang").agg(F.count("term").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = (
        counted.select("lang", "source")
        .distinct()
        .join(totals, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .na.fill(0)
        .checkpoint()
    )
    sizes = kept.groupBy("lang", "magnitude").agg(F.ceil(F.count("term") / BLOCK_TERMS).alias("blocks"))

    def priced(n: Column, total: str = "total") -> Column:
        return price(n, F.col(total), F.col("terms"), smoothing, scale)

    cut = F.pmod(F.xxhash64("term"), F.col("blocks")).alias("cut")
    used = uses.join(groups, ["lang", "source"]).withColumn("price", priced(F.col("n")))
    block = ["lang", "magnitude", "cut"]
    level = ["source", "term", "n", "price"]
    # Each block needs every source's level 0; a block without terms gives languages without any their pairs.
    blocks = sizes.select("lang", "magnitude", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("cut"))
    none = groups.select("lang", F.lit(-1).cast("bigint").alias("magnitude"), F.lit(0).cast("bigint").alias("cut")).distinct()
    zero = blocks.union(none).join(groups, "lang").select(
        *block, "source", F.lit(None).cast("string").alias("term"), F.lit(0).cast("bigint").alias("n"), priced(F.lit(0)).alias("price")
    )
    levels = used.join(sizes, ["lang", "magnitude"]).select("lang", "magnitude", cut, *level).union(zero)
    pairs = (
        levels.groupBy(*block)
        .applyInArrow(priced_joint_tables, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )
    over = used.select("lang", "source", F.col("term").alias("item"), (F.col("price") - priced(F.col("lang_n"), "lang_total")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))

    terms = ranked(over.where(F.col("value") > 0), "term").where(F.col("rank") <= top)
    return ranked(pairs, "pair").union(terms)
