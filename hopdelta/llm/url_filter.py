"""URLs judged by a list of any size, in built-in column functions only.

An entry of the list is a canonical URL: a host, alone or with a path.  A host alone
covers all its pages, a path that ends in a slash everything below it, and any
other path just that page; each also covers the host's subdomains.  A URL is thus
on the list if one of its prefixes is: a suffix of its host with the start of its
path.

Most prefixes aren't listed.  A blocked Bloom filter of the list drops nearly all of
them where they arise: a prefix looks at a single block of 512 bits, found by a join
that sends the blocks to all tasks.  Their number has a fixed bound, so a longer
list only lets more prefixes pass.  Those that pass meet the list itself in an
exact hash join, which removes the false ones.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopdelta.llm.columns import free_name

#: Words of 64 bits in a block; a prefix sets or tests one bit of each.
LANES = 8
#: Bits of the filter for each entry of the list.
BITS_PER_ENTRY = 16
#: The filter has at most this many blocks: 8 MB of bits.
MAX_BLOCKS = 1 << 17
#: A list of up to this many entries is sent to all tasks.
SMALL_LIST = 100_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to the path, in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, without query and fragment; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def occurrences(text: Column, mark: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit("")))


def listed_entries(spark: SparkSession, tiers: list[dict[str, str]]) -> DataFrame:
    """Short lists of entries with their verdicts, as rows of ``entry, verdict, tier``."""
    rows = [
        F.struct(F.lit(entry).alias("entry"), F.lit(verdict).alias("verdict"), F.lit(tier).alias("tier"))
        for tier, entries in enumerate(tiers)
        for entry, verdict in entries.items()
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def prefixes(host: Column, path: Column, labels: int, slashes: int) -> Column:
    """Every entry that would cover a page, with at most so many host labels and slashes."""

    def up_to(count: Column, most: int) -> Column:
        return F.filter(F.sequence(F.lit(0), F.least(count, F.lit(most))), lambda k: k > 0)

    hosts = F.transform(
        up_to(occurrences(host, ".") + 1, labels), lambda k: F.call_function("substring_index", host, F.lit("."), -k)
    )
    folders = F.transform(
        up_to(occurrences(path, "/"), slashes),
        lambda k: F.concat(F.call_function("substring_index", path, F.lit("/"), k), F.lit("/")),
    )
    paths = F.array_distinct(F.concat(F.array(F.lit(""), path), folders))
    pairs = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))
    return F.when(host != "", pairs)


def lanes(entry: Column) -> list[Column]:
    """One bit for each word of a block."""
    drawn, one = F.xxhash64(entry), F.lit(1).cast("bigint")
    return [
        F.call_function("shiftleft", one, F.shiftrightunsigned(drawn, 6 * lane).bitwiseAND(63).cast("int"))
        for lane in range(LANES)
    ]


def block(entry: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(entry, F.lit("block")), F.lit(blocks))


def bloom_blocks(listed: DataFrame, blocks: int) -> DataFrame:
    """The filter's blocks that hold an entry: ``block`` and its words."""
    bits = listed.select(block(F.col("entry"), blocks).alias("block"), *[b.alias(f"w{i}") for i, b in enumerate(lanes(F.col("entry")))])
    return bits.groupBy("block").agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(LANES)])


def judge_urls(
    pages: DataFrame, listed: DataFrame, url: str = "url", column: str = "judged", max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Add ``column``: a page's ``host`` and ``path``, and the ``entry``, ``verdict`` and ``tier`` that cover it.

    ``listed`` has ``entry``, ``verdict`` and ``tier``.  Of the entries that cover a
    page the lowest tier wins, then the longest entry, then the longest host, then
    the greatest verdict; all three fields are null without any.  Null URLs and URLs
    without ``://`` have an empty host, which no entry covers; null entries cover
    nothing.  All rows stay, repeated ones too, and an existing ``column`` is replaced.
    """
    listed = listed.select("entry", "verdict", "tier").where(F.col("entry").isNotNull())
    entry = F.col("entry")
    size = listed.agg(
        F.count(entry).alias("n"),
        F.coalesce(F.max(occurrences(F.substring_index(entry, "/", 1), ".")), F.lit(0)).alias("dots"),
        F.coalesce(F.max(occurrences(entry, "/")), F.lit(0)).alias("slashes"),
    ).first()
    blocks = min(size["n"] * BITS_PER_ENTRY // (64 * LANES) + 1, max_blocks)

    address = F.struct(url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    host, path = F.col("address.host"), F.col("address.path")
    covering = pages.select(address.alias("address")).select(
        "address", F.explode(prefixes(host, path, size["dots"] + 1, size["slashes"])).alias("entry")
    )
    tests = [F.col(f"w{i}").bitwiseAND(bit) == bit for i, bit in enumerate(lanes(entry))]
    possible = (
        covering.withColumn("block", block(entry, blocks))
        .join(F.broadcast(bloom_blocks(listed, blocks)), "block")
        .where(reduce(lambda a, b: a & b, tests))
        .select("address", "entry")
    )
    exact = possible.join(F.broadcast(listed) if size["n"] <= SMALL_LIST else listed, "entry")
    order = F.struct(-F.col("tier"), F.length("entry"), F.length(F.substring_index(entry, "/", 1)), "verdict")
    found = exact.groupBy("address").agg(F.max_by(F.struct("entry", "verdict", "tier"), order).alias("found"))

    own, theirs, hit = (free_name(pages, name) for name in ("page address", "listed address", "listed entry"))
    judged = pages.withColumn(own, address).join(
        found.select(F.col("address").alias(theirs), F.col("found").alias(hit)), F.col(own) == F.col(theirs), "left"
    )
    fields = [F.col(own)["host"].alias("host"), F.col(own)["path"].alias("path")]
    fields += [F.col(hit)[name].alias(name) for name in ("entry", "verdict", "tier")]
    return judged.withColumn(column, F.struct(*fields)).drop(own, theirs, hit)
