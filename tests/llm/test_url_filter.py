"""Verdicts of URLs against a plain search of the whole list.  All URLs are made up."""

import os
import random

import duckdb
from pyspark.sql import functions as F

from hopdelta.llm import jobs, reference_sql, url_filter


def plain(url, listed):
    """(host, path, entry, verdict, tier) by holding every entry against the URL."""
    _, found, rest = (url or "").partition("://")
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host, path = rest[:end].lower() if found else "", rest[end:].split("?")[0].split("#")[0] if found else ""
    fits = []
    for entry, verdict, tier in listed:
        if entry is None:
            continue
        site, slash, folder = entry.partition("/")
        inside = path.startswith(slash + folder) if entry.endswith("/") else path == slash + folder
        if host and (host == site or host.endswith("." + site)) and (inside or not slash):
            fits.append((-tier, len(entry), len(site), verdict, entry))
    best = max(fits, default=None)
    return (host, path) + ((best[4], best[3], -best[0]) if best else (None, None, None))


def test_verdicts_match_a_plain_search(spark):
    r = random.Random(5)
    part = lambda chars, n: "".join(r.choice(chars) for _ in range(r.randint(0, n)))
    urls = [f"{r.choice(['http', 'x'])}{r.choice(['://', '://', ':'])}{part('ab..C', 6)}{part('//ab?#', 8)}" for _ in range(600)]
    urls += [None, "", "://", "http://a/" + "a/" * 20_000, urls[0], urls[0]]
    listed = [(part("ab.", 4) + part("//ab", 5), r.choice(["allow", "block"]), r.randint(0, 1)) for _ in range(150)]
    listed += [(None, "block", 0), listed[0]]
    pages = spark.createDataFrame([(u, i, "x") for i, u in enumerate(urls)], "url string, host long, `page address` string")
    entries = spark.createDataFrame(listed, "entry string, verdict string, tier int")
    for blocks in (1, url_filter.MAX_BLOCKS):
        rows = url_filter.judge_urls(pages, entries, max_blocks=blocks).orderBy("host").collect()
        assert [tuple(row.judged) for row in rows] == [plain(u, listed) for u in urls]
    assert sum(row.judged.entry is not None for row in rows) > 50


def test_empty_lists_and_tables(spark):
    pages = spark.createDataFrame([("http://a.b/c",)], "url string")
    entries = spark.createDataFrame([], "entry string, verdict string, tier int")
    assert url_filter.judge_urls(pages, entries).first().judged == ("a.b", "/c", None, None, None)
    assert url_filter.judge_urls(pages.limit(0), entries).isEmpty()


def test_the_filter_knows_every_entry_and_few_others(spark):
    known = spark.range(20_000).select(F.concat(F.lit("site"), F.col("id").cast("string")).alias("entry"))
    other = known.select(F.concat("entry", F.lit("x")).alias("entry"))
    blocks = 20_000 * url_filter.BITS_PER_ENTRY // 512
    table = url_filter.bloom_blocks(known, blocks)
    fits = " AND ".join(f"(w{i} & b{i}) = b{i}" for i in range(url_filter.LANES))

    def passing(entries):
        bits = [bit.alias(f"b{i}") for i, bit in enumerate(url_filter.lanes(F.col("entry")))]
        return entries.select(url_filter.block(F.col("entry"), blocks).alias("block"), *bits).join(table, "block").where(fits).count()

    assert passing(known) == 20_000 and passing(other) < 200


def test_page_verdicts_match_sql(spark, data_root):
    folder = f"{data_root}/{os.environ.get('HOPDELTA_TEST_FOLDER', 'sf0.01')}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM '{folder}/pages.parquet'")
    want = con.execute(reference_sql.URL_VERDICTS).fetchall()
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in jobs.url_verdicts(spark, folder).collect())
