"""Distances between sources against a plain sum over all terms.  All texts are made up."""

import os
import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from hopdelta.llm import jobs, reference_sql, source_divergence

DOCS = "text string, lang string, source string, term long"


def plain(rows, min_docs, top):
    used, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups[lang].add(source)
        used[lang, source].update(terms)
        used[lang, None].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        total = {s: sum(used[lang, s][t] for t in kept) for s in [*sources, None]}
        price = {(s, t): 1 + 10**9 * (used[lang, s][t] + 5) // (total[s] + 5 * len(kept)) for s in total for t in kept}
        for s in sources:
            pairs = [(sum(abs(price[s, t] - price[o, t]) for t in kept), o) for o in sources - {s}]
            terms = [(price[s, t] - price[None, t], t) for t in kept if used[lang, s][t] and price[s, t] > price[None, t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out += [(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("block,columns,held", [(1024, 2048, 400_000), (7, 5, 10)])
def test_distances_match_a_plain_sum(spark, monkeypatch, block, columns, held):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", block)
    monkeypatch.setattr(source_divergence, "PRODUCT_COLUMNS", columns)
    monkeypatch.setattr(source_divergence, "HELD_TERMS", held)
    r = random.Random(3)
    words = ["a", "B", "cd", "é", "Été", "x9y", "-", "梦", *(f"w{chr(97 + i)}" for i in range(20))]
    text = lambda: " ".join(r.choice(words[: r.randint(1, len(words))]) for _ in range(r.randint(0, 30)))
    rows = [(text(), r.choice(["en", "de", None]), r.choice(["s1", "s2", "s3", "", None]), i) for i in range(300)]
    rows += [(None, "en", "silent", 1), ("", "xx", "one", 1), ("rare word", "xx", "two", 1), *[("copy of it", "en", "s1", 1)] * 40]
    rows.append(("over and over " * 20_000, "en", "s2", 2))
    got = source_divergence.audit_sources(spark.createDataFrame(rows, DOCS), min_docs=8, top=5)
    assert sorted(map(tuple, got.collect())) == plain(rows, 8, 5)


def test_no_documents_give_no_rows(spark):
    assert source_divergence.audit_sources(spark.createDataFrame([], DOCS)).isEmpty()


def test_source_divergences_match_sql(spark, data_root):
    folder = f"{data_root}/{os.environ.get('HOPDELTA_TEST_FOLDER', 'sf0.01')}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    want = con.execute(reference_sql.SOURCE_DIVERGENCES).fetchall()
    assert sorted(want) == sorted(map(tuple, jobs.source_divergences(spark, folder).collect()))
