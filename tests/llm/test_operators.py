"""Operators on small DataFrames, with odd rows.  All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

from hopdelta.llm import (
    chat,
    decision_list,
    decontamination,
    jobs,
    license_scan,
    page_text,
    personal_data,
    quality_model,
    sharding,
    simhash,
)
from hopdelta.llm.text_statistics import statistics_column

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def odd(spark):
    """Null and repeated keys, null, empty, blank and long texts, repeated rows."""
    long = "over and over " * 20_000
    texts = [(1, "a b c d e"), (1, "a b c d e"), (1, "other words"), (None, "x"), (2, None), (3, ""), (4, " \n "), (5, long)]
    return spark.createDataFrame([(k, t, None, "s", len(t or "")) for k, t in texts], DOCS)


def test_operators_keep_odd_rows_and_clashing_columns(spark, odd):
    clash = odd.withColumns({"findings": F.lit(1), "personal_data": F.lit(1), "score": F.lit(1)})
    bench = spark.createDataFrame([(1, "b c d"), (2, None), (None, "a")], "item_id long, text string")
    found = decontamination.find_benchmark(clash, bench, length=3)
    assert found.count() == 8 and found.where("size(findings.runs) > 0").count() == 2
    assert personal_data.find_personal_data(clash).where("size(personal_data) = 0").count() == 8
    assert personal_data.mask_personal_data(clash).exceptAll(clash).isEmpty()
    assert odd.select(license_scan.license_column()("text").alias("f")).where("f.n_base = 0").count() == 8
    assert odd.select(statistics_column()("text").alias("s")).where("s.n_words = 0").count() == 3


def test_operators_on_empty_tables(spark, odd):
    none = odd.limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert decontamination.find_benchmark(none, bench).isEmpty()
    assert decontamination.remove_contaminated(odd, bench).count() == 8
    assert simhash.near_duplicates(none).isEmpty() and simhash.keep_first_of_each(none).isEmpty()
    assert sharding.number_rows(none.select("doc_id", F.lit(0).alias("shard")), "shard").isEmpty()
    model = quality_model.learn_quality(odd, labels)
    scores = odd.select(quality_model.score_column(model).alias("s"))
    assert scores.where("s between 0.4 and 0.6").count() == 8
    counted = odd.select("doc_id", statistics_column()("text").alias("s")).select("doc_id", "s.*")
    assert decision_list.learn_decision_list(counted.join(labels, "doc_id")).rules == []


def test_benchmark_blocks_find_the_same(spark):
    r = random.Random(1)
    text = lambda n: " ".join(r.choice("abcd") for _ in range(n))
    docs = spark.createDataFrame([(i, text(30)) for i in range(50)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, text(6)) for i in range(20)], "item_id long, text string")
    whole = decontamination.find_benchmark(docs, bench, length=4).collect()
    parts = decontamination.find_benchmark(docs, bench, length=4, block_words=12)
    assert parts.collect() == whole
    # Earlier blocks are checkpointed, so only the last one's words are in this plan.
    assert parts._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert any(row.findings["items"] for row in whole)


def test_only_benchmark_spans_are_cut(spark):
    docs = spark.createDataFrame([(1, "Keep this, One two-three! And this."), (2, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    cut = decontamination.remove_contaminated(docs, bench, spans=True).orderBy("doc_id").collect()
    assert [row.text for row in cut] == ["Keep this, ! And this.", None]


def test_short_benchmark_items_do_not_drop_documents(spark):
    texts = ["They said yes, and left.", "one two three four", "nothing of it", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "Yes"), (2, "one two three")], "item_id long, text string")
    left = decontamination.remove_contaminated(docs, bench, length=3).orderBy("doc_id").collect()
    assert [(row.doc_id, row.text) for row in left] == [(0, "They said , and left."), (2, "nothing of it"), (3, None)]


def test_personal_data_is_masked_in_place(spark):
    texts = ["write a.b@mail.example or +1 (555) 010-9999!", "nothing here", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    masked = [row.text for row in personal_data.mask_personal_data(docs).orderBy("doc_id").collect()]
    assert masked == ["write <EMAIL> or <PHONE>!", "nothing here", None]


def test_near_duplicates_match_all_pairs(spark):
    r = random.Random(2)
    base = [f"w{r.randint(0, 400)}" for _ in range(120)]
    rows = []
    for i in range(300):
        words = list(base) if i % 3 else [f"w{r.randint(0, 400)}" for _ in range(60)]
        words[r.randrange(len(words))] = f"n{i}"
        rows.append((i, " ".join(words)))
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = {row.doc_id: row.fingerprint % (1 << 64) for row in got}
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in prints:
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and root(i) != root(j):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    assert {row.doc_id: row.component for row in got} == {i: root(i) for i in prints}
    assert len({root(i) for i in prints}) < 250


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)
    prints = spark.range(64).select((F.col("id") * 5).alias("print"))
    edges = simhash.fingerprint_links(prints).collect()
    reached = {0}
    while more := {x for e in edges if {e.src, e.dst} & reached for x in (e.src, e.dst)} - reached:
        reached |= more
    assert reached == {5 * i for i in range(64)}


def test_one_document_of_each_group_stays(odd):
    kept = simhash.keep_first_of_each(odd)
    assert kept.columns == odd.columns
    assert sorted((row.doc_id or 0, row.text or "") for row in kept.collect() if len(row.text or "") < 99) == [
        (0, "x"), (1, "a b c d e"), (1, "other words"), (2, "")
    ]


def test_shards_only_give_records_to_a_new_one(spark):
    weights = {0: 1.0, 1: 1.0, 2: 2.0}
    rows = spark.range(20_000).select(
        "id",
        sharding.rendezvous_shard(F.col("id"), weights).alias("shard"),
        sharding.rendezvous_shard(F.col("id"), weights | {3: 1.0}).alias("grown"),
    )
    assert rows.where("shard != grown and grown != 3").isEmpty()
    sizes = {row.shard: row["count"] for row in rows.groupBy("shard").count().collect()}
    assert all(abs(sizes[s] / 20_000 - w / 4) < 0.02 for s, w in weights.items())
    slots = sharding.number_rows(rows.union(rows.limit(9)), "shard").groupBy("shard").agg(
        F.count("slot").alias("n"), F.countDistinct("slot").alias("d"), F.min("slot").alias("a"), F.max("slot").alias("b")
    )
    assert slots.where("n != d or a != 0 or b != n - 1").isEmpty()


def test_conversations_of_any_order(spark):
    turns = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (2, 0, "assistant", "x"), (3, 0, None, None), (None, None, "user", "?")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {row.conv_id: row for row in chat.conversation_digests(chat.format_conversations(frame)).collect()}
    assert {k: (row.n_turns, row.loss_chars, row.valid) for k, row in got.items()} == {
        1: (2, 1, True), 2: (1, 1, False), 3: (1, 0, False), None: (1, 0, False)
    }


def test_pages_follow_their_host(spark):
    story = "<body><div class=story><p>{}</p></div><div class=extra><p>{}</p></div></body>"
    long, short = "many words here " * 9, "few"
    rows = [(i, "https://a.example/x", story.format(long, short)) for i in range(5)]
    rows += [(5, "https://A.example:8080/y", story.format(short, long)), (6, None, story.format(short, long)), (7, "z", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for bound in (0, 100):
        got = {row.page_id: row.text for row in page_text.extract_pages(pages, max_broadcast_hosts=bound).collect()}
        assert (got[0], got[5], got[6], got[7]) == (long.strip(), short, long.strip(), "")


def test_held_out_quality(spark, data_root):
    labels = jobs.table(spark, f"{data_root}/sf0.1", "labels")
    scored = jobs.quality_scores(spark, f"{data_root}/sf0.1").where("held_out").join(labels, "doc_id")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.97


def test_copies_are_drawn_one_by_one(spark):
    rows = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.lit(1).alias("quality"), F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("n")
    )
    drawn = decision_list.rows_to_learn(rows, "quality", {"n": "n"}, 1000)
    assert drawn.columns == ["label", "n"] and drawn.count() == 1000
    assert 400 < drawn.where("n = 0").count() < 600


def test_rules_keep_good_and_reject_bad_documents(spark, data_root):
    labels = jobs.table(spark, f"{data_root}/sf0.1", "labels")
    ruled = jobs.quality_rules(spark, f"{data_root}/sf0.1").where("not base_failed").join(labels, "doc_id")
    kept = {row.quality: row.kept for row in ruled.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.99 and kept[0] < 0.1
