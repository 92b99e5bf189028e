"""The corpus jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds Parquet tables: ``documents`` (doc_id, text, lang, source,
n_chars), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text) and
``pages`` (page_id, url, html).  Each job runs one operator over its whole table
and sums its findings up in columns that are easy to compare and to audit.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopdelta.llm import (
    chat,
    decision_list,
    decontamination,
    license_scan,
    page_text,
    personal_data,
    quality_model,
    sentencepiece_codec,
    sharding,
    simhash,
    source_divergence,
    url_filter,
)
from hopdelta.llm.text_statistics import statistics_column
from hopdelta.session import checkpoint_root

#: A document counts as good from this score on.
GOOD = 0.3

#: Hosts and folders with a verdict of their own.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Sites that are blocked where no rule speaks: adverts, betting, adult content and spam, under any of three domains.
UNWANTED_SITES = {
    f"{site}.example.{domain}": "block"
    for site in ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")
    for domain in ("com", "net", "org")
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Every fifth document, by the checksum of its id, is kept from learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def size_class() -> dict[str, Column]:
    """Metadata for the quality model: the order of magnitude of a document's length."""
    return {"length": F.floor(F.log2(F.col("n_chars") + 1))}


def sha256_of(values: Column) -> Column:
    return F.sha2(F.array_join(values, ","), 256)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and sum up each one as read back from the result."""
    return chat.conversation_digests(chat.format_conversations(conversations))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by pattern, and all spans as text."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))
    exact = F.filter("personal_data", lambda s: s["by_pattern"])

    def listed(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))

    def count(kind: str) -> Column:
        return F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in ("email", "ip", "card", "phone")],
        sha256_of(listed(exact)).alias("base_sha256"),
        F.array_join(listed(F.col("personal_data")), ",").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels not held out."""
    documents = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").where(~held_out())
    model = quality_model.learn_quality(documents, labels, metadata=size_class())
    score = quality_model.score_column(model, metadata=size_class())
    return documents.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int")
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids, verified against the SentencePiece library."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = sentencepiece_codec.encode_texts(table(spark, data_dir, "documents").select("doc_id", "text"), model)
    return coded.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids", "same_as_library", "round_trip"
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, and the items they are from."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark(documents, table(spark, data_dir, "benchmark"))
    hit = F.aggregate("findings.runs", F.lit(0).cast("bigint"), lambda n, run: n + run["end"] - run["start"])
    return found.select(
        "doc_id",
        F.col("findings.n_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size("findings.items").cast("bigint").alias("n_items"),
        sha256_of(F.col("findings.items")).alias("items_sha256"),
        (F.size("findings.runs") > 0).alias("contaminated"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), F.col("component").alias("component_id"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = page_text.extract_pages(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text").withColumn("n_chars", F.length("text").cast("bigint"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard and place in it, and its shard if one were added."""
    text = F.coalesce("text", F.lit(""))
    equal = {shard: 1.0 for shard in range(shards + 1)}
    grown = sharding.rendezvous_shard(F.col("doc_id"), equal)
    equal.pop(shards)
    rows = table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.rendezvous_shard(F.col("doc_id"), equal).alias("shard"),
        grown.alias("grown_shard"),
    )
    return sharding.number_rows(rows, "shard")


def quality_rules(spark: SparkSession, data_dir: str, min_words: int = 50) -> DataFrame:
    """Every document's statistics and whether fixed and learned rules keep it."""
    checkpoint_root(spark)
    documents = table(spark, data_dir, "documents")
    counted = documents.select("doc_id", statistics_column()("text").alias("s")).select("doc_id", "s.*").checkpoint()
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed)
    labels = table(spark, data_dir, "labels").select("doc_id", "quality")
    labelled = counted.where(~F.col("base_failed")).join(labels, "doc_id")
    rule = decision_list.learn_decision_list(labelled).rule()
    base = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return counted.withColumn("rule", rule).select(
        "doc_id", *base, (~F.col("base_failed") & F.isnull("rule")).alias("kept"), "rule"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = table(spark, data_dir, "documents").select("doc_id", license_scan.license_column()("text").alias("f"))
    labels = F.array_union("f.base_labels", F.transform("f.notices", lambda n: n["label"]))
    best = F.array_max(F.transform("f.notices", lambda n: n["score"]))
    return found.select(
        "doc_id",
        *[f"f.{name}" for name in ("n_words", "n_base", "first_word", "last_word")],
        F.array_join("f.base_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("labels"),
        F.greatest(F.coalesce(best, F.lit(0.0)), (F.col("f.n_base") > 0).cast("double")).alias("score"),
        F.col("f.notices").alias("notices"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's verdict by rules for hosts and folders, else by the list of unwanted sites."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    judged = url_filter.judge_urls(pages, url_filter.listed_entries(spark, [URL_RULES, UNWANTED_SITES]))
    return judged.select(
        "page_id",
        "judged.host",
        "judged.path",
        F.when(F.col("judged.tier") == 0, F.col("judged.entry")).alias("rule"),
        F.coalesce("judged.verdict", F.lit("allow")).alias("verdict"),
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the word use of each source is from its language's other sources, and by which words."""
    return source_divergence.audit_sources(table(spark, data_dir, "documents"))
