"""From raw documents to token ids, in five stages.

Documents of low quality go, one of each near-duplicate group stays, documents
with benchmark passages go, personal data is masked, and texts become token ids.
Every stage is written as Parquet before the next one reads it, so a lost
executor costs no more than part of one stage.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopdelta.llm import decontamination, jobs, personal_data, quality_model, sentencepiece_codec, simhash
from hopdelta.llm.columns import free_name
from hopdelta.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model scores below the threshold."""
    model = quality_model.learn_quality(docs, jobs.table(spark, sf_dir, "labels"), metadata=jobs.size_class())
    score = quality_model.score_column(model, metadata=jobs.size_class())
    name = free_name(docs, "quality score")
    return docs.withColumn(name, score).where(F.col(name) >= jobs.GOOD).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.keep_first_of_each(docs, shingle=4, distance=4)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage; cut out what short items match."""
    return decontamination.remove_contaminated(docs, jobs.table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the text."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = sentencepiece_codec.encode_texts(docs, model)
    return coded.withColumn("n_tokens", F.size("token_ids").cast("bigint")).drop("text")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", mask_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the result is read from its Parquet files."""
    root = scratch_path(spark, "corpus")
    docs = jobs.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
