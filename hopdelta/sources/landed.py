"""Landed JSON Lines: parsing into records and setting unusable lines aside.

A line is usable when, after trimming white space, it is exactly one complete
JSON object whose ``msm_id``, ``prb_id`` and ``timestamp`` are integer numbers.
The check parses the array ``[line, {"end": hash}]`` and wants exactly two
elements, the second with the line's own hash, which no line can hold: a truncated
object, trailing text (a closing bracket before it included), a second value or a
byte-order mark all fail.
``NaN`` and ``Infinity`` are not JSON numbers.  Mistyped optional fields become null: text
fields are parsed as variants and kept only when they hold a JSON string
(Spark's JSON reader would otherwise turn ``"from": 5`` into ``"5"``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hopdelta.sources.schemas import TRACEROUTE

_KEYS = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("msm_id", "prb_id", "timestamp", "end")]
)
_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

_TEXT_FIELDS = {"from", "dst_name", "x"}


def _with_variant_text(dtype: T.DataType) -> T.DataType:
    """``dtype`` with every text field of a traceroute record parsed as a variant."""
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_with_variant_text(dtype.elementType), dtype.containsNull)
    if isinstance(dtype, T.StructType):
        return T.StructType(
            [
                T.StructField(f.name, T.VariantType() if f.name in _TEXT_FIELDS else _with_variant_text(f.dataType))
                for f in dtype.fields
            ]
        )
    return dtype


_PARSE = _with_variant_text(TRACEROUTE)


def _text(v: Column) -> Column:
    """The string held by a variant, or null when it holds anything else."""
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))


def _typed_record(rec: Column) -> Column:
    """A parsed record with variant text fields turned into strings; nulls stay null."""

    def reply(r: Column) -> Column:
        return F.when(r.isNotNull(), F.struct(r["rtt"].alias("rtt"), _text(r["x"]).alias("x"), _text(r["from"]).alias("from")))

    def hop(h: Column) -> Column:
        return F.when(h.isNotNull(), F.struct(F.transform(h["result"], reply).alias("result"), h["hop"].alias("hop")))

    fields = {
        "from": _text(rec["from"]),
        "dst_name": _text(rec["dst_name"]),
        "result": F.transform(rec["result"], hop),
    }
    return F.struct(*[fields.get(c, rec[c]).alias(c) for c in TRACEROUTE.fieldNames()])

RECORD_COLUMNS = ["line_id", "msm_id", "prb_id", "timestamp", "stored_timestamp", "from", "dst_name", "result"]
QUARANTINE_COLUMNS = ["line_id", "file_name", "line_no", "reason"]

RECORD_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType())]
    + [TRACEROUTE[c] for c in RECORD_COLUMNS[1:]]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)


def _trimmed(line: Column) -> Column:
    return F.regexp_replace(line, r"^\s+|\s+$", "")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse every line; adds ``reason`` (null when usable) and the parsed ``rec``."""
    t = _trimmed(F.col("line"))
    end = F.xxhash64(t)
    wrapped = F.concat(F.lit("["), t, F.lit(', {"end": '), end.cast("string"), F.lit("}]"))
    staged = lines.select(
        "*",
        (t == F.lit("")).alias("_blank"),
        F.from_json(wrapped, T.ArrayType(_KEYS), _OPTIONS).alias("_keys"),
        F.from_json(wrapped, T.ArrayType(_PARSE), _OPTIONS).alias("_recs"),
    )
    ended = F.get(F.col("_keys"), 1)["end"] == end
    one_object = (F.size("_keys") == 2) & F.get(F.col("_keys"), 0).isNotNull() & ended
    key = F.get(F.col("_keys"), 0)
    keys_ok = key["msm_id"].isNotNull() & key["prb_id"].isNotNull() & key["timestamp"].isNotNull()
    reason = (
        F.when(F.col("_blank"), F.lit("blank"))
        .when(~F.coalesce(one_object, F.lit(False)), F.lit("not_object"))
        .when(~keys_ok, F.lit("missing_field"))
    )
    return staged.select(
        *lines.columns, reason.alias("reason"), _typed_record(F.get(F.col("_recs"), 0)).alias("rec")
    )


def parsed_records(classified: DataFrame) -> DataFrame:
    """Usable lines as typed traceroute records keyed by ``line_id``."""
    ok = classified.where(F.col("reason").isNull())
    return ok.select("line_id", *[F.col("rec")[c].alias(c) for c in TRACEROUTE.fieldNames()]).select(
        *RECORD_COLUMNS
    )


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Unusable lines with the reason they were set aside."""
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table written by :func:`ingest_lines`, empty when nothing was written yet."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def ingest_lines(lines: DataFrame, records_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Append newly landed lines to the record table and the quarantine table.

    Lines whose ``line_id`` is already in either table are skipped, so
    re-running over the same input writes nothing twice.  Returns both tables
    as read back.
    """
    spark = lines.sparkSession
    fresh = lines
    for path, schema in ((records_path, RECORD_SCHEMA), (quarantine_path, QUARANTINE_SCHEMA)):
        fresh = fresh.join(read_table(spark, path, schema).select("line_id"), on="line_id", how="left_anti")
    classified = classify_lines(fresh).checkpoint()
    parsed_records(classified).write.mode("append").parquet(records_path)
    quarantined_lines(classified).write.mode("append").parquet(quarantine_path)
    return (
        read_table(spark, records_path, RECORD_SCHEMA),
        read_table(spark, quarantine_path, QUARANTINE_SCHEMA),
    )
