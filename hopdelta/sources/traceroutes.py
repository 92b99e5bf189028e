"""Scanning traceroute records and writing link reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopdelta.sources.schemas import LINK_REPORT, TRACEROUTE


def read_traceroutes(
    spark: SparkSession, path: str, fmt: str = "parquet", partitions: int | None = None
) -> DataFrame:
    """Scan traceroute records with the fixed analysis schema.

    ``fmt`` is ``"parquet"`` (columnar; nested fields are pruned at the scan) or
    ``"json"`` (JSON Lines, one record per line).  Unknown fields are ignored and
    malformed JSON lines become rows of nulls, which the period filter drops.
    Missing input raises.

    ``partitions`` deals the records out anew, which pays for a few files that
    can't be split; leave it unset where the scan has enough tasks.
    """
    if not path:
        raise ValueError("an input path is required")
    if fmt == "parquet":
        records = spark.read.schema(TRACEROUTE).parquet(path)
    elif fmt == "json":
        records = (
            spark.read.schema(TRACEROUTE)
            .option("mode", "PERMISSIVE")
            .option("allowSingleQuotes", "false")
            .json(path)
        )
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return records.repartition(partitions) if partitions else records


def write_link_reports(report: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one JSON line per link report.

    Arrays are written even when empty, so every link keeps its full record.
    """
    report.select(*[F.col(f.name) for f in LINK_REPORT.fields]).write.mode(mode).json(path)


def read_link_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read link reports written by :func:`write_link_reports`."""
    return spark.read.schema(LINK_REPORT).json(path)
