"""A bounded, repeatable choice of rows to learn from."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def at_most(rows: DataFrame, limit: int) -> DataFrame:
    """All rows, or ``limit`` of them chosen by the hash of all their columns.

    Rows are counted first, and each task passes on only its share and a little
    more, so what is gathered doesn't grow with the number of tasks.
    """
    share = limit / max(rows.count(), 1)
    drawn = F.shiftrightunsigned(F.xxhash64(*rows.columns), 11) / F.lit(2.0**53)
    return rows.where(drawn < 1.1 * share + 1e-6).orderBy(drawn, *rows.columns).limit(limit)
