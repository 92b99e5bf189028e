"""Column functions computed from whole texts in Arrow batches."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import _parse_datatype_string

#: For ``bytes.translate`` on UTF-8: A-Z become a-z, and every other ASCII
#: character that is neither letter nor digit becomes a space.
WORD_BYTES = bytes(
    c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower()
)


def batch_column(returns: str, start: Callable[[], Callable[[pa.Array], pa.Array]]):
    """A column function from whole Arrow batches of one column.

    ``start`` runs once in each Python worker and returns the function for a
    batch.  The result counts as non-deterministic, so that Spark never
    evaluates it twice to push a filter down.  Workers serve one stage after another,
    so memory that a batch no longer needs goes back to the system.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        convert = start()
        for batch in batches:
            yield convert(batch)
            del batch
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(run, returns).asNondeterministic()


def in_parts(convert: Callable[[pa.Array], pa.Array], returns: pa.DataType, rows: int = 512):
    """Convert a batch some rows at a time, so that few of its values are Python objects at once."""

    def whole(batch: pa.Array) -> pa.Array:
        parts = [convert(batch.slice(i, rows)) for i in range(0, len(batch), rows)]
        return pa.concat_arrays(parts) if parts else pa.array([], returns)

    return whole


def value_column(returns: str, start: Callable[[], Callable]):
    """A column function from single values, given as Python objects.

    ``start`` returns the function for one value.  It returns a scalar, or a
    tuple for a struct.
    """
    arrow = to_arrow_type(_parse_datatype_string(returns))

    def start_batch():
        convert = start()
        return in_parts(lambda part: pa.array([convert(value) for value in part.to_pylist()], type=arrow), arrow)

    return batch_column(returns, start_batch)


def bytes_column(returns: str, start: Callable[[], Callable[[bytes], object]]):
    """As ``value_column``, from texts given as UTF-8 bytes; null counts as empty."""
    arrow = to_arrow_type(_parse_datatype_string(returns))

    def start_batch():
        convert = start()
        return in_parts(
            lambda part: pa.array([convert(t or b"") for t in part.cast(pa.binary()).to_pylist()], type=arrow), arrow
        )

    return batch_column(returns, start_batch)


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``rows`` has a column of that name in any case."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += " "
    return name
