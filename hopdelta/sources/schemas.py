"""Fixed schemas.  The analysis never infers a schema from the data."""

from pyspark.sql import types as T

#: One reply of one hop: the analysis reads only these three fields.
REPLY = T.StructType(
    [
        T.StructField("rtt", T.DoubleType()),
        T.StructField("x", T.StringType()),
        T.StructField("from", T.StringType()),
    ]
)

#: One hop: its replies in arrival order and its number.
HOP = T.StructType(
    [
        T.StructField("result", T.ArrayType(REPLY)),
        T.StructField("hop", T.IntegerType()),
    ]
)

#: What the link-delay analysis needs from a traceroute record.
ANALYSIS_FIELDS = ["msm_id", "prb_id", "timestamp", "dst_name", "from", "result"]

TRACEROUTE = T.StructType(
    [
        T.StructField("msm_id", T.LongType()),
        T.StructField("prb_id", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("stored_timestamp", T.LongType()),
        T.StructField("from", T.StringType()),
        T.StructField("dst_name", T.StringType()),
        T.StructField("result", T.ArrayType(HOP)),
    ]
)

#: A record with the address it measured, for jobs that ask whether and how runs get there.
TARGET_RUN = T.StructType(
    [*TRACEROUTE.fields, T.StructField("dst_addr", T.StringType()), T.StructField("proto", T.StringType())]
)

#: A record parsed from a landed JSON line, keyed by the line it came from.
LANDED_RECORD = T.StructType([T.StructField("line_id", T.LongType())] + TRACEROUTE.fields)

_STATE = T.StructType(
    [
        T.StructField("valueMedian", T.ArrayType(T.DoubleType())),
        T.StructField("valueHi", T.ArrayType(T.DoubleType())),
        T.StructField("valueLow", T.ArrayType(T.DoubleType())),
        T.StructField("valueMean", T.ArrayType(T.DoubleType())),
    ]
)

#: One delay-evolution report per link.
LINK_REPORT = T.StructType(
    [
        T.StructField(
            "link",
            T.StructType([T.StructField("ip1", T.StringType()), T.StructField("ip2", T.StringType())]),
        ),
        T.StructField("reference", _STATE),
        T.StructField("current", _STATE),
        T.StructField("alarmsDates", T.ArrayType(T.LongType())),
        T.StructField("alarmsValues", T.ArrayType(T.DoubleType())),
        T.StructField("dates", T.ArrayType(T.LongType())),
    ]
)
