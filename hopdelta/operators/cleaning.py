"""Cleaning traceroute records: failed runs and unusable replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopdelta.functions.columns import is_private, valid_rtt

#: Type of the cleaned hop list built by :func:`clean_hops`.
CLEAN_HOPS_TYPE = (
    "array<struct<hop_pos:int,hop:int,replies:array<struct<reply_pos:int,rtt:double,ip:string>>>>"
)


def not_failed(result: Column) -> Column:
    """A run failed when it has no hops or its first hop has no reply list."""
    return F.get(result, 0).getField("result").isNotNull()


def drop_failed_traceroutes(traces: DataFrame) -> DataFrame:
    """Remove failed runs; an empty first reply list passes."""
    return traces.where(not_failed(F.col("result")))


def usable_reply(r: Column) -> Column:
    """A reply is usable with a valid RTT from a public address; ``x`` is not consulted."""
    return valid_rtt(r["rtt"]) & r["ip"].isNotNull() & ~is_private(r["ip"])


def clean_hops(result: Column) -> Column:
    """Every hop in path order with only its usable replies.

    Emptied hops keep their place, so later steps still see array positions.
    Each hop keeps its 0-based position and each reply its original position.
    """
    empty = F.array().cast("array<struct<reply_pos:int,rtt:double,ip:string>>")

    def one_hop(h: Column, i: Column) -> Column:
        replies = F.transform(
            h["result"],
            lambda r, j: F.struct(j.alias("reply_pos"), r["rtt"].alias("rtt"), r["from"].alias("ip")),
        )
        return F.struct(
            i.alias("hop_pos"),
            h["hop"].alias("hop"),
            F.coalesce(F.filter(replies, usable_reply), empty).alias("replies"),
        )

    return F.coalesce(F.transform(result, one_hop), F.array().cast(CLEAN_HOPS_TYPE))


def reply_outcome(rtt: Column, ip: Column) -> Column:
    """Why a reply is kept or dropped; the first matching reason wins."""
    return (
        F.when(rtt.isNull(), F.lit("timeout"))
        .when(F.isnan(rtt) | (rtt <= F.lit(0.0)) | (rtt >= F.lit(1e10)), F.lit("bad_rtt"))
        .when(ip.isNull(), F.lit("no_address"))
        .when(is_private(ip), F.lit("private"))
        .otherwise(F.lit("clean"))
    )
