"""Networks of router addresses, by the longest prefix shared with a probe's address.

A probe's address stands for its network.  Every prefix of the probes' addresses is a
key with its most frequent network; a router's prefixes are looked up in them by an
equality join, and the longest that is found wins.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: The shortest prefixes that say anything, by the number of bits of an address.
SHORTEST = {32: 16, 128: 32}


@F.pandas_udf(StringType())
def address_bits(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """An address as text of 32 or 128 bits, whatever its spelling; null if it is none."""

    def bits(text: str | None) -> str | None:
        try:
            address = ipaddress.ip_address(text)
        except ValueError:
            return None
        return f"{int(address):0{address.max_prefixlen}b}"

    for batch in texts:
        yield batch.map(bits)


def with_prefixes(addresses: DataFrame, bits: str = "bits") -> DataFrame:
    """One row per prefix: its length, its bits and the size of the address (``width``)."""
    width = F.length(bits)
    shortest = F.when(width == 32, SHORTEST[32]).otherwise(SHORTEST[128])
    lengths = addresses.where(F.col(bits).isNotNull()).select("*", width.alias("width"), F.explode(F.sequence(shortest, width)).alias("prefix_len"))
    return lengths.withColumn("prefix", F.substring(bits, F.lit(1), F.col("prefix_len"))).drop(bits)


def router_networks(routers: DataFrame, probes: DataFrame) -> DataFrame:
    """Each distinct ``ip`` of ``routers`` with ``asn``, ``prefix_len`` and ``n_probes``.

    ``n_probes`` is the number of probes of that network with that prefix; of equally
    frequent networks the smallest wins.  Routers without a match have null and 0.
    """
    known = probes.where(F.col("asn_v4").isNotNull())
    places = [
        known.select("asn_v4", address_bits(column).alias("bits")).where(F.length("bits") == width)
        for column, width in (("address_v4", 32), ("address_v6", 128))
    ]
    key = ["width", "prefix_len", "prefix"]
    counts = with_prefixes(places[0].union(places[1])).groupBy(*key, "asn_v4").agg(F.count(F.lit(1)).alias("n_probes"))
    networks = counts.groupBy(*key).agg(F.min(F.struct((-F.col("n_probes")).alias("fewer"), "asn_v4")).alias("network"))
    distinct = routers.select("ip").distinct()
    best = F.max(F.struct("prefix_len", "network")).alias("best")
    found = with_prefixes(distinct.withColumn("bits", address_bits("ip"))).join(networks, key).groupBy("ip").agg(best)
    return distinct.join(found, "ip", "left").select(
        "ip",
        F.col("best.network.asn_v4").alias("asn"),
        F.col("best.prefix_len").alias("prefix_len"),
        F.coalesce(-F.col("best.network.fewer"), F.lit(0)).cast("bigint").alias("n_probes"),
    )
