"""From cleaned hops to router links and their differential RTT samples.

All of this runs inside each traceroute row with higher-order functions: a
traceroute has no key, and keeping the work in the row avoids a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopdelta.functions.columns import exact_diff, is_private, median_of_sorted, valid_rtt
from hopdelta.operators.cleaning import clean_hops, drop_failed_traceroutes
from hopdelta.operators.binning import assign_bins, filter_period
from hopdelta.params import DetectionParams

LINK = ["ip1", "ip2"]
HEADER = ["msm_id", "prb_id", "timestamp", "bin"]


def hop_routers(hops: Column) -> Column:
    """Per hop, each distinct replying address with its reply count and median RTT.

    Addresses keep the order of their first reply.  Two projections, so the
    sorted RTT list of a router is built once.
    """

    def sorted_rtts(h: Column) -> Column:
        ips = F.array_distinct(F.transform(h["replies"], lambda r: r["ip"]))
        return F.struct(
            h["hop_pos"].alias("hop_pos"),
            h["hop"].alias("hop"),
            F.transform(
                ips,
                lambda ip: F.struct(
                    ip.alias("ip"),
                    F.sort_array(
                        F.transform(F.filter(h["replies"], lambda r: r["ip"] == ip), lambda r: r["rtt"])
                    ).alias("rtts"),
                ),
            ).alias("routers"),
        )

    def medians(h: Column) -> Column:
        return F.struct(
            h["hop_pos"].alias("hop_pos"),
            h["hop"].alias("hop"),
            F.transform(
                h["routers"],
                lambda r: F.struct(
                    r["ip"].alias("ip"),
                    F.size(r["rtts"]).cast("bigint").alias("n"),
                    median_of_sorted(r["rtts"]).alias("median_rtt"),
                ),
            ).alias("routers"),
        )

    return F.transform(F.transform(hops, sorted_rtts), medians)


def adjacent_pairs(routers: Column) -> Column:
    """Each hop paired with the next by array position, kept when both have routers.

    Hop numbers are not consulted and an emptied hop is not bridged.
    """
    n = F.greatest(F.size(routers) - F.lit(1), F.lit(0))
    pairs = F.zip_with(
        F.slice(routers, 1, n),
        F.slice(routers, 2, n),
        lambda a, b: F.struct(a.alias("near"), b.alias("far")),
    )
    return F.filter(
        pairs, lambda pr: (F.size(pr["near"]["routers"]) > 0) & (F.size(pr["far"]["routers"]) > 0)
    )


def pair_links(pairs: Column) -> Column:
    """Every router of a hop crossed with every router of the next, itself included.

    ``rtt_diff`` is the far router's median minus the near one's, computed
    exactly in decimal.
    """
    return F.flatten(
        F.transform(
            pairs,
            lambda pr: F.flatten(
                F.transform(
                    pr["near"]["routers"],
                    lambda a: F.transform(
                        pr["far"]["routers"],
                        lambda b: F.struct(
                            pr["near"]["hop_pos"].alias("hop_pos"),
                            a["ip"].alias("near_ip"),
                            b["ip"].alias("far_ip"),
                            exact_diff(b["median_rtt"], a["median_rtt"]).alias("rtt_diff"),
                        ),
                    ),
                )
            ),
        )
    )


def unnest(df: DataFrame, keep: list[str], array_col: str, key_field: str) -> DataFrame:
    """One row per element of ``array_col``, with its fields as columns.

    The outer generator plus an explicit filter keeps Catalyst from inferring a
    non-empty-array filter, which it would push below the projection and so
    evaluate the whole nested chain twice.
    """
    flat = df.select(*keep, F.inline_outer(array_col))
    return flat.where(F.col(key_field).isNotNull())


def prepared(traces: DataFrame, p: DetectionParams, extra: list[str] | None = None) -> DataFrame:
    """In-period, non-failed records with their cleaned hops.

    The period test is a range on ``timestamp`` and reaches the scan.
    """
    extra = extra or []
    binned = assign_bins(filter_period(traces, p), p)
    return drop_failed_traceroutes(binned).select(
        *HEADER, *extra, clean_hops(F.col("result")).alias("hops")
    )


def with_routers(prep: DataFrame) -> DataFrame:
    cols = [c for c in prep.columns if c != "hops"]
    return prep.select(*cols, hop_routers(F.col("hops")).alias("routers"))


def with_links(prep: DataFrame) -> DataFrame:
    routed = with_routers(prep)
    cols = [c for c in routed.columns if c != "routers"]
    staged = routed.select(*cols, adjacent_pairs(F.col("routers")).alias("pairs"))
    return staged.select(*cols, pair_links(F.col("pairs")).alias("links"))


def clean_replies(traces: DataFrame, p: DetectionParams) -> DataFrame:
    """One row per usable reply of in-period, non-failed records."""
    hops = unnest(prepared(traces, p), HEADER, "hops", "hop_pos")
    replies = unnest(hops, HEADER + ["hop_pos", "hop"], "replies", "reply_pos")
    return replies.select(*HEADER, "hop_pos", "hop", "reply_pos", "ip", "rtt")


def hop_median_rtt(traces: DataFrame, p: DetectionParams) -> DataFrame:
    """Median RTT of each router within each hop of each record (no shuffle)."""
    routed = with_routers(prepared(traces, p))
    hops = unnest(routed, HEADER, "routers", "hop_pos")
    rows = unnest(hops, HEADER + ["hop_pos", "hop"], "routers", "ip")
    return rows.select(*HEADER, "hop_pos", "hop", "ip", "n", "median_rtt")


def adjacent_hops(traces: DataFrame, p: DetectionParams) -> DataFrame:
    """Adjacent hop pairs with their router counts."""
    routed = with_routers(prepared(traces, p))
    pairs = routed.select(*HEADER, F.explode_outer(adjacent_pairs(F.col("routers"))).alias("pr"))
    return pairs.where(F.col("pr").isNotNull()).select(
        *HEADER,
        F.col("pr.near.hop_pos").alias("hop_pos"),
        F.size("pr.near.routers").alias("near_routers"),
        F.size("pr.far.routers").alias("far_routers"),
    )


def infer_links(traces: DataFrame, p: DetectionParams) -> DataFrame:
    """Every router pair of adjacent hops with its differential RTT, in path direction."""
    linked = with_links(prepared(traces, p))
    return unnest(linked, HEADER, "links", "near_ip").select(
        *HEADER, "hop_pos", "near_ip", "far_ip", "rtt_diff"
    )


def canonical_links(links: DataFrame) -> DataFrame:
    """Key directed links by their ordered address pair, so both directions meet.

    ``near_ip, far_ip`` become ``ip1, ip2`` in place, ``ip1`` the smaller
    address in code-point order; the sign of ``rtt_diff`` stays that of the
    path direction.  A column expression, so it adds no stage.
    """
    cols = []
    for c in links.columns:
        if c == "near_ip":
            cols.append(F.least("near_ip", "far_ip").alias("ip1"))
        elif c == "far_ip":
            cols.append(F.greatest("near_ip", "far_ip").alias("ip2"))
        else:
            cols.append(F.col(c))
    return links.select(*cols)


def link_samples(traces: DataFrame, p: DetectionParams, extra: list[str] | None = None) -> DataFrame:
    """One row per differential RTT sample of an undirected link.

    ``ip1`` is the smaller address in code-point order; the sign of ``rtt_diff``
    stays that of the path direction.  ``extra`` carries further record columns.
    """
    extra = extra or []
    linked = with_links(prepared(traces, p, extra))
    flat = canonical_links(unnest(linked, HEADER + extra, "links", "near_ip"))
    return flat.select(
        "ip1",
        "ip2",
        "bin",
        "timestamp",
        "prb_id",
        "msm_id",
        "rtt_diff",
        *extra,
    )


def every_reply(traces: DataFrame) -> DataFrame:
    """All records as read, one row per reply; a record or hop without replies keeps one row."""
    header = ["msm_id", "prb_id", "timestamp", "stored_timestamp", "from", "dst_name"]
    hops = traces.select(*header, F.posexplode_outer("result").alias("hop_pos", "h"))
    replies = hops.select(
        *header, "hop_pos", F.col("h.hop").alias("hop"), F.posexplode_outer("h.result").alias("reply_pos", "r")
    )
    return replies.select(
        *header, "hop_pos", "hop", "reply_pos", F.col("r.from").alias("ip"), F.col("r.rtt").alias("rtt"), F.col("r.x").alias("x")
    )


def all_replies(traces: DataFrame, p: DetectionParams) -> DataFrame:
    """Every reply of in-period, non-failed records with its positions, before any reply filter."""
    binned = drop_failed_traceroutes(assign_bins(filter_period(traces, p), p))
    hops = binned.select(
        *HEADER, F.posexplode_outer("result").alias("hop_pos", "h")
    ).where(F.col("h").isNotNull())
    replies = hops.select(
        *HEADER, "hop_pos", F.col("h.hop").alias("hop"), F.posexplode_outer("h.result").alias("reply_pos", "r")
    ).where(F.col("r").isNotNull())
    return replies.select(
        *HEADER, "hop_pos", "hop", "reply_pos", F.col("r.from").alias("ip"), F.col("r.rtt").alias("rtt")
    )


def drop_invalid_replies(traces: DataFrame, p: DetectionParams) -> DataFrame:
    """Replies with a valid RTT (present, a number, positive, below 1e10 ms), whatever their address."""
    return all_replies(traces, p).where(valid_rtt(F.col("rtt")))


def drop_private_replies(traces: DataFrame, p: DetectionParams) -> DataFrame:
    """Replies from a public address (present and outside the private ranges), whatever their RTT."""
    return all_replies(traces, p).where(F.col("ip").isNotNull() & ~is_private(F.col("ip")))
