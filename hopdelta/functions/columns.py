"""Scalar column expressions: bins, private addresses, exact differences, Wilson ranks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hopdelta.params import DetectionParams

#: Private IPv4 space as the detector understands it: loopback 127/8, 10/8,
#: 192.168/16 and 172.16/12, matched on the text of the address.  Link-local,
#: shared (100.64/10) and all IPv6 addresses count as public.
PRIVATE_IPV4_PATTERN = r"^(127\.|10\.|192\.168\.|172\.(1[6-9]|2[0-9]|3[01])\.)"

#: Exact differences go through this decimal type: 10 integer and 20 fraction
#: digits.  Replies are only kept below 1e10 ms, so the cast cannot overflow.
EXACT = "decimal(30,20)"

MAX_RTT_MS = 1e10


def bin_of(ts: Column, p: DetectionParams) -> Column:
    """Start of the bin holding ``ts``, or null outside the period.

    Bins align to ``p.start``; ``pmod`` keeps the arithmetic right for times
    before the epoch as well.
    """
    if not p.has_bins:
        return F.lit(None).cast("bigint")
    ts = ts.cast("bigint")
    inside = (ts >= F.lit(p.start)) & (ts < F.lit(p.period_end))
    return F.when(inside, ts - F.pmod(ts - F.lit(p.start), F.lit(p.window)))


def in_period(ts: Column, p: DetectionParams) -> Column:
    """True when ``ts`` lies in some bin.  A plain range, so it reaches the scan."""
    if not p.has_bins:
        return F.lit(False)
    return (ts >= F.lit(p.start)) & (ts < F.lit(p.period_end))


def is_private(ip: Column) -> Column:
    return ip.rlike(PRIVATE_IPV4_PATTERN)


def valid_rtt(rtt: Column) -> Column:
    """Present, a number, positive and below 1e10 ms (NaN fails the bound)."""
    return rtt.isNotNull() & ~F.isnan(rtt) & (rtt > F.lit(0.0)) & (rtt < F.lit(MAX_RTT_MS))


def exact_diff(a: Column, b: Column) -> Column:
    """``a - b`` computed on the decimal forms of both doubles, rounded back to double.

    Plain double subtraction gives ``7.31 - 2.68 = 4.629999999999999``; this
    gives ``4.63``.
    """
    return (a.cast(EXACT) - b.cast(EXACT)).cast("double")


def wilson_ranks(n: Column, z: float) -> tuple[Column, Column]:
    """0-based sample ranks of the Wilson score interval for the median.

    The interval is that of ``floor(n/2)`` successes in ``n`` trials; each bound
    is multiplied by ``n`` and truncated.  Computed in double.
    """
    nd = n.cast("double")
    p = F.floor(n / F.lit(2)).cast("double") / nd
    zz = F.lit(z * z)
    c = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / nd + zz / (F.lit(4.0) * nd * nd))
    centre = p + zz / (F.lit(2.0) * nd)
    scale = F.lit(1.0) + zz / nd
    lo = (centre - c) / scale
    hi = (centre + c) / scale
    return F.floor(nd * lo).cast("int"), F.floor(nd * hi).cast("int")


def median_of_sorted(arr: Column) -> Column:
    """Median of an ascending array: the middle element or the mean of the two."""
    n = F.size(arr)
    mid = F.floor(n / F.lit(2)).cast("int")
    return F.when(n == 0, F.lit(None).cast("double")).when(
        F.pmod(n, F.lit(2)) == 1, F.get(arr, mid)
    ).otherwise((F.get(arr, mid - 1) + F.get(arr, mid)) / F.lit(2.0))
