"""DuckDB SQL stating what the queries return, used to test them.

Written flat (unnest, GROUP BY, window, recursive CTE) so that it shares no
structure with the nested Spark plans.  The tables are views named
``traceroutes``, ``probes``, ``measurements`` and ``traceroute_lines``.
Exact differences go through text and ``DECIMAL(30,20)`` as in the Spark
version; DuckDB lists are 1-based.
"""

from __future__ import annotations

START, END, W = 1788220800, 1789430400, 3600
LAST_END = START + ((END - 1 - START) // W) * W + W


def _exact(a: str, b: str) -> str:
    return (
        f"CAST(CAST((CAST(CAST({a} AS VARCHAR) AS DECIMAL(30,20)) - "
        f"CAST(CAST({b} AS VARCHAR) AS DECIMAL(30,20))) AS VARCHAR) AS DOUBLE)"
    )


def _median(col: str) -> str:
    """Middle value, or the mean of the two middle values, as an aggregate."""
    v = f"list_sort(list({col}) FILTER (WHERE {col} IS NOT NULL))"
    return (
        f"CASE WHEN count({col}) % 2 = 1 THEN {v}[count({col}) // 2 + 1] "
        f"ELSE ({v}[count({col}) // 2] + {v}[count({col}) // 2 + 1]) / 2.0 END"
    )


def binned(start: int = START, end: int = END, w: int = W) -> str:
    last_end = start + ((end - 1 - start) // w) * w + w
    return f"""
binned AS (
  SELECT *, CASE WHEN timestamp >= {start} AND timestamp < {last_end}
                 THEN timestamp - (((timestamp - {start}) % {w}) + {w}) % {w} END AS bin
  FROM traceroutes
)"""


def rows(start: int = START, end: int = END, w: int = W) -> str:
    return f"""
{binned(start, end, w)},
kept AS (
  SELECT row_number() OVER () AS rid, * FROM binned
  WHERE bin IS NOT NULL AND len(result) > 0 AND result[1].result IS NOT NULL
),
hops AS (
  SELECT k.rid, k.msm_id, k.prb_id, k.timestamp, k.bin, h.i AS hop_pos, k.result[h.i + 1].hop AS hop,
         k.result[h.i + 1].result AS replies
  FROM kept k, range(len(k.result)) h(i)
),
replies AS (
  SELECT h.rid, h.msm_id, h.prb_id, h.timestamp, h.bin, h.hop_pos, h.hop, r.j AS reply_pos,
         h.replies[r.j + 1]."from" AS ip, h.replies[r.j + 1].rtt AS rtt
  FROM hops h, range(coalesce(len(h.replies), 0)) r(j)
),
clean AS (
  SELECT * FROM replies
  WHERE rtt IS NOT NULL AND NOT isnan(rtt) AND rtt > 0 AND rtt < 1e10 AND ip IS NOT NULL
    AND NOT regexp_matches(ip, '^(127\\.|10\\.|192\\.168\\.|172\\.(1[6-9]|2[0-9]|3[01])\\.)')
),
hop_medians AS (
  SELECT rid, msm_id, prb_id, timestamp, bin, hop_pos, hop, ip, count(*) AS n,
         {_median('rtt')} AS median_rtt
  FROM clean GROUP BY ALL
),
hop_sizes AS (
  SELECT rid, hop_pos, count(*) AS routers FROM hop_medians GROUP BY ALL
),
pairs AS (
  SELECT a.rid, a.hop_pos, a.routers AS near_routers, b.routers AS far_routers
  FROM hop_sizes a JOIN hop_sizes b ON a.rid = b.rid AND b.hop_pos = a.hop_pos + 1
),
links AS (
  SELECT a.rid, a.msm_id, a.prb_id, a.timestamp, a.bin, a.hop_pos, a.ip AS near_ip, b.ip AS far_ip,
         {_exact('b.median_rtt', 'a.median_rtt')} AS rtt_diff
  FROM hop_medians a JOIN hop_medians b ON a.rid = b.rid AND b.hop_pos = a.hop_pos + 1
),
samples AS (
  SELECT least(near_ip, far_ip) AS ip1, greatest(near_ip, far_ip) AS ip2, bin, timestamp, prb_id, msm_id, rtt_diff
  FROM links
)"""


BINNED = binned()
ROWS = rows()

WILSON = """
  floor(n * ((p + (1.959963984540054e0 * 1.959963984540054e0) / (2.0 * n)
       - 1.959963984540054e0 * sqrt(p * (1 - p) / n + (1.959963984540054e0 * 1.959963984540054e0) / (4.0 * n * n)))
       / (1 + (1.959963984540054e0 * 1.959963984540054e0) / n)))::INT AS rank_low,
  floor(n * ((p + (1.959963984540054e0 * 1.959963984540054e0) / (2.0 * n)
       + 1.959963984540054e0 * sqrt(p * (1 - p) / n + (1.959963984540054e0 * 1.959963984540054e0) / (4.0 * n * n)))
       / (1 + (1.959963984540054e0 * 1.959963984540054e0) / n)))::INT AS rank_high"""

def stats(start: int = START, end: int = END, w: int = W, alpha: float = 0.01, shift: float = 1.0) -> str:
    keep = 1.0 - alpha
    return f"""
{rows(start, end, w)},
ranked AS (
  SELECT ip1, ip2, bin, rtt_diff,
         row_number() OVER (PARTITION BY ip1, ip2, bin ORDER BY rtt_diff) - 1 AS rk,
         count(*) OVER (PARTITION BY ip1, ip2, bin) AS n
  FROM samples
),
wil AS (
  SELECT ip1, ip2, bin, n, {WILSON}
  FROM (SELECT ip1, ip2, bin, count(*) AS n, (count(*) // 2)::DOUBLE / count(*) AS p
        FROM samples GROUP BY ALL)
),
spans AS (
  SELECT ip1, ip2, min(bin) AS first, max(bin) AS last FROM samples GROUP BY ALL
),
qual AS (
  SELECT w.* FROM wil w JOIN spans s USING (ip1, ip2)
  WHERE w.n >= 4 AND w.bin + {w} <= s.first + ((s.last - s.first) // 86400 + 1) * 86400
),
cur AS (
  SELECT q.ip1, q.ip2, q.bin, q.n,
         (max(CASE WHEN r.rk = (q.n - 1) // 2 THEN r.rtt_diff END)
          + max(CASE WHEN r.rk = q.n // 2 THEN r.rtt_diff END)) / 2.0 AS median,
         max(CASE WHEN r.rk = q.rank_low THEN r.rtt_diff END) AS ci_low,
         max(CASE WHEN r.rk = q.rank_high THEN r.rtt_diff END) AS ci_high
  FROM qual q JOIN ranked r USING (ip1, ip2, bin)
  GROUP BY q.ip1, q.ip2, q.bin, q.n
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY ip1, ip2 ORDER BY bin) AS k,
         count(*) OVER (PARTITION BY ip1, ip2) AS m
  FROM cur
),
seeds AS (
  SELECT ip1, ip2, {_median('median')} AS sm, {_median('ci_low')} AS sl,
         {_median('ci_high')} AS sh
  FROM numbered WHERE k <= 3 GROUP BY ALL
),
rec AS (
  SELECT n.ip1, n.ip2, n.k, n.m, s.sm AS rm, s.sl AS rl, s.sh AS rh
  FROM numbered n JOIN seeds s USING (ip1, ip2) WHERE n.k = 4
  UNION ALL
  SELECT n.ip1, n.ip2, n.k, n.m, {keep!r}e0 * r.rm + {alpha!r}e0 * n.median,
         {keep!r}e0 * r.rl + {alpha!r}e0 * n.ci_low, {keep!r}e0 * r.rh + {alpha!r}e0 * n.ci_high
  FROM rec r JOIN numbered n ON n.ip1 = r.ip1 AND n.ip2 = r.ip2 AND n.k = r.k + 1
),
base AS (
  SELECT n.ip1, n.ip2, n.bin, n.k::INT AS k, n.median, n.ci_low, n.ci_high,
         CASE WHEN n.m <= 3 THEN n.median WHEN n.k <= 4 THEN s.sm ELSE r.rm END AS ref_median,
         CASE WHEN n.m <= 3 THEN n.ci_low WHEN n.k <= 4 THEN s.sl ELSE r.rl END AS ref_low,
         CASE WHEN n.m <= 3 THEN n.ci_high WHEN n.k <= 4 THEN s.sh ELSE r.rh END AS ref_high
  FROM numbered n LEFT JOIN seeds s USING (ip1, ip2)
  LEFT JOIN rec r ON r.ip1 = n.ip1 AND r.ip2 = n.ip2 AND r.k = n.k
),
alarms AS (
  SELECT ip1, ip2, bin, k, median, ref_median, ref_low, ref_high,
         CASE WHEN ci_low > ref_high THEN 'up' ELSE 'down' END AS direction
  FROM base
  WHERE k >= 5 AND (ci_low > ref_high OR ci_high < ref_low) AND abs(median - ref_median) > {shift!r}e0
)"""


STATS = stats()

QUERIES: dict[str, str] = {
    "count_traceroutes": "SELECT count(*) AS n FROM traceroutes",
    "assign_bins": f"WITH {BINNED} SELECT msm_id, prb_id, timestamp, stored_timestamp, bin FROM binned",
    "traceroutes_per_bin": f"WITH {BINNED} SELECT bin, count(*) AS n FROM binned WHERE bin IS NOT NULL GROUP BY bin",
    "drop_failed_traceroutes": (
        "SELECT * FROM traceroutes WHERE len(result) > 0 AND result[1].result IS NOT NULL"
    ),
    "late_traceroutes": f"""WITH {BINNED}
        SELECT bin, count(*) AS n, count(*) FILTER (WHERE stored_timestamp > bin + {W} + 3600) AS n_late,
               max(stored_timestamp - timestamp) AS max_delay
        FROM binned WHERE bin IS NOT NULL GROUP BY bin""",
    "clean_replies": f"WITH {ROWS} SELECT msm_id, prb_id, timestamp, bin, hop_pos::INT AS hop_pos, hop, "
    "reply_pos::INT AS reply_pos, ip, rtt FROM clean",
    "hop_median_rtt": f"WITH {ROWS} SELECT msm_id, prb_id, timestamp, bin, hop_pos::INT AS hop_pos, hop, ip, n, "
    "median_rtt FROM hop_medians",
    "adjacent_hops": f"""WITH {ROWS} SELECT k.msm_id, k.prb_id, k.timestamp, k.bin, p.hop_pos::INT AS hop_pos,
        p.near_routers::INT AS near_routers, p.far_routers::INT AS far_routers
        FROM pairs p JOIN kept k USING (rid)""",
    "infer_links": f"WITH {ROWS} SELECT msm_id, prb_id, timestamp, bin, hop_pos::INT AS hop_pos, near_ip, far_ip, "
    "rtt_diff FROM links",
    "canonical_links": f"WITH {ROWS} SELECT msm_id, prb_id, timestamp, bin, hop_pos::INT AS hop_pos, "
    "least(near_ip, far_ip) AS ip1, greatest(near_ip, far_ip) AS ip2, rtt_diff FROM links",
    "link_samples": f"WITH {ROWS} SELECT * FROM samples",
    "link_bin_median": f"""WITH {ROWS} SELECT ip1, ip2, bin, count(*) AS n, {_median('rtt_diff')} AS median
        FROM samples GROUP BY ALL""",
    "link_bin_wilson_ranks": f"WITH RECURSIVE {STATS} SELECT * FROM wil",
    "qualifying_bins": f"WITH RECURSIVE {STATS} SELECT ip1, ip2, bin, n FROM qual",
    "link_current_state": f"""WITH RECURSIVE {STATS} SELECT ip1, ip2, bin, n, median, ci_low, ci_high,
        {_exact('median', 'ci_low')} AS low_offset, {_exact('ci_high', 'median')} AS high_offset FROM cur""",
    "link_baseline": f"WITH RECURSIVE {STATS} SELECT * FROM base",
    "delay_alarms": f"WITH RECURSIVE {STATS} SELECT * FROM alarms",
    "alarms_per_bin": f"""WITH RECURSIVE {STATS} SELECT bin, count(*) AS n_alarms,
        count(*) FILTER (WHERE direction = 'up') AS n_up, count(*) FILTER (WHERE direction = 'down') AS n_down
        FROM alarms GROUP BY bin""",
    "link_alarm_rate": f"""WITH RECURSIVE {STATS}, t AS (SELECT ip1, ip2, count(*) AS n_tested FROM base WHERE k >= 5 GROUP BY ALL),
        a AS (SELECT ip1, ip2, count(*) AS n_alarms FROM alarms GROUP BY ALL)
        SELECT ip1, ip2, n_tested, coalesce(n_alarms, 0) AS n_alarms,
               coalesce(n_alarms, 0)::DOUBLE / n_tested AS alarm_rate
        FROM t LEFT JOIN a USING (ip1, ip2)""",
    "sorted_distribution": f"""WITH {ROWS} SELECT ip1, ip2, bin,
        row_number() OVER (PARTITION BY ip1, ip2, bin ORDER BY rtt_diff) - 1 AS pos, rtt_diff FROM samples""",
    "samples_on_calendar": f"""WITH {ROWS}, spans AS (SELECT ip1, ip2, min(bin) AS first, max(bin) AS last
        FROM samples GROUP BY ALL)
        SELECT s.* FROM samples s JOIN spans USING (ip1, ip2)
        WHERE s.bin + {W} <= first + ((last - first) // 86400 + 1) * 86400""",
    "time_bins": f"""WITH {BINNED}, c AS (SELECT bin, count(*) AS n FROM binned WHERE bin IS NOT NULL GROUP BY bin)
        SELECT r.range AS bin, r.range + {W} AS bin_end, coalesce(c.n, 0) AS n
        FROM range({START}, {END}, {W}) r LEFT JOIN c ON c.bin = r.range""",
    "busy_links": f"WITH {ROWS} SELECT ip1, ip2, count(*) AS n FROM samples GROUP BY ALL HAVING count(*) > 100",
    "link_inventory": f"""WITH {ROWS} SELECT ip1, ip2, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
        count(*) AS n_samples, count(DISTINCT bin) AS n_bins, count(DISTINCT prb_id) AS n_probes,
        count(DISTINCT msm_id) AS n_measurements, ip1 = ip2 AS is_self FROM samples GROUP BY ip1, ip2""",
    "link_daily_summary": f"""WITH {ROWS} SELECT ip1, ip2, CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS day,
        count(*) AS n, min(rtt_diff) AS min_rtt_diff, {_median('rtt_diff')} AS median_rtt_diff,
        max(rtt_diff) AS max_rtt_diff FROM samples GROUP BY ALL""",
    "router_rtt_per_bin": f"""WITH {ROWS} SELECT ip, bin, count(*) AS n, {_median('median_rtt')} AS median_rtt,
        min(median_rtt) AS min_rtt FROM hop_medians GROUP BY ALL""",
    "orphan_probe_references": """SELECT prb_id, count(*) AS n_rows FROM traceroutes
        WHERE prb_id NOT IN (SELECT prb_id FROM probes) GROUP BY prb_id""",
    "orphan_measurement_references": """SELECT msm_id, count(*) AS n_rows FROM traceroutes
        WHERE msm_id NOT IN (SELECT msm_id FROM measurements) GROUP BY msm_id""",
    "measurement_activity": f"""SELECT m.msm_id, m.target, m.af, m.is_builtin,
        count(t.msm_id) AS n_traceroutes, count(DISTINCT t.prb_id) AS n_probes
        FROM measurements m LEFT JOIN traceroutes t
          ON t.msm_id = m.msm_id AND t.timestamp >= {START} AND t.timestamp < {LAST_END}
        GROUP BY ALL""",
}


def _sweep() -> str:
    parts = []
    for alpha in (0.01, 0.05, 0.1):
        for shift in (0.5, 1.0, 2.0, 5.0):
            parts.append(
                f"""SELECT * FROM (WITH RECURSIVE {stats(alpha=alpha, shift=shift)}
                SELECT {alpha!r}e0 AS alpha, {shift!r}e0 AS min_shift, count(*) AS n_alarms,
                       count(DISTINCT (ip1, ip2)) AS n_links FROM alarms)"""
            )
    return " UNION ALL ".join(parts)


def _widths() -> str:
    parts = []
    for w in (900, 3600, 21600, 86400):
        parts.append(
            f"""SELECT * FROM (WITH RECURSIVE {stats(w=w)}
            SELECT {w}::BIGINT AS w, (SELECT count(*) FROM cur) AS n_qualifying,
                   (SELECT count(*) FROM alarms) AS n_alarms,
                   (SELECT count(DISTINCT (ip1, ip2)) FROM alarms) AS n_links)"""
        )
    return " UNION ALL ".join(parts)


QUERIES.update(
    {
        "filter_period": f"""WITH {binned(1788222000, 1788823800, 3600)}
            SELECT * EXCLUDE (bin) FROM binned WHERE bin IS NOT NULL""",
        "reply_outcomes_per_bin": f"""WITH {BINNED}, r AS (
            SELECT b.bin, b.result[h.i + 1].result[j.j + 1] AS rp
            FROM binned b, range(coalesce(len(b.result), 0)) h(i),
                 range(coalesce(len(b.result[h.i + 1].result), 0)) j(j)
            WHERE b.bin IS NOT NULL)
            SELECT bin, CASE WHEN rp.rtt IS NULL THEN 'timeout'
                WHEN isnan(rp.rtt) OR rp.rtt <= 0 OR rp.rtt >= 1e10 THEN 'bad_rtt'
                WHEN rp."from" IS NULL THEN 'no_address'
                WHEN regexp_matches(rp."from", '^(127\\.|10\\.|192\\.168\\.|172\\.(1[6-9]|2[0-9]|3[01])\\.)') THEN 'private'
                ELSE 'clean' END AS outcome, count(*) AS n
            FROM r GROUP BY ALL""",
        "traceroute_quality_by_measurement": f"""WITH {BINNED}, per AS (
            SELECT msm_id, prb_id, NOT coalesce(len(result) > 0 AND result[1].result IS NOT NULL, false) AS failed,
                   bin IS NULL AS outside,
                   coalesce((SELECT sum(coalesce(len(h.result), 0)) FROM unnest(result) t(h)), 0) AS n_replies,
                   coalesce((SELECT count(*) FROM unnest(result) t(h), unnest(h.result) u(rp) WHERE rp.rtt IS NULL), 0)
                     AS n_timeouts
            FROM binned)
            SELECT msm_id, count(*) AS n_rows, count(*) FILTER (WHERE failed) AS n_failed,
                   count(*) FILTER (WHERE outside) AS n_outside, count(DISTINCT prb_id) AS n_probes,
                   sum(n_replies)::BIGINT AS n_replies, sum(n_timeouts)::BIGINT AS n_timeouts
            FROM per GROUP BY msm_id""",
        "probe_activity": f"""SELECT p.prb_id, p.country_code, p.asn_v4, count(t.prb_id) AS n_traceroutes,
            count(DISTINCT t.timestamp // 86400) AS n_days, min(t.timestamp) AS first_ts, max(t.timestamp) AS last_ts
            FROM probes p LEFT JOIN traceroutes t
              ON t.prb_id = p.prb_id AND t.timestamp >= {START} AND t.timestamp < {LAST_END}
            GROUP BY ALL""",
        "new_links_per_bin": f"""WITH {ROWS}, lb AS (SELECT DISTINCT ip1, ip2, bin FROM samples),
            firsts AS (SELECT ip1, ip2, min(bin) AS bin FROM lb GROUP BY ALL)
            SELECT f.bin, count(*) AS new_links,
                   (SELECT count(*) FROM lb WHERE lb.bin = f.bin) AS total_links
            FROM firsts f GROUP BY f.bin""",
        "rtt_histogram": f"""WITH {ROWS}, r AS (SELECT ip1, ip2, min(rtt_diff) AS lo, max(rtt_diff) AS hi
              FROM samples GROUP BY ALL)
            SELECT s.ip1, s.ip2, CASE WHEN r.hi = r.lo THEN 1
                ELSE least(floor((s.rtt_diff - r.lo) / ((r.hi - r.lo) / 20.0)) + 1, 20) END::INT AS bucket,
                (r.hi - r.lo) / 20.0 AS width, count(*) AS n
            FROM samples s JOIN r USING (ip1, ip2) GROUP BY ALL""",
        "sample_chunks": f"""WITH {ROWS}, o AS (SELECT ip1, ip2, rtt_diff,
              row_number() OVER (PARTITION BY ip1, ip2 ORDER BY bin, timestamp, prb_id, rtt_diff) - 1 AS i
              FROM samples)
            SELECT ip1, ip2, i // 100 AS chunk, (i % 100)::INT AS pos, rtt_diff FROM o""",
        "link_calendar": f"""WITH {ROWS}, spans AS (SELECT ip1, ip2, min(bin) AS first, max(bin) AS last
              FROM samples GROUP BY ALL)
            SELECT ip1, ip2, b.range AS bin FROM spans,
              range(first, first + ((last - first) // 86400 + 1) * 86400 - {W} + 1, {W}) b""",
        "link_bin_samples": f"""WITH {ROWS} SELECT ip1, ip2, bin, count(*) AS n, list_sort(list(rtt_diff)) AS rtt_diffs,
            list_sort(list(prb_id)) AS prb_ids FROM samples GROUP BY ALL""",
        "link_series": f"""WITH {ROWS}, o AS (SELECT * FROM samples ORDER BY bin, rtt_diff, prb_id)
            SELECT ip1, ip2, count(*) AS n, list(bin ORDER BY bin, rtt_diff, prb_id) AS bins,
                   list(rtt_diff ORDER BY bin, rtt_diff, prb_id) AS rtt_diffs,
                   list(prb_id ORDER BY bin, rtt_diff, prb_id) AS prb_ids
            FROM samples GROUP BY ip1, ip2""",
        "alarm_episodes": f"""WITH RECURSIVE {STATS}, runs AS (
              SELECT *, k - row_number() OVER (PARTITION BY ip1, ip2 ORDER BY k) AS run FROM alarms)
            SELECT ip1, ip2, min(bin) AS first_bin, max(bin) AS last_bin, count(*) AS n_bins,
                   max(abs(median - ref_median)) AS max_shift
            FROM runs GROUP BY ip1, ip2, run""",
        "top_shifted_links": f"""WITH RECURSIVE {STATS}, per AS (
              SELECT ip1, ip2, bin, abs(median - ref_median) AS shift FROM alarms),
            best AS (SELECT ip1, ip2, max(shift) AS shift FROM per GROUP BY ALL),
            firsts AS (SELECT b.ip1, b.ip2, b.shift, min(p.bin) AS bin FROM best b
              JOIN per p ON p.ip1 = b.ip1 AND p.ip2 = b.ip2 AND p.shift = b.shift GROUP BY ALL)
            SELECT (row_number() OVER (ORDER BY shift DESC, ip1, ip2))::INT AS rank, ip1, ip2, bin, shift
            FROM firsts ORDER BY rank LIMIT 20""",
        "router_alarm_degree": f"""WITH RECURSIVE {STATS},
            ea AS (SELECT DISTINCT bin, ip1, ip2, unnest(list_distinct([ip1, ip2])) AS ip FROM alarms),
            es AS (SELECT DISTINCT bin, ip1, ip2, unnest(list_distinct([ip1, ip2])) AS ip FROM cur),
            a AS (SELECT ip, bin, count(*) AS n_links FROM ea GROUP BY ALL),
            s AS (SELECT ip, bin, count(*) AS n_links_seen FROM es GROUP BY ALL)
            SELECT a.ip, a.bin, a.n_links, coalesce(s.n_links_seen, 0) AS n_links_seen
            FROM a LEFT JOIN s USING (ip, bin)""",
        "link_bin_probe_diversity": f"""WITH RECURSIVE {STATS},
            k AS (SELECT s.* FROM samples s JOIN qual q USING (ip1, ip2, bin)),
            pp AS (SELECT ip1, ip2, bin, prb_id, count(*) AS c FROM k GROUP BY ALL)
            SELECT ip1, ip2, bin, sum(c)::BIGINT AS n, count(*) AS n_probes,
                   (SELECT count(DISTINCT msm_id) FROM k WHERE k.ip1 = pp.ip1 AND k.ip2 = pp.ip2 AND k.bin = pp.bin)
                     AS n_measurements,
                   max(c) / sum(c) AS top_probe_share
            FROM pp GROUP BY ip1, ip2, bin""",
        "alarm_probe_asns": f"""WITH RECURSIVE {STATS},
            k AS (SELECT s.* FROM samples s JOIN (SELECT DISTINCT ip1, ip2, bin FROM alarms) a USING (ip1, ip2, bin))
            SELECT k.ip1, k.ip2, k.bin, p.asn_v4, count(*) AS n_samples, count(DISTINCT k.prb_id) AS n_probes
            FROM k LEFT JOIN probes p ON p.prb_id = k.prb_id GROUP BY ALL""",
        "link_evolution_flat": f"""WITH RECURSIVE {STATS}, seen AS (SELECT DISTINCT ip1, ip2 FROM samples)
            SELECT l.ip1, l.ip2, b.bin, b.median, {_exact('b.median', 'b.ci_low')} AS low_offset,
                   {_exact('b.ci_high', 'b.median')} AS high_offset, b.ref_median, b.ref_low, b.ref_high,
                   CASE WHEN b.bin IS NULL THEN NULL ELSE a.bin IS NOT NULL END AS is_alarm
            FROM seen l LEFT JOIN base b USING (ip1, ip2)
            LEFT JOIN alarms a ON a.ip1 = b.ip1 AND a.ip2 = b.ip2 AND a.bin = b.bin""",
        "link_alarm_timeline": f"""WITH RECURSIVE {STATS}, runs AS (
              SELECT *, k - row_number() OVER (PARTITION BY ip1, ip2 ORDER BY k) AS run FROM alarms),
            ep AS (SELECT ip1, ip2, run, min(bin) AS first_bin, max(bin) AS last_bin, count(*) AS n_bins,
                   max(abs(median - ref_median)) AS max_shift FROM runs GROUP BY ALL),
            hit AS (SELECT r.ip1, r.ip2, r.run, l.prb_id, k.dst_name
              FROM links l JOIN kept k ON k.rid = l.rid
              JOIN runs r ON r.ip1 = least(l.near_ip, l.far_ip) AND r.ip2 = greatest(l.near_ip, l.far_ip)
                AND r.bin = l.bin),
            reach AS (SELECT h.ip1, h.ip2, h.run, count(*) AS n_samples, count(DISTINCT h.prb_id) AS n_probes,
                   count(DISTINCT h.dst_name) AS n_targets, count(DISTINCT p.asn_v4) AS n_asns
              FROM hit h LEFT JOIN probes p ON p.prb_id = h.prb_id GROUP BY ALL)
            SELECT ep.ip1, ep.ip2, first_bin, last_bin, n_bins, max_shift,
                   coalesce(n_samples, 0) AS n_samples, coalesce(n_probes, 0) AS n_probes,
                   coalesce(n_targets, 0) AS n_targets, coalesce(n_asns, 0) AS n_asns
            FROM ep LEFT JOIN reach USING (ip1, ip2, run)""",
        "alarm_sensitivity_sweep": _sweep(),
        "window_sensitivity": _widths(),
        "dedupe_traceroutes": "SELECT *, count(*) AS copies FROM traceroutes GROUP BY ALL",
    }
)


def _components(nodes: str, edges: str, group: str | None) -> str:
    g = f"{group}, " if group else ""
    on = f"e.{group} = r.{group} AND " if group else ""
    return f"""WITH RECURSIVE nodes AS ({nodes}), edges AS ({edges}),
        both_ways AS (SELECT {g}a, b FROM edges WHERE a <> b UNION SELECT {g}b, a FROM edges WHERE a <> b),
        reach AS (SELECT {g}ip AS node, ip AS label FROM nodes
                  UNION SELECT {"r." + group + ", " if group else ""}e.b, r.label FROM reach r
                  JOIN both_ways e ON {on}e.a = r.node),
        comp AS (SELECT {g}node AS ip, min(label) AS component FROM reach GROUP BY ALL)
        SELECT {g}ip, component, count(*) OVER (PARTITION BY {g}component) AS size FROM comp"""


QUERIES["router_components"] = (
    f"WITH RECURSIVE {ROWS}, "
    + _components(
        "SELECT DISTINCT unnest([ip1, ip2]) AS ip FROM samples",
        "SELECT DISTINCT ip1 AS a, ip2 AS b FROM samples",
        None,
    ).removeprefix("WITH RECURSIVE ")
)
QUERIES["alarm_components"] = (
    f"WITH RECURSIVE {stats()}, "
    + _components(
        "SELECT DISTINCT bin, unnest([ip1, ip2]) AS ip FROM alarms",
        "SELECT DISTINCT bin, ip1 AS a, ip2 AS b FROM alarms",
        "bin",
    ).removeprefix("WITH RECURSIVE ")
)

#: Bins where a probe's router path towards a measurement changed: each
#: record's path is the list of its hops' sorted distinct usable addresses.
PROBE_PATH_CHANGES = f"""WITH {ROWS},
    hop_ips AS (SELECT rid, hop_pos, list_sort(list(DISTINCT ip)) AS ips FROM clean GROUP BY ALL),
    rec_paths AS (
      SELECT k.rid, k.prb_id, k.msm_id, k.timestamp, k.bin,
             coalesce(list(h.ips ORDER BY h.hop_pos) FILTER (WHERE h.ips IS NOT NULL), []::VARCHAR[][]) AS path
      FROM kept k LEFT JOIN hop_ips h ON h.rid = k.rid
      GROUP BY k.rid, k.prb_id, k.msm_id, k.timestamp, k.bin
    ),
    ordered AS (
      SELECT *, lag(path) OVER (PARTITION BY prb_id, msm_id ORDER BY timestamp, path) AS prev FROM rec_paths
    )
    SELECT prb_id, msm_id, bin, count(*) AS records, count(DISTINCT path) AS paths,
           sum(CASE WHEN prev IS NOT NULL AND prev <> path THEN 1 ELSE 0 END) AS path_changes
    FROM ordered GROUP BY ALL HAVING sum(CASE WHEN prev IS NOT NULL AND prev <> path THEN 1 ELSE 0 END) > 0"""

QUERIES["probe_path_changes"] = PROBE_PATH_CHANGES

#: Sets of alarms connected by shared addresses in equal or consecutive bins,
#: found by walking from alarm to alarm.
NETWORK_INCIDENTS = f"""WITH RECURSIVE {STATS},
    a AS MATERIALIZED (SELECT row_number() OVER (ORDER BY bin, ip1, ip2) AS id, * FROM alarms),
    touch AS (
      SELECT x.id AS src, y.id AS dst FROM a x JOIN a y
      ON (x.ip1 IN (y.ip1, y.ip2) OR x.ip2 IN (y.ip1, y.ip2)) AND abs(x.bin - y.bin) IN (0, {W})
    ),
    reach AS (SELECT id, id AS label FROM a UNION SELECT t.dst, r.label FROM reach r JOIN touch t ON t.src = r.id),
    parts AS (SELECT id, min(label) AS incident FROM reach GROUP BY id),
    members AS (SELECT * FROM a JOIN parts USING (id)),
    ends AS (
      SELECT incident, ip, count(*) AS n
      FROM (SELECT incident, unnest(list_distinct([ip1, ip2])) AS ip FROM members) GROUP BY ALL
    ),
    routers AS (
      SELECT incident, count(*) AS n_routers, first(ip ORDER BY n DESC, ip) AS top_router FROM ends GROUP BY incident
    ),
    seen AS (
      SELECT incident, count(DISTINCT prb_id) AS n_probes
      FROM members JOIN samples USING (ip1, ip2, bin) GROUP BY incident
    )
    SELECT min(bin) AS first_bin, arg_min(ip1, id) AS ip1, arg_min(ip2, id) AS ip2, max(bin) AS last_bin,
           count(*) AS n_alarms, count(DISTINCT (ip1, ip2)) AS n_links, any_value(n_routers) AS n_routers,
           any_value(top_router) AS top_router, any_value(n_probes) AS n_probes, max(abs(median - ref_median)) AS max_shift
    FROM members JOIN routers USING (incident) JOIN seen USING (incident) GROUP BY incident"""

#: Runs per target, country and day; a run's time is the median of the target's own replies.
TARGET_SERVICE_LEVELS = f"""WITH {BINNED},
    runs AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM binned WHERE bin IS NOT NULL),
    hops AS (SELECT rid, dst_addr, unnest(result).result AS replies FROM runs),
    replies AS (SELECT rid, dst_addr, unnest(replies) AS reply FROM hops),
    own AS (
      SELECT rid, reply.rtt AS rtt FROM replies
      WHERE reply."from" = dst_addr AND NOT isnan(reply.rtt) AND reply.rtt > 0 AND reply.rtt < 1e10
    ),
    reached AS (SELECT rid, {_median("rtt")} AS rtt FROM own GROUP BY rid),
    homes AS (SELECT prb_id, min(upper(country_code)) AS country FROM probes GROUP BY prb_id)
    SELECT dst_name, country, CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS day,
           count(*) AS n_runs, count(rtt) AS n_reached, {_median("rtt")} AS median_rtt
    FROM runs LEFT JOIN reached USING (rid) LEFT JOIN homes USING (prb_id) GROUP BY dst_name, country, day"""

QUERIES["network_incidents"] = NETWORK_INCIDENTS
QUERIES["target_service_levels"] = TARGET_SERVICE_LEVELS

#: Targets of the measurements whose samples crossed an alarmed link in its bin.
QUERIES["alarm_impacted_targets"] = f"""WITH RECURSIVE {STATS}
    SELECT a.ip1, a.ip2, a.bin, k.dst_name, count(*) AS n_samples, count(DISTINCT l.prb_id) AS n_probes
    FROM links l JOIN kept k USING (rid)
    JOIN alarms a ON a.bin = l.bin AND a.ip1 = least(l.near_ip, l.far_ip) AND a.ip2 = greatest(l.near_ip, l.far_ip)
    GROUP BY ALL"""
