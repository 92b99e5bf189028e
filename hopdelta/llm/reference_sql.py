"""DuckDB SQL that states what some corpus jobs return, over tables of the same names."""

#: What ``jobs.source_divergences`` returns, with sums taken term by term.
SOURCE_DIVERGENCES = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+'
        ) AS terms
    FROM documents
),
words AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
kept AS (
    SELECT lang, term, count(*) AS lang_n FROM words GROUP BY lang, term HAVING count(DISTINCT doc) >= 30
),
groups AS (SELECT DISTINCT lang, source FROM docs),
used AS (SELECT lang, source, term, count(*) AS n FROM words GROUP BY lang, source, term),
grid AS (
    SELECT g.lang, g.source, k.term, k.lang_n, coalesce(u.n, 0) AS n
    FROM groups g JOIN kept k USING (lang) LEFT JOIN used u USING (lang, source, term)
),
priced AS (
    SELECT *,
        1 + (1000000000 * (n + 5)::hugeint) // (
            sum(n) OVER (PARTITION BY lang, source) + 5 * count(*) OVER (PARTITION BY lang, source)) AS p,
        1 + (1000000000 * (lang_n + 5)::hugeint) // (
            sum(lang_n) OVER (PARTITION BY lang, source) + 5 * count(*) OVER (PARTITION BY lang, source)) AS q
    FROM grid
),
apart AS (
    SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM priced a JOIN priced b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
),
found AS (
    SELECT g.lang, g.source, 'pair' AS part, o.source AS item, coalesce(a.value, 0) AS value
    FROM groups g JOIN groups o ON g.lang = o.lang AND g.source <> o.source
    LEFT JOIN apart a ON a.lang = g.lang AND a.source = g.source AND a.item = o.source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM priced WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::bigint AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::int AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
"""

#: What ``jobs.url_verdicts`` returns, with every rule held against every page.
URL_VERDICTS = r"""
WITH rules (host, path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'), ('net', '/fr/', 'block')
),
sites AS (
    SELECT name || '.example.' || domain AS host
    FROM unnest(['ads-track', 'adult-x', 'casino-win', 'cheap-pills', 'free-bets', 'spam-farm']) AS n (name),
        unnest(['com', 'net', 'org']) AS d (domain)
),
parts AS (SELECT page_id, substr(url, instr(url, '://') + 3) AS rest, instr(url, '://') > 0 AS whole FROM pages),
places AS (
    SELECT page_id,
        CASE WHEN whole THEN translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') ELSE '' END AS host,
        CASE WHEN whole THEN regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) ELSE '' END AS path
    FROM parts
),
judged AS (
    SELECT page_id, host, path,
        (SELECT max_by((r.host || r.path, r.verdict), length(r.host || r.path)) FROM rules r
         WHERE (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)) AS hit,
        EXISTS (SELECT 1 FROM sites s WHERE p.host = s.host OR ends_with(p.host, '.' || s.host)) AS unwanted
    FROM places p
)
SELECT page_id, host, path, hit[1] AS rule, coalesce(hit[2], CASE WHEN unwanted THEN 'block' ELSE 'allow' END) AS verdict
FROM judged
"""
