"""DuckDB reference SQL for the corpus queries that can be expressed in SQL."""

JACCARD_JOIN = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents),
sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, greatest(len(w) - 3, 2)), lambda i: array_to_string(w[i:i + 4], ' '))) AS s
    FROM words WHERE len(w) > 0),
postings AS MATERIALIZED (SELECT doc_id, len(s) AS size, unnest(s) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM postings a JOIN postings b USING (shingle)
    WHERE a.doc_id <> b.doc_id GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, (SELECT count(*) FROM postings WHERE doc_id = r.doc_id) AS n_shingles,
    min(origin) AS component_id, (SELECT count(*) FROM links WHERE doc_id = r.doc_id) AS n_links
FROM reached r GROUP BY doc_id"""

URL_FILTER = """
WITH urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages),
rules(domain, start, decision) AS (VALUES
    ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
sites(listed) AS (VALUES ('ads-track.example.com'), ('casino-win.example.com'),
    ('cheap-pills.example.com'), ('free-bets.example.com'))
SELECT page_id, host, path, domain || start AS rule,
    coalesce(decision, if(listed IS NULL, 'allow', 'block')) AS verdict, listed
FROM urls
    LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
    LEFT JOIN sites ON ends_with('.' || host, '.' || listed)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""
