"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT DISTINCT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.vector, c.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""

NEAR_COPY_CLASSES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        concat_ws(' ', words[i], words[i + 1], words[i + 2])
        FOR i IN generate_series(1, greatest(len(words) - 2, least(len(words), 1)))
    ]) AS shingles
    FROM worded
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT r.doc_id, l.other FROM reachable r JOIN links l ON r.other = l.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(other) FROM reachable r WHERE r.doc_id = s.doc_id) AS component_id
FROM sets s
"""

URL_VERDICTS_SQL = r"""
WITH sites(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), patterns(pattern, regex) AS (
    SELECT '||' || label || '.', '^([^/?]*\.)?' || label || '\.' FROM unnest(['ads', 'adserver']) AS t(label)
    UNION ALL
    SELECT '/' || step || '^', '/' || step || '([^\w.%-]|$)'
    FROM unnest(['login', 'logout', 'signup', 'cart', 'checkout']) AS t(step)
    UNION ALL
    VALUES ('/wp-admin/', '/wp-admin/'), ('/search?*q=', '/search\?.*q='), ('^sessionid=', '[^\w.%-]sessionid='),
           ('.exe|', '\.exe$'), ('.zip|', '\.zip$')
), parts AS (
    SELECT page_id, unnest(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)', ['site', 'path', 'query']))
    FROM pages
), urls AS (
    SELECT *, translate(site, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host FROM parts
), fits AS (
    SELECT page_id, host, path,
           (SELECT max_by({'rule': s.host || s.path, 'verdict': s.verdict}, length(s.host || s.path)) FROM sites s
            WHERE ends_with('.' || u.host, '.' || s.host) AND starts_with(u.path, s.path)) AS best,
           (SELECT first(pattern ORDER BY length(pattern) DESC, pattern DESC) FROM patterns
            WHERE regexp_matches(u.host || u.path || u.query, regex, 'is')) AS pattern
    FROM urls u
)
SELECT page_id, host, path, best.rule AS rule,
       coalesce(best.verdict, CASE WHEN pattern IS NULL THEN 'allow' ELSE 'block' END) AS verdict,
       CASE WHEN best IS NULL THEN pattern END AS pattern
FROM fits
"""
