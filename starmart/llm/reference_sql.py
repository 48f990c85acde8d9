"""DuckDB SQL for corpus queries whose results it can state, over the corpus tables as views."""

# Items' best twenty documents by weighted term counts.
RANKED_DOCUMENTS_SQL = r"""
WITH doc_terms AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                          '[0-9a-z\x{80}-\x{10FFFF}]+')) AS term
    FROM documents),
item_terms AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                           '[0-9a-z\x{80}-\x{10FFFF}]+')) AS term
    FROM benchmark),
wanted AS (SELECT item_id, term, count(*) AS times FROM item_terms GROUP BY ALL),
sizes AS (SELECT doc_id, count(*) AS n FROM doc_terms GROUP BY ALL),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM sizes),
held AS (SELECT doc_id, term, count(*) AS tf FROM doc_terms WHERE term IN (SELECT term FROM wanted) GROUP BY ALL),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM held, totals GROUP BY term),
worth AS (
    SELECT doc_id, term, w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // terms))) AS points
    FROM held JOIN weights USING (term) JOIN sizes USING (doc_id), totals),
scores AS (
    SELECT item_id, doc_id, sum(points * times)::BIGINT AS score
    FROM worth JOIN wanted USING (term) GROUP BY ALL HAVING sum(points * times) > 0)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores QUALIFY rank <= 20
"""

# Each page's longest rule of the crawl and its verdict.
JUDGED_PAGES_SQL = r"""
WITH rules(action, host, path) AS (VALUES
    ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
places AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '(?s)^.*?://([^/?#]*)([^?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '(?s)^.*?://([^/?#]*)([^?#]*)', 2), '') AS path
    FROM pages),
best AS (
    SELECT page_id, max_by(r.host || r.path, length(r.host || r.path)) AS rule, max_by(action, length(r.host || r.path)) AS action
    FROM places p JOIN rules r ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
    GROUP BY page_id)
SELECT page_id, host, path, rule, coalesce(action, 'allow') AS verdict FROM places LEFT JOIN best USING (page_id)
"""
