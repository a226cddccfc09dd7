"""DuckDB SQL reference implementations of selected corpus jobs. Tests compare job output against these queries."""

RULE_STATISTICS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER later || ' ' || lead(word, 2) OVER later AS three
    FROM placed WINDOW later AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

EXACT_NEIGHBOURS_SQL = """
SELECT q.vec_id AS query_id, r.vec_id, list_dot_product(q.embedding::DOUBLE[], r.embedding::DOUBLE[]) AS score
FROM embeddings q JOIN embeddings r ON q.vec_id % 20 = 0 AND q.vec_id != r.vec_id
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score DESC, r.vec_id) <= 20
"""

TRAINING_TRIPLES_SQL = """
WITH rounded AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scored AS (
    SELECT a.vec_id AS anchor_id, r.vec_id, a.label = r.label AS is_alike,
           list_dot_product(a.vector, r.vector)::BIGINT AS score
    FROM rounded a JOIN rounded r ON a.vec_id % 100 = 0 AND a.vec_id != r.vec_id
), positives AS (
    FROM scored WHERE is_alike QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT p.anchor_id, p.vec_id AS positive_id,
       row_number() OVER (PARTITION BY p.anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INT AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n
  ON n.anchor_id = p.anchor_id AND NOT n.is_alike AND 100 * n.score BETWEEN 80 * p.score AND 100 * p.score
QUALIFY rank <= 5
"""

# Returns each page with its longest matching static ``rule`` and that rule's ``verdict``; both are null if none match.
URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), ruled AS (
    SELECT *, (SELECT arg_max([r.host || r.path, r.verdict], length(r.host || r.path)) FROM rules r
               WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)) AS best
    FROM located p
)
SELECT page_id, host, path, best[1] AS rule, best[2] AS verdict FROM ruled
"""
