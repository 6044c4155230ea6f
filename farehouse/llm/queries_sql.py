"""Independent DuckDB SQL reference implementations of the text queries, used in tests.

For queries with a learned component, the SQL returns only the columns that do not depend on it.
"""

_WORDS_CTE = r"""
split AS (
    SELECT *, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
        len(words) AS n_words
    FROM split
)"""


def _repeat_coverage_cte(width: int, partition_by: str) -> str:
    """Build CTEs that flag words covered by a window repeated within its `partition_by` group."""
    return f"""{_WORDS_CTE},
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING
    ) AS content
    FROM placed
), judged AS (
    SELECT doc_id, word, place,
        place + {width - 1} <= n_words AND count(*) OVER (PARTITION BY {partition_by}) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN {width - 1} PRECEDING AND CURRENT ROW
    ) AS is_covered
    FROM judged
)"""


REPEATED_PASSAGES = f"""
WITH {_repeat_coverage_cte(35, "content")}
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_covered) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_covered), ''))
        AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

BASE_RULE_COUNTS = rf"""
WITH {_repeat_coverage_cte(5, "doc_id, content")},
repeats AS (SELECT doc_id, count(*) AS n FROM covered WHERE is_covered GROUP BY doc_id),
lined AS (
    SELECT *, [
        line FOR line IN string_split(coalesce(text, ''), chr(10))
        IF regexp_matches(line, '[^\x20\x09-\x0D]')
    ] AS lines
    FROM split
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE {_WORDS_CTE},
sets AS (
    SELECT doc_id, list_distinct([
        coalesce(array_to_string(words[i:i + 4], ' '), '')
        FOR i IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingles
    FROM split
), entries AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached AS (
    FROM links UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other
), classes AS (
    SELECT doc_id, min(other) AS class_id, count(*) AS class_size FROM reached GROUP BY doc_id
)
SELECT classes.*, count(*) - 1 AS n_links FROM classes JOIN links USING (doc_id) GROUP BY ALL
"""

LISTED_URL_RULES = """
WITH parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path, translate(
        regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS host
    FROM pages
), rules(domain, prefix) AS (VALUES
    ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'),
    ('net', '/fr/')
)
SELECT page_id, host, path, max_by(domain || prefix, length(domain || prefix)) AS rule
FROM parts LEFT JOIN rules
    ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
GROUP BY ALL
"""
