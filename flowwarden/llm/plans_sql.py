"""DuckDB reference queries for the parts of the plans' results that can be expressed in SQL."""

_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"
_WORDS_CTE = f"""
    worded AS (
        SELECT doc_id, coalesce(text, '') AS text,
               regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN_SQL}) AS words
        FROM documents
    ),
    words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded)
"""


def _windows(window_size: int) -> str:
    return f"""
        windows AS (
            SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
            FROM words
            WINDOW ahead AS (
                PARTITION BY doc_id ORDER BY place
                ROWS BETWEEN CURRENT ROW AND {window_size - 1} FOLLOWING
            )
            QUALIFY count(*) OVER ahead = {window_size}
        )
    """


SUBSTRING_DEDUP = f"""
    WITH {_WORDS_CTE}, {_windows(13)},
    copied AS (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
    covered AS (SELECT doc_id, place + unnest(range(13)) AS place FROM copied),
    kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
        FROM words ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(rest, '')) AS kept_sha256
    FROM worded LEFT JOIN kept USING (doc_id)
"""

BASE_QUALITY_MEASURES = f"""
    WITH {_WORDS_CTE}, {_windows(5)},
    repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
    covered AS (SELECT doc_id, place + unnest(range(5)) AS place FROM repeated),
    counted AS (SELECT doc_id, count(DISTINCT place) AS n_covered FROM covered GROUP BY doc_id),
    lined AS (
        SELECT *, [l FOR l IN string_split(text, chr(10)) IF regexp_matches(l, {_WORD_PATTERN_SQL})] AS lines
        FROM worded
    )
    SELECT doc_id,
           len(words) AS n_words,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM lined LEFT JOIN counted USING (doc_id)
"""

URL_RULE_VERDICTS = """
    WITH rules (verdict, domain, prefix) AS (
        VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
               ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
    ),
    located AS (
        SELECT page_id,
               translate(regexp_extract(url, '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(url, '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, host, path, domain || prefix AS rule, verdict
    FROM located JOIN rules
      ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
    QUALIFY rank() OVER (PARTITION BY page_id, host, path ORDER BY length(rule) DESC) = 1
"""
