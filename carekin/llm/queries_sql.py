"""DuckDB reference queries for the corpus jobs, or for the model-independent part of their output."""

from __future__ import annotations

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


def _split_words_sql(text_expr: str) -> str:
    return f"regexp_extract_all(coalesce({text_expr}, ''), '[^{_WHITESPACE_CHARS}]+')"


def _ascii_lower_sql(text_expr: str) -> str:
    return f"translate({text_expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _word_window_ctes(window_size: int) -> str:
    """Build the CTEs ``split`` (words per document) and ``windows`` (hashed sliding word windows)."""
    return f"""
        split AS (SELECT doc_id, text, {_split_words_sql("text")} AS words FROM documents),
        windows AS (
            SELECT doc_id, unnest(range(1, len(words) - {window_size} + 2)) AS start,
                   unnest([md5_number(array_to_string(words[i:i + {window_size - 1}], ' '))
                           FOR i IN range(1, len(words) - {window_size} + 2)]) AS content
            FROM split
        )"""


def _reachability_ctes(min_jaccard_percent: int) -> str:
    """Build the CTEs ``sets`` (four-word shingles) and ``reached`` (transitive closure of matches)."""
    return f"""
        sets AS (
            SELECT doc_id, list_distinct([
                array_to_string(words[i:i + 3], ' ')
                FOR i IN range(1, greatest(len(words) - 3, least(len(words), 1)) + 1)
            ]) AS shingles
            FROM (SELECT doc_id, {_split_words_sql(_ascii_lower_sql("text"))} AS words FROM documents)
        ),
        held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
        links AS MATERIALIZED (
            SELECT a.doc_id AS one, b.doc_id AS other
            FROM held a JOIN held b USING (shingle)
            GROUP BY a.doc_id, b.doc_id, a.size, b.size
            HAVING 100 * count(*) >= {min_jaccard_percent} * (a.size + b.size - count(*))
        ),
        reached(doc_id, other) AS (
            SELECT doc_id, doc_id FROM documents
            UNION
            SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
        )"""


_LINES_CTE = """
    lines AS (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
    )"""

UNIGRAM_SCORES = f"""
    WITH tokens AS (
        SELECT doc_id, held_out, unnest(list_append({_split_words_sql(_ascii_lower_sql("text"))}, '')) AS token
        FROM documents JOIN folds USING (doc_id)
    ),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
           sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals
    GROUP BY doc_id, held_out, n
"""

QUALITY_COUNTS = f"""
    WITH {_word_window_ctes(5)}, {_LINES_CTE},
    repeats AS (
        SELECT doc_id, count(DISTINCT start + step) AS n
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
             range(5) r(step)
        GROUP BY doc_id
    ),
    duplicates AS (
        SELECT doc_id, count(*) - count(DISTINCT line) AS n
        FROM lines WHERE len({_split_words_sql("line")}) > 0 GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words,
           coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           coalesce(duplicates.n, 0) AS n_dup_lines, coalesce(repeats.n, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM split LEFT JOIN duplicates USING (doc_id) LEFT JOIN repeats USING (doc_id)
"""

NEAR_DUPLICATE_COMPONENTS = f"""
    WITH RECURSIVE {_reachability_ctes(85)}
    SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id,
           count(*) AS component_size
    FROM reached JOIN sets USING (doc_id) GROUP BY doc_id
"""

MINHASH_COMPONENTS = f"""
    WITH RECURSIVE {_reachability_ctes(80)}
    SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id,
           doc_id = component_id AS kept
    FROM reached JOIN sets USING (doc_id) GROUP BY doc_id
"""

REPEATED_WORD_COUNTS = f"""
    WITH {_word_window_ctes(50)},
    repeats AS (
        SELECT doc_id, start, row_number() OVER (PARTITION BY content ORDER BY doc_id, start) AS nth
        FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1
    ),
    covered AS (SELECT doc_id, start + step AS place, nth FROM repeats, range(50) r(step))
    SELECT doc_id, n_words, count(DISTINCT place) AS repeated_words,
           count(DISTINCT place) FILTER (nth > 1) AS removed_words
    FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN covered USING (doc_id)
    GROUP BY doc_id, n_words
"""

_LINE_KEY_EXPR = _ascii_lower_sql(
    f"regexp_replace(line, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"
)
SHARED_LINE_REMOVAL = f"""
    WITH {_LINES_CTE},
    judged AS (
        SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3
                  AND doc_id < max(doc_id) OVER same AS dropped
        FROM (SELECT *, {_LINE_KEY_EXPR} AS key FROM lines)
        WINDOW same AS (PARTITION BY key)
    )
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), ''))
               AS kept_sha256
    FROM judged GROUP BY doc_id
"""
