"""DuckDB SQL equivalents of the queries in ``names``."""

from tracklace.queries.shared_sql import ALL_PLAYLISTS_CTE, NAMES_CTE

WORD_COUNTS_CTE = f"""{NAMES_CTE},
word_counts AS (
    SELECT word, count(*) AS tf, count(DISTINCT pid) AS df
    FROM (SELECT pid, unnest(words) AS word FROM corpus_names) GROUP BY word)"""

CLEAN_NAME_TOKENS_SQL = f"""WITH {NAMES_CTE}
SELECT pid, clean_name, coalesce(array_to_string(tokens, ' '), '') AS tokens, len(tokens) AS n_tokens
FROM corpus_names"""

NAME_WORD_VOCABULARY_SQL = f"""WITH {WORD_COUNTS_CTE}
SELECT word, tf, df, row_number() OVER (ORDER BY tf DESC, word) AS word_rank FROM word_counts WHERE df >= 2"""

NAME_POPULARITY_SQL = f"""WITH {NAMES_CTE}
SELECT name_key, count(*) AS n_playlists, row_number() OVER (ORDER BY count(*) DESC, name_key) AS pop_rank
FROM corpus_names GROUP BY name_key"""

NAME_TOP_TRACKS_SQL = f"""WITH {NAMES_CTE},
shared AS (
    SELECT pid, name_key FROM corpus_names WHERE name_key <> '' QUALIFY count(*) OVER (PARTITION BY name_key) >= 2)
SELECT name_key, row_number() OVER (PARTITION BY name_key ORDER BY count(*) DESC, pop_rank) AS track_rank,
       track_uri, count(*) AS n_entries
FROM shared JOIN entries USING (pid) JOIN track_counts USING (track_uri)
GROUP BY name_key, track_uri, pop_rank QUALIFY track_rank <= 500"""

NAME_LENGTH_DISTRIBUTION_SQL = f"""WITH {NAMES_CTE},
lengths AS (
    SELECT source, 'plain' AS stage, len(words) AS n_tokens FROM all_names
    UNION ALL SELECT source, 'clean', len(tokens) FROM all_names)
SELECT source, stage, n_tokens, count(*) AS n_playlists FROM lengths WHERE source <> 'trial' GROUP BY ALL"""

FREQUENT_NAMES_SQL = f"""WITH {ALL_PLAYLISTS_CTE},
counts AS (SELECT source, coalesce(name, '') AS name, count(*) AS estimate FROM all_playlists GROUP BY ALL)
SELECT * FROM counts WHERE source <> 'trial' QUALIFY 100 * estimate > sum(estimate) OVER (PARTITION BY source)"""

# DuckDB's built-in edit distance counts bytes, so check for a single-character edit explicitly.
SIMILAR_NAME_WORDS_SQL = f"""WITH {WORD_COUNTS_CTE},
long_words AS (SELECT word, df FROM word_counts WHERE length(word) >= 4)
SELECT a.word AS word_a, b.word AS word_b, a.df AS playlists_a, b.df AS playlists_b
FROM long_words a JOIN long_words b ON a.word < b.word
WHERE (left(a.word, 2) = left(b.word, 2) OR right(a.word, 2) = right(b.word, 2))
  AND len(list_filter(range(length(a.word) + 1), lambda i: left(a.word, i) = left(b.word, i) AND (
          substr(a.word, i + 2) IN (substr(b.word, i + 1), substr(b.word, i + 2))
          OR substr(a.word, i + 1) = substr(b.word, i + 2)))) > 0"""
