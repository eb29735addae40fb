"""DuckDB SQL equivalents of the queries in ``sequences``."""

from tracklace.queries.shared_sql import BIGRAMS_CTE

SUCCESSORS_CTE = f"""{BIGRAMS_CTE},
successors AS (
    SELECT *, row_number() OVER (PARTITION BY first_uri ORDER BY n_occurrences DESC, second_uri) AS next_rank,
           n_occurrences / sum(n_occurrences) OVER (PARTITION BY first_uri) AS probability
    FROM bigram_counts)"""

BIGRAM_POPULARITY_SQL = f"""WITH {BIGRAMS_CTE}
SELECT *, row_number() OVER (ORDER BY n_occurrences DESC, first_uri, second_uri) AS pop_rank FROM bigram_counts"""

NGRAM_TOTALS_SQL = f"""WITH {BIGRAMS_CTE},
counts AS (
    SELECT 1 AS n, tf FROM track_counts
    UNION ALL SELECT 2, n_occurrences FROM bigram_counts
    UNION ALL SELECT 3, count(*) FROM bigrams a JOIN bigrams b ON a.pid = b.pid AND a.pos + 1 = b.pos
              GROUP BY a.first_uri, b.first_uri, b.second_uri)
SELECT n, coalesce(sum(tf), 0)::BIGINT AS n_occurrences, count(tf) AS n_distinct, count(*) FILTER (tf = 1) AS n_once,
       coalesce(max(tf), 0) AS max_occurrences
FROM range(1, 4) lengths(n) LEFT JOIN counts USING (n) GROUP BY n"""

BIGRAM_FREQUENCY_SPECTRUM_SQL = f"""WITH {BIGRAMS_CTE}
SELECT n_occurrences, count(*) AS n_bigrams, n_occurrences - lag(n_occurrences) OVER (ORDER BY n_occurrences) AS gap
FROM bigram_counts GROUP BY n_occurrences"""

BIGRAM_HEAD_SHARE_SQL = f"""WITH {BIGRAMS_CTE}
SELECT count(*) AS n_head, coalesce(sum(n), 0)::BIGINT AS head_occurrences, min(n) AS min_occurrences,
       max(n) AS max_occurrences, (SELECT count(*) FROM bigrams) AS all_occurrences,
       sum(n) / (SELECT count(*) FROM bigrams) AS head_share
FROM (SELECT n_occurrences AS n FROM bigram_counts ORDER BY n DESC LIMIT 10000)"""

NEXT_TRACK_TABLE_SQL = f"""WITH {SUCCESSORS_CTE}
SELECT first_uri AS track_uri, next_rank, second_uri AS next_uri, n_occurrences, probability
FROM successors WHERE next_rank <= 10"""

NEXT_TRACK_ACCURACY_SQL = f"""WITH {SUCCESSORS_CTE}
SELECT count(*) AS n_tests, count(*) FILTER (first_uri IN (SELECT first_uri FROM successors)) AS n_answered,
       count(next_rank) AS n_seen, count(*) FILTER (next_rank <= 10) AS n_top10,
       count(*) FILTER (next_rank = 1) AS n_top1, n_top1 / nullif(n_tests, 0) AS accuracy
FROM all_bigrams LEFT JOIN successors USING (first_uri, second_uri) WHERE source = 'trial'"""

TRACK_FLOW_RANK_SQL = f"""WITH RECURSIVE {SUCCESSORS_CTE},
nodes AS (
    SELECT track_uri, track_uri NOT IN (SELECT first_uri FROM successors) AS is_dead_end, count(*) OVER () AS n
    FROM track_counts),
scores AS (
    SELECT 0 AS step, track_uri, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, track_uri, 0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(score * is_dead_end::INT) OVER () / n)
    FROM scores JOIN nodes USING (track_uri) LEFT JOIN (
        SELECT second_uri AS track_uri, sum(score * probability) AS inflow
        FROM scores JOIN successors ON track_uri = first_uri GROUP BY second_uri) USING (track_uri)
    WHERE step < 20)
SELECT track_uri, score FROM scores WHERE step = 20"""
