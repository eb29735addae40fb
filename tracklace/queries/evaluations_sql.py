"""DuckDB reference queries for the exact reports in ``evaluations``."""

from tracklace.queries.shared_sql import FEATURES_CTE, HISTOGRAMS_CTE

SPLIT_CTE = f"""{FEATURES_CTE},
known AS (SELECT track_uri, pop_rank AS tid FROM track_counts WHERE tf >= 2),
trial_tracks AS (
    SELECT pid, track_uri, tid, min(pos) AS pos FROM all_entries JOIN known USING (track_uri) WHERE source = 'trial'
    GROUP BY pid, track_uri, tid QUALIFY count(*) OVER (PARTITION BY pid) > 5),
split AS (
    SELECT *, 'first' AS strategy, row_number() OVER (PARTITION BY pid ORDER BY pos) <= 5 AS is_seed FROM trial_tracks
    UNION ALL SELECT *, 'popular', row_number() OVER (PARTITION BY pid ORDER BY tid) <= 5 FROM trial_tracks)"""

SEED_SIMILARITIES_CTE = """
corpus_sets AS (
    SELECT pid AS recpid, tid, count(*) OVER (PARTITION BY pid) AS size
    FROM entries JOIN known USING (track_uri) GROUP BY pid, tid),
similarities AS (
    SELECT strategy, pid, recpid, count(*) / (5 + size - count(*)) AS similarity
    FROM trials JOIN corpus_sets USING (tid) WHERE is_seed GROUP BY strategy, pid, recpid, size)"""

# Each search variant defines ``trials`` (the seed/holdout split with neighbour count ``k``) and ``similarities``.
SEARCH_BY_SEEDS_CTE = (
    f"{SPLIT_CTE}, trials AS (SELECT *, 100 AS k FROM split), {SEED_SIMILARITIES_CTE}"
)

SEARCH_BY_NEIGHBOUR_COUNT_CTE = f"""{SPLIT_CTE},
trials AS (
    SELECT * REPLACE (k AS strategy) FROM split, (VALUES (25), (50), (100), (200)) counts(k)
    WHERE split.strategy = 'first'), {SEED_SIMILARITIES_CTE}"""

SEARCH_BY_FEATURES_CTE = f"""{SPLIT_CTE},
choices(strategy, kinds) AS (
    VALUES ('tracks', ['track']), ('artists', ['artist']), ('combined', ['track', 'artist', 'token'])),
first_split AS (SELECT * EXCLUDE (strategy) FROM split WHERE strategy = 'first'),
trials AS (SELECT first_split.*, strategy, 100 AS k FROM first_split, choices),
shown AS (
    SELECT * FROM all_terms WHERE source = 'corpus' OR (source = 'trial' AND kind = 'token')
    UNION ALL SELECT t.* FROM all_terms t JOIN first_split USING (pid, pos) WHERE source = 'trial' AND is_seed),
term_sets AS (
    SELECT strategy, source, pid, tid, count(*) OVER (PARTITION BY strategy, source, pid) AS size
    FROM shown JOIN feature_vocabulary USING (term) JOIN choices ON list_contains(kinds, kind)
    GROUP BY strategy, source, pid, tid),
similarities AS (
    SELECT strategy, q.pid, c.pid AS recpid, count(*) / (q.size + c.size - count(*)) AS similarity
    FROM term_sets q JOIN term_sets c USING (strategy, tid) WHERE q.source = 'trial' AND c.source = 'corpus'
    GROUP BY strategy, q.pid, c.pid, q.size, c.size)"""

SCORES_CTE = """
neighbours AS (
    SELECT strategy, pid, recpid FROM similarities JOIN (SELECT DISTINCT strategy, k FROM trials) USING (strategy)
    QUALIFY row_number() OVER (PARTITION BY strategy, pid ORDER BY similarity DESC, recpid) <= k),
votes AS (
    SELECT strategy, n.pid, tid, count(*) AS votes
    FROM neighbours n JOIN entries e ON e.pid = recpid JOIN known USING (track_uri) GROUP BY ALL),
ranking AS (
    SELECT *, row_number() OVER (PARTITION BY strategy, pid ORDER BY votes DESC, tid) AS rec_rank
    FROM votes ANTI JOIN (SELECT * FROM trials WHERE is_seed) USING (strategy, pid, tid)),
held_out AS (
    SELECT strategy, pid, track_uri, tid, coalesce(votes, 0) AS votes, rec_rank
    FROM trials LEFT JOIN ranking USING (strategy, pid, tid) WHERE NOT is_seed),
scores AS (
    SELECT strategy, pid, coalesce(n, 0) AS n_neighbours, count(*) AS n_held_out,
           count(*) FILTER (rec_rank <= 500) AS n_top500, count(*) FILTER (rec_rank IS NULL) AS n_unranked,
           n_top500 / n_held_out AS recall
    FROM held_out LEFT JOIN (SELECT strategy, pid, count(*) AS n FROM neighbours GROUP BY ALL) USING (strategy, pid)
    GROUP BY strategy, pid, n)"""

SEED_SPLIT_SQL = (
    f"WITH {SPLIT_CTE} SELECT pid, strategy, track_uri, pos, is_seed FROM split"
)

HOLDOUT_EVALUATION_SQL = f"""WITH {SEARCH_BY_SEEDS_CTE}, {SCORES_CTE}
SELECT * EXCLUDE (strategy) FROM scores WHERE strategy = 'first'"""

HOLDOUT_TRACK_RANKS_SQL = f"""WITH {SEARCH_BY_SEEDS_CTE}, {SCORES_CTE}
SELECT * EXCLUDE (strategy) FROM held_out WHERE strategy = 'first'"""

HOLDOUT_RANK_HISTOGRAM_SQL = f"""WITH {SEARCH_BY_SEEDS_CTE}, {SCORES_CTE},
samples AS (SELECT strategy AS series, 11 AS bins, rec_rank AS value FROM held_out), {HISTOGRAMS_CTE}
SELECT bin_no, left_edge, frequency FROM histograms WHERE series = 'first'"""

HOLDOUT_RANKING_QUALITY_SQL = f"""WITH {SEARCH_BY_SEEDS_CTE}, {SCORES_CTE}
SELECT pid, n_held_out, count(*) FILTER (rec_rank <= n_held_out) / n_held_out AS r_precision,
       coalesce(sum(1 / log2(rec_rank + 1)) FILTER (rec_rank <= 500), 0)
           / list_sum(list_transform(range(least(n_held_out, 500)), lambda i: 1 / log2(i + 2))) AS ndcg,
       coalesce(min((rec_rank - 1) // 10) FILTER (rec_rank <= 500), 51) AS clicks
FROM held_out JOIN scores USING (strategy, pid) WHERE strategy = 'first' GROUP BY pid, n_held_out"""

CHALLENGE_REHEARSAL_SQL = f"""WITH {FEATURES_CTE},
seed_counts AS (SELECT unnest([0, 1, 5, 10, 25, 100])::BIGINT AS n_seeds),
withheld AS (
    SELECT n_seeds, pid, track_uri, count(*) OVER (PARTITION BY n_seeds, pid) AS n_held_out
    FROM all_entries, seed_counts WHERE source = 'trial' AND track_uri IS NOT NULL
    GROUP BY n_seeds, pid, track_uri HAVING min(pos) >= n_seeds),
cases AS (SELECT DISTINCT n_seeds, pid FROM withheld),
shown AS (SELECT * FROM cases JOIN all_terms USING (pid) WHERE source = 'trial' AND coalesce(pos < n_seeds, true)),
shown_tracks AS (SELECT n_seeds, pid, term AS track_uri FROM shown WHERE kind = 'track'),
queries AS (
    SELECT n_seeds, pid, tid, count(*) OVER (PARTITION BY n_seeds, pid) AS size
    FROM shown JOIN feature_vocabulary USING (term) GROUP BY n_seeds, pid, tid QUALIFY size >= 2),
neighbours AS (
    SELECT n_seeds, q.pid, c.pid AS recpid, count(*) / (size + n_terms - count(*)) AS similarity
    FROM queries q JOIN features c USING (tid) WHERE source = 'corpus' GROUP BY n_seeds, q.pid, c.pid, size, n_terms
    QUALIFY row_number() OVER (PARTITION BY n_seeds, q.pid ORDER BY similarity DESC, c.pid) <= 100),
filler AS (
    SELECT n_seeds, track_uri
    FROM (FROM track_vocabulary, seed_counts) ANTI JOIN shown_tracks USING (n_seeds, track_uri)
    QUALIFY row_number() OVER (PARTITION BY n_seeds ORDER BY tid) <= 600),
offers AS (
    SELECT n_seeds, n.pid, track_uri, 1 AS vote FROM neighbours n JOIN entries e ON e.pid = recpid
    UNION ALL SELECT n_seeds, pid, track_uri, 0 FROM cases JOIN filler USING (n_seeds)),
lists AS (
    SELECT n_seeds, pid, track_uri, sum(vote) AS votes,
           row_number() OVER (PARTITION BY n_seeds, pid ORDER BY sum(vote) DESC, tid) AS rec_rank
    FROM offers JOIN track_vocabulary USING (track_uri) ANTI JOIN shown_tracks USING (n_seeds, pid, track_uri)
    GROUP BY n_seeds, pid, track_uri, tid QUALIFY rec_rank <= 500),
sizes AS (SELECT n_seeds, pid, count(*) AS n, count(*) FILTER (votes = 0) AS n_filled FROM lists GROUP BY ALL)
SELECT n_seeds, pid, n_held_out, coalesce(n, 0) AS n_listed, coalesce(n_filled, 0) AS n_backfill,
       count(rec_rank) AS n_hits, count(*) FILTER (rec_rank <= n_held_out) / n_held_out AS r_precision,
       coalesce(sum(1 / log2(rec_rank + 1)), 0)
           / list_sum(list_transform(range(least(n_held_out, 500)), lambda i: 1 / log2(i + 2))) AS ndcg,
       coalesce(min((rec_rank - 1) // 10), 51) AS clicks
FROM withheld LEFT JOIN lists USING (n_seeds, pid, track_uri) LEFT JOIN sizes USING (n_seeds, pid)
GROUP BY n_seeds, pid, n_held_out, n, n_filled"""

SEED_CHOICE_COMPARISON_SQL = f"""WITH {SEARCH_BY_SEEDS_CTE}, {SCORES_CTE}
SELECT strategy, count(pid) AS n_trials, count(*) FILTER (n_neighbours = 100) AS n_full,
       avg(n_neighbours) AS mean_neighbours, coalesce(sum(n_held_out), 0)::BIGINT AS n_held_out,
       coalesce(sum(n_top500), 0)::BIGINT AS n_top500, avg(recall) AS mean_recall
FROM (SELECT unnest(['first', 'popular']) AS strategy) LEFT JOIN scores USING (strategy) GROUP BY strategy"""

FEATURE_CHOICE_COMPARISON_SQL = f"""WITH {SEARCH_BY_FEATURES_CTE}, {SCORES_CTE}
SELECT strategy AS features, count(pid) AS n_trials, coalesce(sum(n_held_out), 0)::BIGINT AS n_held_out,
       coalesce(sum(n_top500), 0)::BIGINT AS n_top500, avg(recall) AS mean_recall
FROM choices LEFT JOIN scores USING (strategy) GROUP BY strategy"""

NEIGHBOUR_COUNT_COMPARISON_SQL = f"""WITH {SEARCH_BY_NEIGHBOUR_COUNT_CTE}, {SCORES_CTE}
SELECT strategy::BIGINT AS k, count(pid) AS n_trials, avg(n_neighbours) AS mean_neighbours,
       coalesce(sum(n_held_out), 0)::BIGINT AS n_held_out, coalesce(sum(n_top500), 0)::BIGINT AS n_top500,
       avg(recall) AS mean_recall
FROM (SELECT unnest([25, 50, 100, 200]) AS strategy) LEFT JOIN scores USING (strategy) GROUP BY strategy"""

POPULARITY_BASELINE_RECALL_SQL = f"""WITH {SPLIT_CTE},
trials AS (SELECT * FROM split WHERE strategy = 'first'),
offers AS (SELECT pid, tid FROM (SELECT DISTINCT pid FROM trials), known WHERE tid <= 505),
recommended AS (
    SELECT pid, tid, row_number() OVER (PARTITION BY pid ORDER BY tid) AS rec_rank
    FROM offers ANTI JOIN (SELECT * FROM trials WHERE is_seed) USING (pid, tid) QUALIFY rec_rank <= 500)
SELECT pid, count(*) AS n_held_out, count(rec_rank) AS n_top500, min(rec_rank) AS first_hit_rank,
       count(rec_rank) / count(*) AS recall
FROM trials LEFT JOIN recommended USING (pid, tid) WHERE NOT is_seed GROUP BY pid"""
