"""DuckDB SQL equivalents of the queries in ``profiles``."""

from tracklace.queries.shared_sql import ENTRIES_CTE, HISTOGRAMS_CTE

CORPUS_PROFILE_SQL = f"""WITH {ENTRIES_CTE}
SELECT count(*) AS n_playlists, count(*) FILTER (n = 0) AS n_empty, coalesce(sum(n), 0)::BIGINT AS n_entries,
       avg(n) AS mean_length, max(n) AS max_length,
       (SELECT count(DISTINCT track_uri) FROM entries) AS n_tracks,
       (SELECT count(DISTINCT artist_uri) FROM entries) AS n_artists,
       (SELECT count(DISTINCT album_uri) FROM entries) AS n_albums,
       count(DISTINCT name) AS n_names
FROM (SELECT name, coalesce(len(tracks), 0) AS n FROM playlists)"""

CHALLENGE_PROFILE_SQL = """
SELECT coalesce(len(tracks), 0) AS n_seeds,
       CASE WHEN name IS NULL THEN 'null' WHEN name = '' THEN 'empty' ELSE 'given' END AS name_state,
       count(*) AS n_playlists, count(*) FILTER (num_samples IS DISTINCT FROM coalesce(len(tracks), 0)) AS n_miscounted,
       min(num_holdouts) AS min_holdouts, avg(num_holdouts) AS mean_holdouts, max(num_holdouts) AS max_holdouts
FROM challenge_playlists GROUP BY ALL"""

FIELD_HISTOGRAMS_SQL = f"""WITH
samples AS (
    SELECT ['corpus', 'num_tracks'] AS series, 27 AS bins, num_tracks AS value FROM playlists
    UNION ALL SELECT ['corpus', 'num_followers'], 27, num_followers FROM playlists
    UNION ALL SELECT ['corpus', 'num_edits'], 11, num_edits FROM playlists
    UNION ALL SELECT ['challenge', 'num_samples'], 27, num_samples FROM challenge_playlists
    UNION ALL SELECT ['challenge', 'num_tracks'], 27, num_tracks FROM challenge_playlists), {HISTOGRAMS_CTE}
SELECT series[1] AS source, series[2] AS field, bin_no, left_edge, frequency FROM histograms"""

VECTOR_LENGTH_SUMMARY_SQL = f"""WITH {ENTRIES_CTE},
kept AS (SELECT pid, track_uri FROM entries JOIN track_counts USING (track_uri) WHERE pop_rank <= 262144),
lengths AS (
    SELECT 'entries' AS measure, coalesce(len(tracks), 0) AS n FROM playlists
    UNION ALL SELECT 'nonzeros', count(DISTINCT track_uri) FROM playlists LEFT JOIN kept USING (pid) GROUP BY pid)
SELECT measure, count(n) AS n_playlists, count(*) FILTER (n = 0) AS n_zero, avg(n) AS mean_value,
       stddev_samp(n) AS stddev_value, min(n) AS min_value, quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.5) AS q2,
       quantile_cont(n, 0.75) AS q3, max(n) AS max_value
FROM (SELECT unnest(['entries', 'nonzeros']) AS measure) LEFT JOIN lengths USING (measure) GROUP BY measure"""
