"""DuckDB reference queries for the exact reports in ``associations``."""

from tracklace.queries.shared_sql import ENTRIES_CTE, TRACK_OVERLAPS_CTE

SIMILAR_PAIRS_EXACT_SQL = f"""WITH {TRACK_OVERLAPS_CTE}
SELECT pid AS pid_a, recpid AS pid_b, n_shared, n_united, distance
FROM track_overlaps WHERE source = 'corpus' AND pid < recpid AND 5 * n_shared > 2 * n_united"""

CHALLENGE_CORPUS_MATCHES_SQL = f"""WITH {TRACK_OVERLAPS_CTE}
SELECT * EXCLUDE (source) FROM track_overlaps WHERE source = 'challenge' AND 5 * n_shared > 2 * n_united"""

PLAYLIST_CLUSTERS_SQL = f"""WITH RECURSIVE {TRACK_OVERLAPS_CTE},
links AS MATERIALIZED (SELECT pid, recpid FROM track_overlaps WHERE source = 'corpus' AND 5 * n_shared > 2 * n_united),
reachable AS (
    SELECT pid, pid AS origin FROM playlists
    UNION SELECT recpid, origin FROM reachable JOIN links USING (pid) WHERE origin < recpid)
SELECT pid, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reachable GROUP BY pid"""

RELATED_TRACKS_SQL = f"""WITH {ENTRIES_CTE},
members AS (SELECT DISTINCT pid, track_uri, df FROM entries JOIN track_counts USING (track_uri) WHERE df >= 2),
pairs AS (
    SELECT a.track_uri, b.track_uri AS related_uri, count(*) AS n_shared,
           count(*) / (a.df + b.df - count(*)) AS similarity
    FROM members a JOIN members b ON a.pid = b.pid AND a.track_uri <> b.track_uri
    GROUP BY a.track_uri, b.track_uri, a.df, b.df)
SELECT track_uri, row_number() OVER (PARTITION BY track_uri ORDER BY similarity DESC, related_uri) AS related_rank,
       related_uri, n_shared, similarity
FROM pairs QUALIFY related_rank <= 10"""

FREQUENT_ARTIST_SETS_SQL = f"""WITH {ENTRIES_CTE},
corpus AS (SELECT count(*) AS n_all, greatest(10, (count(*) + 99) // 100) AS needed FROM playlists),
baskets AS (
    SELECT DISTINCT pid, artist_uri AS uri
    FROM entries JOIN artist_counts USING (artist_uri), corpus WHERE df >= needed),
subsets AS (
    SELECT [uri] AS uris FROM baskets
    UNION ALL SELECT [a.uri, b.uri] FROM baskets a JOIN baskets b USING (pid) WHERE a.uri < b.uri
    UNION ALL SELECT [a.uri, b.uri, c.uri] FROM baskets a JOIN baskets b USING (pid) JOIN baskets c USING (pid)
              WHERE a.uri < b.uri AND b.uri < c.uri)
SELECT array_to_string(uris, ',') AS artist_uris, len(uris) AS set_size, n AS n_playlists, n / n_all AS support
FROM (SELECT uris, count(*) AS n FROM subsets GROUP BY uris), corpus WHERE n >= needed"""
