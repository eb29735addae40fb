"""DuckDB SQL equivalents of the queries in ``popularity``."""

from tracklace.queries.shared_sql import BIGRAMS_CTE, ENTRIES_CTE

URI_COUNTS_CTE = """
uri_counts AS (
    SELECT replace(field, '_uri', '') AS kind, count(*) AS tf, count(DISTINCT pid) AS df
    FROM (UNPIVOT entries ON track_uri, artist_uri, album_uri INTO NAME field VALUE uri) GROUP BY field, uri)"""

PLAYLIST_ENTRIES_SQL = f"WITH {ENTRIES_CTE} SELECT * FROM entries"

TRACK_CATALOGUE_SQL = f"""WITH {ENTRIES_CTE}
SELECT DISTINCT track_uri, track_name, artist_name FROM entries WHERE track_uri IS NOT NULL"""

TRACK_POPULARITY_SQL = f"""WITH {ENTRIES_CTE}
SELECT track_uri, tf AS n_entries, df AS n_playlists, pop_rank,
       sum(tf) OVER (ORDER BY pop_rank) / sum(tf) OVER () AS cum_share
FROM track_counts"""

ARTIST_POPULARITY_SQL = f"""WITH {ENTRIES_CTE},
usual AS (
    SELECT artist_uri, artist_name FROM entries WHERE artist_name IS NOT NULL GROUP BY artist_uri, artist_name
    QUALIFY row_number() OVER (PARTITION BY artist_uri ORDER BY count(*) DESC, artist_name) = 1)
SELECT artist_uri, artist_name, tf AS n_entries, df AS n_playlists, pop_rank
FROM artist_counts LEFT JOIN usual USING (artist_uri)"""

TOP_TRACKS_NAMED_SQL = f"""WITH {ENTRIES_CTE}
SELECT DISTINCT pop_rank, track_uri, tf AS n_entries, track_name, artist_name
FROM track_counts JOIN entries USING (track_uri) WHERE pop_rank <= 10000"""

TRACK_RANK_BANDS_SQL = f"""WITH {ENTRIES_CTE}
SELECT min(pop_rank) AS first_rank, max(pop_rank) AS last_rank,
       arg_min(track_uri, pop_rank) AS first_uri, arg_max(track_uri, pop_rank) AS last_uri,
       max(tf) AS max_entries, min(tf) AS min_entries, sum(tf)::BIGINT AS n_entries
FROM track_counts ASOF JOIN (SELECT unnest([1, 101, 1001, 10001, 11001, 20001, 500001]) AS band) ON pop_rank >= band
GROUP BY band"""

SINGLETON_SHARE_SQL = f"""WITH {ENTRIES_CTE}, {URI_COUNTS_CTE}
SELECT kind, count(tf) AS n_items, count(*) FILTER (tf = 1) AS n_once, count(*) FILTER (df = 1) AS n_one_playlist,
       n_once / nullif(n_items, 0) AS once_share
FROM (SELECT unnest(['track', 'artist', 'album']) AS kind) LEFT JOIN uri_counts USING (kind) GROUP BY kind"""

POWER_LAW_FIT_SQL = f"""WITH {BIGRAMS_CTE}, {URI_COUNTS_CTE},
points AS (
    SELECT kind, ln(tf) AS y, ln(row_number() OVER (PARTITION BY kind ORDER BY tf DESC)) AS x
    FROM (SELECT kind, tf FROM uri_counts UNION ALL SELECT 'bigram', n_occurrences FROM bigram_counts))
SELECT kind, count(y) AS n_items,
       CASE WHEN count(y) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(y) > 1 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r2
FROM (SELECT unnest(['track', 'artist', 'album', 'bigram']) AS kind) LEFT JOIN points USING (kind) GROUP BY kind"""
