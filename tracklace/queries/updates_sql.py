"""DuckDB SQL equivalents of the queries in ``updates``."""

from tracklace.queries.shared_sql import ENTRIES_CTE

MERGED_CTE = """
merged AS (
    SELECT * FROM (SELECT * FROM playlists UNION ALL BY NAME SELECT * FROM playlist_updates)
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC NULLS LAST, update_id DESC NULLS LAST) = 1)"""

CORPUS_UPSERT_SQL = f"""WITH {MERGED_CTE}
SELECT pid, CASE WHEN update_id IS NULL THEN 'kept' WHEN pid IN (SELECT pid FROM playlists) THEN 'updated'
                 ELSE 'inserted' END AS outcome,
       update_id, name, modified_at, num_edits, num_followers, num_tracks,
       coalesce(array_to_string(list_transform(tracks, lambda entry: entry.track_uri), ','), '') AS track_uris
FROM merged"""

VOCABULARY_REFRESH_SQL = f"""WITH {ENTRIES_CTE}, {MERGED_CTE},
refitted AS (
    SELECT track_uri, count(*) AS tf, row_number() OVER (ORDER BY count(*) DESC, track_uri) AS tid
    FROM (SELECT pid, unnest(tracks, recursive := true) FROM merged) WHERE track_uri IS NOT NULL
    GROUP BY track_uri HAVING count(DISTINCT pid) >= 2 QUALIFY tid <= 2000000)
SELECT track_uri, CASE WHEN o.tid IS NULL THEN 'added' WHEN n.tid IS NULL THEN 'dropped' ELSE 'changed' END AS outcome,
       o.tid AS old_tid, n.tid AS new_tid, o.tf AS old_tf, n.tf AS new_tf
FROM track_vocabulary o FULL JOIN refitted n USING (track_uri)
WHERE o.tid IS DISTINCT FROM n.tid OR o.tf IS DISTINCT FROM n.tf"""
