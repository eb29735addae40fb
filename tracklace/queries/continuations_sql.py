"""DuckDB reference queries for the exact reports in ``continuations``."""

from tracklace.queries.shared_sql import (
    ENTRIES_CTE,
    EXACT_NEIGHBOURS_CTE,
    SAVED_NEIGHBOURS_CTE,
    VOTES_CTE,
)

BACKFILL_CTE = """
filler AS (
    SELECT row_number() OVER (ORDER BY tid) AS fill_rank, track_uri, tid
    FROM track_vocabulary ANTI JOIN seeds USING (track_uri) QUALIFY fill_rank <= 600)"""

# Must follow ``VOTES_CTE`` and a CTE that defines ``filler``.
RECOMMENDATIONS_CTE = """
offers AS (
    SELECT pid, track_uri, tid, votes FROM hot_tracks SEMI JOIN challenge_playlists USING (pid)
    UNION ALL SELECT pid, track_uri, tid, 0 FROM challenge_playlists, filler),
recommendations AS (
    SELECT pid, row_number() OVER (PARTITION BY pid ORDER BY max(votes) DESC, tid) AS rec_rank, track_uri,
           CASE WHEN max(votes) > 0 THEN 'neighbours' ELSE 'backfill' END AS source, max(votes) AS votes
    FROM offers ANTI JOIN seeds USING (pid, track_uri) GROUP BY pid, track_uri, tid QUALIFY rec_rank <= 500)"""

HOT_TRACK_LISTS_SQL = (
    f"WITH {SAVED_NEIGHBOURS_CTE}, {VOTES_CTE} SELECT * FROM hot_tracks"
)

HOT_TRACKS_WITH_RARE_SQL = f"""WITH {SAVED_NEIGHBOURS_CTE}, {VOTES_CTE}
SELECT pid, track_uri, votes, tid,
       row_number() OVER (PARTITION BY pid ORDER BY votes DESC, tid NULLS LAST, track_uri) AS track_rank
FROM all_votes LEFT JOIN track_vocabulary USING (track_uri)"""

CONTINUATION_SUBMISSION_SQL = f"""WITH {SAVED_NEIGHBOURS_CTE}, {VOTES_CTE}, {BACKFILL_CTE}, {RECOMMENDATIONS_CTE}
SELECT pid, count(track_uri) AS n_tracks, concat_ws(', ', pid, string_agg(track_uri, ', ' ORDER BY rec_rank)) AS line
FROM challenge_playlists LEFT JOIN recommendations USING (pid) GROUP BY pid"""

CONTINUE_PLAYLISTS_SQL = f"WITH {EXACT_NEIGHBOURS_CTE}, {VOTES_CTE}, {BACKFILL_CTE}, {RECOMMENDATIONS_CTE} SELECT * FROM recommendations"

BACKFILL_TRACKS_SQL = f"WITH {ENTRIES_CTE}, {BACKFILL_CTE} SELECT * FROM filler"
