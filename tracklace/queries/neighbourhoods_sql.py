"""DuckDB SQL equivalents of the queries in ``neighbourhoods``."""

from tracklace.queries.shared_sql import HISTOGRAMS_CTE, SAVED_NEIGHBOURS_CTE, VOTES_CTE

NEIGHBOUR_LIST_LENGTHS_SQL = f"""WITH {SAVED_NEIGHBOURS_CTE},
unresolved AS (SELECT slots.pid, count(*) AS n FROM slots ANTI JOIN playlists p ON p.pid = recpid GROUP BY ALL)
SELECT coalesce(len(recpl), 0) AS list_length, count(*) AS n_lists, coalesce(sum(n), 0)::BIGINT AS n_unresolved
FROM lists LEFT JOIN unresolved USING (pid) GROUP BY ALL"""

NEIGHBOUR_DETAILS_SQL = f"""WITH {SAVED_NEIGHBOURS_CTE}
SELECT slots.pid, slot, recpid, name, modified_at, num_edits, num_followers, num_tracks
FROM slots JOIN playlists p ON p.pid = recpid"""

NEIGHBOURHOOD_THEMES_SQL = f"""WITH {SAVED_NEIGHBOURS_CTE},
keyed AS (
    SELECT n.pid, nullif(name_key, '') AS their_key, count(*) AS n
    FROM neighbours n JOIN corpus_names c ON c.pid = recpid GROUP BY ALL)
SELECT pid, coalesce(sum(n), 0)::BIGINT AS n_neighbours,
       first(their_key ORDER BY n DESC, their_key) FILTER (their_key IS NOT NULL) AS theme,
       coalesce(max(n) FILTER (their_key IS NOT NULL), 0) AS n_theme,
       coalesce(max(n) FILTER (their_key = name_key), 0) AS n_own_name
FROM all_names LEFT JOIN keyed USING (pid) WHERE source = 'challenge' GROUP BY pid"""

NEIGHBOURHOOD_ARTISTS_SQL = f"""WITH {SAVED_NEIGHBOURS_CTE}
SELECT n.pid, artist_uri, count(*) AS votes, count(DISTINCT recpid) AS n_neighbours,
       row_number() OVER (PARTITION BY n.pid ORDER BY count(*) DESC, pop_rank) AS artist_rank
FROM neighbours n JOIN entries e ON e.pid = recpid JOIN artist_counts USING (artist_uri)
GROUP BY n.pid, artist_uri, pop_rank"""

VOTE_HISTOGRAM_SQL = f"""WITH {SAVED_NEIGHBOURS_CTE}, {VOTES_CTE},
samples AS (SELECT 'votes' AS series, 21 AS bins, votes AS value FROM all_votes), {HISTOGRAMS_CTE}
SELECT bin_no, left_edge, frequency FROM histograms"""

SEED_TRACK_RANKS_SQL = f"""WITH {SAVED_NEIGHBOURS_CTE}, {VOTES_CTE}
SELECT pid, track_uri, votes, track_rank FROM seeds LEFT JOIN hot_tracks USING (pid, track_uri)"""

MISSING_PLAYLISTS_SQL = f"""WITH {SAVED_NEIGHBOURS_CTE}, {VOTES_CTE}
SELECT pid, CASE WHEN pid NOT IN (SELECT pid FROM lists) THEN 'not_searched'
                 WHEN pid NOT IN (SELECT pid FROM neighbours) THEN 'no_neighbours'
                 WHEN pid NOT IN (SELECT pid FROM hot_tracks) THEN 'no_ranked_track'
                 ELSE 'only_seeds' END AS reason
FROM challenge_playlists WHERE pid NOT IN (SELECT pid FROM hot_tracks ANTI JOIN seeds USING (pid, track_uri))"""

CONTINUATION_FUNNEL_SQL = f"""WITH {SAVED_NEIGHBOURS_CTE}, {VOTES_CTE},
new_tracks AS (SELECT pid FROM hot_tracks ANTI JOIN seeds USING (pid, track_uri))
SELECT 0::BIGINT AS stage_no, 'challenge_playlists' AS stage, count(*) AS n_playlists FROM challenge_playlists
UNION ALL SELECT 1, 'searched', count(*) FROM challenge_playlists SEMI JOIN lists USING (pid)
UNION ALL SELECT 2, 'with_neighbours', count(*) FROM challenge_playlists SEMI JOIN neighbours USING (pid)
UNION ALL SELECT 3, 'with_ranked_tracks', count(*) FROM challenge_playlists SEMI JOIN hot_tracks USING (pid)
UNION ALL SELECT 4, 'with_new_tracks', count(*) FROM challenge_playlists SEMI JOIN new_tracks USING (pid)"""
