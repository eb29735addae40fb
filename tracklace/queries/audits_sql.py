"""DuckDB reference queries for the reports in ``audits``."""

from tracklace.queries.shared_sql import ENTRIES_CTE

DRAFT_CTE = r"""
split_lines AS (
    SELECT file_name, line_no, starts_with(line, '"') OR ends_with(line, '"') AS quoted,
           list_transform(string_split(regexp_replace(regexp_replace(line, '^"', ''), '"\z', ''), ','),
                          lambda piece: trim(piece, ' ')) AS pieces
    FROM draft_lines WHERE trim(line, ' ') <> '' AND NOT starts_with(line, 'team_info')),
draft AS (
    SELECT file_name, line_no, quoted, pieces[2:] AS items,
           CASE WHEN regexp_full_match(pieces[1], '[0-9]{1,18}') THEN pieces[1]::BIGINT END AS pid
    FROM split_lines)"""

CORPUS_CHECK_SQL = f"""WITH {ENTRIES_CTE},
problems AS (
    SELECT pid, 'no_name' AS problem, 1 AS amount FROM playlists WHERE coalesce(name, '') = ''
    UNION ALL SELECT pid, 'no_tracks', 1 FROM playlists WHERE coalesce(len(tracks), 0) = 0
    UNION ALL SELECT pid, 'no_count', 1 FROM playlists WHERE num_tracks IS NULL
    UNION ALL SELECT pid, 'wrong_count', num_tracks - coalesce(len(tracks), 0) FROM playlists
    UNION ALL SELECT pid, 'missing_uri', count(*) - count(track_uri || artist_uri || album_uri)
              FROM entries GROUP BY pid
    UNION ALL SELECT pid, 'repeated_track', count(track_uri) - count(DISTINCT track_uri) FROM entries GROUP BY pid)
SELECT * FROM problems WHERE amount <> 0"""

URI_CONFLICTS_SQL = f"""WITH {ENTRIES_CTE},
claims AS (
    SELECT 'track_name' AS relation, track_uri AS uri, track_name AS value FROM entries
    UNION ALL SELECT 'track_artist', track_uri, artist_uri FROM entries
    UNION ALL SELECT 'track_album', track_uri, album_uri FROM entries
    UNION ALL SELECT 'artist_name', artist_uri, artist_name FROM entries),
counts AS (SELECT *, count(*) AS n FROM claims WHERE uri IS NOT NULL AND value IS NOT NULL GROUP BY ALL)
SELECT relation, uri, count(*) AS n_values, first(value ORDER BY n DESC, value) AS usual_value,
       (sum(n) - max(n))::BIGINT AS n_other
FROM counts GROUP BY relation, uri HAVING count(*) > 1"""

DUPLICATE_SEEDS_SQL = f"""WITH {ENTRIES_CTE}
SELECT pid, track_uri, count(*) AS n_entries, min(pos) AS first_pos, max(pos) AS last_pos
FROM all_entries WHERE source = 'challenge' AND track_uri IS NOT NULL GROUP BY pid, track_uri HAVING count(*) > 1"""

SUBMISSION_AUDIT_SQL = f"""WITH {ENTRIES_CTE}, {DRAFT_CTE},
items AS (SELECT file_name, line_no, unnest(items) AS item FROM draft),
counted AS (
    SELECT file_name, line_no, d.pid, c.pid IS NOT NULL AS known_pid, quoted, count(item) AS n_items,
           count(*) FILTER (item = '') AS n_blank, count(*) FILTER (length(item) NOT IN (0, 36)) AS n_malformed,
           count(nullif(item, '')) - count(DISTINCT nullif(item, '')) AS n_repeated,
           count(DISTINCT track_uri) AS n_seeds
    FROM draft d LEFT JOIN items USING (file_name, line_no) LEFT JOIN challenge_playlists c ON c.pid = d.pid
    LEFT JOIN seeds s ON s.pid = d.pid AND track_uri = item GROUP BY ALL)
SELECT *, known_pid AND NOT quoted AND n_items = 500 AND n_blank + n_malformed + n_repeated + n_seeds = 0 AS passed
FROM counted"""

SUBMISSION_COVERAGE_SQL = f"""WITH {DRAFT_CTE},
counts AS (SELECT pid, count(*) AS n FROM draft WHERE pid IS NOT NULL GROUP BY pid)
SELECT pid,
       CASE WHEN c.pid IS NULL THEN 'unknown' WHEN n IS NULL THEN 'missing' WHEN n > 1 THEN 'repeated' END AS problem,
       coalesce(n, 0) AS n_lines
FROM counts FULL JOIN challenge_playlists c USING (pid) WHERE problem IS NOT NULL"""
