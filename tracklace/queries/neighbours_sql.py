"""DuckDB SQL equivalents of the exact-search queries in ``neighbours``."""

from tracklace.queries.shared_sql import EXACT_NEIGHBOURS_CTE, TRACK_OVERLAPS_CTE

EXACT_NEIGHBOURS_SQL = f"WITH {EXACT_NEIGHBOURS_CTE} SELECT * FROM neighbours"

NEIGHBOUR_SEARCH_RESUME_SQL = f"""WITH {EXACT_NEIGHBOURS_CTE},
saved AS (
    SELECT DISTINCT pid, coalesce(list_filter(recpl, lambda id: id IS NOT NULL), []) AS kept FROM neighbour_lists),
searched AS (SELECT pid, list(recpid ORDER BY neighbour_rank) AS found FROM neighbours GROUP BY pid)
SELECT pid, CASE WHEN kept IS NULL THEN 'searched' ELSE 'saved' END AS origin,
       coalesce(len(coalesce(kept, found)), 0) AS n_neighbours,
       coalesce(array_to_string(coalesce(kept, found), ','), '') AS recpids
FROM challenge_playlists LEFT JOIN saved USING (pid) LEFT JOIN searched USING (pid)"""

NEIGHBOUR_DISTANCE_HISTOGRAM_SQL = f"""WITH {EXACT_NEIGHBOURS_CTE},
fractions AS (SELECT distance, (n_united - n_shared)::HUGEINT AS a, n_united::HUGEINT AS b FROM neighbours),
bounds AS (
    SELECT min(fractions) AS lo, max(fractions) AS hi,
           CASE WHEN min(distance) = max(distance) THEN 1 ELSE 11 END AS n_bins
    FROM fractions HAVING count(*) > 0),
binned AS (
    SELECT distance, CASE WHEN distance = hi.distance THEN n_bins - 1
                          ELSE (a * lo.b - lo.a * b) * hi.b * 11 // ((hi.a * lo.b - lo.a * hi.b) * b) END AS bin_no
    FROM fractions, bounds)
SELECT bin_no::BIGINT AS bin_no, lo.distance + bin_no * (hi.distance - lo.distance) / 11 AS left_edge,
       count(distance) AS frequency
FROM (SELECT *, unnest(range(n_bins)) AS bin_no FROM bounds) LEFT JOIN binned USING (bin_no) GROUP BY ALL"""

TRACK_NEIGHBOURS_SQL = f"""WITH {TRACK_OVERLAPS_CTE}
SELECT o.pid, row_number() OVER (PARTITION BY o.pid ORDER BY distance, recpid) AS neighbour_rank, recpid, distance,
       t.name, c.name AS neighbour_name
FROM track_overlaps o JOIN trial_playlists t ON t.pid = o.pid JOIN playlists c ON c.pid = o.recpid
WHERE source = 'trial' QUALIFY neighbour_rank <= 10"""
