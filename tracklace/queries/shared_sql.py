"""Common table expressions shared by the DuckDB query modules.

The statements are written for clarity, not for speed: they sort whole tables and compare all pairs that share a term.
"""

# All playlists, tagged with their ``source``: corpus, challenge or trial.
ALL_PLAYLISTS_CTE = """
all_playlists AS (
    SELECT 'corpus' AS source, pid, name, tracks FROM playlists
    UNION ALL SELECT 'challenge', pid, name, tracks FROM challenge_playlists
    UNION ALL SELECT 'trial', pid, name, tracks FROM trial_playlists)"""

ENTRIES_CTE = f"""{ALL_PLAYLISTS_CTE},
all_entries AS (
    SELECT source, pid, generate_subscripts(tracks, 1) - 1 AS pos, unnest(tracks, recursive := true)
    FROM all_playlists),
entries AS (SELECT * EXCLUDE (source) FROM all_entries WHERE source = 'corpus'),
seeds AS (SELECT DISTINCT pid, track_uri FROM all_entries WHERE source = 'challenge' AND track_uri IS NOT NULL),
track_counts AS (
    SELECT track_uri, count(*) AS tf, count(DISTINCT pid) AS df,
           row_number() OVER (ORDER BY count(*) DESC, track_uri) AS pop_rank
    FROM entries WHERE track_uri IS NOT NULL GROUP BY track_uri),
artist_counts AS (
    SELECT artist_uri, count(*) AS tf, count(DISTINCT pid) AS df,
           row_number() OVER (ORDER BY count(*) DESC, artist_uri) AS pop_rank
    FROM entries WHERE artist_uri IS NOT NULL GROUP BY artist_uri),
track_vocabulary AS (
    SELECT track_uri, tf, df, row_number() OVER (ORDER BY pop_rank) AS tid
    FROM track_counts WHERE df >= 2 QUALIFY tid <= 2000000)"""

BIGRAMS_CTE = f"""{ENTRIES_CTE},
all_bigrams AS (
    SELECT a.source, a.pid, a.pos, a.track_uri AS first_uri, b.track_uri AS second_uri
    FROM all_entries a JOIN all_entries b ON a.source = b.source AND a.pid = b.pid AND a.pos + 1 = b.pos
    WHERE a.track_uri IS NOT NULL AND b.track_uri IS NOT NULL),
bigrams AS (SELECT * FROM all_bigrams WHERE source = 'corpus'),
bigram_counts AS (SELECT first_uri, second_uri, count(*) AS n_occurrences FROM bigrams GROUP BY ALL)"""

NAMES_CTE = rf"""{ENTRIES_CTE},
cleaned AS (
    SELECT source, pid, coalesce(name, '') AS name,
           regexp_replace(regexp_replace(trim(coalesce(name, ''), ' '), ' (\w) (\w) ', '\1\2', 'g'),
                          '(\w) (\w) (\w)\z', '\1\2\3') AS clean_name
    FROM all_playlists),
all_names AS (
    SELECT source, pid, clean_name,
           regexp_extract_all(lower(name), '[^ \t\n\v\f\r]+') AS words,
           coalesce(array_to_string(words, ' '), '') AS name_key,
           list_filter(regexp_extract_all(lower(clean_name), '[^ \t\n\v\f\r]+'),
                       lambda word: NOT list_contains(dropped, word)) AS tokens
    FROM cleaned, (SELECT coalesce(list(word), []) AS dropped FROM stop_words)),
corpus_names AS (SELECT * FROM all_names WHERE source = 'corpus')"""

FEATURES_CTE = f"""{NAMES_CTE},
all_terms AS (
    SELECT source, pid, pos, 'track' AS kind, track_uri AS term FROM all_entries WHERE track_uri IS NOT NULL
    UNION ALL SELECT source, pid, pos, 'artist', artist_uri FROM all_entries WHERE artist_uri IS NOT NULL
    UNION ALL SELECT source, pid, NULL, 'token', unnest(tokens) FROM all_names),
feature_vocabulary AS (
    SELECT term, count(*) AS tf, count(DISTINCT pid) AS df, row_number() OVER (ORDER BY count(*) DESC, term) AS tid
    FROM all_terms WHERE source = 'corpus' GROUP BY term HAVING count(DISTINCT pid) >= 2 QUALIFY tid <= 2000000),
features AS (
    SELECT source, pid, tid, term, count(*) AS tf, count(*) OVER (PARTITION BY source, pid) AS n_terms
    FROM all_terms JOIN feature_vocabulary USING (term) GROUP BY source, pid, tid, term QUALIFY n_terms >= 2)"""

# Defines ``neighbours`` as each challenge playlist's exact nearest neighbours in the corpus.
EXACT_NEIGHBOURS_CTE = f"""{FEATURES_CTE},
feature_overlaps AS (
    SELECT q.pid, c.pid AS recpid, count(*) AS n_shared, q.n_terms + c.n_terms - count(*) AS n_united
    FROM features q JOIN features c USING (tid) WHERE q.source = 'challenge' AND c.source = 'corpus'
    GROUP BY q.pid, c.pid, q.n_terms, c.n_terms),
neighbours AS (
    SELECT pid, recpid,
           row_number() OVER (PARTITION BY pid ORDER BY n_shared / n_united DESC, recpid) AS neighbour_rank,
           n_shared, n_united, 1 - n_shared / n_united AS distance
    FROM feature_overlaps QUALIFY neighbour_rank <= 100)"""

# Defines ``neighbours`` as the corpus playlists referenced by the saved neighbour lists.
SAVED_NEIGHBOURS_CTE = f"""{NAMES_CTE},
lists AS (SELECT DISTINCT pid, recpl FROM neighbour_lists),
slots AS (SELECT pid, generate_subscripts(recpl, 1) AS slot, unnest(recpl) AS recpid FROM lists),
neighbours AS (SELECT DISTINCT pid, recpid FROM slots WHERE recpid IN (SELECT pid FROM playlists))"""

# Requires a preceding ``neighbours`` CTE, either exact or saved.
VOTES_CTE = """
all_votes AS (
    SELECT n.pid, e.track_uri, count(*) AS votes
    FROM neighbours n JOIN entries e ON e.pid = n.recpid WHERE e.track_uri IS NOT NULL GROUP BY ALL),
hot_tracks AS (
    SELECT pid, track_uri, votes, tid, row_number() OVER (PARTITION BY pid ORDER BY votes DESC, tid) AS track_rank
    FROM all_votes JOIN track_vocabulary USING (track_uri))"""

# Requires a preceding ``samples(series, bins, value)`` CTE with integer values.
HISTOGRAMS_CTE = """
ranges AS (
    SELECT series, min(value)::HUGEINT AS lo, max(value)::HUGEINT AS hi,
           CASE WHEN min(value) = max(value) THEN 1 ELSE bins END AS n_bins
    FROM samples WHERE value IS NOT NULL GROUP BY series, bins),
binned AS (
    SELECT series, CASE WHEN value = hi THEN n_bins - 1 ELSE (value - lo) * n_bins // (hi - lo) END AS bin_no, value
    FROM samples JOIN ranges USING (series)),
histograms AS (
    SELECT series, bin_no::BIGINT AS bin_no, lo + bin_no * (hi - lo) / n_bins AS left_edge, count(value) AS frequency
    FROM (SELECT *, unnest(range(n_bins)) AS bin_no FROM ranges) LEFT JOIN binned USING (series, bin_no)
    GROUP BY ALL)"""

# Jaccard distance from each playlist to every corpus playlist with which it shares a track.
TRACK_OVERLAPS_CTE = f"""{ENTRIES_CTE},
track_sets AS (
    SELECT source, pid, track_uri, count(*) OVER (PARTITION BY source, pid) AS size
    FROM all_entries WHERE track_uri IS NOT NULL GROUP BY source, pid, track_uri),
track_overlaps AS (
    SELECT q.source, q.pid, c.pid AS recpid, count(*) AS n_shared, q.size + c.size - count(*) AS n_united,
           1 - n_shared / n_united AS distance
    FROM track_sets q JOIN track_sets c USING (track_uri) WHERE c.source = 'corpus'
    GROUP BY q.source, q.pid, c.pid, q.size, c.size)"""
