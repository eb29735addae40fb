"""DuckDB reference queries for the reports in ``encodings``."""

from tracklace.queries.shared_sql import BIGRAMS_CTE, ENTRIES_CTE, FEATURES_CTE

FEATURE_VOCABULARY_SQL = f"WITH {FEATURES_CTE} SELECT * FROM feature_vocabulary"

TRACK_VOCABULARY_SQL = f"WITH {ENTRIES_CTE} SELECT * FROM track_vocabulary"

CORPUS_FEATURE_VECTORS_SQL = f"WITH {FEATURES_CTE} SELECT pid, tid, tf, n_terms FROM features WHERE source = 'corpus'"

CHALLENGE_FEATURE_VECTORS_SQL = f"""WITH {FEATURES_CTE}
SELECT pid, tid, term, tf, n_terms FROM features WHERE source = 'challenge'"""

CHALLENGE_VOCABULARY_COVERAGE_SQL = f"""WITH {FEATURES_CTE},
shown AS (SELECT * FROM all_terms LEFT JOIN feature_vocabulary USING (term) WHERE source = 'challenge')
SELECT pid, count(DISTINCT term) AS n_terms, count(DISTINCT tid) AS n_known,
       count(DISTINCT tid) FILTER (kind = 'track') AS n_known_tracks,
       count(DISTINCT tid) FILTER (kind = 'artist') AS n_known_artists,
       count(DISTINCT tid) FILTER (kind = 'token') AS n_known_tokens, n_known >= 2 AS searchable
FROM challenge_playlists LEFT JOIN shown USING (pid) GROUP BY pid"""

TRACK_VECTORS_SQL = f"""WITH {ENTRIES_CTE},
counts AS (
    SELECT pid, pop_rank - 1 AS place, count(*) AS n
    FROM entries JOIN track_counts USING (track_uri) WHERE pop_rank <= 262144 GROUP BY ALL)
SELECT pid, (SELECT least(count(*), 262144) FROM track_counts) AS vector_size, count(place) AS n_nonzero,
       coalesce(string_agg(place || ':' || n, ',' ORDER BY place), '') AS cells
FROM playlists LEFT JOIN counts USING (pid) GROUP BY pid"""

BIGRAM_VOCABULARY_CTE = f"""{BIGRAMS_CTE},
texts AS (SELECT pid, first_uri || ' ' || second_uri AS bigram FROM bigrams),
vocabulary AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, bigram) - 1 AS bigram_index, bigram,
           count(*) AS tf, count(DISTINCT pid) AS df
    FROM texts GROUP BY bigram HAVING count(DISTINCT pid) >= 2 QUALIFY bigram_index < 262144)"""

BIGRAM_VOCABULARY_SQL = f"WITH {BIGRAM_VOCABULARY_CTE} SELECT * FROM vocabulary"

BIGRAM_VECTORS_SQL = f"""WITH {BIGRAM_VOCABULARY_CTE}
SELECT pid, bigram_index, bigram, count(*) AS tf FROM texts JOIN vocabulary USING (bigram) GROUP BY ALL"""

ARTIST_RATINGS_SQL = f"""WITH {ENTRIES_CTE},
kept AS (SELECT artist_uri, row_number() OVER (ORDER BY pop_rank) - 1 AS artist_index FROM artist_counts WHERE df >= 2)
SELECT pid, artist_uri, artist_index, count(*) AS rating FROM entries JOIN kept USING (artist_uri) GROUP BY ALL"""

ENTRY_ID_TRIPLES_SQL = f"""WITH {ENTRIES_CTE},
album_counts AS (
    SELECT album_uri, row_number() OVER (ORDER BY count(*) DESC, album_uri) AS pop_rank
    FROM entries WHERE album_uri IS NOT NULL GROUP BY album_uri)
SELECT pid, pos, track_uri, album_uri, artist_uri,
       t.pop_rank - 1 AS tid, al.pop_rank - 1 AS alid, ar.pop_rank - 1 AS arid
FROM entries JOIN track_counts t USING (track_uri) JOIN album_counts al USING (album_uri)
JOIN artist_counts ar USING (artist_uri)"""

SEED_INDEX_ROUNDTRIP_SQL = f"""WITH {ENTRIES_CTE}
SELECT pid, pos, pop_rank - 1 AS track_index, track_uri AS decoded_uri
FROM all_entries JOIN track_counts USING (track_uri) WHERE source = 'challenge'"""
