"""Recommender configuration."""

from dataclasses import asdict, dataclass


@dataclass(frozen=True)
class Settings:
    """All parameters that affect the recommender's output.

    Attributes:
        min_df: Minimum document frequency (number of corpus playlists) for a term to be included in a vocabulary.
        vocabulary_size: Maximum size of the feature vocabulary and of the vocabulary of recommendable tracks.
        vector_size: Maximum vocabulary size for track vectors and bigram vectors.
        min_terms: Minimum number of vocabulary terms for a playlist to be included in the neighbour search.
        neighbours: Number of nearest corpus playlists that vote on each playlist's recommendations.
        min_hashes: Number of LSH buckets per playlist in the approximate search. Higher values improve recall.
        band_width: Number of MinHash values per bucket key. Higher values give smaller buckets and lower recall.
        list_length: Number of tracks recommended per playlist.
        filler_length: Number of popular tracks available to pad short recommendation lists.
        seeds: Number of seed tracks taken from each trial playlist during evaluation.
    """

    min_df: int = 2
    vocabulary_size: int = 2_000_000
    vector_size: int = 262_144
    min_terms: int = 2
    neighbours: int = 100
    min_hashes: int = 10
    band_width: int = 1
    list_length: int = 500
    filler_length: int = 600
    seeds: int = 5

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            if value < 1:
                raise ValueError(f"{name} must be at least 1, not {value}")


DEFAULTS = Settings()
