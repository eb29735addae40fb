"""Versioned table storage for job outputs.

Each write goes to a new Parquet directory and is then published by a small, numbered commit file. Readers use the
latest commit, so a failed job leaves the previous version intact and partial writes are never visible. Nothing is
overwritten or deleted. Each table supports only one writer at a time.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import count
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracklace.concurrency import map_concurrently
from tracklace.operators.joins import with_join_hint
from tracklace.operators.ranking import top_per_group
from tracklace.operators.reshaping import union_with_tag
from tracklace.scratch import materialise_and_count, new_scratch_path
from tracklace.sources import files

log = logging.getLogger(__name__)

# Above this many parts, a table's newest parts are compacted to limit read amplification.
MAX_PARTS = 8

# Each part of a keyed table is hash-partitioned by key into buckets of roughly this many rows.
BUCKET_ROWS = 50_000
MAX_BUCKETS = 4_096


class Table:
    """A versioned table. Setting a ``key`` enables lookups without a full table scan.

    If the key is ``unique``, a row in a later part supersedes the row with the same key in an earlier part. Each commit
    may have a ``tag`` identifying its input, such as a streaming batch ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str | None = None,
        unique: bool = True,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.unique = bool(key) and unique

    @property
    def version(self) -> int:
        """The number of commits, or 0 if the table does not exist. Uses exponential search to avoid listing files."""

        def is_uncommitted(version: int) -> bool:
            return not files.exists(self.spark, self._commit_path(version))

        upper_bound = next(2**power for power in count() if is_uncommitted(2**power))
        return (
            bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_uncommitted
            )
            - 1
        )

    @property
    def tag(self) -> str | int | None:
        """The tag of the latest commit."""
        return self._commit_at().get("tag")

    @property
    def folders(self) -> list[str]:
        """The data directories of the current version, oldest first."""
        return [f"{self.path}/{part}" for part in self._commit_at().get("parts", [])]

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot at ``version``, by default the latest. Later commits do not affect the result."""
        commit = self._finished_commit(version)
        return self._combine(
            commit, [self._read_part(commit, part) for part in commit["parts"]]
        )

    def look_up(self, lookup_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return rows whose key appears in the same-named column of ``lookup_df``, scanning only matching buckets."""
        commit = self._finished_commit(version)
        key = StructType.fromJson(commit["schema"])[commit["key"]]
        keys, n_keys = materialise_and_count(
            lookup_df.select(F.col(key.name).cast(key.dataType)).distinct()
        )
        buckets = None
        if commit["buckets"]:
            buckets = [
                bucket
                for (bucket,) in keys.select(_bucket(key.name, MAX_BUCKETS))
                .distinct()
                .collect()
            ]
        parts = [self._read_part(commit, part, buckets) for part in commit["parts"]]
        return self._combine(
            commit,
            [
                part.join(with_join_hint(keys, n_keys), key.name, "left_semi")
                for part in parts
            ],
        )

    def changes(
        self, old_version: int, new_version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows to delete and the rows to insert to bring a keyed table from one version to a later one."""
        commits = [
            self._commit_at(version)
            for version in range(old_version + 1, new_version + 1)
        ]
        if any(commit["action"] == "replace" for commit in commits):
            return self.read(old_version), self.read(new_version)
        added = [
            self._read_part(commit, commit["parts"][-1])
            for commit in commits
            if commit["action"] == "append"
        ]
        changed_rows = reduce(
            DataFrame.unionByName, added, self.read(new_version).limit(0)
        )
        return self.look_up(changed_rows, old_version), self.look_up(
            changed_rows, new_version
        )

    def replace(self, df: DataFrame, tag: str | int | None = None) -> None:
        """Replace the table's contents with ``df``."""
        self._write("replace", df, [], tag)

    def append(self, df: DataFrame, tag: str | int | None = None) -> None:
        """Append ``df`` to the table."""
        last_commit = self._commit_at()
        if last_commit and (last_commit["key"], last_commit["unique"]) != (
            self.key,
            self.unique,
        ):
            raise ValueError(
                f"{self.path} was written with key={last_commit['key']} and unique={last_commit['unique']}"
            )
        self._write("append", df, last_commit.get("parts", []), tag)
        if len(last_commit.get("parts", [])) >= MAX_PARTS:
            self._compact(tag)

    def upsert(self, df: DataFrame, tag: str | int | None = None) -> None:
        """Upsert ``df`` without rewriting the whole table. Keys in ``df`` must be unique."""
        if not self.unique:
            raise ValueError(f"{self.path} was opened without a unique key")
        self.append(df, tag)

    def export(self, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` to write a new directory in any format, then commit it and return its path."""
        self._commit(write_fn, [], action="replace", schema=None, tag=None)
        return self.folders[0]

    def _compact(self, tag: str | int | None) -> None:
        """Compact the newest parts. An older part is included only once the parts after it add up to its size."""
        commit = self._commit_at()
        sizes = [files.get_total_bytes(self.spark, folder) for folder in self.folders]
        start = next(
            (i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        merged = self._combine(
            commit, [self._read_part(commit, part) for part in commit["parts"][start:]]
        )
        self._write(
            "compact",
            merged if self.key else merged.hint("rebalance"),
            commit["parts"][:start],
            tag,
        )

    def _write(
        self, action: str, df: DataFrame, kept: Sequence[str], tag: str | int | None
    ) -> None:
        writer, n_buckets = df.write, 1
        if self.key:
            n_buckets = min(2 ** (df.count() // BUCKET_ROWS).bit_length(), MAX_BUCKETS)
        if n_buckets > 1:
            bucketed = df.withColumn("_bucket", _bucket(self.key, n_buckets))
            writer = bucketed.hint("rebalance", "_bucket").write.partitionBy("_bucket")
        writer = writer.option("compression", "zstd")
        self._commit(
            writer.parquet,
            kept,
            n_buckets,
            action=action,
            schema=df.schema.jsonValue(),
            tag=tag,
        )

    def _commit(
        self,
        write_fn: Callable[[str], None],
        kept: Sequence[str],
        n_buckets: int = 1,
        **metadata: object,
    ) -> None:
        version = self.version + 1
        part = f"v{version:06d}-{uuid.uuid4().hex[:8]}"
        write_fn(f"{self.path}/{part}")
        parts = [*kept, part]
        bucket_counts = {
            **(self._commit_at()["buckets"] if kept else {}),
            part: n_buckets,
        }
        buckets = {
            name: bucket_counts[name]
            for name in parts
            if bucket_counts.get(name, 1) > 1
        }
        commit = {
            "parts": parts,
            "buckets": buckets,
            "key": self.key,
            "unique": self.unique,
            **metadata,
        }
        files.create_text(self.spark, self._commit_path(version), json.dumps(commit))

    def _commit_at(self, version: int | None = None) -> dict:
        version = version or self.version
        if not version:
            return {}
        commit = json.loads(files.read_text(self.spark, self._commit_path(version)))
        # Backward compatibility: commits written by release 0.1 lack these fields.
        return {
            "unique": bool(commit["key"]),
            "buckets": {},
            "action": "replace",
            **commit,
        }

    def _finished_commit(self, version: int | None) -> dict:
        commit = self._commit_at(version)
        if not commit:
            raise FileNotFoundError(f"{self.path} holds no finished table")
        return commit

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:06d}.json"

    def _read_part(
        self, commit: dict, part: str, buckets: Sequence[int] | None = None
    ) -> DataFrame:
        """Read one part, optionally pruned to ``buckets`` (bucket IDs computed modulo ``MAX_BUCKETS``)."""
        df = self.spark.read.schema(StructType.fromJson(commit["schema"])).parquet(
            f"{self.path}/{part}"
        )
        if buckets is not None and part in commit["buckets"]:
            df = df.filter(
                F.col("_bucket").isin(
                    {bucket % commit["buckets"][part] for bucket in buckets}
                )
            )
        return df.drop("_bucket")

    @staticmethod
    def _combine(commit: dict, parts: Sequence[DataFrame]) -> DataFrame:
        """Merge ``parts``, given oldest first, dropping rows superseded by a later part."""
        base, *deltas = parts
        if commit["unique"] and deltas:
            updates = union_with_tag("_part", dict(enumerate(deltas)))
            latest = top_per_group(
                updates, [commit["key"]], [F.desc("_part")], 1, "_age"
            ).drop("_part", "_age")
            parts = [latest, base.join(updates, commit["key"], "left_anti")]
        return reduce(DataFrame.unionByName, parts).select(
            StructType.fromJson(commit["schema"]).names
        )


def _bucket(key: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets))


class Workspace:
    """A job's output directory, containing named tables, exported files and reports.

    ``fingerprint`` identifies the job's inputs and settings. Stages already completed with the same fingerprint are
    skipped, which lets an interrupted job resume.
    """

    def __init__(self, spark: SparkSession, root: str, fingerprint: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fingerprint = fingerprint

    @classmethod
    def temporary(cls, spark: SparkSession, label: str) -> Self:
        """Create a workspace in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, label))

    def table(self, name: str, key: str | None = None, unique: bool = True) -> Table:
        """Return a handle to the named table, which need not exist yet."""
        return Table(self.spark, f"{self.root}/{name}", key, unique)

    def read(self, name: str) -> DataFrame:
        """Read a table from this workspace."""
        return self.table(name).read()

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Save ``df`` as the table ``name`` and return a DataFrame that reads from the saved table."""
        self.table(name).replace(df, self.fingerprint)
        return self.read(name)

    def save_all(self, **tables: DataFrame) -> None:
        """Save several independent tables concurrently."""
        map_concurrently(self.spark, lambda name: self.save(name, tables[name]), tables)

    def stage(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Save the result of ``build_fn``, or reuse the existing table if its fingerprint matches."""
        if self.fingerprint and self.table(name).tag == self.fingerprint:
            log.info("%s is already finished", name)
            return self.read(name)
        return self.save(name, build_fn())

    def export(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Export text, CSV or a model under ``name``; see ``Table.export``."""
        export_dir = self.table(name).export(write_fn)
        log.info("%s written to %s", name, export_dir)
        return export_dir

    def exported(self, name: str) -> str:
        """Return the directory of the latest export under ``name``."""
        folders = self.table(name).folders
        if not folders:
            raise FileNotFoundError(f"{self.root} holds no finished {name}")
        return folders[0]

    def report(self, name: str, metrics: Mapping[str, object]) -> None:
        """Log ``metrics`` and save them as a JSON report."""
        log.info("%s: %s", name, metrics)
        self.export(
            name,
            lambda folder: files.create_text(
                self.spark, f"{folder}/report.json", json.dumps(metrics)
            ),
        )

    def read_report(self, name: str) -> dict:
        """Read the latest report saved under ``name``."""
        return json.loads(
            files.read_text(self.spark, f"{self.exported(name)}/report.json")
        )
