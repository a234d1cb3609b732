"""Upserts on plain Parquet, for clusters whose catalog does not support MERGE.

An upsert is an ordinary Spark append into `day=<date>/commit=<id>` directories, followed by a small JSON manifest
of the active commits. Reads merge those commits and keep the latest row per key. As a result, the cost of an
upsert scales with its input, interrupted writes are never visible, and previously read DataFrames keep their
snapshot. A table supports one writer at a time and never deletes files. Its `_commits` directory must stay intact.
"""

import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit
from pyspark.sql.types import StructType

from skytally.errors import JobError
from skytally.operators.latest import (
    hot_key_hashes,
    latest_per_key,
    deduplicate_hot_keys,
)
from skytally.operators.reuse import attach_observation
from skytally.sources.filesystem import create_json, glob_paths, path_exists, read_json

MAX_COMMITS_PER_DAY = 32
_PARTITION_DAY = "_gathered_day"

CommitsByDay = dict[str, list[str]]


@dataclass(frozen=True)
class TableLayout:
    """The schema, primary key and partitioning of a table.

    For each `key`, the row with the highest `version` is kept, with ties broken by the latest write. `day_rule` is
    a SQL expression that must yield the same date for all rows of a key; without it the table has one partition.
    """

    columns: str
    key: tuple[str, ...]
    version: tuple[str, ...] = ()
    day_rule: str | None = None
    day_column: str = "day"

    def day(self) -> Column:
        return expr(f"string({self.day_rule})") if self.day_rule else lit("all")

    def days(self) -> Column:
        """Return an aggregate expression that collects the distinct partition days."""
        return collect_set(self.day())

    def newest(self, df: DataFrame) -> DataFrame:
        """Return the row with the highest version for each key."""
        return latest_per_key(df, _prepend_partition_day(df, self.key), self.version)

    def gather(self, df: DataFrame) -> DataFrame:
        """Range-partition by day and key, so that deduplication and the write share one shuffle.

        Small days share a task and large ones are split. All rows of a key land in the same partition, so run
        `deduplicate_hot_keys` first to avoid skew.
        """
        return self.as_gathered(df).repartitionByRange(_PARTITION_DAY, *self.key)

    def as_gathered(self, df: DataFrame) -> DataFrame:
        """Mark a DataFrame as already partitioned by day, so that the table writes it without another shuffle."""
        return df.withColumn(_PARTITION_DAY, self.day())


def day_of(epoch: str) -> str:
    """Build the `day_rule` for an epoch seconds column, clamping invalid values to the years 1970 to 9999."""
    return f"date_from_unix_date(int(least(greatest({epoch} div 86400, 0), unix_date(date'9999-12-31'))))"


def day_of_timestamp(timestamp: str) -> str:
    return f"least(greatest(date({timestamp}), date'1970-01-01'), date'9999-12-31')"


def count_commits_to_retain(sizes: Sequence[float]) -> int:
    """Return how many of a day's oldest commits to exclude from compaction.

    The latest two are always merged. An older one is rewritten only once the newer ones together reach its size.
    """
    count = max(len(sizes) - 2, 0)
    while count and sizes[count - 1] <= sum(sizes[count:]):
        count -= 1
    return count


class KeyedTable:
    """A table with one row per key. Opening a table that does not exist creates an empty one."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        max_commits: int = MAX_COMMITS_PER_DAY,
    ):
        self.spark = spark
        self.path = path
        self.layout = layout
        self.max_commits = max_commits
        self._stored = StructType.fromDDL(
            f"{layout.columns}, withdrawn boolean, commit string"
        )
        self._listing = _read_latest_manifest(spark, path)
        if self._listing["columns"] is None:
            self._publish({})
        elif self._listing["columns"] != layout.columns:
            raise JobError(
                f"The table at {path} has other columns: {self._listing['columns']}"
            )

    @staticmethod
    def declared_columns(spark: SparkSession, path: str) -> str | None:
        """Return the DDL schema of the keyed table at `path`, or None if the table does not exist."""
        return _read_latest_manifest(spark, path)["columns"]

    @property
    def commits(self) -> CommitsByDay:
        """The active commits for each day."""
        return self._listing["commits"]

    def read(
        self, days: Iterable[str] | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows for the given days, or all days by default. Compacted days need no shuffle.

        `matching` holds some or all of the key columns and filters the scan with a semi join before deduplication.
        """

        def scan_matching(commits_by_day: CommitsByDay) -> DataFrame:
            df = self._scan(commits_by_day)
            if matching is None:
                return df
            return df.join(matching, matching.columns, "left_semi").selectExpr(
                *self._stored.names
            )

        selected = self._choose(days)
        uncompacted = _multi_commit_days(selected)
        current_df = scan_matching(
            {
                day: commits
                for day, commits in selected.items()
                if day not in uncompacted
            }
        )
        if uncompacted:
            current_df = current_df.unionByName(
                self._resolve(scan_matching(uncompacted))
            )
        return current_df.filter("NOT withdrawn").drop("withdrawn", "commit")

    def upsert(self, df: DataFrame, batch: str | None = None) -> None:
        """Insert or replace whole rows, and delete the keys whose optional `withdrawn` column is true.

        Keys must be unique within `df`. A write with the same `batch` ID as the previous one is skipped, so
        replaying a stream's last micro-batch is idempotent.
        """
        if batch is not None and batch == self._listing["batch"]:
            return
        days = self._commit(self._as_changes(df), kept=self.commits, batch=batch)
        retained = {
            day: self._settled(self.commits[day])
            for day in days
            if len(self.commits[day]) > self.max_commits
        }
        if retained:
            to_compact = {
                day: self.commits[day][len(commits) :]
                for day, commits in retained.items()
            }
            self._commit(self._resolve(self._scan(to_compact)), kept=retained)

    def rewrite(self, df: DataFrame) -> list[str]:
        """Upsert rows by rewriting and compacting the affected days, and return those days. Allows duplicate keys."""
        days, hot_hashes = df.agg(
            self.layout.days(), hot_key_hashes(self.layout.key)
        ).first()
        df = deduplicate_hot_keys(df, self.layout.key, self.layout.version, hot_hashes)
        return self._replace(
            self._scan(self._choose(days)).unionByName(self._as_changes(df))
        )

    def compact(self, days: Iterable[str] | None = None) -> list[str]:
        """Merge each day's commits into one, and return the days that were compacted."""
        uncompacted = _multi_commit_days(self._choose(days))
        return self._replace(self._scan(uncompacted)) if uncompacted else []

    def unused_folders(self) -> list[str]:
        """List the commit directories that the current manifest does not reference, for retention cleanup."""
        active_dirs = set(self._folders(self.commits))
        commit_paths = glob_paths(
            self.spark, f"{self.path}/{self.layout.day_column}=*/commit=*"
        )
        return [
            path
            for path in commit_paths
            if "/".join(path.split("/")[-2:]) not in active_dirs
        ]

    def _choose(self, days: Iterable[str] | None) -> CommitsByDay:
        return (
            self.commits
            if days is None
            else {day: self.commits[day] for day in days if day in self.commits}
        )

    def _folders(self, selected: CommitsByDay) -> list[str]:
        return [
            f"{self.layout.day_column}={day}/commit={c}"
            for day, commits in selected.items()
            for c in commits
        ]

    def _scan(self, selected: CommitsByDay) -> DataFrame:
        reader = self.spark.read.schema(self._stored).option("basePath", self.path)
        df = reader.parquet(
            *(f"{self.path}/{commit_dir}" for commit_dir in self._folders(selected))
        )
        # limit(0) tells the optimizer that the relation is empty, so it can prune joins and unions on it.
        return df.drop(self.layout.day_column) if selected else df.limit(0)

    def _as_changes(self, df: DataFrame) -> DataFrame:
        defaults = {} if "withdrawn" in df.columns else {"withdrawn": lit(False)}
        changes_df = df.withColumns(defaults | {"commit": lit(self._next_number)})
        return changes_df.selectExpr(*_prepend_partition_day(df, self._stored.names))

    def _resolve(self, df: DataFrame) -> DataFrame:
        return latest_per_key(
            df,
            _prepend_partition_day(df, self.layout.key),
            [*self.layout.version, "commit"],
        )

    def _replace(self, changes_df: DataFrame) -> list[str]:
        return self._commit(self._resolve(self.layout.gather(changes_df)), kept={})

    def _settled(self, commits: list[str]) -> list[str]:
        return commits[
            : count_commits_to_retain(
                [self._sizes.get(commit, 0) for commit in commits]
            )
        ]

    def _commit(
        self, changes_df: DataFrame, kept: CommitsByDay, batch: str | None = None
    ) -> list[str]:
        """Write the changes, publish them on top of each day's `kept` commits, and return the affected days."""
        commit, days, n_rows = self._write(changes_df)
        self._publish(
            {day: [*kept.get(day, ()), commit] for day in days},
            batch,
            {commit: n_rows / max(len(days), 1)},
        )
        return days

    def _write(self, changes_df: DataFrame) -> tuple[str, list[str], int]:
        day_col = self.layout.day_column
        commit = f"{self._next_number}-{uuid.uuid4().hex[:8]}"
        df = self._place(changes_df.drop("commit"))
        df, observation = attach_observation(
            df, days=collect_set(day_col), written=F.count("*")
        )
        df.withColumn("commit", lit(commit)).write.mode("append").partitionBy(
            day_col, "commit"
        ).parquet(self.path)
        return commit, sorted(observation.get["days"]), observation.get["written"]

    def _place(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance, unless the rows are already partitioned by day.

        Rebalancing produces well-sized files by coalescing small partitions and splitting skewed ones.
        """
        day_col = self.layout.day_column
        if _PARTITION_DAY in df.columns:
            return df.withColumnRenamed(_PARTITION_DAY, day_col)
        rebalance_cols = [day_col] if self.layout.day_rule else []
        return df.withColumn(day_col, self.layout.day()).hint(
            "rebalance", *rebalance_cols
        )

    @property
    def _next_number(self) -> str:
        return f"{self._listing['number'] + 1:010d}"

    @property
    def _sizes(self) -> dict[str, float]:
        """The mean row count per day for each active commit."""
        return self._listing.get("sizes", {})

    def _publish(
        self,
        updates: CommitsByDay,
        batch: str | None = None,
        sizes: dict[str, float] | None = None,
    ) -> None:
        commits, sizes = self.commits | updates, self._sizes | (sizes or {})
        manifest = {
            "number": int(self._next_number),
            "batch": batch or self._listing["batch"],
            "columns": self.layout.columns,
            "commits": commits,
            "sizes": {
                commit: sizes.get(commit, 0)
                for day_commits in commits.values()
                for commit in day_commits
            },
        }
        create_json(self.spark, _manifest_path(self.path, manifest["number"]), manifest)
        self._listing = manifest


def _prepend_partition_day(df: DataFrame, columns: Sequence[str]) -> Sequence[str]:
    """Prepend the partition day column if `df` has it, so that a window's sort order also satisfies the write."""
    return [_PARTITION_DAY, *columns] if _PARTITION_DAY in df.columns else columns


def _multi_commit_days(commits_by_day: CommitsByDay) -> CommitsByDay:
    return {day: commits for day, commits in commits_by_day.items() if len(commits) > 1}


def _read_latest_manifest(spark: SparkSession, path: str) -> dict:
    """Read the latest manifest, or return an empty one if the table does not exist.

    Manifests are numbered consecutively, so an exponential search finds the latest without listing the directory.
    """

    def is_missing(number: int) -> bool:
        return not path_exists(spark, _manifest_path(path, number))

    if is_missing(0):
        return {"number": -1, "batch": None, "columns": None, "commits": {}}
    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    first_missing = bisect_left(
        range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
    )
    return read_json(spark, _manifest_path(path, first_missing - 1))


def _manifest_path(path: str, number: int) -> str:
    return f"{path}/_commits/{number:010d}.json"
