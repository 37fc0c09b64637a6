"""Versioned Parquet tables with atomic commits.

Each write goes to a new ``version=<n>`` directory and finishes by creating a small commit file in it.
Readers use the latest committed version, so a job that fails midway leaves the previous version current.
Nothing is deleted; ``superseded`` lists the directories that a retention job may remove. A table must
have only one writer at a time. The writer caches its last version number, so write cost does not grow
with the number of previous versions.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from isotherm.sources import files

_COMMIT_FILE = "_COMMIT"
_SLICE = "slice"


@dataclass(frozen=True)
class Version:
    """A committed table version, with its commit metadata in ``notes``."""

    number: int
    folder: str
    notes: dict

    @property
    def parts(self) -> list[str]:
        """The part directories of an incrementally written table, relative to the table root."""
        parts = self.notes.get("parts", [])
        # Tables written by release 0.1 store parts as a mapping keyed by name.
        return list(parts.values()) if isinstance(parts, dict) else parts


class VersionedFolder:
    """A versioned directory that exposes its latest committed version to readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._last_written: int | None = None

    def current(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(self._newest_first(), None)

    def require(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"Nothing has been stored at {self.path}")
        return version

    def publish(self, write_fn: Callable[[str], dict | None]) -> Version:
        """Call ``write_fn`` with a new version directory, then commit that version with the returned metadata."""
        number = self._highest() + 1
        version_dir = self._folder(number)
        metadata = write_fn(version_dir) or {}
        files.create_text_atomically(
            self.spark, f"{version_dir}/{_COMMIT_FILE}", json.dumps(metadata)
        )
        self._last_written = number
        return Version(number, version_dir, metadata)

    def superseded(self) -> list[str]:
        """List the older version directories that the current version no longer references."""
        current = self.current()
        if current is None:
            return []
        referenced_dirs = {part.split("/")[0] for part in current.parts}
        older_dirs = [
            self._folder(number)
            for number in self._numbers()
            if number < current.number
        ]
        return [
            version_dir
            for version_dir in older_dirs
            if self._relative(version_dir) not in referenced_dirs
        ]

    def _newest_first(self) -> Iterator[Version]:
        for number in range(self._highest(), 0, -1):
            commit_path = f"{self._folder(number)}/{_COMMIT_FILE}"
            if files.exists(self.spark, commit_path):
                yield Version(
                    number,
                    self._folder(number),
                    json.loads(files.read_text(self.spark, commit_path)),
                )

    def _highest(self) -> int:
        if self._last_written is None or files.exists(
            self.spark, self._folder(self._last_written + 1)
        ):
            return max(self._numbers(), default=0)
        return self._last_written

    def _numbers(self) -> list[int]:
        return files.numbers_in(self.spark, self.path, "version")

    def _folder(self, number: int) -> str:
        return f"{self.path}/version={number}"

    def _relative(self, path: str) -> str:
        return path.removeprefix(f"{self.path}/")


def repartition_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance before writing many partitions, to avoid small files while splitting skewed partitions across tasks."""
    return df.hint("rebalance", partition_col)


def _write_parquet(df: DataFrame, path: str, partition_by: Sequence[str]) -> dict:
    df.write.partitionBy(*partition_by).parquet(path)
    return {"schema": df.schema.jsonValue()}


def _read_parquet(
    table: VersionedFolder, version: Version, parts: Iterable[str], **options: str
) -> DataFrame:
    schema = StructType.fromJson(version.notes["schema"])
    paths = [f"{table.path}/{part}" for part in parts]
    if not paths:
        return table.spark.range(0).select(
            [lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
    return (
        table.spark.read.schema(schema)
        .options(**options)
        .parquet(*paths)
        .select(schema.fieldNames())
    )


class Table(VersionedFolder):
    """A table that is fully overwritten on each write."""

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        return self._content(
            self.publish(
                lambda version_dir: _write_parquet(df, version_dir, partition_by)
            )
        )

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._content(self.require())

    def _content(self, version: Version) -> DataFrame:
        return _read_parquet(self, version, [self._relative(version.folder)])


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the rows read back from storage."""
    return Table(df.sparkSession, path).replace(df, partition_by)


class _BatchedTable(VersionedFolder):
    """A table updated in batches with monotonically increasing IDs."""

    def last_batch(self) -> int | None:
        """Return the ID of the last applied batch, or ``None`` if there is none."""
        current = self.current()
        return current.notes["batch"] if current else None

    def next_batch(self) -> int:
        """Return the next batch ID, starting at 1."""
        return (self.last_batch() or 0) + 1

    def has_applied(self, batch: int) -> bool:
        """Return whether this batch or a later one has been applied."""
        last_batch = self.last_batch()
        return last_batch is not None and batch <= last_batch


class BatchLog(_BatchedTable):
    """An append-only table with idempotent writes: each batch is committed at most once."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        super().__init__(spark, path)
        self._partition_by = partition_by

    def append(self, df: DataFrame, batch: int, label: object = None) -> DataFrame:
        """Append ``df`` as the given batch unless it is already committed, and return the stored batch.

        ``label`` is any small JSON-serializable value to store in the batch's commit metadata.
        """
        if self._partition_by and "version" in df.columns:
            raise ValueError(
                "In a partitioned log, a column named version would be mistaken for the folder's number"
            )
        if self.has_applied(batch):
            return self.batch(batch)
        version = self.publish(
            lambda version_dir: {
                **_write_parquet(df, version_dir, self._partition_by),
                "batch": batch,
                "label": label,
            }
        )
        return self._rows(version, [version.number])

    def batch(self, batch_id: int) -> DataFrame:
        """Read the rows of a single batch."""
        for version in self._newest_first():
            if version.notes["batch"] == batch_id:
                return self._rows(version, [version.number])
        raise FileNotFoundError(f"{self.path} has no batch {batch_id}")

    def last_label(self) -> object:
        """Return the label of the latest batch."""
        metadata = self.require().notes
        # Logs written by release 0.1 store the labels of all batches, keyed by batch ID.
        return (
            metadata["label"]
            if "label" in metadata
            else metadata["labels"].get(str(metadata["batch"]))
        )

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        return self._rows(
            self.require(),
            files.numbers_in(self.spark, self.path, "version", holding=_COMMIT_FILE),
        )

    def superseded(self) -> list[str]:
        """List the directories of older uncommitted writes. Committed versions always remain part of the log."""
        committed = set(
            map(
                self._folder,
                files.numbers_in(
                    self.spark, self.path, "version", holding=_COMMIT_FILE
                ),
            )
        )
        return [
            version_dir
            for version_dir in super().superseded()
            if version_dir not in committed
        ]

    def _rows(self, version: Version, numbers: Iterable[int]) -> DataFrame:
        # Spark requires basePath for partition discovery across multiple directories.
        options = {"basePath": self.path} if self._partition_by else {}
        return _read_parquet(
            self,
            version,
            [self._relative(self._folder(number)) for number in numbers],
            **options,
        )


class CopyOnWriteTable(_BatchedTable):
    """A keyed table that applies changes by rewriting only the affected partitions (slices).

    ``partition_expr`` derives an integer partition value from the key, such as its month. It should have
    at most a few thousand distinct values, because the commit file lists every partition directory.
    """

    # An affected partition is rewritten once it has at least this many parts.
    _parts_to_rewrite = 1

    def __init__(self, spark: SparkSession, path: str, partition_expr: Column):
        super().__init__(spark, path)
        self._slice = coalesce(partition_expr.cast("long"), lit(-1)).alias(_SLICE)

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        version = self.require()
        return _read_parquet(self, version, version.parts)

    def slices_touched_by(self, df: DataFrame) -> DataFrame:
        """Read only the stored partitions that the rows of ``df`` map to."""
        version = self.require()
        return _read_parquet(
            self,
            version,
            [part for parts in self._touched(version, df) for part in parts],
        )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: int,
    ) -> None:
        """Rewrite affected partitions with ``merge_fn(existing_df, changes_df)``, unless the batch is already applied.

        ``changes_df`` is evaluated twice, so persist it if it is expensive to compute.
        """
        current = self.current()
        existing_df, retained_parts = changes_df.limit(0), []
        if current is not None:
            if batch <= current.notes["batch"]:
                return
            affected = self._touched(current, changes_df)
            if not affected:
                self.publish(lambda _: {**current.notes, "batch": batch})
                return
            replaced_parts = {
                part
                for parts in affected
                if len(parts) >= self._parts_to_rewrite
                for part in parts
            }
            existing_df = _read_parquet(self, current, replaced_parts)
            retained_parts = [
                part for part in current.parts if part not in replaced_parts
            ]

        def write_merged(path: str) -> dict:
            merged_df = merge_fn(existing_df, changes_df)
            repartition_for_write(
                merged_df.select("*", self._slice), _SLICE
            ).write.partitionBy(_SLICE).parquet(path)
            partition_values = files.numbers_in(self.spark, path, _SLICE)
            new_parts = [
                self._relative(f"{path}/{_SLICE}={value}") for value in partition_values
            ]
            return {
                "schema": merged_df.schema.jsonValue(),
                "batch": batch,
                "parts": retained_parts + new_parts,
            }

        self.publish(write_merged)

    def upsert(
        self, changes_df: DataFrame, key_cols: Sequence[str], batch: int | None = None
    ) -> None:
        """Upsert ``changes_df``, which must have one row per key, replacing existing rows that match on ``key_cols``."""

        def upsert_rows(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            keys_match = [
                col(f"stored.{name}").eqNullSafe(col(f"new.{name}"))
                for name in key_cols
            ]
            return new_df.unionByName(
                existing_df.alias("stored").join(
                    new_df.alias("new"), keys_match, "left_anti"
                )
            )

        self.merge(
            changes_df, upsert_rows, self.next_batch() if batch is None else batch
        )

    def _touched(self, version: Version, df: DataFrame) -> list[list[str]]:
        """Return the stored part directories for each partition that the rows of ``df`` map to."""
        parts = defaultdict(list)
        for part in version.parts:
            parts[int(part.rpartition("=")[2])].append(part)
        return [
            parts[row[_SLICE]] for row in df.select(self._slice).distinct().collect()
        ]


class MergeOnReadTable(CopyOnWriteTable):
    """A table for frequent small changes, which are appended and periodically compacted into their partition.

    ``compact`` reduces rows to those that must be retained. Its result must not depend on how many times it
    is applied or how the rows are batched.
    """

    _parts_to_rewrite = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_expr: Column,
        compact: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, partition_expr)
        self._fold = compact

    def read(self) -> DataFrame:
        """Read the table with all appended changes merged."""
        return self._fold(super().read())

    def add(self, changes_df: DataFrame, batch: int) -> None:
        """Add ``changes_df`` to the table, unless the batch is already applied."""
        self.merge(
            changes_df,
            lambda existing_df, new_df: self._fold(existing_df.unionByName(new_df)),
            batch,
        )
