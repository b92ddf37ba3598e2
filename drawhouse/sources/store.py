"""Versioned tables with atomic commits, so an interrupted job cannot corrupt them.

Spark's overwrite mode deletes a table before writing the new data. Here every write goes to a
new folder and becomes visible only when a small commit file references it:

    <table>/_commit-00000002.json   schema, metadata, and the folders of this version
    <table>/data-<id>/...           ordinary Parquet or CSV, written by Spark

Writes never delete data, so readers of older versions are unaffected. `discard` removes data
written by the current run, and `unused_folders` lists data from earlier runs that a retention job
may remove. A table supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from drawhouse.operators.frames import create_empty_df
from drawhouse.operators.latest import get_latest_per_key
from drawhouse.session import temporary_settings
from drawhouse.sources.filesystem import HadoopPath
from drawhouse.sources.scratch import cached

_DATA_PREFIX = "data-"
_RANGE_COLUMN = "key_range"

# 2^16 contests are about 128 MB of JSON. Range IDs wrap around at 2^14, which bounds the number
# of folders and of IDs collected to the driver, regardless of the key values.
RANGE_BITS = 16
_MAX_RANGES = 1 << 14

# Each patch adds a join on read, so a range is compacted rather than exceeding this limit.
MAX_PATCHES = 3

# A task that writes to at most this many ranges can skip sorting its rows by range.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. `notes` holds arbitrary metadata set by the writer."""

    number: int
    schema: dict
    folders: list[str]
    notes: dict


class Table:
    """A versioned Parquet table where each write is a full overwrite."""

    file_format = "parquet"
    options: Mapping[str, str] = {"compression": "zstd"}

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._written: set[str] = set()

    def versions(self) -> list[Version]:
        """Return all versions, oldest first."""
        return [self.version(number) for number in range(1, self._latest_number() + 1)]

    def version(self, number: int | None = None) -> Version | None:
        """Return the given version (the latest by default), or None if there are no commits."""
        number = number or self._latest_number()
        return (
            Version(**json.loads(self._commit_file(number).read_text()))
            if number
            else None
        )

    def exists(self) -> bool:
        return self._commit_file(1).exists()

    def create(self, schema: StructType, **notes) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(None, schema, [], notes)

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version (the latest by default). Later commits do not affect the result."""
        version = version or self._current()
        return self._scan(version, version.folders)

    def replace(
        self, rows: DataFrame, schema: StructType | None = None, **notes
    ) -> None:
        """Atomically overwrite the table with `rows`.

        If given, `schema` is exposed to readers. It should be the schema of `rows` with column
        comments added.
        """
        self._commit(self.version(), schema or rows.schema, self._write(rows), notes)

    def unused_folders(self) -> list[str]:
        """List superseded or partially written data folders not used by the latest version."""
        used = {folder.partition("/")[0] for folder in self._current().folders}
        names = HadoopPath(self.spark, self.path).names()
        unused = (
            name for name in names if name.startswith(_DATA_PREFIX) and name not in used
        )
        return sorted(f"{self.path}/{name}" for name in unused)

    def stored_row_qtty(self, version: Version) -> int:
        """Count the rows of a version that still exist in storage."""
        return self._scan(version, self._still_stored(version.folders)).count()

    def discard(
        self, version: Version, retained_versions: Iterable[Version]
    ) -> tuple[int, bool]:
        """Delete a version's folders that this instance wrote and no retained version references.

        Returns the bytes freed, and whether all of the version's unreferenced folders are gone.
        """
        unreferenced = set(version.folders).difference(
            *(v.folders for v in retained_versions)
        )
        freed_bytes = 0
        for folder in self._still_stored(self._written & unreferenced):
            folder_path = HadoopPath(self.spark, f"{self.path}/{folder}")
            freed_bytes += folder_path.byte_qtty()
            folder_path.delete()
        return freed_bytes, not self._still_stored(unreferenced)

    def _still_stored(self, folders: Iterable[str]) -> list[str]:
        return [
            f for f in folders if HadoopPath(self.spark, f"{self.path}/{f}").exists()
        ]

    def _commit_file(self, number: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/_commit-{number:08d}.json")

    def _latest_number(self) -> int:
        """Binary search for the latest version number, as streams write too many commits to list."""
        upper_bound = 1
        while self._commit_file(upper_bound).exists():
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        num_existing = bisect_left(
            candidates, True, key=lambda n: not self._commit_file(n).exists()
        )
        return upper_bound // 2 + num_existing

    def _current(self) -> Version:
        version = self.version()
        if version is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return version

    def _write(self, rows: DataFrame) -> list[str]:
        folder = _new_folder_name()
        rows.write.save(f"{self.path}/{folder}", self.file_format, **self.options)
        self._written.add(folder)
        return [folder]

    def _scan(self, version: Version, folders: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.load(paths, self.file_format, schema, **self.options)

    def _commit(
        self,
        previous: Version | None,
        schema: StructType,
        folders: list[str],
        notes: dict,
    ) -> None:
        number, previous_notes = (
            (previous.number + 1, previous.notes) if previous else (1, {})
        )
        version = Version(number, schema.jsonValue(), folders, previous_notes | notes)
        temp_path = f"{self.path}/_draft-{uuid.uuid4().hex}"
        self._commit_file(number).publish_text(json.dumps(asdict(version)), temp_path)


class CsvTable(Table):
    """A UTF-8 CSV table with a header. Preserves quotes, newlines, whitespace and empty strings."""

    file_format = "csv"
    options = {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "nullValue": "<null>",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }

    def publish_file(self, name: str) -> None:
        """Copy the current version to `name` in the table's folder. Expects one small part file."""
        folder = f"{self.path}/{self._current().folders[0]}"
        (part_file,) = (
            file
            for file in HadoopPath(self.spark, folder).names()
            if file.endswith(".csv")
        )
        temp_path, backup_path = (
            f"{self.path}/_{prefix}-{uuid.uuid4().hex}" for prefix in ("draft", "old")
        )
        HadoopPath(self.spark, temp_path).write_text(
            HadoopPath(self.spark, f"{folder}/{part_file}").read_text()
        )
        HadoopPath(self.spark, f"{self.path}/{name}").swap_in(
            temp_path, keep_as=backup_path
        )


class KeyedTable(Table):
    """A table range-partitioned on an integer key.

    An update reads and rewrites only the ranges containing its keys. A range can have several
    folders. Later ones are patches, merged on read, whose rows replace earlier rows with the same
    key. Input that is already `clustered`, with few ranges per task, is written without a shuffle.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, clustered: bool = False
    ):
        super().__init__(spark, path)
        self.key = key
        self._clustered = clustered
        self._range = (
            f"pmod(shiftright({key}, {RANGE_BITS}), {_MAX_RANGES}) AS {_RANGE_COLUMN}"
        )

    def ranges_of(self, rows: DataFrame) -> set[int]:
        """Return the IDs of the ranges containing the keys in `rows`."""
        return {row[0] for row in rows.selectExpr(self._range).distinct().collect()}

    def read_ranges(self, ranges: Collection[int]) -> DataFrame:
        version = self._current()
        return self._scan(
            version, (f for f in version.folders if _parse_key_range(f) in ranges)
        )

    def replace_ranges(self, ranges: Collection[int], rows: DataFrame, **notes) -> None:
        """Overwrite `ranges` with `rows`, retaining the existing folders of all other ranges."""
        previous = self.version()
        if previous is None:
            self.replace(rows, **notes)
            return
        retained_folders = [
            folder
            for folder in previous.folders
            if _parse_key_range(folder) not in ranges
        ]
        schema = StructType.fromJson(previous.schema)
        self._commit(previous, schema, retained_folders + self._write(rows), notes)

    def upsert(self, rows: DataFrame, newer: Sequence[str] = (), **notes) -> None:
        """Upsert `rows`, which must have unique keys. The operation is idempotent.

        If `newer` lists ordering columns, an existing row is replaced only by a row that sorts
        higher on those columns.
        """
        version = self.version()
        if version is None or not version.folders:
            self.replace_ranges((), rows, **notes)
            return
        with cached(rows):
            affected_ranges = self.ranges_of(rows)
            if not affected_ranges and not notes:
                return
            existing_df = self.read_ranges(affected_ranges)
            if newer:
                merged_df = get_latest_per_key(
                    existing_df.unionByName(rows), [self.key], newer
                )
            else:
                merged_df = self._overlay(existing_df, rows)
            self.replace_ranges(affected_ranges, merged_df, **notes)

    def patch(self, rows: DataFrame, newer: Sequence[str] = ()) -> None:
        """Upsert by writing only the incoming rows (merge-on-read), for frequent small updates.

        A range that already has `MAX_PATCHES` patches is compacted into one folder instead.
        """
        version = self.version()
        if version is None or not version.folders:
            self.replace_ranges((), rows)
            return
        with cached(rows):
            affected_ranges, updates_df = self.ranges_of(rows), rows
            if newer:
                order_expr = f"struct({', '.join(newer)})"
                existing_df = self.read_ranges(affected_ranges).selectExpr(
                    self.key, f"{order_expr} AS stored_age"
                )
                joined_df = rows.join(existing_df, self.key, "left")
                updates_df = joined_df.where(
                    f"({order_expr} > stored_age) IS NOT FALSE"
                ).drop("stored_age")
            folder_counts = Counter(map(_parse_key_range, version.folders))
            ranges_to_compact = {
                range_id
                for range_id in affected_ranges
                if folder_counts[range_id] > MAX_PATCHES
            }
            self.replace_ranges(
                ranges_to_compact,
                self._overlay(self.read_ranges(ranges_to_compact), updates_df),
            )

    def changes(
        self, old_version: Version | None, new_version: Version
    ) -> tuple[DataFrame, DataFrame]:
        """Return the (before, after) rows of the ranges that changed between two versions."""
        old_folders = old_version.folders if old_version else []
        new_folders = new_version.folders
        changed_ranges = set(map(_parse_key_range, set(old_folders) ^ set(new_folders)))
        return tuple(
            self._scan(
                new_version,
                (f for f in folders if _parse_key_range(f) in changed_ranges),
            )
            for folders in (old_folders, new_folders)
        )

    def _scan(self, version: Version, folders: Iterable[str]) -> DataFrame:
        folders_by_range = defaultdict(list)
        for folder in folders:
            folders_by_range[_parse_key_range(folder)].append(folder)
        layers = [
            filter(None, layer) for layer in zip_longest(*folders_by_range.values())
        ] or [()]
        return reduce(self._overlay, map(partial(super()._scan, version), layers))

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = base_df.join(updates_df.select(self.key), self.key, "anti")
        return unchanged_df.select(*base_df.columns).unionByName(updates_df)

    def _write(self, rows: DataFrame) -> list[str]:
        folder = _new_folder_name()
        output_df = rows.selectExpr("*", self._range)
        if not self._clustered:
            # Rebalance to write few files per range and to split oversized ranges.
            output_df = output_df.hint("rebalance", _RANGE_COLUMN)
        with temporary_settings(
            self.spark, _CONCURRENT_WRITER_SETTINGS if self._clustered else {}
        ):
            writer = output_df.write.options(**self.options)
            writer.parquet(f"{self.path}/{folder}", partitionBy=_RANGE_COLUMN)
        names = HadoopPath(self.spark, f"{self.path}/{folder}").names()
        folders = [
            f"{folder}/{name}"
            for name in sorted(names)
            if name.startswith(_RANGE_COLUMN)
        ]
        self._written.update(folders)
        return folders


def _new_folder_name() -> str:
    return f"{_DATA_PREFIX}{uuid.uuid4().hex}"


def _parse_key_range(folder: str) -> int:
    return int(folder.rpartition("=")[2])
