"""Output tables stored as folders of plain Parquet or CSV files, with atomic writes."""

import json
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from posixpath import dirname
from threading import Event
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index, url_decode
from pyspark.sql.types import StructType

from iqloom.sources import filesystem
from iqloom.sources.filesystem import Staging
from iqloom.sources.ranges import KeySet, bloom_filter_options, range_partition_by_key

# These options let any string round-trip through CSV: whitespace, quotes, line breaks, and empty versus null.
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}
READ_OPTIONS = {"csv": {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\0"}}
WRITE_OPTIONS = {
    "csv": {
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    # A row can be megabytes in size, and by default the writer buffers 100 rows before checking the page size.
    "parquet": {"parquet.page.size.row.check.min": 8},
}

# A merge rewrites unchanged rows into files of the target size. Every Nth merge also compacts small files.
TARGET_FILE_BYTES = 64 << 20
SMALL_FILE_BYTES = TARGET_FILE_BYTES // 4
COMPACTION_INTERVAL = 16

# Metadata writes alternate between two files, so the latest commit stays intact even if overwrites aren't atomic.
_METADATA_FILE_GLOB = "_table-[01].json"


class AffectedFiles(NamedTuple):
    """The files that a merge must rewrite: the lookup keys, file sizes by name, and all rows in those files."""

    keys: KeySet
    files: dict[str, int]
    rows: DataFrame


class Table:
    """A single-writer table stored at a fixed path.

    Data files are named `rows-VERSION-...`, where the version counts the writes since the last `replace`. A write
    goes to a hidden staging folder, is committed when the table metadata references that folder, and is then moved
    into place by Hadoop's committer. If it is interrupted after the commit, the next access completes the move. Data
    files are never deleted: an outdated file is overwritten by a new file, or else by one with no rows.

    `batch` is a streaming job's id and its micro-batch id. Writes are idempotent: a committed batch is skipped.
    Readers of a streaming table leave the move to the job, and see only complete batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, batch: tuple[str, int] | None = None
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.batch = batch

    def exists(self) -> bool:
        return filesystem.has_glob_match(self.spark, self.path, _METADATA_FILE_GLOB)

    def properties(self) -> dict:
        """Return the table properties set by the writer, such as the feature profile."""
        return self._record()["properties"]

    def version(self) -> int:
        return self._record()["version"]

    def replace(
        self,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        properties: Mapping | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df` and return the rows read back from storage.

        Rerunning a job leaves a single copy of the data. Unrelated files in the folder are left untouched.
        """
        metadata = _build_metadata(df, file_format, partition_by, properties, version=0)
        with self._replacing(metadata) as staging:
            _write_data_files(df, metadata, staging.folder)
        return self._load(metadata, self.path)

    @contextmanager
    def replace_where(
        self,
        df: DataFrame,
        column: str,
        value: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        properties: Mapping | None = None,
    ) -> Iterator[DataFrame]:
        """Overwrite the table with the rows where `column` equals `value`, dropping that column.

        `column` is used for partitioning, so it must hold a few distinct, path-safe strings. `df` is computed once,
        and the `with` block receives all its rows read back from storage, for example to report the rejected ones.
        The write is committed only if the block succeeds.
        """
        metadata = _build_metadata(
            df.drop(column), file_format, partition_by, properties, version=0
        )
        scratch_metadata = _build_metadata(
            df, file_format, [column, *partition_by], properties, version=0
        )
        with self._replacing(metadata) as staging:
            folder = f"{staging.scratch}/sorted"
            _write_data_files(df, scratch_metadata, folder)
            yield self._load(scratch_metadata, folder)
            if filesystem.exists(
                self.spark, partition_path := f"{folder}/{column}={value}"
            ):
                filesystem.rename_all(self.spark, {partition_path: staging.folder})
            else:
                _write_data_files(self._load(metadata, []), metadata, staging.folder)

    def append(self, df: DataFrame, properties: Mapping | None = None) -> None:
        """Append rows to the table."""
        if metadata_pair := self._next_records(df, properties):
            with self._publishing(*metadata_pair) as staging:
                _write_data_files(df, metadata_pair[0], staging.folder)

    def merge(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        remove: Column | None = None,
        recurring: Column | None = None,
        affected_files: AffectedFiles | None = None,
        commit_ready: Event | None = None,
    ) -> None:
        """Upsert rows by key, so that any reader sees each key once.

        Only the files that contain these keys are rewritten, across all partitions. Incoming rows are written to
        separate, range-partitioned files, as they are the most likely to change again. `df` must have unique, non-null
        keys, and should be cached because it is read several times. Rows where `remove` is true delete their key.

        If `recurring` is given, only rows where it is true may already exist, and the lookup skips the others.
        Pass `affected_files` to avoid a second `touched_by` call. The old files are kept until `commit_ready` is set.
        """
        if not (metadata_pair := self._next_records(df)):
            return
        metadata, prev_metadata = metadata_pair
        output_df = range_partition_by_key(
            df if remove is None else df.filter(~remove.eqNullSafe(True)), key_columns
        )
        outdated_files = []
        if prev_metadata:
            lookup_df = df if recurring is None else df.filter(recurring)
            key_set, file_sizes, existing_df = affected_files or self.touched_by(
                lookup_df.select(*key_columns)
            )
            if key_set.is_empty and (recurring is None or df.isEmpty()):
                return
            if outdated_files := sorted(file_sizes):
                unchanged_df = key_set.besides(existing_df).coalesce(
                    math.ceil(sum(file_sizes.values()) / TARGET_FILE_BYTES)
                )
                output_df = output_df.unionByName(
                    unchanged_df.sortWithinPartitions(*key_columns)
                )
        with self._publishing(
            metadata,
            prev_metadata,
            outdated_files,
            prev_metadata["blank"] if prev_metadata else (),
        ) as staging:
            _write_data_files(
                output_df, metadata, staging.folder, **bloom_filter_options(key_columns)
            )
            if commit_ready:
                commit_ready.wait()

    def touched_by(self, keys_df: DataFrame) -> AffectedFiles:
        """Find the files that contain any of the keys, scanning only the key columns of files that can't be pruned."""
        metadata = self._record()
        key_set = KeySet.of(keys_df)
        key_locations_df = self._load(metadata, self.path).select(
            *keys_df.columns, _relative_file_path(metadata), "_metadata.file_size"
        )
        affected_df = key_set.among(key_locations_df)
        if (metadata["version"] + 1) % COMPACTION_INTERVAL == 0:
            affected_df = affected_df.union(
                key_locations_df.filter(col("file_size") < SMALL_FILE_BYTES)
            )
        file_sizes = dict(
            affected_df.select("file_name", "file_size").distinct().collect()
        )
        paths = [f"{self.path}/{name}" for name in file_sizes]
        return AffectedFiles(
            key_set, file_sizes, self._load(metadata, paths, basePath=self.path)
        )

    def read(self) -> DataFrame:
        metadata = self._record()
        df = self._load(metadata, self.path)
        return self._whole_batches(df, metadata) if metadata["batch"] else df

    def _whole_batches(self, df: DataFrame, metadata: dict) -> DataFrame:
        """Exclude a partially moved batch if it is append-only; otherwise read its remaining files from staging."""
        is_staged = self._is_staged(metadata)
        if not (is_staged and metadata["overwrites"]):
            return df.filter(
                col("_metadata.file_name")
                < _file_prefix(metadata["version"] + (not is_staged))
            )
        folder = Staging(self.spark, self.path, metadata["attempt"]).folder
        staged_files = filesystem.matches(self.spark, folder, _data_file_glob(metadata))
        return df.filter(~_relative_file_path(metadata).isin(staged_files)).union(
            self._load(metadata, folder)
        )

    def _next_records(
        self, df: DataFrame, properties: Mapping | None = None
    ) -> tuple[dict, dict | None] | None:
        """Return the metadata of the next and previous writes, or None if this batch is already committed."""
        if not self.exists():
            return _build_metadata(df, "parquet", (), properties, version=0), None
        prev_metadata = self._record()
        if self.batch:
            job_id, last_batch_id = prev_metadata["batch"] or (None, None)
            if job_id != self.batch[0]:
                raise FileExistsError(f"{self.path} was written by another job")
            if last_batch_id >= self.batch[1]:
                # Force evaluation: a stream commits its state only when the batch is computed, and fails otherwise.
                df.write.format("noop").mode("append").save()
                return None
        metadata = _build_metadata(
            df,
            *_get_layout(prev_metadata),
            properties or prev_metadata["properties"],
            prev_metadata["version"] + 1,
        )
        if _get_column_signatures(prev_metadata) != _get_column_signatures(metadata):
            raise ValueError(
                f"{self.path} has the columns {_get_column_signatures(prev_metadata)}, not {_get_column_signatures(metadata)}"
            )
        return metadata, prev_metadata

    def _replacing(self, metadata: dict) -> AbstractContextManager[Staging]:
        prev_metadata = self._record() if self.exists() else None
        if prev_metadata and _get_layout(prev_metadata) != _get_layout(metadata):
            raise ValueError(
                f"{self.path} has the format and partitions {_get_layout(prev_metadata)}, not {_get_layout(metadata)}"
            )
        return self._publishing(
            metadata,
            prev_metadata,
            filesystem.matches(self.spark, self.path, _data_file_glob(metadata)),
        )

    @contextmanager
    def _publishing(
        self,
        metadata: dict,
        prev_metadata: dict | None,
        outdated_files: Sequence[str] = (),
        empty_files: Sequence[str] = (),
    ) -> Iterator[Staging]:
        """Yield a staging area and, if the `with` block succeeds, commit its files in place of the outdated ones."""
        staging = Staging.create(self.spark, self.path)
        serial = prev_metadata["serial"] + 1 if prev_metadata else 0
        metadata = {
            **metadata,
            "serial": serial,
            "batch": self.batch,
            "attempt": staging.attempt,
        }
        try:
            yield staging
            overwrite_info = {
                "overwrites": bool(outdated_files or empty_files),
                "blank": self._take_over(
                    staging, metadata, outdated_files, empty_files
                ),
            }
            self._commit(metadata | overwrite_info)
        except Exception:
            if not self.exists() or self._latest_record()["serial"] < serial:
                staging.remove()
            raise
        staging.move_in()
        staging.remove()

    def _take_over(
        self,
        staging: Staging,
        metadata: dict,
        outdated_files: Sequence[str],
        empty_files: Sequence[str],
    ) -> list[str]:
        """Rename staged files to overwrite the outdated files first, and then the empty ones.

        Any remaining outdated file gets a zero-row replacement. Returns the names of the files that end up empty.
        """
        if not outdated_files and not empty_files:
            return []
        staged_by_partition = defaultdict(list)
        for name in filesystem.matches(
            self.spark, staging.folder, _data_file_glob(metadata)
        ):
            staged_by_partition[dirname(name)].append(name)
        renames = {
            staged_by_partition[dirname(name)].pop(): name
            for name in (*outdated_files, *empty_files)
            if staged_by_partition[dirname(name)]
        }
        filesystem.rename_all(
            self.spark,
            {staging.file(old): staging.file(new) for old, new in renames.items()},
        )
        if files_to_truncate := sorted(set(outdated_files) - set(renames.values())):
            empty_df = self._load(metadata, []).drop(*metadata["partition_by"])
            _write_data_files(
                empty_df,
                {**metadata, "partition_by": []},
                folder := f"{staging.scratch}/blank",
            )
            [template_file] = filesystem.matches(
                self.spark, folder, _file_pattern(metadata["format"])
            )
            filesystem.copy_to_all(
                self.spark,
                f"{folder}/{template_file}",
                map(staging.file, files_to_truncate),
            )
        return sorted({*outdated_files, *empty_files} - set(renames.values()))

    def _commit(self, metadata: dict) -> None:
        path = f"{self.path}/_table-{metadata['serial'] % 2}.json"
        filesystem.write_bytes(
            self.spark, path, json.dumps(metadata).encode(), overwrite=True
        )

    def _is_staged(self, metadata: dict) -> bool:
        folder = Staging(self.spark, self.path, metadata["attempt"]).folder
        return filesystem.has_glob_match(self.spark, folder, _data_file_glob(metadata))

    def _latest_record(self) -> dict:
        if not (
            names := filesystem.matches(self.spark, self.path, _METADATA_FILE_GLOB)
        ):
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        commits = (
            json.loads(filesystem.read_bytes(self.spark, f"{self.path}/{name}"))
            for name in names
        )
        # Metadata written before version 0.4 lacks these two fields.
        return {"attempt": 0, "blank": []} | max(
            commits, key=lambda commit: commit["serial"]
        )

    def _record(self) -> dict:
        metadata = self._latest_record()
        if metadata.get("key") and metadata["version"]:
            raise ValueError(
                f"{self.path} holds superseded rows; rewrite it with the version of iqloom that made it"
            )
        if (self.batch or not metadata["batch"]) and self._is_staged(metadata):
            Staging(self.spark, self.path, metadata["attempt"]).move_in()
        return metadata

    def _load(self, metadata: dict, paths: str | list[str], **options) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        file_format = metadata["format"]
        reader = (
            self.spark.read.format(file_format)
            .options(**READ_OPTIONS.get(file_format, {}))
            .schema(schema)
        )
        return reader.load(
            paths, pathGlobFilter=_file_pattern(file_format), **options
        ).select(*schema.names)


def _write_data_files(df: DataFrame, metadata: dict, folder: str, **options) -> None:
    file_format, partition_by = _get_layout(metadata)
    hadoop_options = {
        "mapreduce.output.basename": _file_prefix(metadata["version"]),
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    }
    writer = df.write.format(file_format).options(
        **WRITE_OPTIONS.get(file_format, {}), **hadoop_options, **options
    )
    writer.save(folder, partitionBy=partition_by or None)


def _build_metadata(
    df: DataFrame,
    file_format: str,
    partition_by: Sequence[str],
    properties: Mapping | None,
    version: int,
) -> dict:
    return {
        "format": file_format,
        "partition_by": list(partition_by),
        "schema": df.schema.jsonValue(),
        "properties": dict(properties or {}),
        "version": version,
    }


def _get_layout(metadata: dict) -> tuple[str, list[str]]:
    return metadata["format"], metadata["partition_by"]


def _get_column_signatures(metadata: dict) -> list[str]:
    return [field.simpleString() for field in StructType.fromJson(metadata["schema"])]


def _file_prefix(version: int) -> str:
    return f"rows-{version:010d}"


def _file_pattern(file_format: str) -> str:
    return f"rows-{'[0-9]' * 10}-*.{file_format}"


def _data_file_glob(metadata: dict) -> str:
    return "*=*/" * len(metadata["partition_by"]) + _file_pattern(metadata["format"])


def _relative_file_path(metadata: dict) -> Column:
    """Return each row's file path relative to the table root, including partition folders."""
    encoded_path = substring_index(
        "_metadata.file_path", "/", -1 - len(metadata["partition_by"])
    )
    return url_decode(F.replace(encoded_path, lit("+"), lit("%2B"))).alias("file_name")
