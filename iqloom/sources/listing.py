"""Read the files in a folder as rows of `name`, `modified_at` and `content`, in batch or streaming mode.

Spark's file reader skips empty files and hidden files (names starting with `_` or `.`), and a capture may be either.
A folder mounted on all executors is therefore listed by Spark tasks. Other stores are only accessible through the
JVM: there the built-in reader loads the regular files, and the few skipped files are copied to Parquet and read back.

The folder may be modified concurrently. A file that disappears during listing is ignored, and a hidden file that
disappears before it is read is treated as a temporary upload that was renamed. Any other listed file that goes missing
raises an error.
"""

import os
import stat
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from fnmatch import fnmatchcase
from itertools import batched
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    col,
    explode,
    make_valid_utf8,
    timestamp_millis,
)
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import DataStreamReader

from iqloom.sources import filesystem
from iqloom.sources.workspace import materialize, new_run_folder

# Each listing task iterates over all names and stats only its share (hash bucket), so more tasks would gain little.
MAX_SHARES = 32

# Batch sizes that bound memory use: file names listed, bytes read in a task, and files copied at a time.
NAME_STEP = 10_000
READ_BYTES = 16 << 20
COPY_STEP = 64

_ENTRIES = "entry binary, modified_ms bigint"
_FILES = "name string, modified_at timestamp, content binary"


def read_folder(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read the files that match a glob pattern. Files are listed eagerly and their contents are read lazily.

    A hidden file that disappears before it is read has null content.
    """
    if not (local_path := _get_local_path(spark, folder)):
        copy_folder = _copy_skipped_files(
            spark, folder, pattern, new_run_folder(spark, "overlooked")
        )
        return _load_visible_files(spark.read, folder, pattern).union(
            spark.read.schema(_FILES).parquet(copy_folder)
        )
    num_tasks = spark.sparkContext.defaultParallelism
    shares = min(num_tasks, MAX_SHARES)

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for share_id in (
            share_id for batch in batches for share_id in batch["id"].to_pylist()
        ):
            yield from _to_record_batches(
                scan_folder(local_path, pattern, share_id, shares)
            )

    entries = spark.range(shares, numPartitions=shares).mapInArrow(list_files, _ENTRIES)
    return _with_content(
        materialize(
            entries.repartition(num_tasks, "entry") if num_tasks > shares else entries
        ),
        local_path,
    )


def watch_folder(
    spark: SparkSession,
    folder: str,
    pattern: str,
    options: Mapping[str, str],
    copy_folder: str,
) -> DataFrame:
    """Stream the matching files, emitting each once. Files must appear atomically, as with a rename or an upload.

    On a store that isn't mounted, the files that Spark skips are copied to `copy_folder`, both now and on every call
    to `look_again`.
    """
    visible_df = _load_visible_files(
        spark.readStream.options(**options), folder, pattern
    )
    if not (local_path := _get_local_path(spark, folder)):
        reader = spark.readStream.options(**options).schema(_FILES)
        return visible_df.union(
            reader.parquet(_copy_skipped_files(spark, folder, pattern, copy_folder))
        )
    spark.dataSource.register(OverlookedFiles)
    shares = min(spark.sparkContext.defaultParallelism, MAX_SHARES)
    listing_df = spark.readStream.format(OverlookedFiles.name()).load(
        folder=local_path, pattern=pattern, shares=shares
    )
    skipped_df = _with_content(listing_df.dropDuplicates(["entry"]), local_path)
    # Drop missing files with explode, because a filter would read the remaining files twice.
    return visible_df.union(
        skipped_df.withColumn("content", explode(array_compact(array("content"))))
    )


def look_again(
    spark: SparkSession, folder: str, pattern: str, copy_folder: str
) -> None:
    """Copy newly arrived skipped files so a running `watch_folder` picks them up. No-op for a mounted folder."""
    if not _get_local_path(spark, folder):
        _copy_skipped_files(spark, folder, pattern, copy_folder)


def scan_folder(
    folder: str, pattern: str, share_id: int = 0, shares: int = 1
) -> Iterator[os.DirEntry]:
    """Yield one share (hash bucket) of the matching files in a mounted folder, excluding Hadoop checksum files.

    Each entry has its `stat` result cached, so later calls to it can't fail.
    """
    with os.scandir(folder) as entries:
        for entry in entries:
            if (
                zlib.crc32(os.fsencode(entry.name)) % shares == share_id
                and _matches_pattern(entry.name, pattern)
                and _is_file(entry)
            ):
                yield entry


class OverlookedFiles(DataSource):
    """Streaming source that relists a mounted folder's hidden and empty files whenever that set changes."""

    def schema(self) -> str:
        return _ENTRIES

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _SkippedFileStreamReader(
            self.options["folder"], self.options["pattern"], int(self.options["shares"])
        )


class _SkippedFileStreamReader(DataSourceStreamReader):
    """Stream reader whose offset is the number of skipped files and their latest ctime, by the file system's clock.

    Moving a file in updates its ctime regardless of its age, so a replayed batch excludes files that arrived later.
    """

    def __init__(self, folder: str, pattern: str, shares: int):
        self.folder = folder
        self.pattern = pattern
        self.shares = shares

    def initialOffset(self) -> dict:
        return {"files": 0, "arrived_ns": 0}

    def latestOffset(self) -> dict:
        num_files = max_ctime_ns = 0
        for entry in self._overlooked(0, 1):
            num_files = num_files + 1
            max_ctime_ns = max(max_ctime_ns, entry.stat().st_ctime_ns)
        return {"files": num_files, "arrived_ns": max_ctime_ns}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        share_ids = range(self.shares if end["files"] and end != start else 0)
        return [InputPartition((share_id, end["arrived_ns"])) for share_id in share_ids]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        share_id, cutoff_ns = partition.value
        return _to_record_batches(
            entry
            for entry in self._overlooked(share_id, self.shares)
            if entry.stat().st_ctime_ns <= cutoff_ns
        )

    def _overlooked(self, share_id: int, shares: int) -> Iterator[os.DirEntry]:
        entries = scan_folder(self.folder, self.pattern, share_id, shares)
        return (
            entry
            for entry in entries
            if _is_hidden(entry.name) or not entry.stat().st_size
        )


def _get_local_path(spark: SparkSession, folder: str) -> str | None:
    if not filesystem.is_folder(spark, folder):
        raise FileNotFoundError(folder)
    uri = urlsplit(filesystem.as_uri(spark, folder))
    return unquote(uri.path) if uri.scheme == "file" else None


def _matches_pattern(name: str, pattern: str) -> bool:
    return fnmatchcase(name, pattern) and not fnmatchcase(name, ".*.crc")


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))


def _is_file(entry: os.DirEntry) -> bool:
    with suppress(FileNotFoundError):
        return stat.S_ISREG(entry.stat().st_mode)
    return False


def _to_record_batches(entries: Iterable[os.DirEntry]) -> Iterator[pa.RecordBatch]:
    for batch in batched(entries, NAME_STEP):
        mtimes_ms = [entry.stat().st_mtime_ns // 10**6 for entry in batch]
        yield pa.record_batch(
            {
                "entry": [os.fsencode(entry.name) for entry in batch],
                "modified_ms": mtimes_ms,
            }
        )


def _with_content(entries: DataFrame, folder: str) -> DataFrame:
    @arrow_udf("binary")
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for names in batches:
            contents, buffered_bytes = [], 0
            for name in names.to_pylist():
                if buffered_bytes >= READ_BYTES:
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0
                contents.append(_read_local_file(folder, os.fsdecode(name)))
                buffered_bytes += len(contents[-1] or b"")
            yield pa.array(contents, pa.binary())

    name = make_valid_utf8(col("entry").cast("string"))
    modified_at = timestamp_millis("modified_ms")
    return entries.select(
        name.alias("name"),
        modified_at.alias("modified_at"),
        read_files("entry").alias("content"),
    )


def _read_local_file(folder: str, name: str) -> bytes | None:
    try:
        with open(os.path.join(folder, name), "rb") as file:
            return file.read()
    except FileNotFoundError:
        if _is_hidden(name) and os.path.isdir(folder):
            return None
        raise


def _read_hadoop_file(spark: SparkSession, folder: str, name: str) -> tuple | None:
    """Return a file's row, or None for a folder or a hidden file that no longer exists."""
    if filesystem.is_folder(spark, path := f"{folder}/{name}"):
        return None
    try:
        return (
            name,
            filesystem.modified_at(spark, path),
            filesystem.read_bytes(spark, path),
        )
    except Py4JJavaError:
        if _is_hidden(name) and not filesystem.exists(spark, path):
            return None
        raise


def _load_visible_files(
    reader: DataFrameReader | DataStreamReader, folder: str, pattern: str
) -> DataFrame:
    reader = reader.format("binaryFile").schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    raw_df = reader.option("pathGlobFilter", pattern).load(folder)
    files_df = raw_df.selectExpr(
        "substring_index(path, '/', -1) AS name",
        "modificationTime AS modified_at",
        "content",
    )
    return files_df.filter("left(name, 1) NOT IN ('_', '.')")


def _copy_skipped_files(
    spark: SparkSession, folder: str, pattern: str, copy_folder: str
) -> str:
    """Append the skipped files that aren't yet in the Parquet folder `copy_folder`, and return its path."""
    visible_df = _load_visible_files(spark.read, folder, pattern)
    jvm = spark._jvm
    # Spark lists empty files even though it doesn't read them. Convert its listing to a DataFrame inside the JVM.
    file_uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        visible_df._jdf.inputFiles()
    )
    listing_jdf = spark._jsparkSession.createDataset(
        file_uris, jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    names_df = DataFrame(listing_jdf, spark).selectExpr(
        "url_decode(replace(substring_index(value, '/', -1), '+', '%2B'))"
    )
    hidden_names = [
        [name]
        for name in filesystem.matches(spark, folder, "[_.]*")
        if _matches_pattern(name, pattern)
    ]
    filesystem.make_folder(spark, copy_folder)
    known_df = visible_df.select("name").union(
        spark.read.schema(_FILES).parquet(copy_folder).select("name")
    )
    missing_df = names_df.union(
        spark.createDataFrame(hidden_names, "name string")
    ).subtract(known_df)
    for batch in batched(missing_df.toLocalIterator(), COPY_STEP):
        if rows := [
            row for (name,) in batch if (row := _read_hadoop_file(spark, folder, name))
        ]:
            spark.createDataFrame(rows, _FILES).coalesce(1).write.parquet(
                copy_folder, "append"
            )
    return copy_folder
