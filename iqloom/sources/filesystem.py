"""Helpers for small-file I/O, listings and staged writes on any Hadoop-compatible file system."""

import secrets
import uuid
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

# Object stores implement a rename as a copy, so renames run in parallel.
RENAMING_THREADS = 16


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves the path to."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def modified_at(spark: SparkSession, path: str) -> datetime:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return datetime.fromtimestamp(
        fs.getFileStatus(hadoop_path).getModificationTime() / 1000, UTC
    )


def matches(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to `folder`."""
    if not (statuses := _glob(spark, folder, pattern)):
        return []
    # Fetch all paths from the JVM as one string to avoid several Py4J calls per path. Paths never contain NUL.
    paths = _get_hadoop_class(spark, "fs.FileUtil").stat2Paths(statuses)
    depth = pattern.count("/") + 1
    joined_paths = (
        getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
        .unsafeWrapArray(paths)
        .mkString("\0")
    )
    return ["/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0")]


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    return len(_glob(spark, folder, pattern)) > 0


def last_glob_match(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the lexicographically last name in `folder` that matches a glob pattern, or None."""
    return max(matches(spark, folder, pattern), default=None)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(
    spark: SparkSession, path: str, content: bytes, overwrite: bool = False
) -> None:
    """Write a file atomically. Raise `FileExistsError` if it already exists, unless `overwrite` is set."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if (already_exists := fs.exists(hadoop_path)) and not overwrite:
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if already_exists:
        options = spark.sparkContext._gateway.new_array(
            _get_hadoop_class(spark, "fs.Options$Rename"), 1
        )
        options[0] = _get_hadoop_class(spark, "fs.Options$Rename").OVERWRITE
        context = _get_hadoop_class(spark, "fs.FileContext").getFileContext(
            fs.getUri(), fs.getConf()
        )
        context.rename(temp_path, hadoop_path, options)
    elif not fs.rename(temp_path, hadoop_path):
        raise OSError(f"{path} couldn't be put in place")


def rename_all(spark: SparkSession, paths: Mapping[str, str]) -> None:
    """Rename files or folders within one file system. The destination paths must not already exist."""
    if not paths:
        return
    fs = _get_filesystem_and_path(spark, next(iter(paths)))[0]
    path_cls = _get_hadoop_class(spark, "fs.Path")

    def rename(source: str, target: str) -> None:
        if not fs.rename(path_cls(source), path_cls(target)):
            raise OSError(f"{source} couldn't be renamed to {target}")

    with ThreadPoolExecutor(RENAMING_THREADS) as pool:
        list(pool.map(rename, paths, paths.values()))


def copy_to_all(spark: SparkSession, source: str, targets: Iterable[str]) -> None:
    """Copy a small file to multiple paths on the same file system."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    copy = _get_hadoop_class(spark, "fs.FileUtil").copy
    path_cls = _get_hadoop_class(spark, "fs.Path")
    hadoop_conf = fs.getConf()

    def copy_to(target: str) -> None:
        copy(fs, source_path, fs, path_cls(target), False, hadoop_conf)

    with ThreadPoolExecutor(RENAMING_THREADS) as pool:
        list(pool.map(copy_to, targets))


@dataclass(frozen=True)
class Staging:
    """A hidden staging folder for files to be committed to `target`, located where Hadoop's committer expects it.

    This is the only folder the library ever deletes, apart from a `_temporary` parent that it created and left empty.
    """

    spark: SparkSession
    target: str
    attempt: int
    made_parent: bool = False

    @classmethod
    def create(cls, spark: SparkSession, target: str) -> "Staging":
        attempt = 1 + secrets.randbelow(2**31 - 1)
        parent = f"{target}/_temporary"
        staging = cls(spark, target, attempt, made_parent=not exists(spark, parent))
        make_folder(spark, f"{parent}/{attempt}")
        return staging

    @property
    def folder(self) -> str:
        return f"{self.target}/_temporary/{self.attempt}/rows"

    @property
    def scratch(self) -> str:
        """A sibling of the staging folder that the committer ignores."""
        return f"{self.target}/_temporary/{self.attempt}/_temporary"

    def file(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def move_in(self) -> None:
        """Commit the staged files to the target in one call, overwriting same-named files. A retry moves the rest."""
        hadoop_conf = _get_hadoop_class(self.spark, "conf.Configuration")(
            self.spark._jsc.hadoopConfiguration()
        )
        hadoop_conf.setInt("mapreduce.job.application.attempt.id", self.attempt)
        hadoop_conf.setInt("mapreduce.fileoutputcommitter.algorithm.version", 1)
        hadoop_conf.setBoolean("mapreduce.fileoutputcommitter.cleanup.skipped", True)
        hadoop_conf.setBoolean(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        task_attempt_id = _get_hadoop_class(self.spark, "mapreduce.TaskAttemptID")()
        context = _get_hadoop_class(
            self.spark, "mapreduce.task.TaskAttemptContextImpl"
        )(hadoop_conf, task_attempt_id)
        committer_cls = _get_hadoop_class(
            self.spark, "mapreduce.lib.output.FileOutputCommitter"
        )
        committer_cls(
            _get_hadoop_class(self.spark, "fs.Path")(self.target), context
        ).commitJob(context)

    def remove(self) -> None:
        fs, attempt_dir = _get_filesystem_and_path(
            self.spark, f"{self.target}/_temporary/{self.attempt}"
        )
        fs.delete(attempt_dir, True)
        if self.made_parent and not has_glob_match(
            self.spark, self.target, "_temporary/*"
        ):
            fs.delete(attempt_dir.getParent(), False)


def _glob(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
    return fs.globStatus(hadoop_path) or ()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")
