"""Batch and streaming access to the tables in an input folder."""

from collections.abc import Mapping
from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from iqloom.catalogue import Catalogue
from iqloom.functions.demodulation import Receiver
from iqloom.sources import filesystem
from iqloom.sources.capture_files import (
    FILE_LOCATIONS,
    WATCHED_LOCATIONS,
    CaptureFolder,
    to_file_table,
)
from iqloom.sources.listing import look_again, read_folder, watch_folder
from iqloom.sources.schemas import INPUT_SCHEMAS
from iqloom.sources.table import Table


class Inputs:
    """Reads input tables on demand. Each table is `folder/NAME.parquet`, either a single file or a folder of files.

    The folder may contain raw capture files instead of the three file tables. Tables that a job has
    published to the folder can also be read, so the output of an ingest can be the input of the next job.
    `receiver_options` configures the `Receiver` for the folder's signals, for example its `taps`.
    """

    def __init__(self, spark: SparkSession, folder: str, **receiver_options):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.reception = receiver_options
        self.elsewhere: dict[str, str] = {}

    def with_table(self, table: str, path: str) -> "Inputs":
        """Return a copy of these inputs with the path of one table overridden."""
        updated = copy(self)
        updated.elsewhere = {**self.elsewhere, table: str(path).rstrip("/")}
        return updated

    def path(self, table: str) -> str:
        return self.elsewhere.get(table, f"{self.folder}/{table}.parquet")

    def has(self, table: str) -> bool:
        return filesystem.exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        if not self.has(table):
            if table in FILE_LOCATIONS:
                subfolder, pattern = FILE_LOCATIONS[table]
                return to_file_table(
                    read_folder(self.spark, f"{self.folder}/{subfolder}", pattern),
                    table,
                )
            if (
                published_table := Table(self.spark, f"{self.folder}/{table}")
            ).exists():
                return published_table.read().select(
                    *StructType.fromDDL(INPUT_SCHEMAS[table]).names
                )
        return self.spark.read.schema(INPUT_SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str, options: Mapping[str, str]) -> DataFrame:
        """Read the table as a file stream, including files that arrive later."""
        path = self.path(table)
        reader = self.spark.readStream.options(**options)
        if not self.has(table):
            raise FileNotFoundError(path)
        if not filesystem.is_folder(self.spark, path):
            # The file stream source requires a folder or a glob, so wrap a single file name in a glob.
            parent, _, name = path.rpartition("/")
            path = f"{parent}/{{{name}}}"
        return reader.schema(INPUT_SCHEMAS[table]).parquet(path)

    def watch(
        self, table: str, options: Mapping[str, str], copies_dir: str
    ) -> DataFrame:
        """Stream one of the three file tables, falling back to the raw files. `copies_dir` goes to `watch_folder`."""
        if self.has(table):
            return self.stream(table, options)
        subfolder, pattern = WATCHED_LOCATIONS[table]
        return to_file_table(
            watch_folder(
                self.spark, f"{self.folder}/{subfolder}", pattern, options, copies_dir
            ),
            table,
        )

    def look_again(self, table: str, copies_dir: str) -> None:
        """Rescan the raw files so that a running `watch` doesn't miss any."""
        if not self.has(table):
            subfolder, pattern = WATCHED_LOCATIONS[table]
            look_again(self.spark, f"{self.folder}/{subfolder}", pattern, copies_dir)

    @cached_property
    def catalogue(self) -> Catalogue:
        """The catalogue from the folder's `schemes` table, or the standard catalogue if there is no such table."""
        return (
            Catalogue.from_table(self.read("schemes"))
            if self.has("schemes")
            else Catalogue.standard()
        )

    @cached_property
    def receiver(self) -> Receiver:
        return Receiver(self.catalogue, **self.reception)

    def capture_folder(self) -> CaptureFolder:
        return CaptureFolder(*map(self.read, CaptureFolder._fields))

    def fingerprint(self, table: str) -> int:
        """Hash the paths, sizes and modification times of the table's files, without reading their contents."""
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path(table))
        )
        return (
            files_df.selectExpr(
                "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()[0]
            or 0
        )
