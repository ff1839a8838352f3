"""Test that folder listings return a row for every file, regardless of file name or file system."""

import os
import time
import tracemalloc
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from itertools import count
from pathlib import Path
from threading import Event

import pytest

from iqloom.jobs.ingest import ingest_folder
from iqloom.sources import filesystem, listing
from iqloom.sources.inputs import Inputs
from iqloom.sources.listing import read_folder, scan_folder, watch_folder
from iqloom.sources.table import Table
from iqloom.streaming.folder import start_folder_watch
from iqloom.streaming.job import Pace, StreamJob
from tests.awkward import SIDECAR_HEADER
from tests.support import assert_same_rows, modulate, npy_bytes

SIGNAL = modulate("BPSK", [0, 1]).astype("<c8").tobytes()


@pytest.fixture(params=["mounted", "only through Hadoop"])
def address(spark, tmp_path, request) -> str:
    """Return `tmp_path` as a local path or as a Hadoop ViewFS URI, which neither Python nor PyArrow can open."""
    if request.param == "mounted":
        return str(tmp_path)
    mount_table = f"store{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./in", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/in"


def deliver_file(folder: Path, name: str, content: bytes) -> None:
    """Write a file with an old modification time and move it into place atomically."""
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / "upload").write_bytes(content)
    os.utime(folder / "upload", (1_600_000_000, 1_600_000_000))
    (folder / "upload").rename(folder / name)


def deliver_capture(
    folder: Path, stem: str, signal: bytes = SIGNAL, truth: bytes = npy_bytes([0, 1])
) -> None:
    paths = f"signals/{stem}.dat", f"metadata/{stem}_bits.npy"
    deliver_file(
        folder,
        f"metadata/{stem}.csv",
        f"{SIDECAR_HEADER}\nBPSK,20,2,1000,{','.join(paths)}\n".encode(),
    )
    for path, content in zip(paths, (signal, truth)):
        deliver_file(folder, path, content)


def test_every_matching_file_is_read_once(spark, tmp_path, address):
    expected = {
        "a.dat": b"1",
        "0 + 0%.dat": b"",
        "_under.dat": b"22",
        ".dot.dat": b"3",
        "_a=b.dat": b"4",
        "_.dat": b"",
    }
    for name, content in {
        **expected,
        "_other.txt": b"5",
        "_folder.dat/inner.dat": b"6",
    }.items():
        deliver_file(tmp_path, f"a folder/{name}", content)
    files_df = read_folder(spark, f"{address}/a folder", "*.dat").selectExpr(
        "name", "content", "bigint(modified_at)"
    )
    assert sorted(files_df.collect()) == sorted(
        (*file, 1_600_000_000) for file in expected.items()
    )


def test_listing_shards_are_balanced_and_use_bounded_memory(tmp_path):
    names = [f"{n:0200d}.dat" for n in range(8000)]
    for name in names:
        (tmp_path / name).touch()
    shards = [
        [entry.name for entry in scan_folder(str(tmp_path), "*", shard, 8)]
        for shard in range(8)
    ]
    assert sorted(sum(shards, [])) == names and max(map(len, shards)) < 1200
    tracemalloc.start()
    n_listed = sum(1 for _ in scan_folder(str(tmp_path), "*", 0, 8))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_listed == len(shards[0]) and peak_bytes < sum(map(len, names)) / 50


def test_listing_names_does_not_open_files(spark, tmp_path, capsys):
    deliver_file(tmp_path, "files/a", b"1")
    read_folder(spark, f"{tmp_path}/files", "*").select("name").explain()
    assert "read_files" not in capsys.readouterr().out


def test_skips_files_removed_during_listing(tmp_path):
    for name in "abc":
        deliver_file(tmp_path, f"files/{name}", b"1")
    entries = scan_folder(f"{tmp_path}/files", "*")
    first_entry = next(entries)
    for name in "abc":
        (tmp_path / "files" / name).rename(tmp_path / name)
    assert first_entry.stat().st_size == 1 and list(entries) == []


def test_file_removed_after_listing_raises_unless_hidden(spark, tmp_path):
    for name in (".upload.dat", "a.dat"):
        deliver_file(tmp_path, f"files/{name}", b"1")
    files_df = read_folder(spark, f"{tmp_path}/files", "*").select("name", "content")
    (tmp_path / "files/.upload.dat").rename(tmp_path / "files/upload.dat")
    assert sorted(files_df.collect()) == [(".upload.dat", None), ("a.dat", b"1")]
    (tmp_path / "files/a.dat").rename(tmp_path / "a.dat")
    with pytest.raises(Exception, match="FileNotFoundError"):
        files_df.collect()


@pytest.mark.parametrize("address", ["only through Hadoop"], indirect=True)
def test_skips_hidden_file_removed_before_copy(spark, tmp_path, address, monkeypatch):
    deliver_file(tmp_path, "files/_kept.dat", b"1")
    monkeypatch.setattr(filesystem, "matches", lambda *_: [".gone.dat", "_kept.dat"])
    assert read_folder(spark, f"{address}/files", "*").select("name").collect() == [
        ("_kept.dat",)
    ]


@contextmanager
def uploading(folder: Path, *name_templates: str):
    """Simulate in-progress uploads: create one file per name template and renumber it every few milliseconds."""

    def rename_until_stopped() -> None:
        for index in count():
            for template in name_templates:
                (folder / template.format(index)).rename(
                    folder / template.format(index + 1)
                )
            if stop_event.wait(0.002):
                return

    for template in name_templates:
        deliver_file(folder, template.format(0), SIGNAL)
    stop_event = Event()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(rename_until_stopped)
        try:
            yield
        finally:
            stop_event.set()
    future.result()


def test_watch_ignores_in_progress_uploads(spark, tmp_path):
    deliver_capture(tmp_path, "one")
    deliver_capture(tmp_path, "_under")
    with uploading(tmp_path, "signals/{}.dat.tmp", "signals/.two.dat.{}"):
        job = start_folder_watch(Inputs(spark, tmp_path), f"{tmp_path}/out").wait()
    assert sorted(row.capture_id for row in job.table("captures").read().collect()) == [
        "_under",
        "one",
    ]
    assert (
        job.table("quarantine").read().isEmpty()
        and job.table("waiting").read().isEmpty()
    )


def test_watch_skips_files_with_temporary_suffix(spark, tmp_path, address):
    for name in ("_one.dat", "two.dat.tmp", ".three.dat.Xy12"):
        deliver_file(tmp_path, f"signals/{name}", SIGNAL)
    files_df = Inputs(spark, address).watch(
        "signal_files", Pace().source_options, f"{tmp_path}/copies"
    )
    job = StreamJob(
        "files",
        files_df,
        f"{tmp_path}/out",
        Pace(),
        lambda batch: batch.table("files").append(batch.rows),
    )
    assert job.wait().table("files").read().select("file_path").collect() == [
        ("signals/_one.dat",)
    ]


def test_stream_skips_hidden_file_removed_before_read(spark, tmp_path, monkeypatch):
    def list_then_finish_upload(read, partition):
        batches = list(read(partition))
        if any(b".two.dat" in batch["entry"].to_pylist() for batch in batches):
            (tmp_path / "files/.two.dat").rename(tmp_path / "files/two.dat")
        return iter(batches)

    def run_watch() -> list[str]:
        files_df = watch_folder(
            spark,
            f"{tmp_path}/files",
            "*.dat",
            Pace().source_options,
            f"{tmp_path}/copies",
        )
        job = StreamJob(
            "files",
            files_df,
            f"{tmp_path}/out",
            Pace(),
            lambda batch: batch.table("files").append(batch.rows),
        )
        return sorted(row.name for row in job.wait().table("files").read().collect())

    class Source(listing.OverlookedFiles):
        def streamReader(self, schema):
            reader = super().streamReader(schema)
            reader.read = partial(list_then_finish_upload, reader.read)
            return reader

    monkeypatch.setattr(listing, "OverlookedFiles", Source)
    for name in ("_one.dat", ".two.dat"):
        deliver_file(tmp_path, f"files/{name}", b"1")
    assert run_watch() == ["_one.dat"]
    assert run_watch() == ["_one.dat", "two.dat"]


def test_missing_folder_raises_file_not_found(spark, address):
    with pytest.raises(FileNotFoundError):
        read_folder(spark, f"{address}/nowhere", "*")


def test_watch_matches_batch_ingest_captures_and_quarantine(
    spark, catalogue, tmp_path, address
):
    inputs = Inputs(spark, address)
    deliver_capture(tmp_path, "one")
    deliver_capture(tmp_path, "_under")
    deliver_capture(tmp_path, "empty", signal=b"")
    start_folder_watch(inputs, f"{tmp_path}/watched").wait()
    deliver_capture(tmp_path, ".later")
    deliver_capture(tmp_path, "untrue", truth=b"")
    job = start_folder_watch(inputs, f"{tmp_path}/watched").wait()
    batch_captures = ingest_folder(
        inputs.capture_folder(), catalogue, f"{tmp_path}/ingested"
    ).toArrow()
    batch_quarantine = (
        Table(spark, tmp_path / "ingested/quarantine").read().drop("kind").toArrow()
    )
    assert_same_rows(
        job.table("captures").read().drop("ready_at").toArrow(), batch_captures
    )
    assert_same_rows(job.table("quarantine").read().toArrow(), batch_quarantine)
    assert sorted(batch_captures["capture_id"].to_pylist()) == [
        ".later",
        "_under",
        "one",
    ]
    assert sorted(batch_quarantine["reason"].to_pylist()) == ["bad_signal", "bad_truth"]


@pytest.mark.parametrize("address", ["only through Hadoop"], indirect=True)
def test_running_watch_detects_hidden_and_empty_files_on_hadoop_filesystem(
    spark, tmp_path, address
):
    def read_column(table: str, column: str) -> list[str]:
        return sorted(row[column] for row in job.table(table).read().collect())

    deliver_capture(tmp_path, "one")
    job = start_folder_watch(
        Inputs(spark, address), f"{tmp_path}/out", Pace("1 second")
    )
    deadline = time.time() + 120
    try:
        job.query.processAllAvailable()
        deliver_capture(tmp_path, "_under")
        deliver_capture(tmp_path, "empty", signal=b"")
        while (
            len(
                read_column("captures", "capture_id")
                + read_column("quarantine", "reason")
            )
            < 3
            and time.time() < deadline
        ):
            job.query.processAllAvailable()
    finally:
        job.stop()
    assert read_column("captures", "capture_id") == ["_under", "one"] and read_column(
        "quarantine", "reason"
    ) == ["bad_signal"]


def test_running_watch_detects_capture_with_only_hidden_files(spark, tmp_path):
    deliver_capture(tmp_path, "one")
    job = start_folder_watch(
        Inputs(spark, tmp_path), f"{tmp_path}/out", Pace(interval="1 second")
    )
    try:
        job.query.processAllAvailable()
        deliver_capture(tmp_path, "_under")
        # Call twice: the first call may return after a folder listing that started before the files arrived.
        job.query.processAllAvailable()
        job.query.processAllAvailable()
    finally:
        job.stop()
    assert sorted(row.capture_id for row in job.table("captures").read().collect()) == [
        "_under",
        "one",
    ]
