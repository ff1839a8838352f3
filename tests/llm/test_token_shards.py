"""Tests for wavelet matrix queries against a plain array, and for token shard round trips."""

import numpy as np
import pytest

from iqloom.llm.queries import SHARD_VOCABULARY
from iqloom.llm.token_shards import TokenShards, write_token_shards
from iqloom.llm.tokens import get_tokenizer_path
from iqloom.llm.wavelet import WaveletMatrix
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_ROWS, collect_sorted_by_id, documents, prose


@pytest.mark.parametrize("length", [1, 511, 512, 513, 100_000])
@pytest.mark.parametrize("alphabet", [1, 2, 256, 257, 70_000, 300_000])
def test_access_rank_and_select_match_plain_array(length, alphabet):
    rng = np.random.default_rng(length)
    ids = rng.integers(alphabet, size=length, dtype=np.uint32)
    matrix = WaveletMatrix.of(ids)
    positions = rng.integers(length, size=50)
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(positions), ids[positions])
    for token in (ids[0], ids[-1], alphabet):
        assert np.array_equal(matrix.locate(token), np.flatnonzero(ids == token))
        assert matrix.count(token) == np.sum(ids == token)
        assert matrix.count(token, length // 3, length // 2) == np.sum(
            ids[length // 3 : length // 2] == token
        )


def assert_round_trip(
    shards: TokenShards, rows: list[tuple]
) -> list[tuple[int, int, int]]:
    """Assert that every document round-trips, and return (doc_id, offset, token) for each global position."""
    expected, stream = [], []
    for doc_id, text, *_ in collect_sorted_by_id(rows):
        ids = brute_force.token_ids(text, SHARD_VOCABULARY)
        expected.append((doc_id, len(stream), len(ids), np.array(ids, "<u4").tobytes()))
        stream += [(doc_id, offset, token) for offset, token in enumerate(ids)]
    assert sorted(shards.documents().collect(), key=lambda row: row.start) == expected
    return stream


def test_reads_counts_and_searches_across_multiple_shards(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [(n * 7919 % 1000, prose(n, 200)) for n in range(60)]
    write_token_shards(
        documents(session, rows),
        f"{tmp_path}/shards",
        get_tokenizer_path(SHARD_VOCABULARY),
        2,
        1500,
    )
    shards = TokenShards(spark, f"{tmp_path}/shards")
    assert shards.files.count() == len(list(tmp_path.glob("shards/*.parquet"))) > 12
    stream = assert_round_trip(shards, rows)
    token = stream[5][2]
    occurrences = [
        (pos, doc_id, offset)
        for pos, (doc_id, offset, candidate) in enumerate(stream)
        if candidate == token
    ]
    assert sorted(shards.occurrences(token).collect()) == occurrences
    assert dict(shards.count([token, 2, 49_000]).collect()) == {
        token: len(occurrences),
        2: 60,
        49_000: 0,
    }
    assert sorted(shards.between(3000, 9000).collect()) == [
        (pos, stream[pos][2]) for pos in range(3000, 9000)
    ]
    assert shards.between(10**9, 10**9 + 5).isEmpty()


def test_edge_case_documents_round_trip(odd_documents, tmp_path):
    shards = write_token_shards(
        odd_documents, f"{tmp_path}/shards", get_tokenizer_path(SHARD_VOCABULARY), 2
    )
    stream = assert_round_trip(shards, EDGE_CASE_ROWS)
    assert sum(
        path.stat().st_size for path in tmp_path.glob("shards/*.parquet")
    ) < 1.2 * len(stream)


def test_empty_input_reads_back_empty(spark, tmp_path):
    shards = write_token_shards(
        documents(spark, []),
        f"{tmp_path}/shards",
        get_tokenizer_path(SHARD_VOCABULARY),
        2,
    )
    assert shards.documents().isEmpty()
