"""Product quantisation of embeddings to one byte per subvector (Jégou, Douze and Schmid, 2011).

All arithmetic uses exact integers, so codes do not depend on the partitioning or the BLAS library.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col

from iqloom.llm.batches import from_bytes
from iqloom.llm.exact_products import (
    EXACT_BITS,
    MAX_LONG,
    as_integers,
    nearest_entries,
    split_into_limbs,
)
from iqloom.llm.frames import with_struct_fields

# Number of vectors a task compares with a codebook at once, chosen so that the distances fit in the CPU cache.
VECTOR_BATCH_SIZE = 512


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids per subspace, indexed as `entries[part, index]`. A component x maps to floor(scale * x)."""

    entries: np.ndarray
    scale: int

    def digest(self) -> str:
        """Return the SHA-256 of the comma-separated decimal components. Codes are compatible only if digests match."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def cut(self, vectors: pa.ListArray) -> Iterator[np.ndarray]:
        """Yield batches of integer subvectors with shape (part, vector, component). Runs on executors."""
        parts, _, subvector_dim = self.entries.shape
        for start in range(0, len(vectors), VECTOR_BATCH_SIZE):
            batch = vectors.slice(start, VECTOR_BATCH_SIZE)
            is_present = (
                np.arange(parts * subvector_dim)
                < batch.value_lengths().to_numpy()[:, None]
            )
            components = np.floor(
                batch.flatten().to_numpy().astype(np.float64) * self.scale
            )
            if is_present.sum() < len(components):
                raise ValueError(
                    f"the codebooks take vectors of at most {parts * subvector_dim} components"
                )
            padded = np.zeros(is_present.shape)
            padded[is_present] = components
            yield as_integers(padded).reshape(
                len(batch), parts, subvector_dim
            ).swapaxes(0, 1)

    def assign(self, subvectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return nearest-centroid indices and squared distances, each with shape (part, vector). Runs on executors."""
        indices, distances = zip(*map(nearest_entries, subvectors, self.entries))
        return np.stack(indices), np.stack(distances)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the rows whose `embedding` is not null and has only finite components."""
    return vectors.filter("forall(embedding, x -> abs(x) < double('Infinity'))")


def fit_codebooks(
    vectors: DataFrame,
    parts: int = 4,
    size: int = 256,
    rounds: int = 4,
    scale: int = 1024,
) -> Codebooks:
    """Run k-means (Lloyd's algorithm) on the valid vectors (`vec_id`, `embedding`) in each of `parts` equal subspaces.

    Centroids are initialised from the `size` vectors with the smallest ids, or all vectors if there are fewer. Null
    ids sort last, and ties are broken by embedding. Each iteration moves the centroid of every non-empty cluster to
    the floor of the cluster mean. Vectors are zero-padded to the maximum length, rounded up to a multiple of `parts`.
    Duplicate rows all count, other columns are ignored, and empty input returns empty codebooks. Each iteration is
    one scan, in which a task emits at most one partial sum per codebook component.
    """
    if not 1 <= size <= 256 or parts < 1:
        raise ValueError("there must be at least one codebook, of 1 to 256 entries")
    valid_df = filter_valid_vectors(vectors).select("vec_id", "embedding")
    seeds = (
        valid_df.orderBy(asc_nulls_last("vec_id"), "embedding")
        .limit(size)
        .toArrow()["embedding"]
    )
    subvector_dim = -(
        -(valid_df.agg(F.max(F.size("embedding"))).first()[0] or 0) // parts
    )
    codebooks = Codebooks(np.zeros((parts, len(seeds), subvector_dim), np.int64), scale)
    if not subvector_dim:
        return codebooks
    codebooks = replace(
        codebooks,
        entries=np.concatenate(list(codebooks.cut(seeds.combine_chunks())), axis=1),
    )
    for _ in range(rounds):
        codebooks = _run_lloyd_iteration(valid_df.select("embedding"), codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Return the valid vectors with `code` (one byte per subvector) and `error` (squared reconstruction error).

    Ties go to the first centroid. Rows are encoded independently, including duplicates. Other columns are preserved,
    and existing `code` and `error` columns are overwritten. Empty input returns an empty DataFrame. Codes are exact
    for components of any magnitude, but `error` is null if it overflows 64 bits. A vector with more dimensions than
    the codebooks cover raises an error.
    """

    @arrow_udf("struct<code: binary, error: long>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for indices, distances in map(codebooks.assign, codebooks.cut(batch)):
                codes = from_bytes(
                    np.arange(0, indices.size + 1, len(indices)),
                    indices.T.astype(np.uint8).tobytes(),
                )
                errors = pa.array(
                    [
                        error if error <= MAX_LONG else None
                        for error in distances.sum(axis=0)
                    ],
                    pa.int64(),
                )
                yield pa.StructArray.from_arrays([codes, errors], ["code", "error"])

    return with_struct_fields(filter_valid_vectors(vectors), encode("embedding"))


def decode_vectors(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add `decoded`, the vector reconstructed from `code` at the original embedding scale, or null for a null code."""
    centroids = codebooks.entries / codebooks.scale

    @arrow_udf("array<double>")
    def decode(batch: pa.Array) -> pa.Array:
        vectors = [
            centroids[np.arange(len(centroids)), list(code)].ravel() if code else None
            for code in batch.to_pylist()
        ]
        return pa.array(vectors, pa.list_(pa.float64()))

    return codes.withColumn("decoded", decode("code"))


def _run_lloyd_iteration(embeddings: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one k-means iteration. Each centroid's accumulator holds its component sums, then its vector count."""
    parts, size, subvector_dim = codebooks.entries.shape
    shape = parts, size, subvector_dim + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Summing fewer than 2^32 components below 2^31 can't overflow int64. Batches with outliers are summed
        # separately as Python integers, and the totals are emitted as limbs.
        int64_sums = np.zeros(shape, np.int64)
        bigint_sums = np.zeros(shape, object)
        for batch in batches:
            for subvectors in codebooks.cut(batch["embedding"]):
                with_counts = np.concatenate(
                    (subvectors, np.ones((*subvectors.shape[:2], 1), subvectors.dtype)),
                    axis=2,
                )
                sums = int64_sums if np.abs(subvectors).max() < 2**31 else bigint_sums
                centroid_ids = (
                    np.arange(parts)[:, None] * size + codebooks.assign(subvectors)[0]
                )
                slots = centroid_ids[..., None] * (subvector_dim + 1) + np.arange(
                    subvector_dim + 1
                )
                np.add.at(
                    sums.ravel(),
                    slots.ravel(),
                    with_counts.ravel().astype(sums.dtype, copy=False),
                )
        for limb_index, limb in enumerate(
            split_into_limbs((int64_sums + bigint_sums).ravel(), EXACT_BITS)
        ):
            slots = np.flatnonzero(limb)
            columns = {
                "slot": slots,
                "place": np.full(len(slots), limb_index),
                "total": limb[slots].astype(np.int64),
            }
            yield pa.record_batch(columns)

    grouped_limbs = embeddings.mapInArrow(
        sum_partition, "slot long, place long, total long"
    ).groupBy("slot", "place")
    totals = np.zeros(shape, object)
    for slot, limb_index, total in grouped_limbs.agg(
        F.sum(col("total").cast("decimal(38, 0)"))
    ).collect():
        totals.flat[slot] += int(total) << EXACT_BITS * limb_index
    sums, counts = totals[..., :-1], totals[..., -1:]
    means = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries)
    return replace(codebooks, entries=as_integers(means))
