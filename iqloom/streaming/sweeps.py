"""Demodulated chunks of the static samples, partitioned so a vote micro-batch reads only the buckets it needs."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod, shiftright

from iqloom.operators.link import sweep_chunks, build_symbol_chunks
from iqloom.sources.inputs import Inputs
from iqloom.sources.table import Table
from iqloom.sources.workspace import cached

# Target chunks per partition directory. The bucket count is capped to keep listing and broadcasting cheap.
CHUNKS_PER_BUCKET = 50_000
MAX_BUCKETS = 100_000

# Co-locate each stream's chunks in groups of 2^8 consecutive chunks, since votes usually arrive in order.
CHUNK_GROUP_BITS = 8


@dataclass(frozen=True)
class Sweeps:
    """Each chunk's `sweep`, ground-truth scheme and SNR, hash-partitioned into buckets that scale with chunk count."""

    rows: DataFrame
    buckets: int

    @classmethod
    def publish(
        cls, inputs: Inputs, path: str, bucket_chunks: int = CHUNKS_PER_BUCKET
    ) -> "Sweeps":
        """Load the sweeps table, rebuilding it only if it is missing or the source files or receiver have changed."""
        table = Table(inputs.spark, path)
        receiver = inputs.receiver
        sources = [
            name
            for name in ("stream_samples", "transmissions", "schemes")
            if inputs.has(name)
        ]
        fingerprint = {
            "files": list(map(inputs.fingerprint, sources)),
            "receiver": repr(receiver),
        }
        if not table.exists() or table.properties().get("basis") != fingerprint:
            chunks_df = build_symbol_chunks(
                inputs.read("stream_samples"), inputs.read("transmissions"), receiver
            )
            with cached(sweep_chunks(chunks_df, receiver)) as sweeps_df:
                n_buckets = min(
                    math.ceil(sweeps_df.count() / bucket_chunks) or 1, MAX_BUCKETS
                )
                bucketed_df = sweeps_df.withColumn(
                    "bucket", _bucket_id(n_buckets)
                ).hint("rebalance", "bucket")
                table.replace(
                    bucketed_df,
                    partition_by=["bucket"],
                    properties={"basis": fingerprint, "buckets": n_buckets},
                )
        return cls(table.read(), table.properties()["buckets"])

    def around(self, chunks_df: DataFrame) -> DataFrame:
        """Return all sweeps in the given chunks' buckets. Dynamic partition pruning skips the other buckets."""
        # Dynamic partition pruning requires a filter on the build side, so add one that is always true.
        bucket_ids_df = (
            chunks_df.select(_bucket_id(self.buckets).alias("bucket"))
            .filter("bucket >= 0")
            .distinct()
        )
        return self.rows.join(broadcast(bucket_ids_df), "bucket", "left_semi").drop(
            "bucket"
        )


def _bucket_id(n_buckets: int) -> Column:
    return pmod(
        F.hash("stream_id", shiftright("chunk_no", CHUNK_GROUP_BITS)), lit(n_buckets)
    )
