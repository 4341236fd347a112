"""Serialise records into one compressed pack per batch and bucket when there are too many to shuffle as rows."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import counts_to_offsets

PACK_SCHEMA = "bucket bigint, size bigint, pack binary"


def filter_by_bucket(
    hashes: np.ndarray, buckets: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and bucket ids of the hashes whose upper 32 bits map to one of ``buckets``."""
    bucket_ids = (hashes >> np.uint64(32)).astype(np.uint32) % np.uint32(buckets.stop)
    indices = np.flatnonzero(bucket_ids % np.uint32(buckets.step) == buckets.start)
    return indices, bucket_ids[indices].astype(np.min_scalar_type(buckets.stop))


def pack_records(
    fields: Sequence[np.ndarray], record_dtype: np.dtype, bucket_ids: np.ndarray
) -> pa.RecordBatch:
    """Compress records into one pack per bucket, transposing them into byte planes for better compression."""
    records = np.empty(len(bucket_ids), record_dtype)
    for name, values in zip(record_dtype.names, fields, strict=True):
        records[name] = values
    record_bytes = (
        records.view(np.uint8)
        .reshape(-1, record_dtype.itemsize)
        .take(np.argsort(bucket_ids, kind="stable"), axis=0)
    )
    bucket_sizes = np.bincount(bucket_ids)
    nonempty_buckets = np.flatnonzero(bucket_sizes)
    byte_planes = (
        record_bytes[start:end].T.ravel()
        for start, end in pairwise(counts_to_offsets(bucket_sizes[nonempty_buckets]))
    )
    packs = pa.array(
        [pa.compress(pack, "zstd", asbytes=True) for pack in byte_planes], pa.binary()
    )
    return pa.record_batch(
        {
            "bucket": nonempty_buckets,
            "size": bucket_sizes[nonempty_buckets],
            "pack": packs,
        }
    )


def unpack_records(packs: pa.Table, record_dtype: np.dtype) -> np.ndarray:
    """Decompress all packs into a single structured array of records."""
    record_size = record_dtype.itemsize
    offsets = counts_to_offsets(packs["size"].to_numpy())
    record_bytes = np.empty((offsets[-1], record_size), np.uint8)
    for pack, (start, end) in zip(
        packs["pack"].to_pylist(), pairwise(offsets.tolist()), strict=True
    ):
        record_bytes[start:end] = (
            np.frombuffer(
                pa.decompress(pack, (end - start) * record_size, "zstd"), "u1"
            )
            .reshape(record_size, -1)
            .T
        )
    return record_bytes.view(record_dtype).ravel()
