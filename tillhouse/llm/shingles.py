"""Word shingle sets and a cheap prefilter to rule out documents with no near-duplicates."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.arrays import (
    to_binary_array,
    chunk_by_cost,
    from_binary_array,
    get_lengths,
    lengths_to_row_indices,
    mark_run_starts,
)
from tillhouse.llm.frames import (
    FULL_BATCH_CHUNK_SIZE,
    get_shuffle_partitions,
    limit_arrow_batch_size,
)
from tillhouse.llm.tokens import Tokens, ngram_hashes

# Shingle hash width. Leaves enough bits in a long for the shingle's frequency order.
SHINGLE_BITS = 58
TEXT_BYTES_PER_BUCKET = 1 << 24

_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "own": pa.int64(),
    }
)
_POSTINGS_SCHEMA = pa.schema(
    {"keys": pa.binary(), "holders": pa.binary(), "repeated": pa.binary()}
)
_BUCKET_SCHEMA = pa.schema(
    [("bucket", pa.int64()), *_PROFILE_SCHEMA, *_POSTINGS_SCHEMA]
)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles in one flat array, and the count per text."""
    tokens = Tokens(texts)
    hashes, counts = ngram_hashes(tokens.hashes(), tokens.counts, words)
    shingles = (hashes >> (64 - SHINGLE_BITS)).view(np.int64)
    for text_shingles in np.split(shingles, np.cumsum(counts)[:-1]):
        text_shingles.sort()
    row_indices = lengths_to_row_indices(counts)
    is_first = mark_run_starts(row_indices, shingles)
    return shingles[is_first], np.bincount(row_indices[is_first], minlength=len(texts))


def fingerprints(shingles: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Return a 128-bit fingerprint of each shingle set."""
    sets = np.split(shingles, np.cumsum(sizes)[:-1])
    return [
        hashlib.blake2b(shingle_set, digest_size=16).digest() for shingle_set in sets
    ]


def profile_documents(docs: DataFrame, words: int) -> DataFrame:
    """Compute ``n_rows``, ``n_shingles``, ``fingerprint`` and ``own`` per id from (doc_id, text).

    ``own`` is a lower bound on the number of shingles unique to the document. To keep the shuffle
    of packed rows small, it counts only even hashes and compares truncated keys. Both optimizations
    can only lower the bound. A duplicated ``doc_id`` uses its largest shingle set and has ``own`` 0.
    """
    limit_arrow_batch_size(docs.sparkSession)
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(get_shuffle_partitions(docs), text_bytes // TEXT_BYTES_PER_BUCKET)
    largest = F.max(F.struct("n_shingles", "fingerprint"))
    n_rows = F.count("*")
    return (
        docs.mapInArrow(
            partial(_emit_profiles_and_postings, words=words, buckets=buckets),
            from_arrow_schema(_BUCKET_SCHEMA),
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _find_shared_shingles(bucket, buckets),
            from_arrow_schema(_BUCKET_SCHEMA),
        )
        .groupBy("bucket")
        .applyInArrow(_subtract_shared_shingles, from_arrow_schema(_PROFILE_SCHEMA))
        .groupBy("doc_id")
        .agg(
            n_rows.alias("n_rows"),
            largest.alias("largest"),
            F.when(n_rows == 1, F.sum("own")).otherwise(0).alias("own"),
        )
        .select("doc_id", "n_rows", "largest.*", "own")
    )


def _emit_profiles_and_postings(
    batches: Iterator[pa.RecordBatch], words: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit document profiles with chunk-local unique shingle counts, plus shingle postings.

    Each chunk emits a shingle once, however many documents contain it, to avoid bucket skew.
    """
    for batch in batches:
        for chunk in chunk_by_cost(get_lengths(batch["text"]), FULL_BATCH_CHUNK_SIZE):
            doc_ids = batch["doc_id"][chunk].to_numpy()
            shingles, sizes = shingle_sets(batch["text"][chunk], words)
            is_even = shingles & 1 == 0
            sampled = shingles[is_even] >> 1
            row_indices = lengths_to_row_indices(sizes)[is_even]
            is_unique = _occurs_once(sampled)
            yield _build_bucket_batch(
                bucket=doc_ids % buckets,
                doc_id=doc_ids,
                n_shingles=sizes,
                fingerprint=fingerprints(shingles, sizes),
                own=np.bincount(row_indices[is_unique], minlength=len(doc_ids)),
            )
            repeated = np.sort(sampled[~is_unique])
            repeated = repeated[mark_run_starts(repeated)]
            yield _pack_postings(
                sampled[is_unique], doc_ids[row_indices[is_unique]], repeated, buckets
            )


def _pack_postings(
    unique: np.ndarray, doc_ids: np.ndarray, repeated: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Pack postings into one row per bucket, bucketed by the high bits and keyed by the low 32."""
    high_bits = SHINGLE_BITS - 33
    unique_buckets, repeated_buckets = (
        ((hashes >> 32) * buckets) >> high_bits for hashes in (unique, repeated)
    )
    order = np.argsort(
        unique_buckets.astype(np.min_scalar_type(buckets)), kind="stable"
    )
    n_unique, n_repeated = (
        np.bincount(ids, minlength=buckets)
        for ids in (unique_buckets, repeated_buckets)
    )
    nonempty = np.flatnonzero(n_unique + n_repeated)
    return _build_bucket_batch(
        bucket=nonempty,
        keys=to_binary_array(unique[order].astype(np.uint32), n_unique[nonempty]),
        holders=to_binary_array(doc_ids[order], n_unique[nonempty]),
        repeated=to_binary_array(repeated.astype(np.uint32), n_repeated[nonempty]),
    )


def _find_shared_shingles(bucket: pa.Table, buckets: int) -> pa.Table:
    """Route the doc ids of postings with duplicate keys to their profile buckets as packed rows."""
    keys = from_binary_array(bucket["keys"], np.uint32)
    is_unique = _occurs_once(
        np.concatenate([keys, from_binary_array(bucket["repeated"], np.uint32)])
    )
    shared_doc_ids = from_binary_array(bucket["holders"], np.int64)[
        ~is_unique[: len(keys)]
    ]
    shared_doc_ids = shared_doc_ids[np.argsort(shared_doc_ids % buckets, kind="stable")]
    bucket_ids, counts = np.unique(shared_doc_ids % buckets, return_counts=True)
    corrections = pa.table(
        _build_bucket_batch(
            bucket=bucket_ids, holders=to_binary_array(shared_doc_ids, counts)
        )
    )
    return pa.concat_tables(
        [bucket.filter(bucket["doc_id"].is_valid()).cast(_BUCKET_SCHEMA), corrections]
    )


def _subtract_shared_shingles(bucket: pa.Table) -> pa.Table:
    """Return the bucket's profiles with shared shingles subtracted from ``own``."""
    profiles = bucket.select(_PROFILE_SCHEMA.names).drop_null()
    doc_ids = profiles["doc_id"].to_numpy()
    shared_doc_ids = np.sort(from_binary_array(bucket["holders"], np.int64))
    n_shared = np.searchsorted(shared_doc_ids, doc_ids, "right") - np.searchsorted(
        shared_doc_ids, doc_ids
    )
    return profiles.drop_columns("own").append_column(
        "own", [profiles["own"].to_numpy() - n_shared]
    )


def _build_bucket_batch(**columns: object) -> pa.RecordBatch:
    n_rows = len(columns["bucket"])
    arrays = [
        columns.get(field.name, pa.nulls(n_rows, field.type))
        for field in _BUCKET_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_BUCKET_SCHEMA)


def _occurs_once(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    is_first = mark_run_starts(values[order])
    is_unique = np.empty(len(values), bool)
    is_unique[order] = is_first & np.roll(is_first, -1)
    return is_unique
