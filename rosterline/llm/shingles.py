"""Word shingle sets, represented as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIN_HASH = -(2**63)


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words produces one shingle, and a text with no words produces none.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    width = min(width, len(word_hashes))
    num_shingles = len(word_hashes) - width + 1
    hashes = word_hashes[:num_shingles]
    for offset in range(1, width):
        hashes = hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + num_shingles]
    hashes = np.sort(hashes.view(np.int64))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def shingle_set(text: Column | str, width: int, sample_fraction: float = 1.0) -> Column:
    """Return a struct of `set_hash`, `size` and the `shingles` in the lowest `sample_fraction` of the hash space.

    `set_hash` and `size` describe the full set and together identify it. Null text produces the empty set.
    """
    max_hash = _MIN_HASH + int(sample_fraction * 2**64) - 1

    def build_shingle_sets(texts: pa.Array) -> pa.Array:
        set_hashes, sizes, samples = [], [], []
        for value in texts.cast(pa.large_binary()):
            hashes = shingle_hashes(value.as_py() or b"", width)
            set_hashes.append(_MIN_HASH + xxhash.xxh3_64_intdigest(hashes))
            sizes.append(len(hashes))
            samples.append(hashes[hashes <= max_hash])
        columns = (
            pa.array(set_hashes, pa.int64()),
            pa.array(sizes, pa.int64()),
            pa.array(samples, pa.list_(pa.int64())),
        )
        return pa.StructArray.from_arrays(columns, ["set_hash", "size", "shingles"])

    return F.arrow_udf(
        build_shingle_sets, "set_hash BIGINT, size BIGINT, shingles ARRAY<BIGINT>"
    )(text)
