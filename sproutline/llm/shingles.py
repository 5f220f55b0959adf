"""Word shingle sets, with each shingle represented by a 64-bit hash."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from sproutline.llm.frames import utf8_bytes
from sproutline.llm.portions import batch_by_size

_MAX_BATCH_BYTES = 1 << 20
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: Column | str, shingle_size: int, share: float = 1.0) -> Column:
    """Return a struct with the ``size``, 128-bit ``digest`` and hashed ``shingles`` of a text's shingle set.

    Only ASCII letters are lowercased. A text shorter than ``shingle_size`` words yields one shingle, and a text with
    no words yields none. If ``share`` is below 1, ``shingles`` is sampled to that fraction of the hash range.
    """
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))

    def build_shingle_structs(texts: list[bytes]) -> pa.StructArray:
        sizes, digests, sampled = [], [], []
        for text_bytes in texts:
            hashes = _distinct_shingle_hashes(text_bytes, shingle_size)
            sizes.append(len(hashes))
            digests.append(xxhash.xxh3_128_digest(hashes.tobytes()))
            sampled.append(hashes[hashes <= max_hash].view(np.int64))
        columns = (
            pa.array(sizes, pa.int64()),
            pa.array(digests, pa.binary()),
            pa.array(sampled, pa.list_(pa.int64())),
        )
        return pa.StructArray.from_arrays(columns, ["size", "digest", "shingles"])

    @arrow_udf("size long, digest binary, shingles array<long>")
    def hash_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(
                build_shingle_structs,
                batch_by_size(
                    (value.as_py() for value in texts), len, _MAX_BATCH_BYTES
                ),
            )

    return hash_shingles(utf8_bytes(text))


def _distinct_shingle_hashes(text: bytes, width: int) -> np.ndarray:
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    if not len(word_hashes):
        return word_hashes
    hashes = np.zeros(max(len(word_hashes) - width + 1, 1), np.uint64)
    for offset in range(min(width, len(word_hashes))):
        hashes = (hashes ^ hashes >> np.uint64(29)) * _GOLDEN_RATIO + word_hashes[
            offset : offset + len(hashes)
        ]
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]
