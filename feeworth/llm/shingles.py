"""Word shingle sets for a batch of texts, with digests, MinHash LSH band keys and bitmaps for similarity search."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feeworth.llm.batches import (
    TokenBatch,
    prefix_sums,
    runs,
    mix_hashes,
    hash_strings,
    hash_windows,
)

PARITY_WORDS = 16

# Apply the hash functions to this many shingles at a time so that each batch stays in the CPU cache.
_SHINGLES_PER_BATCH = 32_768


@dataclass(frozen=True)
class ShingleSets:
    """Each text's distinct shingles as sorted 64-bit hashes, stored in one flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleSets:
        """Build sets of `shingle_size`-word shingles from ASCII-lowercased texts.

        A text with fewer words yields a single shingle, and a text with no words yields an empty set.
        """
        tokens = TokenBatch.words(pc.ascii_lower(texts))
        word_hashes = hash_strings(tokens.vocabulary)[tokens.codes]
        shingle_hashes = mix_hashes(hash_windows(word_hashes, shingle_size))

        def get_distinct_shingles(start: int, end: int) -> np.ndarray:
            if end - start < shingle_size:
                return mix_hashes(
                    hash_windows(word_hashes[start:end], max(end - start, 1))
                )
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_size + 1])
            return sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]

        shingle_sets = [
            get_distinct_shingles(*bounds)
            for bounds in pairwise(tokens.offsets.tolist())
        ]
        return cls(
            np.concatenate([word_hashes[:0], *shingle_sets]),
            prefix_sums(np.array(list(map(len, shingle_sets)), np.int64)),
        )

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.hashes[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Convert the sets to an Arrow list array of signed 64-bit integers."""
        return pa.ListArray.from_arrays(self.offsets, self.hashes.view(np.int64))

    def digests(self) -> list[bytes | None]:
        """Return a 128-bit digest of each set, or None for an empty set."""
        return [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in self
        ]

    def band_keys(self, num_bands: int, minhashes_per_band: int) -> np.ndarray:
        """Return MinHash LSH keys, with one row per set and one column per band. Rows for empty sets are undefined."""
        multipliers = (
            mix_hashes(
                np.arange(1, num_bands * minhashes_per_band + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        nonempty_indices = np.flatnonzero(self.sizes)
        minhashes = np.zeros((len(multipliers), len(self.sizes)), np.uint64)
        for batch_indices in filter(
            len,
            (
                nonempty_indices[batch]
                for batch in runs(self.sizes[nonempty_indices], _SHINGLES_PER_BATCH)
            ),
        ):
            starts = self.offsets[batch_indices]
            batch_hashes = self.hashes[
                starts[0] : self.offsets[batch_indices[-1] + 1]
            ].astype(np.uint32)
            minhashes[:, batch_indices] = [
                np.minimum.reduceat(batch_hashes * multiplier, starts - starts[0])
                for multiplier in multipliers
            ]
        keys = np.zeros((num_bands, len(self.sizes)), np.uint64)
        for row in minhashes.reshape(minhashes_per_band, *keys.shape):
            keys = mix_hashes(keys + row)
        return keys.T

    def parities(self) -> np.ndarray:
        """Return a parity bitmap for each set, in which each shingle flips one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
        """
        num_bits = 64 * PARITY_WORDS
        bit_indices = np.repeat(np.arange(len(self.sizes)) * num_bits, self.sizes) + (
            self.hashes.view(np.int64) & num_bits - 1
        )
        parity_bits = (
            np.bincount(bit_indices, minlength=len(self.sizes) * num_bits).astype(
                np.uint8
            )
            & 1
        )
        return np.packbits(parity_bits).view(np.int64).reshape(-1, PARITY_WORDS)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def count_shared_shingles(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two sorted shingle sets."""
    merged = np.sort(np.concatenate([left, right]).view(np.uint64), kind="stable")
    return int(np.count_nonzero(merged[1:] == merged[:-1]))
