"""Apply vectorised functions to documents in small Arrow chunks, and tokenise chunks without a Python loop."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feeworth.llm.corpus import columns_except, sanitized_text

# Intermediate arrays are tens of times larger than the input text, so limit how much a task processes at once.
CHUNK_BYTES = 2 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object. The broadcast pickler would serialise its classes by reference."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(df: DataFrame, model: object) -> Broadcast:
    """Broadcast a model of bounded size, along with its code, to the executors that will process `df`."""
    return df.sparkSession.sparkContext.broadcast(_PickleByValue(model))


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def build_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from one Arrow array, NumPy array or list per field."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def runs(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose sizes sum to roughly `limit`."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of `texts` of roughly CHUNK_BYTES each, without splitting any text."""
    return runs(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)


def with_computed_columns(
    docs: DataFrame, compute: Callable[..., Sequence], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in `schema` without a shuffle, replacing existing columns with the same names.

    `compute` receives a chunk of texts followed by the matching rows of `inputs`, and returns one array per column.
    """
    output_schema = arrow_schema(schema)

    def process_batch(texts: pa.Array, *input_arrays: pa.Array) -> pa.Array:
        results = (
            compute(texts[chunk], *[array[chunk] for array in input_arrays])
            for chunk in iter_chunk_slices(texts)
        )
        return pa.concat_arrays(
            [
                build_record_batch(columns, output_schema).to_struct_array()
                for columns in results
            ]
        )

    # Wrap the UDF in a generator expression so that it is not re-evaluated for each filter on its output columns.
    computed_cols = F.inline(
        F.array(F.arrow_udf(process_batch, schema)(sanitized_text(), *inputs))
    )
    return docs.select(*columns_except(docs, output_schema.names), computed_cols)


def flat_map_chunks(
    docs: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    *inputs: Column | str,
) -> DataFrame:
    """Like `with_computed_columns`, but a chunk may yield any number of rows, with only the columns in `schema`."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch.column(0)):
                yield build_record_batch(compute(*batch[chunk].columns), output_schema)

    return docs.select(sanitized_text().alias("text"), *inputs).mapInArrow(
        process_batches, schema
    )


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a newly computed (unsliced) string array and its n + 1 boundary offsets."""
    offsets = prefix_sums(pc.binary_length(strings).to_numpy())
    return np.frombuffer(strings.buffers()[2], np.uint8, offsets[-1]), offsets


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return cumulative sums with a leading 0, so that `sums[end] - sums[start]` is the sum of a range."""
    sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=sums[1:])
    return sums


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every output bit depends on every input bit."""
    hashes = (hashes ^ hashes >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ hashes >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ hashes >> np.uint64(31)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of each sliding window of `width` hashes, indexed by start position."""
    window_hashes = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        window_hashes += hashes[offset : offset + len(window_hashes)]
        window_hashes *= _HASH_MULTIPLIER
    return window_hashes


@dataclass(frozen=True)
class TokenBatch:
    """Concatenated, dictionary-encoded tokens of several texts. Per-token work runs once per `vocabulary` entry."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def words(cls, texts: pa.Array) -> TokenBatch:
        """Tokenise on ASCII whitespace."""
        parts = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(parts.values).to_numpy() > 0
        encoded = parts.values.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            prefix_sums(is_word)[parts.offsets.to_numpy()],
        )

    @classmethod
    def matching(cls, texts: pa.Array, pattern: str) -> TokenBatch:
        """Tokenise each word into matches of an RE2 pattern, which must fully match any purely alphabetic word."""
        words = cls.words(texts)
        has_non_alpha = pc.invert(pc.utf8_is_alpha(words.vocabulary))
        delimited_matches = pc.replace_substring_regex(
            words.vocabulary.filter(has_non_alpha), f"({pattern})|.", r"\1 "
        )
        subtokens = cls.words(
            pc.replace_with_mask(words.vocabulary, has_non_alpha, delimited_matches)
        )
        codes_per_word = pa.LargeListArray.from_arrays(
            subtokens.offsets, subtokens.codes
        ).take(words.codes)
        return cls(
            subtokens.vocabulary,
            codes_per_word.values.to_numpy(),
            codes_per_word.offsets.to_numpy()[words.offsets],
        )

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each token position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start positions of all `width`-token windows that do not cross a text boundary."""
        text_ends = np.repeat(self.offsets[1:], np.diff(self.offsets))
        return np.flatnonzero(np.arange(len(self.codes)) + width <= text_ends)
