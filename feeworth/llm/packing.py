"""Pack tokenised documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

The packer counts its partially filled windows (bins) at each fill level and assigns each incoming piece
to the level that minimizes the sum of squared counts. This keeps gaps of many sizes available, so later
documents can often complete a window without being split.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import groupby, islice, repeat
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeworth.llm.batches import (
    arrow_schema,
    iter_chunk_slices,
    build_record_batch,
    share,
)
from feeworth.llm.corpus import split_skewed_ids, sanitized_text
from feeworth.llm.tokenizing import ID_BYTES, TextEncoder
from feeworth.operators.balance import cpu_bound_partition_count

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
SLACK_TOKENS = 4
DOCS_PER_LANE = 8192

PIECES_SCHEMA = "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT, ids BINARY"
_PIECES_PER_BATCH = 1024


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset `start`."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, begin: int, end: int) -> Piece:
        return Piece(
            self.doc_id,
            self.start + begin,
            self.doc_tokens,
            self.ids[begin * ID_BYTES : end * ID_BYTES],
        )


class SumOfSquaresPacker:
    """Online bin packer for one stream of pieces. A window within `slack` tokens of `capacity` counts as full."""

    def __init__(self, capacity: int, slack: int):
        self.capacity = capacity
        self.full = capacity - slack
        self.windows_at_level = np.zeros(capacity + 1, np.int64)
        self._open: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """Return the best fill level for a piece of `length` tokens, or 0 for a new window. Ties go to the fullest."""
        counts = self.windows_at_level
        levels = np.append(
            np.flatnonzero(counts[: self.capacity - length + 1])[::-1], 0
        )
        cost_increase = (2 * counts[levels + length] + 1) * (
            levels + length < self.full
        )
        cost_decrease = (2 * counts[levels] - 1) * (levels > 0)
        return int(levels[np.argmin(cost_increase - cost_decrease)])

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Yield windows as they fill. Until the final flush, only documents longer than a window are split."""
        for document in documents:
            for begin in range(0, document.length, self.capacity):
                yield from self._place(document.part(begin, begin + self.capacity))
        yield from self._drain()

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        level, window = self.best_level(piece.length), []
        if level:
            window = self._open[level].pop()
            self.windows_at_level[level] -= 1
        window.append(piece)
        level += piece.length
        if level >= self.full:
            yield window
        else:
            self._open[level].append(window)
            self.windows_at_level[level] += 1

    def _drain(self) -> Iterator[list[Piece]]:
        """Flush all open windows, filling the fullest with pieces split from the emptiest to avoid padding."""
        windows = deque(
            window for level in sorted(self._open) for window in self._open[level]
        )
        self._open.clear()
        self.windows_at_level[:] = 0
        while windows:
            window = windows.pop()
            level = sum(piece.length for piece in window)
            while windows and level < self.full:
                piece, remaining_capacity = windows[0].pop(), self.capacity - level
                if piece.length > remaining_capacity:
                    windows[0].append(piece.part(remaining_capacity, piece.length))
                elif not windows[0]:
                    windows.popleft()
                window.append(piece.part(0, remaining_capacity))
                level += window[-1].length
            yield window


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = END_OF_DOCUMENT_ID,
    slack: int = SLACK_TOKENS,
    docs_per_lane: int = DOCS_PER_LANE,
) -> DataFrame:
    """Tokenise and pack documents into sequences, returning one `PIECES_SCHEMA` row per piece.

    `ids` holds `length` tokens, taken from `start` in the document and placed at `offset` in the
    sequence. Each document is encoded as its token ids followed by `eos_id`, and every token belongs
    to exactly one piece. Documents are hashed into lanes (logical partitions), each packed online.
    This single shuffle mixes the sources and makes the output independent of file layout, cluster
    size and retries. A lane has at most one open window per document, and open windows are
    consolidated only at the end of the lane.

    Null or empty text is encoded as just `eos_id`, and long texts span as many sequences as needed.
    Duplicate rows and rows with a null id are packed as usual, and heavily duplicated rows are spread
    across lanes. Extra columns are ignored, and empty input gives no pieces.
    """
    if not 0 <= slack < capacity:
        raise ValueError("slack must be at least 0 and below the capacity.")
    encoder = share(docs, TextEncoder(tokenizer_path))
    num_lanes = max(math.ceil(docs.count() / docs_per_lane), 1)
    pa_schema = arrow_schema(PIECES_SCHEMA)

    def iter_piece_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for lane, lane_docs in groupby(
            _encode_documents(batches, encoder.value, eos_id), key=itemgetter(0)
        ):
            windows = SumOfSquaresPacker(capacity, slack).pack(
                document for _, document in lane_docs
            )
            for window_index, window in enumerate(windows):
                offset = 0
                sequence_id = window_index * num_lanes + lane
                for piece in window:
                    yield piece.doc_id, piece.start, piece.length, piece.doc_tokens, sequence_id, offset, piece.ids
                    offset += piece.length

    def pack_lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_piece_rows(batches)
        while batch_rows := list(islice(rows, _PIECES_PER_BATCH)):
            yield build_record_batch(list(zip(*batch_rows, strict=True)), pa_schema)

    return (
        _schedule_documents(docs, docs_per_lane)
        .withColumn("lane", F.pmod("turn", F.lit(num_lanes)).cast("int"))
        .repartitionById(min(num_lanes, cpu_bound_partition_count(docs)), "lane")
        .sortWithinPartitions("lane", "turn", "doc_id")
        .mapInArrow(pack_lanes, PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with its unpadded `length`, `ids` padded to `capacity`, and piece `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    concatenated = F.aggregate(
        sorted_pieces.ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated, capacity * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        padded.alias("ids"),
        sorted_pieces.offset.alias("offsets"),
    )


def _schedule_documents(docs: DataFrame, max_copies: int) -> DataFrame:
    """Return `(doc_id, text, copies, turn)`, where `copies` is a repeat count and `turn` is a hash used as the sort key."""
    regular_docs, skewed_docs = split_skewed_ids(
        docs.select("doc_id", sanitized_text().alias("text"))
    )
    regular_rows = regular_docs.withColumns(
        {"copies": F.lit(1), "turn": F.xxhash64("doc_id", "text")}
    )
    chunk_offset = F.explode(
        F.sequence(F.lit(0), F.col("count") - 1, F.lit(max_copies))
    )
    skewed_chunks = (
        skewed_docs.groupBy("doc_id", "text").count().withColumn("dealt", chunk_offset)
    )
    copies = F.least(F.col("count") - F.col("dealt"), F.lit(max_copies))
    return regular_rows.union(
        skewed_chunks.select(
            "doc_id", "text", copies, F.xxhash64("doc_id", "text", "dealt")
        )
    )


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, eos_id: int
) -> Iterator[tuple[int, Piece]]:
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            columns = (
                batch[name][chunk].to_pylist() for name in ("lane", "doc_id", "copies")
            )
            for lane, doc_id, copies, ids in zip(
                *columns, encoder(batch["text"][chunk]), strict=True
            ):
                yield from repeat(
                    (lane, Piece(doc_id, 0, len(ids) // ID_BYTES + 1, ids + eos_bytes)),
                    copies,
                )
