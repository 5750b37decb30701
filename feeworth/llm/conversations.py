"""Repair chat logs so that each has an optional system turn followed by complete user/assistant exchanges.

`edit_paths` computes the edits from one symbol per row, without reading the text. Conversations are
split into blocks of bounded size, and nearly all fit in a single block. For longer ones, each block
computes its shortest path between every pair of states. Those paths, labelled by rank, become the edges
of a smaller shortest-path problem, which is solved recursively to select one path per block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeworth.llm.batches import arrow_schema, build_record_batch
from feeworth.llm.corpus import stored, sanitized_text
from feeworth.llm.edit_paths import (
    CLOSING,
    OTHER_ROLE,
    START,
    UNUSABLE,
    EditCosts,
    Move,
    find_all_shortest_paths,
    find_shortest_paths,
    iter_repaired_turns,
    build_row_layers,
)
from feeworth.operators.balance import with_pushdown_barrier, with_join_hint
from feeworth.operators.ranking import with_position

BLOCK_ROWS = 1024
FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")
REPORT_SCHEMA = f"conv_id BIGINT, {', '.join(f'{name} BIGINT' for name in COUNT_COLUMNS)}, audit STRING, repaired_sha256 STRING"

_WHITESPACE = " \t\n\x0b\x0c\r"
_MOVE_SCHEMA = "STRUCT<letters: STRING, source: INT, target: INT, cost: BIGINT>"
_REPAIR_SCHEMA = "STRUCT<audit: STRING, cost: BIGINT, turns: ARRAY<STRUCT<row: INT, edit: STRING, initial: STRING>>>"
_FIRST_RANK = ord("A")
_REPORTS_PER_BATCH = 4096


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Repair `(conv_id, turn, role, text)` rows, returning COUNT_COLUMNS, `audit` and `repaired` turns per `block`.

    Rows are ordered by turn (nulls first), with ties broken by role and text. A row's fault is the first
    that applies of: blank, duplicate (same role and text as an earlier row), or truncated (not ending in
    ".", "!" or "?"). Blank and duplicate rows, including exact duplicates, are always deleted. `illegal`
    counts invalid role transitions between adjacent rows. `gaps` counts skipped turn numbers and is null
    on overflow. `audit` has one letter per edit (Keep, Rerole, Delete, Insert); ties between equal-cost
    edit sequences are broken by ASCII order.

    Roles are matched by their first letter, so a null or empty role must be changed. Null text is treated
    as blank, and very long text is compared and kept in full. Rows with a null `conv_id` form a single
    conversation. Other columns are ignored, and empty input produces no rows.
    """
    if block_rows < 2:
        raise ValueError("block_rows must be at least 2.")
    normalized_df = turns.select(
        F.struct(F.col("conv_id").cast("bigint").alias("id")).alias("conv"),
        F.col("turn").cast("bigint").alias("turn"),
        F.make_valid_utf8(F.coalesce("role", F.lit(""))).alias("role"),
        sanitized_text().alias("text"),
    )
    long_convs_df = stored(
        normalized_df.groupBy("conv")
        .count()
        .filter(F.col("count") > block_rows)
        .select("conv")
    )
    if long_convs_df.isEmpty():
        return _apply_repairs(_build_single_blocks(normalized_df), costs)
    long_convs_df = with_join_hint(long_convs_df)
    chained_df = _build_chained_blocks(
        normalized_df.join(long_convs_df, "conv", "left_semi"), costs, block_rows
    )
    return _apply_repairs(
        _build_single_blocks(
            normalized_df.join(long_convs_df, "conv", "left_anti")
        ).unionByName(chained_df),
        costs,
    )


def extract_repaired_turns(blocks: DataFrame) -> DataFrame:
    """Return one row per repaired turn, renumbered from 0 within its conversation, with `edit` and `source_turn`."""
    turns_df = blocks.select(
        F.struct("conv_id").alias("conv"),
        "block",
        F.posexplode("repaired").alias("place", "new"),
    )
    numbered_df = with_position(stored(turns_df), ["block", "place"], by=["conv"])
    return numbered_df.select(
        "conv.conv_id", (F.col("position") - 1).alias("turn"), "new.*"
    )


def build_repair_report(blocks: DataFrame) -> DataFrame:
    """Return one REPORT_SCHEMA row per conversation, with a digest of its newline-joined repaired "role:text" lines.

    Partial SHA-256 digests cannot be merged, so each conversation's blocks are hashed sequentially.
    """
    output_schema = arrow_schema(REPORT_SCHEMA)
    lines = F.transform(
        "repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])
    )
    serialized_df = blocks.select(
        "conv_id",
        "block",
        *COUNT_COLUMNS,
        "audit",
        F.array_join(lines, "\n").cast("binary").alias("lines"),
    )

    def build_report_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sorted_blocks = (block for batch in batches for block in batch.to_pylist())
        reports = (
            _build_report_row(*conversation)
            for conversation in groupby(sorted_blocks, itemgetter("conv_id"))
        )
        while report_rows := list(islice(reports, _REPORTS_PER_BATCH)):
            yield build_record_batch(
                list(zip(*report_rows, strict=True)), output_schema
            )

    return (
        serialized_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "block")
        .mapInArrow(build_report_batches, REPORT_SCHEMA)
    )


def _build_report_row(conv_id: int | None, blocks: Iterator[dict]) -> tuple:
    totals, audits, digest, separator = (
        [0] * len(COUNT_COLUMNS),
        [],
        hashlib.sha256(),
        b"",
    )
    for block in blocks:
        totals = [
            _add_or_null(total, block[name])
            for total, name in zip(totals, COUNT_COLUMNS, strict=True)
        ]
        audits.append(block["audit"])
        if block["lines"]:
            digest.update(separator + block["lines"])
            separator = b"\n"
    return conv_id, *totals, "".join(audits), digest.hexdigest()


def _add_or_null(total: int | None, count: int | None) -> int | None:
    return (
        None
        if total is None or count is None or total + count >= 1 << 63
        else total + count
    )


def _classify_fault(text: Column, is_duplicate: Column) -> Column:
    last_char = F.right(F.rtrim(text, F.lit(_WHITESPACE)), F.lit(1))
    return (
        F.when(last_char == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )


def _encode_row_symbols() -> Column:
    def encode_row(row: Column) -> Column:
        initial = F.left(row["role"], F.lit(1))
        fault = row["fault"]
        role_symbol = F.when(initial.isin(*"sua"), initial).otherwise(OTHER_ROLE)
        return (
            F.when(fault.isNull(), role_symbol)
            .when(fault == "truncated", F.upper(role_symbol))
            .otherwise(UNUSABLE)
        )

    return F.concat_ws(
        "",
        F.transform("rows", encode_row),
        F.when(F.col("block") == F.col("blocks") - 1, CLOSING),
    )


def _build_single_blocks(turns_df: DataFrame) -> DataFrame:
    """Build one block per short conversation, with `before` null (no preceding row) and `path` null (computed later)."""
    sorted_rows = F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias(
        "rows"
    )
    grouped_df = (
        turns_df.withColumn("conv_id", F.col("conv.id"))
        .repartition("conv_id")
        .groupBy("conv_id")
        .agg(sorted_rows)
    )
    dedup_keys = F.transform("rows", lambda row: row.dropFields("turn"))

    def with_fault(row: Column, index: Column) -> Column:
        return row.withField(
            "fault",
            _classify_fault(
                row["text"],
                F.array_position("sayings", F.get("sayings", index)) <= index,
            ),
        )

    return with_pushdown_barrier(grouped_df, sayings=dedup_keys).select(
        "conv_id",
        F.lit(0).cast("bigint").alias("block"),
        F.lit(1).cast("bigint").alias("blocks"),
        F.transform("rows", with_fault).alias("rows"),
        F.lit(None).cast("STRUCT<turn: BIGINT, role: STRING>").alias("before"),
        F.lit(None).cast(_MOVE_SCHEMA).alias("path"),
    )


def _build_chained_blocks(
    turns_df: DataFrame, costs: EditCosts, block_rows: int
) -> DataFrame:
    """Split long conversations into blocks, each with its preceding row (`before`) and its segment of the best `path`."""
    keyed_df = stored(turns_df.withColumn("copy", F.monotonically_increasing_id()))
    numbered_df = with_position(keyed_df, ["turn", "role", "text", "copy"], by=["conv"])
    first_seen_df = numbered_df.groupBy("conv", "role", F.sha2("text", 256)).agg(
        F.min("position").alias("position")
    )
    flagged_df = numbered_df.join(
        first_seen_df.select("conv", "position", F.lit(True).alias("is_new")),
        ["conv", "position"],
        "left",
    )
    row = F.struct(
        "turn",
        "role",
        "text",
        _classify_fault(F.col("text"), F.col("is_new").isNull()).alias("fault"),
    )
    items_df = flagged_df.select("conv", F.col("position") - 1, "group_size", row)
    blocks_df = stored(
        _group_into_blocks(items_df, block_rows).withColumnRenamed("items", "rows")
    )

    paths = _apply_path_search(
        _encode_row_symbols(),
        lambda symbols: find_all_shortest_paths(build_row_layers(symbols, costs)),
    )
    best_paths_df = _select_best_paths(
        blocks_df.select("conv", "block", "blocks", paths.alias("paths")), block_rows
    )
    last_row = F.element_at("rows", -1).dropFields("text", "fault")
    boundaries_df = blocks_df.select(
        "conv", (F.col("block") + 1).alias("block"), last_row.alias("before")
    )
    joined_df = blocks_df.join(
        best_paths_df.join(boundaries_df, ["conv", "block"], "left").hint("merge"),
        ["conv", "block"],
    )
    return joined_df.withColumn("conv_id", F.col("conv.id")).drop("conv")


def _group_into_blocks(items_df: DataFrame, block_size: int) -> DataFrame:
    """Group (conversation, 0-based index, item count, item) rows into `block` index, `blocks` count and sorted `items`."""
    block_cols = [
        F.expr(f"place DIV {block_size} AS block"),
        F.expr(f"(places + {block_size - 1}) DIV {block_size} AS blocks"),
    ]
    sorted_items = F.sort_array(F.collect_list(F.struct("place", "item")))["item"]
    return (
        items_df.toDF("conv", "place", "places", "item")
        .groupBy("conv", *block_cols)
        .agg(sorted_items.alias("items"))
    )


def _select_best_paths(candidates_df: DataFrame, block_size: int) -> DataFrame:
    """From each block's candidate `paths`, select the `path` that lies on the shortest path through all blocks."""
    candidates_df = stored(candidates_df)
    path_from_start = F.filter("paths", lambda path: path["source"] == START)[0]
    single_df = candidates_df.filter("blocks = 1").withColumn("path", path_from_start)
    chained_df = candidates_df.filter("blocks > 1")
    if chained_df.isEmpty():
        return single_df.select("conv", "block", "path")

    ranked_paths = F.transform(
        "paths",
        lambda path, rank: path.withField("letters", F.char(rank + _FIRST_RANK)),
    )
    parent_blocks_df = _group_into_blocks(
        chained_df.select("conv", "block", "blocks", ranked_paths), block_size
    )

    def search_layers(layers: list[list[dict]]) -> list[Move]:
        return find_all_shortest_paths(
            [[Move(**move) for move in layer] for layer in layers]
        )

    parent_paths_df = _select_best_paths(
        parent_blocks_df.withColumn(
            "paths", _apply_path_search("items", search_layers)
        ).drop("items"),
        block_size,
    )
    letters_df = parent_paths_df.select(
        "conv",
        "block",
        F.posexplode(F.split("path.letters", "")).alias("place", "letter"),
    )
    ranks_df = letters_df.select(
        "conv", (F.col("block") * block_size + F.col("place")).alias("block"), "letter"
    )
    resolved_df = chained_df.join(ranks_df, ["conv", "block"]).withColumn(
        "path", F.get("paths", F.ascii("letter") - _FIRST_RANK)
    )
    return single_df.unionByName(resolved_df.drop("letter")).select(
        "conv", "block", "path"
    )


def _apply_repairs(blocks: DataFrame, costs: EditCosts) -> DataFrame:
    arrow_type = arrow_schema(f"repair {_REPAIR_SCHEMA}")[0].type

    @F.arrow_udf(_REPAIR_SCHEMA)
    def repair_udf(block_symbols: pa.Array, paths: pa.Array) -> pa.Array:
        @cache
        def repair_block(symbols: str, path: Move | None) -> tuple:
            path = (
                path or find_shortest_paths(build_row_layers(symbols, costs), START)[0]
            )
            return path.letters, path.cost, list(iter_repaired_turns(symbols, path))

        precomputed_paths = (path and Move(**path) for path in paths.to_pylist())
        return pa.array(
            list(map(repair_block, block_symbols.to_pylist(), precomputed_paths)),
            arrow_type,
        )

    def get_previous(field: str, index: Column) -> Column:
        return F.when(index == 0, F.col("before")[field]).otherwise(
            F.get("rows", index - 1)[field]
        )

    def is_illegal_transition(row: Column, index: Column) -> Column:
        return ~F.concat(
            F.left(get_previous("role", index), F.lit(1)), F.left(row["role"], F.lit(1))
        ).isin("su", "ua", "au")

    def count_skipped_turns(row: Column, index: Column) -> Column:
        previous_turn = get_previous("turn", index)
        return F.when(
            row["turn"] > previous_turn, F.try_subtract(row["turn"] - 1, previous_turn)
        ).otherwise(0)

    def count_faults(fault_type: str) -> Column:
        return (
            F.size(F.filter("rows.fault", lambda fault: fault == fault_type))
            .cast("bigint")
            .alias(fault_type)
        )

    def build_repaired_turn(turn: Column) -> Column:
        row = F.get("rows", turn["row"])
        assigned_role = F.when(turn["initial"] == "u", "user").otherwise("assistant")
        return F.struct(
            F.when(turn["edit"] == "K", row["role"])
            .otherwise(assigned_role)
            .alias("role"),
            F.coalesce(row["text"], F.lit("")).alias("text"),
            turn["edit"].alias("edit"),
            row["turn"].alias("source_turn"),
        )

    return with_pushdown_barrier(
        blocks.withColumn("signs", _encode_row_symbols()),
        repair=repair_udf("signs", "path"),
    ).select(
        "conv_id",
        "block",
        F.aggregate(
            F.transform("rows", count_skipped_turns), F.lit(0).cast("bigint"), F.try_add
        ).alias("gaps"),
        *map(count_faults, FAULT_TYPES),
        F.size(F.filter("rows", is_illegal_transition)).cast("bigint").alias("illegal"),
        "repair.cost",
        "repair.audit",
        F.transform("repair.turns", build_repaired_turn).alias("repaired"),
    )


def _apply_path_search(
    column: Column | str, search_fn: Callable[..., list[Move]]
) -> Column:
    arrow_type = arrow_schema(f"paths ARRAY<{_MOVE_SCHEMA}>")[0].type

    def search_batch(values: pa.Array) -> pa.Array:
        return pa.array([search_fn(value.as_py()) for value in values], arrow_type)

    return F.arrow_udf(search_batch, f"ARRAY<{_MOVE_SCHEMA}>")(column)
