"""Jobs that produce a cleaned price table, which can be passed to `build_model_dataset` as `prices_dir`."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeworth.errors import InputError
from feeworth.functions.dates import DateLayoutSpec
from feeworth.operators.balance import cpu_bound_partition_count
from feeworth.operators.consolidation import merge_price_sources, flag_invalid_prices
from feeworth.session import materialize, run_concurrently
from feeworth.sources import files, payloads
from feeworth.sources.price_files import RAW_COLUMNS, to_feed_records, read_price_files
from feeworth.workspace import Workspace


def import_price_deliveries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    prices_dir: str | None = None,
    date_layouts: DateLayoutSpec | None = None,
) -> DataFrame:
    """Import price CSVs with a specified or inferred date format, and return each file's validation result.

    A file is accepted only if an allowed format parses all its dates and no other format parses them
    differently. Valid prices go to `imported_prices`, and all other lines to `import_quarantine` with a reason.
    Raises `InputError` if `prices_dir` is a single file and that file is rejected.
    """
    workspace = Workspace(
        spark, input_dir, output_dir, prices_dir=prices_dir, date_layouts=date_layouts
    )
    path = workspace.location("nav_feed")
    parsed = read_price_files(spark, path, workspace.date_layouts, strict=True)
    if not files.is_folder(spark, path):
        parsed.require_accepted()
        if parsed.files.filter("verdict = 'ok'").isEmpty():
            raise InputError(f"{path} is rejected: it has no data line.")

    is_valid = F.col("reason").isNull()
    file_stats = (
        parsed.lines.filter(is_valid)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("price_rows"),
            F.min("nav_date").alias("first_date"),
            F.max("nav_date").alias("last_date"),
        )
    )
    validation_results = parsed.files.select(
        "source_file", "line_count", "verdict", "date_layout"
    )
    price_rows = F.when(F.col("verdict") == "ok", F.coalesce("price_rows", F.lit(0)))
    tables = {
        "deliveries": validation_results.join(
            file_stats, "source_file", "left"
        ).withColumn("price_rows", price_rows),
        "imported_prices": to_feed_records(parsed).dropna(subset="nav"),
        "import_quarantine": parsed.lines.filter(~is_valid).select(
            "source_file", "line_no", "reason", *RAW_COLUMNS
        ),
    }
    return run_concurrently(
        spark, [partial(workspace.write, *table) for table in tables.items()]
    )[0]


def consolidate_price_sources(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed and the fetched histories into one validated price table that records each price's source.

    Spikes and non-positive prices go to `rejected_prices`, and the rest to `consolidated_prices`.
    Valid feed prices take precedence, and fetched prices fill the gaps.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    latest_fetches = payloads.get_latest_usable_fetches(
        payloads.validate_fetches(workspace.read("nav_payloads"))
    )
    flagged_prices = materialize(
        flag_invalid_prices(
            workspace.read("nav_feed"), payloads.good_entries(latest_fetches)
        )
    )
    merged_prices = merge_price_sources(
        flagged_prices.repartition(
            cpu_bound_partition_count(flagged_prices), "schemecode"
        )
    )
    tables = {
        "consolidated_prices": merged_prices.withColumn(
            "record_id", F.lit(0).cast("bigint")
        ),
        "rejected_prices": flagged_prices.dropna(subset="reason"),
    }
    return run_concurrently(
        spark, [partial(workspace.write, *table) for table in tables.items()]
    )[0].drop("record_id")
