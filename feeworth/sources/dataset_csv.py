"""Reader for a user-supplied model dataset in CSV, such as one written by `publish_study_outputs`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeworth.errors import InputError
from feeworth.functions.dates import DateLayouts
from feeworth.functions.parsing import parse_decimal
from feeworth.schemas import DATASET_KEY, FEATURES, LABEL
from feeworth.session import materialize_with_metrics
from feeworth.sources.delivered_csv import read_delivered_csv


def read_dataset_csv(
    spark: SparkSession, path: str, date_layouts: DateLayouts = DateLayouts()
) -> DataFrame:
    """Read a CSV file or directory, adding a 1-based `line_no` that runs across files in path order.

    Columns are matched by header name, and values are used as supplied. Only `future_net_alpha` may be
    missing or unparseable; for any other column, an `InputError` reports the first invalid value.
    """
    raw_csv = read_delivered_csv(
        spark,
        path,
        [*DATASET_KEY, *FEATURES, LABEL],
        ["future_net_alpha"],
        date_layouts,
    )
    raw_csv.require_accepted()
    label = parse_decimal(LABEL)
    typed_columns = {
        "schemecode": F.col("schemecode").try_cast("bigint"),
        "quarter": F.when(
            F.trim("quarter").rlike(r"\A-?\d{1,6}Q[1-4]\z"), F.trim("quarter")
        ),
        "nav_date": F.col("nav_date"),
        **{name: parse_decimal(name) for name in FEATURES},
        LABEL: F.when(label.isin(0, 1), label.cast("int")),
    }

    def describe_parse_error(name: str) -> Column:
        display_name, raw_column = (
            ("date", "raw_date") if name == "nav_date" else (name, name)
        )
        return F.when(
            F.col("row")[name].isNull(),
            F.concat_ws(
                "", F.lit(f"an unreadable {display_name} '"), raw_column, F.lit("'")
            ),
        )

    row_struct = F.struct(*[expr.alias(name) for name, expr in typed_columns.items()])
    first_error = F.coalesce(
        F.when(F.col("has_surplus"), "more fields than its header"),
        *map(describe_parse_error, typed_columns),
    )
    error_message = F.concat(
        F.lit("Data line "),
        "line_no",
        F.lit(" (in "),
        "source_file",
        F.lit(") has "),
        first_error,
    )
    future_net_alpha = parse_decimal("future_net_alpha").alias("future_net_alpha")
    parsed_df = raw_csv.numbered_throughout().withColumn("row", row_struct)
    dataset, metrics = materialize_with_metrics(
        parsed_df.select(
            "line_no", "row.*", future_net_alpha, error_message.alias("complaint")
        ),
        first=F.min_by(
            "complaint", F.when(F.col("complaint").isNotNull(), F.col("line_no"))
        ),
    )
    if metrics["first"]:
        raise InputError(f"{metrics['first']}.")
    return dataset.drop("complaint")
