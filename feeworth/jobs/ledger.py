"""Jobs that convert investors' SIP mandates into dated cash flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feeworth.operators.mandates import mandate_cash_flows
from feeworth.workspace import Workspace


def sip_cash_flow_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each mandate's cash flows: quarterly deposits and a single redemption of their accumulated value."""
    workspace = Workspace(spark, input_dir, output_dir)
    cash_flows = mandate_cash_flows(
        workspace.read("sip_mandates"), workspace.quarter_ends()
    )
    return workspace.write("mandate_cash_flows", cash_flows)
