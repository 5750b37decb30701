"""Schemas of the input tables and the intermediate tables shared between jobs."""

INPUT_SCHEMAS = {
    "nav_feed": "record_id BIGINT, schemecode BIGINT, nav_date DATE, nav DOUBLE, published_at TIMESTAMP",
    "nav_payloads": "fetch_id BIGINT, schemecode BIGINT, fetched_at TIMESTAMP, status_code INT, payload STRING",
    "scheme_catalog": "listing_no BIGINT, schemecode BIGINT, schemename STRING, isin STRING",
    "catalog_pages": "page_id BIGINT, fetched_at TIMESTAMP, body STRING",
    "index_quotes": "line_no BIGINT, trade_date DATE, close_text STRING",
    "index_files": "file_id BIGINT, index_name STRING, csv_text STRING",
    "expense_ratios": "filing_id BIGINT, schemecode BIGINT, effective_date DATE, ter_pct DOUBLE, filed_at TIMESTAMP",
    "saved_trees": (
        "tree_no BIGINT, nodes ARRAY<STRUCT<feature: STRING, threshold: DOUBLE, left_child: INT, "
        "right_child: INT, leaf_value: DOUBLE, cover: BIGINT>>"
    ),
    "prediction_log": (
        "prediction_id BIGINT, model_name STRING, schemecode BIGINT, snapshot_date DATE, "
        "prediction_prob DOUBLE, outcome INT, scored_at TIMESTAMP"
    ),
    "sip_mandates": (
        "mandate_id BIGINT, investor_id BIGINT, schemecode BIGINT, start_date DATE, end_date DATE, "
        "monthly_amount DOUBLE"
    ),
    "cash_flows": "flow_id BIGINT, portfolio_id BIGINT, flow_date DATE, amount DOUBLE",
}

# The model's feature columns, in feature vector order, and its label column.
FEATURES = (
    "rolling_252d_return",
    "rolling_volatility",
    "rolling_sharpe",
    "beta",
    "alpha",
    "information_ratio",
    "expense_gap",
    "momentum_90d",
)
LABEL = "commission_justified"
DATASET_KEY = ("schemecode", "quarter")

UNIVERSE_SCHEMA = "schemecode BIGINT, schemename STRING, isin STRING, scheme_lower STRING, base_fund_name STRING"
MASTER_NAV_SCHEMA = "schemecode BIGINT, entry_no INT, nav_date DATE, nav DOUBLE, schemename STRING, daily_return DOUBLE"
PRICES_SCHEMA = "schemecode BIGINT, nav_date DATE, record_id BIGINT, nav DOUBLE"

_SNAPSHOT_FIELDS = (
    "nav_date DATE, nav DOUBLE, daily_return DOUBLE, benchmark_return DOUBLE, rolling_252d_return DOUBLE, "
    "rolling_volatility DOUBLE, rolling_sharpe DOUBLE, beta DOUBLE, alpha DOUBLE, information_ratio DOUBLE, "
    "expense_gap DOUBLE, net_alpha DOUBLE, momentum_90d DOUBLE, future_net_alpha DOUBLE, commission_justified INT"
)
MODEL_DATASET_SCHEMA = f"schemecode BIGINT, quarter STRING, {_SNAPSHOT_FIELDS}"
NAMED_MODEL_DATASET_SCHEMA = (
    f"schemecode BIGINT, quarter STRING, schemename STRING, {_SNAPSHOT_FIELDS}"
)
