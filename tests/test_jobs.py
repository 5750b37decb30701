"""Tests for batch job outputs and reports, failure recovery, idempotency and handling of synthetic invalid input."""

from __future__ import annotations

import csv
import math
import random
import shutil
from pathlib import Path
from unittest import mock

import pytest

from feeworth.errors import InputError
from feeworth.jobs import (
    catalog,
    feed,
    histories,
    picks,
    publishing,
    scenarios,
    scoring,
    study,
)
from feeworth.ml.classifiers import BOOSTED, DEFAULT_HYPERPARAMS
from feeworth.schemas import FEATURES
from feeworth.sources import files
from feeworth.workspace import Workspace
from tests import awkward_tables
from tests.helpers import (
    assert_same_rows,
    day,
    utc_timestamp,
    collect_sorted_rows,
    run_reference_query,
    stop_at_output,
    write_input,
)


@pytest.fixture
def inputs(awkward_dir, tmp_path) -> Path:
    """Return a copy of the edge-case inputs that the test may modify."""
    return Path(shutil.copytree(awkward_dir, tmp_path / "in"))


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


@pytest.fixture
def folders(spark, inputs, out) -> tuple:
    return spark, str(inputs), str(out)


def read_latest_csv(table_dir: Path) -> list[dict[str, str]]:
    part_files = sorted(max(table_dir.iterdir()).glob("*.csv"))
    return [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text("utf-8").splitlines(keepends=True))
    ]


def count_published_versions(out: Path, *table_names: str) -> list[int]:
    return [len(list(out.glob(f"{name}/*/_PUBLISHED"))) for name in table_names]


def count_unusable_records(records: list[tuple]) -> int:
    return sum(
        date is None or nav is None or not math.isfinite(nav)
        for _, _, date, nav, _ in records
    )


def test_universe_job_writes_csv_and_reports(folders, inputs, out):
    row_count = catalog.build_fund_universe(*folders).count()
    assert len(read_latest_csv(out / "universe")) == row_count == 12
    assert read_latest_csv(out / "reports/universe_funnel")[-1]["rows_left"] == "12"
    funnel = (
        run_reference_query("universe_filter_funnel", inputs)
        .sort_by("stage_no")
        .to_pandas()
        .astype(str)
    )
    assert read_latest_csv(out / "reports/universe_funnel") == funnel.to_dict("records")
    assert read_latest_csv(out / "reports/universe_size") == [
        {"schemes": "12", "fund_houses": "7"}
    ]
    assert [
        row["schemecode"] for row in read_latest_csv(out / "reports/universe_preview")
    ] == list("12345")


def test_master_job_lists_skipped_schemes_and_writes_one_file_per_remaining_scheme(
    folders, out
):
    master = histories.build_master_nav(*folders)
    assert len(read_latest_csv(out / "master_nav")) == master.count()
    assert sorted(
        int(row["schemecode"]) for row in read_latest_csv(out / "skipped_schemes")
    ) == [6, 13, 30, 31]
    assert read_latest_csv(out / "reports/master_size")[0]["schemes"] == "7"
    assert len(list(out.glob("scheme_files/*/*/*/*.csv"))) == 7


def test_master_job_fails_without_a_usable_fetch(folders, inputs, out):
    write_input(
        inputs, "nav_payloads", [(1, 1, utc_timestamp("2023-01-01"), 503, None)]
    )
    with pytest.raises(
        InputError, match="No scheme of the universe has a usable fetch"
    ):
        histories.build_master_nav(*folders)
    assert count_published_versions(out, "master_nav") == [0]


def test_audit_lists_schemes_to_refetch(folders, out):
    histories.audit_nav_fetches(*folders)
    assert sorted(
        int(row["schemecode"]) for row in read_latest_csv(out / "schemes_to_refetch")
    ) == [6, 13]


def test_every_entry_is_either_stored_or_quarantined(spark, folders, inputs, out):
    key_cols = ["fetch_id", "entry_no"]
    quarantined = histories.quarantine_nav_entries(*folders).select(key_cols)
    stored = spark.read.parquet(f"{out}/nav_entries/*").select(key_cols)
    assert_same_rows(
        stored.union(quarantined),
        run_reference_query("fetched_entries", inputs).select(key_cols),
    )


def test_payload_parsing_rejects_json_injection_and_preserves_numeric_literals(
    folders, inputs
):
    bodies = [
        '{"data":[{"date":"1-2-2020","nav":"10"}]}],"x":[1',
        '{"data":[{"date":1.50, "nav" : 12345678.5}]}',
    ]
    write_input(
        inputs,
        "nav_payloads",
        [
            (fetch_id, 1, utc_timestamp("2023-01-01"), 200, body)
            for fetch_id, body in enumerate(bodies)
        ],
    )
    assert collect_sorted_rows(
        histories.audit_nav_fetches(*folders), "fetch_id", "verdict"
    ) == [(0, "malformed"), (1, "usable")]
    assert collect_sorted_rows(
        histories.quarantine_nav_entries(*folders), "raw_date", "raw_nav"
    ) == [("1.50", "12345678.5")]


@pytest.mark.parametrize(
    "body",
    ["", "{}", "[1]", "[null]", '[{"a": 1}', "[] []", '["{}"]', '[{}]],"x":[[{}]'],
)
def test_malformed_page_is_reported_before_any_write(folders, inputs, out, body):
    write_input(
        inputs,
        "catalog_pages",
        [*awkward_tables.catalog_pages(), (77, utc_timestamp("2023-01-01"), body)],
    )
    for job in (
        catalog.ingest_catalog_json,
        catalog.upsert_scheme_catalog,
        catalog.refresh_fund_universe,
    ):
        with pytest.raises(
            InputError, match="page 77 is not a valid JSON array of objects"
        ):
            job(*folders)
    assert not out.exists()


def test_catalog_upsert_recovers_from_interruption_and_is_idempotent(folders, inputs):
    schemes = Workspace(*folders).tables("schemes")
    with stop_at_output("schemes/v000002"):
        catalog.upsert_scheme_catalog(*folders)
    assert collect_sorted_rows(
        schemes.current().read(catalog.SCHEMES_LAYOUT).where("schemecode IN (6, 41)"),
        "isin",
    ) == [("ID5",)]

    expected = run_reference_query("upsert_scheme_catalog", inputs)
    for _ in range(2):
        assert_same_rows(catalog.upsert_scheme_catalog(*folders), expected)
        assert_same_rows(
            schemes.current().read(catalog.SCHEMES_LAYOUT),
            expected.select(["schemecode", "schemename", "isin"]),
        )


def test_universe_refresh_replaces_the_universe_and_lists_new_schemes(
    folders, inputs, out
):
    catalog.build_fund_universe(*folders)
    catalog.refresh_fund_universe(*folders)
    assert_same_rows(
        catalog.universe_table(Workspace(*folders)).read(),
        run_reference_query("downloaded_universe", inputs),
    )
    assert sorted(
        row["schemecode"] for row in read_latest_csv(out / "schemes_to_fetch")
    ) == ["40", "41"]


def test_dataset_job_writes_csv_and_reports_label_shares(folders, out):
    assert feed.build_model_dataset(*folders).count() == len(
        read_latest_csv(out / "model_dataset")
    )
    assert len(read_latest_csv(out / "reports/dataset_preview")) == 5
    assert sum(
        float(row["share"]) for row in read_latest_csv(out / "reports/label_shares")
    ) == pytest.approx(1)


def test_incremental_refresh_matches_full_rebuild_after_interruption_reruns_and_new_input(
    folders, inputs
):
    store = Workspace(*folders).tables(feed.DATASET_STORE)
    with stop_at_output("dataset_store/v000002"):
        feed.refresh_model_dataset(*folders)
    expected = run_reference_query("refresh_model_dataset", inputs)
    assert set(expected["change_type"].to_pylist()) == {
        "inserted",
        "deleted",
        "relabelled",
        "same_label",
    }
    for _ in range(2):
        assert_same_rows(feed.refresh_model_dataset(*folders), expected)

    corrections = [
        (10**6, 13, day("2021-05-05"), 0.0, utc_timestamp("2023-02-01")),
        (10**7, 6, None, 1.0, utc_timestamp("2024-02-01")),
    ]
    back_dated = enumerate(awkward_tables.random_walk(77).items(), start=10**8)
    corrections += [
        (record_id, 77, date, nav, utc_timestamp("2020-01-01"))
        for record_id, (date, nav) in back_dated
    ]
    updated_inputs = {
        "nav_feed": awkward_tables.nav_feed() + corrections,
        "index_quotes": awkward_tables.index_quotes()[30:],
    }
    for name, rows in updated_inputs.items():
        write_input(inputs, name, rows)
        feed.refresh_model_dataset(*folders)
        assert_same_rows(
            store.current().read(feed.DATASET_LAYOUT),
            run_reference_query("build_model_dataset", inputs),
        )


def test_pipeline_reruns_only_incomplete_or_stale_stages(folders, inputs, out):
    tables = ("universe", "master_nav", "universe_dataset")
    with stop_at_output("master_nav/"):
        study.model_dataset_from_payloads(*folders)
    assert count_published_versions(out, *tables) == [1, 0, 0]

    expected = run_reference_query("model_dataset_from_payloads", inputs)
    for _ in range(2):
        assert_same_rows(study.model_dataset_from_payloads(*folders), expected)
        assert count_published_versions(out, *tables) == [1, 1, 1]

    study.model_dataset_from_payloads(*folders, stage="master")
    assert count_published_versions(out, *tables) == [1, 2, 1]
    study.model_dataset_from_payloads(*folders)
    assert count_published_versions(out, *tables) == [1, 2, 2]

    write_input(inputs, "index_quotes", awkward_tables.index_quotes()[30:])
    study.model_dataset_from_payloads(*folders)
    assert count_published_versions(out, *tables) == [1, 2, 3]

    catalog.refresh_fund_universe(*folders)
    study.model_dataset_from_payloads(*folders)
    assert count_published_versions(out, *tables) == [2, 3, 4]
    assert_same_rows(
        catalog.universe_table(Workspace(*folders)).read(),
        run_reference_query("downloaded_universe", inputs),
    )
    with pytest.raises(InputError, match="choose from universe, master, dataset"):
        study.model_dataset_from_payloads(*folders, stage="train")


def test_pipeline_reparses_only_schemes_with_changed_fetches(folders, inputs):
    study.model_dataset_from_payloads(*folders)
    new_fetch = (
        10**6,
        2,
        utc_timestamp("2023-02-01"),
        200,
        awkward_tables.build_history_payload(awkward_tables.random_walk(5)),
    )
    write_input(inputs, "nav_payloads", [*awkward_tables.nav_payloads(), new_fetch])
    with mock.patch.object(
        histories, "universe_histories", wraps=histories.universe_histories
    ) as parse_spy:
        dataset = study.model_dataset_from_payloads(*folders)
    assert collect_sorted_rows(parse_spy.call_args.args[1], "schemecode") == [(2,)]
    assert_same_rows(
        dataset, run_reference_query("model_dataset_from_payloads", inputs)
    )


def test_study_reports_counts_models_features_and_backtest(spark, medium_dir, out):
    report = study.run_commission_study(
        spark, medium_dir, str(out), settings={BOOSTED: {"maxIter": 4}}
    ).collect()
    exact_metrics = {
        (row.measure, row.subject): row.exact_value
        for row in report
        if row.learned_value is None
    }
    model_metrics = {
        (row.measure, row.subject): row.learned_value
        for row in report
        if row.exact_value is None
    }
    assert len(exact_metrics) + len(model_metrics) == len(report) == 20

    dataset = run_reference_query("model_dataset_from_payloads", medium_dir).to_pandas()
    portfolio_value = 0.0
    for quarter_return in dataset.groupby("quarter").rolling_252d_return.mean() / 4:
        portfolio_value = portfolio_value * (1 + quarter_return) + 15_000
    assert exact_metrics["final_portfolio_value", "Baseline"] == round(
        portfolio_value, 2
    )
    assert (
        exact_metrics["rows", "master"]
        == run_reference_query("build_master_nav", medium_dir).num_rows
    )
    assert (
        exact_metrics["rows", "train"]
        == len(dataset) * 4 // 5
        == exact_metrics["rows", "dataset"] - exact_metrics["rows", "test"]
    )

    assert all(0 <= model_metrics["roc_auc", name] <= 1 for name in DEFAULT_HYPERPARAMS)
    assert (
        min(model_metrics["mean_abs_shap", name] for name in FEATURES)
        == model_metrics["mean_abs_shap", "expense_gap"]
        == 0
    )
    model_paths = [f"models/{name}" for name in DEFAULT_HYPERPARAMS]
    assert (
        count_published_versions(
            out, "feature_ranking", "backtest_results", *model_paths
        )
        == [1] * 5
    )


def test_study_reports_only_counts_without_training_data(folders, inputs):
    short_history = awkward_tables.build_history_payload({day("2021-01-04"): 1.0})
    write_input(
        inputs,
        "nav_payloads",
        [(1, 1, utc_timestamp("2023-01-01"), 200, short_history)],
    )
    counts = {"dataset": 0, "master": 1, "test": 0, "train": 0, "universe": 12}
    assert collect_sorted_rows(study.run_commission_study(*folders)) == [
        ("rows", *count, None) for count in counts.items()
    ]


def test_scoring_never_uses_a_stale_dataset(spark, folders, small_dir, out):
    feed.build_model_dataset(*folders)
    with pytest.raises(InputError, match="made from other input or assumptions"):
        scoring.backtest_sip_strategies(spark, small_dir, str(out))
    with pytest.raises(InputError, match="made from other input or assumptions"):
        scoring.explain_saved_model(*folders, assumptions={"window": 126})
    scores = scoring.score_with_saved_model(spark, small_dir, str(out))
    assert_same_rows(scores, run_reference_query("score_with_saved_model", small_dir))


def test_scoring_accepts_the_refreshed_dataset(folders, inputs):
    scores = scoring.score_with_saved_model(*folders, dataset="refreshed")
    assert_same_rows(scores, run_reference_query("score_with_saved_model", inputs))


def test_picks_refresh_recovers_from_interruption_and_standalone_jobs_reuse_its_output(
    folders, inputs, out
):
    with stop_at_output("master_nav/v000002"):
        picks.refresh_study_picks(*folders)
    assert_same_rows(
        picks.refresh_study_picks(*folders),
        run_reference_query("refresh_study_picks", inputs),
    )

    columns = ["schemecode", "quarter", "prediction_prob"]
    scores = scoring.score_with_saved_model(*folders, dataset="payloads").select(
        columns
    )
    assert_same_rows(
        scores, run_reference_query("refreshed_picks", inputs).select(columns)
    )
    assert (
        count_published_versions(
            out, "universe", "master_nav", "universe_dataset", "universe_picks"
        )
        == [2] * 4
    )


def test_published_tables_stay_intact_on_failure_and_are_replaced_on_rerun(
    folders, inputs, out
):
    def count_published_rows() -> int:
        part_files = out.glob("data/processed/final_model_dataset.csv/*.csv")
        return sum(
            len(list(csv.DictReader(path.read_text("utf-8").splitlines(keepends=True))))
            for path in part_files
        )

    profile = {
        row[:2]: row[2:] for row in publishing.publish_study_outputs(*folders).collect()
    }
    master = run_reference_query("build_master_nav", inputs).to_pandas()
    initial_count = count_published_rows()
    expected_return_stats = (
        6,
        len(master),
        master.daily_return.isna().sum(),
        pytest.approx(master.daily_return.abs().sum()),
    )
    assert (
        profile["data/processed/master_nav_dataset.csv", "daily_return"]
        == expected_return_stats
    )
    assert profile["reports/feature_importance.csv", "feature"] == (
        1,
        8,
        0,
        len("".join(FEATURES)),
    )
    assert (
        (out / "reports/sip_backtest_results.csv")
        .read_text()
        .startswith("strategy,final_portfolio_value,xirr\n")
    )

    write_input(inputs, "index_quotes", awkward_tables.index_quotes()[200:])
    with mock.patch.object(
        files, "move", side_effect=OSError("stopped")
    ), pytest.raises(OSError, match="stopped"):
        publishing.publish_study_outputs(*folders)
    assert count_published_rows() == initial_count
    publishing.publish_study_outputs(*folders)
    assert (
        count_published_rows()
        == run_reference_query("model_dataset_from_payloads", inputs).num_rows
        < initial_count
    )


def test_each_scenario_uses_its_own_assumptions(spark, folders, inputs, out):
    doubled = {
        "deposit": 30_000,
        "top_percent": 100,
        "expense_gap": 0.0352,
        "require_future": True,
    }
    scenario_configs = {
        "default": {},
        "doubled": doubled,
        "too long": {"window": 5_000},
    }
    results = {
        row[:2]: row
        for row in scenarios.run_study_scenarios(
            *folders, scenarios=scenario_configs
        ).collect()
    }
    assert len(results) == 4
    for reference in run_reference_query("backtest_sip_strategies", inputs).to_pylist():
        assert (
            round(results["default", reference["strategy"]].final_portfolio_value, 2)
            == reference["final_portfolio_value"]
        )

    complete_df = (
        run_reference_query("build_model_dataset", inputs).to_pandas().dropna()
    )
    portfolio_value = 0.0
    for quarter_return in complete_df.groupby("quarter").rolling_252d_return.mean() / 4:
        portfolio_value = portfolio_value * (1 + quarter_return) + 30_000
    means = (
        (complete_df.future_net_alpha > 0.0001).mean(),
        complete_df.rolling_sharpe.mean(),
        complete_df.net_alpha.mean() - 0.0001,
    )
    expected = (
        len(complete_df),
        complete_df.quarter.nunique(),
        *means,
        portfolio_value,
    )
    assert results["doubled", "ML Strategy"][2:-1] == pytest.approx(expected)
    assert (
        spark.read.parquet(f"{out}/scenarios/doubled/dataset/v*")
        .first()
        .settings.deposit
        == 30_000
    )


@pytest.mark.parametrize(
    "wrong",
    [{"window": 1}, {"window": 2.5}, {"top_percent": 0}, {"deposit": "1"}, {"fee": 0}],
)
def test_invalid_assumptions_fail_before_any_write(folders, out, wrong):
    with pytest.raises(InputError, match="Invalid assumptions"):
        scenarios.run_study_scenarios(*folders, scenarios={"good": {}, "bad": wrong})
    assert not out.exists()
