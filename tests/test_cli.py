"""Tests for the command-line interface."""

from __future__ import annotations

from pathlib import Path

import pytest

from feeworth import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_help_and_readme_describe_every_command():
    usage = cli.build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [
        name
        for name in cli.discover_commands()
        if name not in usage or f"`{name}`" not in readme
    ] == []


def test_analysis_output_is_written_under_command_name(
    spark, small_dir, tmp_path, capsys
):
    cli.main(
        ["universe_filter_funnel", "--input", small_dir, "--output", str(tmp_path)]
    )
    stdout = capsys.readouterr().out
    assert "no_payout" in stdout
    assert f"current {tmp_path}/universe_filter_funnel/v000001.parquet" in stdout
    assert spark.read.parquet(f"{tmp_path}/universe_filter_funnel/*").count() == 7


def test_options_are_passed_to_job(small_dir, tmp_path):
    cli.main(
        [
            "run_commission_study",
            "--input",
            small_dir,
            "--output",
            str(tmp_path),
            "--stage",
            "universe",
        ]
    )
    assert [path.name for path in tmp_path.glob("receipts/*")] == ["universe"]


def test_assumptions_are_applied_to_dataset(spark, small_dir, tmp_path):
    assumptions = '{"expense_gap": 0.02, "require_future": true}'
    cli.main(
        [
            "build_model_dataset",
            "--input",
            small_dir,
            "--output",
            str(tmp_path),
            "--assumptions",
            assumptions,
        ]
    )
    output_df = spark.read.csv(f"{tmp_path}/model_dataset/v*", header=True)
    assert {
        (row.expense_gap, row.future_net_alpha is None) for row in output_df.collect()
    } == {("0.02", False)}


def test_missing_input_exits_with_clear_error_message(tmp_path):
    with pytest.raises(SystemExit, match="Input saved_trees is missing"):
        cli.main(
            ["explain_saved_model", "--input", str(tmp_path), "--output", str(tmp_path)]
        )
