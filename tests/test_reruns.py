"""Tests that a rerun after input files are modified, added or deleted matches a run into an empty output folder."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest
from feeworth.jobs import feed, publishing, scoring
from feeworth.sources.arrivals import COMPARE_CONTENT_CONF, compute_folder_digest
from feeworth.workspace import Workspace
from tests import awkward_tables
from tests.helpers import assert_same_rows, write_files

HEADER = "schemecode,date,nav\n"


def replace_in_file(path: Path, old: str, new: str) -> None:
    text = path.read_text()
    assert old in text and len(old) == len(new)
    path.write_text(text.replace(old, new))


@pytest.fixture
def inputs(awkward_dir, tmp_path) -> Path:
    """Copy the edge-case inputs, with the benchmark as a CSV in a nested folder and a close of 5,000 on 2021-09-30."""
    input_dir = Path(
        shutil.copytree(
            awkward_dir,
            tmp_path / "in",
            ignore=shutil.ignore_patterns("index_quotes.*"),
        )
    )
    closes = awkward_tables.random_walk(99, start=5_000.0) | {"2021-09-30": 5_000.0}
    write_files(
        input_dir,
        {
            "index_quotes/a/b.csv": "Date,Close\n"
            + "".join(f"{date},{closes[date]}\n" for date in closes)
        },
    )
    return input_dir


def restate_benchmark(input_dir: Path) -> None:
    replace_in_file(
        input_dir / "index_quotes/a/b.csv", "2021-09-30,5000.0", "2021-09-30,4000.0"
    )


def test_folder_digest_detects_file_changes_and_optionally_compares_content(
    spark, tmp_path
):
    write_files(tmp_path, {"a/b/c.csv": "110", "d.csv": "1"})
    nested_file = tmp_path / "a/b/c.csv"
    digests = [compute_folder_digest(spark, str(tmp_path))]
    for apply_change in (
        lambda: replace_in_file(nested_file, "110", "011"),
        lambda: (tmp_path / "d.csv").rename(tmp_path / "e.csv"),
    ):
        assert compute_folder_digest(spark, str(tmp_path)) == digests[-1]
        apply_change()
        digests.append(compute_folder_digest(spark, str(tmp_path)))

    spark.conf.set(COMPARE_CONTENT_CONF, "true")
    try:
        original_stat = nested_file.stat()
        digests.append(compute_folder_digest(spark, str(tmp_path)))
        replace_in_file(nested_file, "011", "101")
        os.utime(nested_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
        digests.append(compute_folder_digest(spark, str(tmp_path)))
    finally:
        spark.conf.unset(COMPARE_CONTENT_CONF)
    assert len(set(digests)) == 5


def test_same_size_correction_propagates_to_stored_and_published_outputs(
    spark, inputs, tmp_path
):
    def run_jobs(output_name: str) -> list:
        job_args = spark, str(inputs), str(tmp_path / output_name)
        refreshed_df = feed.refresh_store(Workspace(*job_args)).read(
            feed.DATASET_LAYOUT
        )
        output_dfs = [
            refreshed_df,
            scoring.score_with_saved_model(*job_args),
            publishing.publish_study_outputs(*job_args),
        ]
        return [df.toArrow() for df in output_dfs]

    original_outputs = run_jobs("out")
    restate_benchmark(inputs)
    for original, rerun, fresh in zip(
        original_outputs, run_jobs("out"), run_jobs("fresh"), strict=True
    ):
        assert_same_rows(rerun, fresh)
        with pytest.raises(AssertionError):
            assert_same_rows(rerun, original)
