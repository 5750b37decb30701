"""Run pipeline stages so that a restart repeats only those that are incomplete or stale."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feeworth.errors import InputError
from feeworth.operators.balance import broadcast_if_small
from feeworth.operators.changes import diff_rows
from feeworth.session import materialize
from feeworth.sources.tables import Table
from feeworth.sources.versions import VersionedFolder
from feeworth.workspace import Workspace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline step that writes its `outputs` from the raw `inputs` and the outputs of upstream stages."""

    name: str
    run: Callable[[Workspace], object]
    inputs: tuple[str, ...] = ()
    outputs: tuple[str, ...] = ()
    settings: str = ""


def run_stages(
    workspace: Workspace, stages: Sequence[Stage], named: str | None = None
) -> None:
    """Run all incomplete or stale stages. If `named` is given, force that stage to run and stop after it.

    Each stage writes a completion marker that fingerprints its inputs, outputs, settings and the upstream
    stage's marker. If any of these changes, the stage and all downstream stages run again.
    """
    stage_names = [stage.name for stage in stages]
    if named is not None and named not in stage_names:
        raise InputError(
            f"There is no stage {named!r}; choose from {', '.join(stage_names)}."
        )

    upstream_version = 0
    for stage in stages[: stage_names.index(named) + 1] if named else stages:
        if _is_up_to_date(workspace, stage, upstream_version) and stage.name != named:
            log.info("Stage %s is up to date.", stage.name)
        else:
            log.info("Running stage %s.", stage.name)
            stage.run(workspace)
            _write_completion_marker(workspace, stage, upstream_version)
        upstream_version = _completion_markers(workspace, stage).current().number


def mark_first_stage_complete(workspace: Workspace, first_stage: Stage) -> None:
    """Mark the first stage complete after another job has written its outputs, so that only downstream stages rerun."""
    if not _is_up_to_date(workspace, first_stage, 0):
        _write_completion_marker(workspace, first_stage, 0)


def source_digests_table(workspace: Workspace, table: Table) -> Table:
    """Return the table that stores, per scheme, a `digest` of all the source data used to build its rows in `table`."""
    return workspace.table(
        f"sources/{table.versions.root.rpartition('/')[2]}",
        "schemecode BIGINT, digest BIGINT",
    )


def rebuild_changed_schemes(
    workspace: Workspace,
    table: Table,
    source_digests: DataFrame,
    input_df: DataFrame,
    build_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Overwrite the table with `build_fn(input_df)`, recomputing only schemes whose digest in `source_digests` changed."""
    digests_table = source_digests_table(workspace, table)
    source_digests = materialize(source_digests)
    latest_version = table.versions.latest()
    if latest_version and digests_table.is_tagged(str(latest_version.number)):
        changed_schemes = broadcast_if_small(
            diff_rows(digests_table.read(), source_digests, ["schemecode"]).select(
                "schemecode"
            )
        )
        unchanged_rows = table.read().join(changed_schemes, "schemecode", "left_anti")
        result = table.replace(
            unchanged_rows.unionByName(
                build_fn(input_df.join(changed_schemes, "schemecode", "left_semi"))
            )
        )
    else:
        result = table.replace(build_fn(input_df))
    digests_table.replace(source_digests, tag=str(table.versions.current().number))
    return result


def _completion_markers(workspace: Workspace, stage: Stage) -> VersionedFolder:
    return workspace.versions(f"receipts/{stage.name}")


def _is_up_to_date(workspace: Workspace, stage: Stage, upstream_version: int) -> bool:
    fingerprint = _stage_fingerprint(workspace, stage, upstream_version)
    marker = _completion_markers(workspace, stage).latest()
    return marker is not None and marker.tag == fingerprint


def _write_completion_marker(
    workspace: Workspace, stage: Stage, upstream_version: int
) -> None:
    _completion_markers(workspace, stage).publish(
        lambda folder: None,
        "receipt",
        _stage_fingerprint(workspace, stage, upstream_version),
    )


def _stage_fingerprint(
    workspace: Workspace, stage: Stage, upstream_version: int
) -> str:
    output_versions = [
        version.number
        for name in stage.outputs
        if (version := workspace.versions(name).latest())
    ]
    return workspace.fingerprint(
        stage.inputs, f"{upstream_version} {output_versions} {stage.settings}"
    )
