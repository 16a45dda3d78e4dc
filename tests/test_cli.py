"""Tests for the CLI commands invoked by a scheduler."""

from __future__ import annotations

import shlex
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from caseflow.cli import main
from caseflow.queries.catalog import REPORTS
from caseflow.sources.stored import StoredTable
from tests.support import (
    assert_same_rows,
    append_input_file,
    get_reference_sql,
    rows_of,
    run_duckdb_sql,
    settings,
)

NARROW_VIEW_ARGS = "--balance-cutoff 2024-03-31 --columns tinsid roid aroid mft period actdt tdacnt tdicnt naicscd b_org"
REQUEST_ARGS = "--org CF --elevel 2 --level-value 21 --days 730 --now 2025-06-30T12:00"
DAILY_LOADER_ARGS = """--origin index_name=kube_test cluster_name=north namespace=cases container_name=loader
    --pod-prefix loader-daily --term dailyLogger"""

# Standard report name -> (command that produces it, target subfolder containing its table or export).
COMMANDS = {
    "role_conflicts": ("report --name role_conflicts --format parquet", "current"),
    "count_parity": ("report --name count_parity --format parquet", "current"),
    "activity_live_query": (
        f"query-activities {NARROW_VIEW_ARGS} {REQUEST_ARGS} --format parquet",
        "current",
    ),
    "entity_snapshot_refresh": ("refresh-entities --balance-cutoff 2024-03-31", ""),
    "cohort_trail_dump": (
        "dump-cohort --status 0 --codes 26133700 26133799 --format parquet",
        "current",
    ),
    "extract_trail_upsert": ("upsert-dumps", "latest"),
    "role_rekey": ("rekey-roles", "roles"),
    "role_login_update": ("update-logins", "roles"),
    "log_failed_runs": (
        f"search-runs {DAILY_LOADER_ARGS} --now 2025-06-30 --days-back 1 --format parquet",
        "current",
    ),
    "session_statement_lookup": ("find-sessions --format parquet", "current"),
    "module_snapshot_refresh": ("refresh-modules", ""),
    "activity_view_stream": (f"follow-activities {NARROW_VIEW_ARGS}", "view"),
    "role_rekey_stream": ("follow-role-moves", "roles"),
    "latest_trail_stream": ("follow-trail", "latest"),
    "module_rollup_stream": ("follow-balances --balance-cutoff 2024-03-31", "rollup"),
    "session_flood_stream": ("follow-sessions", "alerts"),
    "log_stalled_runs_stream": ("follow-log --find stalls --log-ended", "findings"),
}


def run(command: str) -> int:
    return main(shlex.split(command))


def assert_matches_report(df: DataFrame, folder: str, report_name: str) -> None:
    """Assert that ``df`` matches the result of a report's reference SQL on their common columns."""
    expected = run_duckdb_sql(folder, get_reference_sql(REPORTS[report_name]))
    common_columns = [
        column for column in expected.column_names if column in df.columns
    ]
    assert len(common_columns) > 2
    assert_same_rows(df.select(*common_columns), expected.select(common_columns))


@pytest.fixture(scope="module")
def outcomes(spark, odd_folder, tmp_path_factory) -> tuple[Path, dict[str, Future]]:
    """Run all commands concurrently and return the output root and an exit code future per report.

    Each command writes to a subfolder named after its report.
    """
    output_root = tmp_path_factory.mktemp("targets")
    with ThreadPoolExecutor(6) as pool:
        return output_root, {
            report: pool.submit(
                run, f"{command} --tables {odd_folder} --target {output_root / report}"
            )
            for report, (command, _) in COMMANDS.items()
        }


@pytest.mark.parametrize("report", COMMANDS)
def test_command_with_standard_parameters_matches_report(
    spark, odd_folder, outcomes, report
):
    output_root, futures = outcomes
    assert futures[report].result() == 0
    path = output_root / report / COMMANDS[report][1]
    df = (
        spark.read.parquet(str(path))
        if path.name == "current"
        else StoredTable(spark, str(path)).read()
    )
    assert_matches_report(df, odd_folder, report)


def test_org_reload_and_merge_produce_same_rows(spark, odd_folder, tmp_path):
    run(
        f"reload-orgs --orgs CF --tables {odd_folder} --target {tmp_path}/loaded {NARROW_VIEW_ARGS}"
    )
    run(
        f"merge-activities --org CF --tables {odd_folder} --target {tmp_path}/merged {NARROW_VIEW_ARGS}"
    )
    loaded_df, merged_df = (
        StoredTable(spark, f"{tmp_path}/{name}").read() for name in ("loaded", "merged")
    )
    assert_same_rows(loaded_df.drop("scope_org"), merged_df.drop("action"))


def test_rekeys_and_login_updates_are_cumulative_and_idempotent(spark, tmp_path):
    first_roid, second_roid, third_roid = range(85906201, 85906204)
    append_input_file(tmp_path, "entemp", [{"seid": "u", "roid": first_roid}])
    changes = [
        {"old_roid": first_roid, "new_roid": second_roid, "new_unix_login": "new"},
        {"old_roid": second_roid, "new_roid": third_roid},
    ]
    append_input_file(
        tmp_path,
        "role_changes",
        [
            {"change_id": change_id, "seid": "u", **change}
            for change_id, change in enumerate(changes)
        ],
    )
    roles_table = StoredTable(spark, f"{tmp_path}/out/roles")
    for _ in range(2):
        for command in ("rekey-roles", "update-logins"):
            run(f"{command} --tables {tmp_path} --target {tmp_path}/out")
        assert rows_of(roles_table.read(), "roid", "unix_login") == [
            (second_roid, "new")
        ]
    append_input_file(
        tmp_path, "role_changes", [{"change_id": 2, "seid": "u", **changes[1]}]
    )
    run(f"rekey-roles --tables {tmp_path} --target {tmp_path}/out")
    assert rows_of(roles_table.read(), "roid", "unix_login") == [(third_roid, "new")]


def test_view_published_without_time_statistics_supports_joins_with_cbo(
    spark, odd_folder, tmp_path
):
    publish_args = "--table-name by_cost --no-time-statistics"
    run(
        f"publish-activities {publish_args} --tables {odd_folder} --target {tmp_path} {NARROW_VIEW_ARGS}"
    )
    query = """SELECT count(*) FROM by_cost a JOIN by_cost b USING (tinsid)
        WHERE a.b_org = 'CF' AND b.b_org = 'AD' AND a.actdt >= TIMESTAMP_NTZ '2025-01-01'"""
    rows_without_cbo = rows_of(spark.sql(query))
    with settings(spark, {"spark.sql.cbo.enabled": "true"}):
        assert rows_of(spark.sql(query)) == rows_without_cbo != [(0,)]


def test_find_stuck_sessions_uses_given_threshold(spark, tmp_path):
    append_input_file(
        tmp_path,
        "session_snaps",
        [{"sid": seconds, "last_call_et": seconds} for seconds in (59, 60)],
    )
    run(
        f"find-stuck-sessions --stuck-after 60 --tables {tmp_path} --target {tmp_path}/out --format json"
    )
    assert rows_of(spark.read.json(f"{tmp_path}/out/current"), "sid") == [(60,)]


def test_batch_and_streaming_dump_loads_produce_same_rows(spark, tmp_path):
    # Synthetic dump line.
    line = "1,2,O,01/02/2024,,,,CF"
    landing_dir = tmp_path / "landing"
    append_input_file(
        tmp_path, "trail_extract", [{"line_id": 1, "file_name": "a.csv", "line": line}]
    )
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text(line)
    run(f"load-dumps --tables {tmp_path} --target {tmp_path}/loaded")
    run(f"follow-dumps --landing {landing_dir} --target {tmp_path}/followed")
    batch_df, streamed_df = (
        StoredTable(spark, f"{tmp_path}/{name}/typed").read()
        for name in ("loaded", "followed")
    )
    assert streamed_df.count() == 1
    assert_same_rows(batch_df.drop("line_id"), streamed_df)


def test_rescoring_reproduces_predictions_and_supersedes_previous_export(
    spark, odd_folder, tmp_path, capsys
):
    assert run(f"train-backfill --tables {odd_folder} --target {tmp_path}/trained") == 0
    for _ in range(2):
        model_arg = f"--model {tmp_path}/trained/model"
        run(
            f"score-backfill --tables {odd_folder} {model_arg} --target {tmp_path}/scored --format parquet"
        )
    run(f"list-superseded --target {tmp_path}/scored")
    first_export, second_export, superseded = capsys.readouterr().out.splitlines()
    assert first_export == second_export != superseded
    assert_same_rows(
        spark.read.parquet(second_export),
        StoredTable(spark, f"{tmp_path}/trained/proposals").read(),
    )


def test_training_fails_without_labelled_rows(spark, tmp_path):
    append_input_file(tmp_path, "ent", [{"tinsid": 1}])
    assert run(f"train-backfill --tables {tmp_path} --target {tmp_path}/trained") == 1


def test_refreshed_snapshot_can_be_exported_and_validated(
    spark, odd_folder, tmp_path, capsys
):
    snapshot_dir = tmp_path / "snapshot"
    export_dir = tmp_path / "export"
    params_file = tmp_path / "sets.csv"
    run(
        f"refresh-activities --tables {odd_folder} --target {snapshot_dir} {NARROW_VIEW_ARGS} status assnro"
    )
    run(
        f"export-activities --snapshot {snapshot_dir} --target {export_dir} {REQUEST_ARGS} --columns tinsid roid tdacnt"
    )
    exported_df = spark.read.csv(
        f"{export_dir}/current", "tinsid long, roid long, tdacnt int", header=True
    )
    assert_matches_report(exported_df, odd_folder, "activity_snapshot_slice")

    check_command = f"check-cutover --tables {odd_folder} --snapshot {snapshot_dir} --parameter-sets {params_file} --now 2025-06-30"
    passing_params = "param_id,org,elevel,level_value,days\n1,AD,2,19,0\n"
    params_file.write_text(passing_params)
    assert run(check_command) == 0
    params_file.write_text(passing_params + "2,CF,0,0,730\n")
    assert run(f"{check_command} --findings {tmp_path}/findings --format json") == 1
    assert set(
        rows_of(spark.read.json(f"{tmp_path}/findings/current"), "param_id", "finding")
    ) == {(2, "only_legacy")}
    assert "passed=False" in capsys.readouterr().out.splitlines()[-1]


def test_out_of_range_elevel_is_usage_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        run("export-activities --snapshot a --target b --org CF --days 1 --elevel 9")
    assert "--elevel" in capsys.readouterr().err
