"""Tests that compare report output with hand-calculated results on a small synthetic dataset."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from caseflow.queries.catalog import REPORTS
from tests.odd_tables import SENTINEL_DATE, TODAY, write_tables
from tests.support import EARLIER, LATER, at_minute, rows_of

A = 21011000
B = 21011001
C = 22011000
STAFF = 85906201
JUNE = datetime(2025, 6, 20)
YEAR_AGO = datetime(2024, 6, 30)


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


TABLES = {
    "ent": table(
        "tinsid tin risk arisk totassd tinfs tintt assncff",
        (1, 11, 5, "a", Decimal(100), 1, 0, EARLIER),
        (2, 22, 5, "a", Decimal(900)),
        (3, 33),
    ),
    "ent_replica": table(
        "tin risk totassd tinfs tintt assncff",
        *[(11, 6, Decimal(101), 1, 0, EARLIER)] * 2,
    ),
    # For entity 1, the latest extract changes only the close date in org CP.
    "trantrail": table(
        "row_id tinsid org roid status segind extrdt assnro closedt proid",
        (1, 1, "CF", A, "O", "A", EARLIER, EARLIER, None, A),
        (2, 2, "CF", B, "O", "B", SENTINEL_DATE, LATER),
        (3, 1, "CP", C, "C", "B", EARLIER, None, EARLIER),
        (4, 1, "CP", C, "C", "B", TODAY, None, LATER),
        (5, 9, "SI", A, "X"),
    ),
    "entact": table(
        "actsid roid mft actdt amount extrdt",
        *[(1, A, 1, JUNE, Decimal(10))] * 2,
        (2, B, 1, YEAR_AGO, Decimal(5)),
        (3, A, 1, JUNE, None, TODAY),
        (None, A),
    ),
    "entmod": table(
        "emodsid status roid assndt", *[(1, "O", B, LATER)] * 2, (2, "C", B)
    ),
    "dialmod": table(
        "modsid mft rectype baldue", (1, 1, 5, Decimal(10)), (None, 1, 5, Decimal(7))
    ),
    "rule_lookups": [
        *table("fn tinsid num_value", ("statind", 1, 7)),
        *table(
            "fn tin tinfs tintt assncff assnro date_value",
            ("getassnque", 11, 1, 0, EARLIER, EARLIER, JUNE),
        ),
        *table(
            "fn tin tinfs tintt status proid roid date_value",
            ("assnpickdt", 11, 1, 0, "O", A, A, LATER + timedelta(hours=9)),
            ("assnpickdt", 11, 1, 0, "C", 0, B, JUNE),
            ("assnpickdt", 33, None, None, "P", 0, A, EARLIER),
        ),
    ],
    "entemp": table(
        "seid roid elevel eactive primary_roid",
        ("u1", A, 6, "A", "Y"),
        ("u1 ", STAFF, -2, "Y", "N"),
        ("u2", B, -2, "A", "Y"),
        ("u2", C, 8, "A", "Y"),
        ("u3", C, 0, "Y", "N"),
    ),
    "role_changes": table("change_id seid", (1, " u1")),
    "session_snaps": [
        {
            "inst_id": 1,
            "serial": 1,
            "sql_id": "q",
            "username": "app",
            "machine": "m",
            **row,
        }
        for row in table(
            "snap_time sid status blocking_session last_call_et wait_class client_identifier",
            *[(at_minute(0), 1, "INACTIVE", None, 300, "Idle")] * 2,
            (at_minute(0), 2, "ACTIVE", 1, 299),
            (at_minute(0), 3, "active", 2),
            *((at_minute(0), sid) for sid in range(4, 29)),
            (at_minute(5), 1, "ACTIVE", None, 2, None, "tagged"),
        )
    ],
    "batch_logs": [
        {
            "seq": minute,
            "ts": at_minute(minute),
            "pod": pod,
            "raw": f"dailyLogger - {message}",
        }
        for pod, minute, message in [
            ("Job-a", 0, "Clean File"),
            ("Job-a", 1, "ERROR in row 12"),
            ("Job-a", 2, "FINISHED LOADING ON x"),
            ("job-b", 10, "Clean File"),
            ("job-b", 11, "ERROR in row 7"),
            ("job-b", 12, "retried"),
            ("job-b", 16, "FINISHED LOADING ON x"),
        ]
    ],
}

EXPECTED_FULL_RESULTS = {
    "gated_lookups": [
        (1, A, "CF", 7, JUNE, LATER),
        (1, A, "CP", 0, None, None),
        (2, B, "CF", None, LATER, None),
        (3, A, None, 0, None, EARLIER),
    ],
    "activity_age_histogram": [(YEAR_AGO, 365, 1), (JUNE, 10, 2)],
    "snapshot_staleness": [(None, 1, 0, 0, 1), ("CP", 0, 1, 0, 1)],
    "status_version_diff": [(2, B, None, 1, None, "O", "P", 2, 1)],
    "orphan_reference_audit": [
        ("dialmod", None, 1),
        ("entact", None, 1),
        ("trantrail", 9, 1),
    ],
    "module_totals": [(False, 1, 7, 0, 0, 0), (True, 1, 10, 0, 0, 0)],
    "module_rollup": [(1, 1, 10, 0, 0, 0)],
    "replica_value_diff": [(1, 11, 1, 0, None, 2, "risk,totassd")] * 2,
    "trail_status_candidates": [
        (B, 1, 1, 2, 1, "O", A, SENTINEL_DATE, EARLIER, SENTINEL_DATE, EARLIER)
    ],
    "group_risk_worklist": [
        ("CF", 210110, 1, 2, B, "  5a", 900),
        ("CF", 210110, 2, 1, A, "  5a", 100),
    ],
    "open_cases_without_active_role": [(2, 2, "CF", B, LATER, 1, "inactive")],
    "role_scope_totals": [("u1", A, 6, 210110, 2, 1, 20), ("u2", C, 8, C, 0, 0, 0)],
    "current_roles": [("u1", A, 6, None, None), ("u2", C, 8, None, None)],
    "role_lookup": [("u1", A, 6, "A", "Y", None), ("u1 ", STAFF, -2, "Y", "N", None)],
    "role_conflicts": [("u2", 2, 1, 1, "stale_current"), ("u3", 1, 0, 0, "no_current")],
    "staff_mix_audit": [("u1", 2, 1, 1, 1, 1)],
    "mixed_role_classes": [
        ("u1", 2, 1, 1, 0, "canonical"),
        ("u2", 2, 0, 1, 1, "messy"),
    ],
    "mixed_role_details": [
        (
            "u1",
            2,
            1,
            1,
            "85906201 (ELEVEL=-2, EACTIVE=Y, PRIMARY=N); 21011000 (ELEVEL=6, EACTIVE=A, PRIMARY=Y)",
        ),
        (
            "u2",
            2,
            1,
            1,
            "21011001 (ELEVEL=-2, EACTIVE=A, PRIMARY=Y); 22011000 (ELEVEL=8, EACTIVE=A, PRIMARY=Y)",
        ),
    ],
    "session_fanout": [("q", "app", "m", None, 28, 1, 27, None, None)],
    "session_head_blockers": [
        (1, at_minute(0), 1, 2, 2, 1, "app", "m", None, "q", 300)
    ],
    "session_flood_stream": [(1, at_minute(0), "q", 28, 1, 1)],
    "log_error_signatures": [("ERROR in row #", 2, 2, at_minute(1), at_minute(11))],
    "log_daily_run_health": [("job", TODAY.date(), 2, 1, 2, 240, 360)],
}

# Long or wide reports are checked on a subset: (filter condition, selected columns, expected rows).
EXPECTED_PARTIAL_RESULTS = {
    "role_states": (
        "true",
        "seid role_state",
        [
            ("u1", "active"),
            ("u1 ", "deactivated"),
            ("u2", "active"),
            ("u2", "inconsistent"),
            ("u3", "other"),
        ],
    ),
    "hierarchy_level_totals": (
        "b_org = 'CF' OR elevel = 0",
        "*",
        [
            (None, 0, 0, 1, 1, 0, JUNE),
            *(
                ("CF", *node, 3, 2, 25, JUNE)
                for node in [(0, 0), (2, 21), (4, 2101), (6, 210110)]
            ),
            ("CF", 8, A, 2, 1, 20, JUNE),
            ("CF", 8, B, 1, 1, 5, YEAR_AGO),
            ("CP", 0, 0, 2, 1, 20, JUNE),
        ],
    ),
    "hierarchy_count_parity": (
        "org = 'CF' AND elevel = 8 OR elevel = 0",
        "*",
        [
            ("AD", 0, 0, 3, 0, False),
            ("CF", 0, 0, 3, 3, True),
            ("CF", 8, A, 3, 2, False),
            ("CF", 8, B, 0, 1, False),
            ("CP", 0, 0, 3, 2, False),
            ("SI", 0, 0, 3, 0, False),
        ],
    ),
    "cutover_drilldown": (
        "true",
        "param_id tinsid finding legacy_rows snapshot_rows legacy_status snapshot_status",
        [
            (1, 3, "only_legacy", 1, 0, "P", None),
            (2, 3, "only_legacy", 1, 0, "P", None),
            (5, 1, "only_legacy", 2, 0, "O", None),
            (5, 3, "only_legacy", 1, 0, "P", None),
        ],
    ),
    "module_snapshot_refresh": (
        "true",
        "tinsid tin m_status trail_row_id b_org trail_roid assnro assnfld",
        [
            *[(1, 11, "O", 1, "CF", A, EARLIER, SENTINEL_DATE)] * 2,
            (2, 22, "C", None, None, None, None, None),
        ],
    ),
}

EXPECTED = {
    **{name: ("true", "*", rows) for name, rows in EXPECTED_FULL_RESULTS.items()},
    **EXPECTED_PARTIAL_RESULTS,
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, Future]:
    """Return a future for each report under test. Reports run concurrently because query planning dominates runtime."""
    data_dir = tmp_path_factory.mktemp("example")
    write_tables(data_dir, TABLES)

    def run_report(name: str) -> list[tuple]:
        condition, columns, _ = EXPECTED[name]
        return rows_of(
            REPORTS[name](spark, str(data_dir)).filter(condition), *columns.split()
        )

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_report, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_calculated_result(results, name):
    assert results[name].result() == EXPECTED[name][2]
