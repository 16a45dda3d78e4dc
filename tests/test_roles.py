"""Tests for role audits and role changes, using hand-computed results."""

from __future__ import annotations

import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from caseflow.operators import role_changes, roles
from caseflow.operators.role_changes import validate_moves, validate_moves_sequentially
from caseflow.plans.role_updates import RoleStore
from tests.support import collect_column, frame, rows_of, values

FIRST, SECOND, THIRD, FOURTH = range(85906201, 85906205)
OTHER_ORG_ROID = 85916201


def held(spark, *roids: int):
    return frame(
        spark,
        "entemp",
        *(
            {"seid": "u", "roid": roid, "elevel": 4, "title": f"was {roid}"}
            for roid in roids
        ),
    )


def make_role_changes(spark, *moves: tuple[int | None, int | None]):
    columns = ("change_id", "seid", "old_roid", "new_roid")
    return frame(
        spark,
        "role_changes",
        *(
            dict(zip(columns, (change_id, "u", *move)))
            for change_id, move in enumerate(moves)
        ),
    )


def test_mixed_role_audit_trims_user_ids_and_excludes_placeholders(spark):
    user_levels = [
        ("u1 ", -2),
        ("u1", 0),
        ("u1", -1),
        ("  ", -2),
        ("  ", 0),
        ("88888", -2),
        ("88888", 0),
        ("u2", 0),
    ]
    rows = (
        {"seid": seid, "roid": roid, "elevel": level}
        for roid, (seid, level) in enumerate(user_levels)
    )
    assert rows_of(roles.mixed_role_audit(frame(spark, "entemp", *rows))) == [
        ("u1", 3, 1, 1)
    ]


@pytest.mark.parametrize(
    ("max_bytes", "details"),
    [
        (46, "1 (E=-2,A=é,P=); 2 (E=0,A=,P=); 3 (E=0,A=,P=)"),
        (45, "1 (E=-2,A=é,P=); 2 (E=0,A=,P=); ...(1)"),
        (39, "1 (E=-2,A=é,P=); 2 (E=0,A=,P=); ...(1)"),
        (38, "1 (E=-2,A=é,P=); ...(2)"),
        (10, "...(3)"),
    ],
)
def test_bounded_role_list_truncates_at_item_boundaries_by_byte_length(
    spark, max_bytes, details
):
    rows = [
        {"roid": 3, "elevel": 0},
        {"roid": 1, "elevel": -2, "eactive": "é"},
        {"roid": 2, "elevel": 0},
    ]
    assignments = frame(spark, "entemp", *({"seid": "u", **row} for row in rows))
    assert collect_column(
        roles.build_bounded_role_list(assignments, max_bytes), "role_details"
    ) == [details]


def test_batch_validation_uses_initial_roles_and_sequential_validation_uses_updated_roles(
    spark,
):
    verdicts_by_move = {
        (FOURTH, THIRD): ("no_role", "no_role"),
        (None, THIRD): ("no_role", "no_role"),
        (FIRST, 21011000): ("unknown_org", "unknown_org"),
        (FIRST, OTHER_ORG_ROID): ("org_change", "org_change"),
        (FIRST, FIRST): ("taken", "taken"),
        (FIRST, THIRD): ("accepted", "accepted"),
        (FIRST, FOURTH): ("conflict", "no_role"),
        (SECOND, THIRD): ("conflict", "taken"),
        (SECOND, FIRST): ("taken", "accepted"),
        (THIRD, SECOND): ("no_role", "accepted"),
    }
    initial_roles = held(spark, FIRST, SECOND)
    changes = make_role_changes(spark, *verdicts_by_move, (FIRST, None))
    batch_verdicts = collect_column(
        validate_moves(initial_roles, changes).orderBy("change_id"), "verdict"
    )
    sequential_verdicts = collect_column(
        validate_moves_sequentially(initial_roles, changes).orderBy("change_id"),
        "verdict",
    )
    assert list(zip(batch_verdicts, sequential_verdicts)) == list(
        verdicts_by_move.values()
    )


def test_sequential_validation_handles_skewed_request_counts(spark):
    alternating_moves = spark.range(30_001).selectExpr(
        "id AS change_id",
        "'u' AS seid",
        f"{FIRST} + id % 2 AS old_roid",
        f"{SECOND} - id % 2 AS new_roid",
    )
    single_moves = [
        (-1, "u", OTHER_ORG_ROID, OTHER_ORG_ROID + 1),
        (-2, "nobody", FIRST, SECOND),
    ]
    changes = alternating_moves.union(
        values(spark, alternating_moves.schema.toDDL(), *single_moves)
    )
    verdict_counts = (
        validate_moves_sequentially(held(spark, SECOND, OTHER_ORG_ROID), changes)
        .groupBy("verdict", "role")
        .count()
    )
    assert rows_of(verdict_counts) == [
        ("accepted", SECOND, 30_000),
        ("accepted", OTHER_ORG_ROID, 1),
        ("no_role", None, 2),
    ]


def test_executor_function_unpickles_without_caseflow_installed():
    script = "import pickle, sys; sys.modules['caseflow'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(role_changes._validate_request_batches),
        check=True,
    )


def test_rekey_preserves_all_fields_and_failed_batch_leaves_roles_unchanged(
    spark, tmp_path
):
    store = RoleStore(spark, str(tmp_path))
    store.rekey(
        held(spark, FIRST, SECOND),
        make_role_changes(
            spark, (FIRST, THIRD), (SECOND, OTHER_ORG_ROID), (SECOND, None)
        ),
    )
    expected = [(SECOND, 4, f"was {SECOND}", None), (THIRD, 4, f"was {FIRST}", FIRST)]
    assert (
        rows_of(store.roles.read(), "roid", "elevel", "title", "moved_from") == expected
    )
    assert rows_of(store.rejected.read(), "change_id", "verdict") == [
        (1, "org_change"),
        (2, "no_move"),
    ]

    failing_df = store.roles.read().withColumn(
        "title", F.raise_error("the job stops here").cast("string")
    )
    with pytest.raises(PySparkException):
        store.rekey(failing_df, make_role_changes(spark, (THIRD, FOURTH)))
    assert (
        rows_of(store.roles.read(), "roid", "elevel", "title", "moved_from") == expected
    )
    store.rekey(store.roles.read(), make_role_changes(spark, (THIRD, FOURTH)))
    assert rows_of(store.roles.read(), "roid", "moved_from") == [
        (SECOND, None),
        (FOURTH, THIRD),
    ]


def test_update_logins_applies_latest_login_and_is_idempotent(spark, tmp_path):
    logins = enumerate(["old", "new", "", None])
    changes = frame(
        spark,
        "role_changes",
        *(
            {
                "change_id": change_id,
                "seid": "u",
                "old_roid": FIRST,
                "new_unix_login": login,
            }
            for change_id, login in logins
        ),
    )
    store = RoleStore(spark, str(tmp_path))
    store.update_logins(held(spark, FIRST, SECOND), changes)
    first_result = store.roles.read()
    store.update_logins(first_result, changes)
    assert rows_of(first_result, "roid", "unix_login", "change_id") == [
        (FIRST, "new", 1),
        (SECOND, None, None),
    ]
    assert rows_of(store.roles.read()) == rows_of(first_result)
