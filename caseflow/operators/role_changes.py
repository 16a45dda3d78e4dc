"""Validate and apply requests to move a role to another code or change its login.

The code is part of a role's key, and its leading digits determine the org. A move must therefore
stay within the org, target a code that the user does not already hold, and preserve all other fields.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.codes import GROUP_LEVEL, STAFF_PREFIXES, ancestor_node
from caseflow.operators.joins import join_lookup

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ACCEPTED = "accepted"

REQUEST_COLUMNS = ("change_id", "seid", "old_roid", "new_roid")


def _org_node(code_column: str) -> Column:
    return ancestor_node(F.col(code_column), GROUP_LEVEL)


def _filter_move_requests(changes: DataFrame) -> DataFrame:
    return changes.filter(F.col("new_roid").isNotNull()).select(*REQUEST_COLUMNS)


def reject_non_moves(changes: DataFrame) -> DataFrame:
    """Return requests with no new code, such as login-only changes, with ``verdict`` set to ``no_move``."""
    return changes.filter(F.col("new_roid").isNull()).select(
        *REQUEST_COLUMNS, F.lit("no_move").alias("verdict")
    )


def _org_rejection_reason(prefixes: Sequence[int]) -> Column:
    """Return the rejection reason based only on a request's old and new codes, or null if there is none."""
    old_org = _org_node("old_roid")
    new_org = _org_node("new_roid")
    return F.when(
        ~(old_org.isin(*prefixes) & new_org.isin(*prefixes)), "unknown_org"
    ).when(old_org != new_org, "org_change")


def validate_moves(
    roles: DataFrame, changes: DataFrame, prefixes: Sequence[int] = STAFF_PREFIXES
) -> DataFrame:
    """Validate each move request against the pre-batch state of ``roles`` and assign a ``verdict``.

    Invalid requests get the first applicable of ``no_role``, ``unknown_org``, ``org_change`` and
    ``taken``. A valid request is ``accepted`` unless an earlier valid request moves the same role or
    targets the same code, in which case it is a ``conflict``.
    """
    requests = _filter_move_requests(changes)
    for code_column in ("old_roid", "new_roid"):
        held_codes = roles.select(
            "seid", "roid", F.lit(True).alias(f"_holds_{code_column}")
        )
        requests = join_lookup(
            requests, held_codes, {"seid": F.col("seid"), "roid": F.col(code_column)}
        )
    rejection_reason = F.coalesce(
        F.when(F.col("_holds_old_roid").isNull(), "no_role"),
        _org_rejection_reason(prefixes),
        F.when(F.col("_holds_new_roid"), "taken"),
    )
    validated = requests.select(*REQUEST_COLUMNS, rejection_reason.alias("_fault"))
    valid_requests = validated.filter(F.col("_fault").isNull())
    # A valid request claims both its source and its target code, and must be the earliest claim on each.
    claims = valid_requests.select(
        "change_id",
        "seid",
        F.posexplode(F.array("old_roid", "new_roid")).alias("end", "code"),
    )
    first_claims = claims.groupBy("seid", "end", "code").agg(
        F.min("change_id").alias("change_id")
    )
    first_claim_counts = first_claims.groupBy("change_id").agg(
        F.count("*").alias("_wins")
    )
    verdict = F.coalesce(
        "_fault", F.when(F.col("_wins") == 2, ACCEPTED).otherwise("conflict")
    )
    return validated.join(first_claim_counts, "change_id", "left").select(
        *REQUEST_COLUMNS, verdict.alias("verdict")
    )


def rekey_assignments(roles: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Apply the moves accepted by :func:`validate_moves`, setting ``moved_from`` on each moved role."""
    moves = verdicts.filter(F.col("verdict") == ACCEPTED)
    moves = moves.select(
        "seid",
        F.col("old_roid").alias("roid"),
        F.col("old_roid").alias("moved_from"),
        "new_roid",
    )
    rekeyed = roles.join(moves, ["seid", "roid"], "left").withColumn(
        "roid", F.coalesce("new_roid", "roid")
    )
    return rekeyed.select(*roles.columns, "moved_from")


def update_logins(roles: DataFrame, changes: DataFrame) -> DataFrame:
    """Update each role with its latest requested login and add that request's ``change_id``.

    A role that was just moved also matches on its previous code, ``moved_from``.
    """
    if "moved_from" in roles.columns:
        code_mapping = roles.select(
            "seid", F.col("moved_from").alias("old_roid"), F.col("roid").alias("_now")
        )
        changes = join_lookup(changes, code_mapping, ["seid", "old_roid"])
        changes = changes.withColumn("old_roid", F.coalesce("_now", "old_roid"))
    latest_logins = (
        changes.filter(F.col("new_unix_login") != "")
        .groupBy("seid", F.col("old_roid").alias("roid"))
        .agg(
            F.max_by("new_unix_login", "change_id").alias("_login"),
            F.max("change_id").alias("change_id"),
        )
    )
    updated = roles.join(latest_logins, ["seid", "roid"], "left")
    return updated.withColumn("unix_login", F.coalesce("_login", "unix_login")).select(
        *roles.columns, "change_id"
    )


def validate_moves_sequentially(
    roles: DataFrame, changes: DataFrame, prefixes: Sequence[int] = STAFF_PREFIXES
) -> DataFrame:
    """Assign each move request a ``verdict`` that accounts for the effects of all earlier requests.

    For an accepted request, ``role`` is the moved role's original code in ``roles``.

    Most requests are order-independent: those that change org or keep the same code are rejected up
    front, and the only request for a user and org is validated against the stored roles. The rest depend
    on each other and must be processed sequentially. They are streamed from sorted partitions, so a task
    keeps state for only one user and org (at most 100 codes), regardless of the number of requests.
    """
    group_keys = ["seid", "org"]
    rejection_reason = F.coalesce(
        F.when(F.col("seid").isNull() | F.col("old_roid").isNull(), "no_role"),
        _org_rejection_reason(prefixes),
        F.when(F.col("old_roid") == F.col("new_roid"), "taken"),
    )
    requests = _filter_move_requests(changes).withColumn("verdict", rejection_reason)
    candidates = requests.filter(F.col("verdict").isNull()).withColumn(
        "org", _org_node("old_roid")
    )

    group_stats = candidates.groupBy(*group_keys).agg(
        F.min("change_id").alias("first_id"), F.count("*").alias("turns")
    )
    held_codes = roles.groupBy("seid", _org_node("roid").alias("org")).agg(
        F.collect_set("roid").alias("held")
    )
    candidates = join_lookup(
        candidates, group_stats.join(held_codes, group_keys), group_keys
    )

    holds_old, holds_new = (
        F.array_contains("held", F.col(code_column))
        for code_column in ("old_roid", "new_roid")
    )
    verdict = (
        F.when(holds_old & holds_new, "taken")
        .when(holds_old, ACCEPTED)
        .otherwise("no_role")
    )
    independent_results = candidates.filter(F.zeroifnull("turns") <= 1).select(
        *REQUEST_COLUMNS,
        verdict.alias("verdict"),
        F.when(verdict == ACCEPTED, F.col("old_roid")).alias("role"),
    )
    initial_codes = F.when(
        F.col("change_id") == F.col("first_id"), F.col("held")
    ).alias("held")
    sequential_results = (
        candidates.filter(F.col("turns") > 1)
        .select(*REQUEST_COLUMNS, "org", initial_codes)
        .repartition(*group_keys)
        .sortWithinPartitions(*group_keys, "change_id")
        .mapInArrow(
            _validate_request_batches,
            "change_id long, seid string, old_roid long, new_roid long, verdict string, role long",
        )
    )
    return independent_results.union(sequential_results).unionByName(
        requests.dropna(subset="verdict"), allowMissingColumns=True
    )


def _validate_request_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Validate sorted groups of requests. The first request in each group has the initial codes in ``held``."""
    no_role, taken = -2, -1
    original_by_current_code: dict[int, int] = {}

    def apply_move(
        initial_codes: list[int] | None, old_code: int, new_code: int
    ) -> int:
        nonlocal original_by_current_code
        if initial_codes:
            original_by_current_code = dict(zip(initial_codes, initial_codes))
        if old_code not in original_by_current_code:
            return no_role
        return (
            taken
            if new_code in original_by_current_code
            else original_by_current_code.setdefault(
                new_code, original_by_current_code.pop(old_code)
            )
        )

    for batch in batches:
        codes = (batch[name].to_numpy().tolist() for name in ("old_roid", "new_roid"))
        outcomes = np.fromiter(
            map(apply_move, batch["held"].to_pylist(), *codes), np.int64
        )
        verdicts = pa.array([ACCEPTED, "taken", "no_role"]).take(
            np.maximum(-outcomes, 0)
        )
        validated = batch.select(REQUEST_COLUMNS).append_column("verdict", verdicts)
        yield validated.append_column("role", pa.array(outcomes, mask=outcomes < 0))
