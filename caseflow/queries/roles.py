"""User role audits and role update jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators import roles
from caseflow.operators.role_changes import validate_moves
from caseflow.plans.role_updates import RoleStore
from caseflow.session import new_work_dir
from caseflow.sources.tables import read_table, stream_table
from caseflow.streaming.roles import RekeyStream

_ROLE = ("seid", "roid", "elevel")
_FLAGS = ("eactive", "primary_roid")


def _read_roles_and_changes(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "entemp"), read_table(
        spark, folder, "role_changes"
    )


def current_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Return roles that are flagged as active and primary and are not deactivated."""
    return roles.filter_current_roles(read_table(spark, folder, "entemp")).select(
        *_ROLE, "podcd", "title"
    )


def role_states(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each role as active, deactivated, inconsistent or other."""
    return roles.role_state(read_table(spark, folder, "entemp")).select(
        *_ROLE, *_FLAGS, "role_state"
    )


def role_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return all roles of the users referenced by a change request."""
    return roles.role_lookup(*_read_roles_and_changes(spark, folder)).select(
        *_ROLE, *_FLAGS, "podcd"
    )


def role_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find users with zero or multiple current roles, or with a deactivated role still flagged as current."""
    return roles.role_conflicts(read_table(spark, folder, "entemp"))


def mixed_role_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find users who have both a deactivated and an active role."""
    return roles.mixed_role_audit(read_table(spark, folder, "entemp"))


def mixed_role_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify mixed-role users as ``canonical``, ``messy`` or ``other`` based on their role flags."""
    return roles.mixed_role_classes(read_table(spark, folder, "entemp"))


def staff_mix_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find mixed-role users who have both a staff and a non-staff role."""
    return roles.audit_mixed_prefixes(read_table(spark, folder, "entemp"))


def mixed_role_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return each mixed-role user with a list of all their roles and flags."""
    return roles.build_role_list(read_table(spark, folder, "entemp"))


def mixed_role_details_bounded(spark: SparkSession, folder: str) -> DataFrame:
    """Return each mixed-role user with a role list truncated to 4,000 bytes and a count of omitted roles."""
    return roles.build_bounded_role_list(read_table(spark, folder, "entemp"))


def role_rekey_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each rekey request, reporting either acceptance or the rejection reason."""
    return validate_moves(*_read_roles_and_changes(spark, folder))


def role_rekey(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the rekey requests in a single batch and return the stored roles."""
    store = RoleStore(spark, new_work_dir(spark, "roles"))
    store.rekey(*_read_roles_and_changes(spark, folder))
    return store.roles.read()


def role_login_update(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the latest login update for each role and return the stored roles."""
    store = RoleStore(spark, new_work_dir(spark, "roles"))
    store.update_logins(*_read_roles_and_changes(spark, folder))
    return store.roles.read()


def role_rekey_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stream of rekey requests sequentially and return the stored roles."""
    job = RekeyStream(spark, new_work_dir(spark, "role-moves"))
    job.start_from(read_table(spark, folder, "entemp"))
    job.catch_up(stream_table(spark, folder, "role_changes"))
    return job.roles.read()
