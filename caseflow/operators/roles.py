"""Audits of user role assignments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.codes import STAFF_PREFIXES
from caseflow.operators.joins import join_lookup
from caseflow.operators.ordered import (
    SLICE,
    collect_sorted,
    running,
    slice_large_groups,
    sum_before,
)

# The level that marks a role as deactivated, and placeholder IDs that do not belong to real users.
DEACTIVATED_LEVEL = -2
PLACEHOLDER_USERS = ("88888", "99999")

# Format strings for role list items, filled with roid, elevel, eactive and primary_roid.
LONG_ITEM_FORMAT = "%s (ELEVEL=%s, EACTIVE=%s, PRIMARY=%s)"
SHORT_ITEM_FORMAT = "%s (E=%s,A=%s,P=%s)"
ITEM_SEPARATOR = "; "

_ITEM_ORDER = ("_no_level", "elevel", "roid", "_item")


def is_deactivated() -> Column:
    """Return whether a role's level marks it as deactivated."""
    return F.col("elevel") == DEACTIVATED_LEVEL


def is_active() -> Column:
    """Return whether a role's level grants visibility into the hierarchy."""
    return F.col("elevel") >= 0


def _is_flagged_current() -> Column:
    return (F.col("eactive") == "A") & (F.col("primary_roid") == "Y")


def _is_current() -> Column:
    return _is_flagged_current() & (F.col("elevel") > DEACTIVATED_LEVEL)


def filter_user_roles(
    roles: DataFrame, exclude: Sequence[str] = PLACEHOLDER_USERS
) -> DataFrame:
    """Return the roles of real users, trimming ``seid`` so that padded IDs resolve to the same user."""
    return roles.withColumn("seid", F.trim("seid")).filter(
        ~F.col("seid").isin("", *exclude)
    )


def role_lookup(roles: DataFrame, users: DataFrame) -> DataFrame:
    """Return the roles of the users in ``users.seid``, ignoring padding, sorted by user, level and code."""
    user_ids = (
        users.select(F.trim("seid").alias("seid"))
        .filter(F.col("seid") != "")
        .distinct()
    )
    matched_roles = join_lookup(roles, user_ids, {"seid": F.trim("seid")}, "left_semi")
    return matched_roles.orderBy(F.trim("seid"), F.asc_nulls_last("elevel"), "roid")


def filter_current_roles(roles: DataFrame) -> DataFrame:
    """Return the roles that are in use, primary and not deactivated, without deduplicating by user."""
    return roles.filter(_is_current())


def role_state(roles: DataFrame) -> DataFrame:
    """Add ``role_state``, which indicates whether a role's flags are consistent with its level."""
    active_flag = F.col("eactive")
    primary_flag = F.col("primary_roid")
    state = (
        F.when(
            is_deactivated() & (active_flag == "Y") & (primary_flag == "N"),
            "deactivated",
        )
        .when(is_active() & _is_flagged_current(), "active")
        .when(
            is_deactivated() & ((active_flag == "A") | (primary_flag == "Y")),
            "inconsistent",
        )
        .otherwise("other")
    )
    return roles.withColumn("role_state", state)


def role_conflicts(
    roles: DataFrame, exclude: Sequence[str] = PLACEHOLDER_USERS
) -> DataFrame:
    """Return users with zero or multiple current roles, or with a deactivated role still flagged as current."""
    by_user = filter_user_roles(roles, exclude).groupBy("seid")
    counts = by_user.agg(
        F.count("*").alias("total_roles"),
        F.count_if(_is_current()).alias("current_roles"),
        F.count_if(_is_flagged_current() & is_deactivated()).alias("stale_roles"),
    )
    problem = (
        F.when(F.col("stale_roles") > 0, "stale_current")
        .when(F.col("current_roles") == 0, "no_current")
        .when(F.col("current_roles") > 1, "several_current")
    )
    return counts.withColumn("problem", problem).dropna(subset="problem")


def _find_users_with_all_role_types(
    roles: DataFrame, exclude: Sequence[str], **extra_predicates: Column
) -> DataFrame:
    """Count each user's roles by type (deactivated, active and any extras) and keep users who have every type."""
    predicates = {
        "deactivated_count": is_deactivated(),
        "active_count": is_active(),
        **extra_predicates,
    }
    counts = (
        F.count_if(predicate).alias(name) for name, predicate in predicates.items()
    )
    users = (
        filter_user_roles(roles, exclude)
        .groupBy("seid")
        .agg(F.count("*").alias("total_roles"), *counts)
    )
    return users.filter(F.least(*predicates) > 0)


def _sort_by_role_count(users: DataFrame) -> DataFrame:
    return users.orderBy(F.desc("total_roles"), "seid")


def mixed_role_audit(
    roles: DataFrame, exclude: Sequence[str] = PLACEHOLDER_USERS
) -> DataFrame:
    """Return users with both a deactivated and an active role, sorted by role count descending."""
    return _sort_by_role_count(_find_users_with_all_role_types(roles, exclude))


def audit_mixed_prefixes(
    roles: DataFrame,
    prefix: int = STAFF_PREFIXES[0],
    exclude: Sequence[str] = PLACEHOLDER_USERS,
) -> DataFrame:
    """Return the users from :func:`mixed_role_audit` who have codes both with and without ``prefix``."""
    is_staff = F.col("roid").cast("string").startswith(str(prefix))
    return _sort_by_role_count(
        _find_users_with_all_role_types(
            roles, exclude, staff_count=is_staff, non_staff_count=~is_staff
        )
    )


def mixed_role_classes(
    roles: DataFrame, exclude: Sequence[str] = PLACEHOLDER_USERS
) -> DataFrame:
    """Return the users from :func:`mixed_role_audit` with role counts by :func:`role_state` and a ``user_class``.

    Users with any inconsistent role are ``messy``. Otherwise, those with both a consistent active role and
    a consistent deactivated role are ``canonical``, which makes them clean test cases for the role display.
    """
    states = {
        "proper_deactivated": "deactivated",
        "proper_active": "active",
        "inconsistent_roles": "inconsistent",
    }
    users = (
        role_state(filter_user_roles(roles, exclude))
        .groupBy("seid")
        .agg(
            F.count("*").alias("total_roles"),
            *(
                F.count_if(F.col("role_state") == state).alias(name)
                for name, state in states.items()
            ),
            (F.bool_or(is_deactivated()) & F.bool_or(is_active())).alias("mixed"),
        )
    )
    user_class = (
        F.when(F.col("inconsistent_roles") > 0, "messy")
        .when(F.least("proper_deactivated", "proper_active") > 0, "canonical")
        .otherwise("other")
    )
    return users.filter("mixed").drop("mixed").withColumn("user_class", user_class)


def _slice_role_items(
    roles: DataFrame, exclude: Sequence[str], item_format: str
) -> DataFrame:
    item_columns = ("roid", "elevel", "eactive", "primary_roid")
    item = F.format_string(
        item_format,
        *(F.coalesce(F.col(name).cast("string"), F.lit("")) for name in item_columns),
    )
    items = filter_user_roles(roles, exclude).withColumns(
        {"_item": item, "_no_level": F.col("elevel").isNull()}
    )
    return slice_large_groups(
        items.select("seid", *_ITEM_ORDER), ["seid"], _ITEM_ORDER[:-1]
    )


def build_role_list(
    roles: DataFrame, exclude: Sequence[str] = PLACEHOLDER_USERS
) -> DataFrame:
    """Return :func:`mixed_role_audit` plus ``role_details``, listing all of a user's roles by level and code.

    Long lists are sorted and concatenated in slices, but the result is still a single string. If an
    account may have more roles than fit in one value, use :func:`build_bounded_role_list`.
    """
    users = _find_users_with_all_role_types(roles, exclude)
    items = join_lookup(
        _slice_role_items(roles, exclude, LONG_ITEM_FORMAT), users, ["seid"], "inner"
    )
    by_slice = items.groupBy(*users.columns, SLICE)
    partial_lists = by_slice.agg(
        F.array_join(collect_sorted("_item", _ITEM_ORDER[:-1]), ITEM_SEPARATOR).alias(
            "_text"
        )
    )
    details = F.array_join(collect_sorted("_text", [SLICE]), ITEM_SEPARATOR)
    return _sort_by_role_count(
        partial_lists.groupBy(*users.columns).agg(details.alias("role_details"))
    )


def build_bounded_role_list(
    roles: DataFrame, max_bytes: int = 4000, exclude: Sequence[str] = PLACEHOLDER_USERS
) -> DataFrame:
    """Like :func:`build_role_list`, but use the short item format and truncate to ``max_bytes``.

    A truncated list keeps as many complete items as fit, followed by ``...(N)``, where N is the number
    of omitted items. Items beyond the limit are never collected.
    """
    users = _find_users_with_all_role_types(roles, exclude)
    item_bytes = F.octet_length("_item")
    separator_bytes = len(ITEM_SEPARATOR)
    items = running(
        _slice_role_items(roles, exclude, SHORT_ITEM_FORMAT),
        ["seid"],
        _ITEM_ORDER,
        _items_before=sum_before(F.lit(1)),
        _bytes_before=sum_before(item_bytes + separator_bytes),
    )
    cumulative_bytes = F.col("_bytes_before") + item_bytes
    items = join_lookup(
        items.filter(cumulative_bytes <= max_bytes), users, ["seid"], "inner"
    )

    def truncation_suffix(shown_count: Column) -> Column:
        return F.concat(F.lit("...("), F.col("total_roles") - shown_count, F.lit(")"))

    bytes_with_suffix = (
        cumulative_bytes
        + separator_bytes
        + F.octet_length(truncation_suffix(F.col("_items_before") + 1))
    )
    role_lists = items.groupBy("seid").agg(
        collect_sorted("_item", ["_items_before"]).alias("_items"),
        F.count_if(bytes_with_suffix <= max_bytes).alias("_shown"),
    )
    shown_count = F.zeroifnull("_shown")
    details = F.when(
        F.size("_items") == F.col("total_roles"), F.concat_ws(ITEM_SEPARATOR, "_items")
    ).otherwise(
        F.concat_ws(
            ITEM_SEPARATOR,
            F.slice("_items", 1, shown_count),
            truncation_suffix(shown_count),
        )
    )
    with_details = users.join(role_lists, "seid", "left").select(
        *users.columns, details.alias("role_details")
    )
    return _sort_by_role_count(with_details)
