"""Jobs that apply a batch of change requests to the roles and store the result atomically."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators.role_changes import (
    ACCEPTED,
    validate_moves,
    reject_non_moves,
    rekey_assignments,
    update_logins,
)
from caseflow.session import materialize
from caseflow.sources.stored import StoredTable


class RoleStore:
    """Stores the ``roles`` table and the ``rejected`` requests from the last batch of moves.

    The roles to update are passed as an argument and may come from ``roles.read()``. The roles
    table is written last, so an interrupted job leaves it intact.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.roles = StoredTable(spark, f"{target}/roles")
        self.rejected = StoredTable(spark, f"{target}/rejected")

    def rekey(
        self,
        roles_df: DataFrame,
        changes: DataFrame,
        notes: Mapping[str, str] | None = None,
    ) -> None:
        """Store ``roles_df`` with the valid moves applied, and all other requests with their rejection reason."""
        roles_df = roles_df.drop("moved_from")
        validated_moves = materialize(
            validate_moves(roles_df, changes), "move-verdicts"
        )
        self.rejected.replace(
            validated_moves.filter(F.col("verdict") != ACCEPTED).union(
                reject_non_moves(changes)
            )
        )
        self.roles.replace(rekey_assignments(roles_df, validated_moves), notes=notes)

    def update_logins(
        self,
        roles_df: DataFrame,
        changes: DataFrame,
        notes: Mapping[str, str] | None = None,
    ) -> None:
        """Store ``roles_df`` with the latest requested login applied to each role."""
        self.roles.replace(
            update_logins(roles_df.drop("change_id"), changes), notes=notes
        )

    def catch_up_moves(self, initial_roles: DataFrame, changes: DataFrame) -> None:
        """Run :meth:`rekey` on unprocessed requests, using ``initial_roles`` if no roles are stored yet."""
        self._catch_up(self.rekey, "last_move", initial_roles, changes)

    def catch_up_logins(self, initial_roles: DataFrame, changes: DataFrame) -> None:
        """Run :meth:`update_logins` on unprocessed requests, using ``initial_roles`` if no roles are stored yet."""
        self._catch_up(self.update_logins, "last_login", initial_roles, changes)

    def _catch_up(
        self,
        job: Callable[..., None],
        offset_key: str,
        initial_roles: DataFrame,
        changes: DataFrame,
    ) -> None:
        """Run ``job`` on the requests after its stored offset (the last processed ``change_id``).

        Offsets are committed with the roles, so neither job reprocesses requests or undoes the other's changes.
        """
        metadata = self.roles.notes()
        if offset_key in metadata:
            changes = changes.filter(F.col("change_id") > int(metadata[offset_key]))
        max_id = changes.agg(F.max("change_id")).first()[0]
        if max_id is not None:
            job(
                self.roles.read() if self.roles.exists() else initial_roles,
                changes,
                {**metadata, offset_key: str(max_id)},
            )
        elif not self.roles.exists():
            job(initial_roles, changes)
