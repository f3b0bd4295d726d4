"""Shared logic for bulk changes: ordering, outcomes, inserts and deletes.

A change operator takes the database and a table of changes, each with a unique ``change_id`` and a
``changed_at`` timestamp, and returns an :class:`Effect`. The effect is equivalent to applying the
changes sequentially, where a rejected change does not stop later ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from reelbase.operators.constraints import PRIMARY_KEYS, Rules, first_violated_rule
from reelbase.operators.database import Database
from reelbase.plans.joins import with_match_flag, rows_not_in
from reelbase.plans.patch import Patch
from reelbase.plans.rows import first_per_key, union_all
from reelbase.sources.inputs import cast_to_schema
from reelbase.sources.scratch import materialise

ORDER = ("changed_at", "change_id")


@dataclass(frozen=True)
class Effect:
    """The result of a batch of changes.

    ``outcomes`` has the schema returned by :func:`outcomes`, ``patches`` holds each table's patch,
    and ``log`` holds pending audit entries in the format of :mod:`reelbase.operators.audit`.
    """

    outcomes: DataFrame
    patches: dict[str, Patch] = field(default_factory=dict)
    log: DataFrame | None = None

    @staticmethod
    def together(effects: Sequence["Effect"]) -> "Effect":
        """Combine effects that modify different tables."""
        patches = {
            name: patch for effect in effects for name, patch in effect.patches.items()
        }
        if len(patches) < sum(len(effect.patches) for effect in effects):
            raise ValueError(
                "Effects on the same table must be applied one after the other."
            )
        logs = [effect.log for effect in effects if effect.log is not None]
        all_outcomes = union_all(effect.outcomes for effect in effects)
        return Effect(all_outcomes, patches, union_all(logs) if logs else None)


def outcomes(
    changes: DataFrame,
    table: str | None,
    subject_column: str | None,
    outcome: Column,
    reason: Column | None = None,
    matched_rows: Column | None = None,
) -> DataFrame:
    """Build an outcome record for each change to a table.

    ``subject_column`` holds the id that a change targets. ``reason`` is set only for rejected
    changes, and ``matched_rows`` only where one change can match multiple rows.
    """
    return changes.select(
        "change_id",
        lit(table).cast("string").alias("table_name"),
        (col(subject_column) if subject_column else lit(None))
        .cast("string")
        .alias("subject"),
        outcome.alias("outcome"),
        lit(reason).cast("string").alias("reason"),
        lit(matched_rows).cast("bigint").alias("matched_rows"),
    )


def refuse_unknown_actions(db: Database, changes: DataFrame) -> Effect:
    """Reject changes whose action no operator handles, leaving the database unchanged."""
    return Effect(outcomes(changes, None, None, lit("invalid"), lit("unknown_action")))


def insert_ignore(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = (),
    *,
    narrowed: bool = False,
) -> DataFrame:
    """Return the ``incoming`` rows whose key is not in ``existing``, deduplicated by key.

    For duplicate keys, the first row by ``order_by`` is kept. Set ``narrowed`` if ``existing`` is
    already pre-filtered to approximately the keys of ``incoming``.
    """
    is_key_only = set(incoming.columns) == set(key)
    deduplicated = (
        incoming.distinct() if is_key_only else first_per_key(incoming, key, order_by)
    )
    return rows_not_in(deduplicated, existing, key, narrowed=narrowed)


def insert_rows(
    db: Database, table: str, changes: DataFrame, rules: Rules
) -> tuple[Effect, DataFrame]:
    """Insert one row per change, and return the effect and the changes that were inserted.

    A change that violates one of ``rules`` is ``invalid`` and does not reserve its key. A change
    whose key already exists or was inserted earlier is a ``duplicate``.
    """
    key = PRIMARY_KEYS[table]
    violated_rule = first_violated_rule(rules)
    valid = changes.filter(violated_rule.isNull())
    existing = db.rows_for(table, valid.select(*key))
    inserted = materialise(insert_ignore(existing, valid, key, ORDER, narrowed=True))

    flagged = with_match_flag(changes, inserted, ["change_id"], "inserted", unique=True)
    outcome = (
        when(violated_rule.isNotNull(), "invalid")
        .when(col("inserted"), "inserted")
        .otherwise("duplicate")
    )
    reason = coalesce(violated_rule, when(~col("inserted"), "duplicate_key"))
    patch = Patch(add=cast_to_schema(inserted, existing.schema))
    return (
        Effect(outcomes(flagged, table, key[0], outcome, reason), {table: patch}),
        inserted,
    )


def delete_rows(db: Database, table: str, changes: DataFrame) -> Effect:
    """Delete by primary key. A null or unknown key, or a repeated delete, is ``not_found``."""
    key = list(PRIMARY_KEYS[table])
    first_attempts = first_per_key(changes.select(*key, *ORDER), key, ORDER)
    candidates = db.rows_for(table, changes.select(*key)).select(*key)
    deleted = materialise(first_attempts.join(candidates, key))
    flagged = with_match_flag(changes, deleted, ["change_id"], "deleted", unique=True)
    outcome = when(col("deleted"), "deleted").otherwise("not_found")
    patch = Patch(remove=deleted.select(*key))
    return Effect(outcomes(flagged, table, key[0], outcome), {table: patch})
