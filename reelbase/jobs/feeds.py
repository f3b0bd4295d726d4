"""Apply change feeds to a warehouse with exactly-once semantics.

The ``change_outcomes`` table records the outcome of every change. It is committed atomically with
the modified tables, the audit log and the ``refused_changes`` quarantine table. A change is thus
applied, logged and recorded together or not at all, and later runs skip recorded changes.

Late-arriving changes are replayed in order using :mod:`reelbase.jobs.history`. The resulting
tables, outcomes and quarantine match those of a single run, and replaced outcomes move to
``superseded_outcomes``. The audit log is append-only: missing entries are added, and the entry for
an insert is retained even if a late change undoes that insert.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct, to_json

from reelbase.jobs.history import ReplaySpec, KeyMappings, Operator, get_affected_keys
from reelbase.jobs.stored import ensure_database_loaded
from reelbase.operators import audit
from reelbase.operators.changes import Effect
from reelbase.operators.constraints import ConstraintViolation, require_keys
from reelbase.operators.database import Database, DatabaseSubset, TableProvider
from reelbase.plans.joins import filter_by_keys, rows_not_in
from reelbase.plans.parallel import run_concurrently
from reelbase.plans.patch import Patch
from reelbase.plans.rows import union_all
from reelbase.schemas import CHANGE_OUTCOMES_SCHEMA, INPUT_SCHEMAS
from reelbase.sources.inputs import Inputs, empty_table
from reelbase.sources.scratch import materialise, scratch_scope
from reelbase.storage.warehouse import Warehouse

OUTCOMES = "change_outcomes"
QUARANTINE = "refused_changes"
LOG = "audit_log"
SUPERSEDED_TABLE = "superseded_outcomes"


@dataclass(frozen=True)
class FeedStep:
    """Routes changes in ``feed`` that match ``actions`` to ``operator``, which uses ``tables``.

    Setting ``other_actions`` inverts the action filter. An order-independent step does not need
    ``history`` and may instead identify the affected rows through ``keys``, which has the same
    format as ``ReplaySpec.keys``.
    """

    feed: str
    actions: tuple[str, ...]
    operator: Operator
    tables: tuple[str, ...] = ()
    history: ReplaySpec | None = None
    other_actions: bool = False
    keys: KeyMappings = field(default_factory=dict)

    def changes(self, feeds: TableProvider) -> DataFrame:
        """Return this step's deduplicated changes. Rows sharing a ``change_id`` are identical."""
        matches_action = col("action").isin(*self.actions)
        return (
            feeds[self.feed]
            .filter(~matches_action if self.other_actions else matches_action)
            .distinct()
        )

    def excerpt(self, warehouse: Warehouse, changes_df: DataFrame) -> DatabaseSubset:
        """Return the subset of stored rows that the changes can affect."""
        keys = self.history.keys if self.history else self.keys
        return DatabaseSubset(
            warehouse,
            {table: get_affected_keys(changes_df, keys[table]) for table in keys},
        )

    def outcomes(self, warehouse: Warehouse) -> DataFrame:
        """Return the recorded outcomes for this step's feed."""
        outcomes_df = warehouse.table_or_empty(OUTCOMES, CHANGE_OUTCOMES_SCHEMA)
        return outcomes_df.filter(col("feed") == self.feed).drop("feed")


def load_required_tables(
    inputs: Inputs, warehouse: Warehouse, steps: Sequence[FeedStep]
) -> Database:
    """Load any tables required by the steps that are missing from the warehouse.

    A new audit log is seeded from the input directory's ``audit_log``, if present.
    """
    tables = {table for step in steps for table in step.tables}

    def init_audit_log() -> None:
        if LOG in tables and LOG not in warehouse:
            log_df = (
                inputs[LOG]
                if LOG in inputs
                else empty_table(warehouse.spark, INPUT_SCHEMAS[LOG])
            )
            warehouse.commit({LOG: log_df}, check=require_keys)

    loaders = init_audit_log, lambda: ensure_database_loaded(
        inputs, warehouse, tables - {LOG}
    )
    run_concurrently(warehouse.spark, loaders, lambda loader: loader())
    return Database(warehouse)


def apply_feeds(
    inputs: Inputs, warehouse: Warehouse, steps: Sequence[FeedStep]
) -> None:
    """Apply the pending changes of all steps in one validated commit.

    Tables with only inserts are appended to; tables with deletes are rewritten.
    """
    load_required_tables(inputs, warehouse, steps)
    with scratch_scope(warehouse.spark):
        updates = compute_pending_changes(inputs, warehouse, steps)
        if not updates:
            return
        patches_with_deletes = {
            name: update
            for name, update in updates.items()
            if isinstance(update, Patch) and update.remove is not None
        }

        def validate_commit(staged_tables: dict[str, DataFrame]) -> None:
            if LOG in staged_tables:
                max_log_id = audit.max_log_id(warehouse.newest_rows(LOG))
                staged_tables[LOG] = staged_tables[LOG].filter(
                    col("log_id") > max_log_id
                )
            require_keys(staged_tables)
            for name, patch in patches_with_deletes.items():
                if patch.add is None:
                    _validate_deletes(name, staged_tables[name], patch)

        rewritten_tables = {
            name: patch.apply(warehouse[name], patch.split)
            for name, patch in patches_with_deletes.items()
        }
        warehouse.commit(updates | rewritten_tables, check=validate_commit)


def compute_pending_changes(
    feeds: TableProvider, warehouse: Warehouse, steps: Sequence[FeedStep]
) -> dict[str, DataFrame | Patch]:
    """Compute table updates for unprocessed changes. No two steps may modify the same table."""
    results = run_concurrently(
        warehouse.spark, steps, lambda step: _run(step, feeds, warehouse)
    )
    results = [result for result in results if result]
    if not results:
        return {}
    combined_effect = Effect.together([result.effect for result in results])
    updates = combined_effect.patches | {
        name: update for result in results for name, update in result.tables.items()
    }

    superseded_keys_df = None
    if superseded_dfs := [
        result.superseded for result in results if result.superseded is not None
    ]:
        updates[SUPERSEDED_TABLE] = Patch(add=union_all(superseded_dfs))
        superseded_keys_df = union_all(superseded_dfs).select("feed", "change_id")
    updates[OUTCOMES] = Patch(add=combined_effect.outcomes, remove=superseded_keys_df)
    rejected_df = union_all(
        _build_rejected_changes(result.changes, result.effect) for result in results
    )
    updates[QUARANTINE] = Patch(add=rejected_df, remove=superseded_keys_df)
    if combined_effect.log is not None:
        updates[LOG] = Patch(
            add=audit.assign_log_ids(combined_effect.log, warehouse.newest_rows(LOG))
        )
    return updates


@dataclass(frozen=True)
class _StepResult:
    """A step's applied ``changes``, their ``effect`` and any additional updates to commit."""

    changes: DataFrame
    effect: Effect
    tables: dict[str, DataFrame | Patch]
    superseded: DataFrame | None = None


def _run(
    step: FeedStep, feeds: TableProvider, warehouse: Warehouse
) -> _StepResult | None:
    def add_feed_column(df: DataFrame) -> DataFrame:
        return df.select(lit(step.feed).alias("feed"), "*")

    changes_df = step.changes(feeds)
    replay_spec = step.history
    if OUTCOMES in warehouse:
        changes_df = rows_not_in(changes_df, step.outcomes(warehouse), ["change_id"])
    changes_df = materialise(changes_df)
    if OUTCOMES in warehouse and changes_df.isEmpty():
        return None
    db = step.excerpt(warehouse, changes_df)
    history_patches = (
        replay_spec.records(warehouse, changes_df, db) if replay_spec else {}
    )
    replay_df = replay_spec.overtaken(warehouse, changes_df) if replay_spec else None
    if replay_df is None:
        effect = step.operator(db, changes_df)
        patches = {
            name: replace(patch, split=db.splits.get(name))
            for name, patch in effect.patches.items()
        }
        return _StepResult(
            changes_df,
            Effect(add_feed_column(effect.outcomes), patches, effect.log),
            history_patches,
        )

    db, changes_df = replay_spec.rewound(warehouse, replay_df), changes_df.unionByName(
        replay_df
    )
    effect = replay_spec.replay(db, changes_df)
    replayed_tables = {
        name: patch.apply(db[name]) for name, patch in effect.patches.items()
    }
    replay_keys_df = add_feed_column(replay_df.select("change_id"))
    superseded_df = materialise(filter_by_keys(warehouse[OUTCOMES], replay_keys_df))
    log_df = None
    if effect.log is not None and LOG in warehouse:
        # Skip changes that had the same outcome in any earlier run, as they are already logged.
        archived_df = filter_by_keys(
            warehouse.table_or_empty(SUPERSEDED_TABLE, CHANGE_OUTCOMES_SCHEMA),
            replay_keys_df,
        )
        logged_df = effect.outcomes.join(
            archived_df.union(superseded_df), ["change_id", "outcome"], "left_semi"
        )
        log_df = effect.log.join(logged_df, "change_id", "left_anti")
    effect = replace(effect, outcomes=add_feed_column(effect.outcomes), log=log_df)
    return _StepResult(
        changes_df, effect, history_patches | replayed_tables, superseded_df
    )


def _validate_deletes(name: str, df: DataFrame, patch: Patch) -> None:
    if not filter_by_keys(
        df, patch.remove, repeats=patch.repeats, sparse=True
    ).isEmpty():
        raise ConstraintViolation(f"{name} still holds rows that were deleted.")


def _build_rejected_changes(changes_df: DataFrame, effect: Effect) -> DataFrame:
    """Build quarantine rows for rejected changes, including each full change record as JSON."""
    rejected_df = effect.outcomes.filter(isnotnull("reason")).join(
        changes_df, "change_id"
    )
    json_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    change_json = to_json(struct(*changes_df.columns), json_options).alias("change")
    return rejected_df.select("feed", "change_id", "table_name", "reason", change_json)
