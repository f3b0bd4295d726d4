"""Change history used to replay late-arriving changes in the correct order.

``history/NAME`` stores every applied change, and ``originals/TABLE`` stores a snapshot of each
key's rows before its first change. When a new change predates one already applied to the same
entity, only that entity is restored from its snapshot and all of its changes are replayed.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from reelbase.operators.changes import ORDER, Effect
from reelbase.operators.constraints import PRIMARY_KEYS
from reelbase.operators.database import Database, DatabaseSubset
from reelbase.plans.joins import filter_by_keys, rows_not_in
from reelbase.plans.patch import Patch
from reelbase.sources.scratch import materialise
from reelbase.storage.warehouse import Warehouse

Operator = Callable[[Database, DataFrame], Effect]
KeyMappings = Mapping[str, Mapping[str, str]]


def get_affected_keys(
    changes_df: DataFrame, key_mapping: Mapping[str, str]
) -> DataFrame:
    """Return the distinct affected keys. ``key_mapping`` maps key columns to change columns."""
    return changes_df.select(*key_mapping.values()).toDF(*key_mapping).distinct()


@dataclass(frozen=True)
class ReplaySpec:
    """Replay configuration for changes that must be applied in order per entity.

    ``subject`` is the entity key column, and ``replay`` applies any combination of the changes.
    ``keys`` maps each target table's key columns to the corresponding change feed columns.
    """

    name: str
    subject: str
    replay: Operator
    keys: KeyMappings

    def overtaken(
        self, warehouse: Warehouse, changes_df: DataFrame
    ) -> DataFrame | None:
        """Return previously applied changes for entities with a late-arriving change, or None."""
        if self._table not in warehouse:
            return None
        applied_df = materialise(
            filter_by_keys(warehouse[self._table], changes_df.select(self.subject))
        )
        last_applied_df = applied_df.groupBy(self.subject).agg(
            F.max(struct(*ORDER)).alias("last_applied")
        )
        first_new_df = changes_df.groupBy(self.subject).agg(
            F.min(struct(*ORDER)).alias("first_new")
        )
        late_df = first_new_df.join(last_applied_df, self.subject).filter(
            col("first_new") < col("last_applied")
        )
        replay_df = materialise(
            filter_by_keys(applied_df, late_df.select(self.subject))
        )
        return None if replay_df.isEmpty() else replay_df

    def rewound(self, warehouse: Warehouse, applied_df: DataFrame) -> Database:
        """Return a view of the database with the changes in ``applied_df`` rolled back."""
        patches = {}
        for table in self.keys:
            keys_df = self._keys_in(table, applied_df)
            allow_duplicates = table not in PRIMARY_KEYS
            originals_df = filter_by_keys(
                warehouse[f"originals/{table}"], keys_df, repeats=allow_duplicates
            )
            patches[table] = Patch(
                add=originals_df, remove=keys_df, repeats=allow_duplicates
            )
        return Database(warehouse).patched(patches)

    def records(
        self, warehouse: Warehouse, changes_df: DataFrame, db: DatabaseSubset
    ) -> dict[str, Patch]:
        """Build the history and snapshot patches to commit along with new changes to ``db``."""
        patches = {self._table: Patch(add=changes_df)}
        for table in self.keys:
            keys_df = self._keys_in(table, changes_df)
            allow_duplicates = table not in PRIMARY_KEYS
            if self._table in warehouse:
                existing_keys_df = warehouse[self._table].select(
                    *self.keys[table].values()
                )
                keys_df = rows_not_in(
                    keys_df, existing_keys_df.toDF(*keys_df.columns), keys_df.columns
                )
            needs_key_filter = self._table in warehouse or table in db.splits
            table_df = db[table]
            originals_df = (
                filter_by_keys(table_df, keys_df, repeats=allow_duplicates)
                if needs_key_filter
                else table_df
            )
            patches[f"originals/{table}"] = Patch(add=originals_df)
        return patches

    @property
    def _table(self) -> str:
        return f"history/{self.name}"

    def _keys_in(self, table: str, changes_df: DataFrame) -> DataFrame:
        return get_affected_keys(changes_df, self.keys[table])
