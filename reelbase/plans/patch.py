"""A table change, expressed as keys to delete and rows to insert."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelbase.plans.joins import lookup, salted_lookup, split_by_keys
from reelbase.sources.inputs import cast_to_schema

Split = tuple[DataFrame, DataFrame]


@dataclass(frozen=True)
class Patch:
    """Deletes the rows whose key is in ``remove``, then inserts the rows of ``add``.

    The columns of ``remove`` form the join key. An insert sets only ``add``, a delete only
    ``remove``, and an update both. ``repeats`` indicates that the table may contain duplicate rows.
    ``split`` is the result of :func:`~reelbase.plans.joins.split_by_keys` on the full stored table,
    covering at least the keys of ``remove``, if it was already computed to build the patch.
    """

    add: DataFrame | None = None
    remove: DataFrame | None = None
    repeats: bool = False
    split: Split | None = None

    def apply(self, df: DataFrame, split: Split | None = None) -> DataFrame:
        """Return ``df`` with the patch applied. A ``split`` of exactly these rows saves a scan."""
        if self.remove is not None:
            join_fn = salted_lookup if self.repeats else lookup
            candidates_df, unaffected_df = split or split_by_keys(df, self.remove)
            retained_df = join_fn(
                candidates_df, self.remove, self.remove.columns, "left_anti"
            )
            retained_df = retained_df.select(*df.columns)
            df = (
                retained_df
                if unaffected_df is None
                else unaffected_df.union(retained_df)
            )
        return df if self.add is None else df.union(cast_to_schema(self.add, df.schema))
