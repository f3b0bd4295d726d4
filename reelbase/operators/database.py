"""The reports' read interface to the normalised database, whether stored or derived on the fly."""

import threading
from collections.abc import Callable, Mapping
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from reelbase.operators import normalise
from reelbase.operators.normalise import CATEGORY_NAMES
from reelbase.plans.blocks import Blocks, plan_blocks
from reelbase.plans.joins import (
    plan_fan_out_grids,
    fits_broadcast,
    lookup,
    filter_by_keys,
    split_by_keys,
)
from reelbase.plans.patch import Patch, Split
from reelbase.sources.scratch import materialise

Join = Callable[[DataFrame, DataFrame, str, str], DataFrame]

# Reports run concurrently, so later callers wait for the cached grids instead of recomputing them.
_grid_planning_lock = threading.Lock()


class TableProvider(Protocol):
    """Provides tables by name, such as a dict, an input folder or a warehouse."""

    def __getitem__(self, name: str) -> DataFrame: ...


def count_rows(tables: TableProvider, name: str) -> int:
    """Return a table's row count. Warehouse tables are counted without a scan."""
    return (
        tables.row_count(name) if hasattr(tables, "row_count") else tables[name].count()
    )


class Database:
    """Provides the twelve normalised tables by name, each as a snapshot taken on first access."""

    def __init__(self, tables: TableProvider):
        self._tables = tables
        self._known: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._known:
            self._known[name] = self._load(name)
        return self._known[name]

    def movies(self, *columns: str) -> DataFrame:
        """Return the id and the given columns of every movie."""
        return self["imdb_movies"].select("movie_id", *columns)

    def nominations(self, *columns: str) -> DataFrame:
        """Return the given nomination columns, joining the category names if requested."""
        nominations = self["nominations"]
        if any(name in CATEGORY_NAMES for name in columns):
            nominations = lookup(nominations, self["categories"], "category_id")
        return nominations.select(*columns)

    def tags(self, *columns: str) -> DataFrame:
        """Return the movie id of every movie-genre link, with ``genre_id``, ``genre`` or both."""
        movie_genres = lookup(self["movie_genres"], self["genres"], "genre_id")
        return movie_genres.select("movie_id", *columns)

    def unused_categories(self) -> DataFrame:
        """Return both name columns of the categories that no nomination references."""
        used_ids = self["nominations"].select("category_id").distinct()
        return (
            self["categories"]
            .join(used_ids, "category_id", "left_anti")
            .select(*CATEGORY_NAMES)
        )

    def people(self, role: str) -> DataFrame:
        """Return the ``directors`` or ``stars`` table."""
        return self[f"{role}s"]

    def with_names(self, credits: DataFrame, role: str) -> DataFrame:
        """Inner join ``credits`` to directors or stars, adding their names in column ``role``."""
        return lookup(credits, self.people(role), f"{role}_id")

    def credits(self, role: str) -> DataFrame:
        """Return the ``movie_directors`` or ``movie_stars`` table."""
        return self[f"movie_{role}s"]

    def winning_movies(self) -> DataFrame:
        """Return the distinct film ids of the winning nominations, as ``movie_id``."""
        wins = self.nominations("filmid", "winner").filter(
            col("winner") & isnotnull("filmid")
        )
        return wins.select("filmid").distinct().withColumnRenamed("filmid", "movie_id")

    def per_movie(
        self, transform: Callable[["Database", Join], DataFrame]
    ) -> DataFrame:
        """Run a transform that only combines rows with the same movie or film id.

        The transform receives the database and a join function for those ids, whose right side
        must be unique on the join key. A database partitioned by id passes a shuffle-free join.
        """

        def join(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
            if how == "left_semi":
                left = self.narrowed(left, right.select(key))
            return lookup(left, right, key, how)

        return transform(self, join)

    def narrowed(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Pre-filter ``df`` by ``keys`` to reduce a join's shuffle. May keep false positives."""
        return split_by_keys(df, keys)[0]

    def computed_once(self, keys: DataFrame) -> DataFrame:
        """Materialise expensive ``keys`` if both :meth:`narrowed` and the next join will read them."""
        return keys if fits_broadcast(keys) else materialise(keys)

    def film_grids(self) -> DataFrame | None:
        """Return the fan-out grids for hot film ids, shared by all film-nomination joins."""
        with _grid_planning_lock:
            return self._film_grids

    def rows_for(
        self, name: str, keys: DataFrame, *, repeats: bool = False
    ) -> DataFrame:
        """Return the rows of a table whose key is in ``keys``, possibly with false positives."""
        return filter_by_keys(self[name], keys, repeats=repeats, sparse=True)

    def blocks(self, link_table: str) -> Blocks | None:
        """Plan blocks for joining and sorting a link table, or return ``None`` if they won't help."""
        return plan_blocks(self[link_table], count_rows(self._tables, link_table))

    def patched(self, patches: Mapping[str, Patch]) -> "Database":
        """Return a view of the database with ``patches`` applied. Nothing is written."""
        patched_db = Database(self)
        patched_db._known = {
            name: patch.apply(self[name]) for name, patch in patches.items()
        }
        return patched_db

    @cached_property
    def _film_grids(self) -> DataFrame | None:
        return plan_fan_out_grids(self["films"], self.nominations("filmid"), "filmid")

    def _load(self, name: str) -> DataFrame:
        return self._tables[name]


class DatabaseSubset(Database):
    """The subset of a database that a batch of changes can affect.

    Each table in ``keys`` is scanned once and filtered to those keys. If the keys are too large to
    broadcast, false positives may remain, and ``splits`` holds the selected and remaining rows.
    """

    def __init__(self, tables: TableProvider, keys: Mapping[str, DataFrame]):
        super().__init__(tables)
        self._keys = keys
        self.splits: dict[str, Split] = {}
        for name, table_keys in keys.items():
            selected, remaining = split_by_keys(tables[name], table_keys)
            if remaining is None:
                selected = selected.join(
                    table_keys, table_keys.columns, "left_semi"
                ).select(*selected.columns)
            self._known[name] = materialise(selected)
            if remaining is not None:
                self.splits[name] = self[name], remaining

    def rows_for(
        self, name: str, keys: DataFrame, *, repeats: bool = False
    ) -> DataFrame:
        return (
            self[name]
            if name in self._keys
            else super().rows_for(name, keys, repeats=repeats)
        )


class DerivedDatabase(Database):
    """A database derived lazily from ``movie_listings`` and ``award_entries``.

    Where the raw tables suffice, id generation and joins for categories and genres are skipped.
    Pre-filtering and block planning are disabled, since they would recompute the derived tables.
    """

    def movies(self, *columns: str) -> DataFrame:
        return normalise.build_movies(self._listings, ("movie_id", *columns))

    def nominations(self, *columns: str) -> DataFrame:
        nominations = self._entries.filter(normalise.is_nomination())
        if "category_id" in columns:
            nominations = lookup(nominations, self["categories"], CATEGORY_NAMES)
        return nominations.select(*columns)

    def tags(self, *columns: str) -> DataFrame:
        movie_genres = normalise.explode_list_column(self._listings, "genre").distinct()
        if "genre_id" in columns:
            movie_genres = lookup(movie_genres, self["genres"], "genre")
        return movie_genres.select("movie_id", *columns)

    def unused_categories(self) -> DataFrame:
        return (
            self._entries.filter(~normalise.is_nomination())
            .select(*CATEGORY_NAMES)
            .distinct()
        )

    def narrowed(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        return df

    def computed_once(self, keys: DataFrame) -> DataFrame:
        return keys

    def blocks(self, link_table: str) -> Blocks | None:
        return None

    @property
    def _listings(self) -> DataFrame:
        return self._tables["movie_listings"]

    @property
    def _entries(self) -> DataFrame:
        return self._tables["award_entries"]

    def _load(self, name: str) -> DataFrame:
        builders = {
            "ceremonies": lambda: normalise.build_ceremonies(self._entries),
            "films": lambda: normalise.build_films(self._entries),
            "categories": lambda: normalise.build_categories(self._entries),
            "nominees": lambda: normalise.build_nominees(self._entries),
            "nominations": lambda: normalise.build_nominations(
                self._entries, self["categories"]
            ),
            "directors": lambda: normalise.build_people(self._listings, "director"),
            "movie_directors": lambda: normalise.build_credits(
                self._listings, "director"
            ),
            "stars": lambda: normalise.build_people(self._listings, "star"),
            "movie_stars": lambda: normalise.build_credits(self._listings, "star"),
            "genres": lambda: normalise.build_genres(self._listings),
            "movie_genres": lambda: normalise.build_movie_genres(
                self._listings, self["genres"]
            ),
            "imdb_movies": lambda: normalise.build_movies(self._listings),
        }
        return builders[name]()
