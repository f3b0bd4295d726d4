"""Table copies bucketed by join key and partitioned by filter key, as a substitute for indexes.

Tables that share a key use the same bucketing, so they join without a shuffle. However, one task
reads a whole bucket, so hot keys cause skew. A movie id with more rows than an average bucket is
flagged as ``crowded``: its rows go to a separate partition in every table, which is read in
parallel. People with that many credits are stored in a small side table, which is broadcast.
"""

import math
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    nvl2,
    struct,
)
from pyspark.sql.types import BooleanType, StructField, StructType

from reelbase.operators.database import Database, Join
from reelbase.plans.joins import with_match_flag
from reelbase.plans.parallel import run_concurrently
from reelbase.plans.rows import union_all
from reelbase.schemas import TABLES
from reelbase.sources.files import Location
from reelbase.sources.scratch import materialise
from reelbase.storage.bucketed import BucketedTable
from reelbase.storage.warehouse import Warehouse

MOVIE_KEYS = {
    "films": "filmid",
    "nominations": "filmid",
    "imdb_movies": "movie_id",
    "movie_directors": "movie_id",
    "movie_stars": "movie_id",
}
KEYS = MOVIE_KEYS | {"directors": "director_id", "stars": "star_id"}
FILTER_KEYS = {"nominations": ("winner",)}

BYTES_PER_BUCKET = 256 * 2**20
MAX_BUCKETS = 100_000

_KEYED_COPIES_MARKER = "keyed_copies"


class KeyedDatabase(Database):
    """A database backed by bucketed copies of the warehouse tables.

    The copies are written on initialisation if they are missing or stale.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._layout = warehouse.mark(_KEYED_COPIES_MARKER)
        self._own_folder: Location | None = None
        if not self._layout or self._layout["source"] != warehouse.fingerprint(*KEYS):
            self._write_copies()

    def per_movie(self, step: Callable[[Database, Join], DataFrame]) -> DataFrame:
        is_hot_key = col("crowded")
        copies = {name: self._copy(name) for name in MOVIE_KEYS}
        bucketed_tables = {
            name: copy.read_buckets(self._spark).filter(~is_hot_key).drop("crowded")
            for name, copy in copies.items()
        }
        bucketed_result = step(Database(bucketed_tables), _bucketed_join)
        if not self._layout["has_crowded_ids"]:
            return bucketed_result
        hot_key_tables = {
            name: copy.read_files(self._spark).filter(is_hot_key).drop("crowded")
            for name, copy in copies.items()
        }
        return bucketed_result.unionByName(
            step(Database(hot_key_tables), _broadcast_join)
        )

    def with_names(self, credits: DataFrame, role: str) -> DataFrame:
        key = f"{role}_id"
        schema = f"{key} string, _crowded struct<known: boolean, name: string>"
        # Safe to broadcast: there are fewer hot person keys than buckets.
        hot_key_lookup = broadcast(
            self._spark.read.schema(schema).parquet(self._crowded_people(role))
        )
        flagged_credits = credits.join(hot_key_lookup, key, "left")
        # Hot keys are already resolved, so distribute their credits by movie id to avoid skew.
        keyed_credits = flagged_credits.withColumn(
            "_key", nvl2("_crowded", "movie_id", key)
        )
        people = self.people(role).select(
            col(key).alias("_key"), _person_struct(role).alias("_stored")
        )
        person = coalesce("_crowded", "_stored")
        named_credits = keyed_credits.join(people, "_key", "left").filter(
            person["known"]
        )
        return named_credits.select(*credits.columns, person["name"].alias(role))

    def drop(self) -> None:
        """Unregister the copies and, if this instance wrote them, delete their files.

        The source tables are not affected.
        """
        self._warehouse.commit({}, marks={_KEYED_COPIES_MARKER: None})
        for name in KEYS:
            self._copy(name).unregister(self._spark)
        if self._own_folder:
            self._own_folder.remove()

    def _load(self, name: str) -> DataFrame:
        if name in MOVIE_KEYS:
            return self._copy(name).read_files(self._spark).drop("crowded")
        return (
            self._copy(name).read_buckets(self._spark)
            if name in KEYS
            else self._warehouse[name]
        )

    def _write_copies(self) -> None:
        warehouse = self._warehouse
        copy_id = uuid.uuid4().hex
        num_buckets = _bucket_count(warehouse)
        non_unique_key_tables = (name for name in MOVIE_KEYS if name != "imdb_movies")
        hot_keys = (
            _find_hot_keys(warehouse[name], MOVIE_KEYS[name], num_buckets)
            for name in non_unique_key_tables
        )
        hot_keys = materialise(union_all(hot_keys).distinct())
        hot_key_count, non_null_count = hot_keys.agg(count("*"), count("id")).first()
        self._own_folder = warehouse.root / f"_keyed/{copy_id}"
        self._layout = {
            "id": copy_id,
            "source": warehouse.fingerprint(*KEYS),
            "buckets": num_buckets,
            "has_crowded_ids": hot_key_count > 0,
        }

        def write_copy(name: str) -> None:
            df = warehouse[name]
            if name in MOVIE_KEYS:
                df = with_match_flag(
                    df, hot_keys.toDF(KEYS[name]), [KEYS[name]], "crowded"
                )
                is_hot_null_key = isnull(KEYS[name]) & lit(
                    non_null_count < hot_key_count
                )
                df = df.withColumn("crowded", col("crowded") | is_hot_null_key)
            else:
                write_hot_key_lookup(name.removesuffix("s"))
            self._copy(name).write(df)

        def write_hot_key_lookup(role: str) -> None:
            key = f"{role}_id"
            hot_person_keys = _find_hot_keys(
                warehouse[f"movie_{role}s"], key, num_buckets
            ).toDF(key)
            people = warehouse[f"{role}s"].select(
                key, _person_struct(role).alias("person")
            )
            person = struct(isnotnull("person").alias("known"), "person.name")
            hot_key_lookup = hot_person_keys.join(people, key, "left").select(
                key, person.alias("_crowded")
            )
            hot_key_lookup.write.parquet(self._crowded_people(role))

        run_concurrently(self._spark, KEYS, write_copy)
        warehouse.commit({}, marks={_KEYED_COPIES_MARKER: self._layout})

    def _crowded_people(self, role: str) -> str:
        return f"{self._warehouse.root.url}/_keyed/{self._layout['id']}/crowded_{role}s"

    def _copy(self, name: str) -> BucketedTable:
        copy_id = self._layout["id"]
        fields = TABLES[name].fields
        partition_by = ()
        if name in MOVIE_KEYS:
            fields = [*fields, StructField("crowded", BooleanType())]
            partition_by = ("crowded", *FILTER_KEYS.get(name, ()))
        return BucketedTable(
            name=f"keyed_{name}_{copy_id}",
            folder=f"{self._warehouse.root.url}/_keyed/{copy_id}/{name}",
            schema=StructType(fields),
            key=KEYS[name],
            buckets=self._layout["buckets"],
            partition_by=partition_by,
        )


def _person_struct(role: str) -> Column:
    return struct(lit(True).alias("known"), col(role).alias("name"))


def _bucketed_join(rows: DataFrame, table: DataFrame, on: str, how: str) -> DataFrame:
    return rows.join(table, on, how)


def _broadcast_join(rows: DataFrame, table: DataFrame, on: str, how: str) -> DataFrame:
    # Safe to broadcast: the table has one row per hot key, so fewer than 4 * MAX_BUCKETS rows.
    return rows.join(broadcast(table), on, how)


def _bucket_count(warehouse: Warehouse) -> int:
    spark = warehouse.spark
    max_table_bytes = max(
        sum(Location(spark, folder).size() for folder in warehouse.folders(name))
        for name in KEYS
    )
    target_buckets = max(
        math.ceil(max_table_bytes / BYTES_PER_BUCKET),
        spark.sparkContext.defaultParallelism,
    )
    return min(target_buckets, MAX_BUCKETS)


def _find_hot_keys(table: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Find ids (null included) with more rows than an average bucket; fewer than ``num_buckets``."""
    ids = table.select(col(key).alias("id"))
    total_rows = ids.select(count("*")).scalar()
    return (
        ids.groupBy("id")
        .count()
        .filter(col("count") * num_buckets > total_rows)
        .select("id")
    )
