"""Read input tables from a directory using their declared schemas."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from reelbase import schemas
from reelbase.sources.files import Location

# By default, a file stream ignores files more than a week older than the latest one it has seen.
_MAX_FILE_AGE = "365000d"


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


class Inputs:
    """A directory of input tables, each a Parquet file or directory named ``NAME.parquet``.

    With ``verify``, each table's schema is validated against the declared schema on first read.
    Jobs that persist results enable this; it costs one small Spark job per table.
    """

    def __init__(self, spark: SparkSession, folder: str, *, verify: bool = False):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._verify_all = verify
        self._verified: set[str] = set()
        self._tables: dict[str, DataFrame] = {}

    def __contains__(self, name: str) -> bool:
        return Location(self.spark, self._path(name)).exists()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self._verify_all:
                self.verify(name)
            reader = self.spark.read.schema(schemas.INPUT_SCHEMAS[name])
            self._tables[name] = reader.parquet(self._path(name))
        return self._tables[name]

    def verify(self, name: str) -> None:
        """Raise :class:`SchemaMismatch` if the table does not match its declared schema."""
        if name not in self._verified:
            actual_schema = self.spark.read.parquet(self._path(name)).schema
            require_schema(name, actual_schema, schemas.INPUT_SCHEMAS[name])
            self._verified.add(name)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream that picks up every new file, regardless of its age."""
        reader = self.spark.readStream.schema(schemas.INPUT_SCHEMAS[name]).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = self._path(name)
        if not Location(self.spark, path).is_folder():
            # The file source only accepts a single file if its path is a glob pattern.
            path = re.sub(r"(.)$", r"[\1]", path)
        return reader.parquet(path)

    def fingerprint(self, *names: str) -> str:
        """Return a fingerprint that changes when any of the tables' files change."""
        return "|".join(
            Location(self.spark, self._path(name)).fingerprint() for name in names
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def require_schema(name: str, actual: StructType, expected: StructType) -> None:
    """Raise if an expected column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual
    }
    errors = [
        f"{field.name} must be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaMismatch(f"{name}: {'; '.join(errors)}")


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` from ``df`` by name and cast them to its types."""
    return df.select(*(col(f.name).cast(f.dataType).alias(f.name) for f in schema))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser recognises as an empty relation."""
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*columns).limit(0)
