"""Schema inference for a CSV export, based only on its records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    col,
    collect_set,
    count,
    get,
    lit,
    posexplode,
    sort_array,
    transform,
    when,
)

from reelbase.plans.joins import lookup
from reelbase.sources.csv_records import computed_once, null_if_missing
from reelbase.sources.scratch import materialise

FIELD_KINDS = ("nulls", "integers", "decimals", "booleans", "texts")
MAX_COLUMNS = 10_000

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_BOOLEAN_PATTERN = r"(?i)\A(true|false)\z"


def classify_field(text: Column) -> Column:
    """Classify a field as one of :data:`FIELD_KINDS`. Integers must fit in 64 bits."""
    return (
        when(text.isNull(), "nulls")
        .when(
            text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull(),
            "integers",
        )
        .when(text.rlike(_DECIMAL_PATTERN), "decimals")
        .when(text.rlike(_BOOLEAN_PATTERN), "booleans")
        .otherwise("texts")
    )


def infer_narrowest_type(kind: Column) -> Column:
    """Return an aggregate that infers bigint, double, boolean or string from the field kinds."""
    observed_kinds = array_remove(sort_array(collect_set(kind)), "nulls")
    return (
        when(observed_kinds == lit(["integers"]), "bigint")
        .when(array_remove(observed_kinds, "integers") == lit(["decimals"]), "double")
        .when(observed_kinds == lit(["booleans"]), "boolean")
        .otherwise("string")
    )


def profile_columns(headers_df: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Count the fields of each kind and infer types, per file and header ``position``.

    ``file_type`` is inferred from that column in one file, and ``export_type`` from all columns
    with the same ``column_name``.
    """
    fields_df = valid_df.select("file_name", posexplode("fields"))
    classified_df = computed_once(
        fields_df, "kind", classify_field(null_if_missing(col("col")))
    )
    columns_df = headers_df.select(
        "file_name", posexplode("names").alias("pos", "column_name")
    )
    counts_df = classified_df.groupBy("file_name", "pos", "kind").count()
    counts_df = materialise(columns_df.join(counts_df, ["file_name", "pos"], "left"))

    kind = col("kind")
    position = (col("pos") + 1).alias("position")
    count_exprs = (
        F.sum(when(kind == kind_name, col("count")).otherwise(0)).alias(kind_name)
        for kind_name in FIELD_KINDS
    )
    by_column = counts_df.groupBy("file_name", position, "column_name")
    file_profiles_df = by_column.agg(
        *count_exprs, infer_narrowest_type(kind).alias("file_type")
    )
    export_types_df = counts_df.groupBy("column_name").agg(
        infer_narrowest_type(kind).alias("export_type")
    )
    return lookup(file_profiles_df, export_types_df, "column_name").select(
        *file_profiles_df.columns, "export_type"
    )


def build_typed_table(valid_df: DataFrame, profile_df: DataFrame) -> DataFrame:
    """Return ``record_id`` and all typed export columns, with null for those missing from a file.

    Spark cannot store column names that are empty, duplicated within a header, or differ only in
    case. These names are suffixed with underscores.
    """
    file_columns_df = profile_df.groupBy("file_name", "column_name", "export_type").agg(
        F.min("position").alias("position"), count("*").alias("uses")
    )
    columns = file_columns_df.groupBy("column_name", "export_type").agg(
        F.max("uses"), F.min("position")
    )
    columns = columns.orderBy("min(position)", "column_name").take(MAX_COLUMNS + 1)
    if sum(num_occurrences for _, _, num_occurrences, _ in columns) > MAX_COLUMNS:
        raise ValueError(
            f"The headers of the export name more than {MAX_COLUMNS} columns."
        )

    output_cols = {"record_id": col("record_id")}
    for name, data_type, num_occurrences, _ in columns:
        for occurrence in range(num_occurrences):
            output_name = name or "_"
            while output_name.lower() in output_cols:
                output_name += "_"
            output_cols[output_name.lower()] = (
                _get_field(name, occurrence).cast(data_type).alias(output_name)
            )
    return valid_df.select(*output_cols.values())


def _get_field(name: str, occurrence: int) -> Column:
    field_indices = array_compact(
        transform("names", lambda header_name, index: when(header_name == name, index))
    )
    return null_if_missing(get("fields", get(field_indices, occurrence)))
