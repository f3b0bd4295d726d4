"""Reading and writing CSV files with a header line."""

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    size,
    split,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from reelbase.plans.rows import union_all
from reelbase.sources.csv_records import (
    computed_once,
    null_if_missing,
    cast_numeric_columns,
)
from reelbase.sources.csv_types import classify_field, infer_narrowest_type
from reelbase.sources.inputs import SchemaMismatch

# Quotes inside a field are escaped by doubling, and whitespace around values is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV files that :func:`read_csv` can read."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, *, multi_line: bool = True) -> DataFrame:
    """Read CSV files and infer their schema. A row with the wrong field count is an error.

    Column names are trimmed, and tokens such as ``NA`` become null. Files are unioned by column
    name, with null for missing columns. Line breaks inside quotes require ``multi_line``, which
    makes files unsplittable; disable it for large files without such line breaks.
    """
    dfs = []
    for sample_path, paths, file_filter in _group_files_by_header(spark, path):
        reader = spark.read.options(
            **_CSV_OPTIONS, multiLine=multi_line, mode="FAILFAST"
        )
        dfs.append(
            strip_headers(
                reader.csv(paths, reader.csv(sample_path).schema).filter(file_filter)
            )
        )
    df = union_all(dfs)
    string_cols = (null_if_missing(_column(name)).alias(name) for name in df.columns)
    return _with_inferred_types(df.select(*string_cols))


def read_csv_with_schema(
    spark: SparkSession, path: str, schema: StructType, *, multi_line: bool = True
) -> DataFrame:
    """Read CSV files like :func:`read_csv`, matching headers to ``schema`` case-insensitively.

    Invalid rows get a rejection ``reason``. Every row has its content in ``record_text`` and a
    ``record_id`` that sorts by file and row position.
    """
    dfs = []
    for sample_path, paths, file_filter in _group_files_by_header(spark, path):
        reader = spark.read.options(**_CSV_OPTIONS, multiLine=multi_line)
        header_names = [
            name.lower() for name in strip_headers(reader.csv(sample_path)).columns
        ]
        missing_cols = [name for name in schema.names if name not in header_names]
        if missing_cols:
            raise SchemaMismatch(
                f"The header of {sample_path} lacks {', '.join(missing_cols)}."
            )

        fields = [f"_{index}" for index in range(len(header_names))]
        string_schema = StructType(
            [StructField(name, StringType()) for name in (*fields, "_ragged")]
        )
        df = reader.csv(
            paths, string_schema, columnNameOfCorruptRecord="_ragged"
        ).filter(file_filter)
        # Spark only validates a row's field count when all of its fields are read.
        df = computed_once(
            df.withColumn("record_id", _row_position()), "_fields", array(*fields)
        )
        string_cols = (
            null_if_missing(col(fields[header_names.index(n)])).alias(n)
            for n in schema.names
        )
        dfs.append(df.select(*string_cols, "record_id", "_ragged", "_fields"))

    reason = when(isnotnull("_ragged"), "field_count").otherwise(col("reason"))
    record_text = coalesce("_ragged", to_json("_fields")).alias("record_text")
    typed_df = cast_numeric_columns(union_all(dfs), schema)
    return typed_df.select(
        *schema.names, reason.alias("reason"), "record_id", record_text
    )


def strip_headers(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from the column names."""
    return df.toDF(*(name.strip() for name in df.columns))


def _group_files_by_header(
    spark: SparkSession, path: str
) -> list[tuple[str, list[str], Column]]:
    """Return a sample file, the paths to read and a file filter for each distinct header.

    Spark would otherwise apply one file's header to all files by position. Headers that differ only
    in whitespace around names are grouped together, and each group lists only its own files.
    """
    file_path = col("_metadata.file_path")
    lines_df = spark.read.text(path)
    first_block_df = lines_df.filter(
        "_metadata.file_block_start = 0 AND trim(value) <> ''"
    )
    by_file = first_block_df.select(
        file_path.alias("file"), "value", _row_position().alias("place")
    ).groupBy("file")
    headers_df = by_file.agg(min_by("value", "place").alias("header"))
    # Collects one path per file, which Spark's own file listing already holds in memory.
    groups = (
        headers_df.groupBy(_normalize_header(col("header")))
        .agg(collect_list("file"))
        .collect()
    )
    if not groups:
        raise SchemaMismatch(f"No file in {path} has a header.")

    def build_file_group(files: list[str]) -> tuple[str, list[str], Column]:
        paths = [
            re.sub(r"[][*?{}\\]", r"\\\g<0>", unquote(name)) for name in sorted(files)
        ]
        if len(lines_df.columns) > 1:
            # Partition columns are only discovered when reading from the base path.
            return paths[0], [path], file_path.isin(files)
        return paths[0], paths, lit(True)

    return [build_file_group(files) for _, files in sorted(groups)]


def _normalize_header(header: Column) -> Column:
    """Trim the names in a header line, unless the whitespace may be significant.

    It may be significant next to quotes, and for empty or duplicate names, which Spark renames.
    """
    trimmed = regexp_replace(header, r"(?<![^,])[ \t]++|[ \t]++(?![^,])", "")
    names = split(lower(trimmed), ",")
    has_valid_names = size(array_except(names, array(lit("")))) == size(names)
    return when(has_valid_names & ~header.contains('"'), trimmed).otherwise(header)


def _row_position() -> Column:
    row_id = monotonically_increasing_id().alias("row")
    return struct("_metadata.file_path", "_metadata.file_block_start", row_id)


def _with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the first of bigint, double and boolean that fits all its values.

    Spark's built-in schema inference would treat a numeric column containing ``NA`` as a string.
    """
    columns = [_column(name) for name in df.columns]
    inferred_types = df.agg(
        *(infer_narrowest_type(classify_field(column)) for column in columns)
    ).first()
    return df.select(
        *(column.cast(data_type) for column, data_type in zip(columns, inferred_types))
    )


def _column(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
