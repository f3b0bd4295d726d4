"""Parsing CSV exports that arrive as a table of raw records, one per row.

Spark's CSV parser silently repairs broken quoting and parses numbers leniently. Each malformed
record must be rejected with a reason, so the records are split with a regex instead.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    get,
    isnotnull,
    length,
    lit,
    min_by,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    substring,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StringType, StructType

from reelbase.functions.text import WHITE_SPACE, folded
from reelbase.plans.joins import lookup

# Field values that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

WHOLE_NUMBER_PATTERN = r"\A-?[0-9]+(\.0+)?\z"
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"

# A comma and the next field, quoted or not. Possessive quantifiers avoid stack overflows on long
# fields.
_NEXT_FIELD_PATTERN = r'\G,("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)(?=,|\z)'


def null_if_missing(text: Column) -> Column:
    return when(~text.isin(*NULL_TOKENS), text)


def computed_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column through a single-row generator so it is evaluated only once.

    Spark inlines a projection into every filter that uses it. Here that would repeat the parsing
    and make the generated code too large for the JVM to compile.
    """
    return df.withColumn(output_col, explode(array(expr)))


def cast_numeric_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the string columns that ``schema`` declares as numeric, and add a rejection ``reason``.

    The reason names the row's first malformed or out-of-range column, or is null if all are valid.
    """
    numeric_types = {
        f.name: f.dataType for f in schema if not isinstance(f.dataType, StringType)
    }
    parsed_struct = struct(
        *(
            _parse_number(col(name), data_type).alias(name)
            for name, data_type in numeric_types.items()
        )
    )
    numeric_cols = {name: col("_numbers")[name] for name in numeric_types}
    cast_errors = (
        when(isnotnull(name) & numeric_cols[name].isNull(), f"bad_{name}")
        for name in numeric_types
    )
    reason = coalesce(*cast_errors, lit(None).cast("string"))
    typed_df = computed_once(df, "_numbers", parsed_struct).withColumns(
        {**numeric_cols, "reason": reason}
    )
    return typed_df.drop("_numbers")


def parse_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse records into typed fields and a rejection ``reason``, which is null for valid records.

    Fields are matched to ``schema`` by position. Headers and empty records are skipped.
    """
    split_df = split_records(records_df, lit(len(schema)))
    return _extract_typed_fields(
        split_df, records_df.columns, schema, map(lit, range(len(schema)))
    )


def parse_by_header(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse records like :func:`parse_records`, matching fields by name using each file's header.

    Matching ignores case and surrounding whitespace. If a file's header is missing or does not
    contain exactly the names in ``schema``, all its records get the reason ``unexpected_header``.
    """
    header_names = transform("names", folded)
    field_indices = transform(
        lit(schema.names), lambda name: array_position(header_names, name) - 1
    )
    valid_headers_df = parse_file_headers(records_df).filter(
        sort_array(header_names) == lit(sorted(schema.names))
    )
    layouts_df = valid_headers_df.select(
        "file_name", field_indices.cast("array<int>").alias("places")
    )
    split_df = split_records(
        lookup(records_df, layouts_df, "file_name", "left"), size("places")
    )
    return _extract_typed_fields(
        split_df,
        records_df.columns,
        schema,
        (col("places")[i] for i in range(len(schema))),
    )


def split_records(records_df: DataFrame, field_count: Column) -> DataFrame:
    """Split non-empty data records into string ``fields``, with a ``reason`` for invalid records.

    ``field_count`` is the required number of fields, or null if the file's header is invalid.
    """
    split_df = _split(
        records_df.filter((col("record_no") != 0) & (col("record_text") != ""))
    )
    reason = (
        when(field_count.isNull(), "unexpected_header")
        .when(~col("_split.closed"), "unclosed_quote")
        .when(size("_split.fields") != field_count, "field_count")
    )
    return split_df.select(*records_df.columns, "_split.fields", reason.alias("reason"))


def parse_file_headers(records_df: DataFrame) -> DataFrame:
    """Return the trimmed ``names`` in each file's first header, if non-empty and validly quoted."""
    headers_by_file = records_df.filter(col("record_no") == 0).groupBy("file_name")
    first_headers_df = _split(
        headers_by_file.agg(min_by("record_text", "record_id").alias("record_text"))
    )
    names = transform("_split.fields", lambda name: btrim(name, lit(WHITE_SPACE)))
    valid_headers_df = first_headers_df.filter(
        col("_split.closed") & (col("record_text") != "")
    )
    return valid_headers_df.select("file_name", names.alias("names"))


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected records in their raw form, along with the ``reason``."""
    rejected_df = parsed_df.filter(isnotnull("reason"))
    return rejected_df.select(
        "record_id", "file_name", "record_no", "record_text", "reason"
    )


def find_header_mismatches(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Find files whose header is missing or differs from ``schema``, ignoring case and padding."""
    headers_df = _split(records_df.filter(col("record_no") == 0))
    matches_schema = col("_split.closed") & (
        transform("_split.fields", folded) == lit(schema.names)
    )
    headers_df = headers_df.select(
        "file_name", col("record_text").alias("header"), matches_schema.alias("fits")
    )
    files_df = (
        records_df.select("file_name").distinct().join(headers_df, "file_name", "left")
    )
    return files_df.filter(~col("fits").eqNullSafe(True)).select("file_name", "header")


def _extract_typed_fields(
    split_df: DataFrame,
    passthrough_cols: list[str],
    schema: StructType,
    field_indices: Iterable[Column],
) -> DataFrame:
    string_cols = (null_if_missing(get("fields", index)) for index in field_indices)
    extracted_df = split_df.withColumnRenamed("reason", "_unfit").withColumns(
        dict(zip(schema.names, string_cols))
    )
    reason = coalesce("_unfit", "reason").alias("reason")
    return cast_numeric_columns(extracted_df, schema).select(
        *passthrough_cols, *schema.names, reason
    )


def _split(records_df: DataFrame) -> DataFrame:
    """Add ``_split`` with the ``fields`` and a ``closed`` flag (quotes closed, record fully parsed)."""
    raw_fields = regexp_extract_all(
        concat(lit(","), "record_text"), lit(_NEXT_FIELD_PATTERN)
    )
    split_struct = struct(
        transform("_raw", _unquote).alias("fields"),
        (array_join("_raw", ",") == col("record_text")).alias("closed"),
    )
    return computed_once(
        records_df.withColumn("_raw", raw_fields), "_split", split_struct
    ).drop("_raw")


def _unquote(field: Column) -> Column:
    unquoted = substring(field, 2, length(field) - 2)
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def _parse_number(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return when(
            text.rlike(WHOLE_NUMBER_PATTERN),
            substring_index(text, ".", 1).try_cast(data_type),
        )
    return when(text.rlike(NUMBER_PATTERN), text.try_cast(data_type))
