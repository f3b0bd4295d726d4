"""DuckDB SQL equivalents of the jobs in :mod:`reelbase.jobs.ingest`."""

from pyspark.sql.types import StructType

from reelbase.jobs.shared_sql import (
    DATABASE_CTES,
    normalise_text_sql,
    row_counts,
    strip_sql,
)
from reelbase.schemas import (
    AWARD_EXPORT_SCHEMA,
    LISTING_EXPORT_SCHEMA,
    RAW_TABLES,
    TABLES,
)

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",][^,]*|'
_VALUE_TYPES = ("nulls", "integers", "decimals", "booleans", "texts")

WIN_FLAG = (
    f"if(regexp_matches({normalise_text_sql('winner')}, '^(yes|y)$|true|win|1'), 1, 0)"
)


def _split(records: str) -> str:
    """Build SQL that splits validly quoted CSV records into fields.

    ``texts`` holds the unquoted values; ``fields`` also converts null markers to NULL.
    """
    return f"""(
    SELECT *, regexp_extract_all(record_text || ',', '({_FIELD_PATTERN}),', 1) AS raw,
           [if(f[1] = '"', replace(f[2:-2], '""', '"'), f) FOR f IN raw] AS texts,
           [if(t IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL, t)
            FOR t IN texts] AS fields
    FROM {records}
    WHERE record_text <> '' AND regexp_full_match(record_text || ',', '(?:(?:{_FIELD_PATTERN}),)+')
)"""


def _headers_sql(records: str) -> str:
    return f"""(
    SELECT file_name, [{strip_sql("t")} FOR t IN texts] AS names FROM {_split(records)}
    WHERE record_id IN (SELECT min(record_id) FROM {records} WHERE record_no = 0 GROUP BY file_name)
)"""


def _parse_records_sql(
    records: str, schema: StructType, by_header: bool = False
) -> str:
    """Build SQL that selects the records conforming to ``schema`` and casts their fields."""
    columns = []
    conditions = ["record_no <> 0", f"len(fields) = {len(schema)}"]
    names = "[lower(n) FOR n IN names]" if by_header else str(schema.names)
    for field in schema:
        raw_value = f"fields[list_position({names}, '{field.name}')]"
        data_type = field.dataType.simpleString()
        columns.append(f'try_cast({raw_value} AS {data_type}) AS "{field.name}"')
        if data_type != "string":
            fraction_digit = "[0-9]" if data_type.startswith("decimal") else "0"
            conditions.append(
                rf"({raw_value} IS NULL OR regexp_full_match({raw_value}, '-?[0-9]+(\.{fraction_digit}+)?')"
                f" AND try_cast({raw_value} AS {data_type}) IS NOT NULL)"
            )
    return f"""
SELECT record_id, {", ".join(columns)}
FROM {_split(records)} LEFT JOIN {_headers_sql(records)} USING (file_name)
WHERE list_sort({names}) = {sorted(schema.names)} AND {" AND ".join(conditions)}
"""


def _type_profile_sql(records: str) -> str:
    def infer_type_sql(count_template: str) -> str:
        decimals, booleans, texts = (
            count_template.format(kind) for kind in _VALUE_TYPES[2:]
        )
        numbers = f"{count_template.format('integers')} + {decimals}"
        return f"""CASE WHEN {texts} > 0 OR ({booleans} > 0) = ({numbers} > 0) THEN 'string'
            WHEN {booleans} > 0 THEN 'boolean'
            WHEN {decimals} > 0 THEN 'double' ELSE 'bigint' END"""

    return f"""
SELECT '{records}' AS source, *, {infer_type_sql("{}")} AS file_type,
       {infer_type_sql("sum({}) OVER (PARTITION BY column_name)")} AS export_type
FROM (
    SELECT file_name, "position", column_name,
           {", ".join(f"count(*) FILTER (kind = '{kind}') AS {kind}" for kind in _VALUE_TYPES)}
    FROM (
        SELECT h.file_name, place::INT AS "position", names[place] AS column_name,
               fields[place] AS v,
               CASE WHEN record_id IS NULL THEN NULL
                    WHEN v IS NULL THEN 'nulls'
                    WHEN regexp_full_match(v, '[+-]?[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL
                    THEN 'integers'
                    WHEN regexp_full_match(v, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                    THEN 'decimals'
                    WHEN lower(v) IN ('true', 'false') THEN 'booleans'
                    ELSE 'texts' END AS kind
        FROM (SELECT *, unnest(generate_series(1, len(names))) AS place FROM {_headers_sql(records)}) h
        LEFT JOIN (FROM {_split(records)} WHERE record_no <> 0) r
        ON r.file_name = h.file_name AND len(fields) = len(names)
    )
    GROUP BY ALL
)"""


INGEST_LISTING_CSV = _parse_records_sql("listing_csv", LISTING_EXPORT_SCHEMA)

LISTINGS_BY_HEADER = _parse_records_sql(
    "listing_csv", LISTING_EXPORT_SCHEMA, by_header=True
)

AWARD_RECORDS = _parse_records_sql("award_csv", AWARD_EXPORT_SCHEMA)

INGEST_AWARD_CSV = f"""
SELECT nomid, * EXCLUDE (nomid, winner), {WIN_FLAG} AS winner FROM ({AWARD_RECORDS})
WHERE nomid IS NOT NULL QUALIFY record_id = min(record_id) OVER (PARTITION BY nomid)
"""

_REJECTED_SQL_TEMPLATE = (
    "FROM {} ANTI JOIN {} USING (record_id) WHERE record_no <> 0 AND record_text <> ''"
)
_STORED_TABLE_QUERIES = {name: f"FROM {name}" for name in (*TABLES, *RAW_TABLES)} | {
    "rejected_listings": _REJECTED_SQL_TEMPLATE.format("listing_csv", "movie_listings"),
    "rejected_awards": _REJECTED_SQL_TEMPLATE.format("award_csv", "award_entries"),
}

DATABASE_FROM_CSV = f"""
WITH movie_listings AS ({LISTINGS_BY_HEADER}),
award_entries AS (
    FROM ({_parse_records_sql("award_csv", AWARD_EXPORT_SCHEMA, by_header=True)})
    WHERE nomid IS NOT NULL QUALIFY record_id = min(record_id) OVER (PARTITION BY nomid)
),
{DATABASE_CTES}
{row_counts(_STORED_TABLE_QUERIES, "table_name", "row_count")}
"""

INFER_CSV_TYPES = (
    f"{_type_profile_sql('listing_csv')} UNION ALL {_type_profile_sql('award_csv')}"
)
