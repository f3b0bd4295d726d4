"""CSV ingestion tests. All records are synthetic, and some are intentionally malformed."""

from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from reelbase.jobs import ingest, loading
from reelbase.schemas import AWARD_EXPORT_SCHEMA, LISTING_EXPORT_SCHEMA
from reelbase.sources import csv_files
from reelbase.sources.csv_records import find_header_mismatches, parse_records
from reelbase.sources.inputs import Inputs, SchemaMismatch
from reelbase.storage.warehouse import Warehouse
from tests.compare import (
    assert_matches_sql,
    collect_multiset,
    get_physical_plan,
    collect_rows,
    get_reference_sql,
)
from tests.faults import SimulatedCrash, stopping_at_commit
from tests.tables import add_input_file, create_input_df, write_inputs
from tests.work import count_tasks

LISTING_HEADER = ",".join(LISTING_EXPORT_SCHEMA.names)


def export(*lines, file_name="a.csv", first_id=0):
    return [
        {
            "record_id": first_id + n,
            "file_name": file_name,
            "record_no": n,
            "record_text": line,
        }
        for n, line in enumerate(lines)
    ]


def make_csv_line(schema, **fields):
    return ",".join(fields.get(name, "") for name in schema.names)


def parse_field_values(spark, column, raw_values):
    lines = (
        make_csv_line(LISTING_EXPORT_SCHEMA, **{column: raw}) for raw in raw_values
    )
    records_df = create_input_df(spark, "listing_csv", export(LISTING_HEADER, *lines))
    parsed = collect_rows(
        parse_records(records_df, LISTING_EXPORT_SCHEMA), column, "reason"
    )
    return {
        raw: reason or value
        for raw, (value, reason) in zip(raw_values, parsed, strict=True)
    }


@pytest.mark.parametrize(
    "name, expected",
    {
        "movie_name": {
            '"A, ""B""\r\nC"': 'A, "B"\r\nC',
            '"back\\"': "back\\",
            'it is 5" tall': 'it is 5" tall',
            " NA": " NA",
            '"NA"': None,
            '""': None,
            '"open': "unclosed_quote",
            '"shut"early': "unclosed_quote",
            "one,more": "field_count",
        },
        "votes": {
            "12.00": 12,
            '"-7"': -7,
            "2147483647": 2**31 - 1,
            "2147483648": "bad_votes",
            "12.5": "bad_votes",
            "+1": "bad_votes",
            "1\n": "bad_votes",
            "None": None,
        },
        "rating": {
            "7.25": Decimal("7.3"),
            "-7.25": Decimal("-7.3"),
            "7.24" + "9" * 60: Decimal("7.2"),
            "99.95": "bad_rating",
            "1e1": "bad_rating",
        },
    }.items(),
)
def test_field_parsing_rules(spark, name, expected):
    assert parse_field_values(spark, name, list(expected)) == expected


def test_long_quoted_field_is_not_truncated(spark):
    raw_value = '"' + 'ab"",' * 200_000 + '"'
    assert parse_field_values(spark, "star", [raw_value])[raw_value] == 'ab",' * 200_000


def test_reports_mismatched_and_missing_headers(spark):
    records = [
        *export(LISTING_HEADER.upper().replace(",", "\t, "), file_name="padded"),
        *export(LISTING_HEADER.replace("votes", "likes"), file_name="renamed"),
        *export(LISTING_HEADER, "x", file_name="headless")[1:],
    ]
    mismatches_df = find_header_mismatches(
        create_input_df(spark, "listing_csv", records), LISTING_EXPORT_SCHEMA
    )
    assert sorted(collect_rows(mismatches_df, "file_name")) == [
        ("headless",),
        ("renamed",),
    ]


@pytest.mark.parametrize(
    "job, name",
    [
        (ingest.ingest_listing_csv, "listing_csv"),
        (ingest.ingest_award_csv, "award_csv"),
    ],
)
def test_every_record_is_accepted_rejected_or_skipped_once(
    spark, odd_dir, store, job, name
):
    job(spark, odd_dir, store)
    accepted_df = job(spark, odd_dir, store)
    rejected_df = Warehouse(spark, store)[f"{name}/rejected"]
    records_df = Inputs(spark, odd_dir)[name]
    skipped_df = records_df.filter("record_no = 0 OR record_text = ''")
    id_counts = [
        collect_multiset(df, "record_id")
        for df in (accepted_df, rejected_df, skipped_df)
    ]
    assert all(id_counts)
    assert id_counts[0] + id_counts[1] + id_counts[2] == collect_multiset(
        records_df, "record_id"
    )


def test_rejects_duplicate_nomination_id_in_later_file(spark, tmp_path, store):
    initial_records = export(
        "header",
        make_csv_line(AWARD_EXPORT_SCHEMA, nomid="n1", winner="yes"),
        make_csv_line(AWARD_EXPORT_SCHEMA),
    )
    input_dir = write_inputs(tmp_path, {"award_csv": initial_records})
    ingest.ingest_award_csv(spark, input_dir, store)
    new_lines = (
        make_csv_line(AWARD_EXPORT_SCHEMA, nomid=nomid) for nomid in ("n1", "n2")
    )
    add_input_file(
        input_dir,
        "award_csv",
        export("header", *new_lines, file_name="b.csv", first_id=10),
    )

    accepted_df = ingest.ingest_award_csv(spark, input_dir, store)
    assert sorted(collect_rows(accepted_df, "nomid", "winner")) == [
        ("n1", 1),
        ("n2", 0),
    ]
    rejected_df = Warehouse(spark, store)["award_csv/rejected"]
    assert sorted(collect_rows(rejected_df, "file_name", "record_no", "reason")) == [
        ("a.csv", 2, "nomid_not_null"),
        ("b.csv", 1, "nomid_unique"),
    ]


@pytest.fixture
def csv_file(tmp_path):
    path = tmp_path / "movies.csv"
    path.write_text(
        ' Title , votes\t,a.b,won\n"A, ""B""\nC",12.0,1,True\n pad ,NA,2,\n'
    )
    return str(path)


def test_read_csv_trims_headers_and_infers_types(spark, csv_file):
    df = csv_files.read_csv(spark, csv_file)
    expected_types = {
        "Title": "string",
        "votes": "double",
        "a.b": "bigint",
        "won": "boolean",
    }
    assert dict(df.dtypes) == expected_types
    assert collect_rows(df) == [('A, "B"\nC', 12.0, 1, True), (" pad ", None, 2, None)]


def test_missing_columns_raise_schema_mismatch(spark, csv_file):
    with pytest.raises(SchemaMismatch, match="movie_id"):
        csv_files.read_csv_with_schema(spark, csv_file, LISTING_EXPORT_SCHEMA)


@pytest.mark.parametrize("multi_line", [True, False])
def test_flags_malformed_rows(spark, tmp_path, multi_line):
    path = tmp_path / "votes.csv"
    path.write_text("extra, Votes\nx,1.0\nx,2,surplus\nx\nx,many\n")
    schema = StructType([LISTING_EXPORT_SCHEMA["votes"]])
    df = csv_files.read_csv_with_schema(spark, str(path), schema, multi_line=multi_line)
    assert collect_rows(df.filter("reason IS NULL"), "votes") == [(1,)]
    assert collect_multiset(df, "reason") == {
        (None,): 1,
        ("field_count",): 2,
        ("bad_votes",): 1,
    }


def test_headers_differing_only_in_whitespace_share_one_scan(spark, tmp_path):
    for i in range(5):
        header = f"{' ' * i}movie_id\t, votes{' ' * i}"
        path = tmp_path / f"{i} a+b{'[x]' * i}.csv"
        path.write_text(f"{header}\nm{i},{i}\n")
    schema = StructType(
        [LISTING_EXPORT_SCHEMA["movie_id"], LISTING_EXPORT_SCHEMA["votes"]]
    )
    df = csv_files.read_csv_with_schema(spark, str(tmp_path), schema)
    assert get_physical_plan(df).count("ReadSchema") == 1
    assert sorted(collect_rows(df, "movie_id", "votes")) == [
        (f"m{n}", n) for n in range(5)
    ]


def test_file_listing_is_not_repeated_per_header(spark, tmp_path):
    num_files = 100
    schema = StructType([LISTING_EXPORT_SCHEMA["votes"]])
    for i in range(num_files):
        (tmp_path / f"{i}.csv").write_text(f"extra{i % 6},votes\nx,{i}\n")
    pattern = f"{tmp_path}/*.csv"
    num_tasks = count_tasks(
        spark, lambda: csv_files.read_csv_with_schema(spark, pattern, schema)
    )
    assert 0 < num_tasks < 3 * num_files


def test_preserves_partition_columns(spark, tmp_path):
    for site, text in (("east", "title,votes\nA,1\n"), ("west", "votes,title\n2,B\n")):
        (tmp_path / f"site={site}").mkdir()
        (tmp_path / f"site={site}" / "part.csv").write_text(text)
    rows = collect_rows(
        csv_files.read_csv(spark, str(tmp_path)), "title", "votes", "site"
    )
    assert sorted(rows) == [("A", 1, "east"), ("B", 2, "west")]


def test_csv_export_import_round_trip(spark, small_dir, tmp_path):
    inputs, paths = Inputs(spark, small_dir), {}
    for option, name in (
        ("listings_csv", "movie_listings"),
        ("awards_csv", "award_entries"),
    ):
        paths[option] = str(tmp_path / option)
        csv_files.write_csv(inputs[name], paths[option])
    malformed_line = make_csv_line(LISTING_EXPORT_SCHEMA, movie_id="m1", year="TBA")
    (tmp_path / "listings_csv" / "more.csv").write_text(
        f"{LISTING_HEADER}\n{malformed_line}\n"
    )

    row_counts = dict(
        collect_rows(ingest.import_csv_files(spark, str(tmp_path / "in"), **paths))
    )
    assert (
        row_counts["movie_listings_rejected"],
        row_counts["award_entries_rejected"],
    ) == (1, 0)
    for name in ("movie_listings", "award_entries"):
        # CSV cannot distinguish empty strings from nulls, and a null winner defaults to False.
        expected_df = inputs[name].replace("", None).fillna(False)
        assert collect_multiset(
            Inputs(spark, str(tmp_path / "in"), verify=True)[name]
        ) == collect_multiset(expected_df)


def test_import_resolves_columns_by_name_and_enforces_constraints(
    spark, tmp_path, store
):
    def reverse_fields(line):
        return ",".join(line.split(",")[::-1])

    listings_dir = tmp_path / "all listings"
    listings_dir.mkdir()
    first_line, second_line = (
        make_csv_line(LISTING_EXPORT_SCHEMA, movie_id=f"m{n}", movie_name=f"Title {n}")
        for n in "12"
    )
    (listings_dir / "a.csv").write_text(f"{LISTING_HEADER}\n{first_line}\n")
    (listings_dir / "b.csv").write_text(
        f"{reverse_fields(LISTING_HEADER)}\n{reverse_fields(second_line)}\n"
    )
    award_lines = (
        make_csv_line(
            AWARD_EXPORT_SCHEMA,
            nomid=nomid,
            film=film,
            category="A",
            canonicalcategory="A",
        )
        for nomid, film in (("n1", "First"), ("n1", "Again"), ("", "None at all"))
    )
    (tmp_path / "awards.csv").write_text(
        "\n".join([",".join(AWARD_EXPORT_SCHEMA.names), *award_lines])
    )

    input_dir = str(tmp_path / "in")
    awards_path = str(tmp_path / "awards.csv")
    ingest.import_csv_files(
        spark, input_dir, listings_csv=str(listings_dir), awards_csv=awards_path
    )
    assert (
        dict(collect_rows(loading.normalise_database(spark, input_dir, store)))[
            "nominations"
        ]
        == 1
    )
    expected_titles = {("m1", "Title 1"): 1, ("m2", "Title 2"): 1}
    assert (
        collect_multiset(
            Warehouse(spark, store)["imdb_movies"], "movie_id", "movie_name"
        )
        == expected_titles
    )
    assert collect_rows(Inputs(spark, input_dir)["award_entries"], "film") == [
        ("First",)
    ]
    rejected_df = spark.read.parquet(f"{input_dir}/award_entries_rejected.parquet")
    assert sorted(collect_rows(rejected_df, "reason")) == [
        ("nomid_not_null",),
        ("nomid_unique",),
    ]
    inferred_df = ingest.import_csv_table(
        spark, input_dir, csv=str(listings_dir), table="any"
    )
    assert collect_multiset(inferred_df, "movie_id", "movie_name") == expected_titles


def test_parses_records_by_file_header_and_recovers_from_crash(spark, tmp_path, store):
    reversed_header = ",".join(LISTING_EXPORT_SCHEMA.names[::-1]).upper()
    records = [
        *export(LISTING_HEADER, make_csv_line(LISTING_EXPORT_SCHEMA, movie_id="m1")),
        *export(reversed_header, "," * 12 + "m2", file_name="turned", first_id=10),
        *export(LISTING_HEADER, file_name="turned", first_id=15),
        *export(
            f"{LISTING_HEADER},year", "m3" + "," * 13, "", file_name="wide", first_id=20
        ),
        *export(
            "",
            make_csv_line(LISTING_EXPORT_SCHEMA, movie_id="m4"),
            file_name="headless",
            first_id=30,
        )[1:],
    ]
    input_dir = write_inputs(tmp_path, {"listing_csv": records})
    with stopping_at_commit(4), pytest.raises(SimulatedCrash):
        ingest.database_from_csv(spark, input_dir, store)
    row_counts_df = ingest.database_from_csv(spark, input_dir, store)
    assert_matches_sql(row_counts_df, get_reference_sql("database_from_csv"), input_dir)
    warehouse = Warehouse(spark, store)
    assert sorted(collect_rows(warehouse["imdb_movies"], "movie_id")) == [
        ("m1",),
        ("m2",),
    ]
    assert collect_multiset(warehouse["exports/rejected_listings"], "reason") == {
        ("unexpected_header",): 2
    }


def test_infers_types_per_file_and_across_files(spark, tmp_path, store):
    records = [
        *export(" n ,NA,N,,n", "+1,TRUE,x,,2", "NA,false,5.,,3", "too,few"),
        *export("NA,n", "True,1E-3", f"null,{2**63}", file_name="b.csv", first_id=10),
        *export("unused", file_name="c.csv", first_id=20),
        *export('"open', "1", file_name="d.csv", first_id=30),
    ]
    input_dir = write_inputs(tmp_path, {"listing_csv": records})
    profile_df = ingest.infer_csv_types(spark, input_dir, store)
    assert_matches_sql(profile_df, get_reference_sql("infer_csv_types"), input_dir)
    warehouse = Warehouse(spark, store)
    inferred_df = warehouse["inferred/listing_csv/rows"]
    assert inferred_df.columns == ["record_id", "NA", "n", "n_", "unused", "N__", "_"]
    assert sorted(collect_rows(inferred_df.drop("unused", "_"))) == [
        (1, True, 1.0, 2.0, "x"),
        (2, False, None, 3.0, "5."),
        (11, True, 0.001, None, None),
        (12, None, 2.0**63, None, None),
    ]
    rejected_rows = sorted(
        collect_rows(warehouse["inferred/listing_csv/rejected"], "record_id", "reason")
    )
    assert rejected_rows == [(3, "field_count"), (31, "unexpected_header")]
