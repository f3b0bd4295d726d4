"""Data quality reports for the raw tables and the tables derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from reelbase.operators import constraints, near_titles, quality
from reelbase.operators.database import DerivedDatabase
from reelbase.operators.movie_changes import DELETE
from reelbase.plans.patch import Patch
from reelbase.plans.rows import union_all
from reelbase.schemas import AWARD_EXPORT_SCHEMA
from reelbase.sources.csv_records import parse_records
from reelbase.sources.inputs import Inputs


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that violate each key, reference, length and rating range constraint."""
    inputs = Inputs(spark, data_dir)
    checks = {
        "movie_listings": constraints.listing_violations,
        "listing_deliveries": constraints.listing_violations,
        "award_entries": constraints.entry_violations,
    }
    return union_all(check(inputs[table], table) for table, check in checks.items())


def award_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether matching by id and matching by title agree for each award entry."""
    inputs = Inputs(spark, data_dir)
    return quality.audit_award_links(inputs["movie_listings"], inputs["award_entries"])


def listing_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns with conflicting values across duplicate listings of a movie."""
    return quality.find_listing_conflicts(Inputs(spark, data_dir)["movie_listings"])


def credit_list_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched names and ids in each listing's parallel credit lists."""
    return quality.find_credit_list_mismatches(
        Inputs(spark, data_dir)["movie_listings"]
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that would be orphaned after the load and the feed's movie deletes."""
    inputs = Inputs(spark, data_dir)
    deletes_df = inputs["movie_changes"].filter(col("action") == DELETE)
    patch = Patch(remove=deletes_df.select("movie_id").distinct())
    return quality.find_orphan_references(
        DerivedDatabase(inputs).patched({"imdb_movies": patch})
    )


def near_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalogue titles at edit distance 1 from an unmatched nominated title."""
    inputs = Inputs(spark, data_dir)
    return near_titles.find_fuzzy_title_matches(
        inputs["movie_listings"], inputs["award_entries"]
    )


def title_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title variant with its join key and its listing and award entry counts."""
    inputs = Inputs(spark, data_dir)
    return quality.profile_title_variants(
        inputs["movie_listings"], inputs["award_entries"]
    )


def clean_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw winner value in the award export with its parsed flag and frequency."""
    parsed_df = parse_records(Inputs(spark, data_dir)["award_csv"], AWARD_EXPORT_SCHEMA)
    return quality.profile_winner_values(parsed_df.filter(isnull("reason")))
