"""Parse the list of courts from the API listing and from the manually maintained court file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketmill.functions.strict_json import with_json_object
from docketmill.operators.pagination import unnest_results
from docketmill.schemas import COURTS, ROW_POSITION

# The listing's entry for the district courts as a whole. It has no dockets of its own.
UMBRELLA_COURT = "usdistct"


def active_courts(court_pages: DataFrame) -> DataFrame:
    """Return the distinct ``court_slug`` of every court listed without an end date in any page's ``body``."""
    entries = unnest_results(court_pages.select("body"), "entry")
    court = F.col("court")
    return (
        with_json_object(
            entries, "court", F.col("entry"), "id: variant, end_date: string"
        )
        .filter(
            court["end_date"].isNull() & (F.schema_of_variant(court["id"]) == "STRING")
        )
        .select(court["id"].cast("string").alias("court_slug"))
        .filter(F.col("court_slug") != UMBRELLA_COURT)
        .distinct()
    )


def validate_court_file(lines: DataFrame) -> DataFrame:
    """Parse each line after the header into a court record with a rejection ``reason``, which is null if valid.

    Slugs are lower-cased and no fields are trimmed. For duplicate slugs, only the first occurrence is valid.
    """
    with_position = lines.select("line", F.struct(*ROW_POSITION).alias("place"))
    header_position = with_position.agg(F.min("place")).scalar()
    fields = F.split("line", ",")
    courts = (
        with_position.filter(F.col("place") != header_position)
        .withColumns(
            {
                name: F.nullif(F.get(fields, index), F.lit(""))
                for index, name in enumerate(COURTS)
            }
        )
        .withColumn("court_slug", F.lower("court_slug"))
    )
    first_positions = courts.groupBy("court_slug").agg(
        F.min("place").alias("first_place")
    )
    reason = F.when(F.col("court_slug").isNull(), "empty_slug").when(
        F.col("place") != F.col("first_place"), "repeated_slug"
    )
    return courts.join(first_positions, "court_slug", "left").select(
        *COURTS, "line", reason.alias("reason")
    )
