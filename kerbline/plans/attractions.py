"""Match attractions to streets from their free-text addresses, using manual corrections and fuzzy matching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    lower,
    split_part,
    when,
)

from kerbline.functions import streets
from kerbline.functions.text import contains_all
from kerbline.operators.evaluation import with_columns_no_pushdown
from kerbline.operators.joins import lookup_join
from kerbline.operators.similarity import SIMILARITY_THRESHOLD
from kerbline.plans.corrections import with_corrected_address
from kerbline.plans.dictionary import ENTRY_COLUMNS, read_entries, find_similar_entries
from kerbline.sources.sinks import store
from kerbline.sources.tables import read_source

LOCATED_ATTRACTIONS = "located_attractions"

_ATTRACTION_COLUMNS = ["attraction_id", "tourist_spot"]
_ADDRESS_COLUMNS = ["borough", "street_text"]


def attraction_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every attraction with its parsed ``borough`` and ``street_text`` and a ``corrected`` flag.

    The street is the text between the house number and the borough keyword. A manual correction overrides the
    street but never the borough.
    """
    address = col("address")
    attractions = (
        read_source(spark, data_dir, "attractions")
        .select(
            *_ATTRACTION_COLUMNS,
            streets.truncate_at_postal_code(address).alias("address"),
        )
        .withColumn("word", streets.find_borough_keyword(address))
    )
    street_address = coalesce(split_part("address", "word", lit(1)), address)
    normalized_address = streets.apply_rewrites(
        lower(street_address), streets.ATTRACTION_REWRITES
    )
    corrected = with_corrected_address(
        attractions,
        read_source(spark, data_dir, "address_fixes"),
        "attraction",
        "tourist_spot",
    )
    address_fields = {
        "borough": streets.keyword_to_borough_code(col("word")),
        "street_text": streets.strip_house_number(
            coalesce("fixed_address", normalized_address)
        ),
    }
    return with_columns_no_pushdown(corrected, address_fields).select(
        *_ATTRACTION_COLUMNS,
        *_ADDRESS_COLUMNS,
        isnotnull("fixed_address").alias("corrected"),
    )


def located_attractions(
    spark: SparkSession, data_dir: str, threshold: int = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Fuzzy-match attractions to dictionary entries in the same borough, returning one row per match."""
    attractions = attraction_addresses(spark, data_dir)
    matches = find_similar_entries(
        attractions, read_entries(spark, data_dir), "street_text", threshold
    )
    return lookup_join(attractions, matches, _ADDRESS_COLUMNS).select(
        *_ATTRACTION_COLUMNS, *ENTRY_COLUMNS, "score"
    )


def parse_attraction_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the borough and street from each attraction's address, applying manual corrections."""
    return attraction_addresses(spark, data_dir).drop("tourist_spot")


def build_attractions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: int = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Match attractions to streets and write the result."""
    return store(
        located_attractions(spark, data_dir, threshold), out_dir, LOCATED_ATTRACTIONS
    )


def attractions_per_street(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count matched attractions per dictionary entry, omitting entries with none, and write the result."""
    counts = (
        located_attractions(spark, data_dir)
        .groupBy(ENTRY_COLUMNS)
        .agg(count("*").alias("attraction_count"))
    )
    return store(counts, out_dir, "attractions_per_street")


def unmatched_attractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List attractions with no matching street, and the reason, as candidates for manual correction."""
    attractions = attraction_addresses(spark, data_dir)
    matches = find_similar_entries(
        attractions, read_entries(spark, data_dir), "street_text"
    )
    unmatched = lookup_join(
        attractions,
        matches.select(_ADDRESS_COLUMNS).distinct(),
        _ADDRESS_COLUMNS,
        "left_anti",
    )
    reason = when(isnull("street_text"), "no_address").when(
        isnull("borough"), "no_borough"
    )
    return unmatched.select(
        *_ATTRACTION_COLUMNS,
        *_ADDRESS_COLUMNS,
        reason.otherwise("no_street").alias("reason"),
    )


def search_address_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    address_terms: Sequence[str] = ("museum",),
    name_terms: Sequence[str] = ("american", "museum"),
) -> DataFrame:
    """Search the dictionary by keyword for candidate attraction addresses, to help write manual corrections.

    Attractions whose street text contains all ``address_terms`` are joined to the entries in the same borough
    whose name contains all ``name_terms``.
    """
    attractions = attraction_addresses(spark, data_dir).filter(
        contains_all(col("street_text"), address_terms)
    )
    entries = read_entries(spark, data_dir).filter(
        contains_all(col("address_name"), name_terms)
    )
    return lookup_join(attractions, entries, ["borough"]).select(
        *_ATTRACTION_COLUMNS, *_ADDRESS_COLUMNS, "street_code", "address_name"
    )
