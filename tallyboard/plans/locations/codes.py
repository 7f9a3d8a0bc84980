"""Derive a location's short code from its free-text name."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.text import strip
from tallyboard.operators.reuse import checkpoint_dataframe
from tallyboard.operators.validation import log_report
from tallyboard.sources.storage import create_temp_folder
from tallyboard.sources.tables import Source, Tables
from tallyboard.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# Prefix shared by most location names.
BRAND = "Ondrava Cabinets"

# City name prefixes that do not affect the code.
DIRECTIONS = ("North", "South", "East", "West", "Central", "Greater")

_NGRAM_LENGTH = 3


def location_codes(tables: Tables, brand: str = BRAND) -> DataFrame:
    """Return `code` and `match_kind` for each `franchisee_id` and `display_name`.

    The brand prefix is stripped from the name, then the first matching rule determines the code:

    - exact: the name equals a city in the lookup table;
    - direction: the name equals a city once its direction prefix is removed;
    - substring: the name contains a city, ignoring case; the first listed city takes precedence;
    - fallback: the name's first three ASCII letters in uppercase, or '?'.

    A null or empty name gets the match kind 'empty' and an empty code.
    """
    unbranded = F.regexp_replace(
        "display_name", rf"(?iu)\A\Q{brand}\E\p{{IsWhite_Space}}", ""
    )
    locations = tables["franchisee"].select("id", "display_name", strip(unbranded))
    locations = locations.toDF("franchisee_id", "display_name", "place")
    fallback_code = "nullif(upper(left(regexp_replace(place, '[^A-Za-z]', ''), 3)), '')"
    is_unnamed = "coalesce(display_name, '') = ''"
    matches = _find_best_city_matches(locations, tables["location_code"])
    return locations.join(matches, "franchisee_id", "left").selectExpr(
        "franchisee_id",
        "display_name",
        f"if({is_unnamed}, '', coalesce(best.code, {fallback_code}, '?')) AS code",
        f"if({is_unnamed}, 'empty', coalesce(best.kind, 'fallback')) AS match_kind",
    )


def _find_best_city_matches(locations: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the `best` city match per location, omitting unmatched locations.

    Every rule requires the name to contain the city, so the city's leading n-gram is used as a
    blocking key. This allows an equi-join instead of a cross join of names and cities.
    """
    name_ngrams = locations.withColumn(
        "fragment", F.explode(_char_ngrams(F.lower("place")))
    )
    city_prefixes = cities.withColumn(
        "fragment", F.expr(f"left(lower(city), {_NGRAM_LENGTH})")
    )
    without_direction = f"regexp_replace(place, '^({'|'.join(DIRECTIONS)}) ', '')"
    rule_priority = (
        f"CASE city WHEN place THEN 1 WHEN {without_direction} THEN 2 ELSE 3 END"
    )
    candidates = (
        name_ngrams.join(city_prefixes, "fragment")
        .filter("contains(lower(place), lower(city))")
        .withColumn("rule", F.expr(rule_priority))
        .withColumn("kind", F.expr("elt(rule, 'exact', 'direction', 'substring')"))
    )
    return candidates.groupBy("franchisee_id").agg(
        F.expr("min(struct(rule, ord, code, kind)) AS best")
    )


def _char_ngrams(text: Column) -> Column:
    """Return the distinct character n-grams of lengths 0 through `_NGRAM_LENGTH`."""
    ngrams = [
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"))
        for length in range(_NGRAM_LENGTH + 1)
    ]
    return F.array_distinct(F.concat(*ngrams))


def location_code_lookup(
    spark: SparkSession, source: Source, output: str | None = None, brand: str = BRAND
) -> DataFrame:
    """Return the short code and matching rule for every location, including non-reportable ones.

    Names that used the fallback are written to the `fallback_names` table so that their cities can
    be added to the lookup table.
    """
    codes = checkpoint_dataframe(location_codes(Tables.of(spark, source), brand))
    path = f"{output or create_temp_folder(spark, 'codes')}/fallback_names"
    report = VersionedTable(
        spark, path, "franchisee_id BIGINT, display_name STRING, code STRING"
    )
    report.overwrite(codes.filter("match_kind = 'fallback'"))
    message = "No listed city in %(display_name)r (location %(franchisee_id)s); using %(code)s"
    log_report(log, report.read(), path, message)
    return codes.drop("display_name")
