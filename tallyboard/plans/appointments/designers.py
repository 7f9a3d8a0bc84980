"""Designer rankings, home locations and markets linked by shared designers.

Rankings group designers by name, so different people with identical names are merged.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyboard.functions.dates import trunc_to_month
from tallyboard.functions.numbers import sum_columns
from tallyboard.operators.graphs import connected_components
from tallyboard.operators.joins import join_dimension
from tallyboard.operators.ranking import DEFAULT_MAX_RANK, build_top_list, top_with_ties
from tallyboard.operators.reuse import stage_to_parquet
from tallyboard.operators.windows import NEXT7, Calendar, within
from tallyboard.plans.locations.codes import location_codes
from tallyboard.plans.scopes import NETWORK, Scope
from tallyboard.plans.standard import (
    get_active_designers,
    design_appointments,
    reportable_locations,
)
from tallyboard.reporting import AS_OF
from tallyboard.sources.tables import Source, Tables


def _count_by_designer_location(appointments: DataFrame, tables: Tables) -> DataFrame:
    """Count `appointments` per active designer and location, including the names of both.

    The minimum `posting` struct is the home location: most appointments, ties broken by name, then ID.
    """
    counts = appointments.groupBy("siteuser_id", "franchisee_id").agg(
        *sum_columns("appointments")
    )
    enriched = join_dimension(counts, reportable_locations(tables), "franchisee_id")
    return enriched.join(get_active_designers(tables), "siteuser_id").selectExpr(
        "*",
        "struct(-appointments AS rank, display_name, franchisee_id, appointments) AS posting",
    )


def count_by_designer(
    appointments: DataFrame, tables: Tables, *group_cols: str
) -> DataFrame:
    """Count `appointments` by `designer` name and `group_cols`.

    Pre-aggregating by designer ID keeps high-volume designers from skewing the join to names.
    """
    return (
        appointments.groupBy(*group_cols, "siteuser_id")
        .agg(*sum_columns("appointments"))
        .join(get_active_designers(tables), "siteuser_id")
        .groupBy(*group_cols, "designer")
        .agg(*sum_columns("appointments"))
    )


def rank_top_designers(
    tables: Tables, as_of: date, scope: Scope = NETWORK, places: int = DEFAULT_MAX_RANK
) -> DataFrame:
    """Rank the top designers within `scope` by appointments in the next seven days."""
    calendar = Calendar.on(as_of)
    upcoming = design_appointments(tables).filter(within(calendar.reach([NEXT7])))
    designers = (
        scope.assign(_count_by_designer_location(upcoming, tables))
        .groupBy(*scope.keys, "designer")
        .agg(*sum_columns("appointments"), F.expr("min(posting) AS home"))
        .withColumn("as_of", F.explode(calendar.day_array()))
    )
    ranked = build_top_list(
        designers, "appointments", ["as_of", *scope.keys], ["designer"], places
    )
    codes = location_codes(tables).selectExpr(
        "franchisee_id AS home_id", "code AS home_code"
    )
    return ranked.join(codes, F.expr("home.franchisee_id = home_id")).selectExpr(
        *scope.keys,
        "designer",
        "appointments",
        "list_position",
        "home.display_name AS home_location",
        "home_code",
    )


def top_designers(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    places: int = DEFAULT_MAX_RANK,
) -> DataFrame:
    """Return the top `places` designers by design appointments in the next seven days, with ties.

    Each row includes the name and code of the location with the most of those appointments.
    """
    return rank_top_designers(Tables.of(spark, source), as_of, places=places)


def top_designers_per_location(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top three designers by appointments per location and month, including ties."""
    tables = Tables.of(spark, source)
    keys = ["franchisee_id", "month_start"]
    appointments = design_appointments(tables).filter("day IS NOT NULL")
    monthly = count_by_designer(
        appointments.withColumn("month_start", trunc_to_month("day")), tables, *keys
    )
    return top_with_ties(monthly, "appointments", keys)


def designer_home_locations(spark: SparkSession, source: Source) -> DataFrame:
    """Return each designer's all-time appointment count and home location."""
    tables = Tables.of(spark, source)
    return (
        _count_by_designer_location(design_appointments(tables), tables)
        .groupBy("designer")
        .agg(
            *sum_columns("appointments"),
            F.expr("count(DISTINCT siteuser_id) AS people"),
            F.expr("count(DISTINCT franchisee_id) AS locations"),
            F.expr("min(posting) AS home"),
        )
        .selectExpr(
            "* EXCEPT (home)",
            "home.franchisee_id AS home_franchisee_id",
            "home.appointments AS home_appointments",
        )
    )


def designer_name_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Find active designers who share a name, with individual and merged appointment counts."""
    tables = Tables.of(spark, source)
    counts = (
        design_appointments(tables)
        .groupBy("siteuser_id")
        .agg(*sum_columns("appointments"))
    )
    designers = stage_to_parquet(
        get_active_designers(tables)
        .join(counts, "siteuser_id", "left")
        .selectExpr(
            "siteuser_id", "designer", "coalesce(appointments, 0) AS own_appointments"
        )
    )
    duplicate_names = (
        designers.groupBy("designer")
        .agg(
            F.expr("count(*) AS people"),
            F.expr("sum(own_appointments) AS merged_appointments"),
        )
        .filter("people > 1")
    )
    return join_dimension(designers, duplicate_names, "designer").select(
        "siteuser_id", "designer", "people", "own_appointments", "merged_appointments"
    )


def shared_designer_markets(spark: SparkSession, source: Source) -> DataFrame:
    """Group locations into markets: connected components over shared designers (by ID, not name).

    Each designer's locations are linked to the one with the smallest ID. This yields the same
    components as linking every pair, using only one edge per location.
    """
    tables = Tables.of(spark, source)
    designer_locations = (
        design_appointments(tables).select("siteuser_id", "franchisee_id").distinct()
    )
    edges = stage_to_parquet(
        designer_locations.join(
            get_active_designers(tables), "siteuser_id", "left_semi"
        )
        .withColumn(
            "hub", F.min("franchisee_id").over(Window.partitionBy("siteuser_id"))
        )
        .groupBy("franchisee_id", "hub")
        .agg(F.expr("count(*) AS designers"))
    )
    components = connected_components(
        edges.selectExpr("franchisee_id AS a", "hub AS b")
    )
    return (
        reportable_locations(tables)
        .join(components.toDF("franchisee_id", "component"), "franchisee_id", "left")
        .join(edges.filter("franchisee_id = hub"), "franchisee_id", "left")
        .withColumn("market_id", F.coalesce("component", "franchisee_id"))
        .selectExpr(
            "franchisee_id",
            "market_id",
            "count(*) OVER (PARTITION BY market_id) AS market_locations",
            "sum(coalesce(designers, 0)) OVER (PARTITION BY market_id) AS market_designers",
        )
    )
