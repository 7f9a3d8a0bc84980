"""Assemble windowed KPI metrics into scorecard rows with change indicators and bonus tiers.

The daily refresh, the backfill and the location scorecards all share these functions, and
differ only in their calendar and scope.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.scoring import change_pct, change_state, change_strength
from tallyboard.operators.concurrency import run_concurrently
from tallyboard.operators.windows import YTD, Calendar
from tallyboard.plans.bonus.targets import (
    NETWORK_TARGETS,
    Targets,
    with_pace_and_tier,
    with_targets,
)
from tallyboard.plans.scopes import NETWORK, PER_LOCATION, Scope
from tallyboard.plans.scorecard.kpis import KPIS, PENDING_KPI, SECTIONS, Kpi, Section
from tallyboard.plans.standard import reportable_locations
from tallyboard.sources.tables import Tables

NETWORK_NAME = "All locations"

_VALUE_COLUMNS = ("current_value", "prior_value", "ytd_value")

SectionMetrics = Mapping[str, DataFrame]


def compute_section_metrics(
    tables: Tables, calendar: Calendar, scope: Scope = NETWORK
) -> SectionMetrics:
    """Return the windowed metrics for every section, keyed by section name."""
    plans = {s.name: partial(s.measure, tables, calendar, scope) for s in SECTIONS}
    return dict(zip(plans, run_concurrently(tables.spark, *plans.values())))


def explode_by_kpi(df: DataFrame, kpis: Sequence[Kpi] = KPIS) -> DataFrame:
    """Explode each row into one row per `kpi`."""
    return df.selectExpr("*", f"explode(array({_quote_kpi_names(kpis)})) AS kpi")


def network_scorecard(
    spark: SparkSession,
    metrics: SectionMetrics,
    calendar: Calendar,
    targets: Targets = NETWORK_TARGETS,
) -> DataFrame:
    """Build one scored row per as-of date and KPI. Sections not in `metrics` get null values."""
    missing_kpis = [kpi for s in SECTIONS if s.name not in metrics for kpi in s.kpis]
    placeholders = explode_by_kpi(
        calendar.frame(spark).select("as_of"), [*missing_kpis, PENDING_KPI]
    )
    kpi_values = _union_by_name(
        [_with_null_kpi_values(placeholders), *_unpivot_sections(metrics, NETWORK)]
    )
    return _with_bonus_tier(
        with_targets(
            _with_change_and_bonus_period(kpi_values, calendar), "kpi", targets
        )
    )


def location_scorecards(
    tables: Tables, calendar: Calendar, scope: Scope = PER_LOCATION
) -> DataFrame:
    """Build one row per reportable location, as-of date and KPI, plus network rows if in scope.

    Rows include change indicators but not bonus tiers; see `with_scorecard_tiers`.
    """
    metrics = compute_section_metrics(tables, calendar, scope)
    return build_scorecards_for_locations(
        reportable_locations(tables), metrics, calendar, scope
    )


def build_scorecards_for_locations(
    locations: DataFrame, metrics: SectionMetrics, calendar: Calendar, scope: Scope
) -> DataFrame:
    """`location_scorecards` for the given locations. A section that wasn't measured is blank."""
    if scope.network:
        locations = locations.union(
            locations.sparkSession.sql(f"SELECT bigint(NULL), '{NETWORK_NAME}'")
        )
    cards = explode_by_kpi(
        locations.withColumn("as_of", F.explode(calendar.day_array()))
    )
    kpi_values = _union_by_name(
        [_with_null_kpi_values(cards.limit(0)), *_unpivot_sections(metrics, scope)]
    )
    join_condition = " AND ".join(
        f"card.{key} <=> reading.{key}" for key in (*scope.keys, "as_of", "kpi")
    )
    additive_kpis = [
        kpi for s in SECTIONS if s.name in metrics for kpi in s.kpis if kpi.summed
    ]
    default_sql = (
        f"if(card.kpi IN ({_quote_kpi_names(additive_kpis) or 'NULL'}), 0, NULL)"
    )
    scorecards = (
        cards.alias("card")
        .join(kpi_values.alias("reading"), F.expr(join_condition), "left")
        .selectExpr(
            "card.*",
            *[
                f"coalesce({column}, {default_sql}) AS {column}"
                for column in _VALUE_COLUMNS
            ],
            "insufficient",
            "first_ship",
            "last_ship",
        )
    )
    return _with_change_and_bonus_period(scorecards, calendar)


def with_scorecard_tiers(
    scorecards: DataFrame, thresholds: DataFrame, targets: Targets
) -> DataFrame:
    """Grade `location_scorecards`: a location by its own `cut_offs`, the network by `targets`."""
    thresholds = thresholds.withColumnRenamed("metric", "kpi")
    locations = (
        scorecards.filter("franchisee_id IS NOT NULL")
        .drop("period_end")
        .join(thresholds, ["franchisee_id", "kpi", "period_start"], "left")
    )
    network = with_targets(scorecards.filter("franchisee_id IS NULL"), "kpi", targets)
    return _with_bonus_tier(locations.unionByName(network))


def _with_null_kpi_values(df: DataFrame) -> DataFrame:
    """Add the KPI value and detail columns as typed nulls."""
    return df.selectExpr(
        "*",
        *[f"double(NULL) AS {column}" for column in _VALUE_COLUMNS],
        "boolean(NULL) AS insufficient",
        "date(NULL) AS first_ship",
        "date(NULL) AS last_ship",
    )


def _unpivot_sections(metrics: SectionMetrics, scope: Scope) -> list[DataFrame]:
    """Reshape each section in `metrics` from one row per window to one row per KPI."""
    return [
        metrics[section.name]
        .groupBy("as_of", *scope.keys)
        .agg(
            F.expr(f"{_kpi_array_sql(section)} AS kpis"), *map(F.expr, section.details)
        )
        .selectExpr("* EXCEPT (kpis)", "inline(kpis)")
        for section in SECTIONS
        if section.name in metrics
    ]


def _kpi_array_sql(section: Section) -> str:
    """Build SQL that aggregates a section's windows into an array with one struct per KPI.

    Each struct holds `kpi` and the `_VALUE_COLUMNS`.
    """
    spans = dict(zip(_VALUE_COLUMNS, (section.current, section.prior, YTD)))
    structs = []
    for kpi in section.kpis:
        value_exprs = [
            f"max(if(window_name = '{span.name}', double({kpi.measure}), NULL)) AS {column}"
            for column, span in spans.items()
        ]
        structs.append(f"struct('{kpi.name}' AS kpi, {', '.join(value_exprs)})")
    return f"array({', '.join(structs)})"


def _with_change_and_bonus_period(
    kpi_values: DataFrame, calendar: Calendar
) -> DataFrame:
    """Add the change indicator and bonus period columns."""
    lower_is_better = F.expr(
        f"kpi IN ({_quote_kpi_names([kpi for kpi in KPIS if kpi.lower_is_better])})"
    )
    insufficient_data = F.expr("coalesce(insufficient, kpi = 'claim_pct')")
    changes = kpi_values.withColumn(
        "change_pct", change_pct("current_value", "prior_value")
    )
    return changes.withColumns(
        {
            "change_state": change_state(
                "change_pct", lower_is_better, insufficient_data
            ),
            "strength": F.when(~insufficient_data, change_strength("change_pct")),
            **calendar.period_columns(),
        }
    )


def _with_bonus_tier(kpis_with_targets: DataFrame) -> DataFrame:
    return with_pace_and_tier(kpis_with_targets).selectExpr(
        "*", f"if(kpi = '{PENDING_KPI.name}', 'pending', tier) AS bonus_tier"
    )


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _quote_kpi_names(kpis: Sequence[Kpi]) -> str:
    return ", ".join(f"'{kpi.name}'" for kpi in kpis)
