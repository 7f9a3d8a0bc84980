"""Jobs that write scorecards: daily refresh, historical backfill and per-location scorecards."""

import logging
from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.operators.concurrency import run_concurrently
from tallyboard.operators.reuse import checkpoint_dataframe
from tallyboard.operators.validation import log_report, require_exact_keys
from tallyboard.operators.windows import Calendar
from tallyboard.plans.bonus.targets import NETWORK_TARGETS, Targets
from tallyboard.plans.locations.codes import location_codes
from tallyboard.plans.sales.incremental import first_deposit_merge
from tallyboard.plans.sales.totals import sales_by_window
from tallyboard.plans.scorecard.assembly import (
    SectionMetrics,
    location_scorecards,
    compute_section_metrics,
    network_scorecard,
    explode_by_kpi,
)
from tallyboard.plans.scorecard.gathering import (
    compute_available_parts,
    build_daily_plans,
)
from tallyboard.plans.scorecard.kpis import MEASURED_KPIS, PENDING_KPI
from tallyboard.plans.standard import reportable_locations
from tallyboard.reporting import AS_OF, Period
from tallyboard.sources.storage import create_temp_folder
from tallyboard.sources.tables import Source, Tables
from tallyboard.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_KPI_VALUES_SCHEMA = (
    "kpi STRING, current_value DOUBLE, prior_value DOUBLE, change_pct DOUBLE"
)

# Schemas of the tables a refresh writes to its output folder, each partitioned by as-of date.
DAILY_TABLES = {
    "scorecard": f"{_KPI_VALUES_SCHEMA}, change_state STRING, strength STRING, bonus_tier STRING",
    "top_locations": """franchisee_id BIGINT, display_name STRING, appointments BIGINT,
        list_position INT""",
    "top_designers": """designer STRING, appointments BIGINT, list_position INT,
        home_location STRING, home_code STRING""",
    "notices": "subject STRING, notice STRING",
}


def daily_table(spark: SparkSession, output: str, name: str) -> VersionedTable:
    """Return the named table from `DAILY_TABLES`, stored under `output`."""
    return VersionedTable(
        spark, f"{output}/{name}", f"as_of DATE, {DAILY_TABLES[name]}", "as_of"
    )


def daily_kpi_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date = AS_OF,
    period: Period | None = None,
    targets: Targets = NETWORK_TARGETS,
    deposits: str | None = None,
) -> DataFrame:
    """Write the `as_of` partition of each table in `DAILY_TABLES` and return that day's scorecard.

    If a source is unreadable or missing a column, only its dependent outputs are left blank and a
    notice is recorded. Any other error fails the run. The scorecard is written last, so its presence
    means the day's top lists were written too. A rerun overwrites only its own partition.

    If a `deposits` folder is given, first deposits are stored there and only new payment files are read.
    """
    tables = Tables.of(spark, source, strict=True)
    calendar = Calendar.on(as_of, period)
    output = output or create_temp_folder(spark, "refresh")
    plans = build_daily_plans(tables, calendar) | {
        "location_codes": partial(location_codes, tables)
    }
    if deposits:
        plans["sales"] = lambda: sales_by_window(
            _with_stored_deposits(tables, deposits), calendar
        )
    parts, source_errors = compute_available_parts(spark, plans)
    scorecard = _build_validated_scorecard(spark, parts, calendar, targets)
    parts["notices"] = _build_notices(spark, parts, source_errors)

    def write_partition(name: str, df: DataFrame | None) -> None:
        table = daily_table(spark, output, name)
        df = table.read([]) if df is None else df.withColumn("as_of", F.lit(as_of))
        table.replace_partitions(df, [as_of])

    run_concurrently(
        spark,
        partial(
            log_report,
            log,
            parts["notices"],
            f"{output}/notices",
            "%(subject)s: %(notice)s",
        ),
        *[
            partial(write_partition, name, parts.get(name))
            for name in DAILY_TABLES
            if name != "scorecard"
        ],
    )
    write_partition("scorecard", scorecard.coalesce(1))
    return daily_table(spark, output, "scorecard").read([as_of])


def _with_stored_deposits(tables: Tables, folder: str) -> Tables:
    return tables.replacing(
        first_deposit=first_deposit_merge(tables.spark, tables, folder)
    )


def _build_notices(
    spark: SparkSession, parts: Mapping[str, DataFrame], faults: Mapping[str, str]
) -> DataFrame:
    """Build data quality notices for source errors, skipped rows and unknown cities."""
    error_pairs = F.lit([list(error) for error in faults.items()]).cast(
        "array<array<string>>"
    )
    notices = [
        spark.range(0, 1, 1, 1)
        .select(F.explode(error_pairs))
        .selectExpr("col[0]", "col[1]")
    ]
    if "lead_time" in parts:
        notices.append(
            parts["lead_time"]
            .filter("installs = 0 OR blank_rows + non_integer_rows + negative_rows > 0")
            .selectExpr(
                "'lead_time'",
                """format_string('%s has %d usable rows; skipped %d blank, %d non-integer and %d'
                    ' negative', window_name, installs, blank_rows, non_integer_rows,
                    negative_rows)""",
            )
        )
    if "location_codes" in parts:
        notices.append(
            parts["location_codes"]
            .filter("match_kind = 'fallback'")
            .selectExpr(
                "'location_codes'",
                """format_string('No listed city in "%s" (location %d); using %s',
                    display_name, franchisee_id, code)""",
            )
        )
    return reduce(DataFrame.union, notices).toDF("subject", "notice")


def _build_validated_scorecard(
    spark: SparkSession, measured: SectionMetrics, calendar: Calendar, targets: Targets
) -> DataFrame:
    scorecard = checkpoint_dataframe(
        network_scorecard(spark, measured, calendar, targets)
    )
    require_exact_keys(scorecard, explode_by_kpi(calendar.frame(spark).select("as_of")))
    return scorecard


def scorecard_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    first: date | None = None,
    last: date = AS_OF,
    days_per_pass: int = 132,
    targets: Targets = NETWORK_TARGETS,
    period: Period | None = None,
) -> DataFrame:
    """Backfill and return the scorecards for every working day from `first` through `last`.

    `first` defaults to the start of the bonus `period`, which defaults to each day's half-year.
    Existing partitions are skipped, so an interrupted run can resume. Each pass over the sources
    computes a batch of `days_per_pass` days and is committed before the next begins.
    """
    tables = Tables.of(spark, source, strict=True)
    table = daily_table(
        spark, output or create_temp_folder(spark, "backfill"), "scorecard"
    )
    full_calendar = Calendar.working_days(
        first or (period or Period.half_year(last)).start, last
    )
    missing_days = full_calendar.without(table.partitions()).days
    for start in range(0, len(missing_days), days_per_pass):
        calendar = Calendar(missing_days[start : start + days_per_pass], period)
        scorecards = _build_validated_scorecard(
            spark, compute_section_metrics(tables, calendar), calendar, targets
        )
        num_partitions = min(len(calendar.days), spark.sparkContext.defaultParallelism)
        table.replace_partitions(
            scorecards.repartition(num_partitions, "as_of"), calendar.days
        )
    return table.read(full_calendar.days)


def location_scorecard(
    spark: SparkSession, source: Source, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Write and return current and prior values of the ten measured KPIs per reportable location.

    Feed rows are attributed to their job's location. A rerun overwrites the table.
    """
    tables = Tables.of(spark, source, strict=True)
    scorecards = location_scorecards(tables, Calendar.on(as_of)).filter(
        f"kpi <> '{PENDING_KPI.name}'"
    )
    scorecards = checkpoint_dataframe(scorecards)
    locations = reportable_locations(tables).select("franchisee_id")
    require_exact_keys(scorecards, explode_by_kpi(locations, MEASURED_KPIS))
    path = f"{output or create_temp_folder(spark, 'locations')}/location_scorecard"
    table = VersionedTable(spark, path, f"franchisee_id BIGINT, {_KPI_VALUES_SCHEMA}")
    table.overwrite(scorecards)
    return table.read()
