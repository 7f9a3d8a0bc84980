"""Check source freshness, referential integrity and the impact of the standard filters."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.dates import parse_iso_date, typed_date
from tallyboard.functions.numbers import money
from tallyboard.functions.text import strip
from tallyboard.operators.joins import join_dimension
from tallyboard.operators.windows import R30_CURRENT
from tallyboard.plans.standard import LOCATION_RULES, NEW_ORDER_RULES, get_deposit_dates
from tallyboard.reporting import AS_OF
from tallyboard.sources.tables import Source, Tables

# Maps each parent table to the tables that reference it through a `<table>_id` foreign key.
CHILD_TABLES = {
    "franchisee": ("job", "appointment"),
    "siteuser": ("appointment",),
    "job": ("customer_payment", "job_line", "lead_time_feed", "mfg_sheet", "shipment"),
}


def source_health_report(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Report each dated source's freshness; `silent` means no rows in the rolling window."""
    tables = Tables.of(spark, source)
    raw_date = F.col("cell")
    # The raw date SQL and parsing expression for each source. Rows are counted per raw value
    # first, so each distinct value is parsed only once.
    date_exprs = {
        "customer_payment": ("date(date_added)", raw_date),
        "appointment": ("date(date_and_time_starts)", raw_date),
        "lead_time_feed": ("install_date", raw_date),
        "refacing_feed": ("left(sold_at, 10)", parse_iso_date(raw_date)),
        "mfg_sheet": ("order_date", typed_date(strip(raw_date), as_of)),
        "shipment": ("ship_date", parse_iso_date(raw_date)),
    }
    reports = []
    for name, (raw_sql, day) in date_exprs.items():
        counts = (
            tables[name]
            .groupBy(F.expr(f"{raw_sql} AS cell"))
            .count()
            .withColumn("day", day)
        )
        reports.append(
            counts.selectExpr(
                "*", f"datediff(day, DATE '{as_of}') AS ahead"
            ).selectExpr(
                f"'{name}' AS source_name",
                _conditional_count_sql("true", "total_rows"),
                _conditional_count_sql("day IS NULL", "undated_rows"),
                _conditional_count_sql("ahead > 0", "future_rows"),
                _conditional_count_sql(
                    f"ahead BETWEEN {R30_CURRENT.first} AND 0", "recent_rows"
                ),
                "max(if(ahead <= 0, day, NULL)) AS newest_day",
            )
        )
    return reduce(DataFrame.union, reports).selectExpr(
        "*",
        f"datediff(DATE '{as_of}', newest_day) AS lag_days",
        "recent_rows = 0 AS silent",
    )


def _conditional_count_sql(condition: str, alias: str, count_col: str = "count") -> str:
    return f"coalesce(sum(if({condition}, {count_col}, 0)), 0) AS {alias}"


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count the null and orphaned references per foreign key, which an inner join would drop."""
    tables = Tables.of(spark, source)
    reports = [
        _count_orphans(tables, parent, children)
        for parent, children in CHILD_TABLES.items()
    ]
    return reduce(DataFrame.union, reports)


def _count_orphans(tables: Tables, parent: str, children: Sequence[str]) -> DataFrame:
    """Count orphans for all child tables together, so that the parent is joined only once."""
    foreign_key = f"{parent}_id"
    child_keys = [
        tables[child].selectExpr(f"{foreign_key} AS id", f"'{child}' AS child")
        for child in children
    ]
    key_counts = (
        reduce(DataFrame.union, child_keys)
        .groupBy("id")
        .agg(*[F.expr(f"count_if(child = '{child}') AS {child}") for child in children])
        .join(tables[parent].selectExpr("id", "true AS known"), "id", "left")
        .selectExpr("*", "id IS NOT NULL AND known IS NULL AS orphan")
    )
    reports = [f"""struct('{child}' AS child_table, '{foreign_key}' AS child_column,
            {_conditional_count_sql("true", "total_rows", child)},
            {_conditional_count_sql("id IS NULL", "null_rows", child)},
            {_conditional_count_sql("orphan", "orphan_rows", child)},
            count_if(orphan AND {child} > 0) AS orphan_ids)""" for child in children]
    return key_counts.selectExpr(f"array({', '.join(reports)}) AS reports").select(
        F.inline("reports")
    )


def standard_filter_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report the job count and order value that each standard filter removes from system sales.

    Each job is attributed to the first filter it fails; jobs that pass all filters are 'counted'.
    """
    tables = Tables.of(spark, source)
    locations = tables["franchisee"].selectExpr(
        "id AS franchisee_id",
        "true AS located",
        f"{_first_failed_rule_sql(LOCATION_RULES)} AS site_fault",
    )
    jobs = tables["job"].selectExpr(
        "id AS job_id",
        "franchisee_id",
        "order_total",
        f"{_first_failed_rule_sql(NEW_ORDER_RULES)} AS fault",
    )
    outcome = """coalesce(if(located, NULL, 'no_location'), site_fault, fault,
        if(day IS NULL, 'no_deposit', 'counted')) AS outcome"""
    return (
        join_dimension(jobs, locations, "franchisee_id", "left")
        .join(get_deposit_dates(tables), "job_id", "left")
        .groupBy(F.expr(outcome))
        .agg(
            F.expr("count(*) AS jobs"), money(F.sum("order_total")).alias("order_value")
        )
    )


def _first_failed_rule_sql(rules: dict[str, str]) -> str:
    cases = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{name}'" for name, rule in rules.items()
    )
    return f"CASE {cases} END"
