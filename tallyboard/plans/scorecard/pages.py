"""Publish the dashboard as static pages at fixed paths, for wall screens that reload them.

Spark renders, validates and writes the pages. Cards with an unreadable source show dashes while the
others are published normally. A stale page is preferable to a broken one, so a page that fails
validation is rejected and the last valid version stays in place.
"""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyboard.operators.concurrency import run_concurrently
from tallyboard.operators.reuse import checkpoint_dataframe, stage_to_parquet
from tallyboard.operators.validation import log_report, require_empty
from tallyboard.operators.windows import Calendar
from tallyboard.plans.appointments.outlook import REFRESH_TIME
from tallyboard.plans.bonus.targets import NETWORK_TARGETS, Targets, location_targets
from tallyboard.plans.scopes import NETWORK_AND_LOCATIONS
from tallyboard.plans.scorecard.assembly import (
    NETWORK_NAME,
    network_scorecard,
    build_scorecards_for_locations,
    with_scorecard_tiers,
)
from tallyboard.plans.scorecard.gathering import (
    PlanBuilders,
    compute_available_parts,
    build_daily_plans,
)
from tallyboard.plans.scorecard.markup import (
    parse_rendered_cards,
    load_default_template,
    render_pages,
    build_page_slots,
)
from tallyboard.plans.standard import reportable_locations
from tallyboard.reporting import AS_OF, Period
from tallyboard.sources.storage import ListedFile, SharedPath, create_temp_folder
from tallyboard.sources.tables import Source, Tables
from tallyboard.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_MAX_CONCURRENT_MOVES = 16


def wall_screen_refresh(
    spark: SparkSession,
    source: Source,
    address: str | None = None,
    as_of: date = AS_OF,
    refresh_time: time = REFRESH_TIME,
    period: Period | None = None,
    template: str | None = None,
    targets: Targets = NETWORK_TARGETS,
) -> DataFrame:
    """Publish the network page to the path `address` and return the cards parsed from that file.

    The file is replaced atomically. A page with an unfilled slot raises `InvalidResult` instead.
    """
    tables = Tables.of(spark, source, strict=True)
    calendar = Calendar.on(as_of, period)
    parts = _compute_page_parts(spark, build_daily_plans(tables, calendar))
    scorecard = network_scorecard(spark, parts, calendar, targets).selectExpr(
        "*", "bigint(NULL) AS franchisee_id", f"'{NETWORK_NAME}' AS display_name"
    )
    page = checkpoint_dataframe(
        _render_scorecard_pages(scorecard, parts, template, as_of, refresh_time)
    )
    require_empty(
        page.filter("problem IS NOT NULL").select("problem"), "The page is broken"
    )

    address = address or f"{create_temp_folder(spark, 'wall')}/index.html"
    folder, _, file_name = address.rpartition("/")
    _write_page_files(page, folder or ".", lambda _: file_name)
    published_cards = parse_rendered_cards(
        spark.read.text(address, wholetext=True).toDF("html")
    )
    return checkpoint_dataframe(
        published_cards.selectExpr(f"DATE '{as_of}' AS as_of", "*")
    )


def dashboard_pages(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date = AS_OF,
    refresh_time: time = REFRESH_TIME,
    period: Period | None = None,
    template: str | None = None,
    targets: Targets = NETWORK_TARGETS,
) -> DataFrame:
    """Render and publish the network and location pages, and return a status row for each.

    `template` is HTML with a `{{slot}}` for each KPI and for `title`, `as_of`, `refreshed`,
    `top_locations` and `top_designers`. Each page's `status` is 'written', 'unchanged' or
    'refused'. A location's cards show bonus tiers where `kpi_target` defines thresholds for it.
    """
    tables, calendar = Tables.of(spark, source, strict=True), Calendar.on(as_of, period)
    tables, scope = tables.empty_if_missing("kpi_target"), NETWORK_AND_LOCATIONS
    dimension_readers = {
        "franchisee": reportable_locations,
        "kpi_target": location_targets,
    }
    dimension_plans = {
        name: partial(reader, tables) for name, reader in dimension_readers.items()
    }
    parts = _compute_page_parts(
        spark, build_daily_plans(tables, calendar, scope) | dimension_plans
    )
    for name in dimension_readers.keys() - parts.keys():
        parts[name] = dimension_readers[name](Tables(spark).empty_if_missing(name))

    scorecards = build_scorecards_for_locations(
        parts["franchisee"], parts, calendar, scope
    )
    tiered_scorecards = with_scorecard_tiers(
        checkpoint_dataframe(scorecards), parts["kpi_target"], targets
    )
    pages = _render_scorecard_pages(
        tiered_scorecards, parts, template, as_of, refresh_time
    )
    return publish_pages(pages, output or create_temp_folder(spark, "pages"))


def publish_pages(pages: DataFrame, output: str) -> DataFrame:
    """Write each valid, changed page to `pages/<page>.html` under `output`.

    The `page_index` table records the digest of every published page and the validation error of
    every rejected one.
    """
    spark = pages.sparkSession
    schema = "page STRING, shown STRING, problem STRING"
    index = VersionedTable(spark, f"{output}/page_index", schema)
    pages_with_status = stage_to_parquet(
        pages.join(index.read().drop("problem"), "page", "left").selectExpr(
            "*",
            """CASE WHEN problem IS NOT NULL THEN 'refused'
                WHEN digest = shown THEN 'unchanged' ELSE 'written' END AS status""",
        )
    )
    if not pages_with_status.filter("status <> 'unchanged'").isEmpty():
        select_index_rows = partial(pages_with_status.selectExpr, "page", "problem")
        if index.exists():
            # Invalidate changed pages' digests first, so a failed run can't leave stale ones behind.
            index.overwrite(
                select_index_rows("if(status = 'written', NULL, shown) AS shown")
            )
        changed = pages_with_status.filter("status = 'written'")
        rejected = pages_with_status.filter("status = 'refused'")
        run_concurrently(
            spark,
            partial(_write_page_files, changed, f"{output}/pages", "{}.html".format),
            partial(
                log_report,
                log,
                rejected,
                index.path,
                "Refused the page %(page)s: %(problem)s",
            ),
        )
        index.overwrite(
            select_index_rows("if(status = 'written', digest, shown) AS shown")
        )
    return pages_with_status.select(
        "page", "franchisee_id", "status", "problem", "html"
    )


def _compute_page_parts(
    spark: SparkSession, plans: PlanBuilders
) -> dict[str, DataFrame]:
    parts, source_errors = compute_available_parts(spark, plans)
    for name, reason in source_errors.items():
        log.warning("Publishing without %s: %s", name, reason)
    return parts


def _render_scorecard_pages(
    scorecards: DataFrame,
    top_lists: dict,
    template: str | None,
    as_of: date,
    refresh_time: time,
) -> DataFrame:
    slots = build_page_slots(scorecards, top_lists, as_of)
    return render_pages(
        slots,
        template or load_default_template(),
        datetime.combine(as_of, refresh_time),
    )


def _write_page_files(
    pages: DataFrame, folder: str, file_name: Callable[[str], str]
) -> None:
    """Write each page's `html` to a staging file from the executors, then move it into `folder`."""
    spark = pages.sparkSession
    staging_path = f"{create_temp_folder(spark, 'drafts', folder)}/pages"
    repartitioned = pages.select("page", "html").repartition(
        spark.sparkContext.defaultParallelism
    )
    repartitioned.write.partitionBy("page").text(staging_path)

    def publish_file(staged_file: ListedFile) -> None:
        page = staged_file.path.split("/")[-2].removeprefix("page=")
        SharedPath(spark, staged_file.path).publish_as(
            SharedPath(spark, f"{folder}/{file_name(page)}")
        )

    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        list(pool.map(publish_file, SharedPath(spark, staging_path).files()))
