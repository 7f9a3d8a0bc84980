"""Row-level sales extract, with separate fetch and read steps."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyboard.operators.windows import R30_CURRENT, R30_PRIOR, YTD, Calendar, within
from tallyboard.plans.standard import build_sales_facts
from tallyboard.reporting import AS_OF, Period
from tallyboard.sources.extracts import ExtractStore, ExtractRequest
from tallyboard.sources.storage import create_temp_folder
from tallyboard.sources.tables import Source, Tables

_SALES_INPUTS = ("franchisee", "job", "customer_payment")


def build_sales_request(origin: str, as_of: date) -> ExtractRequest:
    """Build one request covering every sales window for `as_of`. `origin` identifies the input."""
    date_range = Calendar.on(as_of).reach([R30_CURRENT, R30_PRIOR, YTD])
    return ExtractRequest(
        name="sales",
        parameters={
            "origin": origin,
            "first": str(date_range.start),
            "last": str(date_range.end),
        },
        schema="job_id BIGINT, sale_date DATE, order_total DECIMAL(18,2)",
    )


def extract_sales(tables: Tables, request: ExtractRequest) -> DataFrame:
    """Return all sales in the requested date range."""
    period = Period(
        *(date.fromisoformat(request.parameters[key]) for key in ("first", "last"))
    )
    sales = build_sales_facts(tables).filter(within(period))
    return sales.selectExpr("job_id", "day AS sale_date", "sales_total AS order_total")


def cached_sales_extract(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date = AS_OF,
    origin: str | None = None,
) -> DataFrame:
    """Write the sales extract for `as_of` to `output` as JSON and read back the stored copy.

    A rerun with the same `output` and `origin` reuses a complete extract and rebuilds an
    incomplete one. `origin` defaults to the source folder; DataFrame inputs need an explicit
    `origin` when `output` is set.
    """
    tables = Tables.of(spark, source)
    if output and not origin and any(map(tables.is_given, _SALES_INPUTS)):
        raise ValueError(
            "Name the origin of the frames, or another source's extract may be reused"
        )
    store = ExtractStore(spark, output or create_temp_folder(spark, "extracts"))
    request = build_sales_request(origin or str(tables.folder), as_of)
    store.fetch(store.write_manifest([request]), lambda req: extract_sales(tables, req))
    return store.read(request)
