"""Incrementally maintain a table of the latest billing for each shipment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.operators.concurrency import run_concurrently
from tallyboard.operators.joins import prefilter_by_batch_keys
from tallyboard.operators.merging import append_new_rows, upsert
from tallyboard.operators.reuse import cached
from tallyboard.sources.ledger import newly_arrived
from tallyboard.sources.schemas import SCHEMAS
from tallyboard.sources.storage import create_temp_folder
from tallyboard.sources.tables import Source, Tables
from tallyboard.sources.versioned import VersionedTable

# Sort key for billings: the greatest value is the latest. This is a total order, so out-of-order
# or replayed batches can't change which billing is kept.
_BILLING_STRUCT = "struct(invoice_date, invoice_no, total, weight, ship_date)"


class BillingStore:
    """Stores the `latest_billing` table, plus `untracked_lines` for lines with no tracking number.

    Shipments are partitioned by the month of their first invoice, so a batch rewrites only the
    current month and any older months that contain rebilled shipments.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = """tracking_no STRING, invoice_date DATE, invoice_no BIGINT, total DOUBLE,
            weight DOUBLE, ship_date STRING, first_invoice_date DATE, month_start DATE"""
        self.latest = VersionedTable(
            spark, f"{folder}/latest_billing", schema, "month_start"
        )
        self.untracked = VersionedTable(
            spark, f"{folder}/untracked_lines", SCHEMAS["shipment"]
        )

    def merge(self, lines: DataFrame) -> None:
        """Merge a batch of invoice lines. Idempotent, and safe to retry after an interrupted run."""
        run_concurrently(
            lines.sparkSession,
            lambda: self._merge_tracked(lines.filter("tracking_no IS NOT NULL")),
            lambda: append_new_rows(
                self.untracked, lines.filter("tracking_no IS NULL")
            ),
        )

    def _merge_tracked(self, lines: DataFrame) -> None:
        incoming = lines.groupBy("tracking_no").agg(
            F.expr(f"max({_BILLING_STRUCT}) AS new"),
            F.expr("min(invoice_date) AS new_first"),
        )
        with cached(incoming):
            upsert(self.latest, self._changes(incoming), "tracking_no")

    def _changes(self, incoming: DataFrame) -> DataFrame:
        existing = self.latest.read().selectExpr(
            "tracking_no",
            f"{_BILLING_STRUCT} AS old",
            "first_invoice_date AS old_first",
            "month_start AS stored_in",
        )
        return (
            incoming.join(
                prefilter_by_batch_keys(existing, incoming, "tracking_no"),
                "tracking_no",
                "left",
            )
            .filter("old IS NULL OR new > old OR new_first < old_first")
            .selectExpr(
                "tracking_no",
                "inline(array(greatest(new, old)))",
                "least(new_first, old_first) AS first_invoice_date",
                "trunc(least(new_first, old_first), 'month') AS month_start",
                "stored_in",
            )
        )


def shipment_invoice_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert unprocessed invoice files into the billing store.

    Returns the latest billing per shipment, regardless of the order in which invoices arrive.
    """
    folder = output or create_temp_folder(spark, "billing")
    store = BillingStore(spark, folder)
    with newly_arrived(Tables.of(spark, source), "shipment", folder) as batch:
        store.merge(batch["shipment"])
    return store.latest.read().drop("month_start")
