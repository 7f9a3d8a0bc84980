"""Detect duplicate rows from repeated entry or loading. The KPIs do not deduplicate them."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tallyboard.functions.display import concat_text
from tallyboard.functions.numbers import percent
from tallyboard.sources.tables import Source, Tables

AUDITED_SOURCES = (
    "customer_payment",
    "appointment",
    "lead_time_feed",
    "refacing_feed",
    "mfg_sheet",
    "shipment",
)


def double_entry_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the duplicate rows in each source, which inflate downstream counts.

    Rows are duplicates if all columns except `id` match under null-safe equality. Only a hash of
    each row is shuffled, so long strings and arrays do not increase the shuffle size.
    """
    tables = Tables.of(spark, source)
    reports = [
        _count_duplicates(tables[name].drop("id"), name) for name in AUDITED_SOURCES
    ]
    report = reduce(DataFrame.union, reports)
    return report.withColumn("surplus_pct", percent("surplus_rows", "total_rows"))


def _count_duplicates(df: DataFrame, source_name: str) -> DataFrame:
    row_hash = F.unhex(F.sha2(_serialize_value(F.struct(*df.columns), df.schema), 256))
    hash_counts = df.groupBy(row_hash.alias("digest")).agg(F.expr("count(*) AS copies"))
    return hash_counts.selectExpr(
        f"'{source_name}' AS source_name",
        "coalesce(sum(copies), 0) AS total_rows",
        "coalesce(sum(copies - 1), 0) AS surplus_rows",
        "coalesce(max(copies), 0) AS most_copies",
    )


def _serialize_value(value: Column, data_type: DataType) -> Column:
    """Serialize a value to a self-delimiting string that is identical only for equal values."""
    match data_type:
        case StructType():
            fields = [
                _serialize_value(value[field.name], field.dataType)
                for field in data_type
            ]
            parts = [F.when(value.isNotNull(), "("), *fields]
        case ArrayType():
            elements = F.transform(
                value, lambda x: _serialize_value(x, data_type.elementType)
            )
            parts = [F.array_size(value), ":", F.array_join(elements, "")]
        case StringType():
            parts = [F.octet_length(value), ":", value]
        case TimestampNTZType():
            epoch = F.expr("TIMESTAMP_NTZ '1970-01-01'")
            parts = [F.timestamp_diff("microsecond", epoch, value), ";"]
        case DoubleType():
            # Adding zero normalizes -0.0 to 0.0, so these equal values serialize identically.
            parts = [value + 0.0, ";"]
        case _:
            parts = [value.cast("string"), ";"]
    return F.coalesce(concat_text(*parts), F.lit("?"))
