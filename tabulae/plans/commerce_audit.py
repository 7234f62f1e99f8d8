"""Audit and cleaning of the wide order table (one row per item and payment).

The audits are global aggregates over the few columns they name, so the
Parquet scan reads only those columns.  Exact repeated rows are a known defect
of the export; the table promises that rows with equal ``index`` are copies,
so distinct rows are counted on ``index`` alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulae.operators.quality import cast_timestamps, dedup_rows, key_audit, negative_rows, null_counts, quality_report
from tabulae.sources.schemas import (
    AUDITED_AMOUNT_COLUMNS,
    AUDITED_ID_COLUMNS,
    AUDITED_MILESTONE_COLUMNS,
    LIFECYCLE_COLUMNS,
)
from tabulae.sources.storage import new_location, write_table
from tabulae.sources.tables import read_table


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_lines")


def order_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row of NULL counts for the four ids and three amounts, in one pass.
    The column names are the report's Portuguese headings."""
    return null_counts(
        _orders(spark, folder),
        {
            "order_id_nulos": "order_id",
            "customer_id_nulos": "customer_id",
            "product_id_nulos": "product_id",
            "seller_id_nulos": "seller_id",
            "price_nulos": "price",
            "freight_nulos": "freight_value",
            "payment_nulos": "payment_value",
        },
    )


ORDER_NULL_COUNTS_SQL = """
SELECT sum(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END)::BIGINT AS order_id_nulos,
       sum(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END)::BIGINT AS customer_id_nulos,
       sum(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END)::BIGINT AS product_id_nulos,
       sum(CASE WHEN seller_id IS NULL THEN 1 ELSE 0 END)::BIGINT AS seller_id_nulos,
       sum(CASE WHEN price IS NULL THEN 1 ELSE 0 END)::BIGINT AS price_nulos,
       sum(CASE WHEN freight_value IS NULL THEN 1 ELSE 0 END)::BIGINT AS freight_nulos,
       sum(CASE WHEN payment_value IS NULL THEN 1 ELSE 0 END)::BIGINT AS payment_nulos
FROM order_lines
"""


def order_missing_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of approval, delivery and estimated-delivery times."""
    return null_counts(
        _orders(spark, folder),
        {
            "aprovacao_nula": "order_approved_at",
            "entrega_nula": "order_delivered_customer_date",
            "previsao_nula": "order_estimated_delivery_date",
        },
    )


ORDER_MISSING_MILESTONES_SQL = """
SELECT sum(CASE WHEN order_approved_at IS NULL THEN 1 ELSE 0 END)::BIGINT AS aprovacao_nula,
       sum(CASE WHEN order_delivered_customer_date IS NULL THEN 1 ELSE 0 END)::BIGINT AS entrega_nula,
       sum(CASE WHEN order_estimated_delivery_date IS NULL THEN 1 ELSE 0 END)::BIGINT AS previsao_nula
FROM order_lines
"""


def order_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Total rows beside the number of different order-item keys.

    The gap mixes exact repeats, the payment rows of one item and NULL keys.
    """
    return key_audit(_orders(spark, folder), "order_unique_id", "total_registros", "registros_unicos")


ORDER_KEY_AUDIT_SQL = """
SELECT count(*) AS total_registros, count(DISTINCT order_unique_id) AS registros_unicos FROM order_lines
"""


def order_timestamps_cast(spark: SparkSession, folder: str) -> DataFrame:
    """``index`` and the six lifecycle columns as session-zone timestamps."""
    orders = _orders(spark, folder).select("index", *LIFECYCLE_COLUMNS)
    return cast_timestamps(orders, LIFECYCLE_COLUMNS)


ORDER_TIMESTAMPS_CAST_SQL = """
SELECT index, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
       order_delivered_customer_date, order_estimated_delivery_date, shipping_limit_date
FROM order_lines
"""


def orders_negative_price(spark: SparkSession, folder: str) -> DataFrame:
    """Whole order rows with a negative price, repeats kept."""
    return negative_rows(_orders(spark, folder), "price")


ORDERS_NEGATIVE_PRICE_SQL = "SELECT * FROM order_lines WHERE price < 0"


def order_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The commerce audit as (metric, value) rows: rows, NULL counts, distinct
    keys, distinct rows and negative prices."""
    return quality_report(
        _orders(spark, folder),
        null_columns=[*AUDITED_ID_COLUMNS, *AUDITED_AMOUNT_COLUMNS, *AUDITED_MILESTONE_COLUMNS],
        key="order_unique_id",
        non_negative="price",
        copy_key="index",
    )


ORDER_QUALITY_REPORT_SQL = """
WITH m AS (
  SELECT count(*) AS total_rows,
         count(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
         count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
         count(*) FILTER (WHERE product_id IS NULL) AS null_product_id,
         count(*) FILTER (WHERE seller_id IS NULL) AS null_seller_id,
         count(*) FILTER (WHERE price IS NULL) AS null_price,
         count(*) FILTER (WHERE freight_value IS NULL) AS null_freight_value,
         count(*) FILTER (WHERE payment_value IS NULL) AS null_payment_value,
         count(*) FILTER (WHERE order_approved_at IS NULL) AS null_order_approved_at,
         count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS null_order_delivered_customer_date,
         count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS null_order_estimated_delivery_date,
         count(DISTINCT order_unique_id) AS distinct_order_unique_id,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS distinct_rows,
         count(*) FILTER (WHERE price < 0) AS negative_price_rows
  FROM order_lines)
SELECT metric, value::BIGINT AS value FROM m UNPIVOT (value FOR metric IN (COLUMNS(*)))
"""


def order_dedup_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Remove rows repeated in every column and store the cleaned table.

    The lifecycle columns are already zone-less timestamps and keep their
    values.  The result is written to a new location and read back; running
    the job on its own output returns the same rows.
    """
    cleaned = dedup_rows(_orders(spark, folder))
    return write_table(cleaned, new_location(spark, "order_lines_clean"))


ORDER_DEDUP_CLEAN_SQL = "SELECT DISTINCT * FROM order_lines"


def order_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of rows in the order table, repeated rows included."""
    return _orders(spark, folder).agg(F.count(F.lit(1)).alias("total_registros"))


ORDER_ROW_COUNT_SQL = "SELECT count(*) AS total_registros FROM order_lines"


def order_preview(spark: SparkSession, folder: str, rows: int = 5) -> DataFrame:
    """Any ``rows`` order rows with all 39 columns, as a first look at the data."""
    return _orders(spark, folder).limit(rows)
