"""The stored order table: adding new export files, repairing rows, splitting it into related tables.

The wide export repeats an order's facts on every row.  Where rows of one order,
item or payment disagree, the first known value in file order counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulae.functions.expressions import city_key, normalised_status, trim_whitespace
from tabulae.operators.quality import dedup_rows
from tabulae.operators.relational import first_known
from tabulae.plans.commerce_reports import LIFECYCLE_RULES
from tabulae.plans.file_loads import StoredLoad, load_strict
from tabulae.sources.schemas import ORDER_COLUMNS, ORDER_FILE_SCHEMA
from tabulae.sources.storage import new_location, write_table
from tabulae.sources.tables import read_table
from tabulae.sources.versions import VersionedTable


def _named(start: str, key: str) -> list[str]:
    return [c for c in ORDER_COLUMNS if c.startswith(start) and c != key]


#: Table -> (key, other columns).
RELATED_TABLES = {
    "customers": (["customer_id"], _named("customer_", "customer_id")),
    "products": (["product_id"], _named("product_", "product_id")),
    "sellers": (["seller_id"], _named("seller_", "seller_id")),
    "orders": (
        ["order_id"],
        ["customer_id", "order_status", "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
         "order_delivered_customer_date", "order_estimated_delivery_date"],
    ),
    "order_items": (["order_id", "order_item_id"], ["product_id", "seller_id", "price", "freight_value", "shipping_limit_date"]),
    "payments": (["order_id", "payment_sequential"], ["payment_type", "payment_installments", "payment_value"]),
}


def split_orders(orders: DataFrame, target: str) -> DataFrame:
    """Write the related tables under ``target``; one row for each: table_name, row_count, conflicting_keys.

    Each table reads its own columns only, so all six scans together read the
    order table about once.  Rows are counted while they are written.
    """
    counts = []
    for name, (keys, values) in RELATED_TABLES.items():
        table, seen = first_known(orders, keys, values, "index"), Observation(name)
        counted = table.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if("conflicting").alias("conflicting"))
        write_table(counted.drop("conflicting"), f"{target}/{name}.parquet")
        counts.append((name, seen.get["rows"], seen.get["conflicting"]))
    return orders.sparkSession.createDataFrame(counts, "table_name string, row_count bigint, conflicting_keys bigint")


def order_tables_split(spark: SparkSession, folder: str) -> DataFrame:
    """Size and contradictions of the tables that the order export was joined from, which are written too."""
    return split_orders(read_table(spark, folder, "order_lines"), new_location(spark, "order_tables"))


def _first_known_sql(keys: list[str], values: list[str]) -> str:
    firsts = ", ".join(f"arg_min({v}, index) FILTER ({v} IS NOT NULL) AS {v}" for v in values)
    differs = " OR ".join(f"count(DISTINCT {v}) > 1" for v in values)
    known = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return f"SELECT {', '.join(keys)}, {firsts}, {differs} AS conflicting FROM order_lines WHERE {known} GROUP BY ALL"


ORDER_TABLES_SPLIT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(*) FILTER (conflicting) AS conflicting_keys FROM ({_first_known_sql(*columns)})"
    for name, columns in RELATED_TABLES.items()
)


def _zoneless(schema: T.StructType) -> T.StructType:
    """``schema`` with written dates and times kept as they are, whatever the session's time zone."""
    return T.StructType([T.StructField(f.name, T.TimestampNTZType()) if f.dataType == T.TimestampType() else f for f in schema.fields])


@dataclass(frozen=True)
class Refresh:
    """What new files brought: rows per purchase month, and what was turned away."""

    months: DataFrame
    load: StoredLoad


def refresh_orders(spark: SparkSession, table: VersionedTable, files: str) -> Refresh:
    """Add the rows of the export files under ``files`` that the stored order table doesn't have yet.

    Rows are the same if all columns are (NULL equals NULL), so loading the same
    files again adds nothing.  Only new rows are written.  Stored rows are compared
    only if they have the ``index`` of a loaded row.
    """
    before = table.version()
    stored = table.read(before)
    load = load_strict(spark, files, _zoneless(ORDER_FILE_SCHEMA), "orders_refresh")
    loaded = load.rows.select(*[F.col(f"`{f.name}`").cast(f.dataType) for f in before.schema.fields])
    numbers = loaded.select(F.col("index").alias("number")).distinct()
    alike = stored.join(numbers, stored["index"].eqNullSafe(F.col("number")), "left_semi")
    after = table.append(loaded.subtract(alike), after=before)
    added = spark.read.schema(before.schema).parquet(after.datasets[-1])

    def months(rows: DataFrame, is_new: bool) -> DataFrame:
        month = F.date_format("order_purchase_timestamp", "yyyy-MM").alias("purchase_month")
        return rows.groupBy(month).agg(F.count(F.lit(1)).alias("rows")).withColumn("is_new", F.lit(is_new))

    both = months(stored, False).unionByName(months(added, True)).groupBy("purchase_month")
    of = lambda wanted: F.coalesce(F.sum(F.when(F.col("is_new") == wanted, F.col("rows"))), F.lit(0))
    return Refresh(both.agg(of(False).alias("rows_before"), of(True).alias("rows_added")), load)


def order_table_refresh(spark: SparkSession, folder: str, files: str) -> DataFrame:
    """What each purchase month of the de-duplicated order table gains from the export files under ``files``."""
    table = VersionedTable(spark, new_location(spark, "order_versions"), "order_lines")
    table.replace(dedup_rows(read_table(spark, folder, "order_lines")))
    return refresh_orders(spark, table, files).months


def broken_rules() -> Column:
    """Names of the rules that an order row breaks: prices below zero, and times out of order."""
    late = [F.when(F.col(later) < F.col(earlier), F.lit(name)) for name, earlier, later in LIFECYCLE_RULES]
    return F.array_compact(F.array(F.when(F.col("price") < 0, F.lit("negative_price")), *late))


def repair_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(repaired, quarantined): distinct rows, and those that break a rule with the names of all rules they break.

    Statuses lose their case and outer white space.  A city's name becomes its
    commonest spelling, ties going to the first by code point; names that differ
    only in case, accents or outer white space are one city.
    """
    rows = dedup_rows(orders).withColumn("broken_rules", broken_rules())
    rows = write_table(rows, new_location(orders.sparkSession, "order_rows_judged"))
    spelling = trim_whitespace(F.col("customer_city"))
    spellings = rows.where("customer_city IS NOT NULL").groupBy(spelling.alias("spelling")).agg(F.count(F.lit(1)).alias("rows"))
    best = spellings.groupBy(city_key(F.col("spelling")).alias("city")).agg(F.min(F.struct(-F.col("rows"), "spelling"))["spelling"].alias("best"))
    sound = rows.where(F.size("broken_rules") == 0).join(best, city_key(F.col("customer_city")) == F.col("city"), "left")
    repaired = sound.withColumns({"customer_city": F.col("best"), "order_status": normalised_status(F.col("order_status"))})
    return repaired.select(*[F.col(f"`{c}`") for c in orders.columns]), rows.where(F.size("broken_rules") > 0)


def order_table_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The order table with unified cities and statuses; rows with impossible prices or times are stored apart."""
    repaired, quarantined = repair_orders(read_table(spark, folder, "order_lines"))
    target = new_location(spark, "order_repair")
    write_table(quarantined, f"{target}/quarantined")
    return write_table(repaired, f"{target}/order_lines")

ORDER_TABLE_REPAIR_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_lines),
s AS (SELECT trim(customer_city, E' \\t\\n\\r') AS spelling, count(*) AS n FROM d WHERE customer_city IS NOT NULL GROUP BY 1),
b AS (SELECT lower(strip_accents(spelling)) AS city, first(spelling ORDER BY n DESC, spelling) AS best FROM s GROUP BY 1)
SELECT d.* REPLACE (best AS customer_city, lower(trim(order_status)) AS order_status)
FROM d LEFT JOIN b ON lower(strip_accents(trim(customer_city, E' \\t\\n\\r'))) = city
WHERE NOT coalesce(price < 0 OR order_approved_at < order_purchase_timestamp OR order_delivered_carrier_date < order_approved_at
                   OR order_delivered_customer_date < order_purchase_timestamp, false)
"""


def _cents(amount: str) -> Column:
    return F.round(F.round(amount, 2) * 100).cast("bigint")


def order_payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each order's payments add up to the price and freight of its items, to the cent."""
    lines = read_table(spark, folder, "order_lines")
    items = first_known(lines, ["order_id", "order_item_id"], ["price", "freight_value"], "index")
    payments = first_known(lines, ["order_id", "payment_sequential"], ["payment_value"], "index")

    def part(rows: DataFrame, amounts: list[str], kind: str) -> DataFrame:
        each = F.array(*[_cents(a) for a in amounts])
        return rows.select("order_id", F.explode(each).alias("cents")).groupBy("order_id").agg(
            F.sum("cents").alias(f"{kind}_cents"), F.count(F.lit(1)).alias(f"{kind}_values"), F.count("cents").alias(f"{kind}_known")
        )

    # Orders without any item or payment number still have their row.
    orders = lines.where("order_id IS NOT NULL").select("order_id").distinct()
    joined = orders.join(part(items, ["price", "freight_value"], "items"), "order_id", "left").join(part(payments, ["payment_value"], "paid"), "order_id", "left")
    known = (F.col("paid_values") == F.col("paid_known")) & (F.coalesce("items_values", F.lit(0)) == F.coalesce("items_known", F.lit(0)))
    left = F.coalesce("items_cents", F.lit(0)) - F.col("paid_cents")
    outcome = (
        F.when(~F.coalesce(known, F.lit(False)), "incomplete")
        .when(F.abs(left) <= F.col("paid_values"), "balanced")
        .when(left > 0, "underpaid")
        .otherwise("overpaid")
    )
    return joined.select("order_id", (F.col("items_cents") / 100.0).alias("items_total"), (F.col("paid_cents") / 100.0).alias("paid_total"), outcome.alias("outcome"))


ORDER_PAYMENT_RECONCILIATION_SQL = f"""
WITH items AS ({_first_known_sql(["order_id", "order_item_id"], ["price", "freight_value"])}),
payments AS ({_first_known_sql(["order_id", "payment_sequential"], ["payment_value"])}),
i AS (SELECT order_id, sum(round(v * 100)::BIGINT) AS cents, bool_or(v IS NULL) AS unknown
      FROM (SELECT order_id, unnest([price, freight_value]) AS v FROM items) GROUP BY 1),
p AS (SELECT order_id, sum(round(payment_value * 100)::BIGINT) AS cents, bool_or(payment_value IS NULL) AS unknown,
             count(*) AS payments FROM payments GROUP BY 1)
SELECT order_id, i.cents / 100.0 AS items_total, p.cents / 100.0 AS paid_total,
       CASE WHEN p.order_id IS NULL OR p.unknown OR i.unknown THEN 'incomplete'
            WHEN abs(i.cents - p.cents) <= payments THEN 'balanced'
            WHEN p.cents < i.cents THEN 'underpaid' ELSE 'overpaid' END AS outcome
FROM (SELECT DISTINCT order_id FROM order_lines WHERE order_id IS NOT NULL) LEFT JOIN i USING (order_id) LEFT JOIN p USING (order_id)
"""

STAGES = ("awaiting_approval", "awaiting_carrier", "in_transit")


def order_backlog_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Open orders at the end of each day, by the stage that they wait in.

    Every order adds one to a stage on the day it enters and takes one away on the
    day it leaves, so the work is one row per order and change, not per order and day.
    """
    lines = read_table(spark, folder, "order_lines")
    times = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"]
    orders = first_known(lines, ["order_id"], ["order_status", *times], "index")
    status = normalised_status(F.col("order_status"))
    gone = F.coalesce(status.isin("canceled", "unavailable"), F.lit(False)) | (F.coalesce(status == "delivered", F.lit(False)) & F.col(times[3]).isNull())
    bought, approved, shipped, delivered = (F.to_date(t) for t in times)
    stays = (  # a stage's first day, and the day from which the order isn't in it any more
        (bought, F.least(approved, shipped, delivered)),
        (F.greatest(bought, approved), F.least(shipped, delivered)),
        (F.greatest(bought, shipped), delivered),
    )
    reached = (bought, approved, shipped)
    stage = [
        F.when(entry.isNotNull() & (end.isNull() | (start < end)), F.struct(F.lit(name).alias("stage"), start.alias("start"), end.alias("end")))
        for name, entry, (start, end) in zip(STAGES, reached, stays)
    ]
    spans = orders.where(~gone & bought.isNotNull()).select(F.explode(F.array_compact(F.array(*stage))).alias("s")).select("s.*")
    changes = spans.select("stage", F.explode(F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("change")), F.struct(F.col("end").alias("day"), F.lit(-1).alias("change")))).alias("c"))
    net = changes.where("c.day IS NOT NULL").groupBy("stage", "c.day").agg(F.sum("c.change").alias("change"))
    ends = lines.agg(F.to_date(F.min(times[0])).alias("first"), F.to_date(F.max(times[0])).alias("last"))
    days = ends.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"))
    calendar = days.select("day", F.explode(F.array(*[F.lit(s) for s in STAGES])).alias("stage"))
    # One row for each day and stage.
    so_far = Window.partitionBy("stage").orderBy("day")
    return calendar.join(net, ["day", "stage"], "left").select("day", "stage", F.coalesce(F.sum("change").over(so_far), F.lit(0)).alias("orders"))


ORDER_BACKLOG_BY_DAY_SQL = f"""
WITH o AS (
  SELECT *, lower(trim(order_status)) AS s, order_purchase_timestamp::DATE AS bought, order_approved_at::DATE AS approved,
         order_delivered_carrier_date::DATE AS shipped, order_delivered_customer_date::DATE AS delivered
  FROM ({_first_known_sql(*RELATED_TABLES["orders"])})),
kept AS (SELECT * FROM o WHERE coalesce(s, '') NOT IN ('canceled', 'unavailable') AND NOT (coalesce(s, '') = 'delivered' AND delivered IS NULL)),
days AS (SELECT unnest(generate_series(min(order_purchase_timestamp)::DATE, max(order_purchase_timestamp)::DATE, INTERVAL 1 DAY))::DATE AS day
         FROM order_lines),
open AS (
  SELECT day, CASE WHEN shipped <= day THEN 'in_transit' WHEN approved <= day THEN 'awaiting_carrier' ELSE 'awaiting_approval' END AS stage
  FROM days JOIN kept ON bought <= day AND (delivered IS NULL OR delivered > day))
SELECT day, stage, count(open.day) AS orders
FROM days CROSS JOIN (SELECT unnest({list(STAGES)}) AS stage) LEFT JOIN open USING (day, stage) GROUP BY ALL
"""
