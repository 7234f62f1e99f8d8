"""Streaming jobs on small made-up files landing one after another, with a
stop and restart between them."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tabulae.streaming import changes as change_stream
from tabulae.streaming import orders as order_stream

ORDER_SCHEMA = "index int, order_unique_id string, price double, order_purchase_timestamp timestamp_ntz"


def _land(spark, folder, rows, schema=ORDER_SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _ts(day, hour, minute=0):
    return dt.datetime(2018, 1, day, hour, minute)


def test_watermark_discards_only_rows_later_than_the_delay(spark):
    root = tempfile.mkdtemp(prefix="hourly-")
    src, sink, ck = f"{root}/src", f"{root}/sink", f"{root}/ck"
    paid = "index int, order_unique_id string, price double, order_purchase_timestamp timestamp_ntz, payment_sequential int"
    schema = spark.createDataFrame([], paid).schema

    def run():
        order_stream.run_to_end(
            order_stream.start_hourly_revenue(order_stream.read_order_stream(spark, src, schema), sink, ck, delay="1 day")
        )

    # Made-up order rows, one file per micro-batch.
    _land(spark, src, [(1, "a-1", 10.0, _ts(1, 10, 5), 1), (1, "a-1", 10.0, _ts(1, 10, 5), 1), (9, "a-1", 10.0, _ts(1, 10, 5), 2), (2, "b-1", 5.0, _ts(1, 10, 40), 1)], paid)
    run()
    _land(spark, src, [(3, "c-1", 7.0, _ts(3, 12), 1)], paid)  # moves the watermark to 2 January, 12:00
    run()
    _land(spark, src, [(4, "d-1", 100.0, _ts(1, 10, 50), 1), (5, "e-1", 1.0, _ts(2, 13), 1)], paid)  # first is too late
    run()
    got = {r.hour_start: (r.line_count, r.revenue) for r in order_stream.hourly_revenue_result(spark, sink).collect()}
    assert got == {_ts(1, 10): (2, 15.0), _ts(3, 12): (1, 7.0), _ts(2, 13): (1, 1.0)}


AUDIT_SCHEMA = (
    "index int, order_id string, customer_id string, product_id string, seller_id string, price double, "
    "freight_value double, payment_value double, order_purchase_timestamp timestamp_ntz, "
    "order_approved_at timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
    "order_estimated_delivery_date timestamp_ntz, order_unique_id string"
)


def _order(index, order_id, key, price, ts):
    """A made-up order row; the other audited columns are filled in."""
    return (index, order_id, "c", "p", "s", price, 1.0, 2.0, ts, ts, ts, ts, key)


def test_audit_and_dedup_count_each_row_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="audit-")
    src = f"{root}/src"
    schema = spark.createDataFrame([], AUDIT_SCHEMA).schema
    batches = [
        [_order(1, "o1", "a-1", 10.0, _ts(1, 10)), _order(1, "o1", "a-1", 10.0, _ts(1, 10)),
         _order(2, None, None, None, _ts(1, 11))],
        [_order(3, "o3", "a-1", -2.0, _ts(1, 12)), _order(2, None, None, None, _ts(1, 11))],
        [_order(4, "o4", "b-1", 0.0, None)],
    ]
    for rows in batches:
        _land(spark, src, rows, AUDIT_SCHEMA)
        stream = order_stream.read_order_stream(spark, src, schema)
        order_stream.run_to_end(order_stream.start_order_audit(stream, f"{root}/audit", f"{root}/ck_audit"))
        order_stream.run_to_end(order_stream.start_order_dedup(stream, f"{root}/dedup", f"{root}/ck_dedup"))
        order_stream.run_to_end(order_stream.start_daily_totals(stream, f"{root}/daily", f"{root}/ck_daily"))
    metrics = dict(order_stream.order_audit_result(spark, f"{root}/audit").collect())
    assert metrics["total_rows"] == 6 and metrics["distinct_rows"] == 4
    assert metrics["distinct_order_unique_id"] == 2 and metrics["negative_price_rows"] == 1
    assert metrics["null_price"] == 2 and metrics["null_order_id"] == 2 and metrics["null_seller_id"] == 0
    kept = sorted(r["index"] for r in order_stream.appended_rows(spark, f"{root}/dedup", schema).collect())
    assert kept == [1, 2, 3, 4]
    daily = {
        r.purchase_date: (r.line_count, r.price_total)
        for r in order_stream.daily_totals_result(spark, f"{root}/daily").collect()
    }
    assert daily == {dt.date(2018, 1, 1): (5, 18.0)}


def test_change_merge_ignores_older_and_replayed_events(spark):
    root = tempfile.mkdtemp(prefix="merge-")
    table, src, ck = f"{root}/table", f"{root}/src", f"{root}/ck"
    employees = spark.createDataFrame([(1, "Ana", 10.0), (2, "Rui", 20.0), (3, "Lia", 30.0)], "employee_id bigint, name string, salary double")
    change_stream.create_versioned_table(employees, table)
    schema = "change_id bigint, employee_id bigint, op string, changed_at timestamp_ntz, name string, salary double"
    event_schema = spark.createDataFrame([], schema).schema

    def run():
        stream = order_stream.read_order_stream(spark, src, event_schema)
        columns = ["employee_id", "name", "salary"]
        order_stream.run_to_end(
            change_stream.start_change_merge(stream, table, ck, columns, report=f"{root}/report")
        )

    # Made-up change events: an update and an insert, then an older update,
    # a replay, a delete and an unknown operation.
    _land(spark, src, [(10, 1, "update", _ts(2, 9), "Ana", 11.0), (11, 4, " INSERT", _ts(2, 9), "Bia", 40.0)], schema)
    run()
    _land(spark, src, [(12, 1, "update", _ts(1, 9), "Old", 1.0), (10, 1, "update", _ts(2, 9), "Ana", 11.0),
                       (13, 2, "delete", _ts(2, 10), None, None), (14, 3, "rename", _ts(2, 10), "X", 0.0)], schema)
    run()
    got = sorted(tuple(r) for r in change_stream.live_rows(spark, table).select("employee_id", "name", "salary").collect())
    assert got == [(1, "Ana", 11.0), (3, "Lia", 30.0), (4, "Bia", 40.0)]
    report = sorted(tuple(r) for r in change_stream.merge_report(spark, f"{root}/report").collect())
    # Batch 0: Ana updated, Bia inserted.  Batch 1: the older and the replayed
    # event leave Ana as she is, Rui is deleted; the unknown operation is ignored.
    assert report == [(0, 1, 1, 0, 0), (1, 0, 0, 1, 1)]


def test_change_merge_into_empty_table_survives_a_half_written_batch(spark):
    root = tempfile.mkdtemp(prefix="merge-")
    columns = ["employee_id", "name"]
    change_stream.create_versioned_table(spark.createDataFrame([], "employee_id bigint, name string"), f"{root}/table")
    assert change_stream.live_rows(spark, f"{root}/table").count() == 0
    apply = change_stream._apply_batch(f"{root}/table", "employee_id", columns)
    # Made-up winning events; of the second micro-batch only a part arrives before it is replayed.
    events = "employee_id bigint, name string, _op string"
    apply(spark.createDataFrame([(1, "Ana", "insert"), (2, "Rui", "insert")], events), 0)
    second = spark.createDataFrame([(2, None, "delete"), (3, "Lia", "insert")], events)
    apply(second.where("employee_id = 3"), 1)
    assert {r.name for r in change_stream.live_rows(spark, f"{root}/table").collect()} == {"Ana", "Rui", "Lia"}
    apply(second, 1)
    assert {r.name for r in change_stream.live_rows(spark, f"{root}/table").collect()} == {"Ana", "Lia"}
    change_stream.compact(spark, f"{root}/table", f"{root}/compacted")
    assert {r.name for r in change_stream.live_rows(spark, f"{root}/compacted").collect()} == {"Ana", "Lia"}


def test_many_small_export_files_need_few_micro_batches(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    schema = spark.createDataFrame([], "id int, price double").schema
    os.mkdir(f"{root}/landing")
    for start in (0, 30):
        for n in range(start, start + 30):  # made-up exports of two rows each
            with open(f"{root}/landing/export_{n:02}.csv", "w") as file:
                file.write(f"id,price\n{2 * n},1.5\n{2 * n + 1},oops\n")
        order_stream.run_to_end(order_stream.start_order_file_ingest(spark, f"{root}/landing", f"{root}/sink", f"{root}/checkpoint", schema))
    rows = order_stream.appended_rows(spark, f"{root}/sink", schema).collect()
    assert sorted((r.id, r.price) for r in rows) == [(n, None if n % 2 else 1.5) for n in range(120)]
    assert len([c for c in os.listdir(f"{root}/checkpoint/commits") if c.isdigit()]) == 2
