"""Commerce audits and reports against their SQL statements, plus tolerance
checks of the approximate reports against exact answers."""

from __future__ import annotations

import pytest

from tabulae.plans import commerce_audit as audit
from tabulae.plans import commerce_reports as rep
from tabulae.plans import order_tables as tables

from .conftest import assert_same_rows, data_folder, duck, rows_of

CASES = [
    (audit.order_null_counts, audit.ORDER_NULL_COUNTS_SQL),
    (audit.order_missing_milestones, audit.ORDER_MISSING_MILESTONES_SQL),
    (audit.order_key_audit, audit.ORDER_KEY_AUDIT_SQL),
    (audit.order_timestamps_cast, audit.ORDER_TIMESTAMPS_CAST_SQL),
    (audit.orders_negative_price, audit.ORDERS_NEGATIVE_PRICE_SQL),
    (audit.order_quality_report, audit.ORDER_QUALITY_REPORT_SQL),
    (audit.order_dedup_clean, audit.ORDER_DEDUP_CLEAN_SQL),
    (rep.monthly_order_revenue, rep.MONTHLY_ORDER_REVENUE_SQL),
    (rep.top_sellers_by_revenue, rep.TOP_SELLERS_BY_REVENUE_SQL),
    (rep.category_sales_summary, rep.CATEGORY_SALES_SUMMARY_SQL),
    (rep.payment_type_summary, rep.PAYMENT_TYPE_SUMMARY_SQL),
    (rep.order_status_counts, rep.ORDER_STATUS_COUNTS_SQL),
    (rep.delivery_delay_by_state, rep.DELIVERY_DELAY_BY_STATE_SQL),
    (rep.repeat_customers, rep.REPEAT_CUSTOMERS_SQL),
    (rep.city_spelling_variants, rep.CITY_SPELLING_VARIANTS_SQL),
    (rep.order_lifecycle_violations, rep.ORDER_LIFECYCLE_VIOLATIONS_SQL),
    (rep.late_arriving_rows, rep.LATE_ARRIVING_ROWS_SQL),
    (rep.frequent_sellers, rep.FREQUENT_SELLERS_SQL),
    (rep.seller_scorecard, rep.SELLER_SCORECARD_SQL),
    (rep.customer_cohort_retention, rep.CUSTOMER_COHORT_RETENTION_SQL),
    (tables.order_tables_split, tables.ORDER_TABLES_SPLIT_SQL),
    (tables.order_table_repair, tables.ORDER_TABLE_REPAIR_SQL),
    (tables.order_payment_reconciliation, tables.ORDER_PAYMENT_RECONCILIATION_SQL),
    (tables.order_backlog_by_day, tables.ORDER_BACKLOG_BY_DAY_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, dataset, query, sql):
    folder = data_folder(dataset)
    result = query(spark, folder)
    expected = duck(folder).execute(sql).fetchall()
    assert_same_rows(rows_of(result), expected)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_distinct_customers_within_five_percent(spark, dataset):
    folder = data_folder(dataset)
    got = {r[0]: r[1] for r in rows_of(rep.approx_distinct_customers_by_state(spark, folder))}
    exact = dict(
        duck(folder)
        .execute("SELECT customer_state, count(DISTINCT customer_unique_id) FROM order_lines GROUP BY 1")
        .fetchall()
    )
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.05 * n, (state, got[state], n)


def _rank_ok(values: list[float], q: float, picked: float) -> bool:
    """``picked`` is an actual value whose ascending rank is within 1% of q*n."""
    values = sorted(values)
    n = len(values)
    if picked not in values:
        return False
    ranks = [i + 1 for i, v in enumerate(values) if v == picked]
    slack = max(1.0, 0.01 * n)
    target = q * n
    return any(abs(r - target) <= slack for r in ranks) or min(ranks) <= target + slack and max(ranks) >= target - slack


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_price_percentiles_rank(spark, dataset):
    folder = data_folder(dataset)
    got = rows_of(rep.approx_price_median_by_category(spark, folder))
    groups: dict = {}
    for cat, price in duck(folder).execute(
        f"SELECT product_category_name, price FROM {rep.ITEM_ROWS_SQL} WHERE price IS NOT NULL"
    ).fetchall():
        groups.setdefault(cat, []).append(price)
    assert {r[0] for r in got} == set(groups)
    for cat, p50, p95 in got:
        assert _rank_ok(groups[cat], 0.5, p50) and _rank_ok(groups[cat], 0.95, p95), cat


def test_row_count_and_preview(spark):
    folder = data_folder("odd")
    assert rows_of(audit.order_row_count(spark, folder)) == duck(folder).execute(audit.ORDER_ROW_COUNT_SQL).fetchall()
    preview = audit.order_preview(spark, folder)
    assert preview.count() == 5 and len(preview.columns) == 39


def test_dedup_clean_is_idempotent_on_its_stored_output(spark):
    stored = audit.order_dedup_clean(spark, data_folder("odd"))
    again = stored.distinct()
    assert again.count() == stored.count()
    assert stored.schema == spark.read.parquet(f"{data_folder('odd')}/order_lines.parquet").schema
