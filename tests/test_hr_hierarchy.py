"""Hierarchy jobs against a brute-force walk of every chain, on real tables
and on small hand-made hierarchies with loops and dangling managers."""

from __future__ import annotations

import pytest

from tabulae.operators.hierarchy import management_chains, subordinate_counts
from tabulae.plans.hr_hierarchy import employee_management_depth, reporting_tree_size
from tabulae.plans.hr_quality import (
    EMPLOYEE_CHANGE_FEED_AUDIT_SQL,
    EMPLOYEE_REFERENCE_AUDIT_SQL,
    employee_change_feed_audit,
    employee_reference_audit,
)

from .conftest import assert_same_rows, data_folder, duck, rows_of


def walk(managers: dict[int, int | None]) -> tuple[dict, dict]:
    """Chain status per employee, and how many other chains pass through each."""
    chains, through = {}, {e: 0 for e in managers}
    for e in managers:
        seen, order, cur = set(), [], e
        while True:
            seen.add(cur)
            order.append(cur)
            m = managers[cur]
            if m is None:
                chains[e] = (len(order) - 1, cur, "ok")
                break
            if m not in managers:
                chains[e] = (None, None, "dangling")
                break
            if m in seen:
                chains[e] = (None, None, "loop")
                break
            cur = m
        for v in order[1:]:
            through[v] += 1
    return chains, through


def _managers(spark, folder):
    return {r[0]: r[1] for r in spark.read.parquet(f"{folder}/employees.parquet").select("employee_id", "manager_id").collect()}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_depth_matches_walk(spark, dataset):
    folder = data_folder(dataset)
    chains, _ = walk(_managers(spark, folder))
    got = rows_of(employee_management_depth(spark, folder))
    assert_same_rows(got, [(e, *c) for e, c in chains.items()])


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_tree_size_matches_walk(spark, dataset):
    folder = data_folder(dataset)
    _, through = walk(_managers(spark, folder))
    got = rows_of(reporting_tree_size(spark, folder))
    assert_same_rows(got, list(through.items()))


def test_small_hierarchy_with_loops(spark):
    # A made-up hierarchy: a tree, a self-managed employee, a three-person
    # loop with a tail, a dangling manager and a long chain.
    managers = {1: None, 2: 1, 3: 1, 4: 2, 5: 5, 6: 5, 7: 8, 8: 9, 9: 7, 10: 7, 11: 10, 12: 99, 13: 12}
    for i in range(14, 60):
        managers[i] = i - 1 if i > 14 else 4
    chains, through = walk(managers)
    df = spark.createDataFrame(list(managers.items()), "employee_id bigint, manager_id bigint")
    assert_same_rows(rows_of(management_chains(df)), [(e, *c) for e, c in chains.items()])
    assert_same_rows(rows_of(subordinate_counts(df)), list(through.items()))
    # Without loops, and deeper than any company.
    chain = {i: i - 1 if i else None for i in range(70)}
    df = spark.createDataFrame(list(chain.items()), "employee_id bigint, manager_id bigint")
    assert_same_rows(rows_of(subordinate_counts(df)), list(walk(chain)[1].items()))


def test_empty_hierarchy(spark):
    df = spark.createDataFrame([], "employee_id bigint, manager_id bigint")
    assert management_chains(df).count() == 0
    assert subordinate_counts(df).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_reference_audit_matches_sql(spark, dataset):
    folder = data_folder(dataset)
    expected = duck(folder).execute(EMPLOYEE_REFERENCE_AUDIT_SQL).fetchall()
    assert_same_rows(rows_of(employee_reference_audit(spark, folder)), expected)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_change_feed_audit_matches_sql(spark, dataset):
    folder = data_folder(dataset)
    expected = duck(folder).execute(EMPLOYEE_CHANGE_FEED_AUDIT_SQL).fetchall()
    assert_same_rows(rows_of(employee_change_feed_audit(spark, folder)), expected)
