"""Physical plans: filters reach the scan, caps limit before the shuffle, no all-pairs products.

Jobs that write a table return what they wrote, so their plans are those of the functions below the jobs."""

import os

import pytest

from basketry.functions.columns import DEFAULT_MAX_PAIRS
from basketry.operators.caps import cap_rows
from basketry.plans import clicks, sales
from basketry.sources import tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def over(function, *names):
    """``function`` as a job over the tables ``names``."""
    return lambda spark, folder: function(*[tables.read_table(spark, folder, n) for n in names])


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_one_basket_filter_is_pushed(spark, folder):
    plan = plan_of(clicks.one_basket_rows_job(spark, folder))
    assert "EqualTo(wcs_user_sk,42)" in plan


def test_date_range_reaches_the_scan(spark, folder):
    plan = plan_of(sales.sold_together_over_range_job(spark, folder))
    assert "GreaterThanOrEqual(ss_sold_ts" in plan and "LessThan(ss_sold_ts" in plan


@pytest.mark.parametrize("policy", ["wrap", "head"])
def test_huge_budgets_sort_no_whole_basket(spark, folder, policy):
    lines = sales.ticket_rows(tables.store_sales(spark, folder))
    plan = plan_of(cap_rows(lines, DEFAULT_MAX_PAIRS, policy, sales.ticket_order(), chunk=sales.ticket_chunk()))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_c#" in line for line in windows)
