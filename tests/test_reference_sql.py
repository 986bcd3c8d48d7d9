"""Every job agrees with its DuckDB reference statement over the same tables."""

import os

import pytest

from cardspend.operators.sql import available, reference_sql
from cardspend.plans import jobs
from comparison import compare, duckdb_rows

# Jobs whose order is part of the result and is a total order.
ORDERED = {
    "spend_by_card",
    "spend_by_holder_month",
    "top_categories",
    "monthly_spend",
    "holder_comparison",
    "top_merchants",
    "refunds_by_holder_category",
    "quarterly_spend",
    "category_month_heatmap",
    "top_merchants_by_month",
    "month_over_month_spend",
    "dash_category_spend",
}


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    got = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(small_dir, reference_sql(name))
    assert list(df.columns) == cols
    assert compare(got, expected, ordered=name in ORDERED) == []
