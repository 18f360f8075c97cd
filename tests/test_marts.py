"""The marts against DuckDB reference SQL and hand-worked cases."""

from __future__ import annotations

import pytest

from salesmart.plans import marts
from tests.conftest import assert_same_rows, duck_query

CASES = [
    ("dim_products_inner", marts.dim_products_inner_job, marts.DIM_PRODUCTS_INNER_SQL),
    ("dim_products_left", marts.dim_products_left_job, marts.DIM_PRODUCTS_LEFT_SQL),
    ("fact_sales_inner", marts.fact_sales_inner_job, marts.FACT_SALES_INNER_SQL),
    ("fact_sales_left", marts.fact_sales_left_job, marts.FACT_SALES_LEFT_SQL),
    ("sales_by_category_inner", marts.sales_by_category_inner_job, marts.SALES_BY_CATEGORY_INNER_SQL),
    ("sales_by_category_left", marts.sales_by_category_left_job, marts.SALES_BY_CATEGORY_LEFT_SQL),
    ("sales_by_category_classed", marts.sales_by_category_classed_job, marts.SALES_BY_CATEGORY_CLASSED_SQL),
    ("bills_pivot_by_month", marts.bills_pivot_by_month_job, marts.BILLS_PIVOT_BY_MONTH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_mart_matches_sql(spark, small_dir, odd_dir, name, job, sql, which):
    src = small_dir if which == "small" else odd_dir
    actual = job(spark, src).toPandas()
    expected = duck_query(sql, src)
    assert_same_rows(actual, expected, ordered=(name == "sales_by_category_left"))
