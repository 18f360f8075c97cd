"""Key, reference and type checks, the quality summary, quarantine and de-duplication."""

from __future__ import annotations

import pytest

from salesmart.plans import quality
from tests.conftest import assert_same_rows, duck_query

CASES = [
    (quality.check_primary_key_job, quality.CHECK_PRIMARY_KEY_SQL),
    (quality.check_foreign_key_job, quality.CHECK_FOREIGN_KEY_SQL),
    (quality.check_column_types_job, quality.CHECK_COLUMN_TYPES_SQL),
    (quality.data_quality_report_job, quality.DATA_QUALITY_REPORT_SQL),
    (quality.quarantine_bad_orders_job, quality.QUARANTINE_BAD_ORDERS_SQL),
    (quality.dedupe_order_lines_job, quality.DEDUPE_ORDER_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_quality_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    src = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, src).toPandas(), duck_query(sql, src))


def test_planted_violations_are_found(spark):
    # Made-up rows: a repeated key, a NULL key, an orphan line and an over-long id.
    orders = spark.createDataFrame(
        [("o1", "c1", "delivered", "2017-01-05 10:00:00", None, None, None, None),
         ("o1", "c1", "shipped", "2017-01-05 10:00:00", None, None, None, None),
         (None, "c2", "delivered", "2017-01-06 10:00:00", None, None, None, None),
         ("o3", "c" * 40, "delivered", "junk", None, None, None, None)],
        quality.ORDERS.ddl(warehouse=False))
    classified = {r.order_id: r.reason for r in quality.classify_orders(orders).collect()
                  if r.order_id != "o1"}
    assert classified == {None: "null_key", "o3": "too_long"}
    reasons = sorted(r.reason for r in quality.classify_orders(orders).collect() if r.order_id == "o1")
    assert reasons == ["duplicate_key", "duplicate_key"]
