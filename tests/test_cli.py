"""The command-line runner lists every job and runs one into Parquet."""

from __future__ import annotations

from salesmart import cli


def test_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "sales_by_category_inner" in names and "upsert_orders_warehouse" in names


def test_runs_a_job(spark, small_dir, tmp_path):
    out = str(tmp_path / "revenue")
    assert cli.main(["revenue_by_month", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["monthly", "orders", "paid_orders", "revenue"]
