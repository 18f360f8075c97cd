"""Global positions from range partitions equal a plain sorted enumeration."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from salesmart.operators.ranking import quantile_score, with_global_position


def test_positions_match_a_sorted_list(spark):
    rng = random.Random(5)
    # Made-up measures with many ties, broken by a unique id.
    rows = [(f"id{i:05d}", rng.choice([0, 1, 1, 1, 2, 3, 10])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id string, m int")
    got = with_global_position(df, [F.col("m").asc(), F.col("id").asc()], total_name="n", partitions=7)
    pos = {r.id: (r.position, r.n) for r in got.collect()}
    expected = sorted(rows, key=lambda r: (r[1], r[0]))
    assert {i: p for i, (p, _) in pos.items()} == {r[0]: k for k, r in enumerate(expected)}
    assert {n for _, n in pos.values()} == {len(rows)}


def test_quantile_scores_split_evenly(spark):
    df = spark.range(10).withColumn("n", F.lit(10))
    scores = [r[0] for r in df.select(quantile_score("id", "n")).orderBy("id").collect()]
    assert scores == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
