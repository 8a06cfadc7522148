"""Per-group top-k and gap-free numbering."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tracksmith.operators.ranking import number_within_groups, top_k_per_group


def _data(spark):
    rng = random.Random(3)
    # One hot group holding most rows, several small ones, null and tied values.
    rows = [(0 if i % 3 else rng.randint(1, 6), rng.choice([None, 1, 2, 3, 5, 8]), i) for i in range(3000)]
    return spark.createDataFrame(rows, "g long, v long, id long").repartition(13)


def test_number_within_groups(spark):
    df = _data(spark)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = {(r.g, r.id): r.position for r in number_within_groups(df, ["g"], order).collect()}
    rows = df.collect()
    expected = {}
    for g in {r.g for r in rows}:
        members = sorted((r for r in rows if r.g == g), key=lambda r: (r.v is None, -(r.v or 0), r.id))
        expected.update({(g, r.id): i + 1 for i, r in enumerate(members)})
    assert got == expected


def test_top_k_plans_a_partial_limit(spark):
    df = _data(spark)
    top = top_k_per_group(df, ["g"], [F.col("v").desc_nulls_last(), F.col("id")], 5)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    counts = {r.g: r["count"] for r in top.groupBy("g").count().collect()}
    assert all(c == 5 for c in counts.values())
