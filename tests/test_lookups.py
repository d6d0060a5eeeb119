"""Lookups that keep a table's partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelwise.operators.joins import lookup_within


def test_lookup_equals_a_left_join_without_its_shuffles(spark):
    left = spark.createDataFrame([(1, 1, "a", 2.0), (1, 1, "a", 2.0), (2, 1, "b", 3.0), (2, 2, "a", None), (3, 3, None, 1.0)],
                                 "run long, day int, key string, value double")
    right = spark.createDataFrame([(1, "a", 10.0, None), (2, "a", None, 5.0), (2, "b", 7.0, 7.0)],
                                  "day int, key string, x double, z double")
    placed = left.repartition(8, "day")
    found = lookup_within(placed, right, "day", "key", ["x", "z"])
    want = left.join(right, ["day", "key"], "left").select(*left.columns, "x", "z")
    assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))
    plan = found.groupBy("run", "day").agg(F.sum("x"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # where both tables are placed by day
