"""Jobs with a SQL statement of their result, compared on the small and the odd-rows tables."""

import pytest
from pyspark.sql import functions as F
from triage.operators.positions import for_each_unit
from triage.plans import labelled


def test_positions_are_consecutive_and_ordered(spark, odd_dir):
    rows = labelled.sort_by_send_time(spark, odd_dir).collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["timestamp"], r["message_id"]) for r in rows]
    assert keys == sorted(keys)


def test_times_of_all_units_are_written_by_many_tasks(spark):
    units = spark.createDataFrame([("A-1",), ("B-2",), ("C-3",)], "unit_id string")
    times = spark.range(1000).selectExpr("timestamp_seconds(id) as at").distinct()
    product = for_each_unit(times, units)
    assert product.distinct().count() == product.count() == 3000
    assert product.select(F.spark_partition_id()).distinct().count() > 1
