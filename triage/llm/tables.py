"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from triage.session import scratch_path


def written(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    What follows need not repeat the work when an executor is lost, and joins
    know the table's true size.
    """
    path = scratch_path(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
