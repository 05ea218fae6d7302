"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from dayline.session import checkpoint_dir


def shared_path(spark, name: str) -> str:
    """A new path, used by no other run, under the session's checkpoint folder."""
    return f"{checkpoint_dir(spark)}/dayline-llm/{uuid.uuid4().hex}/{name}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return the written table.

    Later steps then read files that every machine sees, so a lost executor
    costs the tasks it ran and nothing before them.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
