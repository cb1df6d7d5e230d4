"""Table sinks: plain parquet writes with overwrite semantics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "overwrite") -> str:
    """Write ``df`` as parquet to ``path`` (a folder) and return the path."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def written(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``path`` and read it back with the same columns, also where it has no rows."""
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df, path, partition_by)).select(*df.columns)
