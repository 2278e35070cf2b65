"""Intermediate results kept as tables in the shared folder.

Results that are used more than once are written as Parquet below ``spark.checkpoint.dir``.
A lost executor then costs the tasks it was running and nothing that was finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from streamtally.session import new_run_folder


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return it read back from there."""
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
