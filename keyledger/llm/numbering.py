"""Numbers for the rows of a table, so that decisions find their rows whatever the ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.session import scratch_path


def unused(df: DataFrame, name: str) -> str:
    """``name``, or with more underscores in front if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def numbered(df: DataFrame) -> tuple[DataFrame, str]:
    """``df``, written with a number of its own for every row, and the name of that column."""
    row, path = unused(df, "_row"), scratch_path(df.sparkSession, "numbered")
    rows = df.withColumn(row, F.monotonically_increasing_id())
    rows.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(rows.schema).parquet(path), row
