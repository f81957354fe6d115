"""Row numbers for tables whose own keys may be null or repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.session import run_dir


def numbered(documents: DataFrame) -> DataFrame:
    """Every row of ``documents``, whole, as ``document``, with a number of its own as ``row``.

    The rows are written to the shared folder once, so a row keeps its number however often it is read.
    """
    folder = run_dir(documents.sparkSession, "rows")
    documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")).write.option("compression", "zstd").parquet(folder)
    return documents.sparkSession.read.parquet(folder)
