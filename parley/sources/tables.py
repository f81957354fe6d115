"""The raw, processed and transformed zones as catalog tables.

Each zone is a catalog database; its tables are Parquet tables stored under
one lake root, so a new session (or another cluster) re-attaches to the same
files. Inputs are replaced on every load; the summary can be appended to
through its declared columns (each committed rerun adds the rows again), or replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from parley import schemas

PROCESSED_MESSAGES_TABLE = T.StructType(
    [T.StructField("landing_id", T.LongType())] + list(schemas.PROCESSED_MESSAGES.fields)
)


@dataclass(frozen=True)
class Zones:
    """Where the zones live: a lake root and the three zone databases.

    ``prefix`` is prepended to the database names, so that several lakes can
    share one catalog. ``archive_compression`` is the codec of the raw JSON copies
    and the CSV exports, such as ``gzip``.
    """

    root: str
    prefix: str = ""
    messages: str = "customer_agent_messages"
    orders: str = "orders"
    summary: str = "customer_agent_conversations"
    quarantine: str = "landing_quarantine"
    archive_compression: str = "none"

    def database(self, zone: str) -> str:
        return f"{self.prefix}{zone}_data"

    def table(self, zone: str, name: str) -> str:
        return f"{self.database(zone)}.{name}"

    def table_path(self, zone: str, name: str) -> str:
        return f"{self.root}/tables/{self.database(zone)}/{name}"

    def folder(self, zone: str) -> str:
        """Folder of the zone's exported files (JSON, CSV)."""
        return f"{self.root}/files/{zone}"

    # Tables of the pipeline, by zone.
    @property
    def raw_messages(self) -> str:
        return self.table("raw", self.messages)

    @property
    def raw_orders(self) -> str:
        return self.table("raw", self.orders)

    @property
    def processed_messages(self) -> str:
        return self.table("processed", self.messages)

    @property
    def processed_orders(self) -> str:
        return self.table("processed", self.orders)

    @property
    def processed_quarantine(self) -> str:
        return self.table("processed", self.quarantine)

    @property
    def summary_table(self) -> str:
        return self.table("transformed", self.summary)


QUARANTINE = T.StructType(
    [
        T.StructField("landing_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("record_no", T.IntegerType()),
        T.StructField("payload", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def _layout(zones: Zones) -> list[tuple[str, str, T.StructType]]:
    return [
        ("raw", zones.messages, schemas.RAW_MESSAGES),
        ("raw", zones.orders, schemas.ORDERS),
        ("processed", zones.messages, PROCESSED_MESSAGES_TABLE),
        ("processed", zones.orders, schemas.ORDERS),
        ("processed", zones.quarantine, QUARANTINE),
        ("transformed", zones.summary, schemas.CONVERSATIONS),
    ]


def create_zone_tables(spark: SparkSession, zones: Zones) -> None:
    """Create the three zone databases and their typed tables if missing.

    Repeatable: existing tables and their rows are left as they are.
    """
    for zone in ("raw", "processed", "transformed"):
        location = f"{zones.root}/tables/{zones.database(zone)}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{zones.database(zone)}` LOCATION '{location}'")
    for zone, name, schema in _layout(zones):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {zones.table(zone, name)} ({schemas.ddl(schema)}) "
            f"USING parquet LOCATION '{zones.table_path(zone, name)}'"
        )


def _by_table_columns(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """``df``'s columns matched by name to ``table``'s declared column order.

    Columns missing from ``df`` are NULL; types are converted by the insert,
    which fails (ANSI store assignment) on values that do not fit.
    """
    from pyspark.sql import functions as F

    target = spark.table(table).schema
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in target.fields
        ]
    )


def replace_table(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Replace all rows of ``table`` with ``df``, matching columns by name."""
    _by_table_columns(spark, df, table).write.insertInto(table, overwrite=True)


def append_table(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Append ``df`` to ``table`` through its declared columns; never deduplicates."""
    _by_table_columns(spark, df, table).write.insertInto(table, overwrite=False)


def store_table(spark: SparkSession, df: DataFrame, zones: Zones, zone: str, name: str) -> DataFrame:
    """Replace the table ``name`` of a zone with ``df``, creating it if missing; returns the table."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{zones.database(zone)}` LOCATION '{zones.root}/tables/{zones.database(zone)}'")
    table = zones.table(zone, name)
    df.write.mode("overwrite").format("parquet").option("path", zones.table_path(zone, name)).saveAsTable(table)
    return spark.table(table)


def table_scan(spark: SparkSession, table: str) -> DataFrame:
    """A stored table, read in full."""
    return spark.table(table)


def run_sql_file(spark: SparkSession, path: str, zones: Zones) -> DataFrame:
    """Run the SQL statement stored in ``path`` against the zone tables.

    ``{raw}``, ``{processed}`` and ``{transformed}`` in the text name the zone
    databases. A query returns its rows; a statement such as INSERT applies
    its change and returns Spark's (empty) command result.
    """
    with open(path, encoding="utf-8") as handle:
        text = handle.read()
    statement = text.format(
        raw=zones.database("raw"),
        processed=zones.database("processed"),
        transformed=zones.database("transformed"),
    ).strip().rstrip(";")
    return spark.sql(statement)
