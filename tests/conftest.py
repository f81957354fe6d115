"""Shared Spark session and helpers for the tests.

Input tables are read from ``$TEST_DATA_DIR/sf0.001`` (and larger scales);
the variable must be set. Each test session gets its own shared folder for
checkpoints and zones.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="parley-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("parley-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch}/derby")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="parley-case-")


def multiset(rows) -> Counter:
    """Rows as a multiset of tuples, for order-free comparison."""
    return Counter(tuple(r) for r in rows)


def columns(schema) -> list[tuple[str, str]]:
    """Column names and types of a schema, ignoring nullability."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]
