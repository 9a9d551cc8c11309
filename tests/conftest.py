"""Shared fixture: one local Spark session."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="contentscope-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("contentscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
