"""Test session and table folders.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1
table folders; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str = "sf0.001") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="goldrecord-tests-")
    s = (SparkSession.builder.master("local[*]")
         .appName("goldrecord-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.checkpoint.dir", work)
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def contract(spark, folder):
    from goldrecord.plans.common import Tables
    return Tables(spark, folder).contract


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="goldrecord-case-")
