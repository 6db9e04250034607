"""Shared fixtures: one local Spark session and a small hand-built rental store."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from affinity.schemas import INPUT_SCHEMAS
from affinity.sources.inputs import Inputs


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("affinity-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", scratch)
        session.sparkContext.setCheckpointDir(scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


STAMP = dt.datetime(2020, 1, 1)

# Category labels: the sixteen report labels, one unlisted label and one NULL name.
CATEGORIES = [
    (1, "Action"), (2, "Animation"), (3, "Children"), (4, "Classics"), (5, "Comedy"),
    (6, "Documentary"), (7, "Drama"), (8, "Family"), (9, "Foreign"), (10, "Games"),
    (11, "Horror"), (12, "Music"), (13, "New"), (14, "Sci-Fi"), (15, "Sports"),
    (16, "Travel"), (17, "Western"), (18, None),
]
FILMS = [1, 2, 3, 4, 5, 6, 7]
FILM_CATEGORY = [(1, 15), (2, 4), (3, 1), (3, 5), (4, 17), (6, 18), (7, 14), (99, 7)]
INVENTORY = [(4020, 1), (824, 2), (3, 3), (4, 4), (5, 5), (6, 6), (7, 7), (8, 99)]
# Made-up customers for the test.
CUSTOMERS = [
    (1, "Ada", "Ash", "c1@example.org", 1), (2, "Bo", "Birch", "c2@example.org", 0),
    (3, "Cy", "Cedar", "c3@example.org", 2), (4, "Di", "Dale", None, None),
    (5, "Ed", "Elm", "c5@example.org", 1), (6, "Flo", "Fir", "c6@example.org", 1),
    (7, "Gil", "Gum", "c7@example.org", 1),
]
# (rental_id, customer_id, inventory_id)
RENTALS = [
    (1, 1, 4020), (2, 1, 824), (3, 2, 3), (4, 3, 4), (5, 3, 4), (6, 3, 7), (7, 4, 6),
    (8, 4, 6), (9, 4, 7), (10, 5, 6), (11, 6, 5), (12, 6, 8), (13, 6, 999), (14, 99, 7),
]


def make_inputs(spark, rentals=RENTALS, customers=CUSTOMERS, appends=None) -> Inputs:
    s = INPUT_SCHEMAS
    return Inputs(
        rental=spark.createDataFrame(
            [(r, STAMP, i, c, STAMP, 2, STAMP) for r, c, i in rentals], s["rental"]
        ),
        patron=spark.createDataFrame(
            [(c, 1, f, l, e, a, dt.date(2019, 1, 1), STAMP) for c, f, l, e, a in customers], s["patron"]
        ),
        inventory=spark.createDataFrame([(i, f, 1, STAMP) for i, f in INVENTORY], s["inventory"]),
        film=spark.createDataFrame(
            [(f, f"Film {f}", None, 2020, 1, 3, None, None, None, None, None, STAMP) for f in FILMS], s["film"]
        ),
        film_category=spark.createDataFrame([(f, c, STAMP) for f, c in FILM_CATEGORY], s["film_category"]),
        category=spark.createDataFrame([(c, n, STAMP) for c, n in CATEGORIES], s["category"]),
        rental_appends=appends if appends is not None else spark.createDataFrame([], s["rental_appends"]),
    )


@pytest.fixture(scope="session")
def edge(spark) -> Inputs:
    return make_inputs(spark)


def write_inputs(inputs: Inputs, folder: str) -> str:
    for name, df in inputs.tables().items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *cols):
    """Sorted plain tuples of ``df`` (all columns unless given)."""
    cols = cols or tuple(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((x is None, x) for x in t))
