import collections
import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_FILES = [
    "raw_leagues",
    "raw_tournaments",
    "raw_teams",
    "raw_matches",
    "raw_tournament_rosters",
    "api_pages",
]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="matchmart-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("matchmart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="matchmart-case-")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in RAW_FILES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    return collections.Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same_rows(df, expected_rows):
    got = bag(df.collect())
    exp = bag(expected_rows)
    assert got == exp, f"only in result: {list((got - exp).items())[:3]}; missing: {list((exp - got).items())[:3]}"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
