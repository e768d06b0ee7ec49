"""Raw appends, JDBC appends, views and rebuilt tables (rows made up for the tests)."""

import uuid

import pytest
from matchmart.schemas import RAW_TABLES, RAW_TEAMS
from matchmart.sinks import append_jdbc, append_raw, materialize_table, publish_view, read_jdbc
from matchmart.sources.raw import MissingColumnError, create_raw_tables, scan_raw
from tests.conftest import assert_same_rows
from tests.rows import LOAD_1, LOAD_2, raw


def test_append_by_name_without_dedup(spark, scratch_dir):
    batch = raw(
        spark,
        "teams",
        [
            {"team_id": 1, "team_name": "a", "ingested_at": LOAD_1, "_ingest_seq": 0},
            {"team_id": 1, "team_name": "a", "ingested_at": LOAD_1, "_ingest_seq": 0},
            {"team_id": None, "team_name": "n", "ingested_at": LOAD_2, "_ingest_seq": 1},
        ],
    )
    reordered = batch.select(*reversed(batch.columns))
    path = f"{scratch_dir}/teams"
    assert append_raw(reordered, path, RAW_TEAMS) == 3
    assert_same_rows(scan_raw(spark, path, "teams"), batch.collect())
    assert append_raw(batch, path, RAW_TEAMS) == 3
    assert scan_raw(spark, path, "teams").count() == 6
    assert append_raw(batch.limit(0), path, RAW_TEAMS) == 0
    assert scan_raw(spark, path, "teams").count() == 6


def test_scan_refuses_missing_columns(spark, scratch_dir):
    spark.createDataFrame([(1, "a")], "team_id long, team_name string").write.parquet(f"{scratch_dir}/thin")
    with pytest.raises(MissingColumnError):
        scan_raw(spark, f"{scratch_dir}/thin", "teams")


def test_jdbc_round_trip(spark):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    batch = raw(
        spark,
        "leagues",
        [
            {"league_id": 1, "league_name": "Ωmega ✓", "ingested_at": LOAD_1.replace(microsecond=123456), "_ingest_seq": 0},
            {"league_id": None, "league_name": None, "ingested_at": LOAD_2, "_ingest_seq": 1},
        ],
    )
    assert append_jdbc(batch, url, "RAW_LEAGUES", 1, props) == 2
    back = read_jdbc(spark, url, "RAW_LEAGUES", props)
    back = back.toDF(*[c.lower() for c in back.columns]).select(*batch.columns)
    assert_same_rows(back, batch.collect())
    assert append_jdbc(batch.limit(0), "jdbc:derby:memory:never;create=false", "X", 10, props) == 0
    with pytest.raises(Exception):
        append_jdbc(batch, "jdbc:derby:memory:missing_db_for_test;create=false", "X", 10, props)


def test_rebuilt_table_replaces_contents(spark, scratch_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS analytics_test")
    a = spark.createDataFrame([(1, "x"), (2, "y")], "team_id long, team_name string")
    b = spark.createDataFrame([(3, "z")], "team_id long, team_name string")
    materialize_table(a, "analytics_test.dim", scratch_dir)
    materialize_table(a, "analytics_test.dim", scratch_dir)
    assert spark.table("analytics_test.dim").count() == 2
    materialize_table(b, "analytics_test.dim", scratch_dir)
    assert [tuple(r) for r in spark.table("analytics_test.dim").collect()] == [(3, "z")]


def test_create_tables_twice(spark, scratch_dir):
    names = create_raw_tables(spark, f"{scratch_dir}/raw", database="raw_ddl", analytics_database="analytics_ddl")
    again = create_raw_tables(spark, f"{scratch_dir}/raw", database="raw_ddl", analytics_database="analytics_ddl")
    assert names == again and len(names) == 5
    assert spark.catalog.databaseExists("analytics_ddl")
    cols = [(c.name, c.dataType) for c in spark.catalog.listColumns("raw_ddl.matches")]
    assert cols[0] == ("match_id", "bigint") and cols[-1] == ("_ingest_seq", "bigint") and len(cols) == 21
    assert spark.table("raw_ddl.teams").count() == 0


def test_one_file_without_a_declared_column_is_refused(spark, scratch_dir):
    path = f"{scratch_dir}/raw_leagues"
    complete = spark.createDataFrame([], RAW_TABLES["leagues"].schema)
    for _ in range(6):
        complete.write.mode("append").parquet(path)
    assert scan_raw(spark, path, "leagues").count() == 0
    complete.drop("league_url").write.mode("append").parquet(path)
    with pytest.raises(MissingColumnError, match="lacks? declared columns"):
        scan_raw(spark, path, "leagues")


@pytest.mark.parametrize("keys", [[], [None], [5], [None, 3, 9, 9, 40, -7]])
def test_database_table_is_read_by_key_ranges(spark, keys):
    url = f"jdbc:derby:memory:ranges_{uuid.uuid4().hex};create=true"
    properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = spark.createDataFrame([(k,) for k in keys], "team_id long")
    rows.write.jdbc(url, "TEAMS", properties=properties)
    found = read_jdbc(spark, url, "TEAMS", properties, key='"team_id"', tasks=4)
    assert found.rdd.getNumPartitions() == (4 if len(keys) > 1 else 1)
    assert_same_rows(found, rows.collect())
