"""Tables refreshed from new rows equal a full rebuild (rows made up for the tests)."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from matchmart import jobs
from matchmart.plans.incremental import TABLE_CHANGES_SINCE_2025_SQL, StoredWarehouse, change_counts, merged, row_hashes
from tests.conftest import assert_same_rows, duck
from tests.rows import LOAD_1, LOAD_2, match, raw

LOAD_3 = dt.datetime(2024, 1, 3)


def loads(spark):
    """Three loads in which matches move, a team is renamed, and a roster grows."""

    def team(k, load, name, location="se"):
        return {"team_id": k, "team_name": name, "team_location": location, "ingested_at": load, "_ingest_seq": 0}

    def tournament(k, load, status):
        return {"tournament_id": k, "tournament_status": status, "ingested_at": load, "_ingest_seq": 0}

    def roster(tournament_id, team_id, load):
        return {"tournament_id": tournament_id, "team_id": team_id, "ingested_at": load, "_ingest_seq": 0}

    return {
        "leagues": raw(spark, "leagues", [{"league_id": 5, "ingested_at": LOAD_1, "_ingest_seq": 0}]),
        "tournaments": raw(
            spark,
            "tournaments",
            [tournament(1, LOAD_1, "running"), tournament(2, LOAD_1, "running"), tournament(None, LOAD_1, "x"), tournament(3, LOAD_3, "running")],
        ),
        "teams": raw(spark, "teams", [team(10, LOAD_1, "a"), team(20, LOAD_1, "b"), team(10, LOAD_2, "a", "no"), team(None, LOAD_2, "n")]),
        "matches": raw(
            spark,
            "matches",
            [
                match(1, LOAD_1, 1, "not_started", 10, 20, None),
                match(2, LOAD_1, 1, "finished", 10, 10, 10),
                match(None, LOAD_1, 2, "running", 20, None, None),
                match(3, LOAD_1, None, "finished", 30, 20, 30),
                match(1, LOAD_2, 2, "finished", 10, 20, 20),
                match(2, LOAD_2, 1, "finished", 10, 10, 10),
                match(4, LOAD_3, 3, "not_started", 20, 30, None),
                match(None, LOAD_3, 2, "finished", 20, None, 20),
            ],
        ),
        "tournament_rosters": raw(spark, "tournament_rosters", [roster(1, 10, LOAD_1), roster(1, 20, LOAD_1), roster(2, 10, LOAD_3), roster(2, None, LOAD_3)]),
    }


def test_changes_since_a_cutoff_match_reference_sql(spark, sf001):
    assert_same_rows(jobs.refresh_incremental(spark, sf001), duck(sf001).execute(TABLE_CHANGES_SINCE_2025_SQL).fetchall())


def test_stored_rows_are_not_shuffled_for_a_few_changed_keys(spark, scratch_dir):
    def rows(first, last, name):
        return spark.range(first, last).select(F.col("id").alias("k"), F.repeat(F.concat(F.lit(name), "id"), 20).alias("text"))

    rows(0, 5000, "old").write.parquet(f"{scratch_dir}/old")
    rows(4990, 9990, "new").write.parquet(f"{scratch_dir}/new")
    stored, current = (spark.read.parquet(f"{scratch_dir}/{name}") for name in ("old", "new"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    try:
        table, changes = merged(stored, current, ("k",), scratch_dir)
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
        assert change_counts(changes) == (10, 5000)
        assert table.count() == 9990
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_row_hashes_tell_nulls_apart(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("a", ""), ("", "a"), (None, None)], "x string, y string")
    assert row_hashes(rows).distinct().count() == 5
