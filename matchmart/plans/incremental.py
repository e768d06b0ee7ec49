"""Refresh of the stored warehouse tables from newly loaded rows alone.

Raw rows are stamped with their load time, so a row loaded after the last refresh beats
every stored one of its key, and history needn't be read again.  The comparison of old
and new rows then shows which matches, teams and tournaments changed, and only their
rows of the two marts are worked out anew.

Most new rows have new keys, so the keys that were stored before are found first, by
themselves.  They are few, and with them the stored rows stay where they are: no table
is shuffled whole.

A mark remembers up to which load time each raw table was read.  It is written last: a
refresh that fails before that is repeated from the old mark, with the same result.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.operators.counts import team_counts, tournament_activity
from matchmart.operators.latest import latest_per_key
from matchmart.operators.sides import int_match_opponents
from matchmart.plans.models import (
    DIM_TEAMS_SQL,
    DIM_TOURNAMENTS_SQL,
    DIM_LEAGUES_SQL,
    DIMENSIONS,
    FACT_MATCHES_SQL,
    FACT_TOURNAMENT_TEAM_PARTICIPATION_SQL,
    MART_TEAM_MATCH_RESULTS_SQL,
    MART_TOURNAMENT_ACTIVITY_SQL,
    MARTS,
    Models,
    mart_team_match_results,
)
from matchmart.schemas import RAW_TABLES
from matchmart.session import child_names
from matchmart.sinks import materialize_tables

REPORT = "table_name string, rows_removed bigint, rows_added bigint, row_count bigint"
STEP = "_step"  # -1 for a row that goes, 1 for one that comes


def _stored(frame: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _same(left: DataFrame, right: DataFrame, keys: tuple[str, ...]) -> Column:
    """Equality of keys in which NULL equals NULL."""
    return reduce(and_, [left[k].eqNullSafe(right[k]) for k in keys])


def difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of which one side has more, with how many more ``new`` has as ``_step``."""
    both = old.withColumn(STEP, F.lit(-1)).unionByName(new.withColumn(STEP, F.lit(1)))
    return both.groupBy(*old.columns).agg(F.sum(STEP).alias(STEP)).where(F.col(STEP) != 0)


def row_hashes(rows: DataFrame) -> DataFrame:
    """Each row as 128 bits, to compare rows without moving them; NULLs count, which the hash leaves out."""
    values = [value for c in rows.columns for value in (F.col(c), F.col(c).isNull())]
    return rows.select(*[F.xxhash64(F.lit(seed), *values).alias(f"hash_{seed}") for seed in (0, 1)])


def change_counts(changes: DataFrame) -> tuple[int, int]:
    """How many rows go and how many come."""
    step = F.col(STEP)
    return tuple(changes.agg(*[F.coalesce(F.sum(F.when(x > 0, x)), F.lit(0)) for x in (-step, step)]).first())


def merged(stored: DataFrame, current: DataFrame, keys: tuple[str, ...], folder: str) -> tuple[DataFrame, DataFrame]:
    """The stored rows with the current row of each key that has one, and how they differ from before.

    Both sides hold one row per key.
    """
    old, new = stored.select(*keys), current.select(*keys)
    known = _stored(old.join(new, _same(old, new, keys), "left_semi"), folder)

    def part(rows: DataFrame, how: str) -> DataFrame:
        return rows.join(known, _same(rows, known, keys), how)

    changed = _stored(difference(part(stored, "left_semi"), part(current, "left_semi")), folder)
    changes = changed.union(part(current, "left_anti").withColumn(STEP, F.lit(1)))
    return part(stored, "left_anti").union(current), changes


class StoredWarehouse:
    """The dimensions, facts and marts stored as tables of ``database``, with their load marks.

    ``root`` is a folder that all executors share; one refresh runs at a time.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = "analytics"):
        self.spark, self.root, self.database = spark, root.rstrip("/"), database

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{table}")

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        materialize_tables({f"{self.database}.{name}": rows for name, rows in tables.items()}, self.root)

    def marks(self) -> dict[str, object]:
        """The latest load time read from each raw table; none for a table without rows so far."""
        written = max(child_names(self.spark, f"{self.root}/marks"), default=None)
        if written is None:
            return {}
        return {r.table_name: r.read_until for r in self.spark.read.parquet(f"{self.root}/marks/{written}").collect()}

    def remember(self, raw: Mapping[str, DataFrame], before: Mapping[str, object]) -> None:
        marks = {name: rows.agg(F.max("ingested_at")).first()[0] or before.get(name) for name, rows in raw.items()}
        rows = self.spark.createDataFrame(list(marks.items()), "table_name string, read_until timestamp_ntz")
        number = len(child_names(self.spark, f"{self.root}/marks"))
        # One file appears as a whole or not at all, as Spark moves it there at the end.
        rows.coalesce(1).write.parquet(f"{self.root}/marks/{number:08}")

    def build(self, raw: Mapping[str, DataFrame]) -> None:
        """Build all tables from the whole history."""
        models = Models(raw)
        for stage in (tuple(DIMENSIONS), MARTS):
            self.publish({name: models[name] for name in stage})
            for name in stage:
                models.use(name, self[name])
        self.remember(raw, {})

    def refresh(self, raw: Mapping[str, DataFrame]) -> DataFrame:
        """Take in the rows loaded since the last refresh; report how each table changed.

        Rows as old as the mark are read again, as a load may have gone on writing with
        that time.  Rows that arrive with an earlier load time than the mark are missed;
        loads stamp the time at which they run, so there are none.
        """
        marks = self.marks()
        loaded = {
            name: rows.where(F.col("ingested_at") >= F.lit(marks[name])) if marks.get(name) else rows
            for name, rows in raw.items()
        }
        folder = f"{self.root}/changes"
        changes, tables, counts = {}, {}, {}
        for table, name in DIMENSIONS.items():
            keys, columns = RAW_TABLES[name].keys, RAW_TABLES[name].model_columns
            current = latest_per_key(loaded[name].select(*RAW_TABLES[name].columns), keys).select(*columns)
            tables[table], changes[table] = merged(self[table], _stored(current, folder), keys, folder)
            counts[table] = change_counts(changes[table])
        self.publish({table: tables[table] for table in DIMENSIONS if any(counts[table])})

        marts = {
            "mart_team_match_results": self._team_results(changes, folder),
            "mart_tournament_activity": self._activity(changes, folder),
        }
        for table, (kept, old, new) in marts.items():
            new = _stored(new, folder)
            counts[table] = change_counts(difference(row_hashes(old), row_hashes(new)))
            tables[table] = kept.union(new)
        self.publish({table: tables[table] for table in MARTS if any(counts[table])})
        self.remember(loaded, marks)
        rows = [(table, *counted, self[table].count()) for table, counted in counts.items()]
        return self.spark.createDataFrame(rows, REPORT)

    def _team_results(self, changes: Mapping[str, DataFrame], folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Rows that stay, and those of changed matches and teams, before and after."""
        facts, stored = changes["fact_matches"], self["mart_team_match_results"]
        matches = _stored(facts.where(F.col(STEP) < 0).select("match_id"), folder).withColumn("_match", F.lit(True))
        teams = _stored(changes["dim_teams"].select("team_id").distinct(), folder).withColumn("_team", F.lit(True))
        marked = stored.join(matches, _same(stored, matches, ("match_id",)), "left").join(
            teams, stored["team_id"] == teams["team_id"], "left"
        )
        rows = marked.select(*[stored[c] for c in stored.columns], "_match", "_team")
        affected = F.col("_match").isNotNull() | F.col("_team").isNotNull()
        sides = int_match_opponents(facts.where(F.col(STEP) > 0))
        of_teams = rows.where("_match is null and _team").select(*sides.columns)
        new = mart_team_match_results(sides.union(of_teams), self["dim_teams"])
        return rows.where(~affected).select(*stored.columns), rows.where(affected).select(*stored.columns), new

    def _activity(self, changes: Mapping[str, DataFrame], folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Rows that stay, and those of tournaments with a change to them, their matches or teams."""
        facts = ("dim_tournaments", "fact_matches", "fact_tournament_team_participation")
        touched = reduce(DataFrame.union, [changes[name].select("tournament_id") for name in facts]).distinct()
        touched = _stored(touched, folder)

        def part(table: str, how: str = "left_semi") -> DataFrame:
            return self[table].join(touched, _same(self[table], touched, ("tournament_id",)), how)

        tournaments, matches, teams = map(part, facts)
        new = tournament_activity(tournaments, team_counts(teams), matches)
        return part("mart_tournament_activity", "left_anti"), part("mart_tournament_activity"), new


# Reference SQL for DuckDB: each table before and after the later rows came.
_TABLES = {
    "dim_leagues": DIM_LEAGUES_SQL,
    "dim_tournaments": DIM_TOURNAMENTS_SQL,
    "dim_teams": DIM_TEAMS_SQL,
    "fact_matches": FACT_MATCHES_SQL,
    "fact_tournament_team_participation": FACT_TOURNAMENT_TEAM_PARTICIPATION_SQL,
    "mart_team_match_results": MART_TEAM_MATCH_RESULTS_SQL,
    "mart_tournament_activity": MART_TOURNAMENT_ACTIVITY_SQL,
}


def _before(sql: str, cutoff: str) -> str:
    for name in RAW_TABLES:
        sql = sql.replace(f"FROM raw_{name} ", f"FROM (SELECT * FROM raw_{name} WHERE ingested_at < '{cutoff}') ")
    return sql


def table_changes_sql(cutoff: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, (SELECT count(*) FROM (({_before(sql, cutoff)}) EXCEPT ALL ({sql}))) AS rows_removed, "
        f"(SELECT count(*) FROM (({sql}) EXCEPT ALL ({_before(sql, cutoff)}))) AS rows_added, "
        f"(SELECT count(*) FROM ({sql})) AS row_count"
        for table, sql in _TABLES.items()
    )


TABLE_CHANGES_SINCE_2025_SQL = table_changes_sql("2025-01-01")
