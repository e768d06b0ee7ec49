"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

The folder holds ``api_pages.parquet`` and the five raw tables
``raw_<name>.parquet``.  Every job reads whole tables and returns a lazy
DataFrame; jobs that publish tables or views write them under a fresh run
folder inside the session's checkpoint directory (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchmart import functions as fn
from matchmart import session, sinks
from matchmart.operators import counts, flatten, quality, route, sides
from matchmart.plans import approx, history, incremental, refresh, reports, timing, versions
from matchmart.plans import ingest as loads
from matchmart.plans.models import Models, latest_rows, staging_view_sql
from matchmart.schemas import MATCH_WIRE, RAW_TABLES, RAW_TEAMS
from matchmart.sources import pages as landed
from matchmart.sources.raw import scan_raw
from matchmart.streaming import ingest as stream_ingest
from matchmart.streaming import state as stream_state

log = logging.getLogger(__name__)

# Run time stamped on records, and the cut-off of the history jobs.
RUN_TS = "2026-01-01 00:00:00"
AS_OF = "2025-01-01 00:00:00"


def raw_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/raw_{name}.parquet"


def pages_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/api_pages.parquet"


def raw_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return scan_raw(spark, raw_path(tables_dir, name), name)


def raw_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: raw_table(spark, tables_dir, name) for name in RAW_TABLES}


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.read_pages(spark, pages_path(tables_dir))


def models(spark: SparkSession, tables_dir: str) -> Models:
    return Models(raw_tables(spark, tables_dir))


# Staging, dimensions, facts and marts.


def stg_leagues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models(spark, tables_dir)["stg_leagues"]


def stg_tournaments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models(spark, tables_dir)["stg_tournaments"]


def stg_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models(spark, tables_dir)["stg_teams"]


def stg_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models(spark, tables_dir)["stg_matches"]


def stg_tournament_rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models(spark, tables_dir)["stg_tournament_rosters"]


def _rebuilt(spark: SparkSession, tables_dir: str, model: str) -> DataFrame:
    """Overwrite the stored table of a model and read it back."""
    root = session.new_run_dir(spark, model)
    return sinks.materialize_table(models(spark, tables_dir)[model], f"analytics.{model}", root)


def dim_leagues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rebuilt(spark, tables_dir, "dim_leagues")


def dim_tournaments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rebuilt(spark, tables_dir, "dim_tournaments")


def dim_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rebuilt(spark, tables_dir, "dim_teams")


def fact_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rebuilt(spark, tables_dir, "fact_matches")


def fact_tournament_team_participation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rebuilt(spark, tables_dir, "fact_tournament_team_participation")


def int_match_opponents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sides of current matches, published as a view over the raw files."""
    raw_table(spark, tables_dir, "matches")
    current = staging_view_sql("matches", f"parquet.`{raw_path(tables_dir, 'matches')}`")
    return sinks.publish_view(spark, "int_match_opponents", sides.int_match_opponents_sql(f"({current})"))


def mart_team_match_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rebuilt(spark, tables_dir, "mart_team_match_results")


def mart_tournament_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rebuilt(spark, tables_dir, "mart_tournament_activity")


def latest_match_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The generic latest-row operator on raw matches keyed by match_id, all 21 columns."""
    return latest_rows(raw_table(spark, tables_dir, "matches"), "matches")


# Landed pages: decoding, flattening and the per-field functions.


def _elements(spark: SparkSession, tables_dir: str, entity: str | None = None) -> DataFrame:
    p = pages(spark, tables_dir)
    p = p.where(landed.known_entity()) if entity is None else p.where(F.col("entity") == entity)
    return landed.explode_elements(p)


def _flatten(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return flatten.flatten_pages(pages(spark, tables_dir), table, ids=True)


def flatten_leagues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flatten(spark, tables_dir, "leagues")


def flatten_tournaments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flatten(spark, tables_dir, "tournaments")


def flatten_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flatten(spark, tables_dir, "teams")


def flatten_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flatten(spark, tables_dir, "matches")


def explode_rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flatten(spark, tables_dir, "tournament_rosters")


def stamp_ingested_at(spark: SparkSession, tables_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """Every record of the array pages of known entities, stamped with the run time."""
    return _elements(spark, tables_dir).select(
        "page_id", "position", fn.stamp_ingested_at(run_ts).alias("ingested_at")
    )


def parse_iso_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """scheduled_at of every match record, as text and as a zone-less timestamp."""
    text = landed.member("element", "scheduled_at")
    return _elements(spark, tables_dir, "matches").select(
        "page_id",
        "position",
        text.alias("scheduled_at_text"),
        fn.parse_iso_timestamp(text).alias("scheduled_at"),
    )


def _match_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _elements(spark, tables_dir, "matches").select(
        "page_id", "position", "element", F.from_json("element", MATCH_WIRE).alias("r")
    )


def nested_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parent fields of match records (tournament, league, videogame, winner)."""
    r = F.col("r")
    return _match_records(spark, tables_dir).select(
        "page_id",
        "position",
        fn.parse_id(fn.nested_field(r.getField("tournament"), "id")).alias("tournament_id"),
        fn.parse_id(fn.nested_field(r.getField("league"), "id")).alias("league_id"),
        fn.nested_field(r.getField("videogame"), "name").alias("videogame_name"),
        fn.parse_id(fn.nested_field(r.getField("winner"), "id")).alias("winner_id"),
    )


def json_path_or_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """winner.id of each match record: -1 when a step is missing, NULL for an explicit null."""
    return _elements(spark, tables_dir, "matches").select(
        "page_id",
        "position",
        fn.json_path_or_default("element", "winner.id", -1, "bigint").alias("winner_id"),
    )


def array_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first two opponents of each match record, NULL past the array's end."""
    opp = F.col("r").getField("opponents")
    cols = []
    for i in (0, 1):
        o = fn.array_slot(opp, i).getField("opponent")
        cols += [
            fn.parse_id(o.getField("id")).alias(f"opponent_{i + 1}_id"),
            o.getField("name").alias(f"opponent_{i + 1}_name"),
        ]
    return _match_records(spark, tables_dir).select(
        "page_id",
        "position",
        F.when(opp.isNotNull(), F.size(opp)).cast("int").alias("n_opponents"),
        *cols,
    )


def null_placeholders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed NULL player columns for every team listed in a tournament record."""
    teams = landed.member("element", "teams", "array<string>")
    return (
        _elements(spark, tables_dir, "tournaments")
        .select("page_id", "position", F.posexplode(teams).alias("team_position", "team"))
        .select(
            "page_id",
            "position",
            "team_position",
            fn.null_placeholder(T.LongType()).alias("player_id"),
            fn.null_placeholder(T.StringType()).alias("player_name"),
            fn.null_placeholder(T.StringType()).alias("player_role"),
        )
    )


def conform_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team records laid out by name in the raw teams column order."""
    target = T.StructType(
        [T.StructField("page_id", T.LongType()), T.StructField("position", T.IntegerType())]
        + [f for f in RAW_TEAMS.fields if f.name not in ("ingested_at", "_ingest_seq")]
    )
    return flatten.conform_columns(_flatten(spark, tables_dir, "teams"), target)


def parse_json_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.parse_json_pages(pages(spark, tables_dir))


def check_payload_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.check_payload_keys(pages(spark, tables_dir))


def rejected_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.rejected_pages(pages(spark, tables_dir))


def flatten_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted record routed to its entity, tournaments also fanned out into rosters.

    Pages of entities that no load handles are reported in the log.
    """
    routed = route.route_pages(pages(spark, tables_dir))
    unknown = routed.unknown_entity_pages.count()
    if unknown:
        log.error("%d pages of unknown entities give no rows", unknown)
    return routed.rows


# Loads into raw tables.


def _store(spark: SparkSession, purpose: str, base=None) -> loads.RawStore:
    return loads.RawStore(spark, session.new_run_dir(spark, purpose), base)


def _ingest(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    store = _store(spark, f"ingest_{table}")
    loads.ingest_entity(pages(spark, tables_dir), table, store)
    return store.read(table)


def ingest_leagues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "leagues")


def ingest_tournaments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "tournaments")


def ingest_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "teams")


def ingest_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "matches")


def ingest_tournament_rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "tournament_rosters")


def ingest_recurring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed page table into fresh raw tables and report their totals."""
    root = session.new_run_dir(spark, "ingest_recurring")
    return stream_ingest.ingest_recurring(
        spark, pages_path(tables_dir), f"{root}/raw", f"{root}/checkpoint"
    )


def _warehouse(tables_dir: str) -> dict[str, str]:
    """Each raw table as a relation for the staging views."""
    return {name: f"parquet.`{raw_path(tables_dir, name)}`" for name in RAW_TABLES}


def refresh_warehouse(spark: SparkSession, tables_dir: str, fail_on_check: bool = False) -> DataFrame:
    """Rebuild every model from the raw files and return the 23-check report."""
    root = session.new_run_dir(spark, "warehouse")
    sources = _warehouse(tables_dir)
    return refresh.refresh_warehouse(
        spark, raw_tables(spark, tables_dir), root, fail_on_check=fail_on_check, view_sources=sources
    )


def refresh_incremental(spark: SparkSession, tables_dir: str, cutoff: str = AS_OF) -> DataFrame:
    """Store the warehouse as of the cutoff, take in the rows loaded since, and report what changed."""
    raw = raw_tables(spark, tables_dir)
    before = F.col("ingested_at") < fn.timestamp_ntz_literal(cutoff)
    root = session.new_run_dir(spark, "refresh_incremental")
    stored = incremental.StoredWarehouse(spark, root, f"incremental_{uuid.uuid4().hex}")
    stored.build({name: rows.where(before) for name, rows in raw.items()})
    return stored.refresh(raw)


def daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the landed pages to the raw history, refresh, and return the check report."""
    store = _store(spark, "daily_raw", {name: raw_path(tables_dir, name) for name in RAW_TABLES})
    return refresh.daily_run(
        spark, pages(spark, tables_dir), store, session.new_run_dir(spark, "daily_warehouse")
    )


# Storage.


def append_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append all raw team rows as one batch to a new raw teams table and read it back."""
    store = _store(spark, "append_raw")
    store.append("teams", raw_table(spark, tables_dir, "teams"))
    return store.read("teams")


def conform_raw(df: DataFrame, name: str) -> DataFrame:
    """A table read back from another store laid out as raw table ``name`` (names case-folded)."""
    lower = df.toDF(*[c.lower() for c in df.columns])
    return flatten.conform_columns(lower, RAW_TABLES[name].schema)


def append_jdbc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append all raw league rows to an embedded in-process database and read them back."""
    url = f"jdbc:derby:memory:matchmart_{uuid.uuid4().hex};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    sinks.append_jdbc(raw_table(spark, tables_dir, "leagues"), url, "RAW_LEAGUES", 1000, props)
    return conform_raw(sinks.read_jdbc(spark, url, "RAW_LEAGUES", props, key='"league_id"'), "leagues")


def scan_raw_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_table(spark, tables_dir, "matches")


def materialize_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish stg_teams as a view over the raw teams files and read it.

    The view is SQL text over the files, so every read lists them again and
    sees rows appended after publishing.
    """
    raw_table(spark, tables_dir, "teams")
    source = f"parquet.`{raw_path(tables_dir, 'teams')}`"
    return sinks.publish_view(spark, "stg_teams", staging_view_sql("teams", source))


def materialize_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild analytics.dim_teams in full and read it back."""
    return _rebuilt(spark, tables_dir, "dim_teams")


# Sides, flags and counts.


def filter_present_opponents(spark: SparkSession, tables_dir: str) -> DataFrame:
    slots = sides.opponent_slots(raw_table(spark, tables_dir, "matches"), ["match_id"])
    return sides.filter_present_opponents(slots).select("match_id", "slot", "team_id", "team_name")


def winner_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sides.winner_flags(models(spark, tables_dir)["fact_matches"])


def team_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models(spark, tables_dir)["team_counts"]


def match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.match_counts(models(spark, tables_dir)["fact_matches"])


def match_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.match_status_counts(models(spark, tables_dir)["fact_matches"])


def zero_fill_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models(spark, tables_dir)
    return counts.zero_fill_team_counts(m["dim_tournaments"], m["team_counts"])


# Quality.


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(raw_table(spark, tables_dir, "matches"), "match_id")


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_null(raw_table(spark, tables_dir, "matches"))


def check_suite(spark: SparkSession, tables_dir: str, fail_on_check: bool = False) -> DataFrame:
    """The 23 checks on the published views and tables; ``fail_on_check`` raises if one fails."""
    return refresh_warehouse(spark, tables_dir, fail_on_check)


def _layers(spark: SparkSession, tables_dir: str) -> list[tuple[str, str, DataFrame]]:
    """Every raw table, and every built table after a refresh."""
    raw = raw_tables(spark, tables_dir)
    root = session.new_run_dir(spark, "warehouse")
    return reports.layer_tables(raw, refresh.publish_models(spark, raw, root, view_sources=_warehouse(tables_dir)))


def check_not_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_empty(_layers(spark, tables_dir))


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.table_row_counts(_layers(spark, tables_dir))


def duplicate_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duplicate_load_report(raw_tables(spark, tables_dir))


def stale_match_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stale_match_versions(raw_table(spark, tables_dir, "matches"))


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.orphan_references(models(spark, tables_dir))


def raw_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.raw_load_summary(raw_tables(spark, tables_dir))


# Team and tournament reports.


def team_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.team_win_rates(models(spark, tables_dir)["fact_matches"])


def team_match_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.team_match_history(models(spark, tables_dir)["fact_matches"])


def team_results_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.team_results_by_month(models(spark, tables_dir)["fact_matches"])


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.head_to_head(models(spark, tables_dir)["fact_matches"])


def most_active_tournaments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.most_active_tournaments(models(spark, tables_dir)["mart_tournament_activity"])


def league_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models(spark, tables_dir)
    listed = reports.distinct_keys(m.raw["tournament_rosters"], "tournament_rosters")
    return reports.league_activity_summary(m["mart_tournament_activity"], listed, m["dim_leagues"])


def tournament_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tournament_size_distribution(models(spark, tables_dir)["mart_tournament_activity"])


def tournament_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tournament_standings(models(spark, tables_dir)["fact_matches"])


def team_recent_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.team_recent_form(models(spark, tables_dir)["fact_matches"])


def roster_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.roster_changes(raw_table(spark, tables_dir, "tournament_rosters"))


def schedule_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timing.schedule_conflicts(models(spark, tables_dir)["fact_matches"])


def match_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timing.match_timing(models(spark, tables_dir)["fact_matches"])


# History, streams and estimates.


def match_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.match_changes(raw_table(spark, tables_dir, "matches"))


def dim_teams_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite the stored team history and read it back."""
    periods = versions.dim_teams_history(raw_table(spark, tables_dir, "teams"))
    return sinks.materialize_table(periods, "analytics.dim_teams_history", session.new_run_dir(spark, "dim_teams_history"))


def matches_as_of(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return history.matches_as_of(raw_table(spark, tables_dir, "matches"), as_of)


def upsert_latest_state(spark: SparkSession, tables_dir: str, cutoff: str = AS_OF) -> DataFrame:
    path = session.new_run_dir(spark, "latest_state")
    return history.upsert_latest_state(spark, raw_table(spark, tables_dir, "matches"), path, cutoff)


def stream_latest_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = session.new_run_dir(spark, "stream_latest_matches")
    return stream_state.stream_latest_matches(
        spark, raw_path(tables_dir, "matches"), f"{root}/state", f"{root}/checkpoint"
    )


def stream_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = session.new_run_dir(spark, "stream_match_counts")
    return stream_state.stream_match_counts(
        spark, raw_path(tables_dir, "matches"), f"{root}/state", f"{root}/checkpoint"
    )


def approx_tournament_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models(spark, tables_dir)
    return approx.approx_tournament_activity(
        m["dim_tournaments"], m.raw["tournament_rosters"], m.raw["matches"]
    )


def scan_paged_api(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record that the API's pages hold: entity, page, per_page, position, record id.

    Landed pages stand in for the API.  Of a page fetched again, the newest body that
    is a JSON array counts, so an error answer doesn't hide the records fetched before.
    """
    fetched = pages(spark, tables_dir).where(landed.known_entity() & landed.is_array_body())
    newest = F.max(F.struct("fetched_at", "page_id")).alias("newest")
    chosen = fetched.groupBy("entity", "page", "per_page").agg(newest)
    chosen = chosen.select(F.col("newest.page_id").alias("page_id"), "page", "per_page")
    records = landed.parse_json_pages(fetched)
    return records.join(chosen, "page_id").select("entity", "page", "per_page", "position", "record_id")


# DuckDB oracle SQL for the storage and stream jobs whose results are stated
# by other models: a job that stores rows and reads them back returns exactly
# the rows it was given.
RAW_TEAMS_ROWS_SQL = "SELECT * FROM raw_teams"
RAW_LEAGUES_ROWS_SQL = "SELECT * FROM raw_leagues"
RAW_MATCHES_ROWS_SQL = "SELECT * FROM raw_matches"


def _stream_load_report_sql() -> str:
    from matchmart.operators import pages_sql as P

    loaded = {
        "leagues": P.LOADED_LEAGUES_SQL,
        "tournaments": P.LOADED_TOURNAMENTS_SQL,
        "teams": P.LOADED_TEAMS_SQL,
        "matches": P.LOADED_MATCHES_SQL,
        "tournament_rosters": P.LOADED_TOURNAMENT_ROSTERS_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM ({sql}))::BIGINT AS row_count, "
        f"(SELECT count(*) FROM ({P.REJECTED_PAGES_SQL}) WHERE entity = '{RAW_TABLES[t].source_entity}')::BIGINT "
        "AS rejected_pages"
        for t, sql in loaded.items()
    )


STREAM_LOAD_REPORT_SQL = _stream_load_report_sql()
