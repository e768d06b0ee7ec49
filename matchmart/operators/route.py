"""Route landed pages to their entity's flattener and fan tournaments out into rosters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions import parse_id
from matchmart.operators.flatten import flatten_pages, flattener_for
from matchmart.sources.pages import explode_elements, is_array_body, known_entity, member


@dataclass(frozen=True)
class RoutedPages:
    """Rows of the routed records, and the pages refused for an unknown entity."""

    rows: DataFrame
    unknown_entity_pages: DataFrame


def route_pages(pages: DataFrame) -> RoutedPages:
    """One row per record of each accepted page, plus one per team of each tournament record.

    Record rows carry the page's entity, ``team_position`` NULL and the record's
    id; roster rows carry entity 'tournament_rosters', the team's 0-based index
    and the team's id.  Pages of any other entity give no rows and are returned
    in ``unknown_entity_pages``.
    """
    elements = explode_elements(pages.where(known_entity()))
    record = F.struct(
        F.col("entity").alias("entity"),
        F.lit(None).cast("int").alias("team_position"),
        parse_id(member("element", "id")).alias("record_id"),
    )
    teams = member("element", "teams", "array<string>")
    roster = F.transform(
        teams,
        lambda t, j: F.struct(
            F.lit("tournament_rosters").alias("entity"),
            j.alias("team_position"),
            parse_id(member(t, "id")).alias("record_id"),
        ),
    )
    fanned = F.when(
        F.col("entity") == "tournaments",
        F.concat(F.array(record), F.coalesce(roster, F.slice(F.array(record), 1, 0))),
    ).otherwise(F.array(record))
    rows = elements.select("page_id", "position", F.inline(fanned)).select(
        "page_id", "entity", "position", "team_position", "record_id"
    )
    unknown = pages.where(~known_entity()).select("page_id", "entity", "fetched_at")
    return RoutedPages(rows, unknown)


def flatten_records(pages: DataFrame, table: str) -> DataFrame:
    """The flattener of ``table`` applied to its pages; an unknown table raises ValueError.

    The flattener is chosen on the driver before anything executes.
    """
    flattener_for(table)
    return flatten_pages(pages.where(is_array_body()), table, ids=False)
