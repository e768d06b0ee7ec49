"""Flatten landed records into raw-table rows, one flattener per raw table.

A page is decoded once with its entity's explicit wire schema.  A page is
loaded whole or not at all: it is refused when its body is not a JSON array or
when any record holds a value that cannot be read as its column's type (an id
that is not an integer or digit string, a timestamp that is not ISO-8601 UTC).
Validation is a higher-order ``exists`` over the decoded array, so accepting or
refusing a page needs no shuffle and no second pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchmart import schemas
from matchmart.functions import (
    array_slot,
    is_bad_id,
    is_bad_timestamp,
    null_placeholder,
    parse_id,
    parse_iso_timestamp,
)
from matchmart.sources.pages import element_count

ID, TS, TEXT, NULL_ID, NULL_TEXT = "id", "ts", "text", "null_id", "null_text"

Path = tuple


def extract(item: Column, path: Path) -> Column:
    """Follow field names (str) and 0-based array slots (int) from an item; NULL-safe."""
    c = item
    for step in path:
        c = array_slot(c, step) if isinstance(step, int) else c.getField(step)
    return c


@dataclass(frozen=True)
class Flattener:
    """How the records of one endpoint become the rows of one raw table."""

    table: str
    entity: str
    wire: T.StructType
    fields: tuple[tuple[str, str, Path], ...]
    fans_out_teams: bool = False

    @property
    def raw(self) -> schemas.RawTable:
        return schemas.RAW_TABLES[self.table]

    def value(self, kind: str, text: Column) -> Column:
        if kind == ID:
            return parse_id(text)
        if kind == TS:
            return parse_iso_timestamp(text)
        if kind == NULL_ID:
            return null_placeholder(T.LongType())
        if kind == NULL_TEXT:
            return null_placeholder(T.StringType())
        return text

    def is_bad(self, item: Column, of_record: bool | None = None) -> Column:
        """True when some value of the item cannot be read as its column's type.

        Of a (record, team) pair, ``of_record`` tests only the values of the
        record (True) or of the team (False).
        """
        flags = [
            is_bad_id(extract(item, path)) if kind == ID else is_bad_timestamp(extract(item, path))
            for _, kind, path in self.fields
            if kind in (ID, TS) and (of_record is None or (path[0] == "rec") == of_record)
        ]
        out = F.lit(False)
        for f in flags:
            out = out | f
        return out

    def items(self, records: Column) -> Column:
        """The array of items that become rows: records, or (record, team) pairs."""
        if not self.fans_out_teams:
            return records
        per_record = F.transform(
            records,
            lambda r, i: F.transform(
                r.getField("teams"),
                lambda t, j: F.struct(
                    i.alias("position"), j.alias("team_position"), r.alias("rec"), t.alias("team")
                ),
            ),
        )
        return F.flatten(F.filter(per_record, lambda a: a.isNotNull()))

    def columns(self, item: Column) -> list[Column]:
        return [self.value(kind, extract(item, path)).alias(name) for name, kind, path in self.fields]


def _f(*path) -> Path:
    return tuple(path)


def _rec(*path) -> Path:
    return ("rec", *path)


def _team(*path) -> Path:
    return ("team", *path)


_none: Path = ()


# Field mappings of the five raw tables: (column, kind, JSON path).
FLATTENERS: dict[str, Flattener] = {
    "leagues": Flattener(
        "leagues",
        "leagues",
        schemas.LEAGUE_WIRE,
        (
            ("league_id", ID, _f("id")),
            ("league_name", TEXT, _f("name")),
            ("league_slug", TEXT, _f("slug")),
            ("league_url", TEXT, _f("url")),
            ("modified_at", TS, _f("modified_at")),
        ),
    ),
    "tournaments": Flattener(
        "tournaments",
        "tournaments",
        schemas.TOURNAMENT_WIRE,
        (
            ("tournament_id", ID, _f("id")),
            ("tournament_name", TEXT, _f("name")),
            ("tournament_slug", TEXT, _f("slug")),
            ("tournament_status", TEXT, _f("status")),
            ("begin_at", TS, _f("begin_at")),
            ("end_at", TS, _f("end_at")),
            ("league_id", ID, _f("league", "id")),
            ("league_name", TEXT, _f("league", "name")),
            ("videogame_name", TEXT, _f("videogame", "name")),
            ("modified_at", TS, _f("modified_at")),
        ),
    ),
    "teams": Flattener(
        "teams",
        "teams",
        schemas.TEAM_WIRE,
        (
            ("team_id", ID, _f("id")),
            ("team_name", TEXT, _f("name")),
            ("team_acronym", TEXT, _f("acronym")),
            ("team_slug", TEXT, _f("slug")),
            ("team_location", TEXT, _f("location")),
            ("modified_at", TS, _f("modified_at")),
        ),
    ),
    "matches": Flattener(
        "matches",
        "matches",
        schemas.MATCH_WIRE,
        (
            ("match_id", ID, _f("id")),
            ("match_name", TEXT, _f("name")),
            ("match_status", TEXT, _f("status")),
            ("scheduled_at", TS, _f("scheduled_at")),
            ("begin_at", TS, _f("begin_at")),
            ("end_at", TS, _f("end_at")),
            ("tournament_id", ID, _f("tournament", "id")),
            ("tournament_name", TEXT, _f("tournament", "name")),
            ("league_id", ID, _f("league", "id")),
            ("league_name", TEXT, _f("league", "name")),
            ("videogame_name", TEXT, _f("videogame", "name")),
            ("number_of_games", ID, _f("number_of_games")),
            ("winner_id", ID, _f("winner", "id")),
            ("winner_type", TEXT, _f("winner_type")),
            ("opponent_1_id", ID, _f("opponents", 0, "opponent", "id")),
            ("opponent_1_name", TEXT, _f("opponents", 0, "opponent", "name")),
            ("opponent_2_id", ID, _f("opponents", 1, "opponent", "id")),
            ("opponent_2_name", TEXT, _f("opponents", 1, "opponent", "name")),
            ("modified_at", TS, _f("modified_at")),
        ),
    ),
    "tournament_rosters": Flattener(
        "tournament_rosters",
        "tournaments",
        schemas.TOURNAMENT_WIRE,
        (
            ("tournament_id", ID, _rec("id")),
            ("tournament_name", TEXT, _rec("name")),
            ("team_id", ID, _team("id")),
            ("team_name", TEXT, _team("name")),
            ("player_id", NULL_ID, _none),
            ("player_name", NULL_TEXT, _none),
            ("player_role", NULL_TEXT, _none),
            ("modified_at", TS, _rec("modified_at")),
        ),
        fans_out_teams=True,
    ),
}


def flattener_for(table: str) -> Flattener:
    """The flattener of a raw table, chosen on the driver; unknown names raise ValueError."""
    try:
        return FLATTENERS[table]
    except KeyError:
        raise ValueError(f"unknown entity {table!r}; expected one of {sorted(FLATTENERS)}") from None


def decode(pages: DataFrame, entity: str, columns: Sequence[str] = ("page_id", "entity", "fetched_at")) -> DataFrame:
    """The entity's pages with these columns, ``n_elements``, and ``records``, the body under its wire schema."""
    wire = next(fl.wire for fl in FLATTENERS.values() if fl.entity == entity)
    return pages.where(F.col("entity") == entity).select(
        *columns,
        element_count("body").alias("n_elements"),
        F.from_json("body", T.ArrayType(wire)).alias("records"),
    )


def page_has_bad_value(flattener: Flattener, records: Column | None = None) -> Column:
    """True when the decoded array is unreadable or one of its items holds a bad value.

    An array body that does not decode under the record schema (an element that
    is a scalar rather than an object) counts as holding a bad value.  The
    array is referenced once, so the body is decoded once.
    """
    records = F.col("records") if records is None else records
    return _records_bad([flattener], records)


def flatten_pages(pages: DataFrame, table: str, ids: bool = True) -> DataFrame:
    """Rows of one raw table from the accepted pages of its source endpoint.

    With ``ids`` the rows keep ``page_id``, ``position`` (and ``team_position``
    for rosters) and carry ``ingested_at``; without, they are laid out exactly
    as the raw table, with ``_ingest_seq`` increasing with position in a page.
    ``ingested_at`` is the page's fetch time.
    """
    return flatten_decoded(decode(pages, flattener_for(table).entity), table, ids)


def flatten_decoded(decoded: DataFrame, table: str, ids: bool = True) -> DataFrame:
    """:func:`flatten_pages` for pages that :func:`decode` has read already."""
    fl = flattener_for(table)
    # Validity is decided inside the generator: a refused page explodes a NULL
    # array.  An outer explode keeps the optimizer from inferring a filter on
    # the array, which it would push below the decoding and so parse twice.
    accepted = F.when(
        F.col("n_elements").isNotNull() & ~page_has_bad_value(fl), fl.items(F.col("records"))
    )
    exploded = decoded.select(
        "page_id",
        "fetched_at",
        F.posexplode_outer(accepted).alias("_seq", "_item"),
    ).where(F.col("_seq").isNotNull())
    item = F.col("_item")
    if fl.fans_out_teams:
        position = [
            item.getField("position").alias("position"),
            item.getField("team_position").alias("team_position"),
        ]
    else:
        position = [F.col("_seq").alias("position")]
    values = fl.columns(item)
    if ids:
        return exploded.select(
            "page_id", *position, *values, F.col("fetched_at").alias("ingested_at")
        )
    return exploded.select(
        *values,
        F.col("fetched_at").alias("ingested_at"),
        F.col("_seq").cast("bigint").alias("_ingest_seq"),
    ).select(*fl.raw.columns)


def rejection_reason() -> Column:
    """Why a page adds no raw rows, or NULL when it is accepted.

    'unknown_entity' for an endpoint no load handles; 'not_array' for a body
    that is not a JSON array; 'bad_value' when a record holds a value one of its
    loads cannot read.  Only the decoder of the page's own entity runs.
    """
    branches = None
    for entity in schemas.ENTITIES:
        loads = [fl for fl in FLATTENERS.values() if fl.entity == entity]
        records = F.from_json("body", T.ArrayType(loads[0].wire))
        bad = _records_bad(loads, records)
        cond = F.col("entity") == entity
        branches = F.when(cond, bad) if branches is None else branches.when(cond, bad)
    return (
        F.when(~F.coalesce(F.col("entity").isin(*schemas.ENTITIES), F.lit(False)), F.lit("unknown_entity"))
        .when(element_count("body").isNull(), F.lit("not_array"))
        .when(branches, F.lit("bad_value"))
    )


def refused_of_decoded(decoded: DataFrame, entity: str, columns: Sequence[str]) -> DataFrame:
    """The refused ones of an entity's decoded pages: ``columns`` and the ``reason``."""
    loads = [fl for fl in FLATTENERS.values() if fl.entity == entity]
    bad = F.when(_records_bad(loads, F.col("records")), F.lit("bad_value"))
    reason = F.when(F.col("n_elements").isNull(), F.lit("not_array")).otherwise(bad)
    return decoded.select(*columns, reason.alias("reason")).where(F.col("reason").isNotNull())


def _records_bad(loads: list[Flattener], records: Column) -> Column:
    """Whether any load of one endpoint refuses the decoded array, referencing it once.

    A record's own values count even if it lists no team.
    """

    def team_bad(fl: Flattener):
        return lambda t: fl.is_bad(F.struct(t.alias("team")), of_record=False)

    def record_bad(r: Column) -> Column:
        out = F.lit(False)
        for fl in loads:
            if fl.fans_out_teams:
                out = out | fl.is_bad(F.struct(r.alias("rec")), of_record=True)
                out = out | F.coalesce(F.exists(r.getField("teams"), team_bad(fl)), F.lit(False))
            else:
                out = out | fl.is_bad(r)
        return out

    return F.coalesce(F.exists(records, record_bad), F.lit(True))


def with_rejection(pages: DataFrame, columns: list[str]) -> DataFrame:
    """The refused pages among ``pages``: ``columns`` plus their ``reason``.

    The reason is computed once per page; keeping only refused pages through an
    outer explode of the reason stops the optimizer from pushing the filter
    below the decoding and so decoding each body twice.
    """
    reasoned = pages.select(*columns, rejection_reason().alias("_reason"))
    kept = F.when(F.col("_reason").isNotNull(), F.array(F.col("_reason")))
    return (
        reasoned.select(*columns, F.explode_outer(kept).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Landed pages the loads refuse, with the reason: page_id, entity, fetched_at, reason."""
    return with_rejection(pages, ["page_id", "entity", "fetched_at"])


def conform_columns(df: DataFrame, target: T.StructType) -> DataFrame:
    """Lay ``df`` out as ``target`` by column name.

    Fields present in ``df`` are cast to the target type; missing ones become
    typed NULLs; columns outside ``target`` are dropped.
    """
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else null_placeholder(f.dataType)).alias(f.name)
            for f in target.fields
        ]
    )
