"""Small raw-table builders for tests; every value is made up for the tests."""

import datetime as dt

from matchmart.schemas import RAW_TABLES

LOAD_1 = dt.datetime(2024, 1, 1)
LOAD_2 = dt.datetime(2024, 1, 2)


def raw(spark, name, rows):
    """A raw table from dicts; unspecified columns are NULL."""
    spec = RAW_TABLES[name]
    data = [tuple(r.get(c) for c in spec.columns) for r in rows]
    return spark.createDataFrame(data, spec.schema)


def match(mid, load, tournament, status, a, b, winner, seq=0, **extra):
    row = {
        "match_id": mid,
        "match_name": f"m{mid}",
        "match_status": status,
        "tournament_id": tournament,
        "opponent_1_id": a,
        "opponent_1_name": None if a is None else f"team{a}",
        "opponent_2_id": b,
        "opponent_2_name": None if b is None else f"team{b}",
        "winner_id": winner,
        "ingested_at": load,
        "_ingest_seq": seq,
    }
    row.update(extra)
    return row
