"""Property tests: operators against brute-force Python versions on random inputs."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from matchmart.functions import parse_id, parse_iso_timestamp
from matchmart.operators.latest import latest_per_key
from tests.conftest import bag
from tests.rows import raw

DAYS = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

team_rows = st.lists(
    st.fixed_dictionaries(
        {
            "team_id": st.one_of(st.none(), st.integers(1, 4)),
            "team_name": st.one_of(st.none(), st.sampled_from(["a", "b", "B", " a", "é", ""])),
            "team_acronym": st.one_of(st.none(), st.sampled_from(["X", "Y"])),
            "ingested_at": st.sampled_from(DAYS),
            "_ingest_seq": st.integers(0, 2),
        }
    ),
    min_size=0,
    max_size=25,
)


def _sort_key(row, columns):
    # NULL lowest, then the value; strings compare by their UTF-8 bytes.
    out = []
    for c in columns:
        v = row[c]
        if isinstance(v, str):
            v = v.encode("utf-8")
        out.append((0, b"" if isinstance(row[c], str) else 0) if v is None else (1, v))
    return tuple(out)


def brute_latest(rows, columns, keys):
    order = ["ingested_at", "_ingest_seq"] + [c for c in columns if c not in keys and c not in ("ingested_at", "_ingest_seq")]
    best = {}
    for r in rows:
        k = tuple(r[c] for c in keys)
        if k not in best or _sort_key(r, order) > _sort_key(best[k], order):
            best[k] = r
    return [tuple(r[c] for c in columns) for r in best.values()]


@SETTINGS
@given(rows=team_rows)
def test_latest_matches_brute_force(spark, rows):
    df = raw(spark, "teams", rows)
    full = [r.asDict() for r in df.collect()]
    got = bag(latest_per_key(df, ["team_id"]).collect())
    assert got == bag(brute_latest(full, df.columns, ["team_id"]))


id_text = st.one_of(
    st.none(),
    st.integers(-(10**20), 10**20).map(str),
    st.text(alphabet="0123456789-+. ex", max_size=8),
)
ts_text = st.one_of(
    st.none(),
    st.builds(
        lambda d, frac, suffix: d.strftime("%Y-%m-%dT%H:%M:%S") + frac + suffix,
        st.datetimes(min_value=dt.datetime(1970, 1, 1), max_value=dt.datetime(2099, 12, 31)),
        st.sampled_from(["", ".5", ".123456", ".1234567"]),
        st.sampled_from(["", "Z", "+00:00", "+01:00", " "]),
    ),
    st.text(alphabet="0123456789-:TZ+. ", max_size=26),
)

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|\+00:00)?$")


def brute_id(t):
    if t is None or not re.fullmatch(r"-?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


def brute_ts(t):
    if t is None:
        return None
    m = ISO.match(t)
    if not m:
        return None
    frac = (m.group(7) or ".")[1:].ljust(6, "0")
    try:
        return dt.datetime(*[int(m.group(i)) for i in range(1, 7)], int(frac))
    except ValueError:
        return None


@SETTINGS
@given(ids=st.lists(id_text, max_size=20), times=st.lists(ts_text, max_size=20))
def test_parsers_match_plain_python(spark, ids, times):
    n = max(len(ids), len(times))
    ids = ids + [None] * (n - len(ids))
    times = times + [None] * (n - len(times))
    df = spark.createDataFrame(list(zip(ids, times)), "i string, t string")
    got = [tuple(r) for r in df.select(parse_id("i"), parse_iso_timestamp("t")).collect()]
    assert got == [(brute_id(i), brute_ts(t)) for i, t in zip(ids, times)]
