"""The paged API source, replaying landed pages (bodies made up for the tests)."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchmart.sources.api import PagedApiReader, PagedApiStreamReader, endpoint, register


def _landed(folder, rows=None):
    rows = rows or [
        ("teams", 1, 50, dt.datetime(2025, 1, 1), json.dumps([{"id": 1}, {"id": 2}])),
        ("teams", 1, 50, dt.datetime(2025, 1, 2), json.dumps([{"id": 1}, {"id": 2}, {"id": 3}])),
        ("teams", 2, 50, dt.datetime(2025, 1, 1), json.dumps([{"id": 4}])),
        ("teams", 3, 50, dt.datetime(2025, 1, 1), "[]"),
        ("teams", 4, 50, dt.datetime(2025, 1, 1), json.dumps([{"id": 5}])),
        ("matches", 1, 50, dt.datetime(2025, 1, 1), json.dumps([{"id": 9}])),
    ]
    table = pa.Table.from_pylist(
        [dict(zip(["entity", "page", "per_page", "fetched_at", "body"], r)) for r in rows],
        schema=pa.schema(
            [("entity", pa.string()), ("page", pa.int64()), ("per_page", pa.int64()), ("fetched_at", pa.timestamp("us")), ("body", pa.string())]
        ),
    )
    path = os.path.join(folder, "pages.parquet")
    pq.write_table(table, path)
    return path


def test_replay_reads_pages_until_the_first_empty_one(spark, scratch_dir):
    register(spark)
    path = _landed(scratch_dir)
    df = (
        spark.read.format("matchmart_api")
        .option("entity", "teams")
        .option("transport", "landed")
        .option("path", path)
        .option("pages", 6)
        .option("pages_per_partition", 2)
        .load()
    )
    got = sorted((r.page, len(json.loads(r.body))) for r in df.collect())
    # Page 1 is replayed from its newest fetch; page 3 is empty, so its range stops there.
    assert got == [(1, 3), (2, 1), (3, 0), (5, 0)]


def test_partitions_cover_page_ranges():
    reader = PagedApiReader({"entity": "matches", "pages": "25", "pages_per_partition": "10", "base_url": "http://api.invalid"})
    assert [(p.first, p.last) for p in reader.partitions()] == [(1, 10), (11, 20), (21, 25)]
    assert reader.per_page == 50
    capped = PagedApiReader(
        {"entity": "matches", "pages": "25", "pages_per_partition": "2", "max_partitions": "4", "base_url": "http://api.invalid"}
    )
    ranges = [(p.first, p.last) for p in capped.partitions()]
    assert len(ranges) == 4 and ranges[0] == (1, 7) and ranges[-1] == (22, 25)


def test_unknown_entity_and_missing_options():
    with pytest.raises(ValueError):
        endpoint("players")
    with pytest.raises(ValueError):
        PagedApiReader({"entity": "teams"})
    assert endpoint("tournament_rosters") == "/tournaments"


def test_http_transport_needs_a_token(spark):
    register(spark)
    os.environ.pop("MATCHMART_TEST_TOKEN", None)
    df = (
        spark.read.format("matchmart_api")
        .option("entity", "teams")
        .option("base_url", "http://api.invalid")
        .option("token_env", "MATCHMART_TEST_TOKEN")
        .load()
    )
    with pytest.raises(Exception) as err:
        df.collect()
    assert "token" in str(err.value)


class _FakeResponse:
    def __init__(self, body: str):
        self._body = body.encode("utf-8")

    def read(self):
        return self._body

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_http_requests_pages_with_bearer_token(monkeypatch):
    # The token and the pages are made up for the test; no network is used.
    import urllib.error
    import urllib.request

    from matchmart.sources.api import ApiError, PageRange

    seen = []
    bodies = {1: json.dumps([{"id": 1}, {"id": 2}]), 2: "[]", 3: json.dumps([{"id": 3}])}

    def fake_urlopen(req, timeout):
        seen.append((req.full_url, dict(req.header_items()), timeout))
        page = int(req.full_url.split("page=")[1].split("&")[0])
        return _FakeResponse(bodies[page])

    monkeypatch.setenv("MATCHMART_TEST_TOKEN", "made-up-token")
    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    reader = PagedApiReader(
        {"entity": "tournament_rosters", "base_url": "https://api.example.test/", "token_env": "MATCHMART_TEST_TOKEN", "pages": "3", "per_page": "100"}
    )
    rows = list(reader.read(PageRange(1, 3)))
    assert [(r[1], json.loads(r[4])) for r in rows] == [(1, [{"id": 1}, {"id": 2}]), (2, [])]
    url, headers, timeout = seen[0]
    assert url == "https://api.example.test/tournaments?page=1&per_page=100"
    assert headers["Authorization"] == "Bearer made-up-token"
    assert headers["Accept"] == "application/json"
    assert timeout == 30.0

    def failing(req, timeout):
        raise urllib.error.HTTPError(req.full_url, 500, "server error", {}, None)

    monkeypatch.setattr(urllib.request, "urlopen", failing)
    with pytest.raises(ApiError) as err:
        list(reader.read(PageRange(1, 1)))
    assert "500" in str(err.value) and "made-up-token" not in str(err.value)


def test_one_scan_reads_several_endpoints(spark, scratch_dir):
    register(spark)
    path = _landed(scratch_dir)
    df = (
        spark.read.format("matchmart_api")
        .option("entities", "teams,matches")
        .option("transport", "landed")
        .option("path", path)
        .option("pages", 2)
        .option("stop_at_empty", "false")
        .load()
    )
    got = sorted((r.entity, r.page, len(json.loads(r.body))) for r in df.collect())
    assert got == [("matches", 1, 1), ("matches", 2, 0), ("teams", 1, 3), ("teams", 2, 1)]


def teams(pages):
    """Landed pages of teams, three records each."""
    return [("teams", k, 50, dt.datetime(2025, 1, 1), json.dumps([{"id": 3 * k + i} for i in range(3)])) for k in pages]


def test_several_tasks_read_an_endpoint_of_unknown_length(spark, scratch_dir):
    register(spark)
    path = _landed(scratch_dir, teams(range(1, 18)))
    options = {"entity": "teams", "transport": "landed", "path": path, "max_partitions": "4"}
    pages = spark.read.format("matchmart_api").options(**options).load()
    assert pages.rdd.getNumPartitions() == 4
    found = [r.page for r in pages.collect() if r.body != "[]"]
    assert sorted(found) == list(range(1, 18))


def test_stream_reads_each_page_once_across_restarts(spark, scratch_dir):
    register(spark)
    options = {"entities": "teams,matches", "transport": "landed", "pages_per_partition": "2"}

    def run(n):
        """Start the stream anew on an API that has filled ``n`` pages by now."""
        path = _landed(scratch_dir, teams(range(1, n + 1)))
        pages = spark.readStream.format("matchmart_api").options(path=path, **options).load()
        writer = pages.writeStream.format("parquet").option("checkpointLocation", f"{scratch_dir}/checkpoint")
        writer.trigger(availableNow=True).start(f"{scratch_dir}/out").awaitTermination()
        return sorted(r.page for r in spark.read.parquet(f"{scratch_dir}/out").collect())

    for n in (5, 5, 12, 13):
        assert run(n) == list(range(1, n + 1))


@pytest.mark.parametrize("filled", range(12))
def test_first_empty_page_is_found(scratch_dir, filled):
    path = _landed(scratch_dir, teams(range(1, filled + 1)) or [("matches", 1, 50, dt.datetime(2025, 1, 1), "[]")])
    for known in range(1, filled + 2):
        reader = PagedApiStreamReader({"entity": "teams", "transport": "landed", "path": path})
        reader.known = {"teams/50": known}
        assert reader.latestOffset() == {"teams/50": filled + 1}
