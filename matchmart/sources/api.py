"""A Spark data source for the paged competition API.

Pages are fetched on executors, so a large endpoint is read in parallel and no
record passes through the driver.  If the number of pages is known, each task
takes a range of them; if not, each of ``n`` tasks takes every ``n``-th page.  A
task stops at its first empty page.  As a stream, the source goes on at the page
where the last batch ended.  The bearer token is
read from an environment variable named by an option, so it never appears in
options, plans or error messages.

Two transports: ``http`` calls the API; ``landed`` replays pages already
landed in a Parquet page table (the newest fetch of each entity, page and page
size), which makes runs repeatable without the network.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import urllib.error
import urllib.parse
import urllib.request
from itertools import count

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

# Endpoint path of each entity; rosters are read from the tournaments endpoint.
ENDPOINTS = {
    "leagues": "/leagues",
    "tournaments": "/tournaments",
    "teams": "/teams",
    "matches": "/matches",
    "tournament_rosters": "/tournaments",
}

PAGE_SCHEMA = "entity string, page bigint, per_page bigint, fetched_at timestamp_ntz, body string"


class ApiError(RuntimeError):
    """An API request failed (HTTP error, timeout, or a missing token)."""


def endpoint(entity: str) -> str:
    try:
        return ENDPOINTS[entity]
    except KeyError:
        raise ValueError(f"unknown entity {entity!r}; expected one of {sorted(ENDPOINTS)}") from None


class PageRange(InputPartition):
    """Every ``step``-th page from ``first`` to ``last`` of one endpoint at one page size.

    Without ``last``, all that follow.
    """

    def __init__(
        self, first: int, last: int | None, entity: str | None = None, per_page: int | None = None, step: int = 1
    ):
        self.first = first
        self.last = last
        self.entity = entity
        self.per_page = per_page
        self.step = step

    def pages(self):
        return count(self.first, self.step) if self.last is None else range(self.first, self.last + 1, self.step)


class PagedApiDataSource(DataSource):
    """``spark.read.format("matchmart_api").option("entity", ...)``.

    Options: ``entity`` (or ``entities``, comma-separated, to read several
    endpoints in one scan), ``per_page`` (50; or ``page_sizes``,
    comma-separated), ``pages`` (the number of pages to request; without it each
    task reads on until its first empty page), ``pages_per_partition`` (10),
    ``max_partitions`` (at most this many tasks call the API for an endpoint at
    once, which bounds the request rate; 8 if ``pages`` isn't set), ``transport``
    (``http`` or ``landed``), ``base_url`` and ``token_env`` for http, ``path``
    for landed, ``timeout`` in seconds (30).

    ``spark.readStream`` takes the same options, but for ``pages``.  Each batch
    has the pages that the API has filled since the last one, and each page is
    read once: records added to it later come with the next read of a batch job.
    """

    @classmethod
    def name(cls) -> str:
        return "matchmart_api"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema):
        return PagedApiReader(self.options)

    def streamReader(self, schema):
        return PagedApiStreamReader(self.options)


class PagedApiReader(DataSourceReader):
    def __init__(self, options):
        names = options.get("entities") or options.get("entity")
        if not names:
            raise ValueError("option 'entity' is required")
        self.entities = [e.strip() for e in names.split(",") if e.strip()]
        for e in self.entities:
            endpoint(e)
        self.entity = self.entities[0]
        self.path = endpoint(self.entity)
        sizes = options.get("page_sizes") or options.get("per_page", "50")
        self.page_sizes = [int(x) for x in str(sizes).split(",")]
        self.per_page = self.page_sizes[0]
        self.pages = int(options["pages"]) if options.get("pages") else None
        self.step = max(1, int(options.get("pages_per_partition", 10)))
        cap = int(options.get("max_partitions", 0))
        self.tasks = cap if cap > 0 else 8
        if self.pages and cap > 0 and -(-self.pages // self.step) > cap:
            self.step = -(-self.pages // cap)
        self.transport = options.get("transport", "http")
        self.base_url = options.get("base_url", "")
        self.token_env = options.get("token_env", "")
        self.landed = options.get("path", "")
        self.timeout = float(options.get("timeout", 30))
        self.stop_at_empty = options.get("stop_at_empty", "true").lower() == "true"
        if self.transport == "http" and not self.base_url:
            raise ValueError("option 'base_url' is required for the http transport")
        if self.transport == "landed" and not self.landed:
            raise ValueError("option 'path' is required for the landed transport")

    def partitions(self):
        if self.pages is None:
            return [
                PageRange(first, None, entity, size, step=self.tasks)
                for entity in self.entities
                for size in self.page_sizes
                for first in range(1, self.tasks + 1)
            ]
        return [
            PageRange(first, min(first + self.step - 1, self.pages), entity, per_page)
            for entity in self.entities
            for per_page in self.page_sizes
            for first in range(1, self.pages + 1, self.step)
        ]

    def read(self, partition: PageRange):
        entity = partition.entity or self.entity
        per_page = partition.per_page or self.per_page
        fetch = self._fetcher(entity, per_page, partition.first, partition.last)
        for page in partition.pages():
            fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            body, fetched = fetch(page)
            yield (entity, page, per_page, fetched or fetched_at, body)
            if (self.stop_at_empty or partition.last is None) and _is_empty(body):
                return

    def _fetcher(self, entity: str, per_page: int, first: int, last: int | None):
        """A function that gives the body of a page, and when it was fetched if that was earlier."""
        if self.transport == "landed":
            return self._landed(first, last, entity, per_page)
        return lambda page: self._http(page, entity, per_page)

    def _http(self, page: int, entity: str | None = None, per_page: int | None = None):
        path = endpoint(entity or self.entity)
        per_page = per_page or self.per_page
        token = os.environ.get(self.token_env, "") if self.token_env else ""
        if not token:
            raise ApiError("API token is not set (option 'token_env' names its variable)")
        query = urllib.parse.urlencode({"page": page, "per_page": per_page})
        req = urllib.request.Request(
            f"{self.base_url.rstrip('/')}{path}?{query}",
            headers={"Authorization": f"Bearer {token}", "Accept": "application/json"},
        )
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.read().decode("utf-8"), None
        except urllib.error.HTTPError as exc:
            raise ApiError(f"{path} page {page}: HTTP {exc.code}") from None
        except (urllib.error.URLError, TimeoutError) as exc:
            raise ApiError(f"{path} page {page}: {type(exc).__name__}") from None

    def _landed(self, first: int, last: int | None, entity: str | None = None, per_page: int | None = None):
        import pyarrow.compute as pc
        import pyarrow.parquet as pq

        entity = entity or self.entity
        per_page = per_page or self.per_page
        source = "tournaments" if entity == "tournament_rosters" else entity
        table = pq.read_table(
            self.landed,
            columns=["entity", "page", "per_page", "fetched_at", "body"],
            filters=[
                ("entity", "=", source),
                ("per_page", "=", per_page),
                ("page", ">=", first),
                *([("page", "<=", last)] if last is not None else []),
            ],
        )
        newest: dict[int, tuple] = {}
        pages = table.column("page").to_pylist()
        times = table.column("fetched_at").to_pylist()
        bodies = pc.cast(table.column("body"), "string").to_pylist()
        for p, t, b in zip(pages, times, bodies):
            if p not in newest or t > newest[p][0]:
                newest[p] = (t, b)

        def fetch(page: int):
            if page not in newest:
                return "[]", None
            t, b = newest[page]
            return b, t

        return fetch


class PagedApiStreamReader(PagedApiReader, DataSourceStreamReader):
    """Offsets are the next page to read of each endpoint and page size."""

    def __init__(self, options):
        super().__init__({**options, "pages": ""})
        self.stop_at_empty = False
        self.known = self.initialOffset()

    def initialOffset(self) -> dict:
        return {f"{entity}/{size}": 1 for entity in self.entities for size in self.page_sizes}

    def latestOffset(self) -> dict:
        """The first empty page of each endpoint, found in steps that double and then halve."""
        for name, page in self.known.items():
            entity, size = name.split("/")
            fetch = self._fetcher(entity, int(size), page, None)
            step = 1
            while not _is_empty(fetch(page + step - 1)[0]):
                page, step = page + step, step * 2
            while step > 1:
                step //= 2
                if not _is_empty(fetch(page + step - 1)[0]):
                    page += step
            self.known[name] = page
        return dict(self.known)

    def partitions(self, start: dict, end: dict) -> list[PageRange]:
        self.known = {name: max(page, end.get(name, 1)) for name, page in self.known.items()}
        ranges = []
        for name, stop in end.items():
            entity, size = name.split("/")
            for first in range(start.get(name, 1), stop, self.step):
                ranges.append(PageRange(first, min(first + self.step, stop) - 1, entity, int(size)))
        return ranges


def _is_empty(body: str) -> bool:
    try:
        return json.loads(body) == []
    except (TypeError, ValueError):
        return False


def register(spark) -> None:
    """Make ``format("matchmart_api")`` available in this session."""
    from matchmart.session import ship_package

    ship_package(spark)
    spark.dataSource.register(PagedApiDataSource)
