"""Lines repeated across documents against a plain loop."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from matchmart.llm import line_dedup
from matchmart.llm.queries import documents_without_repeated_lines
from tests.llm.documents import COLUMNS, ODD_TEXTS, frame, prose, stored

LINES = ["short", "", "   ", *[prose(k, 4) for k in range(30)], "ÉTÉ ÉTÉ ÉTÉ", "été été été", "日本語のテキストです、はい", "exactly 10", "just nine"]


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def expected(docs):
    """Number of lines, dropped lines and text of each of the (id, text) rows."""
    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders[key(line)].add(doc_id)
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        first = [min(holders[key(x)], key=lambda d: (d is None, d)) if len(key(x)) >= 10 else doc_id for x in lines]
        kept = [x for x, d in zip(lines, first, strict=True) if d == doc_id]
        yield doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)


def random_docs(n):
    pick = random.Random(5)
    decorated = [lambda x: x, str.upper, str.capitalize, lambda x: f" \t{x}\r", lambda x: f"\x1f{x}"]
    texts = ["\n".join(pick.choice(decorated)(pick.choice(LINES)) for _ in range(pick.randrange(12))) for _ in range(n)]
    return [*enumerate(texts, 100), *enumerate(ODD_TEXTS), (None, LINES[4]), (None, LINES[5]), (100, LINES[6]), (100, texts[0])]


def rows_of(docs):
    return sorted(map(tuple, docs.collect()), key=repr)


@pytest.mark.parametrize("frequent", [line_dedup.FREQUENT, 1 / 20, 1])
def test_equal_to_a_plain_loop(spark, monkeypatch, frequent):
    monkeypatch.setattr(line_dedup, "FREQUENT", frequent)
    docs = random_docs(80)
    table = spark.createDataFrame([(d, t, 1, "x") for d, t in docs], "doc_id long, text string, position int, line string")
    assert rows_of(line_dedup.without_repeated_lines(table)) == sorted(expected(docs), key=repr)


def test_line_that_every_document_has(spark):
    docs = [(k, f"{prose(k, 9)}\nthe same line everywhere\n{'x' * 20}\n{prose(-k, 9)}") for k in range(300)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert rows_of(line_dedup.without_repeated_lines(table)) == sorted(expected(docs), key=repr)
    dropped = {r.id: r.dropped for r in line_dedup.repeated_lines(table).collect()}
    assert set(dropped) == set(range(1, 300)) and {tuple(map(tuple, x)) for x in dropped.values()} == {((1, 3),)}


def test_runs_are_joined_again(spark):
    rows = spark.createDataFrame([([1, 2, 3, 5, 8, 9],), ([0],), ([],)], "positions array<int>")
    found = [[tuple(x) for x in r[0]] for r in rows.select(line_dedup.runs(F.col("positions"))).collect()]
    assert found == [[(1, 4), (5, 6), (8, 10)], [(0, 1)], []]


def test_query_returns_digests(spark, scratch_dir):
    docs = [(d, t) for d, t in random_docs(40) if d is not None]
    table = spark.createDataFrame([(d, t, None, None, 0) for d, t in docs], COLUMNS)
    found = documents_without_repeated_lines(spark, stored(scratch_dir, documents=table))
    assert found.dtypes == [("doc_id", "bigint"), ("n_lines", "bigint"), ("n_dropped", "bigint"), ("kept_sha256", "string")]
    digests = [(*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in expected(docs)]
    assert rows_of(found) == sorted(digests, key=repr)
    assert documents_without_repeated_lines(spark, stored(f"{scratch_dir}/none", documents=frame(spark, []))).count() == 0
