"""Fill-in-the-middle texts against plain string cuts."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchmart.llm.fill_in_middle import RankIndex, boundaries, middle_last, original
from matchmart.llm.queries import fill_in_middle_texts
from tests.llm.documents import ODD_TEXTS, frame, prose, stored

TEXTS = [
    *ODD_TEXTS, "has a <P> mark", "<", "<P", "S>", ">", *[prose(k, 1 + k) for k in range(60)], *["é日😀a" * k for k in range(40)]
]


def expected(doc_id, text):
    """The row as string slices give it."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    n = len(text)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("text", ["", "abc" * 3000, "é" * 5000, "a" * 999 + "😀" * 999 + "é" * 999 + "b", "a日" * 70_000])
def test_index_gives_the_offset_of_every_character(text):
    offsets = boundaries(np.frombuffer(text.encode(), np.uint8))
    index = RankIndex.fit(offsets)
    assert offsets.tolist() == np.cumsum([0] + [len(c.encode()) for c in text]).tolist()
    assert (index.offsets(np.arange(len(offsets))) == offsets).all()
    assert len(index.firsts) < 30


def test_lines_end_where_no_slope_fits():
    offsets = np.cumsum(np.random.default_rng(1).choice([1, 400], 3000))
    index = RankIndex.fit(offsets)
    assert (index.offsets(np.arange(3000)) == offsets).all() and len(index.firsts) > 30


def test_texts_equal_plain_cuts_and_can_be_rebuilt(spark):
    docs = frame(spark, TEXTS).withColumn("form", F.lit("clashes")).unionByName(
        spark.createDataFrame([(None, "without an id")], "doc_id long, text string"), allowMissingColumns=True
    )
    moved = middle_last(F.col("text"), F.col("doc_id"))
    rows = docs.select("doc_id", "text", moved.alias("moved")).withColumn(
        "back", original(F.col("moved.text"), F.col("moved.form"))
    )
    found = rows.collect()
    assert len(found) == len(TEXTS) + 1
    for row in found:
        assert tuple(row.moved) == expected(row.doc_id, row.text)
        assert row.back == (row.text or "")
    assert {row.moved.form for row in found} == {"plain", "psm", "spm"}


def test_query_returns_digests(spark, scratch_dir):
    rows = fill_in_middle_texts(spark, stored(scratch_dir, documents=frame(spark, TEXTS)))
    assert [f"{name} {kind}" for name, kind in rows.dtypes] == [
        "doc_id bigint", "n bigint", "form string", "prefix_chars bigint", "middle_chars bigint",
        "output_sha256 string", "restored_sha256 string",
    ]
    for row in rows.collect():
        *cut, text = expected(row.doc_id, TEXTS[row.doc_id])
        digests = [hashlib.sha256((x or "").encode()).hexdigest() for x in (text, TEXTS[row.doc_id])]
        assert list(row)[1:] == [*cut, *digests]
    assert fill_in_middle_texts(spark, stored(f"{scratch_dir}/none", documents=frame(spark, []))).count() == 0
