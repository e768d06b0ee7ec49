"""The corpus queries on small made-up tables: columns, odd texts, and labels that must teach nothing."""

import hashlib
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from matchmart.llm import queries
from tests.llm.documents import ODD_TEXTS, frame, prose, stored

TONGUES = {"xa": "ka lo mi ter un sha".split(), "xb": "pré çon eau ille oir ent".split()}
TEXTS = [prose(k, 40, TONGUES["xa" if k % 2 else "xb"]) for k in range(120)] + ODD_TEXTS
LANGS = ["xa" if k % 2 else "xb" for k in range(120)] + [None] * len(ODD_TEXTS)


def in_fold(doc_id, folds, held_out):
    return crc32(str(doc_id).encode()) % folds == held_out


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """The same documents twice; in the second folder all held-out labels are turned round."""
    folders = []
    for turned in (False, True):
        langs = [
            {"xa": "xb", "xb": "xa"}.get(lang) if turned and in_fold(k, 5, 0) else lang for k, lang in enumerate(LANGS)
        ]
        labels = [(k, k % 2, int((k % 4 == 0) != (turned and in_fold(k, 4, 2)))) for k in range(120)]
        folders.append(
            stored(
                str(tmp_path_factory.mktemp("tables")),
                documents=frame(spark, TEXTS, langs),
                labels=spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
            )
        )
    return folders


@pytest.mark.parametrize(
    "query, columns, folds, held_out",
    [
        (queries.document_toxicity, "doc_id bigint, held_out boolean, score double, predicted int", 4, 2),
        (queries.document_languages, "doc_id bigint, held_out boolean, lang_pred string, score double", 5, 0),
    ],
)
def test_held_out_labels_teach_nothing(spark, tables, query, columns, folds, held_out):
    found = query(spark, tables[0])
    assert ", ".join(" ".join(x) for x in found.dtypes) == columns
    rows = sorted(found.collect())
    assert [(r.doc_id, r.held_out) for r in rows] == [(k, in_fold(k, folds, held_out)) for k in range(len(TEXTS))]
    assert all(0 <= r.score <= 1 for r in rows)
    assert rows == sorted(query(spark, tables[1]).collect())


def test_sizes_and_digests_of_every_text(spark, tables):
    raw = [(text or "").encode() for text in TEXTS]
    counts = sorted(queries.document_token_counts(spark, tables[0]).collect())
    assert [(r.doc_id, r.n_bytes) for r in counts] == [(k, len(x)) for k, x in enumerate(raw)]
    assert all(r.over_limit == (r.n_tokens > 4096) for r in counts) and any(r.over_limit for r in counts)
    encoded = sorted(queries.document_token_ids(spark, tables[0]).collect())
    assert [r.decoded_sha256 for r in encoded] == [hashlib.sha256(x).hexdigest() for x in raw]
    cut = sorted(queries.fill_in_middle_texts(spark, tables[0]).collect())
    assert [(r.n, r.restored_sha256) for r in cut] == [
        (len(text or ""), hashlib.sha256(x).hexdigest()) for text, x in zip(TEXTS, raw, strict=True)
    ]


def test_few_words_fail_the_quality_rules(spark, tables):
    rows = queries.document_quality(spark, tables[0]).where(F.col("n_words") < 50).collect()
    assert len(rows) >= 120 and all(r.base_failed and not r.kept for r in rows)
