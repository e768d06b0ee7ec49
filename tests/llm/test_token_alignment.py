"""Token alignment against loops over the tokenizer libraries' tokens."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from matchmart.llm import token_alignment
from matchmart.llm.queries import document_token_alignment
from matchmart.llm.texts import tokenizer_file
from matchmart.llm.token_alignment import Sparse
from tests.llm.documents import ODD_TEXTS, frame, prose, stored

FILES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
PARTS = ["a", "b", "th", "é", " ", "  ", "\n", "1", "!", "日本", "😀", "'s", "ing", "\x00", "́", "aaa", "<|endoftext|>", "<s>"]


def texts():
    pick = random.Random(4)
    mixed = ["".join(pick.choices(PARTS, k=pick.randrange(60))) for _ in range(150)]
    return [*mixed, *ODD_TEXTS, "has ▁ in it", " leading", *[prose(k, 60) for k in range(30)], " " * 3000]


def groups_of(text, by_bytes, by_pieces):
    """Ids of both tokenizers between the bytes where both end a token."""
    text = text or ""
    a = by_bytes.encode(f" {text}", add_special_tokens=False).ids
    b = by_pieces.encode(text)
    ends = []
    for ids, raw in ((a, [byte_token(by_bytes.id_to_token(x)) for x in a]), (b, [piece(by_pieces, x) for x in b])):
        if not text or b"".join(raw) != f" {text}".encode():
            return []
        ends.append(dict(zip(np.cumsum([len(x) for x in raw]).tolist(), ids, strict=True)))
    common = [0, *sorted(set(ends[0]) & set(ends[1]))]
    return [
        tuple([ids for end, ids in side.items() if start < end <= stop] for side in ends)
        for start, stop in zip(common, common[1:], strict=False)
    ]


def byte_token(token):
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [x for x in range(256) if x not in shown]
    return bytes(ord(c) if ord(c) < 256 else hidden[ord(c) - 256] for c in token)


def piece(model, k):
    name = model.id_to_piece(k)
    return bytes([int(name[3:5], 16)]) if model.is_byte(k) else name.replace("▁", " ").encode()


def expected(all_texts):
    by_bytes = tokenizers.Tokenizer.from_str(FILES[0].decode())
    by_bytes.encode_special_tokens = True
    by_pieces = sentencepiece.SentencePieceProcessor(model_proto=FILES[1])
    grouped = [groups_of(text, by_bytes, by_pieces) for text in all_texts]
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in grouped]
    documents = Counter(pair for found in links for pair in found)
    best = {}
    for (x, _), n in documents.items():
        best[x] = max(n, best.get(x, 0))
    for groups, found in zip(grouped, links, strict=True):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            found.total(),
            sum(n for pair, n in found.items() if documents[pair] == best[pair[0]]),
            sum(n * documents[pair] for pair, n in found.items()),
            hashlib.sha256(written.encode()).hexdigest() if written else "",
        )


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT, 1 / 100])
def test_equal_to_plain_loops(spark, scratch_dir, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    all_texts = texts()
    found = document_token_alignment(spark, stored(scratch_dir, documents=frame(spark, all_texts)))
    assert [f"{name} {kind}" for name, kind in found.dtypes] == [
        *[f"{name} bigint" for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")],
        "groups_sha256 string",
    ]
    assert [tuple(r)[1:] for r in found.orderBy("doc_id").collect()] == list(expected(all_texts))


def test_no_documents(spark, scratch_dir):
    assert document_token_alignment(spark, stored(scratch_dir, documents=frame(spark, []))).count() == 0


def test_columns_of_the_same_names_are_replaced(spark):
    docs = frame(spark, ["some text", "some text", None]).withColumn("n_best", F.lit("old"))
    aligned = docs.select("doc_id", "n_best", token_alignment.alignment(F.col("text"), *FILES).alias("found"))
    rows = token_alignment.with_corpus_counts(aligned.select("doc_id", "n_best", "found.*")).orderBy("doc_id").collect()
    assert [(r.n_links, r.n_best, r.count_sum) for r in rows] == [(rows[0].n_links,) * 2 + (2 * rows[0].n_links,)] * 2 + [(0, 0, 0)]


@pytest.mark.parametrize("partial", [1, 7, 4_000_000])
def test_sparse_products_equal_dense_ones(monkeypatch, partial):
    monkeypatch.setattr(token_alignment, "PARTIAL", partial)
    draw = np.random.default_rng(2)
    dense = [draw.integers(0, 4, shape) * (draw.random(shape) < 0.3) for shape in ((9, 14), (14, 6), (0, 14), (14, 6))]
    sparse = [Sparse.summed(*np.nonzero(x), x[np.nonzero(x)], *x.shape) for x in dense]
    for k in (0, 2):
        product = sparse[k] @ sparse[k + 1]
        full = np.zeros((dense[k].shape[0], 6), int)
        full[product.rows, product.columns] = product.values
        assert (full == dense[k] @ dense[k + 1]).all()
    assert (sparse[0].transposed().rows == np.nonzero(dense[0].T)[0]).all()
