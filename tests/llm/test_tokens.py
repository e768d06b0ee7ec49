"""Token counts, byte-level BPE and training order against the tokenizer libraries."""

import os
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from matchmart.llm import byte_bpe, token_counts, training_order
from matchmart.llm.texts import grouped, tokenizer_file
from tests.llm.documents import ODD_TEXTS, frame, prose

VOCABULARY = tokenizer_file("byte_bpe_multi_50k.tiktoken")
MODEL = tokenizer_file("piece_bpe_32k.model")
PARTS = ["a", "b", "th", "é", " ", "  ", "\n", "1", "!", "日本", "😀", "▁", "'s", "ing", "\x00", "́", "aaa"]


def random_texts(n=400):
    pick = random.Random(3)
    return ["".join(pick.choices(PARTS, k=pick.randrange(50))) for _ in range(n)] + [prose(k, 80) for k in range(30)]


def test_groups_keep_order_and_size():
    texts = ["a" * n for n in (3, 4, 20, 1, 1)]
    assert list(grouped(texts, 8)) == [texts[:2], texts[2:3], texts[3:]]


def test_ids_equal_the_library(spark):
    texts = [*random_texts(), *ODD_TEXTS, "a" * 3000, "ab" * 2000]
    ranks = byte_bpe.MergeReplay(VOCABULARY).ranks
    library = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    docs = frame(spark, texts).withColumn("n_tokens", F.lit("replaced"))
    encoded = byte_bpe.with_token_ids(docs, VOCABULARY)
    rows = encoded.withColumn("back", byte_bpe.decode(F.col("token_ids"), VOCABULARY)).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        expected = library.encode_ordinary(text or "")
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected and row.n_tokens == len(expected)
        assert row.back == (text or "").encode()


def test_words_are_forgotten_when_there_are_too_many(monkeypatch):
    monkeypatch.setattr(byte_bpe, "KEPT_WORDS", 10)
    encoder = byte_bpe.MergeReplay(VOCABULARY)
    texts = random_texts(60)
    assert [encoder.decode(encoder.encode([t])[0]) for t in texts] == [t.encode() for t in texts]
    assert len(encoder.known) < 200


def test_counts_of_every_prefix(spark):
    texts = [*random_texts(150), *ODD_TEXTS]
    library = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
    rows = token_counts.with_token_counts(frame(spark, texts), MODEL).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        text = text or ""
        assert row.n_tokens == len(library.encode(text))
        if len(text) < 300:
            counts = np.cumsum(np.frombuffer(row.prefix_steps, np.int8), dtype=int).tolist()
            assert counts == [len(library.encode(text[: k + 1])) for k in range(len(text))]


def test_longest_prefix_within_a_budget(spark):
    text = prose(1, 200)
    counted = token_counts.with_token_counts(frame(spark, [text, None]), MODEL)
    rows = counted.select(token_counts.fitting_chars(F.col("prefix_steps"), 100).alias("n")).collect()
    library = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
    fitting = [k for k in range(1, len(text) + 1) if len(library.encode(text[:k])) <= 100]
    assert [r.n for r in rows] == [fitting[-1], 0]


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_places_are_a_permutation(size):
    found = training_order.places(np.arange(size), size, key=5)
    assert sorted(found.tolist()) == list(range(size))
    if size > 100:
        assert (found != training_order.places(np.arange(size), size, key=6)).any()


def test_shards_hold_every_token_once(spark, scratch_dir):
    texts = [*ODD_TEXTS, *[prose(k, 50 + 40 * k) for k in range(25)]]
    docs = frame(spark, texts).repartition(3, "doc_id")
    layout = training_order.Layout(length=64, per_shard=10)
    vocabulary = tokenizer_file("byte_bpe_50k.tiktoken")
    index = training_order.write_shards(docs, vocabulary, scratch_dir, key=1, layout=layout).orderBy("place").collect()
    stored = training_order.read_sequences(scratch_dir, 0, 10**6, layout)
    assert [r.place for r in index] == list(range(len(stored)))
    assert [(r.shard, r.offset) for r in index] == [(k // 10, k % 10 * 128) for k in range(len(stored))]
    assert (training_order.read_sequences(scratch_dir, 7, 15, layout) == stored[7:22]).all()
    assert all(os.path.getsize(training_order.shard_path(scratch_dir, k)) == 1280 for k in range(len(stored) // 10))

    encoder = training_order.encoding(vocabulary)
    end = encoder.n_vocab
    expected = sorted(tuple(encoder.encode_ordinary(t or "")) for t in texts)
    sequence_of = {}  # the documents of a task follow each other in their own order
    table = next(name for name in os.listdir(f"{scratch_dir}/sequences"))
    for row in spark.read.parquet(f"{scratch_dir}/sequences/{table}").collect():
        sequence_of[row.task, row.number] = row
    assert sorted(r.tokens for r in sequence_of.values()) == sorted(x.tobytes() for x in stored)
    found = []
    for task in {t for t, _ in sequence_of}:
        rows = [sequence_of[key] for key in sorted(sequence_of) if key[0] == task]
        tokens = np.frombuffer(b"".join(r.tokens for r in rows), np.uint16).tolist()
        ids = list(dict.fromkeys(i for r in rows for i in r.doc_ids))
        start = 0
        for _ in ids:
            stop = tokens.index(end, start)
            found.append(tuple(tokens[start:stop]))
            start = stop + 1
        assert set(tokens[start:]) <= {end}
    assert sorted(found) == expected


def test_sequences_of_a_shard_are_compressed_together():
    layout = training_order.Layout(length=256, per_shard=50)
    encoder = training_order.encoding(tokenizer_file("byte_bpe_50k.tiktoken"))
    texts = (encoder.encode_to_numpy(prose(k, 300)).astype(np.uint16) for k in range(120))
    sequences = [ids[: layout.length].tobytes() for ids in texts]
    batches = (pd.DataFrame({"place": range(k, k + 60), "tokens": sequences[k : k + 60]}) for k in (0, 60))
    blocks = pd.concat(training_order.blocks(batches, layout))
    assert np.concatenate(blocks["places"].tolist()).tolist() == list(range(120))
    for shard, places, tokens in blocks.itertuples(index=False):
        assert set(places // layout.per_shard) == {shard}
        raw = pa.decompress(tokens, len(places) * layout.stride, "zstd", asbytes=True)
        assert raw == b"".join(sequences[place] for place in places)
    one_by_one = sum(len(pa.compress(x, "zstd", asbytes=True)) for x in sequences)
    assert blocks["tokens"].map(len).sum() < 0.85 * one_by_one


def test_no_documents_make_no_sequences(spark, scratch_dir):
    index = training_order.write_shards(frame(spark, []), tokenizer_file("byte_bpe_50k.tiktoken"), scratch_dir, key=1)
    assert index.count() == 0 and not len(training_order.read_sequences(scratch_dir, 0, 5))
