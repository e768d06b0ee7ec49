"""Token ids in training order: fixed-length sequences, shuffled over all documents.

Documents are joined end to end and cut into sequences of equal length.  A keyed
permutation gives every sequence its place in the training run, so no list of places is
stored, and the same key gives the same order.  Each shard file holds the sequences of a
range of places at a fixed stride: a trainer reads shards from start to end, and one that
stopped goes on at ``place * stride`` without looking anything up.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.llm.byte_bpe import SPLIT
from matchmart.llm.components import saved
from matchmart.llm.shingles import mixed

ROUNDS = 6
#: Sequences that are compressed together on their way to a shard, at most.
TOGETHER = 32
#: Of zstd; beyond it, token ids hardly get smaller.
COMPRESSION_LEVEL = 5


def places(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of the numbers below ``size`` (a Feistel network).

    The network permutes a power of four; what falls outside the range goes round again.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    shift, mask = np.uint64(half), np.uint64((1 << half) - 1)
    keys = mixed(np.arange(ROUNDS, dtype=np.uint64) + mixed(np.array([key], np.uint64)))
    result = numbers.astype(np.uint64)
    outside = np.arange(len(result))
    while len(outside):
        left, right = result[outside] >> shift, result[outside] & mask
        for k in keys:
            left, right = right, left ^ (mixed(right + k) & mask)
        result[outside] = left << shift | right
        outside = outside[result[outside] >= size]
    return result.astype(np.int64)


@dataclass(frozen=True)
class Layout:
    """How sequences are stored: two bytes a token, so ids stay below 65,536."""

    length: int = 2048  # tokens of a sequence
    per_shard: int = 8192  # sequences of a shard, which a task holds in memory

    @property
    def stride(self) -> int:
        return 2 * self.length


@lru_cache(maxsize=2)
def encoding(vocabulary: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})


def sequences(docs: DataFrame, vocabulary: bytes, layout: Layout) -> DataFrame:
    """Sequences of each task's documents, numbered within the task.

    An end mark, the first id that the vocabulary leaves free, follows each document and
    fills the last sequence of a task.  ``doc_ids`` are those of the documents in a sequence.
    """

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoding(vocabulary)
        end = np.array([encoder.n_vocab], np.uint16)
        waiting, number = np.zeros(0, np.uint16), 0
        ids, starts = [], []  # of the documents at hand, and where each begins
        for batch in batches:
            parts, size = [waiting], len(waiting)
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                tokens = encoder.encode_to_numpy(text, disallowed_special=()).astype(np.uint16)
                parts += [tokens, end]
                ids.append(doc_id)
                starts.append(size)
                size += len(tokens) + 1
            joined = np.concatenate(parts)
            full = size // layout.length
            rows = []
            for k in range(full):
                first = np.searchsorted(starts, k * layout.length, "right") - 1
                last = np.searchsorted(starts, (k + 1) * layout.length)
                rows.append((number + k, joined[k * layout.length : (k + 1) * layout.length].tobytes(), ids[first:last]))
            yield pd.DataFrame(rows, columns=["number", "tokens", "doc_ids"])
            number += full
            waiting = joined[full * layout.length :]
            left = np.searchsorted(starts, full * layout.length, "right") - 1 if len(waiting) else len(ids)
            ids, starts = ids[left:], [x - full * layout.length for x in starts[left:]]
        if len(waiting):
            filled = np.append(waiting, np.repeat(end, layout.length - len(waiting)))
            yield pd.DataFrame({"number": [number], "tokens": [filled.tobytes()], "doc_ids": [ids]})

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.mapInPandas(packed, "number long, tokens binary, doc_ids array<long>")
    return rows.withColumn("task", F.spark_partition_id())


def blocks(batches: Iterator[pd.DataFrame], layout: Layout) -> Iterator[pd.DataFrame]:
    """Sequences with the same ``shard``, compressed together: they take less room than one by one.

    ``batches`` have ``place`` and ``tokens`` and are in the order of places.
    """
    codec = pa.Codec("zstd", compression_level=COMPRESSION_LEVEL)
    for batch in batches:
        rows = []
        for shard, bound in batch.groupby(batch["place"] // layout.per_shard):
            for k in range(0, len(bound), TOGETHER):
                block = bound.iloc[k : k + TOGETHER]
                rows.append((shard, block["place"].to_numpy(), codec.compress(b"".join(block["tokens"]), asbytes=True)))
        yield pd.DataFrame(rows, columns=["shard", "places", "tokens"])


def shard_path(folder: str, shard: int) -> str:
    return f"{folder.rstrip('/')}/shard-{shard:08}.bin"


def write_shards(docs: DataFrame, vocabulary: bytes, folder: str, key: int, layout: Layout = Layout()) -> DataFrame:
    """Write the corpus to ``folder`` in training order; return where each sequence went.

    ``docs`` has ``doc_id`` and ``text``; NULL counts as an empty text, which still leaves
    its end mark.  The result has a row for each ``place``: its ``shard``, the ``offset``
    of its bytes there, and its ``doc_ids``.  No document makes no shard and no row.
    """
    folder = folder.rstrip("/")
    stored = saved(sequences(docs, vocabulary, layout), f"{folder}/sequences", COMPRESSION_LEVEL)
    # As many rows as there were tasks, which the session keeps track of anyway.
    sizes = sorted(map(tuple, stored.groupBy("task").count().collect()))
    starts = dict(zip([task for task, _ in sizes], np.cumsum([0] + [n for _, n in sizes]).tolist(), strict=False))
    total = sum(n for _, n in sizes)

    @F.pandas_udf("long")
    def placed(task: pd.Series, number: pd.Series) -> pd.Series:
        return pd.Series(places((task.map(starts) + number).to_numpy(), total, key))

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A task has one shard; a repeated task writes the same file."""
        shard, contents = None, None
        for batch in batches:
            for shard, found, tokens in zip(batch["shard"], batch["places"], batch["tokens"], strict=True):
                first = shard * layout.per_shard
                if contents is None:
                    contents = np.zeros((min(layout.per_shard, total - first), layout.stride), np.uint8)
                raw = pa.decompress(tokens, len(found) * layout.stride, "zstd")
                contents[found - first] = np.frombuffer(raw, np.uint8).reshape(-1, layout.stride)
        if contents is not None:
            store, target = fs.FileSystem.from_uri(shard_path(folder, shard))
            part = f"{target}.{uuid.uuid4().hex}"
            with store.open_output_stream(part) as out:
                out.write(contents)
            store.move(part, target)
            yield pd.DataFrame({"shard": [shard]})

    shards = max(1, -(-total // layout.per_shard))
    ordered = stored.withColumn("place", placed("task", "number"))
    (
        ordered.select("place", "tokens")
        .sortWithinPartitions("place")
        .mapInPandas(lambda batches: blocks(batches, layout), "shard int, places array<long>, tokens binary")
        .repartitionById(shards, F.col("shard"))
        .mapInPandas(written, "shard int")
        .count()
    )
    index = (
        ordered.withColumn("shard", F.floor(F.col("place") / layout.per_shard))
        .withColumn("offset", F.col("place") % layout.per_shard * layout.stride)
        .select("place", "shard", "offset", "doc_ids")
        .repartitionById(shards, F.col("shard").cast("int"))
        .sortWithinPartitions("place")
    )
    return saved(index, f"{folder}/index")


def read_sequences(folder: str, start: int, count: int, layout: Layout = Layout()) -> np.ndarray:
    """Token ids of ``count`` sequences from a place on, one row each; fewer at the end."""
    found = []
    while count > 0:
        shard, within = divmod(start, layout.per_shard)
        store, path = fs.FileSystem.from_uri(shard_path(folder, shard))
        if store.get_file_info(path).type == fs.FileType.NotFound:
            break
        wanted = min(count, layout.per_shard - within)
        with store.open_input_file(path) as shard_file:
            shard_file.seek(within * layout.stride)
            raw = shard_file.read(wanted * layout.stride)
        found.append(np.frombuffer(raw, np.uint16).reshape(-1, layout.length))
        if len(found[-1]) < wanted:
            break
        start, count = start + wanted, count - wanted
    return np.concatenate([*found, np.zeros((0, layout.length), np.uint16)])
