"""Ask the whole corpus about each block of documents.

Documents are packed into blocks of a few megabytes.  Every block sends one message to each bucket of a hashed key
space; a bucket sees what all blocks say about its keys and answers each of them.  What is common within a block is
combined before it is sent, so a key that fills a third of all rows costs its bucket one entry per block.  The answers
meet their block again in a join on the block's number, and no task ever holds more than a block or a bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from ..plans.common import cut_lineage
from .words import pieces

_MESSAGE = pa.schema([("block", pa.int64()), ("bucket", pa.int64()), ("data", pa.binary()), ("known", pa.list_(pa.int64()))])
_SPARK_MESSAGE = "block long, bucket long, data binary, known array<long>"


def squash(data: bytes) -> bytes:
    return zstandard.compress(data, 1)


def expand(data: bytes) -> bytes:
    return zstandard.decompress(data)


def pack_sorted(numbers: np.ndarray) -> bytes:
    """Rising 64-bit numbers as differences, with equal bytes side by side, for compression."""
    return np.diff(numbers, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Equal ranges of the hash space, in order."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def pack(docs: DataFrame, text: str = "text", size: int = 4 << 20) -> DataFrame:
    """``docs`` as rows of (block, bytes, data), each with about ``size`` bytes of text; written to the checkpoint folder."""

    def blocks(batches):
        number = TaskContext.get().partitionId() << 32

        def block(rows: list[pa.RecordBatch], held: int):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows[0].schema) as writer:
                for r in rows:
                    writer.write_batch(r)
            return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([held]), pa.array([squash(sink.getvalue().to_pybytes())], pa.binary())], ["block", "bytes", "data"])

        rows, held = [], 0
        for b in pieces(batches, text, size):
            more = b.column(b.schema.get_field_index(text)).nbytes
            if rows and held + more > 1.5 * size:
                yield block(rows, held)
                rows, held, number = [], 0, number + 1
            rows.append(b)
            held += more
        if rows:
            yield block(rows, held)

    return cut_lineage(docs.sparkSession, docs.mapInArrow(blocks, "block long, bytes long, data binary"))


def unpack(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(expand(data)).read_all()


def bucket_count(blocks: DataFrame, size: int) -> int:
    """As many buckets as the blocks hold ``size`` bytes of text."""
    return max(1, math.ceil((blocks.agg(F.sum("bytes")).first()[0] or 0) / size))


Ask = Callable[[pa.Table], Iterable[tuple[int, bytes]]]
Answer = Callable[[list[bytes]], tuple[list[bytes], list[int]]]


def ask(blocks: DataFrame, question: Ask, answer: Answer) -> DataFrame:
    """(block, bucket, data, known): the answer of every bucket to every block that asked it.

    ``question`` gives a block's messages by bucket.  ``answer`` gets all messages to one bucket and returns an answer
    to each, and numbers that describe the bucket; these stand in ``known`` of its first answer.
    """

    def send(batches):
        for b in batches:
            for number, data in zip(b.column("block").to_pylist(), b.column("data"), strict=True):
                sent = list(question(unpack(data.as_py())))
                yield pa.RecordBatch.from_arrays([pa.array([number] * len(sent), pa.int64()), pa.array([k for k, _ in sent], pa.int64()), pa.array([d for _, d in sent], pa.binary()), pa.nulls(len(sent), _MESSAGE.field("known").type)], schema=_MESSAGE)

    def reply(messages: pa.Table) -> pa.Table:
        answers, known = answer(messages.column("data").to_pylist())
        return pa.table([messages.column("block"), messages.column("bucket"), pa.array(answers, pa.binary()), pa.array([known] + [None] * (len(answers) - 1), _MESSAGE.field("known").type)], schema=_MESSAGE)

    return blocks.select("block", "data").mapInArrow(send, _SPARK_MESSAGE).groupBy("bucket").applyInArrow(reply, _SPARK_MESSAGE)


def finish(blocks: DataFrame, answers: DataFrame, result: Callable[[pa.Table, dict[int, bytes]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``result`` of every block and its answers by bucket."""
    gathered = answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "data")).alias("answers"))

    def run(batches):
        for b in batches:
            for data, own in zip(b.column("data"), b.column("answers"), strict=True):
                yield from result(unpack(data.as_py()), {a["bucket"]: a["data"] for a in own.as_py() or ()})

    return blocks.select("block", "data").join(gathered, "block", "left").select("data", "answers").mapInArrow(run, schema)
