"""Corpora as files of token ids from which any token can be read directly.

A file keeps the ids of its documents as directly addressable codes. Every id is
split into chunks of eight bits. Level 0 has the lowest chunk of every id, level 1
the next chunk of those ids that need it, and so on. A bitmap beside each level
marks the ids that continue; the number of marks before an id, taken from a
directory with one count for each 512 bits, is its place on the next level. So a
token costs a few reads at known places, and no block is decoded. Frequent tokens
have small ids in most vocabularies, and take one byte.

Layout, little-endian: eight bytes of magic; documents, documents without a key,
ids and levels as 64-bit numbers; the documents' keys; where each document begins and
the last one ends; then for each level its number of chunks, the chunks padded to
eight bytes, the bitmap in 64-bit words and the directory.
"""

from __future__ import annotations

from binascii import crc32
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.llm.token_ids import task_tokenizer
from tracklake.session import new_work_dir, stored

_MAGIC = b"DACIDS01"
#: 64-bit words of a bitmap for each count in its directory.
_STRIDE = 8
_MANIFEST = "part int, number int, path string, first long, documents long, tokens long"


@dataclass(frozen=True)
class Level:
    """Chunks of one level, which of them continue, and the marks before every 512th."""

    chunks: np.ndarray
    marks: np.ndarray
    before: np.ndarray

    @staticmethod
    def of(chunks: np.ndarray, continued: np.ndarray) -> Level:
        bits = np.packbits(continued, bitorder="little")
        marks = np.pad(bits, (0, -len(bits) % (8 * _STRIDE))).view("<u8")
        counts = np.bitwise_count(marks).reshape(-1, _STRIDE).sum(axis=1, dtype=np.int64)
        return Level(chunks, marks, (np.cumsum(counts) - counts).astype("<u8"))

    def continues(self, at: np.ndarray) -> np.ndarray:
        return (self.marks[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many chunks before each place continue."""
        word, found = at >> 6, self.before[at >> 9].astype(np.int64)
        for i in range(_STRIDE - 1):
            counted = (word & -_STRIDE) + i
            inside = counted < word
            found[inside] += np.bitwise_count(self.marks[counted[inside]])
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return found + np.bitwise_count(self.marks[word] & below)


def levels_of(ids: np.ndarray) -> list[Level]:
    """Unsigned 32-bit ids as levels of eight-bit chunks."""
    found = []
    while True:
        rest = ids >> 8
        found.append(Level.of(ids.astype(np.uint8), rest > 0))
        ids = rest[rest > 0]
        if not len(ids):
            return found


class TokenFile:
    """A file of token ids, read from its bytes without decoding them."""

    def __init__(self, content: bytes | pa.Buffer | np.ndarray):
        self._data = np.frombuffer(content, np.uint8)
        if self._data[:8].tobytes() != _MAGIC:
            raise ValueError("not a file of token ids")
        documents, self._unkeyed, self.tokens, levels = self._data[8:40].view("<i8").tolist()
        self._at = 40
        self.keys = self._next(documents, "<i8")
        self.bounds = self._next(documents + 1, "<i8")
        self._levels = []
        for _ in range(levels):
            size = int(self._next(1, "<i8")[0])
            chunks = self._next(-(-size // 8) * 8, np.uint8)[:size]
            blocks = -(-size // (64 * _STRIDE))
            self._levels.append(Level(chunks, self._next(blocks * _STRIDE, "<u8"), self._next(blocks, "<u8")))

    def _next(self, count: int, kind: str | type) -> np.ndarray:
        size = count * np.dtype(kind).itemsize
        self._at += size
        return self._data[self._at - size : self._at].view(kind)

    def key(self, document: int) -> int | None:
        """Key of a document; those without one come first."""
        return None if document < self._unkeyed else int(self.keys[document])

    def at(self, places: np.ndarray) -> np.ndarray:
        """Token ids at any places of the file."""
        places = np.asarray(places, np.int64)
        found = np.zeros(len(places), np.uint32)
        left = np.arange(len(places))
        for depth, level in enumerate(self._levels):
            found[left] |= level.chunks[places].astype(np.uint32) << np.uint32(8 * depth)
            more = level.continues(places)
            if not more.any():
                break
            left, places = left[more], level.rank(places[more])
        return found

    def document(self, number: int) -> np.ndarray:
        """All token ids of a document."""
        return self.at(np.arange(self.bounds[number], self.bounds[number + 1]))


def file_content(keys: list[int | None], documents: list[np.ndarray]) -> Iterator[bytes]:
    """The bytes of a file with these documents; keys of None must come first."""
    ids = np.concatenate([*documents, np.zeros(0, np.uint32)]).astype(np.uint32)
    levels = levels_of(ids)
    yield _MAGIC + np.array([len(keys), keys.count(None), len(ids), len(levels)], "<i8").tobytes()
    yield np.array([key or 0 for key in keys], "<i8").tobytes()
    yield np.cumsum([0, *map(len, documents)], dtype="<i8").tobytes()
    for level in levels:
        yield np.array([len(level.chunks)], "<i8").tobytes()
        yield np.pad(level.chunks, (0, -len(level.chunks) % 8)).tobytes()
        yield level.marks.tobytes()
        yield level.before.tobytes()


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a location as Spark writes it, where ``file:/a`` means ``file:///a``."""
    scheme, colon, rest = path.partition(":/")
    return fs.FileSystem.from_uri(f"{scheme}:///{rest}" if colon and not rest.startswith("/") else path)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text", end: int = 1, file_tokens: int = 1 << 23
) -> DataFrame:
    """Write the token ids of all documents to files in ``folder``, in ascending order of ``key``.

    ``tokenizer`` is the path of a tokenizer file whose tokens never span white space.
    Each document's ids are followed by ``end``. A new file begins once one has
    ``file_tokens`` ids; only a longer document makes a longer file. ``folder`` must
    be a location that all executors reach and pyarrow can write.

    Returns the list of files: ``path``, ``first`` (ids in all files before), ``documents``
    and ``tokens``. Keys must be whole numbers; rows without one come first, rows
    with equal keys are ordered by the checksum of their text. Null and empty texts
    have the end token only. No rows make no file. A task that runs again replaces its
    files by equal ones.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        system, base = _opened(folder)
        system.create_dir(base)
        keys: list[int | None] = []
        held: list[np.ndarray] = []
        number = tokens = 0

        def flushed() -> pa.RecordBatch:
            nonlocal number, tokens
            name = f"{base}/tokens-{task.partitionId():06d}-{number:06d}.ids"
            with system.open_output_stream(f"{name}.{task.taskAttemptId()}") as out:
                for piece in file_content(keys, held):
                    out.write(piece)
            system.move(f"{name}.{task.taskAttemptId()}", name)
            row = {"part": task.partitionId(), "number": number, "path": f"{folder}/{name.rpartition('/')[2]}", "first": 0,
                   "documents": len(keys), "tokens": tokens}
            keys.clear()
            held.clear()
            number, tokens = number + 1, 0
            return pa.RecordBatch.from_pylist([row], schema=schema)

        schema = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("path", pa.string()),
                            ("first", pa.int64()), ("documents", pa.int64()), ("tokens", pa.int64())])
        with task_tokenizer(definition.value) as model:
            for batch in batches:
                for doc, ids in zip(batch.column(0).to_pylist(), model.texts(batch.column(1), end)):
                    keys.append(doc)
                    held.append(ids)
                    tokens += len(ids)
                    if tokens >= file_tokens:
                        yield flushed()
        if keys:
            yield flushed()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("doc"), F.col(f"`{text}`").cast("string").alias("text"))
    ordered = rows.withColumn("sum", F.xxhash64("text")).repartitionByRange(parts, "doc", "sum").sortWithinPartitions("doc", "sum")
    files = stored(ordered.select("doc", "text").mapInArrow(write, _MANIFEST), "token-file-list")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first"), "documents", "tokens")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the listed files: ``doc``, ``start`` (ids of all documents before), ``n_tokens`` and ``ids_crc32``.

    The checksum is that of the ids as little-endian 32-bit numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                system, place = _opened(path)
                with system.open_input_file(place) as source:
                    file = TokenFile(source.read_buffer())
                documents = range(len(file.keys))
                yield pa.record_batch(
                    [
                        pa.array([file.key(i) for i in documents], pa.int64()),
                        pa.array(file.bounds[:-1] + first),
                        pa.array(np.diff(file.bounds)),
                        pa.array([crc32(file.document(i).astype("<u4").tobytes()) for i in documents], pa.int64()),
                    ],
                    ["doc", "start", "n_tokens", "ids_crc32"],
                )

    # Whole files are dealt out singly, so that every core reads some.
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", "first").repartition(parts).mapInArrow(read, "doc long, start long, n_tokens long, ids_crc32 long")


def tokens_at(files: DataFrame, places: DataFrame, place: str = "place") -> DataFrame:
    """Token ids at places of the whole corpus, counted from 0 over all files.

    Returns the distinct ``place`` values of ``places`` with their ``token``. Places
    that are null or outside the corpus are left out.
    """
    wanted = places.select(F.col(f"`{place}`").cast("long").alias("place")).distinct()
    spans = files.select("path", "first", (F.col("first") + F.col("tokens")).alias("last"))
    # A file and a place meet in the span of ids that both lie in.
    width = 1 << 22
    cells = spans.withColumn("cell", F.explode(F.sequence(F.expr(f"first div {width}"), F.expr(f"(last - 1) div {width}"))))
    found = wanted.withColumn("cell", F.expr(f"place div {width}")).join(cells, "cell").where("place >= first and place < last")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            wanted_paths, places_there = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            inside = places_there - batch.column(2).to_numpy()
            cut = [0, *(i for i in range(1, len(batch)) if wanted_paths[i] != wanted_paths[i - 1]), len(batch)]
            for a, b in zip(cut, cut[1:]):
                if a < b and wanted_paths[a] != path:
                    path = wanted_paths[a]
                    system, name = _opened(path)
                    with system.open_input_file(name) as source:
                        file = TokenFile(source.read_buffer())
                if a < b:
                    ids = file.at(inside[a:b]).astype(np.int64)
                    yield pa.record_batch([pa.array(places_there[a:b]), pa.array(ids)], ["place", "token"])

    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = found.select("path", "place", "first").repartitionByRange(parts, "place").sortWithinPartitions("place")
    return dealt.mapInArrow(look_up, "place long, token long")


def new_token_folder(spark: SparkSession) -> str:
    """A fresh folder for token files in the shared work folder."""
    return new_work_dir(spark, "token-files")
