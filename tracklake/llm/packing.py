"""Training sequences packed from documents that resemble each other.

Documents are cut into full windows; the remainders are packed. They are dealt
into shards in an order that brings texts with common words together. In each
shard a BM25 index over all its remainders finds, for each one that opens a
window, the unused neighbours that fill it; token frequencies and the mean length
come from all documents. Neighbours that fit are taken whole, best first; the
last one is cut, and its rest opens the next window. So only the last window of a
shard is not full.
"""

from __future__ import annotations

from binascii import crc32
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.token_ids import task_tokenizer
from tracklake.llm.words import mix
from tracklake.session import stored

#: Tokens of a shard, on average at most; its index takes some 50 bytes for each.
_SHARD_TOKENS = 8_000_000

@dataclass(frozen=True)
class Frequencies:
    """In how many of all pieces each token occurs, the number of pieces and their mean length."""

    pieces_with: np.ndarray
    pieces: int
    mean_length: float

    def rarity(self, tokens: np.ndarray) -> np.ndarray:
        """Inverse document frequencies."""
        held = self.pieces_with[tokens]
        return np.log1p((self.pieces - held + 0.5) / (held + 0.5))


class Neighbours:
    """BM25 index over token sequences.

    Tokens that many sequences have are kept as rows of weights, others as lists.
    """

    def __init__(self, pool: list[np.ndarray], known: Frequencies, k: float = 1.2, b: float = 0.75):
        counted = [np.unique(ids, return_counts=True) for ids in pool]
        size = np.array([len(terms) for terms, _ in counted])
        term = np.concatenate([terms for terms, _ in counted])
        often = np.concatenate([n for _, n in counted]).astype(np.float32)
        norm = k * (1 - b + b * np.array([len(ids) for ids in pool]) / max(1.0, known.mean_length))
        doc = np.repeat(np.arange(len(pool), dtype=np.int32), size)
        order = np.argsort(term, kind="stable")
        words, first = np.unique(term[order], return_index=True)
        self._first = np.append(first, len(order))
        self._terms = np.split(np.searchsorted(words, term), np.cumsum(size)[:-1])
        self._doc, often = doc[order], often[order]
        held = np.diff(self._first)
        self._weight = (often * (k + 1) / (often + norm[self._doc]) * np.repeat(known.rarity(words), held)).astype(np.float32)
        common = np.flatnonzero(held > len(pool) // 8)
        self._rows = dict(zip(common.tolist(), np.zeros((len(common), len(pool)), np.float32)))
        for i, row in self._rows.items():
            at = slice(self._first[i], self._first[i + 1])
            row[self._doc[at]] = self._weight[at]

    def ranked(self, doc: int, used: np.ndarray, most: int = 48) -> Iterator[np.ndarray]:
        """All unused sequences, those most like ``doc`` first, in groups of ``most``."""
        score = np.zeros(len(used), np.float32)
        for i in self._terms[doc].tolist():
            if (row := self._rows.get(i)) is not None:
                score += row
            else:
                at = slice(self._first[i], self._first[i + 1])
                score[self._doc[at]] += self._weight[at]
        left = np.flatnonzero(~used)
        score = -score[left]
        while len(left):
            best = np.argpartition(score, most)[:most] if len(left) > most else np.arange(len(left))
            yield left[best[np.lexsort((best, score[best]))]]
            left, score = np.delete(left, best), np.delete(score, best)


def fill_windows(pool: list[np.ndarray], window: int, known: Frequencies, opened: int = 0) -> Iterator[tuple[int, int, int, bool]]:
    """Place every token of ``pool``: (sequence, start, length, whether it opens a new window).

    ``opened`` tokens of the current window are taken already.
    """
    index, used, unused = Neighbours(pool, known), np.zeros(len(pool), bool), 0
    space, seed, rest = window - opened if opened else 0, 0, None
    while True:
        if rest is None:
            while unused < len(pool) and used[unused]:
                unused += 1
            if unused == len(pool):
                return
            seed, start = unused, 0
        else:
            seed, start = rest
        used[seed], fresh = True, space == 0
        space = space or window
        taken = min(space, len(pool[seed]) - start)
        yield seed, start, taken, fresh
        space, rest = space - taken, (seed, start + taken) if start + taken < len(pool[seed]) else None
        if rest is not None or not space:
            continue
        for ranked in index.ranked(seed, used):
            for other in ranked.tolist():
                if len(pool[other]) <= space:
                    used[other] = True
                    yield other, 0, len(pool[other]), False
                    space -= len(pool[other])
                    if not space:
                        break
            left = ranked[~used[ranked]]
            if space and len(left):
                used[left[0]] = True
                yield int(left[0]), 0, space, False
                rest, space = (int(left[0]), space), 0
            if not space:
                break


def _frequencies(counts: DataFrame) -> Frequencies:
    """Sums of the counts that tasks made: (length, n, ids) are pieces, tokens, and pieces with each token."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for row in batch.column(0).to_pylist():
                more = np.frombuffer(row, "<i8")
                total, more = sorted((total, more), key=len, reverse=True)
                total = total.copy()
                total[: len(more)] += more
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["token", "n"])

    sums = counts.agg(F.sum("length"), F.sum("n")).first()
    table = counts.select("ids").mapInArrow(add, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    token = table["token"].to_numpy()
    held = np.zeros(int(token.max(initial=0)) + 1, np.int64)
    held[token] = table["n"].to_numpy()
    return Frequencies(held, sums[0] or 0, (sums[1] or 0) / max(1, sums[0] or 0))


def pack_documents(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", window: int = 2048, end: int = 1, pool: int | None = None
) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    ``tokenizer`` is the path of a tokenizer file whose tokens never span white
    space. Each document's tokens are followed by ``end``. Returns a row per piece:
    ``key``, ``start`` and ``length`` in the document's tokens, ``ids_crc32`` of its ids as
    little-endian 32-bit numbers, ``doc_tokens``, ``sequence_id`` and ``offset`` there.
    Null and empty texts have the end token only. Repeated rows are packed as
    often as they occur. Neighbours are sought in a whole shard, or among ``pool``
    remainders at a time if that is given.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    kind = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_pieces, n_tokens = np.zeros(0, np.int64), 0, 0
        names = ["doc", "start", "length", "crc", "n", "near", "ids"]
        doc_type, kinds = None, [pa.int64()] * 5 + [pa.binary()]
        with task_tokenizer(definition.value) as model:
            for batch in batches:
                for first in range(0, len(batch), 256):
                    part, rows, row, terms = batch.slice(first, 256), [], [], [np.zeros(0, np.int64)]
                    for i, ids in enumerate(model.texts(part.column(1), end)):
                        distinct = np.unique(ids)
                        near = int(mix(distinct.astype(np.uint64) + np.uint64(1)).min() >> np.uint64(1))
                        for start in range(0, len(ids), window):
                            piece = ids[start : start + window]
                            full = len(piece) == window
                            terms.append(distinct if len(piece) == len(ids) else np.unique(piece))
                            rows.append((start, len(piece), crc32(piece.tobytes()), len(ids), near, None if full else piece.tobytes()))
                            row.append(i)
                        n_tokens += len(ids)
                    n_pieces += len(rows)
                    more = np.bincount(np.concatenate(terms).astype(np.int64), minlength=len(held))
                    more[: len(held)] += held
                    held, doc_type = more, part.column(0).type
                    new = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                    yield pa.record_batch([part.column(0).take(pa.array(row)), *new], names)
        if n_pieces:  # a last row without a document, with the task's counts
            new = [pa.array([x], k) for x, k in zip((-1, n_pieces, 0, n_tokens, 0, held.astype("<i8").tobytes()), kinds)]
            yield pa.record_batch([pa.nulls(1, doc_type), *new], names)

    pieces = stored(
        docs.select(F.col(f"`{key}`").alias("doc"), F.col(f"`{text}`").cast("string")).mapInArrow(
            cut, f"doc {kind}, start long, length long, crc long, n long, near long, ids binary"
        ),
        "pieces",
    )
    frequencies = _frequencies(pieces.where("start < 0"))
    known = docs.sparkSession.sparkContext.broadcast(frequencies)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, taken = (TaskContext.get().partitionId() << 33) - 1, 0
        held: list[tuple] = []
        rows: list[tuple] = []

        def placed(part: list[tuple]) -> None:
            nonlocal number, taken
            pool_ids = [np.frombuffer(row[5], "<u4") for row in part]
            for i, start, length, fresh in fill_windows(pool_ids, window, known.value, taken % window):
                if fresh:
                    number, taken = number + 1, 0
                doc, at, _, _, n, _ = part[i]
                rows.append((doc, at + start, length, crc32(pool_ids[i][start : start + length].tobytes()), n, number, taken))
                taken += length

        def flushed() -> pa.RecordBatch:
            done = pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema=schema)
            rows.clear()
            return done

        names = ["doc", "start", "length", "crc", "n", "sequence", "offset"]
        schema = None
        alone = (TaskContext.get().partitionId() << 33) + (1 << 32)
        for batch in batches:
            schema = schema or pa.schema([("doc", batch.schema.field("doc").type), *[(name, pa.int64()) for name in names[1:]]])
            for row in zip(*(batch.column(name).to_pylist() for name in ("doc", "start", "length", "crc", "n", "ids"))):
                if row[5] is None:
                    rows.append((*row[:5], alone, 0))
                    alone += 1
                else:
                    held.append(row)
                    if len(held) == pool:
                        placed(held)
                        held = []
            if rows:
                yield flushed()
        if held:
            placed(held)
            yield flushed()

    tokens = int(frequencies.pieces * frequencies.mean_length)
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-tokens // _SHARD_TOKENS))
    order = ["near", "crc", "doc", "start"]
    packed = (
        pieces.where("start >= 0").repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .mapInArrow(pack, f"doc {kind}, start long, length long, crc long, n long, sequence long, offset long")
    )
    return packed.toDF(key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
