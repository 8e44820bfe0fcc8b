"""Token ids of whole Arrow columns of texts.

Words are found and hashed with NumPy and looked up in a table of known words,
so the tokenizer itself sees each distinct word about once per task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from tracklake.llm.words import CASED, Slice, slices, split

_SLOT_BITS = 21
_KNOWN_IDS = 8_000_000
_KNOWN_PARTS = 500_000
#: Bytes of other characters than !-~ and À-ÿ. Without them, words are the same before and after Unicode
#: normalisation, and lower-case letter by letter.
_NOT_PLAIN = np.isin(np.arange(256), [*range(0x0A), *range(0x0B, 0x21), 0x7F, 0xC2, *range(0xC4, 0x100)])


def _byte_letters() -> dict[int, int]:
    """The letter by which byte-level vocabularies write each byte: itself if visible, else the next from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: b for b in visible} | {b: 256 + i for i, b in enumerate(hidden)}


class _Rows:
    """Growing table of id sequences of different lengths."""

    def __init__(self):
        self._ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def add(self, ids: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Append sequences that lie one after the other in ``ids``; returns where each begins."""
        first, self.used = self.used + np.cumsum(size) - size, self.used + len(ids)
        if self.used > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros(max(len(self._ids), len(ids)), np.uint32)])
        self._ids[self.used - len(ids) : self.used] = ids
        return first

    def take(self, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequences one after the other, and where each begins and the last one ends."""
        bounds = np.concatenate([[0], np.cumsum(size)])
        return self._ids[np.repeat(first - bounds[:-1], size) + np.arange(bounds[-1])], bounds


class WordTokenizer:
    """Token ids of words, for a tokenizer that never joins words across ASCII white space.

    Special tokens named in a text become their own ids, as the tokenizer does by
    default. Words of plain characters skip its general path if it lower-cases texts,
    splits them by a pattern and has a byte-level vocabulary.
    """

    def __init__(self, definition: str):
        self._whole = Tokenizer.from_str(definition)
        steps = json.loads(definition)
        named = "|".join(regex.escape(token["content"]) for token in steps["added_tokens"])
        self._special = regex.compile((named or "(?!)").encode())
        self._split, self._letters = None, {k: v for k, v in _byte_letters().items() if k != 0x0A}
        cleaned = [s["type"] for s in (steps["normalizer"] or {}).get("normalizers", ())]
        cut = (steps["pre_tokenizer"] or {}).get("pretokenizers", ())
        if cleaned == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in cut] == ["Split", "ByteLevel"]:
            if cut[0]["invert"] and cut[0]["behavior"] == "Removed" and not cut[1]["use_regex"] and not cut[1]["add_prefix_space"]:
                self._split = regex.compile(cut[0]["pattern"]["Regex"] + r"|\n").findall
        self.forget()

    def forget(self) -> None:
        """Free the known parts of words."""
        self._known, self._rows = {"\n": 0}, _Rows()
        self._first, self._size = np.zeros(1, np.int64), np.zeros(1, np.int64)

    def _learn(self, parts: list[str]) -> None:
        """Add the ids of parts of words to the known ones."""
        tokenize = self._whole.model.tokenize
        spelled = "\n".join(parts).encode().decode("latin-1").translate(self._letters).split("\n")
        found = [[token.id for token in tokenize(part)] for part in spelled]
        size = np.fromiter(map(len, found), np.int64, len(found))
        first = self._rows.add(np.fromiter(chain.from_iterable(found), np.uint32, int(size.sum())), size)
        self._known.update(zip(parts, range(len(self._known), len(self._known) + len(parts))))
        self._first, self._size = np.append(self._first, first), np.append(self._size, size)

    def _plain_ids(self, lines: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Ids of plain words that each end with a line feed, and the number of ids of each."""
        parts = self._split(lines.decode().lower())
        if len(self._known) > _KNOWN_PARTS:
            self.forget()
        if new := set(parts).difference(self._known):
            self._learn(list(new))
        which = np.fromiter(map(self._known.__getitem__, parts), np.int64, len(parts))
        ids, bounds = self._rows.take(self._first[which], self._size[which])
        ends = bounds[np.flatnonzero(which == 0)]
        return ids, np.diff(ends, prepend=0)

    def ids(self, lines: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words, one after the other, and the number of ids of each.

        ``lines`` holds the words' bytes, each word followed by a line feed at ``ends``.
        """
        odd = np.zeros(len(ends), bool)
        if self._split:
            odd[np.searchsorted(ends, np.flatnonzero(_NOT_PLAIN[lines]))] = True
            odd[np.searchsorted(ends, [m.start() for m in self._special.finditer(lines.tobytes())])] = True
        else:
            odd[:] = True
        size = np.zeros(len(ends), np.int64)
        begins = np.append(0, ends[:-1] + 1)
        words = [lines[a:b].tobytes().decode(errors="replace") for a, b in zip(begins[odd].tolist(), ends[odd].tolist())]
        general = [found.ids for found in self._whole.encode_batch(words, add_special_tokens=False)]
        size[odd] = [len(ids) for ids in general]
        plain = lines if not odd.any() else lines[np.repeat(~odd, ends - begins + 1)]
        ids, size[~odd] = self._plain_ids(plain.tobytes()) if len(plain) else (np.zeros(0, np.uint32), 0)
        if not words:
            return ids, size
        every = np.zeros(int(size.sum()), np.uint32)
        from_general = np.repeat(odd, size)
        every[from_general] = np.fromiter(chain.from_iterable(general), np.uint32)
        every[~from_general] = ids
        return every, size


class ColumnTokenizer:
    """Token ids of columns of texts, with a table of known words of bounded size.

    A word's place in the table follows from its 64-bit hash; a later word may take
    the place of an earlier one, which is then tokenized again when it returns.
    """

    def __init__(self, definition: str):
        self._words = WordTokenizer(definition)
        self.forget()

    def forget(self) -> None:
        """Free the known words."""
        self._words.forget()
        self._rows = _Rows()
        self._hash, self._first, self._size = (np.zeros(1 << _SLOT_BITS, kind) for kind in (np.uint64, np.int32, np.int32))

    def _learn(self, part: Slice, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First place and number of the ids of new words."""
        length = ends - starts + 1
        after = np.cumsum(length)
        place = np.repeat(starts - after + length, length) + np.arange(after[-1])
        lines = part.data[np.minimum(place, len(part.data) - 1)]
        lines[after - 1] = 0x0A
        ids, size = self._words.ids(lines, after - 1)
        return self._rows.add(ids, size), size

    def encode(self, part: Slice) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts of a slice, and where each text's begin and end."""
        if self._rows.used > _KNOWN_IDS:
            self.forget()
        words = split(part, CASED)
        slot = words.hashes >> np.uint64(64 - _SLOT_BITS)
        first, size = self._first[slot], self._size[slot]
        new = np.flatnonzero(self._hash[slot] != words.hashes)
        if len(new):
            hashes, sample, which = np.unique(words.hashes[new], return_index=True, return_inverse=True)
            new_first, new_size = self._learn(part, words.starts[new[sample]], words.ends[new[sample]])
            first[new], size[new] = new_first[which], new_size[which]
            at = hashes >> np.uint64(64 - _SLOT_BITS)
            last = np.append(at[1:] != at[:-1], True)  # of several new words with one place, the last one stays
            at = at[last]
            self._hash[at], self._first[at], self._size[at] = hashes[last], new_first[last], new_size[last]
        ids, bounds = self._rows.take(first, size)
        return ids, bounds[words.first]

    def texts(self, column: pa.Array, end: int) -> Iterator[np.ndarray]:
        """The ids of each text of ``column`` (null: empty), followed by ``end``."""
        for part in slices(column):
            ids, bounds = self.encode(part)
            ids = np.insert(ids, bounds[1:], np.uint32(end))
            bounds = bounds + np.arange(len(bounds))
            yield from (ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()))


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> ColumnTokenizer:
    return ColumnTokenizer(definition)


@contextmanager
def task_tokenizer(definition: str) -> Iterator[ColumnTokenizer]:
    """The process's tokenizer for one task; what it learnt is freed with the task's end."""
    tokenizer = _tokenizer(definition)
    try:
        yield tokenizer
    finally:
        tokenizer.forget()
