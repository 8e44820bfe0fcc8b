"""Toxicity of texts whose insults may be disguised.

Writers hide words by look-alike characters (``1d10t``), spaces between letters
(``i d i o t``) and repetition (``idiooot``). A disguised word is seen as sent
through a noisy channel: Viterbi decoding finds its likeliest spelling among
those the characters allow, under a character language model counted over all
texts. Scores then rest on how words begin, since insults are inflected and
compounded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm import words
from tracklake.llm.lines import labelled_sample

_LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: Letters that a character may stand for, besides itself.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": _LETTERS,
}
_STAND_INS = re.escape("".join(LOOKALIKES))
#: Single characters with spaces between them; words with a letter and a stand-in; words with a letter three times running.
_DISGUISED = re.compile(
    rf"(?<![^\W_])(?:[a-z{_STAND_INS}][\s._-]+){{2,}}[a-z{_STAND_INS}](?![^\W_])"
    rf"|(?<![a-z{_STAND_INS}])(?:[a-z]++[{_STAND_INS}]|[{_STAND_INS}]++[a-z])[a-z{_STAND_INS}]*"
    rf"|(?<![a-z{_STAND_INS}])[a-z]*?([a-z])\1\1[a-z]*",
    re.IGNORECASE | re.ASCII,
)
_SEPARATORS = re.compile(r"[\s._-]+")
_PLAIN = re.compile("[a-z]+", re.IGNORECASE | re.ASCII)
#: What may stand around a disguised word: punctuation, and the words "a" and "I" before spaced letters.
_AROUND = re.compile(r"\A(?:[(!|+*]+|[ai][\s._-]+)|[(!|+*]+\Z", re.IGNORECASE)
_PREFIXES = range(3, 9)


def count_letters(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Counts of letter pairs over all texts; row and column 0 stand for everything else."""
    code = np.zeros(256, np.int64)
    for i, letter in enumerate(_LETTERS, 1):
        code[[ord(letter), ord(letter.upper())]] = i

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27 * 27, np.int64)
        for batch in batches:
            for part in words.slices(batch.column(0)):
                letters = np.concatenate(([0], code[part.data], [0]))
                total += np.bincount(letters[:-1] * 27 + letters[1:], minlength=27 * 27)
        yield pa.record_batch([pa.array(np.arange(27 * 27)), pa.array(total)], ["pair", "n"])

    table = np.zeros(27 * 27)
    counted = docs.select(F.col(f"`{text}`").cast("string")).mapInArrow(count, "pair long, n long")
    for row in counted.groupBy("pair").agg(F.sum("n").alias("n")).collect():
        table[row["pair"]] = row["n"]
    return table.reshape(27, 27)


@dataclass(frozen=True)
class Channel:
    """Log-probabilities of letters after letters."""

    follows: np.ndarray

    def decode(self, word: str) -> str:
        """The likeliest plain spelling of a disguised word.

        Each character may stand for itself or a letter it resembles, and a letter
        repeated three times or more is read once or twice.
        """
        runs: list[list] = []
        for character in _SEPARATORS.sub("", word.lower()):
            if runs and runs[-1][0] == character:
                runs[-1][1] += 1
            else:
                runs.append([character, 1])
        # A path is its cost, length, last letter, and the steps (earlier steps, letters) that lead to it.
        paths: list[tuple[float, int, str, tuple]] = [(0.0, 0, "", ())]
        for character, n in runs:
            letters = character if character in _LETTERS else LOOKALIKES.get(character, "")
            repeats = (1, 2) if n > 2 else (n,)
            ways: dict[str, tuple[float, int, str, tuple]] = {}
            for cost, length, ending, steps in paths:
                for letter in letters or [""]:
                    for times in repeats:
                        sum_, last = cost, ending
                        for _ in range(times if letter else 0):
                            sum_ += self.follows[_LETTERS.find(last) + 1 if last else 0, _LETTERS.find(letter) + 1]
                            last = letter
                        longer = length + (times if letter else 0)
                        # Single and double readings stay apart until the next letter decides.
                        state = f"{last}{times}"
                        if state not in ways or sum_ / max(1, longer) > ways[state][0] / max(1, ways[state][1]):
                            ways[state] = (sum_, longer, last, (steps, letter * times))
            paths = list(ways.values())

        def ended(path: tuple[float, int, str, tuple]) -> float:
            cost, length, last, _ = path
            return (cost + self.follows[_LETTERS.find(last) + 1 if last else 0, 0]) / (length + 1)

        steps, found = max(paths, key=ended)[3], []
        while steps:
            steps, letters = steps
            found.append(letters)
        return "".join(reversed(found))

    def readings(self, word: str) -> str:
        """A disguised word followed by its plain spellings, without and with what stands around it."""
        if not _PLAIN.search(word):
            return word
        inner = _AROUND.sub("", word)
        inner = [] if inner == word or _PLAIN.fullmatch(inner) else [self.decode(inner)]
        return " ".join([word, *inner, self.decode(word)])

    def restore(self, text: str, known: dict[str, str] | None = None) -> str:
        """``text`` with every disguised word followed by its plain spellings; ``known`` remembers them."""
        known = {} if known is None else known

        def read(found: re.Match) -> str:
            if found[0] not in known:
                known[found[0]] = self.readings(found[0])
            return known[found[0]]

        return _DISGUISED.sub(read, text)


def channel_from(counts: np.ndarray) -> Channel:
    """A character language model from pair counts, with unseen pairs possible."""
    smooth = counts + 0.5
    return Channel(np.log(smooth / smooth.sum(1, keepdims=True)))


def word_beginnings(part: words.Slice) -> tuple[words.Words, list[tuple[np.ndarray, np.ndarray]]]:
    """Words of a slice (letters, digits and non-ASCII), and hashes of their first three to eight bytes.

    Each pair holds word numbers and the hashes of their beginnings of one length.
    """
    found = words.split(part, words.ALNUM)
    sums, down = words.sums(part, words.ALNUM)
    length, beginnings = found.ends - found.starts, []
    for size in _PREFIXES:
        at = np.flatnonzero(length >= size)
        starts = found.starts[at]
        beginnings.append((at, words.mix((sums[starts + size] - sums[starts]) * down[starts] + np.uint64(size))))
    return found, beginnings


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of telling word beginnings with weights, and how they make a score."""

    beginnings: np.ndarray
    weights: np.ndarray
    mixing: np.ndarray

    def evidence(self, part: words.Slice) -> np.ndarray:
        """The three highest weights of different words in each text, and the log of its length."""
        found, beginnings = word_beginnings(part)
        weight = np.zeros(len(found.hashes))
        for at, hashes in beginnings if len(self.beginnings) else ():
            place = np.minimum(np.searchsorted(self.beginnings, hashes), len(self.beginnings) - 1)
            known = self.beginnings[place] == hashes
            weight[at[known]] = np.maximum(weight[at[known]], self.weights[place[known]])
        table = np.zeros((len(found.first) - 1, 5))
        table[:, 0] = 1
        table[:, 4] = np.log1p(np.diff(found.first)) / 10
        telling = np.flatnonzero(weight)
        row = np.searchsorted(found.first, telling, "right") - 1
        for i in np.unique(row).tolist():
            own = telling[row == i] if len(telling) < 64 else telling[np.searchsorted(row, i) : np.searchsorted(row, i, "right")]
            _, one = np.unique(found.hashes[own], return_index=True)
            top = np.sort(weight[own[one]])[::-1][:3]
            table[i, 1 : 1 + len(top)] = top
        return table

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(evidence @ self.mixing, -30, 30)))


def _telling(texts: list[words.Slice], toxic: np.ndarray, strength: float = 4.0) -> tuple[np.ndarray, np.ndarray]:
    """Word beginnings that toxic texts have far more often than others, with their log-odds."""
    held, row = [], 0
    for part in texts:
        found, beginnings = word_beginnings(part)
        for at, hashes in beginnings:
            text = np.searchsorted(found.first, at, "right") - 1 + row
            order = np.lexsort((text, hashes))
            fresh = np.ones(len(order), bool)
            fresh[1:] = (np.diff(hashes[order]) != 0) | (np.diff(text[order]) != 0)
            held.append((hashes[order][fresh], toxic[text[order][fresh]]))
        row += len(found.first) - 1
    hashes = np.concatenate([h for h, _ in held] or [np.zeros(0, np.uint64)])
    bad = np.concatenate([b for _, b in held] or [np.zeros(0, bool)])
    known, place = np.unique(hashes, return_inverse=True)
    in_bad, in_all = np.bincount(place, bad, len(known)), np.bincount(place, minlength=len(known))
    usual = min(max(toxic.mean(), 1e-3), 0.5) if len(toxic) else 0.5
    share = (in_bad + usual * strength) / (in_all + strength)
    gain = np.log(share / (1 - share)) - np.log(usual / (1 - usual))
    kept = (in_bad >= 2) & (gain > 0.5)
    return known[kept], gain[kept]


def fit_lexicon(texts: list[str], toxic: np.ndarray) -> Lexicon:
    """Learn telling beginnings from half of the texts, how much they prove from the other half, and swap.

    The final beginnings come from all texts. Without toxic texts every score is
    near 0.
    """

    def cut(chosen: np.ndarray) -> list[words.Slice]:
        return list(words.slices(pa.array([texts[i] for i in chosen], pa.string())))

    rows, goals = [], []
    halves = [np.arange(i, len(texts), 2) for i in (0, 1)]
    for learn, prove in (halves, halves[::-1]):
        draft = Lexicon(*_telling(cut(learn), toxic[learn]), np.zeros(5))
        rows += [draft.evidence(part) for part in cut(prove)]
        goals.append(toxic[prove])
    table, goal = np.concatenate(rows or [np.zeros((0, 5))]), np.concatenate(goals)
    mixing = np.zeros(5)
    mixing[0] = -3.0
    for _ in range(40 if len(table) else 0):
        p = 1 / (1 + np.exp(-np.clip(table @ mixing, -30, 30)))
        slope = table.T @ (goal - p) - 0.1 * mixing
        step = np.linalg.solve((table * (p * (1 - p))[:, None]).T @ table + 0.1 * np.eye(5), slope)
        mixing += step / max(1, np.linalg.norm(step) / 2)
    return Lexicon(*_telling(cut(np.arange(len(texts))), toxic), mixing)


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, channel: Channel, usable: Column | None = None, bound: int = 6_000
) -> Lexicon:
    """Fit on at most ``bound`` labelled documents (``toxic`` 1 or 0)."""
    sample = labelled_sample(docs, labels, "toxic", usable, bound).orderBy(F.xxhash64("text"), "text").toArrow()
    known: dict[str, str] = {}
    texts = [channel.restore(t or "", known) for t in sample["text"].to_pylist()]
    return fit_lexicon(texts, sample["label"].to_numpy() > 0.5)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, channel: Channel, text: str = "text") -> DataFrame:
    """Adds ``toxicity`` (0 to 1), replacing a column of that name.

    Null, empty and wordless texts hold no evidence and score low; equal texts
    score alike.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found, known = [], {}
        for start in range(0, len(texts), 500):
            column = pa.array([channel.restore(t or "", known) for t in texts.iloc[start : start + 500]], pa.large_string())
            found += [lexicon.score(lexicon.evidence(part)) for part in words.slices(column)]
        return pd.Series(np.concatenate(found) if found else np.zeros(0))

    return docs.withColumn("toxicity", score(F.col(f"`{text}`").cast("string")))
