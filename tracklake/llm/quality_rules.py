"""Quality rules: word statistics, and a conditional random field that labels lines.

The field labels each line of a text as content or boilerplate from the line's
measures and its neighbours' labels. A text whose words mostly lie in
boilerplate lines is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm import words
from tracklake.llm.lines import MEASURES, Lines, labelled_sample, measure

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_FIELDS = "n_words word_chars n_symbols n_dup_lines n_repeat_words".split()


@dataclass(frozen=True)
class LineField:
    """A two-label linear chain: state 1 is boilerplate.

    ``emission`` scores a line as boilerplate against content; ``change[i, j]`` scores
    label ``j`` after label ``i``.
    """

    emission: np.ndarray
    change: np.ndarray

    def boilerplate(self, lines: Lines) -> np.ndarray:
        """The likeliest labelling of all lines (Viterbi), for many texts side by side."""
        score = lines.measures @ self.emission
        counts = np.diff(lines.first)
        order = np.argsort(-counts, kind="stable")
        order = order[counts[order] > 0]
        labels, came = np.zeros(len(score), bool), np.zeros((len(score), 2), np.int8)
        if not len(order):
            return labels
        starts, lengths = lines.first[:-1][order], counts[order]
        best = np.stack((np.zeros(len(order)), score[starts]), axis=1)
        for step in range(1, int(lengths[0])):
            live = int(np.searchsorted(-lengths, -step))  # texts with more than `step` lines
            ways = best[:live, :, None] + self.change
            came[starts[:live] + step] = ways.argmax(1)
            best[:live] = ways.max(1)
            best[:live, 1] += score[starts[:live] + step]
        state = best.argmax(1)
        for step in range(int(lengths[0]) - 1, -1, -1):
            live = int(np.searchsorted(-lengths, -step))
            at = starts[:live] + step
            labels[at] = state[:live] == 1
            state[:live] = came[at, state[:live]]
        return labels


def fit_field(
    texts: list[tuple[np.ndarray, np.ndarray]], steps: int = 200, penalty: float = 1e-5, start: np.ndarray | None = None
) -> LineField:
    """Maximum likelihood for labelled line sequences (measures, boilerplate) by gradient ascent.

    Forward and backward sums give the expected labels and label changes. ``start``
    is a first guess of the emission weights.
    """
    emission, change = np.zeros(len(MEASURES)) if start is None else start.copy(), np.zeros((2, 2))
    texts = [(x, y.astype(int)) for x, y in texts if len(x)]
    if not texts:
        return LineField(emission - 1, change)
    longest, n = max(len(x) for x, _ in texts), len(texts)
    table, there = np.zeros((n, longest, len(MEASURES))), np.zeros((n, longest), bool)
    seen_change, seen = np.zeros((2, 2)), np.zeros(len(MEASURES))
    for i, (x, y) in enumerate(texts):
        table[i, : len(x)], there[i, : len(x)] = x, True
        seen += x[y == 1].sum(0)
        np.add.at(seen_change, (y[:-1], y[1:]), 1)
    total = there.sum()
    speed = [np.zeros(len(MEASURES)), np.zeros((2, 2))]
    for _ in range(steps):
        score = np.stack((np.zeros((n, longest)), table @ emission), axis=2)
        forward, backward = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            forward[:, t] += np.logaddexp.reduce(forward[:, t - 1, :, None] + change, axis=1)
        for t in range(longest - 2, -1, -1):
            ahead = np.logaddexp.reduce(change + (score[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where(there[:, t + 1, None], ahead, 0)
        whole = np.logaddexp.reduce(forward + backward, axis=2)
        share = np.exp(forward[..., 1] + backward[..., 1] - whole) * there
        pair = np.exp(forward[:, :-1, :, None] + change + (score + backward)[:, 1:, None, :] - whole[:, 1:, None, None])
        slopes = (
            (seen - np.einsum("nt,ntk->k", share, table)) / total - penalty * emission,
            (seen_change - (pair * there[:, 1:, None, None]).sum((0, 1))) / total - penalty * change,
        )
        speed = [0.9 * v + s for v, s in zip(speed, slopes)]
        emission, change = emission + speed[0], change + speed[1]
    return LineField(emission, change)


def fit_lines(texts: list[tuple[np.ndarray, bool]], penalty: float = 1e-5) -> np.ndarray:
    """Weights that tell single lines of bad texts from those of good ones (logistic, by Newton's method).

    Every text counts alike, however many lines it has, and so do both kinds.
    """
    kinds = np.array([bad for _, bad in texts], bool)
    shares = np.where(kinds, 1 / max(1, kinds.sum()), 1 / max(1, (~kinds).sum())) / 2
    table = np.concatenate([x for x, _ in texts])
    goal = np.repeat(kinds, [len(x) for x, _ in texts])
    weight = np.repeat(shares / [len(x) for x, _ in texts], [len(x) for x, _ in texts])
    found = np.zeros(table.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(table @ found, -30, 30)))
        bend = (table * (weight * p * (1 - p))[:, None]).T @ table + penalty * np.eye(len(found))
        step = np.linalg.solve(bend, table.T @ (weight * (goal - p)) - penalty * found)
        found += step / max(1, np.linalg.norm(step) / 5)
    return found


def label_lines(texts: list[tuple[np.ndarray, bool]], rounds: int = 1) -> LineField:
    """Learn to label lines from texts (measures of their lines, whether the text is bad).

    A text's label says little about any one of its lines. So single lines are judged
    first: boilerplate is what bad texts have and good ones lack. The chain is then
    fitted to texts whose lines have labels of their own, which each further round revises.
    """
    texts = [(x, bad) for x, bad in texts if len(x)]
    if len({bool(bad) for _, bad in texts}) < 2:
        return fit_field([(x, np.full(len(x), bad)) for x, bad in texts])
    emission = fit_lines(texts)
    labels = [x @ emission > 0 for x, _ in texts]
    for _ in range(rounds):
        field = fit_field([(x, y) for (x, _), y in zip(texts, labels)], start=emission)
        labels = [field.boilerplate(Lines(x, np.ones(len(x), int), np.array([0, len(x)]))) for x, _ in texts]
    return field


def learn_field(
    docs: DataFrame, labels: DataFrame, usable: Column | None = None, bound: int = 1_500, most_lines: int = 32
) -> LineField:
    """Learn line labels from document labels on at most ``bound`` documents (see ``label_lines``).

    Longer documents give their lines as several sequences of ``most_lines``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for part in words.slices(batch.column(0)):
                lines = measure(part)
                rows += [lines.measures[a:b].ravel() for a, b in zip(lines.first[:-1], lines.first[1:])]
            yield pa.record_batch([batch.column(1), pa.array(rows, pa.list_(pa.float64()))], ["label", "lines"])

    sample = labelled_sample(docs, labels, "quality", usable, bound).mapInArrow(read, "label double, lines array<double>").toArrow()
    texts = []
    for label, flat in zip(sample["label"].to_pylist(), sample["lines"]):
        table = flat.values.to_numpy().reshape(-1, len(MEASURES))
        texts += [(table[i : i + most_lines], label < 0.5) for i in range(0, len(table), most_lines)]
    return label_lines(texts)


def word_statistics(part: words.Slice) -> np.ndarray:
    """A row for each text with its numbers of words, characters in words, symbols, repeated lines and repeated words.

    Repeated lines have a word and equal an earlier line of the text. Repeated words
    lie in runs of five words that occur twice or more in it.
    """
    found, lines = words.split(part, words.CASED), words.split(part, words.LINES)
    opens = np.append(0, np.cumsum((part.data & 0xC0) != 0x80))
    inside = np.append(0, np.cumsum(opens[found.ends] - opens[found.starts]))
    symbols = np.append(0, np.cumsum(_SYMBOLS[part.data], dtype=np.int64))
    worded = np.searchsorted(found.starts, lines.starts) < np.searchsorted(found.starts, lines.ends)
    rows = np.zeros((len(found.first) - 1, 5), np.int64)
    rows[:, 0] = np.diff(found.first)
    rows[:, 1] = np.diff(inside[found.first])
    rows[:, 2] = np.diff(symbols[part.bounds])
    for i in np.flatnonzero(np.diff(lines.first) > 1).tolist():
        own = slice(lines.first[i], lines.first[i + 1])
        held = lines.hashes[own][worded[own]]
        rows[i, 3] = len(held) - len(np.unique(held))
    for i in np.flatnonzero(rows[:, 0] > 5).tolist():
        windows = words.runs(found.hashes[found.first[i] : found.first[i + 1]], 5)
        order = np.argsort(windows)
        equal = windows[order[1:]] == windows[order[:-1]]
        if equal.any():
            twice = np.zeros(len(windows), bool)
            twice[order[1:][equal]] = twice[order[:-1][equal]] = True
            edge = np.zeros(len(windows) + 5, np.int64)
            edge[:-5] += twice
            edge[5:] -= twice
            rows[i, 4] = np.count_nonzero(np.cumsum(edge))
    return rows


def apply_rules(docs: DataFrame, field: LineField, text: str = "text", least_content: float = 0.5) -> DataFrame:
    """Word statistics and verdict for every document.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``content_share`` (of words, in lines labelled as content), ``base_failed`` (under
    ten words, or over a fifth of them repeated) and ``kept``, replacing columns
    of these names. Null, empty and wordless texts fail; equal texts are judged alike.
    """
    kind = pa.struct([*[(f, pa.int64()) for f in _FIELDS], ("content_share", pa.float64())])
    columns = [c for c in docs.columns if c not in (*_FIELDS, "content_share", "base_failed", "kept")]
    source = columns.index(text)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, shares = [np.zeros((0, 5), np.int64)], [np.zeros(0)]
            for part in words.slices(batch.column(source)):
                counts.append(word_statistics(part))
                lines = measure(part)
                content = np.append(0, np.cumsum(lines.n_words * ~field.boilerplate(lines)))
                shares.append(np.diff(content[lines.first]) / np.maximum(counts[-1][:, 0], 1))
            table = np.concatenate(counts)
            new = [*[pa.array(table[:, i]) for i in range(5)], pa.array(np.concatenate(shares))]
            yield pa.record_batch([*batch.columns, *new], [*columns, *[f.name for f in kind]])

    schema = ", ".join(
        [*[f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns], *[f"{f} long" for f in _FIELDS], "content_share double"]
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        docs.select(*[F.col(f"`{c}`") for c in columns])
        .mapInArrow(judge, schema)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("content_share") >= least_content))
    )
