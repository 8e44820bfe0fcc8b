"""License notices found by an exact set-similarity join of text blocks with notice templates.

A block is the text up to a line end that also ends a sentence, so notices
wrapped over several lines stay whole. A block matches a template when some stretch
of it, half as long again as the template, holds at least the threshold's share of the
template's distinct words, those that name the license, and none that name another.
Words are ordered by their frequency in the whole corpus, rarest first: a matching
block must hold one of a template's first words (prefix filter), enough words
in all (length filter), and enough after its first common word (positional
filter). Only blocks that pass are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm import words

#: Phrases whose words name a license, wherever they stand consecutively.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Sentences of public license notices: the license, the sentence, words it can't do without, words of other licenses.
TEMPLATES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "", ""),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "", ""),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "", ""),
    ("apache", "Licensed under the Apache License, Version 2.0", "apache", ""),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License", "gnu", "lesser affero"),
    ("lgpl", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License", "gnu lesser", ""),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License", "gnu affero", ""),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License", "mozilla", ""),
    ("mpl", "Licensed under the Mozilla Public License, Version 2.0", "mozilla", ""),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc nc", "sa nd"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc sa", "nc"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "noncommercial", "sharealike noderivatives"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "sharealike", "noncommercial"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", "attribution", "noncommercial sharealike noderivatives"),
    ("public-domain", "This is free and unencumbered software released into the public domain", "", ""),
)


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the words of one text, as the scan sees them."""
    (part,) = words.slices(pa.array([text]))
    return words.split(part, words.ALNUM).hashes


def template_word_counts(docs: DataFrame, text: str, vocabulary: np.ndarray) -> np.ndarray:
    """How often each of the sorted hashes in ``vocabulary`` occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for part in words.slices(batch.column(0)):
                found = words.split(part, words.ALNUM).hashes
                at = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
                total += np.bincount(at[vocabulary[at] == found], minlength=len(vocabulary))
        yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["word", "n"])

    counted = docs.select(F.col(f"`{text}`").cast("string")).mapInArrow(count, "word long, n long")
    total = np.zeros(len(vocabulary), np.int64)
    for row in counted.groupBy("word").agg(F.sum("n").alias("n")).collect():
        total[row["word"]] = row["n"]
    return total


@dataclass(frozen=True)
class Template:
    """Distinct words of a notice, rarest in the corpus first, and how many a stretch of ``reach`` words must hold.

    It must also hold all of ``naming`` and none of ``other``.
    """

    label: str
    words: np.ndarray
    needed: int
    reach: int
    naming: np.ndarray
    other: np.ndarray

    def best_share(self, block: np.ndarray) -> float:
        """The greatest share of the words in any stretch of a block that matches; 0 if none does."""
        starts = max(1, len(block) - self.reach + 1)

        def held(word: int) -> np.ndarray:
            """Which stretches hold a word."""
            at = np.flatnonzero(block == word)
            edge = np.zeros(starts + 1, np.int64)
            np.add.at(edge, np.clip(at - self.reach + 1, 0, starts), 1)
            np.add.at(edge, np.minimum(at + 1, starts), -1)
            return np.cumsum(edge[:-1]) > 0

        count = np.zeros(starts, np.int64)
        for word in self.words:
            count += held(word)
        for word in self.naming:
            count[~held(word)] = 0
        for word in self.other:
            count[held(word)] = 0
        best = int(count.max())
        return best / len(self.words) if best >= self.needed else 0.0


@dataclass(frozen=True)
class TemplateIndex:
    """Templates by the words of their prefixes."""

    templates: list[Template]
    prefix: np.ndarray
    entries: dict[int, list[tuple[int, int]]]


def index_templates(templates, threshold: float, vocabulary: np.ndarray, counts: np.ndarray) -> TemplateIndex:
    built, entries = [], {}
    for label, text, naming, other in templates:
        spoken = word_hashes(text)
        held = np.unique(spoken)
        held = held[np.lexsort((held, counts[np.searchsorted(vocabulary, held)]))]
        needed = max(1, int(np.ceil(threshold * len(held) - 1e-9)))
        for place, word in enumerate(held[: len(held) - needed + 1]):
            entries.setdefault(int(word), []).append((len(built), place))
        built.append(Template(label, held, needed, len(spoken) * 3 // 2, word_hashes(naming), word_hashes(other)))
    return TemplateIndex(built, np.array(sorted(entries), np.uint64), entries)


def match_block(block: np.ndarray, index: TemplateIndex) -> dict[str, float]:
    """Containment of each matching template's words in a block, the best for each license."""
    held = np.unique(block)
    seen, matches = set(), {}
    for word in held[np.isin(held, index.prefix)].tolist():
        for number, place in index.entries[word]:
            template = index.templates[number]
            # Words before ``place`` may be common too, but then an earlier entry covers the pair.
            if number in seen or len(held) < template.needed:
                continue
            if place and np.isin(template.words[:place], held).any():
                continue
            seen.add(number)
            if len(template.words) - place < template.needed:
                continue
            common = int(np.isin(template.words[place:], held, assume_unique=True).sum())
            if common >= template.needed and (share := template.best_share(block)):
                matches[template.label] = max(share, matches.get(template.label, 0.0))
    return matches


def phrase_places(found: words.Words, phrase: np.ndarray) -> np.ndarray:
    """Indices of the words at which ``phrase`` stands within one text."""
    at = np.flatnonzero(found.hashes[: max(0, len(found.hashes) - len(phrase) + 1)] == phrase[0])
    for i in range(1, len(phrase)):
        at = at[found.hashes[at + i] == phrase[i]]
    text = np.searchsorted(found.first, at, "right")
    return at[at + len(phrase) <= found.first[np.minimum(text, len(found.first) - 1)]]


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    phrases: dict[str, str] | None = None,
    templates: tuple[tuple[str, str, str, str], ...] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Licenses named in every text, by phrase and by notice template.

    Adds ``n_words``, ``n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (smallest and largest place, null without any),
    ``base_labels`` and ``labels`` (sorted, joined by commas; the second also has
    the templates' licenses) and ``score`` (1 with a phrase, else the best
    template containment, 0 without a match), replacing columns of these names.
    Null, empty and wordless texts have no places, no labels and score 0.
    Repeated rows are judged alike.
    """
    phrases = PHRASES if phrases is None else phrases
    known = [(word_hashes(p), label) for p, label in phrases.items()]
    vocabulary = np.unique(np.concatenate([word_hashes(t) for _, t, _, _ in templates] or [np.zeros(0, np.uint64)]))
    counts = template_word_counts(docs, text, vocabulary) if len(vocabulary) else np.zeros(0, np.int64)
    index = index_templates(templates, threshold, vocabulary, counts)
    added = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kept = [c for c in docs.columns if c not in added]
    source = kept.index(text)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for part in words.slices(batch.column(source)):
                found = words.split(part, words.ALNUM)
                places = [(at, label) for phrase, label in known for at in phrase_places(found, phrase).tolist()]
                hits: dict[int, list[tuple[int, str]]] = {}
                for at, label in places:
                    row = int(np.searchsorted(found.first, at, "right")) - 1
                    hits.setdefault(row, []).append((at - int(found.first[row]), label))
                matches: dict[int, dict[str, float]] = {}
                for row, block in blocks_with(part, found, index.prefix):
                    for label, share in match_block(block, index).items():
                        best = matches.setdefault(row, {})
                        best[label] = max(share, best.get(label, 0.0))
                for row, n in enumerate(np.diff(found.first).tolist()):
                    base, more = hits.get(row, ()), matches.get(row, {})
                    starts, labels = [at for at, _ in base], {label for _, label in base}
                    rows.append((n, len(base), min(starts, default=None), max(starts, default=None),
                                 ",".join(sorted(labels)), ",".join(sorted(labels | more.keys())),
                                 1.0 if base else max(more.values(), default=0.0)))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            new = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
            yield pa.record_batch([*batch.columns, *new], [*kept, *added])

    fields = [docs.schema[c].simpleString().split(":", 1)[1] for c in kept]
    kinds = ["long"] * 4 + ["string"] * 2 + ["double"]
    schema = ", ".join(f"`{c}` {k}" for c, k in zip([*kept, *added], [*fields, *kinds]))
    return docs.select(*[F.col(f"`{c}`") for c in kept]).mapInArrow(scan, schema)


_SENTENCE_END = np.isin(np.arange(256), np.frombuffer(b".!?:;\n", np.uint8))


def blocks_with(part: words.Slice, found: words.Words, prefix: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Text number and words of each block that holds a word of ``prefix``."""
    if not len(prefix) or not len(found.hashes):
        return
    at = np.minimum(np.searchsorted(prefix, found.hashes), len(prefix) - 1)
    rare = np.flatnonzero(prefix[at] == found.hashes)
    if not len(rare):
        return
    lines = np.flatnonzero(part.data == 10)
    before = np.maximum(lines - 1, 0)
    if (part.data[before] == 13).any():  # Windows line ends: what stands before the \r counts
        solid = np.flatnonzero(part.data != 13)
        before = solid[np.maximum(np.searchsorted(solid, lines) - 1, 0)]
    lines = lines[_SENTENCE_END[part.data[before]]]
    cuts = np.union1d(lines, part.bounds)
    edges = np.searchsorted(found.starts, cuts)
    for block in np.unique(np.searchsorted(edges, rare, "right")).tolist():
        first, last = int(edges[block - 1]) if block else 0, int(edges[block]) if block < len(edges) else len(found.starts)
        yield int(np.searchsorted(found.first, first, "right")) - 1, found.hashes[first:last]
