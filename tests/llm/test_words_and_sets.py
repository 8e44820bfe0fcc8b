import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from tracklake.llm import set_join, words
from tracklake.llm.storage import likely_members
from tracklake.operators.components import connected

PATTERNS = {
    "SPACED": r"[^\x20\x09-\x0D]+",
    "CASED": r"[^\x20\x09-\x0D]+",
    "ALNUM": r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.mark.parametrize("name", PATTERNS)
def test_words_match_their_pattern(name):
    draw = random.Random(3)
    texts = ["", None, " ", "one", " a  b\n", "x" * 3000, *("".join(draw.choice("aBé 9\t\n. ") for _ in range(30)) for _ in range(300))]
    alphabet, seen = getattr(words, name), {}
    for part in words.slices(pa.array(texts), budget=900):
        found = words.split(part, alphabet)
        for i in range(len(part.bounds) - 1):
            text = texts[part.row + i] or ""
            text = text if name == "CASED" else lowered(text)
            expected = re.findall(PATTERNS[name], text)
            hashes = found.hashes[found.first[i] : found.first[i + 1]].tolist()
            assert len(hashes) == len(expected)
            for word, value in zip(expected, hashes):
                assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)


def edited(draw, base, edits):
    text = base.split()
    for _ in range(edits):
        text[draw.randrange(len(text))] = f"new{draw.randrange(10**6)}"
    return " ".join(text)


def brute_components(rows, size, percent):
    sets = {}
    for key, text in rows:
        found = re.findall(PATTERNS["SPACED"], lowered(text or ""))
        sets[key] = {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()
    parent = {key: key for key in sets}

    def root(key):
        while parent[key] != key:
            key = parent[key]
        return key

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                high, low = sorted((root(a), root(b)), reverse=True)
                parent[high] = low
    return {key: (len(sets[key]), root(key)) for key in sets}


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_near_copies_equal_brute_force(spark, size, percent):
    draw = random.Random(size)
    passage = "the passage that many texts share word for word here"
    texts = [None, "", "  \n", "One", "one", "one two", "One TWO", passage, passage.upper(), f"{passage} too", f"so {passage}"]
    for length in (6, 9, 14, 25, 60, 200):
        base = " ".join(f"w{draw.randrange(400)}" for _ in range(length))
        texts += [base, base, *(edited(draw, base, draw.randrange(1, 2 + length // 12)) for _ in range(12)), f"{passage} {base}"]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, node string").repartition(5)
    got = {r[0]: (r[1], r[2]) for r in set_join.near_copies(docs, size=size, percent=percent).collect()}
    assert got == brute_components(rows, size, percent)


def test_near_copies_around_a_text_without_a_key(spark):
    rows = []
    for group in range(12):  # in each group the text without a key has most in common with the others
        base = [f"g{group}w{i}" for i in range(60)]
        rows.append((None, " ".join(base)))
        rows += [(10 * group + i, " ".join([*base[:at], "new", *base[at + 1 :]])) for i, at in enumerate((1, 57, 58))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["component"] for r in set_join.near_copies(docs).where("doc_id is not null").collect()}
    assert got == {key: key // 10 * 10 for key, _ in rows if key is not None}


def test_near_copies_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert set_join.near_copies(docs).count() == 0


def test_linked_sets_share_a_segment_key():
    draw = np.random.default_rng(1)
    for _ in range(400):
        size = int(draw.integers(1, 300))
        grams = np.unique(draw.integers(0, 2**63, size, dtype=np.uint64))
        gone = int(draw.integers(0, max(1, size // 6) + 1))
        added = draw.integers(0, 2**63, int(draw.integers(0, max(1, size // 8) + 1)), dtype=np.uint64)
        other = np.union1d(draw.permutation(grams)[gone:], added)
        common = len(np.intersect1d(grams, other))
        if len(other) and 100 * common >= 80 * (len(grams) + len(other) - common):
            assert np.intersect1d(set_join.segment_keys(grams, 80), set_join.segment_keys(other, 80)).size


def test_buckets_of_the_same_sets_are_kept_once(spark):
    held = {key: (1, 2) for key in range(50)} | {key: (1, 2, 3) for key in range(50, 53)} | {60: (4, 5)}
    shared = spark.createDataFrame([(key, node) for key, nodes in held.items() for node in nodes], "key long, node long").repartition(4)
    got = sorted(tuple(r) for r in set_join._merged(shared).select("node", "held", "keys").collect())
    assert got == [(1, 2, 50), (1, 3, 3), (2, 2, 50), (2, 3, 3), (3, 3, 3), (4, 2, 1), (5, 2, 1)]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 4)]
    found = collections.defaultdict(set)
    for row in connected(spark.createDataFrame(links, "a long, b long")).collect():
        found[row["component"]].add(row["node"])
    assert found == {0: set(range(41)), 100: set(range(100, 140))}


def test_no_member_is_lost_in_the_bitmap(spark):
    rows = spark.range(20_000).select("id", F.lit("text").alias("_text"))
    members = spark.range(0, 20_000, 400).withColumnRenamed("id", "member")
    found = likely_members(rows, F.xxhash64("id"), members, F.xxhash64("member"), bits=16)
    ids = {r["id"] for r in found.collect()}
    assert found.columns == rows.columns
    assert ids >= set(range(0, 20_000, 400)) and len(ids) < 200
