import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from tracklake.llm import license_scan, main_text, quality_rules, toxicity, words
from tracklake.llm.lines import measure

PROSE = "The river runs slowly past the old stone mill and over the fields."
JUNK = "$$$ CLICK >>> BUY NOW <<< ### 50% OFF ### $$$"


def test_lines_of_one_text_get_labels_of_their_own(spark):
    # Made-up documents: bad ones mix junk with prose, good ones are all prose.
    picks = random.Random(2)
    line = lambda text: " ".join(picks.sample(text.split(), len(text.split())))
    good = ["\n".join(line(PROSE) for _ in range(picks.randint(1, 9))) for _ in range(80)]
    bad = ["\n".join(line(JUNK if picks.random() < 0.7 else PROSE) for _ in range(picks.randint(2, 9))) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = docs.selectExpr("doc_id", f"int(doc_id < {len(good)}) AS quality")
    field = quality_rules.learn_field(docs, labels)
    mixed = "\n".join([PROSE, line(PROSE), line(PROSE), line(PROSE), JUNK, line(JUNK)])
    (part,) = words.slices(pa.array([mixed]))
    assert field.boilerplate(measure(part)).tolist() == [False] * 4 + [True] * 2
    judged = quality_rules.apply_rules(spark.createDataFrame([(1, mixed), (2, PROSE), (3, f"{JUNK}\n{JUNK} 2\n{PROSE[:20]}")], "doc_id long, text string"), field)
    found = {r["doc_id"]: r for r in judged.collect()}
    assert 0.5 < found[1]["content_share"] < 1 and found[1]["kept"]
    assert found[2]["content_share"] == 1 and found[2]["kept"] and not found[3]["kept"]


@pytest.mark.parametrize("text, labels", [
    ("Licensed under the Mozilla Public License, Version 2.0", "mpl"),
    ("Licensed under the Example Public License, Version 2.0", ""),
    ("Licensed under CC BY 4.0", "cc-by"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "cc-by-sa"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by"),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License", "lgpl"),
    ("the version that was licensed " + "with many other words between them " * 9 + "under 2 different names and 0 costs to apache pilots with a license", ""),
])
def test_notices_get_only_their_own_license(spark, text, labels):
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    assert {r["doc_id"]: r["labels"] for r in license_scan.scan_licenses(docs).collect()} == {1: labels, 2: ""}


def test_join_equals_comparing_every_stretch(spark):
    picks = random.Random(8)
    templates = (("one", "a b c d e", "", ""), ("two", "a b c x y z", "x", "e"), ("three", "d e d f", "d", "a"))
    texts = ["".join(picks.choice("abcdefxyzqr") + picks.choice([" "] * 14 + [".\n"]) for _ in range(picks.randint(0, 60))) for _ in range(300)]
    expected = []
    for text in texts:
        found = {}
        for block in re.split(r"(?<=\.)\n", text):
            block = re.findall("[a-z]+", block)
            for label, template, naming, other in templates:
                reach, held = len(template.split()) * 3 // 2, set(template.split())
                for i in range(max(1, len(block) - reach + 1)):
                    stretch = set(block[i : i + reach])
                    share = len(stretch & held) / len(held)
                    if share >= 0.75 and stretch >= set(naming.split()) and not stretch & set(other.split()):
                        found[label] = max(share, found.get(label, 0))
        expected.append((",".join(sorted(found)), max(found.values(), default=0.0)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    scanned = license_scan.scan_licenses(docs, phrases={}, templates=templates, threshold=0.75).orderBy("doc_id").collect()
    assert [(r["labels"], r["score"]) for r in scanned] == expected
    assert len({labels for labels, _ in expected}) > 4


@pytest.mark.parametrize("broken", ["<a ", "<script ", "<!x ", '<p "', "<!-- ", "</x ", "<div><section></main>"])
def test_broken_pages_take_time_in_proportion(broken):
    html = "<article><p>" + "The story goes on. " * 20 + "</p></article>" + broken * (1_000_000 // len(broken))
    start = time.monotonic()
    lines = main_text.lines_of(html, 3)
    assert any(text.startswith("The story goes on.") for text, *_ in lines)
    assert time.monotonic() - start < 20


def test_long_spaced_runs_take_time_in_proportion():
    channel = toxicity.channel_from(np.ones((27, 27)))
    start = time.monotonic()
    assert len(channel.restore("a b 1 d " * 125_000)) > 1_000_000
    assert time.monotonic() - start < 40
