import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tracklake.llm import (
    license_scan, main_text, phrase_index, quality_rank, quality_rules, sharding, toxicity, url_terms, words,
)


def test_shards_are_contiguous_and_balanced(spark):
    draw = random.Random(5)
    rows = [(7 if i % 3 else i, draw.choice([None, 0, 10, 500]), "x") for i in range(4000)]
    docs = spark.createDataFrame(rows, "id long, n long, shard string").repartition(7)
    placed = sharding.balanced_shards(docs, ["id"], F.col("n"), shards=6).orderBy("shard", "slot").collect()
    assert len(placed) == len(rows)
    assert [r["id"] for r in placed] == sorted(r[0] for r in rows)
    total = sum(r[1] or 0 for r in rows)
    for shard in range(6):
        own = [r for r in placed if r["shard"] == shard]
        assert [r["slot"] for r in own] == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / 6) <= 500
    assert sharding.balanced_shards(docs.limit(0), ["id"], F.col("n"), shards=6).count() == 0


@pytest.mark.parametrize(
    "url, verdict",
    [
        ("http://casino.example.org/", "block"),
        ("http://casinos.example.org/", "allow"),
        ("http://free.example.org/bets", "block"),
        ("http://free.example.org/free", "allow"),
        ("http://a.example.org/%63asino", "block"),
        ("http://sub.good.example/casino", "allow"),
        ("http://notgood.example/casino", "block"),
        ("no address", "allow"),
        (None, "allow"),
    ],
)
def test_url_verdicts(spark, url, verdict):
    pages = spark.createDataFrame([(url, 1)], "url string, host long")
    judged = url_terms.judge_urls(pages, rules={"good.example/": "allow"}).collect()
    assert [r["verdict"] for r in judged] == [verdict]


def test_license_places_and_wrapped_notices(spark):
    mit = "Intro.\nPermission is hereby granted, free of charge, to any person\nobtaining a copy of this software and associated documentation files."
    texts = {1: "Under the MIT License. The mit\nlicense!", 2: mit, 3: None, 4: "a license for mit", 5: "cc", 6: "by cc by"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: r for r in license_scan.scan_licenses(docs).collect()}
    assert (got[1]["n_base"], got[1]["first_word"], got[1]["last_word"], got[1]["labels"]) == (2, 2, 5, "mit")
    assert (got[2]["base_labels"], got[2]["labels"]) == ("", "mit") and got[2]["score"] >= 0.8
    assert [(got[i]["n_base"], got[i]["labels"], got[i]["score"]) for i in (3, 4, 5)] == [(0, "", 0.0)] * 3
    assert (got[6]["first_word"], got[6]["base_labels"]) == (1, "cc-by")
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


def test_notices_wrapped_by_windows_line_ends_stay_whole(spark):
    lines = ["Intro.", "Permission is hereby granted, free of charge, to any person", "obtaining a copy of this software", "and associated documentation files."]
    texts = ["\r\n".join(lines), "\r\n\r\n".join(lines), "\n".join(lines)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in license_scan.scan_licenses(docs).collect()}
    assert got == {0: "mit", 1: "", 2: "mit"}


def test_item_phrases_equal_brute_force(spark):
    draw = random.Random(9)
    common = [f"c{i}" for i in range(12)]
    items = {f"i{k}": " ".join(draw.choice(common) if draw.random() < 0.7 else f"r{draw.randrange(99)}" for _ in range(n))
             for k, n in enumerate([1, 2, 4, 9, 10, 11, 25, 40, 40])}
    items |= {"none": "...", "null": None, "twin": items["i7"]}
    texts = [None, "", "c1"]
    for _ in range(150):
        text = [draw.choice(common) for _ in range(draw.randrange(1, 60))]
        source = (items[draw.choice(sorted(items))] or "").split()
        start = draw.randrange(max(1, len(source)))
        text[draw.randrange(len(text)) :] = source[start : start + draw.randrange(1, 30)] + text[:5]
        texts.append(" ".join(text).upper())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame(list(items.items()), "item_id string, text string")
    got = phrase_index.mark_contaminated(*phrase_index.find_items(docs, table))
    windows = {}
    for key, text in items.items():
        found = re.findall("[a-z0-9]+", text or "")
        windows[key] = {tuple(found[i : i + 10]) for i in range(max(1, len(found) - 9))} if found else set()
    for row in got.collect():
        found = re.findall("[a-z0-9]+", (texts[row["doc"]] or "").lower())
        hit, named = set(), set()
        for key, held in windows.items():
            for n in {len(w) for w in held}:
                for i in range(len(found) - n + 1):
                    if tuple(found[i : i + n]) in held:
                        hit.update(range(i, i + n))
                        named.add(key)
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(found), len(hit), sorted(named))


def test_near_phrases_bridge_an_inserted_word(spark):
    item = " ".join(f"w{i}" for i in range(14))
    docs = spark.createDataFrame([(1, item.replace("w7", "extra w7"))], "doc_id long, text string")
    _, matches = phrase_index.find_items(docs, spark.createDataFrame([("a", item)], "item_id string, text string"))
    assert [(r["kind"], r["start"], r["length"]) for r in matches.collect()] == [("near", 0, 15)]


def test_main_text_keeps_the_article_only():
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><a href=x>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>Head &amp; line</h1><p>First <b>para</b>graph.<p class=ad>Buy
    <p>Second.</p><div class="comments"><div>Nice</div></div></article><footer>End</footer></body></html>"""
    assert main_text.main_text(page) == "Head & line First paragraph. Second."
    prose = "Running text that goes on for quite a while, as articles do, and has no links in it at all."
    loose = f"<div id=menu>Menu</div><div>{prose}</div><div>Short.</div><aside>Side</aside><div><a href=x>More</a></div>"
    assert main_text.main_text(loose) == f"{prose} Short."
    assert [main_text.main_text(p) for p in (None, "", "<nav>x", "<p")] == [""] * 4


def test_main_text_is_chosen_by_surges_on_every_page():
    prose = "Running text that goes on for quite a while, as articles do, and has no links in it at all."
    teaser = "<article><h2>Next</h2></article>"
    assert main_text.main_text(f"<body><div><p>{prose}</p><p>{prose}</p></div>{teaser}</body>") == f"{prose} {prose}"
    advert = "<div class=ad>Buy this</div>"
    assert main_text.main_text(f"<div><p>{prose}</p>{advert}<p>The end.</p></div><div>Imprint</div>") == f"{prose} The end."
    assert main_text.main_text(f"<p>{prose}</p>{advert}<div>Then.</div>{advert}<p>{prose}</p>") == f"{prose} Then. {prose}"
    assert main_text.main_text(f"<div class=ad>{prose}</div><article><p>Brief.</p></article>") == "Brief."


@pytest.mark.parametrize("wrapper", ['div class="content has-sidebar"', "div class=no-sidebar", "section id=social-story", "form action=x"])
def test_elements_around_the_whole_page_are_kept(wrapper):
    prose = "Running text that goes on for quite a while, as articles do, and has no links in it at all."
    close = f"</{wrapper.split()[0]}>"
    menu, side = "<nav>Menu</nav>", "<div class=sidebar>Side</div>"
    for story in (f"<article><p>{prose}</p></article>", f"<div><p>{prose}</p></div>"):
        assert main_text.main_text(f"<body><{wrapper}>{menu}{story}{side}{close}</body>") == prose
    talk = f"<div class=comments><p>{prose}</p><p>{prose}</p></div>"
    assert main_text.main_text(f"<body><article><p>{prose}</p></article>{talk}</body>") == prose


def test_word_statistics_of_odd_texts():
    texts = [None, "", "é é", "a\na\n\n \n \na", "x y z u v x y z u v", "a b c d e " * 3]
    (part,) = words.slices(pa.array(texts))
    assert quality_rules.word_statistics(part).tolist() == [
        [0] * 5, [0] * 5, [2, 2, 0, 0, 0], [3, 3, 0, 2, 0], [10, 10, 0, 0, 10], [15, 15, 0, 0, 15],
    ]


def test_viterbi_labels_equal_the_best_of_all_labellings():
    draw = np.random.default_rng(4)
    field = quality_rules.LineField(draw.normal(size=3), draw.normal(size=(2, 2)))
    counts = [0, 1, 5, 3, 0, 7]
    lines = quality_rules.Lines(draw.normal(size=(16, 3)), np.ones(16), np.cumsum([0, *counts]))
    got = field.boilerplate(lines)
    for first, last in zip(lines.first[:-1], lines.first[1:]):
        score, n = lines.measures[first:last] @ field.emission, last - first
        ways = [[w >> i & 1 for i in range(n)] for w in range(2**n)]
        best = max(ways, key=lambda y: sum(s for s, b in zip(score, y) if b) + sum(field.change[a, b] for a, b in zip(y, y[1:])))
        assert got[first:last].tolist() == [bool(b) for b in best]


def test_learnt_models_separate_held_out_documents(spark, tiny):
    docs, labels = spark.read.parquet(f"{tiny}/../sf0.01/documents.parquet"), spark.read.parquet(f"{tiny}/../sf0.01/labels.parquet")
    held_out = F.col("doc_id") % 3 == 1
    ranking = quality_rank.learn_ranking(docs, labels, ~held_out)
    channel = toxicity.channel_from(toxicity.count_letters(docs))
    lexicon = toxicity.learn_lexicon(docs, labels, channel, ~held_out)
    scored = toxicity.score_toxicity(quality_rank.score_quality(docs, ranking), lexicon, channel)
    rows = scored.join(labels, "doc_id").where(held_out).collect()
    assert np.mean([(r["quality_score"] >= 0.5) == (r["quality"] == 1) for r in rows]) > 0.95
    assert np.mean([(r["toxicity"] >= 0.3) == (r["toxic"] == 1) for r in rows]) > 0.85


def test_ranking_learns_from_every_labelled_document(spark):
    draw = np.random.default_rng(3)
    bad = draw.random(12_000) < 0.3
    texts = [" ".join(("#" if draw.random() < (0.6 if b else 0.2) else "") + "w" * draw.integers(1, 9) for _ in range(12)) for b in bad]
    rows = [(i, text, int(not b)) for i, (text, b) in enumerate(zip(texts, bad))]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    ranking = quality_rank.learn_ranking(table.drop("quality"), table.drop("text"))
    measures = np.concatenate([quality_rank.document_measures(part) for part in words.slices(pa.array(texts))])
    scores = measures @ ranking.weights
    # As many documents lie below the cut as are bad, apart from equal scores at the cut.
    assert abs(ranking.cut - np.sort(scores)[bad.sum() - 1 : bad.sum() + 1].mean()) < 1e-9
    # At the best weights the mean slope over all pairs balances the penalty.
    wrong = 1 / (1 + np.exp(scores[~bad][:, None] - scores[bad]))
    slope = (wrong.sum(axis=1) @ measures[~bad] - wrong.sum(axis=0) @ measures[bad]) / wrong.size
    assert np.abs(slope - 1e-3 * ranking.weights).max() < 2e-4


def test_disguised_words_are_restored(spark):
    # Made-up text that teaches the letter model a few rude words.
    docs = spark.createDataFrame([("the idiot and the moron took the trash out " * 50,)], "text string")
    channel = toxicity.channel_from(toxicity.count_letters(docs))
    for hidden, plain in {"1d10t": "idiot", "i d i o t": "idiot", "idiooot": "idiot", "m0r0n": "moron"}.items():
        assert channel.restore(hidden).endswith(f" {plain}")
    assert channel.restore("a plain text, 12 words") == "a plain text, 12 words"


def test_disguises_at_any_place_of_a_word_are_restored(spark):
    # Made-up rude words and disguises of them.
    docs = spark.createDataFrame([("the stupid idiot is scum and scum is trash said the asshole you ass " * 50,)], "text string")
    channel = toxicity.channel_from(toxicity.count_letters(docs))
    hidden = {
        "1diot": "idiot", "$tupid": "stupid", "5cum": "scum", "7rash": "trash", "@sshole": "asshole", "a$$": "ass", "scu*": "scum",
        "i d 1 0 t": "idiot", "i  d  i  o  t": "idiot", "a s s": "ass", "(1diot!)": "idiot", "a i d i o t": "idiot",
    }
    for word, plain in hidden.items():
        assert plain in channel.restore(f"you {word} .").split(), word
    assert channel.restore("rows 1 2 3 of 12") == "rows 1 2 3 of 12"


def test_models_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "some words")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    ranking, field = quality_rank.learn_ranking(docs, labels), quality_rules.learn_field(docs, labels)
    channel = toxicity.channel_from(toxicity.count_letters(docs))
    lexicon = toxicity.learn_lexicon(docs, labels, channel)
    assert all(r["quality_score"] > 0.5 for r in quality_rank.score_quality(docs, ranking).collect())
    assert [r["kept"] for r in quality_rules.apply_rules(docs, field).collect()] == [False] * 3
    assert all(r["toxicity"] < 0.3 for r in toxicity.score_toxicity(docs, lexicon, channel).collect())


def test_packed_pieces_cover_every_token(spark):
    import os

    from tokenizers import Tokenizer

    from tracklake.llm import packing

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = Tokenizer.from_file(path)
    draw = random.Random(2)
    texts = [None, "", "İ ΑΣ é", "<x> 12", *(" ".join(draw.choice(["stone", "river", "Über", "a,b"]) for _ in range(draw.randrange(200))) for _ in range(80))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack_documents(docs, path, window=64, pool=16).orderBy("doc_id", "start").collect()
    for key, text in enumerate(texts):
        ids, at = [*model.encode(text or "", add_special_tokens=False).ids, 1], 0
        for r in (r for r in rows if r["doc_id"] == key):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            at += r["length"]
            assert r["ids_crc32"] == zlib.crc32(np.array(ids[r["start"] : at], "<u4").tobytes())
        assert at == len(ids)
    windows = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == windows.get(r["sequence_id"], 0)
        windows[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(windows.values()) == 64 and sum(n < 64 for n in windows.values()) <= 8


def test_windows_are_filled_by_the_nearest_of_all_texts():
    from tracklake.llm import packing

    # Two subjects in turn, 3,000 short texts each: every window has room for a hundred of one subject.
    draw = np.random.default_rng(3)
    pool = [np.append(draw.choice(40, 19, replace=False) + 100 * (i % 2), 99).astype("<u4") for i in range(6000)]
    held = np.bincount(np.concatenate([np.unique(ids) for ids in pool]))
    windows = []
    for i, _, _, fresh in packing.fill_windows(pool, 2000, packing.Frequencies(held, len(pool), 20.0)):
        if fresh:
            windows.append([])
        windows[-1].append(i)
    assert sorted(i for w in windows for i in w) == list(range(6000))
    assert [len({i % 2 for i in w}) for w in windows] == [1] * 60
