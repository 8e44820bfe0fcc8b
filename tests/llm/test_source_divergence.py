import random
import re
from collections import Counter, defaultdict

import pytest

from tracklake.llm import queries, source_divergence


def expected(rows, least, top):
    """The same report from one pass over all rows in exact whole numbers."""
    counts, texts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda letter: letter[0].lower(), term) for term in found]
        counts[lang or "", source or ""].update(terms)
        texts[lang or ""].update(set(terms))
    report = []
    for lang in {lang for lang, _ in counts}:
        kept = [term for term, n in texts[lang].items() if n >= least]
        sources = [source for other, source in counts if other == lang]

        def shares(n):
            total = sum(n[term] for term in kept)
            return {term: 1 + 10**9 * (n[term] + 5) // (total + 5 * len(kept)) for term in kept}

        share = {source: shares(counts[lang, source]) for source in sources}
        usual = shares(sum((counts[lang, source] for source in sources), Counter()))
        for source in sources:
            own = share[source]
            pairs = [(-sum(abs(own[t] - share[other][t]) for t in kept), other.encode()) for other in sources if other != source]
            terms = [(usual[t] - own[t], t.encode()) for t in kept if counts[lang, source][t] and own[t] > usual[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                report += [(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(items, 1)]
    return sorted(report)


@pytest.mark.parametrize("blocks", [(64, 4096), (2, 2), (3, 1)])
def test_equals_a_pass_over_all_rows(spark, blocks):
    picks = random.Random(5)
    words = "É é Ab ab zz q日 x1y the The THE 9 -".split()
    sources = ["hot"] * 8 + [f"s{i}" for i in range(9)] + ["", None]
    texts = [None, ""] + [" ".join(picks.choices(words, k=picks.randint(1, 30))) for _ in range(60)]
    rows = [(picks.choice(["a", "b", "", None]), picks.choice(sources), picks.choice(texts)) for _ in range(300)]
    rows += [("single", "one", "word"), ("wordless", "x", None), ("wordless", "y", "12")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, source string, text string, n int").repartition(5)
    found = source_divergence.compare_sources(
        source_divergence.count_terms(docs), min_texts=5, top_terms=3, source_block=blocks[0], term_block=blocks[1]
    )
    assert sorted(map(tuple, found.collect())) == expected(rows, 5, 3)


def test_counts_beyond_64_bits_stay_exact(spark):
    n = 3 * 10**12
    rows = [("a", "x", None, 0, 0), ("a", "y", None, 0, 0), ("a", "x", "t", n, 40), ("a", "y", "u", 7, 40)]
    counts = spark.createDataFrame(rows, "lang string, source string, term string, n long, texts long")
    found = {(r.source, r.item): r.value for r in source_divergence.compare_sources(counts).where("part = 'pair'").collect()}
    x = [1 + 10**9 * (k + 5) // (n + 10) for k in (n, 0)]
    y = [1 + 10**9 * (k + 5) // 17 for k in (0, 7)]
    assert found == dict.fromkeys([("x", "y"), ("y", "x")], abs(x[0] - y[0]) + abs(x[1] - y[1]))


def test_no_documents_give_no_report(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert source_divergence.compare_sources(source_divergence.count_terms(docs)).count() == 0


def test_query_compares_all_sources(spark, tiny):
    found = queries.source_differences(spark, tiny)
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("lang", "source", "text").collect()
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == expected(docs, 30, 50)
