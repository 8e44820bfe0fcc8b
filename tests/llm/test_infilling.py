import hashlib
import random
import re

from pyspark.sql import functions as F

from tracklake.llm import infilling, queries


def expected(doc, text, fim_percent=50):
    """The same rearrangement, text by text."""
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()
    a, b, form, order = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    a, b = sorted(h % (len(units) + 1) for h in (a, b))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or form % 100 >= fim_percent:
        return doc, len(units), "plain", None, None, text
    if order % 100 < 80:
        return doc, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_the_plain_version_and_can_be_undone(spark):
    picks, pieces = random.Random(3), ["a", "Bc", "é", "日本", "<", "P>", "<S", "👍", "\x00", " ", "  ", "\n", "\t\r\n", "\x0b", "\x85", " ", "　"]
    texts = ["".join(picks.choices(pieces, k=picks.randint(0, 40))) for _ in range(400)]
    texts += [None, "", " ", "x <P> y", "a<M>", "long " * 50_000, "z" * 300_000]
    rows = [(i if i % 50 else None, text) for i, text in enumerate(texts)] * 2
    docs = spark.createDataFrame([(*row, "other") for row in rows], "doc_id long, text string, output string").repartition(3)
    for percent in (50, 100):
        done = infilling.rearrange_for_infilling(docs, fim_percent=percent)
        found = done.withColumn("text", infilling.restored_text(F.col("output"), F.col("form"))).collect()
        assert sorted(map(str, map(tuple, found))) == sorted(str((*expected(*row, percent), row[1] or "")) for row in rows)


def test_empty_tables_stay_empty(spark):
    assert infilling.rearrange_for_infilling(spark.createDataFrame([], "doc_id string, text string")).count() == 0


def test_query_gives_checksums_of_whole_texts(spark, tiny):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = queries.infilling_documents(spark, tiny)
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect()
    wanted = [(*(row := expected(*doc))[:5], sha(row[5]), sha(doc.text or "")) for doc in docs]
    assert sorted(map(tuple, found.collect())) == sorted(wanted)
