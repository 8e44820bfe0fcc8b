import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from tracklake.session import bound_batches


def largest_batch(session) -> int:
    """Bytes of the largest batch in which 20 MB of texts reach Python."""

    def measure(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], ["size"])

    texts = session.range(0, 400, 1, 1).select(F.repeat(F.lit("word "), F.lit(10_000)).alias("text"))
    return texts.mapInArrow(measure, "size long").agg(F.max("size")).first()[0]


def test_whole_texts_reach_python_in_small_batches(spark, tmp_path):
    session = spark.newSession()
    docs = session.createDataFrame([(1, "one text"), (2, "another text")], "doc_id long, text string")
    corpus_pipeline.keep_one_of_each_group(session, docs, str(tmp_path)).collect()
    assert largest_batch(session) < 4_000_000


def test_a_bound_of_the_session_stays(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    bound_batches(session)
    assert 4_000_000 < largest_batch(session) < 10_000_000


def test_repeated_rows_and_rows_without_an_id_are_judged_like_others(spark, tmp_path):
    item = " ".join(f"item{i}" for i in range(12))
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in ("one", "two", "three"))
    rows = [(5, one), (5, one), (3, f"{one} more"), (None, one), (None, two), (None, two), (7, three), (None, f"so {item}"), (8, f"so {item}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    single = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert single.columns == docs.columns
    assert {tuple(r) for r in single.collect()} == {(3, f"{one} more"), (None, two), (7, three), (8, f"so {item}")}
    assert single.count() == 4
    clean = corpus_pipeline.keep_uncontaminated(spark, docs, str(tmp_path))
    assert sorted(map(str, clean.collect())) == sorted(map(str, docs.where("text not like 'so item%'").collect()))
