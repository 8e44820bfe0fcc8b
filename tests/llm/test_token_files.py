import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tracklake.llm import queries, token_files
from tracklake.llm.token_ids import ColumnTokenizer

import pyarrow as pa

TEXTS = [
    "", None, "  \n ", "one two  two\tOne's 12,345", "É é ß İstanbul ΣΑΣ ǅ", "a <|endoftext|>b x<|startoftext|> <|ENDOFTEXT|>",
    "日本語　テキスト \x00 \x85 👍🏽", "word " * 3000, "x" * 5000,
]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ids_of(tokenizer: str, texts: list) -> list[list[int]]:
    whole = Tokenizer.from_file(tokenizer)
    return [[*whole.encode(text or "", add_special_tokens=False).ids, 1] for text in texts]


def test_ids_are_those_of_the_tokenizer(tokenizer):
    columns = ColumnTokenizer(open(tokenizer, encoding="utf-8").read())
    for _ in range(2):  # the second time from known words
        assert [ids.tolist() for ids in columns.texts(pa.array(TEXTS), 1)] == ids_of(tokenizer, TEXTS)


@pytest.mark.parametrize("most", [0, 1, 200, 70_000, 2**32 - 1])
def test_any_token_can_be_read_directly(most):
    random = np.random.default_rng(most)
    documents = [random.integers(0, most, n, np.uint32, endpoint=True) for n in (0, 1, 1300, 0, 511, 64)]
    file = token_files.TokenFile(b"".join(token_files.file_content([None, None, 3, 4, -5, 6], documents)))
    ids = np.concatenate(documents)
    places = random.permutation(len(ids))
    assert file.at(places).tolist() == ids[places].tolist()
    assert [file.document(i).tolist() for i in range(6)] == [ids.tolist() for ids in documents]
    assert [file.key(i) for i in range(6)] == [None, None, 3, 4, -5, 6]


def test_files_of_other_kinds_are_refused():
    with pytest.raises(ValueError):
        token_files.TokenFile(bytes(100))


def test_files_hold_all_documents_in_order_of_their_keys(spark, tmp_path, tokenizer):
    rows = [(100 - i, text) for i, text in enumerate(TEXTS)] + [(7, "twice"), (7, "twice"), (None, "no key")]
    docs = spark.createDataFrame([(*row, "other") for row in rows], "doc_id long, text string, tokens string").repartition(4)
    files = token_files.write_token_files(docs, f"file://{tmp_path}/ids", tokenizer, file_tokens=50).cache()
    assert files.count() > 2
    expected, start = [], 0
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0))
    every = ids_of(tokenizer, [text for _, text in rows])
    for (doc, _), ids in zip(rows, every):
        expected.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_token_files(files).collect()), key=lambda row: row[1]) == expected

    flat = [i for ids in every for i in ids]
    places = spark.createDataFrame([(place,) for place in [*range(0, start, 7), 0, -1, start, None]], "place long")
    found = token_files.tokens_at(files, places).collect()
    assert sorted(map(tuple, found)) == [(place, flat[place]) for place in range(0, start, 7)]


def test_no_documents_make_no_files(spark, tmp_path, tokenizer):
    docs = spark.createDataFrame([], "doc_id long, text string")
    files = token_files.write_token_files(docs, f"file://{tmp_path}/ids", tokenizer)
    assert files.count() == 0
    assert token_files.read_token_files(files).count() == 0


def test_query_reads_every_document_back(spark, tiny):
    found = queries.addressable_tokens(spark, tiny)
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    rows = sorted(found.collect())
    assert len(rows) == spark.read.parquet(f"{tiny}/documents.parquet").count()
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:]))
