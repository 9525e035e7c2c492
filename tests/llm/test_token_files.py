"""Elias-Fano numbers come back as they were, and token files hold what the tokenizer's library gives."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from trawl.llm import token_files
from trawl.llm.elias_fano import EliasFano

WORD_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
EDGES = st.sampled_from([-(1 << 63), -1, 0, 1, 255, 256, (1 << 63) - 1])


@given(st.lists(st.one_of(st.integers(-(1 << 63), (1 << 63) - 1), st.integers(0, 50), EDGES), max_size=300))
def test_numbers_come_back(values):
    values = np.array(sorted(values), np.int64)
    held, rest = EliasFano.from_bytes(EliasFano.encode(values).to_bytes() + b"more")
    assert rest == b"more" and (held.all() == values).all()
    assert (held.select(np.arange(len(values))) == values).all()


def test_long_gaps_and_size():
    rng = np.random.default_rng(3)
    values = np.cumsum(rng.integers(1, 900, 200_000))
    values[100_000:] += 1 << 33
    held = EliasFano.encode(values)
    places = rng.integers(0, len(values), 1000)
    assert (held.select(places) == values[places]).all() and (held.all() == values).all()
    assert len(EliasFano.encode(values[:100_000]).to_bytes()) * 8 < 12 * 100_000
    with pytest.raises(ValueError):
        EliasFano.encode(np.array([2, 1]))


# Texts made up for the tests, odd on purpose.
ODD = [(7, "b"), (3, None), (None, "no id"), (7, "b"), (7, "a longer text, repeated id"), (-5, ""), (1 << 60, "É́ 日本語\n x" * 3000)]


@pytest.mark.parametrize("tokenizer", [WORD_LEVEL, BYTE_LEVEL])
def test_files_hold_the_tokens_of_the_library(spark, sf_small, workdir, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    # The column ids is there to clash with the operator's own.
    made_up = spark.createDataFrame([(i, t, "x") for i, t in ODD], "doc_id long, text string, ids string").repartition(3)
    for name, docs in (("odd", made_up), ("documents", spark.read.parquet(f"{sf_small}/documents.parquet"))):
        expected = []
        for row in docs.collect():
            ids = np.array([*library.encode(row["text"] or "", add_special_tokens=False).ids, 2], "<u4")
            expected.append((-1 if row["doc_id"] is None else row["doc_id"], len(ids), zlib.crc32(ids.tobytes())))
        token_files.write_tokens(docs, f"{workdir}/{name}", tokenizer, end_id=2)
        found = sorted(token_files.read_tokens(spark, f"{workdir}/{name}").collect(), key=lambda r: r["start"])
        assert [r["doc_id"] for r in found] == sorted(e[0] for e in expected)
        assert [r["start"] for r in found] == np.cumsum([0, *(r["n_tokens"] for r in found)]).tolist()[:-1]
        assert sorted((r["doc_id"], r["n_tokens"], zlib.crc32(r["ids"])) for r in found) == sorted(expected)


def test_documents_are_found_at_random(spark, workdir):
    docs = spark.createDataFrame([(i * i, f"text {i}") for i in range(500)], "doc_id long, text string").coalesce(1)
    token_files.write_tokens(docs, f"{workdir}/t", WORD_LEVEL, end_id=2)
    files = [token_files.TokenFile(f"{workdir}/t/{r['name']}") for r in spark.read.parquet(f"{workdir}/t/files").collect()]
    library = Tokenizer.from_file(WORD_LEVEL)
    for number in (0, 250, 499):
        (file, at), = [(f, f.find(number * number)) for f in files if f.find(number * number) is not None]
        assert file.tokens(at).tolist() == [*library.encode(f"text {number}").ids, 2]
    assert all(f.find(3) is None for f in files)


def test_empty_table(spark, workdir):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.token_file_digests(none, f"{workdir}/none", WORD_LEVEL, end_id=2).count() == 0
