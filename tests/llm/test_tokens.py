"""Token counts, encoding and packing against the tokenizer library, and word splitting against its pattern."""

import hashlib
import os
import zlib

import numpy as np
import pytest
import regex
from tokenizers import Tokenizer

from trawl.llm import codec, packing, token_counts
from trawl.llm.word_splitter import split_texts

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Texts made up for the tests, odd on purpose.
TEXTS = [None, "", " ", "a", "don't we'll 'S x's''s", "a  b \n\n c\t ", "tail   ", "<|endoftext|>", "a<|endoftext|> b <|endoftext|>",
         "É́ İ ΣΣ ß", "日本語 123,456.78!!", "x" * 3000, "\x00 a\x1cb\x85c", "token... ***word*** a_b", "aaaa " * 700]


@pytest.fixture(scope="module")
def odd_texts(spark):
    rows = [(i, "en", text) for i, text in enumerate([*TEXTS, TEXTS[4]])] + [(3, "fr", "a")]
    return spark.createDataFrame(rows, "doc_id long, n_tokens string, text string")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_words_are_those_of_the_pattern():
    letters, rng = list("ab1'srevldmt  \n\t　é.! "), np.random.default_rng(2)
    texts = ["".join(rng.choice(letters, rng.integers(0, 40))) for _ in range(3000)]
    found, counts = split_texts(texts)
    ends = np.cumsum(counts).tolist()
    assert [found[a:b] for a, b in zip([0, *ends], ends, strict=False)] == [WORDS.findall(text) for text in texts]


def test_counts_and_codes_are_those_of_the_library(spark, odd_texts, sf_small):
    library = Tokenizer.from_file(BYTE_LEVEL)
    for docs in (odd_texts, spark.read.parquet(f"{sf_small}/documents.parquet")):
        expected = []
        for row in docs.collect():
            ids = library.encode(row["text"] or "", add_special_tokens=False).ids
            expected.append((row["doc_id"], len((row["text"] or "").encode()), len(ids), digest(",".join(map(str, ids))),
                             digest(library.decode(ids, skip_special_tokens=False))))
        counts = token_counts.token_counts(docs, BYTE_LEVEL, limit=3).collect()
        assert sorted(tuple(r)[:3] for r in counts) == sorted(e[:3] for e in expected)
        assert all(r["over_limit"] == (r["n_tokens"] > 3) for r in counts)
        codes = codec.codec_digests(docs, BYTE_LEVEL).collect()
        assert sorted(tuple(r) for r in codes) == sorted((e[0], *e[2:]) for e in expected)


def test_packing_keeps_every_token_once(spark, odd_texts, sf_small):
    library = Tokenizer.from_file(WORD_LEVEL)
    plain = odd_texts.dropDuplicates(["doc_id"])
    for docs in (plain, spark.read.parquet(f"{sf_small}/documents.parquet")):
        pieces = packing.pack_texts(docs, WORD_LEVEL, end_id=1, window=256).toPandas()
        by_doc = dict(list(pieces.sort_values("start").groupby("doc_id")))
        for row in docs.collect():
            ids = np.array([*library.encode(row["text"] or "", add_special_tokens=False).ids, 1], "<u4")
            at = 0
            for piece in by_doc[row["doc_id"]].itertuples():
                assert (piece.start, piece.doc_tokens) == (at, len(ids))
                at += piece.length
                assert piece.ids_crc32 == zlib.crc32(ids[piece.start:at].tobytes())
            assert at == len(ids)
        for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
            assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
            total = int(sequence["length"].sum())
            assert total <= 256 and total & (total - 1) == 0


def test_level_choice_minimises_the_sum_of_squares():
    rng = np.random.default_rng(4)
    for _ in range(200):
        packer = packing.WindowPacker(16)
        packer.levels[1:16] = rng.integers(0, 4, 15)
        tokens = int(rng.integers(1, 16))

        def after(level):
            levels = packer.levels.copy()
            levels[level] -= level > 0
            levels[level + tokens] += 1
            return int((levels[1:16] ** 2).sum())

        allowed = [h for h in range(17 - tokens) if h == 0 or packer.levels[h]]
        assert after(packer.level_for(tokens)) == min(map(after, allowed))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.token_counts(none, BYTE_LEVEL).count() == 0
    assert codec.codec_digests(none, BYTE_LEVEL).count() == 0
    assert packing.pack_texts(none, WORD_LEVEL, end_id=1).count() == 0
