"""Token alignment against a plain alignment of both libraries' tokens, and the hash of token pairs."""

import os
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from trawl.llm import alignment
from trawl.llm.merge_rules import load_rules
from trawl.llm.perfect_hash import PerfectHash

FIRST = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SECOND = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Texts made up for the tests, odd on purpose.
TEXTS = [None, "", " ", "  ", "a", "a ", " a", "a  b \n\n c\t d;\r\n e\r\n\r\n  f;\r g", "tail   ", "<|endoftext|> </s> <s>", "x''s don't 's",
         "É́ İ ΣΣ ß 2². 3²", "日本語 123,456.78!!", "x" * 3000, "\x00 a\x1cb\x85 c", "has ▁ mark", "\n", "\n a", "ﬁ ½ é​ x　 y",
         "token... ***word*** a_b", "aaaa " * 700, "word and word and word"]


def plain_alignment(texts):
    """Each text's groups, as lists of both tokens, by comparing ends one by one."""
    first, second = Tokenizer.from_file(FIRST), SentencePieceProcessor(model_file=SECOND)
    first.encode_special_tokens = True
    bytes_a, bytes_b, out = load_rules(FIRST).text, alignment.piece_bytes(second), []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        whole = (" " + text).encode() if text else b""
        if b"".join(bytes_a[i] for i in a) != whole or b"".join(bytes_b[i] for i in b) != whole:
            a = b = []
        groups, at_a, at_b, b = [], 0, 0, list(b)
        of_a, of_b = [], []
        for token in a:
            of_a.append(token)
            at_a += len(bytes_a[token])
            while at_b < at_a:
                of_b.append(b.pop(0))
                at_b += len(bytes_b[of_b[-1]])
            if at_a == at_b:
                groups.append((of_a, of_b))
                of_a, of_b = [], []
        out.append(groups)
    return out


def expected_rows(ids, texts):
    aligned = plain_alignment(texts)
    counts = Counter((a[-1], b[-1]) for groups in aligned for a, b in groups)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    for i, groups in zip(ids, aligned, strict=True):
        links = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
               sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links), text)


def test_alignment_equals_a_plain_one(spark, sf_small, odd_dir):
    made_up = spark.createDataFrame([(i, "x", t) for i, t in enumerate([*TEXTS, TEXTS[7]])], "doc_id long, groups string, text string")
    for docs in (made_up, *(spark.read.parquet(f"{d}/documents.parquet") for d in (sf_small, odd_dir))):
        rows = docs.select("doc_id", "text").collect()
        expected = sorted(expected_rows([r[0] for r in rows], [r[1] for r in rows]))
        assert sorted(tuple(r) for r in alignment.align_texts(docs.repartition(3), FIRST, SECOND).collect()) == expected


def test_runs_forgotten_in_between_change_nothing(monkeypatch):
    aligner = alignment.Aligner(FIRST, SECOND)
    texts = [text or "" for text in TEXTS]

    def groups():
        found = []
        for text in texts:
            runs, _ = aligner.read([text])
            found.append("".join(aligner.groups[run] for run in runs))
        return found

    whole = groups()
    monkeypatch.setattr(alignment, "MOST_CHARS", 3)
    assert groups() == whole


def test_digests_of_texts_without_tokens_are_empty(spark):
    docs = spark.createDataFrame([(1, None), (2, "▁"), (3, "a")], "doc_id long, text string")
    digests = {r["doc_id"]: r for r in alignment.alignment_digests(docs, FIRST, SECOND).collect()}
    assert [digests[i]["groups_sha256"] for i in (1, 2)] == ["", ""] and len(digests[3]["groups_sha256"]) == 64
    assert digests[2]["n_a"] == digests[2]["count_sum"] == 0
    assert alignment.align_texts(docs.limit(0), FIRST, SECOND).count() == 0


def test_perfect_hash_numbers_keys_without_gaps():
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 5000):
        keys = np.unique(rng.integers(0, 1 << 60, size))
        held = PerfectHash(keys)
        assert sorted(held.find(keys).tolist()) == list(range(len(keys)))
        assert (held.find(keys + (1 << 61)) == -1).all()
