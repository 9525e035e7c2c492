"""Merkle roots, proofs and verification against a plain tree."""

import hashlib

import pytest
from pyspark.sql import functions as F

from trawl.llm import merkle

COLUMNS = ["doc_id", "source", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_hash(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """The root and, for each node, the siblings on its way up."""
    proofs, places = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(places):
            low = at - at % 3
            proofs[leaf] += "".join(n for i, n in enumerate(nodes[low:low + 3], low) if i != at)
        nodes, places = [sha("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)], [at // 3 for at in places]
    return nodes[0], proofs


def plain_rows(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0), plain_hash(row)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [(sorted(groups[name]), *plain_tree([leaf for _, leaf in sorted(groups[name])])) for name in names]
    root, tops = plain_tree([subroot for _, subroot, _ in trees])
    return sorted((key[1] if key[0] else -1, leaf, subroot, root, sha(proof + top))
                  for (leaves, subroot, proofs), top in zip(trees, tops, strict=True)
                  for (key, leaf), proof in zip(leaves, proofs, strict=True))


# Made-up rows: a group of every small size, one of several hundred, null keys, repeated rows and ids.
SIZES = {"a": 1, "b": 2, "c": 3, "d": 4, "é": 9, "": 10, None: 28, "a:b": 82, "hot": 700}
ROWS = [(1000 * g + i * 7 % n, name, f"text {i}\n") for g, (name, n) in enumerate(SIZES.items()) for i in range(n)]
ROWS += [ROWS[-1], (ROWS[-2][0], "hot", "other"), (None, "hot", None), (None, None, "")]


@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], [r for r in ROWS if r[1] == "hot"]], ids=["all", "one row", "one group"])
def test_roots_and_proofs_are_those_of_a_plain_tree(spark, rows):
    # The columns hash and root are there to clash with the operator's own.
    docs = spark.createDataFrame([(*r, r[2], "x", 1) for r in rows], "doc_id long, source string, text string, got string, hash string, root int")
    received = F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    found = merkle.check_rows(docs.withColumn("got", received).repartition(5), COLUMNS, {"text": "got"}).collect()
    assert sorted((r[0] if r[0] is not None else -1, *r[1:5]) for r in found) == plain_rows(rows)
    changed = {plain_hash(r) for r in rows if r[0] is not None and r[0] % 2 == 0 and "\n" in (r[2] or "")}
    for row in found:
        assert row["verified"] == (row["leaf"] not in changed) == (row["folded_root"] == row["root"])


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, source string, text string")
    assert merkle.check_rows(none, COLUMNS, {}).count() == 0


def test_only_every_few_levels_are_kept(spark, workdir):
    docs = spark.createDataFrame(ROWS, "doc_id long, source string, text string")
    proofs = merkle.merkle_proofs(docs, "source", "doc_id", merkle.row_hash(*map(F.col, COLUMNS)), path=f"{workdir}/tree")
    assert proofs.count() == len(ROWS)
    kept = [spark.read.parquet(f"{workdir}/tree/rows/{level}").count() for level in range(3)]
    assert kept[0] == len(ROWS) and kept[1] == sum(-(-n // 27) for n in (1, 2, 3, 4, 9, 10, 29, 82, 703)) and kept[2] == len(SIZES)
