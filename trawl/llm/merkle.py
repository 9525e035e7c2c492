"""A Merkle tree over a dataset's rows, with proofs that a row belongs to it.

Rows are leaves. Within each group they are ordered by id, and runs of three neighbours are hashed
into their parent until one node is left. The groups' last nodes are joined in the same way into the root.

Only every few levels are kept, as tables of hashes. To prove rows, the nodes between two kept levels
are worked out again, one small aligned subtree at a time, and dropped once their siblings are known.
Subtrees are spread over tasks whatever group they belong to, so a group of any size is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trawl.session import scratch_path

FAN_OUT = 3
# Levels between two that are kept; a subtree in between has at most FAN_OUT ** LEVELS_APART leaves.
LEVELS_APART = 3
SUBTREE = FAN_OUT ** LEVELS_APART
SUBTREES_AT_ONCE = 256


def field(value: Column) -> Column:
    """A value's length in bytes and its text, or ``-`` for null, so that fields can't run into each other."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_hash(*values: Column) -> Column:
    """The hash of a row's values, in order."""
    return F.sha2(F.concat(*map(field, values)), 256)


def height(width: int) -> int:
    """How many levels lie above ``width`` neighbours until one node is left."""
    levels = 0
    while width > 1:
        width, levels = -(-width // FAN_OUT), levels + 1
    return levels


def level_up(nodes: list[str]) -> list[str]:
    """The parents of neighbouring nodes: the hash of each run's hashes as text."""
    return [hashlib.sha256("".join(nodes[i:i + FAN_OUT]).encode()).hexdigest() for i in range(0, len(nodes), FAN_OUT)]


def paths_up(nodes: list[str], levels: int, above: str) -> list[str]:
    """The proof of each of a subtree's leaves, given that of the node ``levels`` above them.

    A level is written as the run's hashes in order, with ``*`` for the node itself, and ends with ``/``.
    """
    if not levels:
        return [above] * len(nodes)
    parents = paths_up(level_up(nodes), levels - 1, above)
    paths = []
    for i in range(len(nodes)):
        first = i - i % FAN_OUT
        paths.append(f"{''.join(nodes[first:i])}*{''.join(nodes[i + 1:first + FAN_OUT])}/{parents[i // FAN_OUT]}")
    return paths


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's hash and its proof."""
    levels = F.filter(F.split(proof, "/"), lambda level: level != "")
    return F.aggregate(levels, leaf, lambda node, level: F.sha2(F.replace(level, F.lit("*"), node), 256))


def numbered_leaves(rows: DataFrame, path: str) -> DataFrame:
    """Writes ``rows`` (``grp, id, hash`` and others) in order to ``path`` and adds ``pos`` and ``width``.

    ``pos`` counts from 0 within a group, ``width`` is the group's size. Rows are dealt to tasks by
    ranges of group and id; a row's place is that in its range and the rows of the ranges before.
    """
    order = ["grp", "id", "hash"]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")).write.parquet(path))
    written = rows.sparkSession.read.parquet(path)
    group = Window.partitionBy("grp")
    before = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (written.groupBy("grp", "part").agg(F.count("*").alias("held"), F.min("at").alias("first"))
             .select("grp", "part", F.sum("held").over(group).alias("width"),
                     (F.coalesce(F.sum("held").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    return (written.join(parts, ["grp", "part"]).withColumn("pos", F.col("at") + F.col("shift"))
            .drop("part", "at", "shift"))


def subtrees(level: DataFrame) -> DataFrame:
    """The nodes of a kept level, ``held``, under each node of the next: ``grp, width, pos, held``."""
    others = [c for c in level.columns if c not in ("grp", "width", "pos")]
    return (level.groupBy("grp", "width", F.floor(F.col("pos") / SUBTREE).alias("above"))
            .agg(F.array_sort(F.collect_list(F.struct("pos", *others))).alias("held"))
            .withColumnRenamed("above", "pos"))


def next_level(level: DataFrame) -> DataFrame:
    """The next level to keep: ``grp, width, pos, hash``."""
    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops = []
            for width, nodes in zip(batch.column("width").to_pylist(), batch.column("hashes").to_pylist(), strict=True):
                for _ in range(min(height(width), LEVELS_APART)):
                    nodes = level_up(nodes)
                tops.append(nodes[0])
            yield pa.RecordBatch.from_arrays([*batch.select(["grp", "above", "pos"]).columns, pa.array(tops, pa.string())],
                                             names=["grp", "width", "pos", "hash"])

    nodes = subtrees(level.select("grp", "width", "pos", "hash"))
    above = F.ceil(F.col("width") / SUBTREE).alias("above")
    return (nodes.select("grp", "width", above, "pos", F.col("held.hash").alias("hashes"))
            .mapInArrow(climb, "grp string, width long, pos long, hash string"))


def keep_levels(rows: DataFrame, path: str) -> list[DataFrame]:
    """Writes every few levels of the groups' trees under ``path``. The last one has a node for each group."""
    levels = [numbered_leaves(rows, f"{path}/0")]
    widest = levels[0].agg(F.max("width")).first()[0] or 0
    for number in range(1, max(1, -(-height(widest) // LEVELS_APART)) + 1):
        next_level(levels[-1]).write.parquet(f"{path}/{number}")
        levels.append(rows.sparkSession.read.parquet(f"{path}/{number}"))
    return levels


def prove_level(level: DataFrame, above: DataFrame) -> DataFrame:
    """The nodes of a kept level with their proofs, from those of the next: ``above`` holds ``grp, pos, proof``.

    Further columns of both are passed on.
    """
    passed = [c for c in above.columns if c not in ("pos", "proof")]
    kept = [c for c in level.columns if c not in ("grp", "width")]

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), SUBTREES_AT_ONCE):
                part = batch.slice(low, SUBTREES_AT_ONCE)
                held, proofs = part.column("held"), []
                for width, nodes, proof in zip(part.column("width").to_pylist(), held.to_pylist(),
                                               part.column("proof").to_pylist(), strict=True):
                    hashes = [node["hash"] for node in nodes]
                    proofs += paths_up(hashes, min(height(width), LEVELS_APART), proof)
                owner = pa.array(np.repeat(np.arange(len(part)), held.value_lengths().to_numpy()))
                nodes = held.flatten()
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c).take(owner) for c in passed), *(nodes.field(c) for c in kept), pa.array(proofs, pa.string())],
                    names=[*passed, *kept, "proof"])

    types = {f.name: f.dataType.simpleString() for frame in (above, level) for f in frame.schema}
    schema = ", ".join(f"`{c}` {types[c]}" for c in [*passed, *kept, "proof"])
    return subtrees(level).join(above, ["grp", "pos"]).mapInArrow(prove, schema)


def prove_all(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """All leaves with their proofs, from those of the groups' last nodes, ``tops``."""
    for level in reversed(levels[:-1]):
        tops = prove_level(level, tops)
        if level is not levels[0]:
            tops = tops.drop("hash")
    return tops


def merkle_proofs(rows: DataFrame, group: str, id_col: str, leaf: Column, others: dict[str, Column] | None = None,
                  path: str | None = None) -> DataFrame:
    """A proof for every row: ``id, hash, group_root, root, proof`` and what ``others`` names.

    ``leaf`` is the hash of a row, as ``row_hash`` makes it. A row belongs to the tree if ``folded`` leads
    from its hash and ``proof`` to ``root``. Groups are ordered by their text in UTF-8, null first, and rows
    by id, null first; rows with the same id are ordered by hash, and each has its own leaf. A group of
    one row has this row's hash as its root. An empty table gives no rows.

    The levels that are kept, and the ``others``, are written under ``path``, by default a new folder in the
    checkpoint folder. Columns of ``rows`` are only read where the arguments name them.
    """
    path = path or scratch_path(rows.sparkSession, "merkle")
    extra = others or {}
    leaves = rows.select(field(F.col(group)).alias("grp"), F.col(id_col).alias("id"), leaf.alias("hash"),
                         *(column.alias(f"with_{name}") for name, column in extra.items()))
    levels = keep_levels(leaves, f"{path}/rows")
    name = F.when(F.col("grp") != "-", F.expr("substring(grp, instr(grp, ':') + 1)"))
    groups = keep_levels(levels[-1].select(F.lit("").alias("grp"), name.alias("id"), "hash", F.col("grp").alias("of")),
                         f"{path}/groups")
    top = groups[-1].select("grp", "pos", F.lit("").alias("proof"), F.col("hash").alias("root"))
    tops = prove_all(groups, top).select(F.col("of").alias("grp"), F.lit(0).cast("long").alias("pos"), "proof", "root",
                                         F.col("hash").alias("group_root"))
    return prove_all(levels, tops).select("id", "hash", "group_root", "root", "proof",
                                          *(F.col(f"with_{name}").alias(name) for name in extra))


def check_rows(rows: DataFrame, columns: list[str], received: dict[str, str], group: str = "source",
               id_col: str = "doc_id") -> DataFrame:
    """Whether each row, as received, is the one that the tree was built from.

    The tree is that of ``columns``; ``received`` maps some of them to the columns that hold their values
    as received. Returns ``id_col``, the row's hash ``leaf``, its group's root ``subroot``, the ``root``, a digest
    ``proof_sha256`` of the proof's hashes, the root ``folded_root`` that follows from the received values,
    and ``verified``, whether it is the ``root``.
    """
    seen = row_hash(*(F.col(received.get(c, c)) for c in columns))
    proofs = merkle_proofs(rows, group, id_col, row_hash(*map(F.col, columns)), {"seen": seen})
    hashes = F.translate("proof", "*/", "")
    found = proofs.withColumn("folded_root", folded(F.col("seen"), F.col("proof")))
    return found.select(F.col("id").alias(id_col), F.col("hash").alias("leaf"), F.col("group_root").alias("subroot"), "root",
                        F.sha2(hashes, 256).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))
