"""Near-duplicate documents by HyperMinHash.

A document is a set of shingles, runs of a few words. Shingles are hashed into buckets, and of the
lowest hash in each bucket only the number of leading zeros and a few bits after them are kept.
Bands of these registers lead to candidates, the share of equal registers estimates their
Jaccard similarity, and candidates that come close are compared on their full sets.

Documents with the same set are one node. Within a band's bucket, every node is first compared with a
few of them, the hubs, so work grows with the bucket and not with its square. That joins nearly all
that belongs together. What is left between components is found through the rarest shingles of each
document: two sets that are similar enough have one of these in common, so this misses no link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trawl.llm.graph import connected_components
from trawl.llm.word_hashes import Words, mix, slices
from trawl.session import brief_shuffles, checkpoint_root, remove_scratch, scratch_path

BUCKET_BITS = 8
MANTISSA_BITS = 10
EMPTY = 0xFFFF
BAND_ROWS = 6
BANDS = (1 << BUCKET_BITS) // BAND_ROWS
# Share of registers that agree by chance at one mantissa bit, for sets of similar size.
CHANCE = 0.3398
# How many standard deviations an estimate may lie below the threshold.
ESTIMATE_SLACK = 5.0
# How many nodes of a bucket are its hubs, and with how many hubs a node is compared at first.
HUBS = 4
PAIRS_TO_SEND = 200_000

SKETCH = "id long, mark long, node long, n_shingles long, registers binary"


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; fewer than ``size`` words are one shingle."""
    runs, sets = words.runs(size), []
    short = {n: words.runs(n) for n in range(1, size)}
    for low, high in zip(words.rows, words.rows[1:], strict=False):
        if high - low >= size:
            sets.append(np.unique(runs[low:high - size + 1]))
        else:
            sets.append(short[high - low][low:low + 1] if high > low else runs[:0])
    return sets


def registers(shingles: np.ndarray) -> np.ndarray:
    """Per bucket, the leading zeros of its lowest hash and the bits after its first one."""
    held = np.full(1 << BUCKET_BITS, EMPTY, np.uint16)
    bucket = (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[:len(bucket)])
    rest = shingles[first] << np.uint64(BUCKET_BITS) | np.uint64(1 << (BUCKET_BITS - 1))
    # The exponent of a double is the place of its first one, and its mantissa what follows.
    bits = rest.astype(np.float64).view(np.uint64)
    zeros = np.uint64(1023 + 63) - (bits >> np.uint64(52))
    held[bucket[first]] = zeros << np.uint64(MANTISSA_BITS) | (bits >> np.uint64(52 - MANTISSA_BITS)) & np.uint64(
        (1 << MANTISSA_BITS) - 1)
    return held


def sketch_texts(docs: DataFrame, shingle: int) -> DataFrame:
    """One row for each of ``docs`` (``id, mark, text``): see ``SKETCH``. ``node`` stands for the set of shingles."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                sets = shingle_sets(Words(rows.column("text"), lower=True), shingle)
                node = np.array([mix(s ^ np.uint64(len(s))).sum(dtype=np.uint64) for s in sets], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), rows.column("mark"), pa.array(node.view(np.int64)),
                     pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([registers(s).tobytes() for s in sets], pa.binary())],
                    names=[part.split()[0] for part in SKETCH.split(", ")])

    return docs.mapInArrow(sketch, SKETCH)


def band_keys(nodes: DataFrame) -> DataFrame:
    """A row ``node, n_shingles, bucket`` for each band of registers that isn't empty altogether."""
    width = 2 * BAND_ROWS
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.struct(
        i.alias("band"), F.substring(F.col("registers"), i * width + 1, F.lit(width)).alias("held")))
    return (nodes.select("node", "n_shingles", F.explode(bands).alias("b"))
            .where(F.col("b.held") != F.lit(EMPTY.to_bytes(2) * BAND_ROWS))
            .select("node", "n_shingles", F.xxhash64("b.band", "b.held").alias("bucket")))


def shared_buckets(nodes: DataFrame, percent: int) -> DataFrame:
    """A row ``node, bucket`` for each bucket that holds several nodes, divided by size.

    Sets of the wanted similarity differ in size by no more than that factor, so they fall into
    the same size class or neighbouring ones. Each node joins its own class and the next.
    """
    size_class = F.floor(F.log("n_shingles") / -math.log(percent / 100 * 0.999))
    divided = (with_company(band_keys(nodes))
               .select("node", "bucket", F.explode(F.array(size_class, size_class + 1)).alias("size_class"))
               .select("node", F.xxhash64("bucket", "size_class").alias("bucket")))
    return with_company(divided)


def with_company(rows: DataFrame) -> DataFrame:
    """Rows whose bucket has another row."""
    return rows.join(rows.groupBy("bucket").count().where("count > 1").select("bucket"), "bucket")


def likely_pairs(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose estimated similarity isn't clearly below ``percent``."""
    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(len(batch), -1)
                    for c in ("registers", "others"))
            used = ((a != EMPTY) | (b != EMPTY)).sum(axis=1)
            equal = ((a == b) & (a != EMPTY)).sum(axis=1)
            chance = CHANCE / (1 << MANTISSA_BITS)
            guess, goal = (equal / used - chance) / (1 - chance), percent / 100
            likely = guess >= goal - ESTIMATE_SLACK * np.sqrt(goal * (1 - goal) / used) - 1e-9
            yield batch.select(["a", "b"]).filter(pa.array(likely))

    held = nodes.select("node", "registers")
    return (pairs.join(held.withColumnRenamed("node", "a"), "a")
            .join(held.select(F.col("node").alias("b"), F.col("registers").alias("others")), "b")
            .select("a", "b", "registers", "others").mapInArrow(estimate, "a long, b long"))


def confirm_pairs(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets of shingles reach the similarity. ``texts`` holds ``node, text``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                ours, theirs = (shingle_sets(Words(rows.column(c), lower=True), shingle) for c in ("text", "other"))
                linked = []
                for a, b in zip(ours, theirs, strict=True):
                    together = len(np.intersect1d(a, b, assume_unique=True))
                    linked.append(100 * together >= percent * (len(a) + len(b) - together))
                yield rows.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return (pairs.join(texts.withColumnRenamed("node", "a"), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("other")), "b")
            .select("a", "b", "text", "other").mapInArrow(compare, "a long, b long"))


def link_nodes(nodes: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The component of every linked node: ``node, component``."""
    shared = with_company_size(shared_buckets(nodes, percent).checkpoint()).checkpoint()
    near = nodes.join(shared.select("node").distinct(), "node", "left_semi")
    spark = docs.sparkSession
    staged = scratch_path(spark, "near-texts")
    docs.join(near.select("id", "mark", "node"), ["id", "mark"]).select("node", "text").write.parquet(staged)
    texts = spark.read.parquet(staged)

    def linked(pairs: DataFrame) -> DataFrame:
        likely = likely_pairs(pairs, near, percent).checkpoint()
        return confirm_pairs(likely, only_needed(texts, likely), shingle, percent).checkpoint()

    links = linked(hub_pairs(shared))
    components = connected_components(links)
    members = with_components(near.select("node", "n_shingles"), components)
    components = connected_components(links.union(linked(rare_pairs(members, texts, shingle, percent))))
    remove_scratch(spark, staged)
    return components


def only_needed(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The texts of ``pairs``, picked before any shuffle if the pairs are few enough to send to every task."""
    if pairs.count() > PAIRS_TO_SEND:
        return texts
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    return texts.join(F.broadcast(nodes), "node", "left_semi")


def with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Adds ``component`` to rows with a ``node``; nodes without links are their own."""
    return nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))


def with_company_size(shared: DataFrame) -> DataFrame:
    """Adds ``company``, how many nodes share the node's buckets; the centre of a cluster has the most."""
    sizes = shared.groupBy("bucket").count()
    company = shared.join(sizes, "bucket").groupBy("node").agg(F.sum("count").alias("company"))
    return shared.join(company, "node").select("node", "bucket", "company")


def ordered_pairs(pairs: DataFrame) -> DataFrame:
    one, other = pairs.columns
    return pairs.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b")).distinct()


def hub_pairs(shared: DataFrame) -> DataFrame:
    """Every node with a few hubs of its buckets, those that it shares the most buckets with.

    Hubs are the nodes with the most company, as copies that differ among themselves are closest to
    the text they come from. There are a few, in case one is a slightly different version of that text.
    """
    first = Window.partitionBy("bucket").orderBy(F.desc("company"), "node")
    hubs = (shared.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= HUBS)
            .select("bucket", F.col("node").alias("hub")))
    met = shared.join(hubs, "bucket").where("node <> hub").groupBy("node", "hub").count()
    likest = Window.partitionBy("node").orderBy(F.desc("count"), "hub")
    return ordered_pairs(met.withColumn("rank", F.row_number().over(likest)).where(F.col("rank") <= HUBS)
                         .select("node", "hub"))


def shingle_rows(texts: DataFrame, shingle: int) -> DataFrame:
    """A row ``node, shingle`` for each shingle of ``texts`` (``node, text``)."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                sets = shingle_sets(Words(rows.column("text"), lower=True), shingle)
                nodes = np.repeat(rows.column("node").to_numpy(), [len(s) for s in sets])
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(np.concatenate(sets).view(np.int64))],
                                                 names=["node", "shingle"])

    return texts.select("node", "text").mapInArrow(split, "node long, shingle long")


def rare_shingles(members: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each of ``members``, as many as a similar text can't all lack: adds ``shingle, place``.

    ``place`` counts from the rarest on. Shingles of a single text come first and are left out.
    """
    common = rows.groupBy("shingle").count().where("count > 1")
    ranked = (rows.join(common, "shingle").groupBy("node")
              .agg(F.array_sort(F.collect_list(F.struct("count", "shingle"))).alias("held")))
    alone = F.col("n_shingles") - F.size("held")
    may_lack = F.floor(F.col("n_shingles") * (100 - percent) / 100)
    first = F.slice("held", 1, F.greatest(may_lack + 1 - alone, F.lit(0)).cast("int"))
    return (members.join(ranked, "node").select(*members.columns, alone.alias("alone"), F.posexplode(first).alias("at", "s"))
            .select(*members.columns, "s.shingle", (F.col("alone") + F.col("at")).alias("place")))


def rare_pairs(members: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """All pairs of ``members`` (``node, n_shingles, component``) of different components that can be similar enough.

    They share a rare shingle. Where most nodes with a shingle are of one component, only the others are
    paired. The first shingle that two sets share leaves no more for them to share than what follows
    it in either, which has to be enough for their similarity.
    """
    spark = members.sparkSession
    staged = scratch_path(spark, "near-shingles")
    shingle_rows(texts, shingle).write.parquet(staged)
    rare = rare_shingles(members, spark.read.parquet(staged), percent).checkpoint()
    remove_scratch(spark, staged)
    held = rare.groupBy("shingle", "component").count()
    main = (held.groupBy("shingle").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("n"))
            .where("n > 1").select("shingle", "main"))
    mixed = rare.join(main, "shingle")
    others = mixed.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("node", "n_shingles", "place", "component")))
    most = F.least(F.col("n_shingles") - F.col("place"), F.col("other_n_shingles") - F.col("other_place"))
    enough = (100 + percent) * most >= percent * (F.col("n_shingles") + F.col("other_n_shingles"))
    pairs = mixed.where("component <> main").join(others, "shingle")
    return ordered_pairs(pairs.where((F.col("component") != F.col("other_component")) & enough).select("node", "other_node"))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Groups of near-duplicates: ``doc_id, n_shingles, component_id, kept, mark, node``, a row for each row of ``docs``.

    Two documents are linked if their sets of shingles, runs of ``shingle`` words in lower case,
    have a Jaccard similarity of ``percent`` or more. ``component_id`` is the smallest id that can
    be reached over links, and ``kept`` marks the document that has it. Texts that are null, empty
    or blank are linked with nothing. Texts of fewer than ``shingle`` words are one shingle.
    Repeated rows are duplicates of each other and share their id, so all of them are ``kept``;
    ``mark``, a hash of the text, tells rows with the same id apart, and ``node`` groups, as two rows
    of different texts may share an id; it is null for texts without words. Null ids count as -1. An
    empty table gives no rows, and columns other than the two named are ignored.

    Linked documents share a band with a probability of more than 0.999999 at 80 percent.
    """
    checkpoint_root(docs.sparkSession)
    keyed = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("id"),
                        F.xxhash64(text_col).alias("mark"), F.col(text_col).alias("text"))
    rows = sketch_texts(keyed, shingle)
    first = F.min(F.struct("id", "mark", "n_shingles", "registers"))
    with brief_shuffles(docs.sparkSession):
        nodes = (rows.where("n_shingles > 0").groupBy("node").agg(first.alias("first"))
                 .select("node", "first.*").checkpoint())
        components = link_nodes(nodes, keyed, shingle, percent)
    named = with_components(nodes.select("node", "id"), components)
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    by_node = named.join(smallest, "component").select("node", "component", "component_id")
    grouped = rows.select("id", "mark", "node", "n_shingles").join(by_node, "node", "left")
    component = F.coalesce("component_id", "id")
    return grouped.select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
                          (F.col("id") == component).alias("kept"), "mark", F.col("component").alias("node"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id.

    All columns stay as they are. Texts without words are in no group and stay, but of rows that
    have both id and text in common one is kept.
    """
    groups = near_duplicates(docs, shingle, percent, id_col, text_col)
    row = F.struct(F.col("doc_id").alias("kept_id"), F.col("mark").alias("kept_mark"))
    first = groups.where("node is not null").groupBy("node").agg(F.min(row).alias("row")).select("row.*")
    kept = first.union(groups.where("node is null").select("doc_id", "mark").distinct())
    own_id, own_mark = F.coalesce(docs[id_col].cast("long"), F.lit(-1)), F.xxhash64(docs[text_col])
    return (docs.join(kept, (own_id == F.col("kept_id")) & (own_mark == F.col("kept_mark")))
            .dropDuplicates(["kept_id", "kept_mark"]).drop("kept_id", "kept_mark"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, 85 percent."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"), shingle=3, percent=85)
