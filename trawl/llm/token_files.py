"""Token ids of all texts in flat binary files, for training programs that read them at random.

A data file is the ids of its documents one after another, 16 or 32 bits each, little-endian. The
index file beside it holds the documents' borders and ids in Elias-Fano code. Documents are in
ascending order of their ids, within a file and from file to file.

Tasks write files under names of their own. The table ``files`` lists those of the tasks that
succeeded, so what a lost executor leaves behind is never read.
"""

from __future__ import annotations

import bisect
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trawl.llm.elias_fano import EliasFano
from trawl.llm.packing import word_tokens
from trawl.llm.word_table import text_slices
from trawl.session import scratch_path

FILES = "part int, name string, documents long, tokens long"
TOKENS_AT_ONCE = 1 << 20


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path, which may begin with a scheme, and the path within it."""
    return fs.FileSystem.from_uri("file://" + path[5:] if path.startswith("file:/") and path[6:7] != "/" else path)


class TokenFile:
    """One data file with its index. Documents count from 0."""

    def __init__(self, path: str):
        store, name = storage(path)
        with store.open_input_stream(f"{name}.index") as file:
            data = file.read()
        self.kind = np.dtype(f"<u{data[0]}")
        self.borders, rest = EliasFano.from_bytes(data[1:])
        self.doc_ids, _ = EliasFano.from_bytes(rest)
        self.data = store.open_input_file(f"{name}.ids")

    def __len__(self) -> int:
        return self.doc_ids.size

    def read(self, low: int, high: int) -> np.ndarray:
        """Tokens ``low`` to ``high`` of the file."""
        size = self.kind.itemsize
        return np.frombuffer(self.data.read_at((high - low) * size, low * size), self.kind)

    def tokens(self, document: int) -> np.ndarray:
        return self.read(*self.borders.select([document, document + 1]).tolist())

    def find(self, doc_id: int) -> int | None:
        """The first document with this id."""
        at = bisect.bisect_left(range(len(self)), doc_id, key=lambda i: int(self.doc_ids.select([i])[0]))
        return at if at < len(self) and self.doc_ids.select([at])[0] == doc_id else None


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Writes the tokens of every text, and ``end_id`` after each, to a new folder ``path``.

    ``tokenizer`` is the path of a ``tokenizer.json``; every worker must be able to open it and to write
    to ``path``. A null or empty text is ``end_id`` alone, null ids count as -1, and repeated rows are
    written each. An empty table gives an empty table of files. Columns other than the two named are
    ignored.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(tokenizer)
        kind = np.dtype("<u2" if max(encoder.library.get_vocab_size() - 1, end_id) < 1 << 16 else "<u4")
        store, folder = storage(path)
        name, ids, sizes = f"tokens-{uuid.uuid4().hex}", [], []
        with store.open_output_stream(f"{folder}/{name}.ids") as file:
            for batch in batches:
                for part, texts in text_slices(batch, "text"):
                    tokens, ends = encoder.encode(texts)
                    file.write(np.insert(tokens, ends[1:], end_id).astype(kind).tobytes())
                    ids.append(part.column("doc_id").to_numpy())
                    sizes.append(np.diff(ends) + 1)
        if not ids:
            store.delete_file(f"{folder}/{name}.ids")
            return
        borders = np.append(0, np.cumsum(np.concatenate(sizes)))
        with store.open_output_stream(f"{folder}/{name}.index") as file:
            file.write(bytes([kind.itemsize]) + EliasFano.encode(borders).to_bytes()
                       + EliasFano.encode(np.concatenate(ids)).to_bytes())
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "name": [name],
            "documents": [len(borders) - 1], "tokens": [int(borders[-1])]})

    store, folder = storage(path)
    store.create_dir(folder)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("doc_id"), F.col(text_col).alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, FILES)
     .write.parquet(f"{path}/files"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a folder: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the tokens of all documents before it, and ``ids`` are little-endian 32-bit numbers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*(batch.column(c).to_pylist() for c in ("name", "start")), strict=True):
                file = TokenFile(f"{path}/{name}")
                borders, doc_ids, low = file.borders.all(), file.doc_ids.all(), 0
                while low < len(doc_ids):
                    high = max(low + 1, int(np.searchsorted(borders, borders[low] + TOKENS_AT_ONCE, side="right")) - 1)
                    ends = borders[low:high + 1]
                    ids = file.read(int(ends[0]), int(ends[-1])).astype("<u4")
                    held = pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), high - low, [None, pa.py_buffer((ends - ends[0]) * 4), pa.py_buffer(ids)])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids[low:high]), pa.array(ends[:-1] + start), pa.array(np.diff(ends)), held.cast(pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])
                    low = high

    files = spark.read.schema(FILES).parquet(f"{path}/files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("part", "name", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    return (placed.repartitionByRange(max(1, files.count()), "part")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))


def token_file_digests(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> DataFrame:
    """Writes token files and returns where each document's tokens are in them, with their checksum."""
    write_tokens(docs, path, tokenizer, end_id)
    return read_tokens(docs.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token files of all documents with the 49k word vocabulary, in a new folder of the checkpoint folder."""
    return token_file_digests(spark.read.parquet(f"{base_dir}/documents.parquet"), scratch_path(spark, "tokens"),
                              os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
