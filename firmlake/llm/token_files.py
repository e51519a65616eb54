"""Token ids of a corpus as compressed binary files with short-document access.

Each range of ``doc_id`` becomes one file of zstandard frames, one frame per
document, all compressed with one dictionary that was trained on serialised id
arrays; short documents then compress as if they were part of a long text. An
index names each frame's file, offset and length, so a document is read alone
with one seek. The folder holds:

- ``dictionary``: the dictionary's bytes; its SHA-256 starts every file.
- ``frames/*.tok``: ``FTOK1\\n``, the 32-byte hash, then the frames. A frame
  holds ids as little-endian unsigned 16-bit integers (32-bit if the
  vocabulary is larger), the end id included.
- ``index``: Parquet, in order of ``doc_id``. Files that it doesn't name are
  left from attempts that failed.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from firmlake.llm.encoding import WordCachingEncoder
from firmlake.llm.tables import stored, text_slices

MAGIC = b"FTOK1\n"
END_ID = 0
LEVEL = 3
#: The dictionary is trained on this many documents, picked by a hash of their id.
DICTIONARY_DOCUMENTS, DICTIONARY_BYTES = 1000, 64 << 10

_NAMES = ["doc_id", "file", "shard", "offset", "length", "width", "n_tokens", "before"]
_INDEX = "doc_id long, file string, shard long, offset long, length long, width long, n_tokens long, before long"
_encoders: dict[str, WordCachingEncoder] = {}


def _encoder(vocabulary: str) -> WordCachingEncoder:
    """This worker's encoder; it keeps the words it has seen from task to task."""
    name = hashlib.sha256(vocabulary.encode()).hexdigest()
    if name not in _encoders:
        _encoders[name] = WordCachingEncoder(Tokenizer.from_str(vocabulary))
    return _encoders[name]


def _encoded(batch: pa.RecordBatch, vocabulary: str) -> Iterator[np.ndarray]:
    """Each text's ids and the end id, in the width that the vocabulary needs."""
    encoder = _encoder(vocabulary)
    width = "<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
    for ids in encoder.encode([t or "" for t in batch.column("text").to_pylist()]):
        yield np.frombuffer(ids + END_ID.to_bytes(4, "little"), "<u4").astype(width)


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, as executors and driver reach it alike."""
    return fs.FileSystem.from_uri(path)


def train_dictionary(docs: DataFrame, vocabulary: str) -> bytes:
    """A compression dictionary for id arrays; empty if there is too little text to train on."""
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(DICTIONARY_DOCUMENTS)
    chosen = stored(chosen.withColumnRenamed("doc_id", "chosen"), "token-dictionary-sample")
    sample = docs.join(chosen, F.col("doc_id") == F.col("chosen"), "left_semi").select("text").repartition(1)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = [ids.tobytes() for batch in text_slices(batches) for ids in _encoded(batch, vocabulary)]
        try:
            trained = zstandard.train_dictionary(DICTIONARY_BYTES, arrays, k=200, d=8).as_bytes()
        except zstandard.ZstdError:
            trained = b""
        yield pa.RecordBatch.from_arrays([pa.array([trained], pa.binary())], ["dictionary"])

    trained = sample.mapInArrow(train, "dictionary binary").first()
    return bytes(trained.dictionary) if trained else b""


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str) -> None:
    """Encode whole texts and write them, in order of ``doc_id``, into a new folder.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. The end
    id 0 follows each document. Null and empty texts hold only that. A null
    ``doc_id`` comes first; rows repeated under one id all stay, in order of
    their text. The tokenizer file must be a byte-level BPE in the format of
    the tokenizers library; the driver reads it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = f.read()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    dictionary = train_dictionary(docs, vocabulary)
    store, path = _folder(folder)
    store.create_dir(f"{path}/frames")
    with store.open_output_stream(f"{path}/dictionary") as f:
        f.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        name = f"{shard:06d}-{uuid.uuid4().hex}.tok"
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=known)
        store, path = _folder(folder)
        out, before = None, 0
        for batch in text_slices(batches):
            if out is None:
                out = store.open_output_stream(f"{path}/frames/{name}")
                out.write(MAGIC + hashlib.sha256(dictionary).digest())
                offset = len(MAGIC) + 32
            rows = []
            for ids in _encoded(batch, vocabulary):
                frame = compressor.compress(ids.tobytes())
                out.write(frame)
                rows.append((name, shard, offset, len(frame), ids.itemsize, len(ids), before))
                offset, before = offset + len(frame), before + len(ids)
            columns = [pa.array(column) for column in zip(*rows)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], _NAMES)
        if out is not None:
            out.close()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder, decompressed from its frame.

    Returns ``doc_id``, ``start`` (ids of all documents before it) and
    ``ids``, little-endian unsigned 32-bit integers. Filters on ``doc_id``
    given to the index first read only those frames: see ``read_documents``.
    """
    return read_documents(spark, folder, spark.read.parquet(f"{folder}/index"))


def read_documents(spark: SparkSession, folder: str, index: DataFrame) -> DataFrame:
    """The documents in some rows of a folder's index; a damaged or foreign file raises an error."""
    shards = spark.read.parquet(f"{folder}/index").groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # Stored, the one row per file has a known size, and joining it moves no ids.
    bases = stored(shards.select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base")), "token-file-starts")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _folder(folder)
        with store.open_input_stream(f"{path}/dictionary") as f:
            dictionary = f.read()
        expected = MAGIC + hashlib.sha256(dictionary).digest()
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        decompressor = zstandard.ZstdDecompressor(dict_data=known)
        name, file = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, found = batch.slice(start, 500), []
                for row in part.select(["file", "offset", "length", "width", "n_tokens"]).to_pylist():
                    if row["file"] != name:
                        name, file = row["file"], store.open_input_file(f"{path}/frames/{row['file']}")
                        if file.read(len(expected)) != expected:
                            raise ValueError(f"{name} was not written with this folder's dictionary")
                    ids = decompressor.decompress(file.read_at(row["length"], row["offset"]))
                    found.append(np.frombuffer(ids, f"<u{row['width']}").astype("<u4").tobytes())
                columns = [part.column("doc_id"), part.column("shard"), part.column("before"), pa.array(found, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "shard", "before", "ids"])

    documents = index.mapInArrow(read, "doc_id long, shard long, before long, ids binary")
    return documents.join(bases, "shard").select("doc_id", (F.col("base") + F.col("before")).alias("start"), "ids")
