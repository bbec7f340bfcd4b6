"""Token-id files with constant-time keyed access.

:func:`write_token_files` encodes documents with a tokenizers-library model
and writes shards in ascending document order.  A shard is two files:

* ``<name>.ids``: the raw little-endian ids of its documents, one after the
  other, each document closed by the end id.  Ids take two bytes when the
  vocabulary fits, else four.
* ``<name>.npz``: the index.  A minimal perfect hash maps a document key to a
  slot; the slot stores a fingerprint of its key and the document's row; the
  row gives the position in the id file.

The manifest lists each shard with its first and last key, so looking up a
document opens one shard's index (:func:`read_document`).

Tasks write under names of their own and return them, and only returned names
enter the manifest, so a repeated or lost task leaves no wrong data behind.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.batches import read_table, text_or_empty
from tarmac.llm.mphf import PerfectHash, mix
from tarmac.llm.word_cache import WordCache, tokenizer_file
from tarmac.sources.workdir import materialize, run_dir

MANIFEST = "task int, part int, file string, n_docs long, n_tokens long, first_key long, last_key long"
#: A shard is closed once it holds so many ids or documents; both bound a task's memory.
SHARD_IDS, SHARD_DOCS = 64 << 20, 1 << 20
FINGERPRINT_SEED = 1001


class _ShardWriter:
    """One open shard: ids stream to storage, the index is kept until the shard closes."""

    def __init__(self, folder: str, width: int):
        self.file = f"{folder}/{uuid.uuid4().hex}"
        self.system, path = fs.FileSystem.from_uri(self.file)
        self.system.create_dir(path.rpartition("/")[0], recursive=True)
        self.path, self.width = path, width
        self.out = self.system.open_output_stream(path + ".ids")
        self.keys, self.known, self.ends, self.end = [], [], [], 0

    def add(self, key: int | None, payload: bytes) -> None:
        self.out.write(payload)
        self.end += len(payload) // self.width
        self.keys.append(key or 0)
        self.known.append(key is not None)
        self.ends.append(self.end)

    def close(self) -> tuple[str, int, int, int | None, int | None]:
        self.out.close()
        keys, known = np.array(self.keys, np.int64), np.array(self.known, bool)
        distinct, rows = np.unique(keys[known], return_index=True)
        rows = np.flatnonzero(known)[rows]
        table = PerfectHash.build(distinct)
        slots = table.slots(distinct)
        row, fingerprint = np.zeros(distinct.size, np.int64), np.zeros(distinct.size, np.uint32)
        row[slots] = rows
        fingerprint[slots] = mix(distinct, FINGERPRINT_SEED).astype(np.uint32)
        buffer = io.BytesIO()
        np.savez(buffer, keys=keys, known=known, ends=np.array(self.ends, np.int64), row=row, width=self.width,
                 fingerprint=fingerprint, words=table.words, sizes=table.sizes)
        with self.system.open_output_stream(self.path + ".npz") as out:
            out.write(buffer.getvalue())
        ends = (int(distinct[0]), int(distinct[-1])) if distinct.size else (None, None)
        return self.file, len(self.keys), self.end, *ends


class TokenShard:
    """Read access to one shard."""

    def __init__(self, file: str):
        system, path = fs.FileSystem.from_uri(file)
        with system.open_input_stream(path + ".npz") as f:
            index = dict(np.load(io.BytesIO(f.read())))
        self.keys, self.known, self.ends = index["keys"], index["known"], index["ends"]
        self.row, self.fingerprint = index["row"], index["fingerprint"]
        self.table = PerfectHash(index["words"], index["sizes"])
        self.width = int(index["width"])
        self.ids_file = system.open_input_file(path + ".ids")

    def rows_of(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key by way of the index, -1 for keys the shard does not hold."""
        keys = np.asarray(keys, np.int64)
        slots = self.table.slots(keys)
        if not self.row.size:
            return slots
        there = (slots >= 0) & (self.fingerprint[slots] == mix(keys, FINGERPRINT_SEED).astype(np.uint32))
        rows = np.where(there, self.row[slots], -1)
        return np.where(self.keys[rows] == keys, rows, -1)

    def read_row(self, row: int) -> np.ndarray:
        """Ids of one document, end id included."""
        start = int(self.ends[row - 1]) if row else 0
        data = self.ids_file.read_at((int(self.ends[row]) - start) * self.width, start * self.width)
        return np.frombuffer(data, f"<u{self.width}")

    def get(self, key: int) -> np.ndarray | None:
        """Ids of the document with this key, or None."""
        row = int(self.rows_of(np.array([key]))[0])
        return None if row < 0 else self.read_row(row)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Encode ``docs`` into shards under ``folder`` and return the manifest, one row per shard.

    A NULL text counts as empty and yields the end id alone.  Rows with a NULL
    key come first and are stored without an index entry; of rows that share a
    key, the index leads to the first.  Other columns are ignored.
    """
    ordered = (docs.select(F.col(key).cast("long").alias("key"), text_or_empty(text).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache.shared(tokenizer)
        end = np.array([end_id], f"<u{cache.width}").tobytes()
        task, part, shard, done = TaskContext.get().partitionId(), 0, None, []
        for batch in batches:
            for row_key, value in zip(batch.column("key"), batch.column("text")):
                shard = shard or _ShardWriter(folder, cache.width)
                shard.add(row_key.as_py(), cache.encode(value.as_buffer().to_pybytes()) + end)
                if shard.end >= SHARD_IDS or len(shard.keys) >= SHARD_DOCS:
                    done.append((task, part, *shard.close()))
                    part, shard = part + 1, None
        if shard:
            done.append((task, part, *shard.close()))
        if done:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*done), (pa.int32(), pa.int32(), pa.string(), *[pa.int64()] * 4))],
                names=["task", "part", "file", "n_docs", "n_tokens", "first_key", "last_key"])

    return materialize(ordered.mapInArrow(write, MANIFEST))


def read_document(manifest: DataFrame, key: int) -> np.ndarray | None:
    """Ids of the document with this key, or None.

    Shards are in the order of their keys, so one holds the key; only where rows
    that share it lie across an edge do two claim it, and the first counts.
    """
    shard = manifest.where(f"{int(key)} between first_key and last_key").orderBy("task", "part").first()
    return TokenShard(shard["file"]).get(key) if shard else None


def scan_token_files(manifest: DataFrame) -> DataFrame:
    """Read shards back: one row per document with its place in the whole sequence and a checksum.

    ``start`` counts the ids of all documents before this one; ``ids_crc32`` is
    the CRC-32 of the ids as little-endian 32-bit integers.
    """
    # One short row per shard of up to 64 million ids, so a single ordered window is small.
    before = Window.orderBy("task", "part").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                shard = TokenShard(file)
                rows = np.arange(shard.keys.size)
                found = shard.rows_of(shard.keys)
                # The index leads to a key's only row, or to the first of rows that share a key.
                if ((found < 0) | (found > rows))[shard.known].any():
                    raise ValueError(f"the index of {file} misses documents it holds")
                for lo in range(0, rows.size, 10_000):
                    part = rows[lo:lo + 10_000]
                    ids = [shard.read_row(int(r)) for r in part]
                    begin = np.where(part > 0, shard.ends[part - 1], 0) + start
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(shard.keys[part], pa.int64(), mask=~shard.known[part]), pa.array(begin, pa.int64()),
                         pa.array([x.size for x in ids], pa.int64()),
                         pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64())],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"])

    shards = max(1, manifest.count())
    return placed.repartition(shards, "file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document to token files and report each document's place, length and checksum."""
    docs = read_table(spark, tables_dir, "documents")
    manifest = write_token_files(docs, run_dir(spark, "token-files"), tokenizer or tokenizer_file("word_bpe_49k.json"),
                                 end_id=1)
    return scan_token_files(manifest)
