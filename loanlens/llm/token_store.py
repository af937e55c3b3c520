"""Token ids of a corpus in wavelet-matrix files.

``write_tokens`` encodes documents in ascending id order and writes Parquet files
of segments; a segment holds whole documents, up to about ``segment_tokens`` ids,
as one wavelet matrix.  ``Segment`` gives token access, counting and occurrence
lookup straight from the stored bit-planes, and ``read_documents`` decodes the
files document by document.

Spark's own writer commits the files, so they may lie in any store Spark writes
to and a task that is run again leaves no half-written file.  Rows without an id
come first; rows that share an id are ordered by their text.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from .wavelet import WaveletMatrix

LONGS = pa.list_(pa.int64())
SEGMENTS = pa.schema([("part", pa.int64()), ("first_in_part", pa.int64()), ("n_tokens", pa.int64()),
                      ("doc_ids", LONGS), ("lengths", LONGS), ("planes", pa.binary())])
DOCUMENTS = pa.schema([(c, pa.int64()) for c in ("part", "start_in_part", "doc_id", "n_tokens", "ids_crc32")])

#: A space beside other white space: there the pieces between spaces don't encode on their own.
#: The pattern starts with the space, which is found faster than either of two patterns.
_SPACES = re.compile(r" (?:\s|(?<=\s ))")
#: How byte-level BPE vocabularies split a text to words.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Their letter for each byte: printable ones stand for themselves, the others follow from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_LETTERS = dict(zip((b for b in range(256) if b not in _PRINTABLE), count(256)))
#: Pieces, and as many words, whose ids a worker remembers before it starts anew.
REMEMBERED = 500_000


class Remembered(dict):
    """Values that are found when first asked for; a full table starts anew."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find = find

    def __missing__(self, key: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[key] = self.find(key)
        return found


class Encoder:
    """Encodes texts to little-endian 32-bit ids.

    A byte-level BPE vocabulary splits a text before each single space, so the
    ids of "a b" are those of "a" and " b".  Each distinct piece is split to the
    vocabulary's words once, and each distinct word is encoded once.  Texts that
    hold an added token, such as "<|endoftext|>", go to the library as a whole.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.content]
        self.tokenize = self.tokenizer.model.tokenize
        self.stored = {i: struct.pack("<I", i) for i in self.tokenizer.get_vocab().values()}
        self.words = Remembered(self._word)
        self.pieces = Remembered(self._piece)  # by their text after the space

    def _word(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():  # only the space has another letter
            letters = word.replace(" ", "Ġ")
        else:
            letters = word.encode().decode("latin-1").translate(_LETTERS)
        return b"".join([self.stored[t.id] for t in self.tokenize(letters)])

    def _split(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, _WORDS.findall(text)))

    def _piece(self, piece: str) -> bytes:
        return self._word(" " + piece) if piece.isascii() and piece.isalpha() else self._split(" " + piece)

    def encode(self, text: str) -> bytes:
        if self.tokenizer.normalizer or _SPACES.search(text) or any(t in text for t in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *rest = text.split(" ")
        return self._split(first) + b"".join(map(self.pieces.__getitem__, rest))


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Encoder:
    """A worker's encoder, kept from task to task."""
    return Encoder(tokenizer_json)


class Segment:
    """Documents of one segment: token access, counts and occurrences."""

    def __init__(self, doc_ids, lengths, planes: bytes):
        self.doc_ids, self.ends = doc_ids, np.cumsum(np.asarray(lengths, np.int64))
        self.planes = planes

    @cached_property
    def tokens(self) -> WaveletMatrix:
        return WaveletMatrix.from_bytes(self.planes)

    def occurrences(self, token: int) -> list[tuple[int, int]]:
        """(document id, offset in the document) of each occurrence of a token."""
        at = self.tokens.positions(token)
        doc = np.searchsorted(self.ends, at, side="right")
        starts = np.concatenate(([0], self.ends))
        return [(self.doc_ids[d], int(p - starts[d])) for d, p in zip(doc, at)]


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, segment_tokens: int = 1 << 20) -> None:
    """Encode ``text`` of every row, end each document with ``end_id`` and write
    the segments to the new folder ``path``, in ascending ``doc_id`` order.

    ``tokenizer_json`` is the content of a byte-level BPE file of the
    tokenizers library.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, first = encoder(shipped.value).encode, TaskContext.get().partitionId(), 0
        ids, docs, size = [], [], 0

        def closed() -> pa.RecordBatch:
            planes = WaveletMatrix.build(np.frombuffer(b"".join(docs), "<u4")).to_bytes()
            row = {"part": part, "first_in_part": first, "n_tokens": size, "doc_ids": ids,
                   "lengths": [len(d) // 4 for d in docs], "planes": planes}
            return pa.RecordBatch.from_pylist([row], SEGMENTS)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(doc_id)
                docs.append(encode(text.as_py()) + end)
                size += len(docs[-1]) // 4
                if size >= segment_tokens:
                    yield closed()
                    ids, docs, first, size = [], [], first + size, 0
        if docs:
            yield closed()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, from_arrow_schema(SEGMENTS)).write.option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian 32-bit integers)."""
    stored = spark.read.schema(from_arrow_schema(SEGMENTS)).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch[c][i] for c in SEGMENTS.names}
                ids = WaveletMatrix.from_bytes(row["planes"].as_py()).decode().astype("<u4")
                lengths = np.array(row["lengths"].as_py(), np.int64)
                ends = np.cumsum(lengths)
                crcs = [zlib.crc32(ids[b - n:b]) for b, n in zip(ends, lengths)]
                yield pa.record_batch([np.full(len(ends), row["part"].as_py()), row["first_in_part"].as_py() + ends - lengths,
                                       row["doc_ids"].values, lengths, crcs], schema=DOCUMENTS)

    # One row for each file that was written: its size is the number of partitions, whatever the corpus holds.
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("part_start"))
    decoded = stored.mapInArrow(documents, from_arrow_schema(DOCUMENTS)).join(F.broadcast(parts), "part")
    return decoded.select("doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32")
