"""Find test-set phrases in training documents with an FM-index per shard.

Tasks gather documents into shards and index each shard's words.  Every window of
``window`` consecutive words of a test item (the whole item if it is shorter) is
searched backwards through the index's wavelet ranks; occurrences are located
from sampled suffix positions and merged to spans per document.

A shard's index holds the runs of words that occur in some test item.  Any other
word ends a phrase, so nothing that could match is left out.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ..session import stage
from .fm_index import FMIndex

RESULT = pa.schema([("n_words", pa.int64()), ("n_hit", pa.int64()), ("item_ids", pa.list_(pa.string())),
                    ("items_sha256", pa.string()),
                    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
#: Bytes to words: ASCII letters in lower case, digits and all non-ASCII bytes stay, the rest separates.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_FOLD).split()


class Phrases:
    """Distinct windows of the test items, as matrices of word numbers by length."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item_id, text in items:
            # 0 stands for foreign words, 1 for the ends of runs.
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 2) for w in words_of(text)]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                owners[tuple(ids[i:i + window])].add(item_id)
        by_length = defaultdict(list)
        for phrase in owners:
            by_length[len(phrase)].append(phrase)
        self.matrices = {n: np.array(rows, np.uint32) for n, rows in by_length.items()}
        self.owners = {n: [sorted(owners[p]) for p in rows] for n, rows in by_length.items()}
        self.shortest = min(by_length, default=0)


def _indexed_runs(ids: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of known words that a phrase fits in, each ended by 1, and the
    place in ``ids`` of every symbol."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], ids > 1, [0])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    fits = ends - starts >= shortest
    starts, sizes = starts[fits], (ends - starts)[fits] + 1
    at = np.repeat(starts - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())
    text = np.append(ids, np.uint32(1))[at]
    text[np.cumsum(sizes) - 1] = 1
    return text, at


def search_shard(texts: list[str], phrases: Phrases, earlier: list[dict] | None = None) -> list[dict]:
    """One row with the fields of ``RESULT`` for each text of a shard, merged with the
    rows that other test items gave ``earlier``."""
    get, parts = phrases.vocabulary.get, []
    for text in texts:
        words = words_of(text)
        parts += [np.fromiter(map(get, words, repeat(0)), np.uint32, len(words)), np.zeros(1, np.uint32)]
    n_words = np.array([len(p) for p in parts[::2]], np.int64)
    ids = np.concatenate(parts) if parts else np.zeros(0, np.uint32)
    starts = np.concatenate(([0], np.cumsum(n_words + 1)))
    hit, found = np.zeros(len(ids) + 1, np.int64), [set() for _ in texts]
    text, at = _indexed_runs(ids, phrases.shortest)
    index = FMIndex(text) if len(text) and phrases.matrices else None
    for length, matrix in phrases.matrices.items() if index else ():
        low, high = index.search(matrix)
        sizes = high - low
        which = np.repeat(np.arange(len(matrix)), sizes)
        rows = np.arange(sizes.sum()) + np.repeat(low - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes)
        begin = at[index.locate(rows)]
        np.add.at(hit, begin, 1)
        np.add.at(hit, begin + length, -1)
        doc = np.searchsorted(starts, begin, side="right") - 1
        for d, w in np.unique(np.stack((doc, which)), axis=1).T:
            found[d].update(phrases.owners[length][w])
    covered = np.cumsum(hit[:-1]) > 0
    out = []
    for i, text in enumerate(texts):
        marks = covered[starts[i]:starts[i] + n_words[i]]
        if earlier and earlier[i]["spans"]:
            marks = marks | _words_inside(text, earlier[i]["spans"])
            found[i].update(earlier[i]["item_ids"])
        items = sorted(found[i])
        out.append({"n_words": int(n_words[i]), "n_hit": int(marks.sum()), "item_ids": items,
                    "items_sha256": hashlib.sha256(",".join(items).encode()).hexdigest(),
                    "spans": _spans(text, marks) if items else []})
    return out


def _spans(text: str, marks: np.ndarray) -> list[dict]:
    """Merged spans of hit words, in code points from the first to the last word."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], marks, [0])).astype(np.int8)))
    words = [m.span() for m in _WORD.finditer(text)]
    return [{"start": words[a][0], "end": words[b - 1][1]} for a, b in zip(edges[::2], edges[1::2])]


def _words_inside(text: str, spans: list[dict]) -> np.ndarray:
    """Which words of the text lie in one of the ordered spans."""
    words = np.array([m.start() for m in _WORD.finditer(text)])
    low, high = (np.array([s[side] for s in spans]) for side in ("start", "end"))
    at = np.searchsorted(low, words, side="right") - 1
    return (at >= 0) & (words < high[at])


def find_test_phrases(docs: DataFrame, items: DataFrame, window: int = 13, words_per_hit: int = 20,
                      shard_bytes: int = 1 << 24, max_item_chars: int = 1 << 23) -> DataFrame:
    """Add to every row of ``docs`` (``text``) what it shares with ``items``
    (``item_id``, ``text``): ``n_words``, ``n_hit`` words inside phrases,
    ``n_items`` and ``item_ids``, their ``items_sha256``, merged ``spans`` to
    remove, and ``contaminated``, true if there is a hit for every ``words_per_hit``
    words.

    Texts without words, documents or items, match nothing; repeated items count
    once by id, and items without an id are ignored.  Test items are sent to every
    worker, at most about ``max_item_chars`` of their text at once: larger test sets
    are searched part by part, and the parts' findings merged.
    """
    items = items.filter("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    parts = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // max_item_chars))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    found = docs.drop(*RESULT.names, "n_items", "contaminated")
    for i in range(parts):
        found = _search(found, items.filter(part == i), window, shard_bytes)
        if i + 1 < parts:  # so that no worker holds the items of two parts
            found = stage(found, docs.sparkSession, "searched")
    return found.withColumns({"n_items": F.size("item_ids").cast("long"),
                              "contaminated": (F.col("n_hit") > 0) & (F.col("n_hit") * words_per_hit >= F.col("n_words"))})


def _search(docs: DataFrame, items: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """``docs`` with the fields of ``RESULT``, added to those they may already have."""
    shipped = docs.sparkSession.sparkContext.broadcast(Phrases([tuple(r) for r in items.collect()], window))
    kept, again = docs.drop(*RESULT.names), RESULT.names[0] in docs.columns
    kept_names = kept.columns

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def shard(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
            rows = pa.Table.from_batches(batches)
            earlier = rows.select(["item_ids", "spans"]).to_pylist() if again else None
            found = pa.Table.from_pylist(search_shard([t or "" for t in rows["text"].to_pylist()], shipped.value, earlier), RESULT)
            rows = rows.select(kept_names)
            for name in RESULT.names:
                rows = rows.append_column(name, found[name])
            return rows.combine_chunks().to_batches()

        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.nbytes
            if size >= shard_bytes:
                yield from shard(waiting)
                waiting, size = [], 0
        if waiting:
            yield from shard(waiting)

    return docs.mapInArrow(search, StructType(kept.schema.fields + from_arrow_schema(RESULT).fields))


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their own columns."""
    return find_test_phrases(docs, items, **options).filter("not contaminated").select(*docs.columns)
