"""An interpolated modified Kneser-Ney language model of word pairs.

Spark tasks count words, then pairs, in sorted chunks; chunks meet by key range and
are merged to sorted arrays, one file for each range, in a folder that all workers
mount.  Scoring tasks map those files into memory, so that a worker holds no model
of its own and the page cache serves all of them.

Words are known by a 64-bit hash.  A word's number is its place in hash order; a
pair's key is made of both numbers.  Very frequent first words are split over
several ranges, so no file or task gathers all their pairs.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

#: Tokens that a task counts or scores at once.
CHUNK = 1 << 20
COUNTS = pa.schema([("range", pa.int32()), ("keys", pa.binary()), ("values", pa.binary())])
WRITTEN = pa.schema([("range", pa.int32()), ("size", pa.int64()), ("total", pa.int64()), ("classes", pa.list_(pa.int64())),
                     ("top", pa.list_(pa.int64())), ("top_counts", pa.list_(pa.int64()))])
SCORES = pa.schema([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])


def token_hashes(text: str) -> np.ndarray:
    """Hashes of a text's words, ASCII letters in lower case, and of its end."""
    from xxhash import xxh3_64_intdigest

    words = text.encode().lower().split()
    words.append(b"\n")  # no word has white space
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Rows with all their tokens and the place of each row's first token."""
    rows, tokens, size = [], [], 0
    for batch in batches:
        for i, text in enumerate(batch["text"]):
            rows.append(batch.slice(i, 1))
            tokens.append(token_hashes(text.as_py() or ""))
            size += len(tokens[-1])
            if size >= CHUNK:
                yield _chunk(rows, tokens)
                rows, tokens, size = [], [], 0
    if rows:
        yield _chunk(rows, tokens)


def _chunk(rows, tokens):
    return pa.Table.from_batches(rows), np.concatenate(tokens), np.concatenate(([0], np.cumsum([len(t) for t in tokens])[:-1]))


def by_range(keys: np.ndarray, values: np.ndarray, cuts: np.ndarray) -> pa.RecordBatch:
    """Ascending keys with their values, one row for each range that has any."""
    at = np.searchsorted(keys, cuts)
    edges = np.concatenate((at, [len(keys)]))
    full = np.flatnonzero(np.diff(edges))
    return pa.record_batch([pa.array(full, pa.int32()), [keys[edges[i]:edges[i + 1]].tobytes() for i in full],
                            [values[edges[i]:edges[i + 1]].astype(np.int64).tobytes() for i in full]], schema=COUNTS)


def merge(table: pa.Table, width: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their summed values, ``width`` of them each."""
    keys = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in table["keys"]])
    values = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in table["values"]]).reshape(-1, width)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(values[order], first)


class Shelf:
    """Sorted arrays in files by key range; ``cuts`` holds the first key of each range."""

    def __init__(self, folder: str, name: str, cuts: np.ndarray):
        self.folder, self.name, self.cuts = folder, name, cuts

    def path(self, part: int, column: str) -> str:
        return f"{self.folder}/{self.name}-{part:06d}-{column}.npy"

    def write(self, part: int, **columns: np.ndarray) -> None:
        """Each file appears whole, so a task that runs again does no harm."""
        for column, values in columns.items():
            own = f"{self.folder}/{uuid.uuid4().hex}.npy"
            np.save(own, values)
            os.replace(own, self.path(part, column))

    def find(self, keys: np.ndarray, *columns: str) -> tuple[np.ndarray, ...]:
        """The columns' values at ascending keys; ``place`` is the place in the
        range's file, and 0 (-1 for ``place``) stands for a missing key."""
        out = [np.full(len(keys), -1 if c == "place" else 0, np.int64) for c in columns]
        edges = np.concatenate((np.searchsorted(keys, self.cuts), [len(keys)]))
        for part in np.flatnonzero(np.diff(edges)):
            stored = mapped(self.path(part, "keys"))
            if stored is None or not len(stored):
                continue
            wanted = keys[edges[part]:edges[part + 1]]
            at = np.minimum(np.searchsorted(stored, wanted), len(stored) - 1)
            hit = stored[at] == wanted
            for values, column in zip(out, columns):
                values[edges[part]:edges[part + 1]][hit] = at[hit] if column == "place" else mapped(self.path(part, column))[at[hit]]
        return tuple(out)


@lru_cache(maxsize=1 << 16)
def mapped(path: str) -> np.ndarray | None:
    return np.load(path, mmap_mode="r") if os.path.exists(path) else None


def discounts(n: list[int]) -> np.ndarray:
    """Discounts for counts 0, 1, 2 and 3 or more from the numbers of entries that
    occur once to four times; half an occurrence where those are too few to tell."""
    if min(n) <= 0:
        return np.array([0, 0.5, 0.5, 0.5])
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0, *(min(k, max(0.0, k - (k + 1) * y * n[k] / n[k - 1])) for k in (1, 2, 3))])


@dataclass
class PairModel:
    words: Shelf
    pairs: Shelf
    first_word: np.ndarray
    n_words: int
    n_tokens: int
    n_pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    backoff: float

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of ascending hashes, -1 for unknown words."""
        (place,) = self.words.find(hashes, "place")
        part = np.searchsorted(self.words.cuts, hashes, side="right") - 1
        return np.where(place < 0, -1, place + self.first_word[part])

    def history(self, numbers: np.ndarray, column: str) -> np.ndarray:
        """A count of ascending word numbers as first words; text starts count as
        the word after the last."""
        part = np.searchsorted(self.first_word, numbers, side="right") - 1
        out = np.zeros(len(numbers), np.int64)
        for p in np.unique(part):
            stored = mapped(f"{self.words.folder}/history-{p:06d}-{column}.npy")
            if stored is not None:
                out[part == p] = stored[numbers[part == p] - self.first_word[p]]
        return out

    def score(self, hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count, base log10 and model log10 of each token."""
        unique, at = np.unique(hashes, return_inverse=True)
        number = self.numbers(unique)
        count, kinds = self.words.find(unique, "counts", "kinds")
        low = (kinds - self.word_discounts[np.minimum(kinds, 3)]) / max(1, self.n_pairs) + self.backoff / (self.n_words + 1)
        base = np.log10((count + 0.1) / (self.n_tokens + 0.1 * (self.n_words + 1)))
        before = np.concatenate(([0], number[at][:-1]))
        before[starts] = self.n_words
        known = before >= 0
        key = np.where(known & (number[at] >= 0), before * (self.n_words + 1) + number[at], -1)
        pair, pair_at = np.unique(key, return_inverse=True)
        (together,) = self.pairs.find(pair, "counts")
        together = together[pair_at]
        first, first_at = np.unique(before[known], return_inverse=True)
        total, *by_count = (self.history(first, c) for c in ("total", "once", "twice", "more"))
        free = sum(d * n for d, n in zip(self.pair_discounts[1:], by_count))
        chance = low[at]
        seen = np.maximum(total, 1)[first_at]
        chance[known] = np.where(total[first_at] > 0, (together[known] - self.pair_discounts[np.minimum(together[known], 3)]
                                                       + free[first_at] * chance[known]) / seen, chance[known])
        return count[at], base[at], np.log10(chance)


def mounted(path: str) -> str:
    """The folder behind a path that all workers mount, created if needed."""
    url = urlparse(path)
    if url.scheme not in ("", "file"):
        raise ValueError(f"the model is mapped into memory, so it needs a mounted folder, not {path}")
    os.makedirs(url.path, exist_ok=True)
    return url.path


def train(docs: DataFrame, folder: str, ranges: int | None = None) -> PairModel:
    """Count the ``text`` of all rows and keep the model in the new ``folder``.

    ``ranges`` is the number of key ranges, by default four for each input
    partition, so that files stay small however large the corpus is.
    """
    folder, texts = mounted(folder), docs.select("text")
    ranges = ranges or 4 * max(4, texts.rdd.getNumPartitions())
    words = Shelf(folder, "words", np.array([-(1 << 63) + i * (1 << 64) // ranges for i in range(ranges)], np.int64))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, _ in chunks(batches):
            yield by_range(*np.unique(tokens, return_counts=True), words.cuts)

    def write_words(table: pa.Table) -> pa.Table:
        part = table["range"][0].as_py()
        keys, counts = merge(table)
        counts = counts[:, 0]
        words.write(part, keys=keys, counts=counts)
        top = np.argsort(-counts)[:64]
        return _written(part, counts, top, counts[top])

    stats = _reduce(texts.mapInArrow(count_words, from_arrow_schema(COUNTS)), write_words)
    sizes = np.zeros(ranges + 1, np.int64)
    for row in stats:
        sizes[row["range"] + 1] = row["size"]
    first = np.cumsum(sizes)
    n_words, n_tokens = int(first[-1]), sum(r["total"] for r in stats)
    model = PairModel(words, None, first[:-1], n_words, n_tokens, 0, discounts([0] * 4), discounts([0] * 4), 1.0)
    if not n_words:
        model.pairs = Shelf(folder, "pairs", np.zeros(1, np.int64))
        return model

    # Ranges of pairs follow those of their first words; a first word with more than a range's share gets several.
    frequent = [(first[r["range"]] + i, n) for r in stats for i, n in zip(r["top"], r["top_counts"]) if n * ranges > n_tokens]
    frequent.append((n_words, n_tokens // ranges + 1))
    cuts = {int(f) * (n_words + 1) for f in first[:-1]}
    for word, n in frequent:
        pieces = -(-int(n) * ranges // n_tokens)
        cuts |= {int(word) * (n_words + 1) + i * (n_words + 1) // pieces for i in range(pieces + 1)}
    pairs = model.pairs = Shelf(folder, "pairs", np.array(sorted(cuts), np.int64))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, starts in chunks(batches):
            unique, at = np.unique(tokens, return_inverse=True)
            number = model.numbers(unique)[at]
            before = np.concatenate(([0], number[:-1]))
            before[starts] = n_words
            yield by_range(*np.unique(before * (n_words + 1) + number, return_counts=True), pairs.cuts)

    def write_pairs(table: pa.Table) -> pa.Table:
        part = table["range"][0].as_py()
        keys, counts = merge(table)
        counts = counts[:, 0]
        pairs.write(part, keys=keys, counts=counts,
                    classes=np.array([np.sum(counts == k) for k in (1, 2, 3, 4)] + [len(keys)]))
        before, second = np.divmod(keys, n_words + 1)
        start = np.flatnonzero(np.concatenate(([True], before[1:] != before[:-1])))
        columns = [counts, counts == 1, counts == 2, counts > 2]
        history = np.stack([np.add.reduceat(c.astype(np.int64), start) for c in columns] + [np.zeros(len(start), np.int64)], axis=1)
        second, kinds = np.unique(second, return_counts=True)
        follows = np.zeros((len(second), 5), np.int64)
        follows[:, 4] = kinds
        return pa.Table.from_batches([by_range(before[start], history, model.first_word), by_range(second, follows, model.first_word)])

    def write_histories(table: pa.Table) -> pa.Table:
        part = table["range"][0].as_py()
        keys, values = merge(table, width=5)
        size = int((first[part + 1] if part + 1 < ranges else n_words + 1) - first[part])
        all_values = np.zeros((size, 5), np.int64)
        all_values[keys - first[part]] = values
        kinds = all_values[:, 4][: int(sizes[part + 1])]
        words.write(part, kinds=kinds)
        history = Shelf(folder, "history", words.cuts)
        history.write(part, **{c: all_values[:, i].copy() for i, c in enumerate(("total", "once", "twice", "more"))})
        return _written(part, kinds, np.zeros(0, np.int64), np.zeros(0, np.int64))

    counted = texts.mapInArrow(count_pairs, from_arrow_schema(COUNTS))
    merged = counted.groupBy("range").applyInArrow(write_pairs, from_arrow_schema(COUNTS))
    kinds = np.sum([r["classes"] for r in _reduce(merged, write_histories)], axis=0)
    classes = np.sum([np.load(p) for i in range(len(pairs.cuts)) if os.path.exists(p := pairs.path(i, "classes"))], axis=0)
    model.n_pairs = int(classes[4])
    model.pair_discounts, model.word_discounts = discounts(classes[:4].tolist()), discounts(kinds[:4].tolist())
    by_kind = [kinds[0], kinds[1], n_words - kinds[0] - kinds[1]]
    model.backoff = float(model.word_discounts[1:] @ by_kind / model.n_pairs)
    return model


def _written(part: int, counts: np.ndarray, top: np.ndarray, top_counts: np.ndarray) -> pa.Table:
    classes = [int(np.sum(counts == k)) for k in (1, 2, 3, 4)]
    row = {"range": part, "size": len(counts), "total": int(counts.sum()), "classes": classes, "top": top.tolist(), "top_counts": top_counts.tolist()}
    return pa.Table.from_pylist([row], WRITTEN)


def _reduce(counted: DataFrame, write) -> list:
    """Write every range; one small row for each comes back."""
    return counted.groupBy("range").applyInArrow(write, from_arrow_schema(WRITTEN)).collect()


def with_scores(docs: DataFrame, model: PairModel) -> DataFrame:
    """Add ``n_tokens`` (words and the end), ``n_known``, ``base_score`` (smoothed
    single words) and ``score`` (the model's log10 probability of the whole text)
    to every row.  A null text is an empty one; words not seen in training share the
    probability of one unseen word."""
    kept = docs.drop(*(c for c in SCORES.names if c in docs.columns))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tokens, starts in chunks(batches):
            count, base, score = model.score(tokens, starts)
            sizes = np.diff(np.append(starts, len(tokens)))
            columns = sizes, np.add.reduceat((count > 0).astype(np.int64), starts), np.add.reduceat(base, starts), np.add.reduceat(score, starts)
            for field, values in zip(SCORES, columns):
                rows = rows.append_column(field, pa.array(values, field.type))
            yield from rows.combine_chunks().to_batches()

    return kept.mapInArrow(scores, StructType(kept.schema.fields + from_arrow_schema(SCORES).fields))
