"""Token counts of texts under a SentencePiece BPE model, without their ids.

Each text is merged as the library merges it: its characters are a linked list, a
heap holds the adjacent pairs that form a piece, and the pair of the lowest rank,
leftmost first, is merged until none is left.  The count is the number of initial
symbols less the number of merges.

No piece holds a space after another character, so words merge on their own, and a
worker merges each distinct word once.  A null text is empty and an empty text has no
tokens.  Strings such as "<s>" are ordinary text.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The library's mark for a space.
SPACE = "▁"
#: A word with the spaces before it, or the spaces at the end of a text.
_WORDS = re.compile(r" *[^ ]+| +")
#: Words whose counts a worker remembers before it starts anew, and their longest length.
REMEMBERED, LONGEST = 1_000_000, 64


class PieceCounter:
    """Counts tokens under one model, given as the content of its file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        kinds = {"control": self.library.is_control, "unknown": self.library.is_unknown, "byte": self.library.is_byte}
        ids = range(self.library.get_piece_size())
        plain = [i for i in ids if not any(is_kind(i) for is_kind in kinds.values())]
        self.ranks = {self.library.id_to_piece(i).replace(SPACE, " "): -self.library.get_score(i) for i in plain}
        self.neighbours = {piece[i:i + 2] for piece in self.ranks for i in range(len(piece) - 1)}
        if not any(map(self.library.is_byte, ids)) or any(map(self.library.is_unused, ids)):
            raise ValueError("the model must spell unknown characters as bytes and use all its pieces")
        if any(pair[1] == " " != pair[0] for pair in self.neighbours) or any(c not in self.ranks for p in self.ranks for c in p):
            raise ValueError("the model's pieces must not cross words, and their characters must be pieces")
        self.known: dict[str, int] = {}

    def _after_merges(self, word: str) -> int:
        """Symbols left of a word once no adjacent pair forms a piece."""
        rank, n = self.ranks.get, len(word)
        heap = [(r, i, i + 1, i + 2) for i in range(n - 1) if (r := rank(word[i:i + 2])) is not None]
        heapify(heap)
        ends, before, left = list(range(1, n + 1)), list(range(-1, n - 1)), n
        while heap:
            _, a, b, c = heappop(heap)
            if ends[a] != b or ends[b] != c:
                continue  # one of the two has merged since
            ends[a], ends[b], left = c, 0, left - 1
            if c < n:
                before[c] = a
                if (r := rank(word[a:ends[c]])) is not None:
                    heappush(heap, (r, a, c, ends[c]))
            if a and (r := rank(word[before[a]:c])) is not None:
                heappush(heap, (r, before[a], a, c))
        return left

    def _count_word(self, word: str) -> int:
        spelled = 0 if word.isascii() else sum(len(c.encode()) - 1 for c in word if c not in self.ranks)
        if len(word) <= LONGEST:
            return spelled + self._after_merges(word)
        # Cut a long run wherever no piece holds the two neighbours, so that the heap stays small.
        cuts = [0, *(i for i in range(1, len(word)) if word[i - 1:i + 1] not in self.neighbours), len(word)]
        return spelled + sum(self._after_merges(word[a:b]) for a, b in zip(cuts, cuts[1:]))

    def count(self, text: str) -> int:
        words, total = Counter(_WORDS.findall(self.library.normalize(text).replace(SPACE, " "))), 0
        for word, times in words.items():
            symbols = self.known.get(word)
            if symbols is None:
                symbols = self._count_word(word)
                if len(word) <= LONGEST:
                    if len(self.known) >= REMEMBERED:
                        self.known.clear()
                    self.known[word] = symbols
            total += times * symbols
        return total


@lru_cache(maxsize=1)
def counter(model: bytes) -> PieceCounter:
    """A worker's counter, kept from task to task."""
    return PieceCounter(model)


def with_token_counts(docs: DataFrame, model: bytes) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` of every ``text``; columns of these
    names are replaced, all others kept."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return texts.map(counter(shipped.value).count).astype("int64")

    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({"n_bytes": F.octet_length(text).cast("long"), "n_tokens": tokens(text)})
