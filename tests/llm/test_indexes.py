"""Wavelet matrix and FM-index against plain searches."""

import numpy as np
import pytest

from loanlens.llm.fm_index import FMIndex
from loanlens.llm.wavelet import WaveletMatrix


@pytest.mark.parametrize("size, symbols", [(0, 1), (1, 1), (64, 2), (65, 5), (1000, 70)])
def test_wavelet_matrix_answers_as_the_array_does(size, symbols):
    values = np.random.default_rng(size).integers(0, symbols, size).astype(np.uint32)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(values).to_bytes())
    assert matrix.decode().tolist() == values.tolist()
    assert matrix.access(np.arange(size)).tolist() == values.tolist()
    for symbol in range(symbols + 1):
        assert matrix.positions(symbol).tolist() == np.flatnonzero(values == symbol).tolist()
        assert matrix.count(symbol) == np.sum(values == symbol)
        assert matrix.rank([symbol], [size // 2])[0] == np.sum(values[:size // 2] == symbol)


@pytest.mark.parametrize("text", [[1], [2, 2, 2, 2, 2], [1, 2, 1, 2, 1, 3], list(np.random.default_rng(3).integers(1, 4, 300))])
def test_fm_index_finds_every_occurrence(text):
    index, text = FMIndex(np.array(text)), list(map(int, text))
    for length in (1, 2, 3):
        phrases = [p for p in np.ndindex(*[5] * length) if 0 not in p]
        low, high = index.search(np.array(phrases))
        for phrase, a, b in zip(phrases, low, high):
            expected = [i for i in range(len(text) - length + 1) if tuple(text[i:i + length]) == phrase]
            assert sorted(index.locate(np.arange(a, b)).tolist()) == expected
