"""The words of many texts at once, as numbers: each distinct word is looked at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

CHUNK = 4 << 20  # bytes of text split together


def chunks(batch: pa.RecordBatch, column: int, size: int = CHUNK) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts in this column have about ``size`` bytes; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    of = np.cumsum(sizes, dtype=np.int64) // size
    starts = np.flatnonzero(np.append(True, of[1:] != of[:-1])) if len(of) else []
    for start, end in zip(starts, [*starts[1:], len(of)]):
        yield batch.slice(start, end - start)


def coded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All words of the texts in order: the number of each, the text it stands in, and the distinct words by number.

    Words are what ASCII white space separates; NULL and blank texts have none.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = split.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    of = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    blank = pc.index(words.dictionary, "").as_py()  # stands before leading white space
    if blank >= 0:
        real = codes != blank
        codes, of = codes[real], of[real]
    return codes, of, words.dictionary


def hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word; the same word has the same hash in every task."""
    known = words.dictionary_encode()
    return pd.util.hash_array(known.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)[known.indices.to_numpy()]
