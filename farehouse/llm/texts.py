"""Executor-side text processing on small Arrow batch slices, represented as code point arrays.

A task processes one slice at a time, so its memory usage depends only on the longest text.
Null texts are treated as empty. Words are delimited by spaces, tabs and line breaks.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farehouse.llm.arrays import group_indices, run_offsets, prefix_sums
from farehouse.llm.hashing import StringHasher

SLICE_BYTES = 1 << 18
SLICE_ROWS = 512

# Spark's default batch sizes are tuned for narrow rows and load too many long texts at once.
_BATCH_SIZE_CONFIGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4MB",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}

# Character classes. Letters come first so that `kind <= CAPITAL` matches any letter.
LETTER, CAPITAL, DIGIT, BLANK, STOP, EXCLAMATION, PUNCTUATION, SYMBOL = KINDS = range(8)

_KIND_OF_CHARACTER = {
    **dict.fromkeys(".?…。？", STOP),
    **dict.fromkeys("!¡！", EXCLAMATION),
    **dict.fromkeys("#%&*/@\\_[]{}", SYMBOL),
    **dict.fromkeys("\t\n\v\f\r", BLANK),
}
_KIND_OF_CATEGORY = {"L": LETTER, "M": LETTER, "N": DIGIT, "Z": BLANK, "P": PUNCTUATION}


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    default_kind = (
        CAPITAL if category == "Lu" else _KIND_OF_CATEGORY.get(category[0], SYMBOL)
    )
    return _KIND_OF_CHARACTER.get(character, default_kind)


@dataclass(frozen=True)
class Spans:
    """Word or line spans for a batch of texts. Text `i` has spans `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first span index and row index of each `width`-span window within a text."""
        offsets = prefix_sums((self.counts - width + 1).clip(min=0))
        row_idx = group_indices(offsets)
        return np.arange(offsets[-1]) + (self.offsets - offsets)[row_idx], row_idx


class Texts:
    """A batch of texts stored as one code point array, with a newline after each text."""

    def __init__(self, column: pa.Array):
        raw = column.cast(pa.large_binary()).to_pylist()
        strings = [(text or b"").decode(errors="replace") + "\n" for text in raw]
        self.codes = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
        self.offsets = prefix_sums(np.array([len(text) for text in strings], np.int64))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def translated(
        self, func: Callable[[str], int], dtype: type = np.uint32
    ) -> np.ndarray:
        """Map every character through `func`, calling it once per distinct character."""
        codes = self.codes.astype(np.intp)
        lookup_table = np.zeros(codes.max(initial=0) + 1, dtype)
        lookup_table[codes] = 1
        distinct_codes = np.flatnonzero(lookup_table)
        lookup_table[distinct_codes] = [
            func(chr(code)) for code in distinct_codes.tolist()
        ]
        return lookup_table[codes]

    def kinds(self) -> np.ndarray:
        """Return the class of each character."""
        return self.translated(_classify_char, np.uint8)

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the contiguous spans where `mask` is true. It must be false at line breaks."""
        starts, ends = (
            np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def words(self) -> Spans:
        return self.runs(
            (self.codes != 0x20) & (self.codes - np.uint32(0x09) > 0x0D - 0x09)
        )

    def lines(self, words: Spans) -> Spans:
        """Return the spans of lines with at least one word, excluding the newline."""
        ends = np.flatnonzero(self.codes == ord("\n"))
        starts = np.concatenate([[0], ends + 1])[:-1]
        has_word = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
        starts, ends = starts[has_word], ends[has_word]
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def names(self, spans: Spans) -> np.ndarray:
        """Return a content hash for each span."""
        return StringHasher(self.codes, spans.starts).up_to(spans.ends)


def count_kinds(kinds: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count characters by class, returning one row per segment between consecutive `offsets`."""
    sizes = np.diff(offsets, prepend=0, append=len(kinds))
    bin_idx = np.repeat(np.arange(len(sizes)) * len(KINDS), sizes)
    bin_idx += kinds
    return np.bincount(bin_idx, minlength=len(sizes) * len(KINDS)).reshape(
        -1, len(KINDS)
    )[1:-1]


def iter_slices(column: pa.Array) -> Iterator[slice]:
    """Split a text column into slices of roughly `SLICE_BYTES` bytes or `SLICE_ROWS` rows."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy() + SLICE_BYTES // SLICE_ROWS
    bounds = run_offsets(prefix_sums(sizes)[:-1] // SLICE_BYTES).tolist()
    return map(slice, bounds, bounds[1:])


def _use_small_batches(spark: SparkSession) -> None:
    """Configure small batch sizes without overriding values already set on the session."""
    for key, value in _BATCH_SIZE_CONFIGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def map_slices(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch, Texts], dict],
    schema: StructType | str,
) -> DataFrame:
    """Map each slice of `df` to columns with `kernel(batch, texts)`, where `texts` wraps `text`."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield pa.record_batch(
                    kernel(batch[row_slice], Texts(batch["text"][row_slice]))
                )

    _use_small_batches(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `kernel(texts, *other_columns)` one slice at a time."""

    def process_columns(*columns: pa.Array) -> pa.Array:
        text, *other_cols = columns
        slices = list(iter_slices(text)) or [slice(0, 0)]
        return pa.concat_arrays(
            [kernel(Texts(text[s]), *(col[s] for col in other_cols)) for s in slices]
        )

    _use_small_batches(SparkSession.active())
    return F.arrow_udf(process_columns, return_type)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert numeric lists of length `width` to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(-1, width)
