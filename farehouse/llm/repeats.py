"""Remove duplicate passages from a corpus, using recompression to detect them.

Shuffling every sliding window would move many times the corpus size. Instead, adjacent windows with
the same high-level symbol are shuffled as a single span:

1. If a symbol has only one span, its windows occur nowhere else.
2. If a symbol has multiple spans with the same digest, all of their windows are duplicates.
3. Only the windows of the remaining, ambiguous symbols are compared individually.

All counts use partial aggregation, so no task collects every occurrence of a frequent passage.
Windows are considered equal if both symbol and digest match (125 hash bits in total).
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farehouse.llm.arrays import (
    window_coverage_mask,
    group_sums,
    concat_ranges,
    run_offsets,
    prefix_sums,
)
from farehouse.llm.columns import PassthroughColumns
from farehouse.llm.hashing import RollingHasher, duplicate_mask_by_group
from farehouse.llm.recompression import anchor_windows
from farehouse.llm.texts import Spans, Texts, map_slices
from farehouse.operators.lineage import columnar_checkpoint

# The text hash distinguishes documents with duplicate or null ids.
_DOCUMENT_KEY = ["doc", "version"]
_WINDOW_SCHEMA = "doc bigint, version int, symbol bigint, digest bigint, first int"
_COUNTS_SCHEMA = "n_words bigint, n_removed bigint"


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove from `text` every word covered by a duplicated sequence of `window` words.

    All occurrences are removed, including those within one document. Duplicates are detected on the
    input text. Each word is removed with its trailing whitespace; other whitespace is preserved.
    Returns every row of `docs` with `n_words` and `n_removed`, overwriting any such columns.

    Null, empty and short texts are returned unchanged, and long texts are not truncated. Duplicate
    rows count as repeated text. The integer `doc_id` may be null or non-unique. Empty input returns
    an empty DataFrame.
    """
    count_cols = {name: F.col(name) for name in ("n_words", "n_removed")}
    return PassthroughColumns(docs).restore(
        _remove_repeated_windows(docs, window), **count_cols
    )


def deduplicate_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Like `remove_repeats`, but keep the input columns and drop rows with every word removed."""
    should_keep = (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
    return PassthroughColumns(docs).restore(
        _remove_repeated_windows(docs, window).where(should_keep)
    )


def _remove_repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("a window has at least one word")
    keyed_docs = docs.select(
        F.coalesce("doc_id", F.xxhash64("text")).alias("doc"),
        F.hash("text").alias("version"),
        *PassthroughColumns(docs).columns,
    )
    shared_spans = _find_shared_spans(keyed_docs.select(*_DOCUMENT_KEY, "text"), window)
    candidates = keyed_docs.join(shared_spans, _DOCUMENT_KEY, "left")
    # Both passes read the same columns, so Spark shuffles the texts once and reuses the exchange.
    annotated = candidates.join(
        _find_unique_windows(candidates, window), _DOCUMENT_KEY, "left"
    )
    schema = StructType(
        [*keyed_docs.drop(*_DOCUMENT_KEY).schema, *StructType.fromDDL(_COUNTS_SCHEMA)]
    )
    return map_slices(annotated, partial(_remove_repeated_words, width=window), schema)


def _find_shared_spans(docs: DataFrame, width: int) -> DataFrame:
    """Collect each document's spans whose symbol recurs. Only ambiguous spans keep the symbol."""
    spans = map_slices(
        docs, partial(_hash_spans, width=width), f"{_WINDOW_SCHEMA}, count int"
    )
    # Checkpoint first so that adaptive query execution (AQE) can split skewed symbols in the join.
    shared_symbols = columnar_checkpoint(
        spans.groupBy("symbol")
        .agg(
            F.count("*").alias("uses"),
            (F.min("digest") < F.max("digest")).alias("disputed"),
        )
        .where(F.col("uses") > 1)
        .drop("uses")
    )
    span = F.struct(
        "first", "count", F.when(F.col("disputed"), F.col("symbol")).alias("symbol")
    )
    return (
        spans.join(shared_symbols, "symbol")
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_set(span).alias("shared"))
    )


def _find_unique_windows(candidates: DataFrame, width: int) -> DataFrame:
    """Collect each document's windows that have an ambiguous symbol but occur only once."""
    ambiguous_docs = candidates.where(
        F.exists("shared", lambda span: span["symbol"].isNotNull())
    )
    location_aggs = [F.min(name).alias(name) for name in (*_DOCUMENT_KEY, "first")]
    return (
        map_slices(
            ambiguous_docs,
            partial(_hash_ambiguous_windows, width=width),
            _WINDOW_SCHEMA,
        )
        .groupBy("symbol", "digest")
        .agg(F.count("*").alias("uses"), *location_aggs)
        .where(F.col("uses") == 1)
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_list("first").alias("unique"))
    )


def _hash_spans(batch: pa.RecordBatch, texts: Texts, width: int) -> dict:
    words = texts.words()
    starts, row_idx = words.windows(width)
    anchors, window_hashes = anchor_windows(texts.names(words), starts, width)
    offsets = run_offsets(anchors, row_idx)
    run_starts = offsets[:-1]
    return {
        **{name: batch[name].take(row_idx[run_starts]) for name in _DOCUMENT_KEY},
        "symbol": anchors[run_starts].view(np.int64),
        "digest": np.diff(prefix_sums(window_hashes, np.uint64)[offsets]).view(
            np.int64
        ),
        "first": (starts[run_starts] - words.offsets[row_idx[run_starts]]).astype(
            np.int32
        ),
        "count": np.diff(offsets).astype(np.int32),
    }


def _flatten(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened list elements and the row index of each."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten(), np.repeat(np.arange(len(lists)), lengths)


def _shared_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Expand the batch's shared spans into windows: row index, symbol and first word offset."""
    spans, row_idx = _flatten(batch["shared"])
    counts = spans.field("count").to_numpy()
    span_idx = np.repeat(np.arange(len(spans)), counts)
    return pa.record_batch(
        {
            "owner": row_idx[span_idx],
            "symbol": spans.field("symbol").take(span_idx),
            "first": concat_ranges(spans.field("first").to_numpy(), counts).astype(
                np.int32
            ),
        }
    )


def _hash_ambiguous_windows(batch: pa.RecordBatch, texts: Texts, width: int) -> dict:
    words = texts.words()
    windows = _shared_windows(batch).drop_null()
    starts = words.offsets[windows["owner"].to_numpy()] + windows["first"].to_numpy()
    window_hashes = RollingHasher(texts.names(words)).between(starts, starts + width)
    return {
        **{name: batch[name].take(windows["owner"]) for name in _DOCUMENT_KEY},
        "symbol": windows["symbol"],
        "digest": window_hashes.view(np.int64),
        "first": windows["first"],
    }


def _repeated_word_mask(
    batch: pa.RecordBatch, texts: Texts, words: Spans, width: int
) -> np.ndarray:
    is_repeated = np.zeros(len(words), bool)
    shared = _shared_windows(batch)
    is_repeated[
        words.offsets[shared["owner"].to_numpy()] + shared["first"].to_numpy()
    ] = True
    unique_starts, row_idx = _flatten(batch["unique"])
    is_repeated[words.offsets[row_idx] + unique_starts.to_numpy()] = False
    # Periodic text repeats within a single span, which span counts cannot detect.
    starts, row_idx = words.windows(width)
    window_hashes = RollingHasher(texts.names(words)).between(starts, starts + width)
    is_repeated[starts[duplicate_mask_by_group(window_hashes, row_idx)]] = True
    return window_coverage_mask(np.flatnonzero(is_repeated), width, len(words))


def _remove_repeated_words(batch: pa.RecordBatch, texts: Texts, width: int) -> dict:
    words = texts.words()
    remove_mask = _repeated_word_mask(batch, texts, words, width)
    n_removed = group_sums(remove_mask, words.offsets)
    cleaned_texts = []
    for row in np.flatnonzero(n_removed):
        word_slice, (begin, end) = (
            slice(*words.offsets[row : row + 2]),
            texts.offsets[row : row + 2],
        )
        segment_lengths = np.diff(
            words.starts[word_slice], prepend=begin, append=end - 1
        )
        keep_mask = np.repeat(
            np.append(True, ~remove_mask[word_slice]), segment_lengths
        )
        cleaned_texts.append(
            texts.codes[begin : end - 1][keep_mask].tobytes().decode("utf-32-le")
        )
    text = batch["text"]
    text = pc.replace_with_mask(text, n_removed > 0, pa.array(cleaned_texts, text.type))
    passthrough = batch.drop_columns([*_DOCUMENT_KEY, "shared", "unique"])
    results = {"text": text, "n_words": words.counts, "n_removed": n_removed}
    return dict(zip(passthrough.column_names, passthrough.columns)) | results
