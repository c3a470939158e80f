"""Exact substring deduplication for corpora too large for a single suffix array.

A byte is removed if any window containing it also occurs elsewhere (Lee et al., 2022). Identical
windows have the same anchor (see ``minimizers``), so a suffix array over an anchor's segments
finds all of their duplicate windows across the corpus:

1. Count segments per anchor. A segment with a unique anchor needs no comparison with others.
2. Extract the remaining segments and deduplicate them, recording the number of copies.
3. Re-split the segments of hot anchors using longer n-grams, until each anchor fits in a task.
4. Repartition by anchor. Tasks build suffix arrays over 512 KiB of segments at a time.
5. Group the unique windows by document, and remove the bytes of all other windows.

Only unique windows are joined back to their documents, and each has a single location. Even a
passage shared by a third of all documents is one row after the first shuffle and never a join key.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlytics.functions.arrays import bind
from reviewlytics.llm.batches import (
    flat_map_texts,
    run_ends,
    run_starts,
    rebatch_by_key,
)
from reviewlytics.llm.documents import ROW_KEY, Documents, skew_safe_join
from reviewlytics.llm.minimizers import split_by_minimizer
from reviewlytics.llm.suffix_array import mark_repeated_windows
from reviewlytics.operators.frames import join_lookup, union_all
from reviewlytics.sources.scratch import scratch_scope

_RANGE_SCHEMA = "id_hash long, text_hash long, first int, end int"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Larger arrays do not fit in the CPU cache; a single anchor may still exceed this limit.
_SUFFIX_ARRAY_BYTES = 2**19

# N-gram size for each splitting pass, as a fraction of the window. The last uses the full window.
_NGRAM_WIDTH_RATIOS = (0.32, 0.72, 0.94, 1.0)


def remove_repeats(
    docs: DataFrame, width: int = 200, max_anchor_bytes: int = 2**19
) -> DataFrame:
    """Remove the bytes covered by any ``width``-byte window that occurs more than once.

    Adds ``removed``, the maximal duplicate spans as ``(start, end)``, and ``kept``, the remaining
    UTF-8 bytes, which may include partial characters. All occurrences are removed, including the
    first. Duplicate windows may overlap or occur in the same document, but a window never crosses
    a document boundary. ``max_anchor_bytes`` affects only partitioning, never the result.

    Null text is treated as empty, and text shorter than a window is kept in full. Each row is a
    document regardless of its id: duplicate rows count as copies, and each gets a result. Other
    columns pass through unless an output column has the same name.
    """
    if width < 1:
        raise ValueError("A window needs at least one byte")
    documents = Documents(docs)
    texts = documents.keyed().select(*ROW_KEY, documents.utf8.alias("text"))
    min_ngram_size, *larger_ngram_sizes = sorted(
        {max(round(ratio * width), 1) for ratio in _NGRAM_WIDTH_RATIOS}
    )
    duplicate_keys = documents.save(texts.groupBy(*ROW_KEY).count().filter("count > 1"))
    with scratch_scope() as scope, _eager_shuffle_cleanup(docs.sparkSession):
        singletons = documents.save(
            _merge_ranges_by_document(
                _singleton_anchor_ranges(texts, width, min_ngram_size)
            )
        )
        is_fully_unique = F.get("ends", 0) - F.get("firsts", 0) == F.length("text") - (
            width - 1
        )
        candidate_docs = (
            skew_safe_join(texts, singletons, ROW_KEY, "left", duplicate_keys)
            .filter(~is_fully_unique.eqNullSafe(True))
            .withColumns({"first": F.lit(0), "copies": F.lit(1)})
        )
        segments = documents.save(
            _distinct_segments(candidate_docs, width, min_ngram_size)
        )
        within_limit_dfs = []
        for ngram_size in larger_ngram_sizes:
            anchor_sizes = segments.groupBy("anchor").agg(F.sum("size").alias("size"))
            hot_anchors = documents.save(
                anchor_sizes.filter(F.col("size") > max_anchor_bytes).select("anchor")
            )
            if hot_anchors.isEmpty():
                break
            within_limit_dfs.append(
                join_lookup(segments, hot_anchors, ["anchor"], "left_anti")
            )
            hot_segments = join_lookup(segments, hot_anchors, ["anchor"], "left_semi")
            segments = documents.save(
                _distinct_segments(hot_segments, width, ngram_size)
            )

        suffix_array_ranges = (
            union_all([*within_limit_dfs, segments])
            .repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(partial(_find_unique_windows, width=width), _RANGE_SCHEMA)
        )
        singleton_ranges = singletons.select(
            *ROW_KEY, F.inline(F.arrays_zip("firsts", "ends"))
        )
        unique_ranges = documents.save(
            _merge_ranges_by_document(suffix_array_ranges.union(singleton_ranges))
        )
        scope.keep(unique_ranges)

    rows = skew_safe_join(
        documents.keyed(), unique_ranges, ROW_KEY, "left", duplicate_keys
    )
    n_bytes = F.octet_length(documents.text)
    rows = rows.withColumn("spans", _unique_spans(n_bytes, width))
    return documents.restore(
        rows, removed=_gap_spans(n_bytes), kept=bind(documents.utf8, _concat_span_bytes)
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files without waiting for garbage collection, since each step is saved."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _singleton_anchor_ranges(
    texts: DataFrame, width: int, ngram_size: int
) -> DataFrame:
    """Return the window ranges of segments whose anchor occurs once, without shuffling text."""

    def extract_anchors(batch: pa.RecordBatch) -> tuple:
        segments = split_by_minimizer(batch["text"].to_pylist(), width, ngram_size)
        return segments.text_no, (
            segments.anchor,
            segments.first,
            segments.end,
            segments.may_repeat_itself,
        )

    is_singleton = (F.count("*") == 1) & ~F.max("recurs")
    return (
        flat_map_texts(
            texts,
            extract_anchors,
            ROW_KEY,
            "anchor long, first int, end int, recurs boolean",
        )
        .groupBy("anchor")
        .agg(
            is_singleton.alias("alone"),
            *_singleton_aggregates(*ROW_KEY, "first", "end")
        )
        .filter("alone")
    )


def _distinct_segments(df: DataFrame, width: int, ngram_size: int) -> DataFrame:
    """Split texts or segments and deduplicate, skipping windows between ``firsts`` and ``ends``."""

    def extract_segments(batch: pa.RecordBatch) -> tuple:
        texts = batch["text"].to_pylist()
        text_no, anchor, first, end, _ = split_by_minimizer(texts, width, ngram_size)
        if "firsts" in batch.schema.names:
            n_starts, n_ends = (
                _count_preceding_bounds(batch[name], text_no, first)
                for name in ("firsts", "ends")
            )
            is_shared = n_starts == n_ends
            text_no, anchor, first, end = (
                v[is_shared] for v in (text_no, anchor, first, end)
            )
        byte_ranges = zip(text_no.tolist(), first.tolist(), (end + width - 1).tolist())
        segment_texts = [texts[index][start:stop] for index, start, stop in byte_ranges]
        return text_no, (anchor, first, segment_texts)

    passthrough_cols = [*ROW_KEY, "first", "copies"]
    return (
        flat_map_texts(
            df,
            extract_segments,
            passthrough_cols,
            "anchor long, offset int, text binary",
        )
        .withColumn("first", F.col("first") + F.col("offset"))
        .groupBy("anchor", "text")
        .agg(F.sum("copies").alias("copies"), *_singleton_aggregates(*ROW_KEY, "first"))
        .withColumn("size", F.length("text"))
    )


def _singleton_aggregates(*names: str) -> list[Column]:
    """Build aggregates that return a single-row group's values; not valid for larger groups."""
    return [F.min(name).alias(name) for name in names]


def _count_preceding_bounds(
    bounds: pa.ListArray, text_no: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Count the sorted bounds, across all texts, at or before each (text, position) pair."""
    text_indices = np.arange(len(bounds)).repeat(
        pc.list_value_length(bounds).fill_null(0)
    )
    packed_bounds = text_indices << 32 | bounds.flatten().to_numpy()
    return np.searchsorted(packed_bounds, text_no << 32 | positions, "right")


def _find_unique_windows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of windows that occur exactly once, using suffix arrays."""
    candidate_batches = (
        batch
        for segments in rebatch_by_key(batches, "anchor", _SUFFIX_ARRAY_BYTES)
        for batch in _drop_fully_duplicated_anchors(segments).to_batches()
    )
    for anchor_batch in rebatch_by_key(
        candidate_batches, "anchor", _SUFFIX_ARRAY_BYTES
    ):
        # The order and separator only affect speed: directly concatenating similar segments would
        # link neighbouring suffix groups, reducing the step size during suffix array construction.
        segments = anchor_batch.take(
            np.random.default_rng(0).permutation(len(anchor_batch))
        )
        sizes = segments["size"].to_numpy() + 1
        starts = np.cumsum(sizes) - sizes
        run_lengths = np.column_stack(
            [sizes - width, np.full(len(sizes), width)]
        ).ravel()
        is_start = np.tile([True, False], len(sizes)).repeat(run_lengths)
        is_repeated = mark_repeated_windows(
            b"\0".join([*segments["text"].to_pylist(), b""]), is_start, width
        )
        is_only_copy = (segments["copies"].to_numpy() == 1).repeat(sizes)
        yield _to_document_ranges(
            segments, starts, np.flatnonzero(is_start & is_only_copy & ~is_repeated)
        )


def _to_document_ranges(
    segments: pa.Table, starts: np.ndarray, positions: np.ndarray
) -> pa.RecordBatch:
    """Map sorted positions in segments concatenated at offsets ``starts`` to document ranges."""
    segment_no = np.searchsorted(starts, positions, "right") - 1
    runs = run_starts(segment_no, positions - np.arange(len(positions)))
    run_segments = segments.select([*ROW_KEY, "first"]).take(segment_no[runs])
    first = (
        run_segments["first"].to_numpy() + positions[runs] - starts[segment_no[runs]]
    )
    end = first + run_ends(runs, len(positions)) - runs
    keys = {name: run_segments[name].to_numpy() for name in ROW_KEY}
    return pa.record_batch(
        {**keys, "first": first.astype(np.int32), "end": end.astype(np.int32)}
    )


def _drop_fully_duplicated_anchors(segments: pa.Table) -> pa.Table:
    """Drop anchors whose segments are all duplicated, since they contain no unique windows."""
    starts = run_starts(segments["anchor"].to_numpy())
    has_unique_segment = np.minimum.reduceat(segments["copies"].to_numpy(), starts) == 1
    return segments.filter(
        has_unique_segment.repeat(run_ends(starts, len(segments)) - starts)
    )


def _merge_ranges_by_document(ranges: DataFrame) -> DataFrame:
    """Merge each document's adjacent, disjoint ranges into sorted ``firsts`` and ``ends``."""
    starts = F.collect_list("first")
    ends = F.collect_list("end")
    return (
        ranges.repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(
            F.sort_array(F.array_except(starts, ends)).alias("firsts"),
            F.sort_array(F.array_except(ends, starts)).alias("ends"),
        )
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _drop_empty_spans(spans: Column) -> Column:
    return F.filter(spans, lambda span: span["start"] < span["end"])


def _unique_spans(n_bytes: Column, width: int) -> Column:
    """Return the byte spans covered only by unique windows."""

    def to_byte_span(first: Column, end: Column) -> Column:
        start = F.when(first == 0, 0).otherwise(first + (width - 1))
        return _span(
            start, F.when(end == n_bytes - (width - 1), n_bytes).otherwise(end)
        )

    unique_spans = F.coalesce(F.zip_with("firsts", "ends", to_byte_span), F.array())
    full_span = F.array(_span(F.lit(0), n_bytes))
    return _drop_empty_spans(F.when(n_bytes < width, full_span).otherwise(unique_spans))


def _gap_spans(n_bytes: Column) -> Column:
    starts = F.array_prepend("spans.end", 0)
    ends = F.array_append("spans.start", n_bytes)
    return _drop_empty_spans(F.zip_with(starts, ends, _span))


def _concat_span_bytes(data: Column) -> Column:
    def extract_span(span: Column) -> Column:
        return data.substr(span["start"] + 1, span["end"] - span["start"]).cast(
            "string"
        )

    return F.concat_ws("", F.transform("spans", extract_span)).cast("binary")
