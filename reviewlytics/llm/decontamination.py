"""Benchmark decontamination using spaced seeds, which tolerate word substitutions.

A document *overlaps* a benchmark item if all but a few words of a window match in some ungapped
alignment. A seed is the hash of the words that a mask selects from a span. The masks guarantee
that every overlap contains a seed shared by both sides. The two sides are joined on seed, and each
hit is verified by comparing the surrounding words (Ma, Tromp and Li, 2002).
"""

import re
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from reviewlytics.llm.batches import flat_map_texts
from reviewlytics.llm.documents import ROW_KEY, Documents, skew_safe_join
from reviewlytics.operators.frames import join_lookup

# In scripts written without spaces, each character counts as a word.
_CJK_RANGES = "\u3040-\u30ff\u3400-\u9fff"
_WORD = re.compile(rf"[^\W_{_CJK_RANGES}]+|[^\W_]")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_WINDOW_WORDS = 31
_MAX_FILTER_WORDS = 2**22
_BLOOM_SHIFTS = (58, 52, 46)

# Padding values for positions outside a text. They differ so that padding never matches.
_BEYOND_DOCUMENT, _BEYOND_ITEM = 0, 1


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks for overlaps of ``window`` words with at most ``substitutions`` mismatches.

    In ``masks``, 1 selects a word and 0 skips it. Mask sets that could miss an overlap are
    rejected. An item too short for an overlap must match in full. Items shorter than the shortest
    contiguous mask (7 words by default) are not distinctive enough and never match.
    """

    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window <= _MAX_WINDOW_WORDS:
            raise ValueError(
                f"A window needs an equal word, and holds at most {_MAX_WINDOW_WORDS}"
            )
        for mask in self.masks:
            if not re.fullmatch("1([01]*1)?", mask) or len(mask) > self.window:
                raise ValueError(
                    f"The mask {mask} must begin and end with 1, and fit the window"
                )
        if all("0" in mask for mask in self.masks):
            raise ValueError("One mask has to be without a 0")
        shifted_masks = [
            int(m, 2) << s for m in self.masks for s in range(self.window - len(m) + 1)
        ]
        for mismatch_bits in combinations(
            [1 << n for n in range(self.window)], self.substitutions
        ):
            if all(mask & sum(mismatch_bits) for mask in shifted_masks):
                raise ValueError(f"The masks miss some overlaps of {self.window} words")

    @property
    def reach(self) -> int:
        """Maximum offset, in words, of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))

    def of(
        self,
        texts: DataFrame,
        passthrough_cols: list[str],
        pad_value: int,
        bloom: np.ndarray | None = None,
    ) -> DataFrame:
        """Return one row per seed with its context word hashes, filtered by ``bloom`` if given."""
        seed_schema = "seed long, position int, n_words int, context array<long>"
        return flat_map_texts(
            texts,
            lambda batch: self._seeds(batch, pad_value, bloom),
            passthrough_cols,
            seed_schema,
        )

    def _seeds(
        self, batch: pa.RecordBatch, pad_value: int, bloom: np.ndarray | None
    ) -> tuple:
        padding = np.full(self.window, pad_value, np.uint64)
        texts = [_hash_words(text) for text in batch["text"].to_pylist()]
        words = np.concatenate(
            [padding, *(part for text in texts for part in (text, padding))]
        )
        lengths = np.array([len(text) for text in texts])
        starts = np.cumsum(lengths + self.window) - lengths
        n_positions = len(words) - self.window
        is_word = words != pad_value

        seeds_per_mask = []
        for mask in self.masks:
            seeds = np.full(n_positions, int(mask, 2), np.uint64)
            for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
                seeds ^= words[offset : offset + n_positions]
                seeds *= _HASH_MULTIPLIER
            in_bounds = is_word[:n_positions] & is_word[len(mask) - 1 :][:n_positions]
            positions = np.flatnonzero(
                in_bounds if bloom is None else in_bounds & _might_contain(bloom, seeds)
            )
            seeds_per_mask.append((positions, seeds[positions]))

        positions, seeds = map(np.concatenate, zip(*seeds_per_mask))
        row_idx = np.searchsorted(starts, positions, "right") - 1
        context_hashes = words.view(np.int64)[
            positions[:, None] + np.arange(-self.reach, self.window)
        ]
        contexts = pa.FixedSizeListArray.from_arrays(
            context_hashes.ravel(), self.reach + self.window
        )
        return row_idx, (
            seeds.view(np.int64),
            positions - starts[row_idx],
            lengths[row_idx],
            contexts,
        )


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add columns describing each document's overlap with benchmark items ``(item_id, text)``.

    - ``contaminated``: whether the document overlaps any item.
    - ``matched_words``: sorted, zero-based positions of the words that match within an overlap.
    - ``item_ids``: sorted ids of the matched items, taking the smallest id for each matched word.

    Words are lowercased runs of letters and digits, compared by 64-bit hash. Null and empty texts
    never match on either side. An item with a null id still flags a document but is not listed.
    Duplicate items have no effect, and duplicate documents each keep their row. Other columns pass
    through unless an output column has the same name.
    """
    documents = Documents(docs)
    joined = skew_safe_join(
        documents.keyed(), _find_overlaps(documents, benchmark, seeds), ROW_KEY, "left"
    )
    return documents.restore(
        joined,
        contaminated=F.col("matched_words").isNotNull(),
        matched_words=F.coalesce("matched_words", F.array()),
        item_ids=F.coalesce("item_ids", F.array()),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that ``mark_contaminated`` would flag, leaving the rest unchanged."""
    documents = Documents(docs)
    contaminated_keys = _find_overlaps(documents, benchmark, seeds).select(*ROW_KEY)
    return documents.restore(
        skew_safe_join(documents.keyed(), contaminated_keys, ROW_KEY, "left_anti")
    )


def _find_overlaps(
    documents: Documents, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return one row per contaminated document. Corpus seeds are Bloom-filtered map-side."""
    items = Documents(benchmark)
    item_texts = items.rows.select(
        items["item_id"].alias("item_id"), items.utf8.alias("text")
    )
    min_matches = F.least("n_words", F.lit(seeds.window - seeds.substitutions))
    benchmark_seeds = items.save(
        seeds.of(item_texts, ["item_id"], _BEYOND_ITEM)
        .groupBy(
            "seed", F.col("context").alias("expected"), min_matches.alias("needed")
        )
        .agg(F.min("item_id").alias("item_id"))
    )
    doc_texts = documents.keyed().select(*ROW_KEY, documents.utf8.alias("text"))
    candidates = seeds.of(
        doc_texts, ROW_KEY, _BEYOND_DOCUMENT, _build_bloom_filter(benchmark_seeds)
    )
    hits = join_lookup(candidates, benchmark_seeds, ["seed"])
    return documents.save(
        _verify_seed_hits(hits, seeds)
        .groupBy(*ROW_KEY, "word")
        .agg(F.min("item_id").alias("item_id"))
        .groupBy(*ROW_KEY)
        .agg(
            F.sort_array(F.collect_list("word")).alias("matched_words"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )


def _verify_seed_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Build a match bitmask per hit and return the matched words of windows with enough matches."""
    offsets = range(seeds.reach + seeds.window)
    match_bits_sql = " | ".join(
        f"if(context[{n}] = expected[{n}], {1 << n}L, 0L)" for n in offsets
    )

    def verify_window(start: int) -> Column:
        bits = F.col("equal").bitwiseAND((2**seeds.window - 1) << start)
        return F.when(F.bit_count(bits) >= F.col("needed"), bits).otherwise(0)

    verified = reduce(Column.bitwiseOR, map(verify_window, range(seeds.reach + 1)))
    return (
        hits.withColumn("equal", F.expr(match_bits_sql))
        .select(*ROW_KEY, "item_id", "position", verified.alias("verified"))
        .withColumn("offset", F.explode(F.lit(list(offsets))))
        .filter(F.getbit("verified", "offset") == 1)
        .withColumn("word", F.col("position") - seeds.reach + F.col("offset"))
    )


def _build_bloom_filter(benchmark_seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of at most 32 MiB. Each seed sets three bits of a 64-bit word.

    Saturating the filter with a large benchmark only lets more candidates through to the join.
    """
    n_blocks = min(2 ** (2 * benchmark_seeds.count()).bit_length(), _MAX_FILTER_WORDS)
    bits_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {n}) & 63))" for n in _BLOOM_SHIFTS
    )
    block_idx = F.shiftrightunsigned("seed", 20).bitwiseAND(n_blocks - 1)
    blocks = (
        benchmark_seeds.groupBy(block_idx).agg(F.bit_or(F.expr(bits_sql))).toArrow()
    )
    bloom = np.zeros(n_blocks, np.int64)
    bloom[blocks[0].to_numpy()] = blocks[1].to_numpy()
    return bloom.view(np.uint64)


def _might_contain(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    blocks = bloom.take((seeds >> 20).view(np.int64) & (len(bloom) - 1))
    return (
        reduce(np.bitwise_and, (blocks >> (seeds >> n & 63) for n in _BLOOM_SHIFTS)) & 1
        == 1
    )


def _hash_words(text: bytes) -> np.ndarray:
    words = (
        " ".join(_WORD.findall(text.decode(errors="replace").lower())).encode().split()
    )
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
