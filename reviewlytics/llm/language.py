"""Word-based language identification with backoff to progressively shorter character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary (OOV) word gets the mean score of its known n-grams, at the longest length with a
match. The language with the highest mean over all words is predicted (Jauhiainen et al., 2016).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlytics.errors import ConfigurationError
from reviewlytics.llm.batches import map_slices
from reviewlytics.llm.documents import Documents
from reviewlytics.sources.scratch import scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_LETTER = r"\p{L}"
_WORD = r"[\p{L}\p{M}]+"
_WHOLE_WORD = 0
_MAX_SCORES = 2**24
_WORD_BATCH_SIZE = 2**14
_HASH_BASE = 0x9E3779B97F4A7C15


class _SubstringHasher:
    """Constant-time 64-bit polynomial hashing of any substring of a code point array."""

    def __init__(self, code_points: np.ndarray) -> None:
        bases = _HASH_BASE, pow(_HASH_BASE, -1, 2**64)
        powers, self._inverses = (
            np.full(len(code_points), b, np.uint64).cumprod() for b in bases
        )
        self._sums = np.cumulative_sum(code_points * powers, include_initial=True)

    def keys(
        self, starts: np.ndarray, ends: np.ndarray, size: np.ndarray | int
    ) -> np.ndarray:
        """Return a feature key for each substring. ``size`` distinguishes words from n-grams."""
        hashes = (
            self._sums.take(ends) - self._sums.take(starts)
        ) * self._inverses.take(starts)
        return (hashes * np.uint64(_HASH_BASE)).view(np.int64) + size


class LanguageModel:
    """Log frequencies of words and n-grams, built from ``(lang, size, feature, share)`` rows.

    ``size`` is the n-gram length, or 0 for a word. ``languages`` is in tie-break order.
    ``unseen_share`` is the relative frequency used for features missing from a language. Features
    are stored as hashes, so the model consists of two arrays.
    """

    def __init__(
        self, languages: Sequence[str], frequencies: pa.Table, unseen_share: float
    ) -> None:
        self.languages = list(languages)
        lengths = pc.utf8_length(frequencies["feature"]).to_numpy()
        ends = np.cumsum(lengths)
        hasher = _SubstringHasher(
            _code_points("".join(frequencies["feature"].to_pylist()))
        )
        feature_idx, keys = pd.factorize(
            hasher.keys(ends - lengths, ends, frequencies["size"].to_numpy())
        )
        lang_idx = pc.index_in(
            frequencies["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        self._features = pd.Index(keys)
        self._scores = np.full(
            (len(languages), len(keys)), np.log(unseen_share), np.float32
        )
        self._scores[lang_idx, feature_idx] = np.log(frequencies["share"].to_numpy())
        self._longest_gram = int(frequencies["size"].to_numpy().max(initial=0))
        self._is_letter = _code_point_mask(_LETTER)
        self._is_in_word = _code_point_mask(_WORD)

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language and its score for each text, given as UTF-8 bytes."""
        padded = [
            f" {text.decode(errors='replace').lower()} " for text in texts.to_pylist()
        ]
        text_starts = np.cumsum([0, *map(len, padded)])[:-1]
        code_points = _code_points("".join(padded))
        in_word = self._is_in_word.take(code_points)
        normalized = np.where(in_word, code_points, ord(" "))
        starts, ends = (np.flatnonzero(np.diff(in_word)) + 1).reshape(-1, 2).T
        word_to_text = np.searchsorted(text_starts, starts, "right") - 1

        totals = np.zeros((max(len(self.languages), 1), len(texts)))
        for batch_start in range(0, len(starts), _WORD_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WORD_BATCH_SIZE)
            for word_idx, feature_idx, weights in self._evidence(
                normalized, starts[batch], ends[batch]
            ):
                text_idx = word_to_text[batch].take(word_idx)
                for total, scores in zip(totals, self._scores):
                    total += np.bincount(
                        text_idx, scores.take(feature_idx) * weights, len(texts)
                    )

        # Words are far from independent, so scale scores by the square root of the word count.
        word_counts = np.bincount(word_to_text, minlength=len(texts)).clip(min=1)
        odds = np.exp((totals - totals.max(axis=0)) / np.sqrt(word_counts))
        has_letter = np.logical_or.reduceat(
            self._is_letter.take(code_points), text_starts
        )
        is_scorable = has_letter & bool(self.languages)
        best_idx = np.where(is_scorable, totals.argmax(axis=0), len(self.languages))
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        confidence = (is_scorable / odds.sum(axis=0)).round(6)
        return pa.StructArray.from_arrays(
            [predictions, confidence], ["lang_pred", "score"]
        )

    def _evidence(
        self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple]:
        """Yield word indices, feature indices and weights for each backoff level."""
        offset = starts[0] - 1
        hasher = _SubstringHasher(text[offset : ends[-1] + 1])
        starts, ends = starts - offset, ends - offset
        feature_idx = self._features.get_indexer(hasher.keys(starts, ends, _WHOLE_WORD))
        yield np.flatnonzero(feature_idx >= 0), feature_idx[feature_idx >= 0], 1.0

        oov_idx = np.flatnonzero(feature_idx < 0)
        for size in range(self._longest_gram, 0, -1):
            padding = int(size > 1)
            counts = (ends[oov_idx] - starts[oov_idx] + 2 * padding - size + 1).clip(
                min=0
            )
            base_offsets = starts[oov_idx] - padding - (np.cumsum(counts) - counts)
            positions = base_offsets.repeat(counts) + np.arange(counts.sum())
            feature_idx = self._features.get_indexer(
                hasher.keys(positions, positions + size, size)
            )
            word_idx = oov_idx.repeat(counts)[feature_idx >= 0]
            match_counts = np.bincount(word_idx, minlength=len(starts))
            yield word_idx, feature_idx[feature_idx >= 0], 1 / match_counts.take(
                word_idx
            )
            oov_idx = oov_idx[match_counts[oov_idx] == 0]


def fit_language_model(
    docs: DataFrame,
    max_documents: int | None = 20_000,
    max_ngram_size: int = 5,
    min_frequency: float = 2e-6,
    max_features: int = 300_000,
) -> LanguageModel:
    """Fit a model on the rows that have both ``text`` and ``lang``.

    ``max_documents`` caps the distinct ``doc_id`` values used for training; None uses all of them.
    Documents are sampled by hash, roughly balanced across languages. The model keeps words and
    n-grams whose relative frequency per language and size is at least ``min_frequency``, limited to
    the top ``max_features`` (fewer above 55 languages), so its size does not depend on the corpus.
    Raises ``ConfigurationError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    documents = Documents(docs)
    labelled = documents.rows.select(
        F.xxhash64(documents["doc_id"]).alias("id_hash"),
        documents["lang"].cast("string").alias("lang"),
        documents.text.alias("text"),
    ).filter(F.col("lang").isNotNull())
    lang_counts_df = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    lang_counts = dict(lang_counts_df.limit(MAX_LANGUAGES + 1).collect())
    if len(lang_counts) > MAX_LANGUAGES:
        raise ConfigurationError(
            f"The documents have over {MAX_LANGUAGES} different languages"
        )
    if max_documents is not None and sum(lang_counts.values()) > max_documents:
        labelled = _balanced_sample(labelled, lang_counts, max_documents)

    with scratch_scope():
        counts = documents.save(_count_features(labelled, max_ngram_size))
        totals = counts.groupBy("lang", "size").agg(F.sum("count").alias("total"))
        frequencies = (
            counts.join(F.broadcast(totals), ["lang", "size"])
            .select(
                "lang",
                "size",
                "feature",
                (F.col("count") / F.col("total")).alias("share"),
            )
            .filter(F.col("share") >= min_frequency)
            .orderBy(F.desc("share"), "lang", "size", "feature")
            .limit(min(max_features, _MAX_SCORES // max(len(lang_counts), 1)))
        )
        return LanguageModel(
            list(lang_counts), frequencies.toArrow(), unseen_share=min_frequency / 10
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, using only the text and without a shuffle.

    Text that is null or has no letters gets ``und`` and 0, as does all text if the model has no
    languages. Ties go to the language with more labelled rows, then to the first by name. Rows are
    scored independently. Other columns pass through unless an output column has the same name.
    """
    documents = Documents(docs)
    result = map_slices(
        model.identify, documents.utf8, "lang_pred string, score double"
    )
    return documents.extend(result)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged. ``languages`` defaults to all the model's languages. Texts without
    letters are always dropped. A model with no languages cannot score the rest, so they are kept.
    """
    documents = Documents(docs)
    if not model.languages:
        return documents.restore(documents.rows.filter(documents.text.rlike(_LETTER)))
    predictions = identify_languages(
        documents.rows.withColumn("text", documents.text), model
    )
    allowed_langs = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    is_accepted = F.col("lang_pred").isin(sorted(allowed_langs)) & (
        F.col("score") >= min_score
    )
    return documents.restore(predictions.filter(is_accepted))


def _balanced_sample(
    labelled: DataFrame, lang_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Take a bottom-k sample, scaling hashes by each language's row count to balance languages."""
    count_map = F.create_map(
        *(F.lit(item) for entry in lang_counts.items() for item in entry)
    )
    sample_key = (
        F.shiftrightunsigned("id_hash", 11).cast("double") * count_map[F.col("lang")]
    )
    bottom_k = (
        labelled.select(sample_key.alias("draw"))
        .distinct()
        .orderBy("draw")
        .limit(sample_size)
    )
    return labelled.filter(sample_key <= bottom_k.agg(F.max("draw")).first()[0])


def _count_features(labelled: DataFrame, max_ngram_size: int) -> DataFrame:
    """Count words per language, then the n-grams of each distinct word padded with spaces."""
    lowered = F.lower(F.make_valid_utf8("text"))
    word = F.explode(F.regexp_extract_all(lowered, F.lit(_WORD), 0))
    word_counts = (
        labelled.select("lang", word.alias("word")).groupBy("lang", "word").count()
    )
    padded = F.concat(F.lit(" "), "word", F.lit(" "))

    def extract_ngrams(size: int) -> Column:
        return F.regexp_extract_all(
            padded if size > 1 else "word", F.lit(f"(?=(.{{{size}}}))."), 1
        )

    features_by_size = F.array(
        F.array("word"), *map(extract_ngrams, range(1, max_ngram_size + 1))
    )
    return (
        word_counts.select(
            "lang", "count", F.posexplode(features_by_size).alias("size", "features")
        )
        .withColumn("feature", F.explode("features"))
        .groupBy("lang", "size", "feature")
        .agg(F.sum("count").alias("count"))
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _code_point_mask(pattern: str) -> np.ndarray:
    """Build a boolean lookup table of the code points that match ``pattern``."""
    mask = np.zeros(0x110000, bool)
    all_chars = (
        np.arange(len(mask), dtype="<u4").tobytes().decode("utf-32-le", "replace")
    )
    mask[_code_points("".join(regex.findall(pattern, all_chars)))] = True
    return mask
