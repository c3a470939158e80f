"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

Good and bad documents are each modelled as a Gaussian over log counts and log odds (Friedman,
1989). Each class has its own covariance because good documents cluster tightly in feature space,
while bad ones vary widely.
"""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlytics.llm.batches import map_texts
from reviewlytics.llm.documents import Documents
from reviewlytics.operators.frames import join_skewed

FEATURES = (
    "words",
    "word_length",
    "line_length",
    "distinct_words",
    "commonest_word",
    "repeated_lines",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
)

_SYMBOL, _LETTER, _CAPITAL, _DIGIT, _SPACE, _PUNCTUATION = _CLASSES = range(6)
_MEASURED_CLASSES = (_CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL)
_PROSE_PUNCTUATION = ".,;:'\"()-?’“”。、，"
_MIN_VARIANCE = 1e-4


def measure(docs: DataFrame) -> DataFrame:
    """Add ``statistics``, the vector of ``FEATURES``. Values are finite even for an empty text."""
    documents = Documents(docs)
    features = map_texts(_build_feature_extractor(), documents.utf8, "array<double>")
    return documents.restore(documents.rows, statistics=features)


@dataclass(frozen=True)
class Gaussian:
    """Parameters of one class: its prior, its mean, and the Cholesky factor of its covariance."""

    prior: float
    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self, features_col: str) -> Column:
        """Return the log prior plus log density of an array column, up to a constant."""
        whitening = np.linalg.inv(self.cholesky).tolist()
        centred = [
            f"({features_col}[{i}] - {mean!r}D)"
            for i, mean in enumerate(self.mean.tolist())
        ]
        whitened = (
            " + ".join(
                f"{weight!r}D * {value}" for weight, value in zip(row, centred[: i + 1])
            )
            for i, row in enumerate(whitening)
        )
        mahalanobis = F.expr(" + ".join(f"pow({value}, 2)" for value in whitened))
        return (
            float(np.log(self.prior) - np.log(np.diag(self.cholesky)).sum())
            - mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """One Gaussian per label seen in training: 1 for good documents, 0 for bad ones."""

    classes: dict[int, Gaussian]

    @staticmethod
    def fit(
        features_df: DataFrame,
        labels: DataFrame,
        pooling: float = 0.05,
        shrinkage: float = 0.05,
    ) -> "QualityModel":
        """Fit on all rows of ``features_df`` whose ``doc_id`` has a ``quality`` in ``labels``.

        Each class's covariance is shrunk towards the pooled covariance by ``pooling``, then
        towards its diagonal by ``shrinkage``. Spark aggregates the moments, so at most two rows
        are collected. Null ids, labels other than 0 and 1, and ids with conflicting labels are
        excluded. Duplicate labels count once; duplicate documents count once per row.
        """
        valid_labels = (
            labels.filter(F.col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min("quality").alias("label"), F.max("quality").alias("other"))
            .filter("label = other")
        )
        documents = Documents(features_df)
        rows = documents.rows.select(
            *(documents[n].alias(n) for n in ("doc_id", "statistics"))
        )
        features = [f"statistics[{i}]" for i in range(len(FEATURES))]
        means = ", ".join(f"avg({feature})" for feature in features)
        products = ", ".join(
            f"avg({min(a, b)} * {max(a, b)})" for a in features for b in features
        )
        moments = (
            join_skewed(rows, valid_labels, ["doc_id"], deal_by=["statistics"])
            .groupBy("label")
            .agg(F.count("*"), F.expr(f"array({means})"), F.expr(f"array({products})"))
            .collect()
        )
        total = sum(count for _, count, _, _ in moments)
        estimates = {
            int(label): (count / total, np.array(mean), _covariance(mean, product))
            for label, count, mean, product in moments
        }
        pooled = sum(prior * covariance for prior, _, covariance in estimates.values())

        def regularized_cholesky(covariance: np.ndarray) -> np.ndarray:
            blended = (1 - pooling) * covariance + pooling * pooled
            diagonal = np.diag(shrinkage * np.diag(blended) + _MIN_VARIANCE)
            return np.linalg.cholesky((1 - shrinkage) * blended + diagonal)

        return QualityModel(
            {
                k: Gaussian(p, m, regularized_cholesky(c))
                for k, (p, m, c) in estimates.items()
            }
        )

    def score(self, features_df: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add ``score`` (probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

        Every row is scored, including those with null or empty text. A model trained on a single
        label always returns that label as the score, and one trained on none returns 0.5. Other
        columns pass through unless an output column has the same name.
        """
        documents = Documents(features_df)
        if len(self.classes) == 2:
            log_bad, log_good = (
                self.classes[label].log_density("statistics") for label in (0, 1)
            )
            score = 1 / (1 + F.exp(log_bad - log_good))
        else:
            score = F.lit(float(min(self.classes, default=0.5)))
        rows = documents.rows.withColumn("statistics", documents["statistics"])
        predicted = (F.col("score") >= threshold).cast("int")
        return documents.restore(
            rows.withColumn("score", score), score=F.col("score"), predicted=predicted
        )


def _covariance(mean: list[float], mean_products: list[float]) -> np.ndarray:
    return np.reshape(mean_products, (len(mean), -1)) - np.outer(mean, mean)


def _build_feature_extractor() -> Callable[[bytes], np.ndarray]:
    characters = np.arange(0x110000, dtype=np.uint32).view("U1")
    char_classes = np.full(len(characters), _SYMBOL, np.uint8)
    char_classes[np.strings.isalpha(characters)] = _LETTER
    char_classes[np.strings.isupper(characters)] = _CAPITAL
    char_classes[np.strings.isdigit(characters)] = _DIGIT
    char_classes[np.strings.isspace(characters)] = _SPACE
    char_classes[list(map(ord, _PROSE_PUNCTUATION))] = _PUNCTUATION

    def extract_features(text: bytes) -> np.ndarray:
        code_points = np.frombuffer(
            text.decode(errors="replace").encode("utf-32-le"), "<u4"
        )
        class_counts = np.bincount(
            char_classes.take(code_points), minlength=len(_CLASSES)
        ).tolist()
        n_non_space = len(code_points) - class_counts[_SPACE]
        word_counts = Counter(text.split())
        n_words = word_counts.total()
        top_word_count = max(word_counts.values(), default=0)
        lines = [line for line in text.split(b"\n") if line.strip()]

        def smoothed_odds(count: int, total: int, smoothing: float) -> float:
            """Return odds smoothed so that the value for a zero count is independent of length."""
            ratio = count / max(total, 1)
            return (ratio + smoothing) / (1 - ratio + smoothing)

        return np.log(
            [
                n_words + 1,
                (n_non_space + 1) / (n_words + 1),
                (n_words + 1) / (len(lines) + 1),
                (len(word_counts) + 1) / (n_words + 1),
                smoothed_odds(top_word_count, n_words, 0.05),
                smoothed_odds(len(lines) - len(set(lines)), len(lines), 0.1),
                *(
                    smoothed_odds(class_counts[kind], n_non_space, 0.01)
                    for kind in _MEASURED_CLASSES
                ),
            ]
        )

    return extract_features
