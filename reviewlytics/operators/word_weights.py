"""Learn a draft lexicon by ridge regression of star ratings on binary bag-of-words features.

The solver runs preconditioned conjugate gradients on the centred normal equations. The optimality
gap is at most ``||residual||^2 / penalty``, which gives the stopping criterion at any data size.
Vocabulary size only determines whether the solver's vectors are NumPy arrays or DataFrames.

Frequent words co-occur in fixed phrases, which slows convergence as the review count grows. The
array-based solver collects one sum per word on every iteration, so its preconditioner solves the
equations for the most frequent words exactly.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlytics.errors import ConvergenceError
from reviewlytics.functions.ratings import is_valid_rating
from reviewlytics.functions.text import split_tokens
from reviewlytics.operators.frames import join_skewed
from reviewlytics.operators.kmeans import cached_blocks
from reviewlytics.operators.sparse_blocks import Block, CellLayout
from reviewlytics.operators.vocabulary import Pruning, Vocabulary
from reviewlytics.sources.scratch import drop_materialized, materialize

# A vector of this many weights takes 16 MB.
MAX_BROADCAST_WORDS = 2_000_000

_MAX_ITERATIONS = 10_000
_RELATIVE_LOSS_GAP = 1e-4

# The Gram matrix for this many words takes 8 MB. Counting their co-occurrences pays off once the
# highest document frequency reaches _MANY_USES times the penalty.
_COMMON_WORDS = 1024
_MANY_USES = 1000
_PAIRS_PER_CHUNK = 500_000

# Above this many partial sums, aggregate in Spark before collecting to the driver.
_FEW_SUMS = 50_000


class _RatingStats(NamedTuple):
    reviews: int
    mean: float
    variance: float

    def scale(self, uses, penalty: float):
        """Return the diagonal of the normal equations for the document frequencies ``uses``."""
        return uses * (1 - uses / self.reviews) + penalty

    def is_solved(
        self, squared_residual: float, loss_reduction: float, penalty: float
    ) -> bool:
        """Return whether the loss is guaranteed to be within tolerance of its minimum."""
        loss = self.variance * (self.reviews - 1) - loss_reduction
        return squared_residual / penalty <= _RELATIVE_LOSS_GAP * loss


def learn_word_weights(
    reviews: DataFrame,
    min_reviews: int = 5,
    penalty: float = 10.0,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return ``(word, review_count, weight, intercept)`` per word in ``min_reviews``+ reviews.

    Minimises the squared error of ``intercept + weights of the distinct words`` over the reviews
    with one to five stars, plus ``penalty`` times the sum of squared weights.
    """
    rated = materialize(
        reviews.filter(is_valid_rating(F.col("rating"))).select(
            "seq", "rating", "review"
        )
    )
    distinct_words = F.array_distinct(split_tokens(F.col("review")))
    vocabulary = Vocabulary.build(
        rated, Pruning(min_reviews, max_df=1.0), distinct_words
    )
    words = vocabulary.terms.select(
        F.col("term_index").alias("feature"),
        F.col("term").alias("word"),
        F.col("doc_freq").alias("review_count"),
    )
    weights = words.select("feature", F.lit(0.0).alias("weight"))
    intercept = 0.0
    if vocabulary.size:
        vectors = materialize(
            vocabulary.count_vectors(rated, distinct_words, ["seq", "rating"])
        )
        stats = _RatingStats(
            *vectors.agg(F.count("*"), F.avg("rating"), F.var_samp("rating")).first()
        )
        if not stats.variance:
            intercept = stats.mean
        elif vocabulary.size <= max_broadcast_words:
            weights, intercept = _fit_with_broadcast(vectors, stats, penalty)
        else:
            weights, intercept = _fit_with_joins(vectors, stats, penalty)
    return (
        words.join(weights, "feature")
        .drop("feature")
        .withColumn("intercept", F.lit(intercept))
    )


def _iterations() -> Iterator[int]:
    yield from range(_MAX_ITERATIONS)
    raise ConvergenceError(
        f"The word weights did not settle in {_MAX_ITERATIONS} iterations"
    )


def _build_normal_equations(vectors: DataFrame, stats: _RatingStats) -> DataFrame:
    """Compute each word's document frequency (``uses``) and right-hand side (``target``)."""
    return (
        vectors.select(F.explode("features").alias("feature"), "rating")
        .groupBy("feature")
        .agg(
            F.count("*").alias("uses"),
            F.sum(F.col("rating") - stats.mean).alias("target"),
        )
    )


def _fit_with_broadcast(
    vectors: DataFrame, stats: _RatingStats, penalty: float
) -> tuple[DataFrame, float]:
    equations = _build_normal_equations(vectors, stats).toArrow().sort_by("feature")
    features, uses, target = (column.to_numpy() for column in equations.columns)
    weight = np.zeros(len(uses))
    direction = np.zeros(len(uses))
    residual = target
    prev_rho = float("inf")
    with cached_blocks(
        vectors.withColumn("group", F.lit(0)), CellLayout(1, len(uses))
    ) as blocks:
        few_sums = blocks.agg(F.sum(F.length("keys") / 8)).first()[0] <= _FEW_SUMS
        precondition = _build_preconditioner(blocks, uses, stats, penalty)
        for _ in _iterations():
            if stats.is_solved(
                residual @ residual, weight @ (target + residual), penalty
            ):
                break
            preconditioned = precondition(residual)
            rho = residual @ preconditioned
            direction = preconditioned + direction * rho / prev_rho
            centring = uses * (direction @ uses) / stats.reviews
            curvature = (
                _shifts(blocks, direction, few_sums) - centring + penalty * direction
            )
            step, prev_rho = rho / (direction @ curvature), rho
            weight, residual = weight + step * direction, residual - step * curvature
    weights = vectors.sparkSession.createDataFrame(
        pa.table({"feature": features, "weight": weight})
    )
    return weights, float(stats.mean - weight @ uses / stats.reviews)


def _build_preconditioner(
    blocks: DataFrame, uses: np.ndarray, stats: _RatingStats, penalty: float
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Jacobi preconditioner, with a dense block for frequent words when worthwhile."""
    diagonal = stats.scale(uses, penalty)
    if uses.max() < _MANY_USES * penalty:
        return lambda residual: residual / diagonal
    top_features = np.argsort(-uses, kind="stable")[:_COMMON_WORDS]
    expected_counts = np.outer(uses[top_features] / stats.reviews, uses[top_features])
    gram_matrix = _count_cooccurrences(blocks, top_features + 1) - expected_counts
    np.fill_diagonal(gram_matrix, diagonal[top_features])
    inverse = np.linalg.inv(gram_matrix)

    def precondition(residual: np.ndarray) -> np.ndarray:
        preconditioned = residual / diagonal
        preconditioned[top_features] = inverse @ residual[top_features]
        return preconditioned

    return precondition


def _count_cooccurrences(blocks: DataFrame, keys: np.ndarray) -> np.ndarray:
    """Count the reviews containing each pair of distinct ``keys``, in a single pass."""
    num_keys = len(keys)

    def iter_pair_ids(block: Block) -> Iterator[np.ndarray]:
        ranks = (
            pc.index_in(block.keys, pa.array(keys))
            .fill_null(-1)
            .to_numpy()[block.slots]
        )
        sizes = np.add.reduceat(ranks >= 0, block.starts, dtype=np.int64)
        ranks = ranks[ranks >= 0]
        starts = np.cumsum(sizes) - sizes
        for size in np.unique(sizes[sizes > 1]):
            first, second = np.triu_indices(size, 1)
            row_ranks = ranks[starts[sizes == size, None] + np.arange(size)]
            for chunk in np.array_split(
                row_ranks, len(row_ranks) * len(first) // _PAIRS_PER_CHUNK + 1
            ):
                yield ((chunk * num_keys)[:, first] + chunk[:, second]).ravel("K")

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_keys * num_keys, np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                for pair_ids in iter_pair_ids(Block.from_row(batch, row)):
                    np.add.at(counts, pair_ids, 1)
        yield pa.record_batch(
            {"pair": np.flatnonzero(counts), "reviews": counts[counts > 0]}
        )

    partial_counts = blocks.mapInArrow(count_pairs, "pair bigint, reviews bigint")
    pairs, totals = partial_counts.groupBy("pair").sum("reviews").toArrow().columns
    matrix = np.bincount(
        pairs.to_numpy(), totals.to_numpy(), num_keys * num_keys
    ).reshape(num_keys, num_keys)
    return matrix + matrix.T


def _shifts(blocks: DataFrame, direction: np.ndarray, few_sums: bool) -> np.ndarray:
    """Compute ``X.T @ X @ direction`` in a single pass, where ``X`` is the document-term matrix.

    Partial sums are aggregated on the driver if ``few_sums`` is true, and in Spark otherwise.
    """
    broadcast = blocks.sparkSession.sparkContext.broadcast(np.append(0.0, direction))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block.from_row(batch, row)
                per_review = np.add.reduceat(
                    broadcast.value[block.keys][block.slots], block.starts
                )
                per_key = np.bincount(block.slots, per_review.repeat(block.sizes()))
                yield pa.record_batch({"key": block.keys, "shift": per_key})

    sums = blocks.mapInArrow(compute_partial_sums, "key bigint, shift double")
    keys, shifts = (
        (sums if few_sums else sums.groupBy("key").sum("shift")).toArrow().columns
    )
    broadcast.destroy()
    return np.bincount(keys, shifts)[1:]


def _fit_with_joins(
    vectors: DataFrame, stats: _RatingStats, penalty: float
) -> tuple[DataFrame, float]:
    weight = F.col("weight")
    residual = F.col("residual")
    direction = F.col("direction")
    uses = F.col("uses")
    preconditioned = residual / stats.scale(uses, penalty)
    initial_values = {
        "weight": F.lit(0.0),
        "residual": F.col("target"),
        "direction": F.lit(0.0),
    }
    state = materialize(
        _build_normal_equations(vectors, stats).withColumns(initial_values)
    )
    prev_rho = float("inf")
    for _ in _iterations():
        rho, squared_residual, loss_reduction = _sums(
            state,
            residual * preconditioned,
            residual**2,
            weight * (F.col("target") + residual),
        )
        if stats.is_solved(squared_residual, loss_reduction, penalty):
            break
        with_direction = state.withColumn(
            "direction", preconditioned + direction * rho / prev_rho
        )
        with_curvature = materialize(
            _with_curvature(with_direction, vectors, stats.reviews, penalty)
        )
        step = rho / _sums(with_curvature, direction * F.col("curvature"))[0]
        next_state = with_curvature.withColumns(
            {
                "weight": weight + step * direction,
                "residual": residual - step * F.col("curvature"),
            }
        )
        prev_state = state
        state = materialize(next_state.drop("curvature"))
        prev_rho = rho
        drop_materialized(prev_state, with_curvature)
    intercept = stats.mean - _sums(state, weight * uses)[0] / stats.reviews
    return state.select("feature", "weight"), intercept


def _with_curvature(
    state: DataFrame, vectors: DataFrame, reviews: int, penalty: float
) -> DataFrame:
    """Add ``curvature``: the product of the normal-equation matrix and ``direction``."""
    direction = F.col("direction")
    feature = F.explode("features").alias("feature")
    occurrences = vectors.select("seq", feature)
    directions = state.select("feature", direction)
    key_counts = state.select("feature", F.col("uses").alias("count"))
    per_review = (
        join_skewed(
            occurrences, directions, ["feature"], uses=key_counts, deal_by=["seq"]
        )
        .groupBy("seq")
        .agg(F.sum(direction).alias("shift"))
    )
    per_feature = (
        vectors.join(per_review, "seq")
        .select(feature, "shift")
        .groupBy("feature")
        .agg(F.sum("shift").alias("shift"))
    )
    mean_shift = _sums(state, direction * F.col("uses"))[0] / reviews
    curvature = F.col("shift") - F.col("uses") * mean_shift + penalty * direction
    return (
        state.join(per_feature, "feature")
        .withColumn("curvature", curvature)
        .drop("shift")
    )


def _sums(df: DataFrame, *columns: Column) -> tuple[float, ...]:
    return tuple(df.agg(*map(F.sum, columns)).first())
