"""Fit, assign, label and evaluate themes, represented as centroids of TF-IDF vectors."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reviewlytics.functions.arrays import nested_literal
from reviewlytics.functions.numbers import is_finite, percent
from reviewlytics.operators.centroids import (
    MAX_BROADCAST_CELLS,
    Centroids,
    cluster_means,
)
from reviewlytics.operators.frames import (
    to_local_relation,
    join_lookup,
    number_rows,
    top_per_group,
)
from reviewlytics.operators.kmeans import KMeans
from reviewlytics.operators.sparse_blocks import CONSTANT_FEATURE, CellLayout
from reviewlytics.operators.terms import Tokenizer
from reviewlytics.operators.vocabulary import Pruning, Vocabulary
from reviewlytics.sources.scratch import drop_materialized, materialize

KEYWORDS_PER_TOPIC = 10

# Mean distances below this threshold are treated as floating-point noise.
_DISTANCE_EPSILON = 1e-12


@dataclass(frozen=True)
class Corpus:
    """Materialised, tokenised reviews with at least one token, and their vocabulary."""

    documents: DataFrame
    vocabulary: Vocabulary

    @classmethod
    def build(
        cls,
        reviews: DataFrame,
        tokenizer: Tokenizer,
        *keep: str,
        pruning: Pruning = Pruning(),
        text: str = "review",
    ) -> "Corpus":
        """Build a corpus from normalised text, retaining ``seq`` and the ``keep`` columns."""
        tokenized = tokenizer.documents(reviews, text).select(
            "seq", *keep, "review_processed"
        )
        documents = materialize(tokenized)
        return cls(documents, Vocabulary.build(documents, pruning))

    def vectors(self, *keep: str) -> DataFrame:
        """Return each document's TF-IDF vector and ``keep`` columns, with ``group`` set to 0."""
        return self.vocabulary.vectors(self.documents, ["seq", *keep]).withColumn(
            "group", F.lit(0)
        )


@dataclass(frozen=True)
class Themes:
    """Centroids over a vocabulary. ``numbers[n]`` is the user-facing topic ID of cluster n."""

    vocabulary: Vocabulary
    centroids: Centroids
    numbers: Sequence[int]

    @classmethod
    def from_terms(
        cls,
        vocabulary: Vocabulary,
        term_weights: DataFrame,
        max_cells: int = MAX_BROADCAST_CELLS,
    ) -> "Themes":
        """Build themes from ``(topic_cluster, term, weight)`` rows.

        Out-of-vocabulary terms and non-finite weights are ignored. A theme with no remaining
        terms becomes the zero vector.
        """
        topics = term_weights.select("topic_cluster").distinct()
        topic_ids = sorted(row.topic_cluster for row in topics.collect())
        valid = term_weights.filter(is_finite(F.col("weight"))).join(
            vocabulary.terms, "term"
        )
        weights = valid.select(
            "topic_cluster", F.col("term_index").alias("feature"), "weight"
        )
        placeholders = topics.withColumns(
            {"feature": F.lit(CONSTANT_FEATURE), "weight": F.lit(0.0)}
        )
        cluster = (
            F.array_position(
                nested_literal(topic_ids, "array<int>"), F.col("topic_cluster")
            )
            - 1
        )
        rows = weights.unionByName(placeholders).withColumns(
            {"group": F.lit(0), "cluster": cluster}
        )
        layout = CellLayout(len(topic_ids), vocabulary.size)
        return cls(
            vocabulary, Centroids.from_weights(rows, layout, max_cells), topic_ids
        )

    def topic_cluster(self) -> Column:
        """Map a row's ``cluster`` index to its user-facing topic ID."""
        return nested_literal(list(self.numbers), "array<int>")[F.col("cluster")].alias(
            "topic_cluster"
        )

    def assign(self, vectors: DataFrame, key: str = "seq") -> DataFrame:
        """Add the nearest theme as ``cluster`` and ``topic_cluster``, and its ``distance``."""
        return self.centroids.assign(vectors, key).select("*", self.topic_cluster())

    def means(self, vectors: DataFrame) -> DataFrame:
        """Compute the ``cluster_means`` of the vectors assigned to each theme."""
        return cluster_means(self.assign(vectors)).select("*", self.topic_cluster())

    def term_weights(self) -> DataFrame:
        """Export rows for ``from_terms``. A zero vector gets an empty term to preserve its ID."""
        weights = with_terms(self.centroids.table, self.vocabulary)
        all_clusters = (
            self.centroids.summary().select("cluster").join(weights, "cluster", "left")
        )
        filled = all_clusters.fillna({"term": "", "weight": 0})
        return filled.select(self.topic_cluster(), "term", "weight")


@dataclass(frozen=True)
class FittedTopics:
    """The result of ``fit_topics``.

    Attributes:
        members: The ``topic_cluster``, ``topic_label`` and ``keep`` columns for each ``seq``.
        keywords: Topic names, keywords and labels, as returned by ``name_topics``.
        themes: The topic centroids, used to assign topics to new reviews.
        iterations: The number of k-means iterations run.
    """

    members: DataFrame
    keywords: DataFrame
    themes: Themes
    iterations: int


def fit_topics(
    corpus: Corpus, kmeans: KMeans = KMeans(), keep: Sequence[str] = ()
) -> FittedTopics:
    """Cluster the whole corpus into topics and label them.

    The ``keep`` columns are materialised with the vectors, so they reach the result without a
    shuffle. The k-means iterations do not read them.
    """
    vectors = materialize(corpus.vectors(*keep))
    clustering = kmeans.fit(vectors, corpus.vocabulary.size)
    keywords = to_local_relation(
        name_topics(_rename_cluster_column(clustering.means.table), corpus.vocabulary)
    )
    members = _with_labels(
        _rename_cluster_column(clustering.assigner.assign(vectors)), keywords
    )
    return FittedTopics(
        members.select("seq", *keep, "topic_cluster", "topic_label"),
        keywords,
        Themes(corpus.vocabulary, clustering.means, range(kmeans.k)),
        clustering.iterations,
    )


def fit_topics_per_group(
    corpus: Corpus, group_col: str, kmeans: KMeans = KMeans()
) -> DataFrame:
    """Fit topics separately for each value of ``group_col`` and return each document's topic."""
    # Wrap the join key in a struct to make the join null-safe.
    keyed = corpus.documents.withColumn("value", F.struct(group_col))
    groups = number_rows(keyed.select("value").distinct(), ["value"], "group")
    grouped = join_lookup(keyed, groups, ["value"]).withColumn(
        "group", F.col("group").cast("int")
    )
    vectors = materialize(corpus.vocabulary.vectors(grouped, ["seq", "group"]))
    members, means = kmeans.cluster_groups(vectors, corpus.vocabulary.size)
    drop_materialized(vectors)
    keywords = materialize(
        name_topics(_rename_cluster_column(means), corpus.vocabulary)
    )
    labelled = join_lookup(
        _with_labels(_rename_cluster_column(members), keywords), groups, ["group"]
    )
    return labelled.select("seq", "value.*", "topic_cluster", "topic_label")


def with_terms(
    weights: DataFrame, vocabulary: Vocabulary, how: str = "inner"
) -> DataFrame:
    """Join the vocabulary to add the ``term`` for each row's ``feature`` index."""
    terms = vocabulary.terms.select(F.col("term_index").alias("feature"), "term")
    return weights.join(terms, "feature", how)


def name_topics(
    means: DataFrame, vocabulary: Vocabulary, limit: int = KEYWORDS_PER_TOPIC
) -> DataFrame:
    """Return the name, top-weighted terms and label of each non-empty ``topic_cluster``.

    Weights are rounded to nine decimals and ties are broken by term. The member count row is
    ranked ahead of the terms, so a cluster of zero vectors still gets a name, with no keywords.
    """
    topic_keys = ["group", "topic_cluster"]
    is_term = F.col("feature") != CONSTANT_FEATURE
    order = [is_term, F.round("weight", 9).desc(), F.col("feature")]
    top_features = top_per_group(
        means.filter(F.col("weight") > 0), topic_keys, order, limit + 1
    )
    ranked = F.sort_array(F.collect_list(F.when(is_term, F.struct("rank_no", "term"))))
    topics = (
        with_terms(top_features, vocabulary, "left")
        .groupBy(*topic_keys)
        .agg(ranked["term"].alias("keywords"), F.bool_or(~is_term).alias("has_members"))
        .filter("has_members")
    )
    name = F.concat(
        F.lit("Topic "), (F.col("topic_cluster").cast("bigint") + 1).cast("string")
    )
    label = F.concat(name, F.lit(": "), F.array_join("keywords", " | "))
    return topics.select(
        *topic_keys, name.alias("topic_name"), "keywords", label.alias("topic_label")
    )


def select_exemplars(corpus: Corpus, themes: Themes, limit: int = 5) -> DataFrame:
    """Return each theme's top reviews by cosine similarity to its mean.

    Candidates are deduplicated on ``review_processed``.
    """
    assigned = materialize(themes.assign(corpus.vectors()))
    means = Centroids.from_weights(cluster_means(assigned), themes.centroids.layout)
    deduplicated = corpus.documents.groupBy("review_processed").agg(
        F.min("seq").alias("seq")
    )
    candidates = assigned.filter(F.size("features") > 0).join(
        deduplicated, "seq", "left_semi"
    )

    squared_norm = _cluster_lookup_array(means.summary(), "squared_length", themes)[
        F.col("cluster")
    ]
    cosine = (1 + squared_norm - F.get("distances", "cluster")) / (
        2 * F.sqrt(squared_norm)
    )
    scored = means.measure(candidates).select(
        "topic_cluster", "seq", cosine.alias("similarity")
    )
    order = [F.round("similarity", 9).desc(), F.col("seq")]
    exemplars = materialize(top_per_group(scored, ["topic_cluster"], order, limit))
    return join_lookup(corpus.documents, exemplars, ["seq"])


def compute_silhouettes(vectors: DataFrame, themes: Themes) -> DataFrame:
    """Compute each theme's inertia and exact mean silhouette, using squared Euclidean distance.

    Pairwise distances are not needed: the mean squared distance from a point to a cluster's
    members equals its squared distance to the centroid plus their mean squared distance to it.
    """
    assigned = materialize(themes.assign(vectors))
    means = Centroids.from_weights(cluster_means(assigned), themes.centroids.layout)
    distances = materialize(
        means.measure(assigned).select("cluster", "topic_cluster", "distances")
    )
    cluster = F.col("cluster")
    centroid_distance = F.get("distances", "cluster")
    clusters = distances.groupBy(cluster).agg(
        F.array(F.count("*"), F.avg(centroid_distance)).alias("size_and_spread")
    )
    stats = _cluster_lookup_array(clusters, "size_and_spread", themes)

    size = stats[cluster][0]
    within = F.try_divide((centroid_distance + stats[cluster][1]) * size, size - 1)
    between = F.array_min(
        F.transform(
            "distances",
            lambda distance, i: F.when(i != cluster, distance + stats[i][1]),
        )
    )
    mean_distances = distances.withColumns({"within": within, "between": between})
    max_dist = F.greatest("within", "between")
    silhouette = F.when(
        max_dist >= _DISTANCE_EPSILON, (F.col("between") - F.col("within")) / max_dist
    )
    return mean_distances.groupBy("topic_cluster").agg(
        F.count("*").alias("member_count"),
        F.avg(F.coalesce(silhouette, F.lit(0.0))).alias("mean_silhouette"),
        F.sum(centroid_distance).alias("inertia"),
    )


def build_scorecard(assigned: DataFrame) -> DataFrame:
    """Aggregate scored, assigned reviews: volume, rating and net sentiment per bank and theme."""
    metrics = assigned.groupBy("bank", "topic_cluster").agg(
        F.count("*").alias("review_count"),
        F.count_if(F.col("sentiment_numeric") < 0).alias("negative_count"),
        F.avg("rating").alias("mean_rating"),
        F.avg("sentiment_numeric").alias("net_sentiment"),
    )
    bank_total = F.sum("review_count").over(Window.partitionBy("bank"))
    return metrics.withColumn("share_pct", percent(F.col("review_count"), bank_total))


def _rename_cluster_column(clustered: DataFrame) -> DataFrame:
    return clustered.withColumnRenamed("cluster", "topic_cluster")


def _with_labels(assigned: DataFrame, keywords: DataFrame) -> DataFrame:
    """Add ``topic_label`` with a left join.

    An inner join would compute all distances twice, once for its inferred IS NOT NULL filter.
    """
    topic_keys = ["group", "topic_cluster"]
    return join_lookup(
        assigned, keywords.select(*topic_keys, "topic_label"), topic_keys, "left"
    )


def _cluster_lookup_array(clusters: DataFrame, column: str, themes: Themes) -> Column:
    """Collect ``column`` (one row per theme) into an array literal indexed by cluster."""
    values = dict(clusters.select("cluster", column).collect())
    array_type = ArrayType(clusters.schema[column].dataType)
    return nested_literal(
        [values.get(n) for n in range(len(themes.numbers))], array_type
    )
