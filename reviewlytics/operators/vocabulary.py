"""Build the term vocabulary and encode documents as TF-IDF vectors.

The vocabulary grows with the data and is unbounded, so it is stored as a DataFrame. Only the part
whose measured size fits the byte limit is broadcast.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlytics.functions.vectors import explode_vector
from reviewlytics.operators.frames import evaluate_once, number_rows
from reviewlytics.operators.terms import all_terms, count_terms
from reviewlytics.schemas import DOUBLE, INT, LONG, STRING, struct

VOCABULARY = struct(term=STRING, term_index=INT, doc_freq=LONG, idf=DOUBLE)

MAX_BROADCAST_BYTES = 128 * 2**20
_TERM_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class Pruning:
    """Inclusive document frequency bounds: ``min_df`` is a count and ``max_df`` a fraction."""

    min_df: int = 5
    max_df: float = 0.85


class Vocabulary:
    """Terms with their index, document frequency and inverse document frequency.

    ``table`` also includes terms above ``max_df``, with a null index and IDF, so that joins can
    identify every hot key. ``size`` counts only the retained terms.
    """

    def __init__(
        self, table: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ):
        self.table = table
        # Safe to collect: at most 64 buckets, one per power of two.
        buckets = table.groupBy(F.floor(F.log2("doc_freq"))).agg(
            F.max("doc_freq").alias("top"),
            F.count("term_index").alias("kept"),
            F.sum(F.octet_length("term") + _TERM_OVERHEAD_BYTES).alias("bytes"),
        )
        self.size = 0
        self._rare_up_to = 0
        remaining_bytes = max_broadcast_bytes
        for bucket in sorted(buckets.collect(), key=lambda bucket: -bucket.top):
            self.size += bucket.kept
            remaining_bytes -= bucket.bytes
            if remaining_bytes < 0:
                self._rare_up_to = max(self._rare_up_to, bucket.top)

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        pruning: Pruning = Pruning(),
        terms: Column | None = None,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> "Vocabulary":
        """Count and prune the terms of materialised documents, indexed in code-point order."""
        document_count = documents.count()
        max_doc_freq = math.floor(Fraction(str(pruning.max_df)) * document_count)
        distinct_terms = F.array_distinct(all_terms() if terms is None else terms)
        doc_freq = F.col("doc_freq")
        frequent_terms = (
            documents.select(F.explode(distinct_terms).alias("term"))
            .groupBy("term")
            .agg(F.count("*").alias("doc_freq"))
            .filter(doc_freq >= pruning.min_df)
        )
        is_retained = doc_freq <= max_doc_freq
        idf = F.log((1.0 + document_count) / (1 + doc_freq)) + 1
        table = number_rows(frequent_terms, [~is_retained, "term"], "number").select(
            "term",
            F.when(is_retained, F.col("number")).cast("int").alias("term_index"),
            doc_freq,
            F.when(is_retained, idf).alias("idf"),
        )
        return cls(table, max_broadcast_bytes)

    @property
    def terms(self) -> DataFrame:
        """The terms retained after pruning."""
        return self.table.filter(F.col("term_index").isNotNull())

    @property
    def is_small(self) -> bool:
        """Whether the whole vocabulary fits within the broadcast size limit."""
        return self._rare_up_to == 0

    def look_up(self, counts: DataFrame) -> DataFrame:
        """Join on ``term`` to add ``term_index`` and ``idf``, both null if out of vocabulary.

        The most frequent terms are broadcast, up to the byte limit. Only rows for any remaining
        rare terms are shuffled, and those have no hot keys.
        """
        is_common = F.col("doc_freq") > self._rare_up_to
        common = F.broadcast(self.table.filter(is_common).drop("doc_freq"))
        if self.is_small:
            return counts.join(common, "term", "left")
        rare = self.table.filter(~is_common).drop("doc_freq")
        unmatched = counts.dropna(subset="term").join(common, "term", "left_anti")
        joined = counts.join(common.withColumn("_common", F.lit(True)), "term", "left")
        resolved = joined.filter(F.col("_common") | F.col("term").isNull()).drop(
            "_common"
        )
        return resolved.unionByName(unmatched.join(rare, "term", "left"))

    def weights(self, documents: DataFrame) -> DataFrame:
        """Return ``(seq, term, weight)`` rows of TF-IDF weights, L2-normalised per document."""
        if self.is_small:
            # Vectors are normalised within each row, so tasks need not sort terms by document.
            weighted = self.vectors(documents).select(
                "seq", explode_vector(F.col("features"), F.col("weights"))
            )
            lookup = self.terms.select(F.col("term_index").alias("feature"), "term")
            return weighted.join(F.broadcast(lookup), "feature").select(
                "seq", "term", "weight"
            )
        in_vocabulary = self.look_up(count_terms(documents)).dropna(subset="idf")
        return in_vocabulary.select(
            "seq", "term", _l2_normalized_weight().alias("weight")
        )

    def vectors(
        self, documents: DataFrame, keep: Sequence[str] = ("seq",)
    ) -> DataFrame:
        """Return one sparse TF-IDF vector per document, along with its ``keep`` columns.

        ``features`` holds the term indexes in ascending order and ``weights`` their values. Both
        arrays are empty for a document with no vocabulary terms. ``keep`` must include ``seq``.
        """
        return self._encode(documents, keep, all_terms(), tf_idf=True)

    def count_vectors(
        self, documents: DataFrame, terms: Column, keep: Sequence[str] = ("seq",)
    ) -> DataFrame:
        """Like ``vectors``, but the weights are raw term counts from the ``terms`` array."""
        return self._encode(documents, keep, terms, tf_idf=False)

    def _encode(
        self, documents: DataFrame, keep: Sequence[str], terms: Column, tf_idf: bool
    ) -> DataFrame:
        if self.is_small:
            with_terms = evaluate_once(documents, "_terms", terms)
            vector = self._vector_in_tasks(F.col("_terms"), tf_idf)
            return evaluate_once(with_terms, "_vector", vector).select(
                *keep, "_vector.*"
            )
        weight = (
            _l2_normalized_weight() if tf_idf else F.col("term_count").cast("double")
        )
        weighted = self.look_up(count_terms(documents, terms=terms)).withColumn(
            "weight", weight
        )
        entry = F.when(
            F.col("term_index").isNotNull(), F.struct("term_index", "weight")
        )
        entries = F.sort_array(F.collect_list(entry))
        vectors = weighted.groupBy("seq").agg(
            entries["term_index"].alias("features"), entries["weight"].alias("weights")
        )
        return (
            documents.select(*keep).join(vectors, "seq") if len(keep) > 1 else vectors
        )

    def _vector_in_tasks(self, terms: Column, tf_idf: bool) -> Column:
        """Encode vectors in batches with an Arrow UDF, avoiding an explode and regroup."""
        broadcast = self._lookup

        @F.arrow_udf("features array<int>, weights array<double>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocab_terms, idf, hash_key, hashes, indexes = broadcast.value
            for batch in batches:
                encoded = batch.flatten().dictionary_encode()
                batch_terms = encoded.dictionary.to_numpy(zero_copy_only=False)
                term_hashes = pd.util.hash_array(
                    batch_terms, hash_key=hash_key, categorize=False
                )
                candidates = indexes[np.searchsorted(hashes, term_hashes)]
                is_match = pc.equal(
                    vocab_terms.take(candidates), encoded.dictionary
                ).fill_null(False)
                index_map = np.where(
                    is_match.to_numpy(zero_copy_only=False), candidates, -1
                )
                term_indexes = index_map[encoded.indices.to_numpy()]
                row_term_keys = (
                    batch.value_parent_indices().to_numpy() * len(vocab_terms)
                    + term_indexes
                )
                unique_keys, counts = np.unique(
                    row_term_keys[term_indexes >= 0], return_counts=True
                )
                row_ids, features = np.divmod(unique_keys, len(vocab_terms))
                weights = counts.astype(np.float64)
                if tf_idf:
                    weights *= idf[features]
                    weights /= np.sqrt(np.bincount(row_ids, weights * weights))[row_ids]
                offsets = np.searchsorted(row_ids, np.arange(len(batch) + 1)).astype(
                    np.int32
                )
                flat_arrays = features.astype(np.int32), weights
                list_arrays = [
                    pa.ListArray.from_arrays(offsets, values) for values in flat_arrays
                ]
                yield pa.StructArray.from_arrays(list_arrays, ["features", "weights"])

        return encode(terms)

    @cached_property
    def _lookup(self) -> Broadcast:
        """A small vocabulary broadcast as flat arrays, avoiding per-term objects on workers.

        The value holds the terms and their IDF in ``term_index`` order, a collision-free hash key,
        the sorted hashes, and the term index for each hash. A hash greater than the last one maps
        to a null sentinel term.
        """
        terms = (
            self.terms.select("term", "term_index", "idf")
            .toArrow()
            .sort_by("term_index")
        )
        vocab_terms = terms["term"].combine_chunks()
        term_strings = vocab_terms.to_numpy(zero_copy_only=False)
        for attempt in itertools.count():
            hash_key = f"{attempt:016d}"
            term_hashes = pd.util.hash_array(
                term_strings, hash_key=hash_key, categorize=False
            )
            hashes, indexes = np.unique(term_hashes, return_index=True)
            if len(hashes) == len(vocab_terms):
                break
        indexes = np.append(indexes, len(vocab_terms)).astype(np.int32)
        vocab_terms = pa.concat_arrays([vocab_terms, pa.nulls(1, vocab_terms.type)])
        arrays = vocab_terms, terms["idf"].to_numpy(), hash_key, hashes, indexes
        return self.table.sparkSession.sparkContext.broadcast(arrays)


def _l2_normalized_weight() -> Column:
    tf_idf = F.col("term_count") * F.col("idf")
    return tf_idf / F.sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy("seq")))
