"""Cluster near-duplicates with min-max hash LSH, exact verification and connected components.

Documents that share an LSH bucket are candidates, but only small buckets are expanded into all
their pairs:

1. Documents with identical shingle sets are reduced to one representative.
2. Every member of a bucket is compared with the bucket's most typical member, its *pivot*. This
   links a near-duplicate cluster of any size with one comparison per member.
3. Members linked to the same pivot form a pivot group (the ``clan`` column) and are not compared
   with each other. In small buckets, the remaining pairs are compared directly. Members of large
   buckets, which mostly share boilerplate, go through a prefix filter with no false negatives.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from millrace.llm.arrays import list_array
from millrace.llm.corpus import filter_by_ids, deduplicate_by_id, stored, select_texts
from millrace.llm.minmax_hash import ShingleSets, band_keys, sketches
from millrace.llm.tasks import Batches, map_texts
from millrace.operators.graphs import connected_components
from millrace.operators.joins import lookup_join
from millrace.storage import Scratch

_SIGNATURE_SCHEMA = (
    "doc_id long, size long, set_key binary, bands array<long>, sketch array<long>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band with probability about 5e-6.
    ``small_bucket`` only selects between two exact strategies for processing a bucket.
    """

    percent: int = 75
    shingle_words: int = 5
    permutations: int = 64
    band_size: int = 4
    small_bucket: int = 32

    def __post_init__(self) -> None:
        if self.permutations % math.lcm(8, self.band_size):
            raise ValueError("permutations must be a multiple of 8 and of band_size")


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and a ``kept`` flag for each ``doc_id``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least the
    configured percentage. Each component is identified by its smallest id, and that document is
    kept. Texts that are null or have no words are never linked. Input rows are deduplicated with
    ``deduplicate_by_id``.
    """
    docs = deduplicate_by_id(select_texts(docs))
    with Scratch(docs.sparkSession, "near-copies") as scratch:
        signatures = scratch.store(_compute_signatures(docs, config))
        by_set_key = signatures.dropna(subset="set_key").groupBy("set_key")
        representatives = scratch.store(by_set_key.agg(F.min("doc_id").alias("node")))
        distinct = signatures.join(
            representatives, F.col("doc_id") == F.col("node"), "left_semi"
        )
        links = _LinkSearch(docs, config, scratch).links(distinct)

        components = connected_components(links).drop("size")
        set_components = representatives.join(components, "node", "left")
        component = F.coalesce("component", "node", "doc_id")
        groups = lookup_join(signatures, set_components, ["set_key"]).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            component.alias("component_id"),
            (component == F.col("doc_id")).alias("kept"),
        )
        return stored(groups, "near-copy-groups")


class _LinkSearch:
    """Finds enough links ``a``-``b`` to recover the similarity graph's connected components."""

    def __init__(self, docs: DataFrame, config: SimilarityConfig, scratch: Scratch):
        self._docs = docs
        self._similarity = config
        self._store = scratch.store

    def links(self, signatures: DataFrame) -> DataFrame:
        members = self._store(_bucket_members(signatures))
        pivot_pairs = self._store(self._pivot_pairs(members))
        pivot_links = self._confirmed(pivot_pairs)

        best_pivots = pivot_links.groupBy(F.col("b").alias("doc_id")).agg(
            F.min_by("a", F.struct(-F.col("weight"), "a")).alias("clan")
        )
        members = members.join(best_pivots, "doc_id", "left")
        members = self._store(members.withColumn("clan", F.coalesce("clan", "doc_id")))
        remaining = self._small_bucket_pairs(members).union(self._crowd_pairs(members))
        remaining = _normalize_pairs(remaining).subtract(_normalize_pairs(pivot_pairs))
        return pivot_links.select("a", "b").union(
            self._confirmed(self._store(remaining))
        )

    def _pivot_pairs(self, members: DataFrame) -> DataFrame:
        memberships = _explode_buckets(members)
        max_weight_member = F.min(
            F.struct(-F.col("weight"), "doc_id", "weight", "sketch")
        )
        pivots = memberships.groupBy("bucket").agg(max_weight_member.alias("pivot"))
        pairs = lookup_join(memberships, pivots, ["bucket"], "inner").filter(
            "doc_id != pivot.doc_id"
        )
        candidates = pairs.filter(self._may_be_linked("sketch", "pivot.sketch"))
        return candidates.selectExpr(
            "pivot.doc_id AS a", "doc_id AS b", "pivot.weight"
        ).distinct()

    def _small_bucket_pairs(self, members: DataFrame) -> DataFrame:
        memberships = _explode_buckets(members).filter(
            F.col("population") <= self._similarity.small_bucket
        )
        pairs = (
            memberships.alias("x")
            .join(memberships.alias("y"), "bucket")
            .filter("x.clan < y.clan")
        )
        candidates = pairs.filter(self._may_be_linked("x.sketch", "y.sketch"))
        return candidates.selectExpr("x.doc_id AS a", "y.doc_id AS b")

    def _crowd_pairs(self, members: DataFrame) -> DataFrame:
        """Return large-bucket pairs that pass a positional prefix filter (Xiao et al., WWW 2008).

        With shingles sorted by ascending frequency, ``rest`` counts a document's shingles from the
        current one onward. The overlap of two documents is at most the smaller ``rest`` at their
        first shared shingle. Boilerplate sorts last, so it generates no candidate pairs.
        """
        memberships = _explode_buckets(members).filter(
            F.col("population") > self._similarity.small_bucket
        )
        buckets = memberships.groupBy("bucket").agg(
            (F.min("clan") < F.max("clan")).alias("is_mixed")
        )
        candidates = lookup_join(
            memberships, buckets.filter("is_mixed"), ["bucket"], "inner"
        )
        candidates = self._store(
            candidates.select("doc_id", "clan", "size", "sketch").distinct()
        )

        shingles = self._store(
            _explode_shingles(filter_by_ids(self._docs, candidates), self._similarity)
        )
        shared_shingles = shingles.groupBy("shingle").count().filter("count > 1")
        frequency_window = Window.partitionBy("doc_id").orderBy(
            F.desc("count"), F.desc("shingle")
        )
        ranked = lookup_join(shingles, shared_shingles, ["shingle"], "inner")
        ranked = ranked.withColumn(
            "rest", F.row_number().over(frequency_window).cast("long")
        )

        percent = self._similarity.percent
        prefixes = ranked.join(candidates, "doc_id").filter(
            f"100 * rest >= {percent} * size"
        )
        prefixes = self._store(prefixes)
        pairs = _prefix_pairs(prefixes, percent).filter(
            self._may_be_linked("x.sketch", "y.sketch")
        )
        return pairs.selectExpr("x.doc_id AS a", "y.doc_id AS b")

    def _may_be_linked(self, left_col: str, right_col: str) -> Column:
        """Check whether the sketch distance is within the threshold plus six standard errors."""

        def count_mismatches(left: Column, right: Column) -> Column:
            bits = left.bitwiseXOR(right)
            for shift in (1, 2):
                bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
            return F.bit_count(bits.bitwiseAND(0x1111111111111111))

        n_values = 2 * self._similarity.permutations
        p_mismatch = 1 - self._similarity.percent / 100
        max_mismatches = n_values * p_mismatch + 6 * math.sqrt(
            n_values * p_mismatch * (1 - p_mismatch)
        )
        mismatches = F.zip_with(left_col, right_col, count_mismatches)
        return (
            F.aggregate(mismatches, F.lit(0), lambda acc, x: acc + x) <= max_mismatches
        )

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        """Filter the materialized ``pairs`` by exact Jaccard similarity.

        Texts are shuffled instead of shingle sets because they are smaller.
        """
        percent = self._similarity.percent
        shingle_words = self._similarity.shingle_words

        def verify_pairs(batches: Batches) -> Batches:
            for batch in batches:
                left, right = (
                    ShingleSets.of(batch[f"{side}_text"], shingle_words)
                    for side in "ab"
                )
                overlap = np.array(
                    [
                        _intersection_size(*sets)
                        for sets in zip(left.each(), right.each())
                    ]
                )
                is_link = 100 * overlap >= percent * (
                    left.sizes + right.sizes - overlap
                )
                yield batch.drop_columns(["a_text", "b_text"]).filter(is_link)

        doc_ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
        texts = self._store(filter_by_ids(self._docs, doc_ids))
        # A pivot can appear in many pairs, causing skew. Join its side last, when the rows are wide
        # enough for adaptive query execution to detect and split the skewed partitions.
        with_texts = pairs.join(texts.toDF("b", "b_text"), "b").join(
            texts.toDF("a", "a_text"), "a"
        )
        with_texts = with_texts.select(*pairs.columns, "a_text", "b_text")
        return self._store(map_texts(with_texts, verify_pairs, pairs.schema.toDDL()))


def _compute_signatures(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each shingle set's size, content hash (null if empty), band keys and sketch."""

    def hash_batches(batches: Batches) -> Batches:
        for batch in batches:
            sets = ShingleSets.of(batch["text"], config.shingle_words)
            signatures = sets.signatures(config.permutations)
            keys = [
                xxh3_128_digest(hashes) if len(hashes) else None
                for hashes in sets.each()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sets.sizes,
                    "set_key": pa.array(keys, pa.binary()),
                    "bands": _matrix_to_list_array(
                        band_keys(signatures, config.band_size)
                    ),
                    "sketch": _matrix_to_list_array(sketches(signatures)),
                }
            )

    return map_texts(docs, hash_batches, _SIGNATURE_SCHEMA, size=1 << 19)


def _explode_shingles(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def explode_batches(batches: Batches) -> Batches:
        for batch in batches:
            sets = ShingleSets.of(batch["text"], config.shingle_words)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), sets.sizes)
            yield pa.record_batch(
                {"doc_id": doc_ids, "shingle": sets.hashes.view(np.int64)}
            )

    return map_texts(docs, explode_batches, "doc_id long, shingle long")


def _bucket_members(signatures: DataFrame) -> DataFrame:
    """Return the documents that share a bucket, with their shared buckets and a ``weight``.

    The weight grows with the product of the bucket sizes, so within a near-duplicate cluster it is
    highest for the text that the others were derived from.
    """
    memberships = signatures.select("doc_id", F.explode("bands").alias("bucket"))
    shared_buckets = (
        memberships.groupBy("bucket")
        .agg(F.count("*").alias("population"))
        .filter("population > 1")
    )
    members = lookup_join(memberships, shared_buckets, ["bucket"], "inner").groupBy(
        "doc_id"
    )
    members = members.agg(
        F.collect_list(F.struct("bucket", "population")).alias("buckets"),
        F.sum(F.floor(1000 * F.log("population"))).alias("weight"),
    )
    return members.join(signatures.select("doc_id", "size", "sketch"), "doc_id")


def _prefix_pairs(prefixes: DataFrame, percent: int) -> DataFrame:
    """Pair rows ``x`` and ``y`` by shingle across pivot groups if they can reach the threshold.

    The larger document, ``y``, can only match a sufficiently small one. It is checked against the
    minimum document size for the shingle, then against the minimum in each other pivot group, so
    it is only joined to groups that contain a qualifying candidate.
    """

    def can_reach_threshold(size_col: str) -> str:
        return f"{100 + percent} * y.rest >= {percent} * ({size_col} + y.size)"

    row = F.struct("doc_id", "clan", "size", "rest", "sketch")
    smaller = prefixes.filter(f"{100 + percent} * rest >= {2 * percent} * size")
    min_by_group = smaller.groupBy("shingle", "clan").agg(
        F.min("size").alias("least_in_clan")
    )
    min_by_shingle = smaller.groupBy("shingle").agg(F.min("size").alias("least"))

    larger = prefixes.select("shingle", row.alias("y"))
    larger = lookup_join(larger, min_by_shingle, ["shingle"], "inner").filter(
        can_reach_threshold("least")
    )
    candidate_groups = lookup_join(larger, min_by_group, ["shingle"], "inner")
    return (
        candidate_groups.filter(
            f"clan != y.clan AND {can_reach_threshold('least_in_clan')}"
        )
        .join(smaller.select("shingle", "clan", row.alias("x")), ["shingle", "clan"])
        .filter(
            f"(x.size, x.doc_id) < (y.size, y.doc_id) AND {can_reach_threshold('x.size')}"
        )
    )


def _explode_buckets(members: DataFrame) -> DataFrame:
    return members.select("*", F.inline("buckets")).drop("buckets")


def _normalize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
