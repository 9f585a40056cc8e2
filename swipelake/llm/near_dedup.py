"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

The result is the same as verifying every pair in every bucket, but no bucket is ever expanded into
all its pairs, capped, or collected into a single task:

1. Texts with identical word sequences are linked by fingerprint, and only one of them is processed
   further.
2. Each bucket member is verified against the bucket's leader, the member with the most bucket
   collisions. Members that match a leader form its cluster (the ``clan`` column). This handles
   large groups of duplicates in linear time.
3. The remaining candidates are pairs that share a leader but belong to different clusters. Shared
   boilerplate produces many of these, so two filters run before verification. A pair must share a
   prefix shingle, with the leader's shingles ordered last (Xiao et al., 2008), and the parity
   bitmaps of its shingle sets must be close in Hamming distance (Sandes et al., 2020). Neither
   filter produces false negatives.

The duplicate groups are the connected components of the verified edges.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    nvl,
    posexplode,
    shiftright,
    struct,
)
from xxhash import xxh3_64_intdigest

from swipelake.llm.minhash import SKETCH_SCHEMA, CirculantMinHash
from swipelake.llm.rows import doc_id, pack_row, unpack_row, sanitised_text
from swipelake.llm.tasks import Columns, map_partitions, map_texts, slice_text_batches
from swipelake.scaling.components import connected_components
from swipelake.scaling.lookup import lookup_join, salted_join
from swipelake.scaling.staging import Staged, discards_intermediates, stage

_PARITY_WORDS = 16
_COMPARISON_SCHEMA = "doc_id long, other long, similar boolean, size long, prefix array<long>, parity array<long>"


@dataclass(frozen=True)
class JaccardVerifier:
    """Verifies candidate pairs by the exact Jaccard similarity of their shingle sets."""

    minhash: CirculantMinHash
    threshold: Fraction

    def compare(self, pairs: Staged, texts_df: DataFrame) -> DataFrame:
        """Flag whether each ``doc_id`` is ``similar`` to ``other``.

        For ``crowded`` pairs, also compute the inputs to the prefix and parity filters.
        """
        other_texts_df = texts_df.toDF("other", "other_text")
        joined_df = salted_join(pairs.frame, texts_df, ["doc_id"], row_id="other")
        joined_df = salted_join(
            joined_df,
            other_texts_df,
            ["other"],
            row_id="doc_id",
            sample_from=pairs.frame,
        )
        return stage(map_partitions(joined_df, self._compare, _COMPARISON_SCHEMA)).frame

    def can_reach(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes meet the threshold with ``overlap`` shared shingles."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * denominator >= (size + other_size - overlap) * numerator

    def _compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        get_shingles = lru_cache(maxsize=4)(self.minhash.shingles)
        for batch in slice_text_batches(batches):
            result = defaultdict(list, doc_id=batch["doc_id"], other=batch["other"])
            for pair in batch.to_pylist():
                left = get_shingles(pair["text"].encode())
                right = get_shingles(pair["other_text"].encode())
                needs_filters = pair["crowded"]
                result["similar"].append(
                    self.can_reach(len(left & right), len(left), len(right))
                )
                result["size"].append(len(left))
                result["prefix"].append(
                    self._prefix(left, right, pair["other"]) if needs_filters else None
                )
                result["parity"].append(_parity_bitmap(left) if needs_filters else None)
            yield result

    def _prefix(
        self, shingles: set[bytes], leader_shingles: set[bytes], leader_id: int
    ) -> np.ndarray:
        """Return a prefix of shingle hashes long enough to overlap any similar text's prefix."""
        length = len(shingles) - ceil(self.threshold * len(shingles)) + 1
        seed = leader_id % 2**64
        hashes = sorted(
            xxh3_64_intdigest(shingle, seed) for shingle in shingles - leader_shingles
        )
        if len(hashes) < length:
            hashes += sorted(
                xxh3_64_intdigest(shingle, seed)
                for shingle in shingles & leader_shingles
            )
        return np.array(hashes[:length], np.uint64).view(np.int64)


def _parity_bitmap(shingles: set[bytes]) -> np.ndarray:
    """Build a bitmap in which each shingle flips one bit.

    The Hamming distance between two bitmaps is at most the size of the sets' symmetric difference.
    """
    hashes = np.fromiter(map(xxh3_64_intdigest, shingles), np.uint64).view(np.int64)
    flip_counts = np.bincount(
        hashes % (64 * _PARITY_WORDS), minlength=64 * _PARITY_WORDS
    )
    return np.packbits(flip_counts & 1).view(np.int64)


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Group documents transitively connected by Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the group's
    smallest ID) and ``kept`` (whether that is the row's own ID).

    Texts are compared in full. Null or blank text has no shingles and never matches, and rows with
    a null ID never match either. Rows that share an ID are treated as one document, with the edges
    of all its texts. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    sketches, components = _find_duplicate_components(docs, threshold, minhash)
    component_id = coalesce("component_id", "doc_id")
    return sketches.frame.join(components.join_side(), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks ``kept``, with columns unchanged."""
    sketches, components = _find_duplicate_components(docs, threshold, minhash)
    sketches.discard()
    duplicates_df = components.join_side().filter("doc_id != component_id")
    return unpack_row(
        pack_row(docs, doc_id()).join(duplicates_df, "doc_id", "left_anti")
    )


@discards_intermediates
def _find_duplicate_components(
    docs: DataFrame, threshold: float, minhash: CirculantMinHash
) -> tuple[Staged, Staged]:
    """Return the sketches of all rows and the ``component_id`` of each document with an edge."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    verifier = JaccardVerifier(minhash, Fraction(threshold).limit_denominator(10_000))
    texts_df = docs.select(doc_id(), sanitised_text())
    sketches = stage(map_texts(texts_df, minhash.sketch, SKETCH_SCHEMA))

    valid_df = sketches.frame.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    canonical_ids = stage(
        valid_df.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("other"), F.max("doc_id").alias("last"))
        .filter("other != last")
    )
    tagged_df = lookup_join(valid_df, canonical_ids, ["fingerprint"], "left", "doc_id")
    exact_edges_df = tagged_df.filter("doc_id != other").select("doc_id", "other")
    members_df = _find_shared_buckets(
        tagged_df.filter("other IS NULL OR doc_id = other")
    )

    edges_df = exact_edges_df.unionByName(
        _find_verified_edges(members_df, texts_df, verifier)
    )
    nodes_df = connected_components(edges_df.toDF("a", "b")).frame
    min_ids = stage(
        nodes_df.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    components_df = lookup_join(nodes_df, min_ids, ["component"], row_id="node")
    return sketches, stage(
        components_df.select(col("node").alias("doc_id"), "component_id")
    )


def _find_shared_buckets(sketches_df: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets. ``reach`` sums each document's bucket sizes."""
    members_df = sketches_df.select("doc_id", explode("buckets").alias("bucket"))
    bucket_sizes_df = members_df.groupBy("bucket").agg(count("*").alias("members"))
    with stage(bucket_sizes_df.filter("members > 1")) as shared_buckets:
        total_bucket_size = F.sum("members").over(Window.partitionBy("doc_id"))
        collisions_df = lookup_join(
            members_df, shared_buckets, ["bucket"], row_id="doc_id"
        )
        return stage(collisions_df.withColumn("reach", total_bucket_size)).frame


def _find_verified_edges(
    members_df: DataFrame, all_texts_df: DataFrame, verifier: JaccardVerifier
) -> DataFrame:
    """Return enough (``doc_id``, ``other``) edges to connect all similar pairs sharing a bucket."""
    member_ids = stage(members_df.select("doc_id").distinct())
    leader_priority = struct("reach", col("doc_id").alias("id"))
    leaders = stage(
        members_df.groupBy("bucket").agg(F.max(leader_priority).alias("leader"))
    )
    leader_pairs = stage(
        lookup_join(members_df, leaders, ["bucket"], row_id="doc_id")
        .filter("doc_id != leader.id")
        .groupBy("doc_id", col("leader.id").alias("other"), "leader.reach")
        .agg(F.max(col("members") > 2).alias("crowded"))
    )
    with stage(
        all_texts_df.join(member_ids.join_side(), "doc_id", "left_semi").distinct()
    ) as texts:
        leader_results_df = verifier.compare(leader_pairs, texts.frame)
        matched_df = leader_results_df.filter("similar").select("doc_id", "other")
        top_leader = max_by("other", struct("reach", "other")).alias("clan")
        ranked_df = matched_df.join(leader_pairs.frame, matched_df.columns)
        clusters = stage(ranked_df.groupBy("doc_id").agg(top_leader))
        prefixes_df = leader_results_df.filter("prefix IS NOT NULL").join(
            clusters.join_side(), "doc_id", "left"
        )
        candidates_df = _find_cross_cluster_candidates(
            prefixes_df.withColumn("clan", nvl("clan", "doc_id")), verifier
        )
        candidate_pairs = stage(candidates_df.withColumn("crowded", lit(False)))
        candidate_results_df = verifier.compare(candidate_pairs, texts.frame)
    return matched_df.unionByName(
        candidate_results_df.filter("similar").select("doc_id", "other")
    )


def _find_cross_cluster_candidates(
    prefixes_df: DataFrame, verifier: JaccardVerifier
) -> DataFrame:
    """Return the cross-cluster pairs that pass the prefix and parity filters.

    Every such pair has a document outside the shared shingle's largest cluster, so one side of the
    self-join is restricted to those documents.
    """
    postings_df = _find_cross_cluster_shingles(prefixes_df, verifier)
    probe = struct("doc_id", "clan", "size", "left", "parity").alias("seeker")
    probes = stage(postings_df.filter("NOT is_insider").select("shingle", probe))

    sizes = col("size"), col("seeker.size")
    parity_words = (
        (col("parity")[i], col("seeker.parity")[i]) for i in range(_PARITY_WORDS)
    )
    hamming_distance = sum(
        bit_count(left.bitwiseXOR(right)) for left, right in parity_words
    )
    id_cols = "doc_id", "seeker.doc_id"
    return (
        lookup_join(postings_df, probes, ["shingle"], row_id="doc_id")
        .filter("is_insider OR clan < seeker.clan")
        .filter(verifier.can_reach(least("left", "seeker.left"), *sizes))
        .filter(
            verifier.can_reach(shiftright(sum(sizes) - hamming_distance, 1), *sizes)
        )
        .select(least(*id_cols).alias("doc_id"), greatest(*id_cols).alias("other"))
        .distinct()
    )


def _find_cross_cluster_shingles(
    prefixes_df: DataFrame, verifier: JaccardVerifier
) -> DataFrame:
    """Build an inverted index of the prefix shingles that occur in more than one cluster.

    A positional filter drops entries with too few shingles ``left`` to meet the threshold.
    """
    postings_df = prefixes_df.select(
        "doc_id", "clan", "size", posexplode("prefix").alias("skipped", "shingle")
    ).withColumn("left", col("size") - col("skipped"))
    shared_shingles = stage(
        postings_df.groupBy("shingle", "clan")
        .agg(count("*").alias("present"), F.min("size").alias("smallest"))
        .groupBy("shingle")
        .agg(
            max_by("clan", "present").alias("largest_clan"),
            F.min("smallest").alias("smallest"),
            count("*").alias("clans"),
        )
        .filter("clans > 1")
    )
    bitmaps_df = prefixes_df.select("doc_id", "size", "parity").distinct()
    return stage(
        lookup_join(postings_df, shared_shingles, ["shingle"], row_id="doc_id")
        .filter(verifier.can_reach(col("left"), col("size"), col("smallest")))
        .withColumn("is_insider", col("clan") == col("largest_clan"))
        .join(bitmaps_df, ["doc_id", "size"])
    ).frame
