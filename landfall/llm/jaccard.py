"""Clusters near duplicates with an exact Jaccard similarity join on word shingles (Xiao, Wang, Lin and Yu, 2008).

Each shingle set is sorted by ascending frequency. Two similar sets must share one of their first few shingles, so only
those prefixes are joined, and documents with no shared prefix shingle are pruned immediately. Length, positional and
suffix filters prune the candidates further, and each remaining pair is verified once.

Duplicate clusters are never expanded into all pairs. Identical sets are collapsed into one node up front. Near
duplicates are first compared with pivots, one per prefix shingle, which connects most of them. Every candidate pair
that is still unconnected is then compared, so the clusters match those of the full join exactly. To list every
matching pair, use ``join_near_duplicates``, which skips the pivots.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from landfall.llm.arrays import to_list_array
from landfall.llm.components import connected_components, with_roots
from landfall.llm.documents import (
    DOC_KEY,
    select_keyed_docs,
    map_texts,
    stage,
    materialize_and_count,
    exclude_docs,
)
from landfall.llm.shingles import (
    SHINGLE_BITS,
    count_shingle_frequencies,
    compute_shingle_sets,
)
from landfall.llm.tiling import UnconnectedPairs
from landfall.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Resample pivots while each round finds at least this many links and leaves at most this fraction of the pairs.
_MIN_LINKS_PER_ROUND = 32
_PROGRESS_RATIO_THRESHOLD = 0.8
_PIVOTS_PER_SAMPLE = 4

_PARITY_WORDS = 8
_SUFFIX_DEPTH = 2


@dataclass(frozen=True)
class Similarity:
    """Documents match if their ``shingle_words``-word shingle sets have at least ``percent``% Jaccard similarity."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"Shingles need a word and the similarity is from 1 to 100 percent, unlike in {self}"
            )

    def is_enough(self, overlap, left_size, right_size):
        """Return whether two sets with this overlap meet the similarity threshold. Accepts numbers or columns."""
        return overlap * (100 + self.percent) >= (left_size + right_size) * self.percent

    def is_in_prefix(self, place, size):
        """Return whether a set could still meet the threshold if its first shared token were at index ``place``."""
        return (size - place) * 100 >= size * self.percent


class SimilarityJoin(NamedTuple):
    """Similarity join result. Documents with identical shingle sets share a ``set_id``: their smallest ``doc_id``.

    ``members`` has one row per input row: ``doc_id``, ``n_shingles`` and ``set_id``. ``links`` has one row per matching
    pair of distinct sets: the smaller ``set_id``, the ``other_id`` and their ``jaccard`` similarity.
    """

    members: DataFrame
    links: DataFrame


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Label each document with the smallest ``doc_id`` in its connected component of near duplicates.

    Text is tokenized on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle size becomes
    a single shingle. Shingles are identified by 57-bit hashes.

    Returns one row per input row, including duplicates: ``doc_id``, ``n_shingles`` and ``component_id``. Null or blank
    text has no shingles and matches nothing. ``component_id`` is null only if all ids in the component are null. Other
    columns are ignored; empty input returns an empty result.
    """
    return _cluster_documents(docs, similarity).select(
        "doc_id", "n_shingles", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the first document of each ``find_near_duplicates`` cluster, with all its columns and duplicate rows."""
    return exclude_docs(
        docs, _cluster_documents(docs, similarity).filter(col("first") != col("self"))
    )


def join_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> SimilarityJoin:
    """Return all matching pairs of distinct sets with their similarity, for tuning thresholds or debugging clusters.

    Tokenization and edge cases follow ``find_near_duplicates``. Exact duplicates add no links, but the link count is
    quadratic in the number of near duplicates, so prefer that function if only the clusters are needed.
    """
    members, sets = _build_members_and_sets(docs, similarity)
    canonical_docs = (
        members.filter(col("node").isNotNull())
        .groupBy("node")
        .agg(F.min("self").alias("first"))
    )
    canonical_docs = stage(canonical_docs, "firsts")
    candidates = UnconnectedPairs.among(
        _build_prefix_postings(sets, similarity).withColumn("root", col("node"))
    ).pairs()
    links = _verified(candidates, sets, similarity).filter("linked")
    links = links.join(canonical_docs.toDF("a", "one"), "a").join(
        canonical_docs.toDF("b", "other"), "b"
    )
    id_cols = least("one", "other")["doc_id"].alias("set_id"), greatest("one", "other")[
        "doc_id"
    ].alias("other_id")
    labeled = _add_singletons(members.join(canonical_docs, "node"), members)
    return SimilarityJoin(
        labeled.select("doc_id", "n_shingles", col("first.doc_id").alias("set_id")),
        links.select(*id_cols, "jaccard"),
    )


def _cluster_documents(docs: DataFrame, similarity: Similarity) -> DataFrame:
    members, sets = _build_members_and_sets(docs, similarity)
    candidates = members.filter(col("node").isNotNull())
    candidates = stage(
        with_roots(candidates, _find_component_roots(sets, similarity), "node", "root"),
        "members",
    )
    canonical_docs = stage(
        candidates.groupBy("root").agg(F.min("self").alias("first")), "firsts"
    )
    return _add_singletons(candidates.join(canonical_docs, "root"), members)


def _add_singletons(clustered: DataFrame, members: DataFrame) -> DataFrame:
    """Add documents with no possible match as singleton clusters, with ``first`` set to the document itself."""
    singletons = members.filter(col("node").isNull()).withColumn("first", col("self"))
    return clustered.unionByName(singletons, allowMissingColumns=True)


def _build_members_and_sets(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return the rows labeled with their set's ``node`` (null if no match is possible), and each node's token set."""
    docs = select_keyed_docs(docs)
    frequencies, unique_counts = count_shingle_frequencies(
        docs, similarity.shingle_words
    )
    docs_with_counts = docs.join(unique_counts, "id", "left").fillna(0, "n_unique")
    schema = "id long, text_hash long, doc_id long, n_shingles long, node binary, shingles array<long>"
    members = stage(
        map_texts(docs_with_counts, partial(_build_candidate_sets, similarity), schema),
        "shingles",
    )
    sets = _sort_tokens_by_frequency(
        members.filter(col("node").isNotNull()), frequencies
    )
    return members.withColumn("self", struct(*DOC_KEY, "doc_id")).drop("shingles"), sets


def _build_candidate_sets(similarity: Similarity, batch: pa.RecordBatch) -> dict:
    """Return the sets with a shared prefix shingle, keyed by digest. For all other sets, return only the size."""
    sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
    sizes = np.array(list(map(len, sets)))
    is_candidate = (sizes > 0) & similarity.is_in_prefix(
        batch["n_unique"].to_numpy(), sizes
    )
    nodes = [
        hashlib.blake2b(sets[i], digest_size=16).digest() if is_candidate[i] else None
        for i in range(len(sets))
    ]
    shingles = np.concatenate(sets)[np.repeat(is_candidate, sizes)]
    return {
        "n_shingles": sizes,
        "node": nodes,
        "shingles": to_list_array(shingles, sizes * is_candidate),
    }


def _sort_tokens_by_frequency(members: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Encode each distinct set as sorted ``tokens``: shingle hashes with their log2 frequency in the high bits."""
    shingles = members.select("node", "shingles").dropDuplicates(["node"])
    shingles = shingles.select("node", explode("shingles").alias("shingle")).join(
        frequencies, "shingle", "left"
    )
    token = shiftleft(ceil(log2(coalesce("frequency", lit(1)))), SHINGLE_BITS) + col(
        "shingle"
    )
    return stage(
        shingles.groupBy("node").agg(sort_array(collect_list(token)).alias("tokens")),
        "sets",
    )


def _build_prefix_postings(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Build an inverted index with one row per set and prefix ``token`` that also occurs in another document."""
    schema = "node binary, size long, parity array<long>, prefix array<long>"
    prefixes = sets.mapInArrow(partial(_compute_prefixes, similarity), schema)
    postings = stage(prefixes, "prefixes").select(
        "*", posexplode("prefix").alias("place", "token")
    )
    # In a matching pair, the first shared shingle must fall within an even shorter prefix of the smaller set.
    in_short_prefix = similarity.is_enough(
        col("size") - col("place"), col("size"), col("size")
    )
    return postings.filter(shiftright("token", SHINGLE_BITS) > 0).select(
        "token",
        "node",
        in_short_prefix.alias("is_early"),
        struct("place", "size", "node", "parity").alias("set"),
    )


def _find_component_roots(sets: DataFrame, similarity: Similarity) -> DataFrame:
    postings = _build_prefix_postings(sets, similarity)
    # Pivot on the set with the fewest rarer shingles, since it is closest to the content its near duplicates share.
    pairs = _with_pivots(postings, col("set.place"))
    verified = _verified(pairs, sets, similarity)
    roots = connected_components(verified.filter("linked"))

    # A shingle shared by only two sets is already covered, since one of them was its pivot.
    pending_postings = pairs.filter(col("sets") > 2).select(postings.columns)
    previous_count = math.inf
    unmerged_links = verified.limit(0)
    for attempt in count():
        remaining = UnconnectedPairs.among(
            with_roots(pending_postings, roots, "node", "root")
        )
        if (
            remaining.are_few
            or remaining.count > _PROGRESS_RATIO_THRESHOLD * previous_count
        ):
            break
        # If many of the remaining pairs match, random pivots connect them quickly.
        random_rank = xxhash64(lit(attempt), col("token") % _PIVOTS_PER_SAMPLE, "node")
        newly_verified = _verified(
            _with_pivots(remaining.postings, random_rank), sets, similarity, verified
        )
        verified = verified.union(newly_verified)
        if newly_verified.filter("linked").count() < _MIN_LINKS_PER_ROUND:
            unmerged_links = newly_verified.filter("linked")
            break
        roots = connected_components(newly_verified.filter("linked"), roots)
        pending_postings = remaining.postings.select(postings.columns)
        previous_count = remaining.count
    links = _verified(remaining.pairs(), sets, similarity, verified).filter("linked")
    return connected_components(links.union(unmerged_links), roots)


def _with_pivots(postings: DataFrame, rank: Column) -> DataFrame:
    """Join postings to their token's set count (``sets``) and pivot (``other``): the min-rank ``is_early`` set."""
    pivot = F.min(when(col("is_early"), struct(rank.alias("rank"), "set")))
    pivots = postings.groupBy("token").agg(
        pivot["set"].alias("other"), F.count("*").alias("sets")
    )
    return postings.join(
        stage(pivots.filter((col("sets") > 1) & col("other").isNotNull()), "pivots"),
        "token",
    )


def _compute_prefixes(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each set's prefix and a 512-bit bitmap holding the parity of its shingle count per hash bin."""
    for batch in batches:
        sets = [tokens.values.to_numpy() for tokens in batch["tokens"]]
        histograms = (
            np.bincount(tokens % (64 * _PARITY_WORDS), minlength=64 * _PARITY_WORDS)
            for tokens in sets
        )
        yield pa.record_batch(
            {
                "node": batch["node"],
                "size": list(map(len, sets)),
                "parity": [
                    np.packbits(counts % 2).view(np.int64) for counts in histograms
                ],
                "prefix": [
                    tokens[similarity.is_in_prefix(np.arange(len(tokens)), len(tokens))]
                    for tokens in sets
                ],
            }
        )


def _passes_overlap_bounds(similarity: Similarity) -> Column:
    """Check the length, position and parity upper bounds on overlap. A true match passes at its first shared token."""
    left, right = col("set"), col("other")
    length_bound = least(left["size"], right["size"])
    position_bound = least(left["size"] - left["place"], right["size"] - right["place"])
    hamming_dist = sum(
        bit_count(left["parity"][i].bitwiseXOR(right["parity"][i]))
        for i in range(_PARITY_WORDS)
    )
    parity_bound = shiftright(left["size"] + right["size"] - hamming_dist, 1)
    bound = least(length_bound, position_bound, parity_bound)
    return (left["node"] != right["node"]) & similarity.is_enough(
        bound, left["size"], right["size"]
    )


def _verified(
    candidates: DataFrame,
    sets: DataFrame,
    similarity: Similarity,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Verify each distinct, unseen pair ``a``, ``b`` that passes the filters. ``jaccard`` is null unless ``linked``."""
    pair_key = least("set.node", "other.node").alias("a"), greatest(
        "set.node", "other.node"
    ).alias("b")
    pairs = (
        candidates.filter(_passes_overlap_bounds(similarity))
        .groupBy(*pair_key)
        .agg(F.min("token").alias("token"))
    )
    pairs, n_pairs = materialize_and_count(
        pairs if seen is None else pairs.join(seen, ["a", "b"], "left_anti"), "pairs"
    )
    if not n_pairs:
        return pairs.selectExpr(
            "a", "b", "false AS linked", "double(null) AS jaccard"
        ).limit(0)
    pairs_with_tokens = pairs.join(sets.toDF("a", "first"), "a").join(
        sets.toDF("b", "second"), "b"
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(
                batch["first"], batch["second"], batch["token"].to_numpy(), strict=True
            )
            scores = [
                _verify_jaccard(
                    x.values.to_numpy(), y.values.to_numpy(), token, similarity
                )
                for x, y, token in rows
            ]
            jaccard = pa.array(scores, pa.float64())
            yield pa.record_batch(
                {
                    "a": batch["a"],
                    "b": batch["b"],
                    "linked": jaccard.is_valid(),
                    "jaccard": jaccard,
                }
            )

    return stage(
        pairs_with_tokens.mapInArrow(
            verify, "a binary, b binary, linked boolean, jaccard double"
        ),
        "verified",
    )


def _verify_jaccard(
    left: np.ndarray, right: np.ndarray, token: int, similarity: Similarity
) -> float | None:
    """Apply the suffix filter after a shared token, then return the Jaccard similarity, or None if below threshold."""
    left_pos = int(left.searchsorted(token))
    right_pos = int(right.searchsorted(token))
    bound = (
        min(left_pos, right_pos)
        + 1
        + suffix_overlap_bound(
            left[left_pos + 1 :], right[right_pos + 1 :], _SUFFIX_DEPTH
        )
    )
    if not similarity.is_enough(bound, len(left), len(right)):
        return None
    overlap = len(np.intersect1d(left, right, assume_unique=True))
    is_match = similarity.is_enough(overlap, len(left), len(right))
    return overlap / (len(left) + len(right) - overlap) if is_match else None


def suffix_overlap_bound(left: np.ndarray, right: np.ndarray, depth: int) -> int:
    """Return an upper bound on the overlap of two sorted sets by recursively splitting on the median of ``right``."""
    if not (depth and len(left) and len(right)):
        return min(len(left), len(right))
    middle = len(right) // 2
    start, end = (
        int(left.searchsorted(right[middle], side)) for side in ("left", "right")
    )
    lower_half_bound = suffix_overlap_bound(left[:start], right[:middle], depth - 1)
    return (
        lower_half_bound
        + (end - start)
        + suffix_overlap_bound(left[end:], right[middle + 1 :], depth - 1)
    )
