"""Exact Jaccard similarity self-join on word shingle sets, with prefix filtering under multiple global token orderings.

Two sets that meet the threshold share a token in their prefixes under *any* global ordering (Rong et al., 2013).
Candidate pairs are generated with tokens ordered rarest first. They must also share a prefix token in both
ascending and descending hash order before their full intersection is computed.

The search space is pruned in stages, none of which introduces false negatives:

1. A document with enough unique shingles to fill its prefix cannot match any other. This prunes most of a corpus.
2. The rest are deduplicated into one *node* per distinct set, and step 1 is repeated on the nodes. This prunes
   documents that shared shingles only with their exact duplicates, or with documents that were already pruned.
3. Each node is compared with one central *hub* that it shares a prefix token with. This is repeated on the
   unmatched nodes for as long as it prunes enough pairs.
4. The remaining candidates are verified, except those already connected in step 3. A large cluster of near duplicates
   therefore costs one comparison per member rather than one per pair.

Only a large cluster whose pairs fall just below the threshold still takes quadratic time, as in any exact join. Its
pairs are distributed across tasks, and a bitmap filter in the join condition rejects most before they are emitted.

Shingles are compared as 64-bit hashes, and whole sets as 128-bit hashes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.arithmetic import floor_div
from evenkeel.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    apply_text_udf,
    set_default_arrow_batch_size,
)
from evenkeel.llm.components import connected_components
from evenkeel.llm.grouping import (
    BROADCAST_LIMIT,
    document_key,
    join_to_documents,
    with_group_aggregates,
)
from evenkeel.llm.words import Words
from evenkeel.operators.joins import join, skew_join
from evenkeel.sources.workspace import materialize

# Unique shingles are counted in a fraction of the hash space: the prefix fraction plus this many percentage points.
_SPARE_PERCENT = 10
# Hash bits kept in a rarity key. This leaves the sign bit, plus eight bits to encode any document frequency.
_KEY_HASH_BITS = 55
# Bitmap width. Each shingle flips one bit, so the Hamming distance is a lower bound on the symmetric difference size.
_PARITY_BITS = 1024
# Hub linking stops once an unlinked node shares a prefix token with at most this many others on average.
_FEW_NEIGHBOURS = 50


@dataclass(frozen=True)
class Similarity:
    """Jaccard settings: sets of ``shingle_words``-word shingles match when ``100 * intersection >= percent * union``.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than ``shingle_words`` words
    yields one shingle. A null text or one without words yields an empty set, which never matches.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the threshold must be 1 to 100 percent"
            )

    def shingle_sets(self, texts: pa.LargeStringArray) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text, in ascending order."""
        words, sets = Words(texts, lower=True), []
        for doc_hashes in np.split(
            words.shingles(self.shingle_words), words.bounds[1:-1]
        ):
            sorted_hashes = np.sort(
                doc_hashes[: max(len(doc_hashes) - self.shingle_words + 1, 1)]
            )
            is_first = np.ones(len(sorted_hashes), bool)
            is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
            sets.append(sorted_hashes[is_first])
        return sets

    def prefix_length(self, size: Column) -> Column:
        """Return the prefix length: one more than the number of a set's shingles that can be missing from a match."""
        return (floor_div(size.cast("long") * (100 - self.percent), 100) + 1).cast(
            "int"
        )

    def largest_partner(self, size: Column, position: Column) -> Column:
        """Return the positional bound: the maximum size of a match sharing none of the first ``position`` shingles."""
        return (
            floor_div(
                (size - position).cast("long") * (100 + self.percent), self.percent
            )
            - size
        )


def near_duplicate_components(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Assign each row to its connected component in the near-duplicate graph.

    Returns ``doc_id``, ``document`` (its ``document_key``), ``n_shingles``, ``component_id`` (the minimum ``doc_id`` in
    the component) and ``first``, the key of that document. Duplicate rows match like any other identical texts, null
    ids sort last, and other columns are ignored.
    """
    index = _PrefixIndex.build(docs, similarity)
    hub_edges = index.link_to_hubs()
    labelled = index.postings.join(
        hub_edges.toDF("node", "hub").hint("merge"), "node", "left"
    )
    cross_edges = index.verify(
        index.candidates(
            materialize(labelled.withColumn("label", F.coalesce("hub", "node")))
        )
    )
    roots = connected_components(hub_edges.union(cross_edges))

    members = _skew_aware_join(index.members, roots, "node", "left", right_unique=True)
    members = materialize(
        members.select(
            "row", "document", "size", F.coalesce("root", "node").alias("root")
        )
    )
    first_doc = F.min(F.struct(F.isnull("document.doc_id"), "document"))[
        "document"
    ].alias("first")
    return with_group_aggregates(members, ["root"], [first_doc], spread=["row"]).select(
        "document.doc_id",
        "document",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        "first",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the first document of each component. Identical rows are also deduplicated, unless they have no words."""
    components = materialize(
        near_duplicate_components(docs, similarity).filter("n_shingles > 0")
    )
    keep_flags = components.groupBy("document").agg(
        F.expr("any(document = first) AS stays"), F.count("*").alias("rows")
    )
    flagged = join_to_documents(
        docs, keep_flags.filter("NOT stays OR rows > 1").drop("rows"), "left"
    )
    retained_docs = flagged.filter("stays IS NULL").select("row.*")
    if keep_flags.filter("stays AND rows > 1").isEmpty():
        return retained_docs
    return retained_docs.union(
        flagged.filter("stays").dropDuplicates(["document"]).select("row.*")
    )


def similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return the unique (``node``, ``partner``) edges between distinct sets, and each row's ``doc_id`` and ``node``.

    Documents with the same node have the same set. The number of edges is quadratic in the size of a near-duplicate
    cluster, so prefer ``near_duplicate_components`` unless every pair is needed.
    """
    index = _PrefixIndex.build(docs, similarity)
    edges = index.verify(
        index.candidates(index.postings.withColumn("label", F.col("node")))
    )
    return edges, index.members.select("document.doc_id", "node")


@dataclass(frozen=True)
class _PrefixIndex:
    """Maps rows to nodes (``members``), and nodes to shingles (``sets``) and shared prefix tokens (``postings``)."""

    similarity: Similarity
    members: DataFrame
    sets: DataFrame
    postings: DataFrame

    @staticmethod
    def build(docs: DataFrame, similarity: Similarity) -> _PrefixIndex:
        set_default_arrow_batch_size(docs.sparkSession)
        docs = docs.select("doc_id", "text")
        summaries = _summarize_sets(docs, similarity)
        flagged = materialize(_flag_candidates(summaries, similarity))
        first_row = F.min(F.struct("document", "row")).alias("first")
        grouped = with_group_aggregates(
            flagged.filter("open"), ["fingerprint"], [first_row], spread=["row"]
        )
        members = materialize(
            grouped.select(
                "row", "document", "size", "open", F.col("first.row").alias("node")
            ).union(
                flagged.filter("NOT open").select(
                    "row", "document", "size", "open", "row"
                )
            )
        )

        nodes = _flag_candidates(
            _filter_by_keys(
                summaries, members.filter("open AND row = node").select("row")
            ),
            similarity,
        )
        candidate_docs = join_to_documents(
            docs, nodes.filter("open").selectExpr("document", "row AS node"), "inner"
        )
        shingled = candidate_docs.select(
            "node", _shingle_set("row.text", similarity).alias("set")
        )
        sets = materialize(shingled.select("node", "set.*").dropDuplicates(["node"]))
        return _PrefixIndex(
            similarity,
            members,
            sets,
            materialize(_build_prefix_postings(sets, similarity)),
        )

    def link_to_hubs(self) -> DataFrame:
        """Return verified edges from a ``node`` to its hub (``partner``), at most one per node."""
        unlinked = self.postings
        hub_edges = []
        n_pairs = math.inf
        while True:
            hub_pairs = materialize(_nearest_hubs(unlinked))
            hub_edges.append(
                materialize(self.verify(hub_pairs.filter("node != partner")))
            )
            processed_nodes = (
                hub_edges[-1]
                .select("node")
                .union(hub_pairs.select("partner").distinct())
            )
            unlinked = materialize(
                unlinked.join(processed_nodes.hint("merge"), "node", "left_anti")
            )
            token_counts = unlinked.groupBy("token").count()
            prev_n_pairs, (n_postings, n_pairs) = (
                n_pairs,
                token_counts.selectExpr("sum(count)", "sum(pow(count, 2))").first(),
            )
            if (
                not n_postings
                or n_pairs <= _FEW_NEIGHBOURS * n_postings
                or n_pairs > 0.9 * prev_n_pairs
            ):
                return reduce(DataFrame.union, hub_edges)

    def candidates(self, labelled: DataFrame) -> DataFrame:
        """Return node pairs that differ in ``label``, share a prefix token, and pass the positional and bitmap filters.

        At least one node of each pair is outside the token's most frequent label, so no pairs are generated within it.
        """
        label_stats = labelled.groupBy("token", "label").agg(
            F.count("*").alias("nodes"),
            F.min("size").alias("size"),
            F.max("room").alias("room"),
        )
        token_stats = label_stats.groupBy("token").agg(
            F.max(F.struct("nodes", "label"))["label"].alias("main"),
            F.min("size").alias("least_size"),
            F.max("room").alias("most_room"),
            F.count("*").alias("labels"),
        )
        multi_label = _skew_aware_join(
            labelled,
            materialize(token_stats.filter("labels > 1")),
            "token",
            right_unique=True,
        )
        eligible = multi_label.filter("room >= least_size AND size <= most_room")
        postings = materialize(
            eligible.join(self.sets.select("node", "parity").hint("merge"), "node")
        )

        posting = F.struct("node", "label", "main", "size", "room", "parity")
        percent = self.similarity.percent
        hamming_sql = " + ".join(
            f"bit_count(one.parity[{n}] ^ other.parity[{n}])"
            for n in range(_PARITY_BITS // 64)
        )
        pairs = _skew_aware_join(
            postings.select("token", posting.alias("other")),
            postings.filter("label != main").select("token", posting.alias("one")),
            "token",
            condition=f"""
                (other.label = other.main OR one.label < other.label)
                AND one.size <= other.room AND other.size <= one.room
                AND ({hamming_sql}) * {100 + percent} <= (bigint(one.size) + other.size) * {100 - percent}
            """,
        )
        node_cols = "one.node", "other.node"
        return materialize(
            pairs.select(
                F.greatest(*node_cols).alias("node"),
                F.least(*node_cols).alias("partner"),
            ).distinct()
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that pass the prefix filter in both hash orderings and meet the Jaccard threshold."""
        paired_nodes = pairs.select(F.explode(F.array("node", "partner")).alias("node"))
        sets = _filter_by_keys(self.sets.select("node", "tokens"), paired_nodes)
        pairs = _skew_aware_join(
            pairs, sets.toDF("partner", "partner_tokens"), "partner", right_unique=True
        )
        pairs = pairs.join(sets.toDF("node", "node_tokens").hint("merge"), "node")
        token_cols = F.col("node_tokens"), F.col("partner_tokens")
        prefix_lengths = [
            self.similarity.prefix_length(F.size(tokens)) for tokens in token_cols
        ]
        asc_prefixes = [
            F.slice(tokens, 1, length)
            for tokens, length in zip(token_cols, prefix_lengths)
        ]
        desc_prefixes = [
            F.slice(tokens, -length, length)
            for tokens, length in zip(token_cols, prefix_lengths)
        ]

        def count_overlap(left: Column, right: Column) -> Column:
            return F.size(F.array_intersect(left, right)).cast("long")

        percent = self.similarity.percent
        total_size = F.size(token_cols[0]).cast("long") + F.size(token_cols[1])
        passes_filters = (count_overlap(*asc_prefixes) > 0) & (
            count_overlap(*desc_prefixes) > 0
        )
        is_match = F.when(
            passes_filters,
            (100 + percent) * count_overlap(*token_cols) >= percent * total_size,
        )
        return pairs.filter(is_match).select("node", "partner")


def _shingle_set(text_col: str, similarity: Similarity) -> Column:
    """Compute a text's shingle hashes (``tokens``) in ascending order, and their ``parity`` bitmap."""

    def shingle_batch(texts: pa.Array) -> list[pa.ListArray]:
        sets = similarity.shingle_sets(texts)
        bit_flips = (
            np.bincount(tokens % _PARITY_BITS, minlength=_PARITY_BITS)
            for tokens in sets
        )
        return [
            _sets_to_list_array(sets),
            _sets_to_list_array(
                [np.packbits(counts % 2).view(np.int64) for counts in bit_flips]
            ),
        ]

    return apply_text_udf(
        text_col, "tokens array<long>, parity array<long>", lambda: shingle_batch
    )


def _summarize_sets(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each row's set ``size`` and ``fingerprint``, and its shingles within a fixed hash range (``stretch``)."""
    range_percent = min(100 - similarity.percent + _SPARE_PERCENT, 100)
    max_hash = -(2**63) + (2**64 - 1) * range_percent // 100

    def summarize_batch(texts: pa.Array) -> list:
        sets = similarity.shingle_sets(texts)
        tokens_in_range = [
            tokens[: np.searchsorted(tokens, max_hash, side="right")] for tokens in sets
        ]
        return [
            list(map(len, sets)),
            list(map(xxhash.xxh3_128_digest, sets)),
            _sets_to_list_array(tokens_in_range),
        ]

    summary = apply_text_udf(
        "text",
        "size long, fingerprint binary, stretch array<long>",
        lambda: summarize_batch,
    )
    summaries = docs.select(document_key(), summary.alias("set")).select(
        "document", "set.*"
    )
    return materialize(summaries.withColumn("row", F.monotonically_increasing_id()))


def _flag_candidates(summaries: DataFrame, similarity: Similarity) -> DataFrame:
    """Replace ``stretch`` with an ``open`` flag that marks the rows of ``summaries`` that could still match another.

    Shingles unique to one set sort first by rarity. To prove that they fill the prefix, it is enough to count them
    within one hash range common to all sets. If that count is too low, the row remains a candidate.
    """
    tokens = summaries.select("row", F.explode("stretch").alias("token"))
    token_counts = tokens.groupBy("token").agg(
        F.min("row").alias("row"), F.count("*").alias("holders")
    )
    unique_counts = (
        token_counts.filter("holders = 1")
        .groupBy("row")
        .agg(F.count("*").alias("private"))
    )
    is_candidate = (F.col("size") > 0) & (
        F.coalesce("private", F.lit(0)) < similarity.prefix_length(F.col("size"))
    )
    with_counts = summaries.drop("stretch").join(
        unique_counts.hint("merge"), "row", "left"
    )
    return with_counts.withColumn("open", is_candidate).drop("private")


def _build_prefix_postings(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """List the shared tokens in each node's rarest-first prefix, with its ``size`` and positional bound (``room``)."""
    tokens = sets.select("node", F.explode("tokens").alias("token"))
    token_counts = tokens.groupBy("token").agg(F.count("*").alias("holders"))
    shared_tokens = _skew_aware_join(
        tokens, token_counts.filter("holders > 1"), "token", right_unique=True
    )
    rarest_first = F.sort_array(
        F.collect_list(_rarity_key(F.col("token"), F.col("holders")))
    )
    sorted_tokens = shared_tokens.groupBy("node").agg(rarest_first.alias("shared"))
    with_sizes = sorted_tokens.join(
        sets.select("node", F.size("tokens").alias("size")).hint("merge"), "node"
    )

    size, n_unique = F.col("size"), F.col("private")
    prefix_tokens = F.slice(
        "shared", 1, F.greatest(similarity.prefix_length(size) - n_unique, F.lit(0))
    )
    with_counts = with_sizes.withColumn("private", size - F.size("shared"))
    postings = with_counts.select(
        "node", "size", "private", F.posexplode(prefix_tokens).alias("place", "token")
    )
    max_match_size = similarity.largest_partner(size, n_unique + F.col("place"))
    return postings.select("token", "node", "size", max_match_size.alias("room"))


def _rarity_key(token: Column, doc_freq: Column) -> Column:
    """Encode a token as a long that sorts by document frequency (four buckets per doubling), then by hash.

    Tokens whose keys collide are adjacent in that ordering, so a collision can add a candidate but never drop one.
    """
    freq_bucket = F.floor(4 * F.log2(doc_freq))
    return F.shiftleft(freq_bucket, _KEY_HASH_BITS).bitwiseOR(
        F.shiftrightunsigned(token, 64 - _KEY_HASH_BITS)
    )


def _nearest_hubs(postings: DataFrame) -> DataFrame:
    """Pair each ``node`` with the most central node (``partner``) that it shares a prefix token with, possibly itself.

    A set with few rare shingles is likely the original in its cluster, and therefore similar to all its duplicates.
    """
    ranks = postings.groupBy("node").agg(
        F.struct(F.expr("max(room / size)"), "node").alias("rank")
    )
    ranked = postings.select("token", "node").join(ranks.hint("merge"), "node")
    hub_candidates = with_group_aggregates(
        ranked, ["token"], [F.max("rank").alias("hub")], spread=["node"]
    )
    return hub_candidates.groupBy("node").agg(F.max("hub")["node"].alias("partner"))


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` with ``keys``, which are broadcast to avoid a shuffle if their measured size is small."""
    return join(df, keys, keys.columns, "left_semi", broadcast_limit=BROADCAST_LIMIT)


def _skew_aware_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner", **options: object
) -> DataFrame:
    """Join with skew handling, since the node, hub and tokens of a large duplicate cluster become hot keys."""
    return skew_join(
        left, right, [key], how, broadcast_limit=BROADCAST_LIMIT, **options
    )


def _sets_to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(lengths_to_offsets(list(map(len, sets))), np.concatenate(sets))
