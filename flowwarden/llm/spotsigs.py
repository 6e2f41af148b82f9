"""Document fingerprinting with spot signatures (Theobald, Siddharth and Paepcke, 2008).

Stop words are frequent in prose and rare in menus and advertisements. Each occurrence *anchors* a
signature, made of the anchor and a chain of the content words that follow it. A document's
fingerprint is its set of signatures, and documents are compared by Jaccard similarity.

Sets of very different lengths cannot be similar, so sets are partitioned by length and only those
in the same or adjacent partitions are intersected. Implemented entirely in Spark SQL.
"""

import math
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.arrays import bind_once
from flowwarden.llm.corpus import select_id_and_text
from flowwarden.operators.components import find_connected_components
from flowwarden.operators.joins import skew_aware_join
from flowwarden.operators.once import with_columns_once
from flowwarden.sources.storage import stored

MIN_SIMILARITY = 0.8

# Articles, prepositions, conjunctions, pronouns and auxiliaries, by language.
STOP_WORDS = {
    "en": (
        "a an and are as at be by for from has have in is it of on that the this to was were with"
    ),
    "de": "auf das dem den der des die ein eine für im in ist mit nicht sich sind und von war zu",
    "es": "a al con de del el en es la las los no para por que se su un una y",
    "fr": "à au dans de des du en est et il la le les par pas pour que qui sur un une",
}
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SpotSigs:
    """Extracts signatures made of an anchor and ``chain`` content words at stride ``distance``."""

    anchors: Collection[str] = frozenset(" ".join(STOP_WORDS.values()).split())
    distance: int = 2
    chain: int = 3

    def signatures(self, text: Column) -> Column:
        """Return the sorted, distinct 64-bit signatures of a text, ignoring case and punctuation.

        A chain starts at the first content word after its anchor and is truncated at the end of
        the text. An anchor-free span long enough for two chains contributes its n-grams of
        ``chain`` words, regardless of the rest of the text; shorter spans, such as menus,
        contribute none. Text that yields neither falls back to all of its n-grams, and text with
        no letters or digits falls back to a hash of the whole text, so unrelated lists do not all
        match each other. Only null or empty text has no signatures.
        """
        text = F.coalesce(text, F.lit(""))
        words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)

        def extract_from_words(words: Column) -> Column:
            text_hash = F.array_compact(F.array(F.when(text != "", F.xxhash64(text))))
            fallback = F.when(F.size(words) > 0, self._runs(words)).otherwise(text_hash)

            def extract_from_anchors(anchor_positions: Column) -> Column:
                return F.concat(
                    self._chains(words, anchor_positions),
                    self._stretches(words, anchor_positions),
                )

            return bind_once(
                bind_once(self._spots(words), extract_from_anchors),
                lambda hashes: F.when(F.size(hashes) > 0, hashes).otherwise(fallback),
            )

        return F.sort_array(F.array_distinct(bind_once(words, extract_from_words)))

    def _spots(self, words: Column) -> Column:
        anchors = sorted(self.anchors)
        return F.array_compact(
            F.transform(words, lambda word, i: F.when(word.isin(anchors), i))
        )

    def _runs(self, words: Column) -> Column:
        return F.transform(
            words, lambda _, i: F.xxhash64(F.slice(words, i + 1, self.chain))
        )

    def _stretches(self, words: Column, anchor_positions: Column) -> Column:
        def hash_span(prev_anchor: Column, next_anchor: Column) -> Column:
            length = F.coalesce(next_anchor, F.size(words)) - prev_anchor - 1
            ngram_hashes = bind_once(
                F.slice(words, prev_anchor + 2, length), self._runs
            )
            return F.when(length >= 2 * self.chain * self.distance, ngram_hashes)

        return F.flatten(
            F.array_compact(
                F.zip_with(
                    F.array_prepend(anchor_positions, -1), anchor_positions, hash_span
                )
            )
        )

    def _chains(self, words: Column, anchor_positions: Column) -> Column:
        anchors = sorted(self.anchors)

        def hash_chains(content_words: Column) -> Column:
            # Every preceding word is either an anchor or a content word, so subtracting the
            # anchor count from the position gives the index of the next content word.
            def hash_chain(position: Column, num_prior_anchors: Column) -> Column:
                start = position - num_prior_anchors
                chain_words = (
                    F.get(content_words, start + i * self.distance)
                    for i in range(self.chain)
                )
                return F.when(
                    start < F.size(content_words),
                    F.xxhash64(F.get(words, position), *chain_words),
                )

            return F.array_compact(F.transform(anchor_positions, hash_chain))

        return bind_once(F.filter(words, lambda word: ~word.isin(anchors)), hash_chains)


def signatures_to_hex(signatures: Column) -> Column:
    """Encode a signature set as a single string with 16 hex digits per signature."""
    return F.lower(
        F.array_join(F.transform(signatures, lambda s: F.lpad(F.hex(s), 16, "0")), "")
    )


def length_partition(signatures: Column, threshold: float) -> Column:
    """Return a partition id that differs by at most 1 between sets that can meet ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie in (0, 1]")
    width = _ROUNDING_TOLERANCE - math.log(threshold)
    return F.floor(F.log(F.greatest(F.size(signatures), F.lit(1))) / width)


def pruned_jaccard(left: Column, right: Column, threshold: float) -> Column:
    """Return the Jaccard similarity of two sets, or 0 if their lengths rule out ``threshold``.

    Two empty sets are equal and have similarity 1.
    """
    sizes = F.size(left), F.size(right)
    non_adjacent = (
        F.abs(length_partition(left, threshold) - length_partition(right, threshold))
        > 1
    )
    size_mismatch = (
        F.least(*sizes) < threshold * F.greatest(*sizes) - _ROUNDING_TOLERANCE
    )
    similarity = bind_once(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (sum(sizes) - overlap),
    )
    return (
        F.when(sum(sizes) == 0, 1.0)
        .when(non_adjacent | size_mismatch, 0.0)
        .otherwise(similarity)
    )


def cluster_by_signatures(
    docs: DataFrame, threshold: float = MIN_SIMILARITY, method: SpotSigs = SpotSigs()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the minimum id in its connected component.

    Documents are connected if their similarity is at least ``threshold``. Signature sets are
    deduplicated, then indexed by length partition and by their rarest signatures, at least one of
    which any two similar sets must share (prefix filtering). Each member of a posting list is
    first compared with the list's head. Only members then outside the list's largest component are
    compared with the rest of the list.

    Null and empty texts form one cluster. All rows are returned, including duplicates and rows
    with a null id; a cluster containing only null ids has a null ``class_id``. Other columns are
    ignored. Empty input produces empty output.
    """
    with_signatures_df = with_columns_once(
        select_id_and_text(docs), {"signatures": method.signatures(F.col("text"))}
    )
    node = F.md5(signatures_to_hex(F.col("signatures"))).alias("node")
    signatures_df = stored(
        with_signatures_df.select("doc_id", node, "signatures"), "signatures"
    )
    sets_df = signatures_df.groupBy("node", "signatures").agg(
        F.min("doc_id").alias("least_id")
    )
    sets_df = stored(sets_df, "signature-sets")

    postings_df = _build_postings(sets_df, threshold)
    heads_df = postings_df.groupBy("list").agg(
        F.min("node").alias("head"), F.count("*").alias("length")
    )
    postings_df = stored(
        skew_aware_join(postings_df, heads_df.filter("length > 1"), ["list"]),
        "postings",
    )

    def filter_similar_pairs(pairs_df: DataFrame) -> DataFrame:
        endpoints = F.greatest(*pairs_df.columns).alias("high"), F.least(
            *pairs_df.columns
        ).alias("low")
        pairs_df = pairs_df.select(*endpoints).filter("high != low").distinct()
        for side in ("high", "low"):
            pairs_df = skew_aware_join(
                pairs_df, sets_df.drop("least_id").toDF(side, f"{side}_set"), [side]
            )
        similarity = pruned_jaccard(F.col("high_set"), F.col("low_set"), threshold)
        return pairs_df.filter(similarity >= threshold).select("high", "low")

    def join_roots(nodes_df: DataFrame, components_df: DataFrame) -> DataFrame:
        joined_df = skew_aware_join(
            nodes_df, components_df.toDF("node", "root"), ["node"], "left"
        )
        return stored(
            joined_df.withColumn("root", F.coalesce("root", "node")), "signature-roots"
        )

    components_df = find_connected_components(
        filter_similar_pairs(postings_df.select("node", "head")), edges_per_task=None
    )
    members_df = join_roots(postings_df.select("list", "node"), components_df)
    largest_component_df = (
        members_df.groupBy("list", "root")
        .count()
        .groupBy("list")
        .agg(F.max_by("root", F.struct("count", "root")).alias("largest"))
    )
    remaining_df = skew_aware_join(members_df, largest_component_df, ["list"]).filter(
        "root != largest"
    )
    remaining_df = remaining_df.selectExpr(
        "list", "node AS outsider", "root AS own_root"
    )
    candidate_pairs_df = (
        members_df.join(remaining_df, "list")
        .filter("root != own_root")
        .select("node", "outsider")
    )
    components_df = find_connected_components(
        components_df.union(filter_similar_pairs(candidate_pairs_df)),
        edges_per_task=None,
    )

    clusters_df = join_roots(sets_df.select("node", "least_id"), components_df)
    cluster_ids_df = clusters_df.groupBy("root").agg(
        F.min("least_id").alias("class_id")
    )
    labeled_df = skew_aware_join(clusters_df, cluster_ids_df, ["root"])
    return skew_aware_join(signatures_df, labeled_df, ["node"]).select(
        "doc_id", "class_id"
    )


def _build_postings(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Map each ``node`` to its posting lists, indexing rare signatures to leave out boilerplate."""
    entries_df = sets_df.select(
        "node",
        length_partition(F.col("signatures"), threshold).alias("partition"),
        F.ceil(threshold * F.size("signatures") - _ROUNDING_TOLERANCE)
        .cast("int")
        .alias("needed"),
        F.explode("signatures").alias("signature"),
    )
    shared_signatures_df = entries_df.groupBy("signature").count().filter("count > 1")
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "signature")))[
        "signature"
    ]
    prefix = F.slice("shared", 1, F.size("shared") - F.col("needed") + 1)
    list_keys = F.array(
        *(F.xxhash64("signature", F.col("partition") + offset) for offset in (0, 1))
    )
    postings_df = (
        skew_aware_join(entries_df, shared_signatures_df, ["signature"])
        .groupBy("node", "partition", "needed")
        .agg(rarest_first.alias("shared"))
        .filter("size(shared) >= needed")
        .select("node", "partition", F.explode(prefix).alias("signature"))
        .select("node", F.explode(list_keys).alias("list"))
    )
    return stored(postings_df, "prefixes")
