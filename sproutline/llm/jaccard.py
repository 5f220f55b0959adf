"""Near-duplicate clustering using a grouped prefix join on word shingles (Bouros et al., VLDB 2012).

Each shingle set is sorted by ascending frequency, so two similar sets must share a shingle in their short
prefixes. Sets with the same size and prefix are grouped, and group pairs are pruned by length and positional
filters. Only the remaining pairs are expanded into their members and verified by computing the overlap.

The join runs in two passes so that a cluster of n near duplicates needs about n comparisons instead of n^2/2.
The first pass compares each group only with the most central group for each of its prefix shingles. The second
compares all remaining pairs that the first has not already connected. This optimisation never splits a cluster.
Callers that need every link as well as the clusters can request a single pass over all pairs instead.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sproutline.functions.values import evaluate_once
from sproutline.llm.frames import pack_rows, doc_id_sort_key, unpack_rows, utf8_bytes
from sproutline.llm.shingles import shingle_set
from sproutline.llm.workspace import Workspace, as_lookup
from sproutline.operators.components import connected_components
from sproutline.operators.joins import salted_join, skew_safe_join
from sproutline.storage import materialise

# Composite key that identifies a document even when ids are null or duplicated.
_DOCUMENT_KEY = ["order", "text_hash"]

# Chunk size used to spread skewed many-to-many joins across tasks.
_ROWS_PER_CHUNK = 500


class DuplicateClusters(NamedTuple):
    """Result of near-duplicate clustering.

    ``members``: the ``doc_id``, ``n_shingles``, ``set_id`` and ``component_id`` of each input row.
    ``links``: verified pairs of distinct sets (``child``, ``parent``, ``similarity``) that connect each cluster.
    """

    members: DataFrame
    links: DataFrame


def cluster_near_duplicates(
    docs: DataFrame, words: int = 5, min_percent: int = 80, all_links: bool = False
) -> DuplicateClusters:
    """Cluster documents whose ``words``-word shingle sets have a Jaccard similarity of at least ``min_percent``.

    ``component_id`` is the smallest id in a document's connected component. Documents with identical sets
    share a ``set_id``. A text that is null or has no words has an empty set and is never linked. Each input
    row produces one member row, including duplicate rows or ids. A null id is used as the ``component_id``
    only if the cluster has no other id. Texts are never truncated, and empty input returns empty results.

    With ``all_links``, return every similar pair of sets and add ``n_links``, the number of documents linked
    to each document. The clusters are the same, but n near duplicates produce about n^2/2 links.
    """
    members, links = _compute_clusters(docs, words, min_percent, all_links)
    members = members.select("doc_id", "n_shingles", "set_id", "component_id")
    return DuplicateClusters(
        _with_link_counts(members, links) if all_links else members, links
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, per cluster from :func:`cluster_near_duplicates`."""
    members, _ = _compute_clusters(docs, words, min_percent)
    representatives = pack_rows(docs, **_identity()).join(
        members.filter("leads"), _DOCUMENT_KEY, "left_semi"
    )
    return unpack_rows(representatives.dropDuplicates(_DOCUMENT_KEY))


def _identity() -> dict[str, Column]:
    return dict(zip(_DOCUMENT_KEY, (doc_id_sort_key(), xxhash64(utf8_bytes()))))


def _compute_clusters(
    docs: DataFrame, words: int, min_percent: int, all_links: bool = False
) -> tuple[DataFrame, DataFrame]:
    if words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and min_percent must be from 1 to 100"
        )
    texts = docs.select("doc_id", "text").withColumns(_identity())
    with Workspace(docs.sparkSession) as workspace:
        # A set cannot match if over (100 - min_percent)% of it is unique. A slightly larger sample can prove that.
        sampled_set = evaluate_once(
            shingle_set("text", words, share=(100 - min_percent) / 60)
        )
        profiles = workspace.keep(
            texts.withColumn("set", sampled_set).select(
                "doc_id", *_DOCUMENT_KEY, "set.*"
            )
        )
        by_digest = profiles.groupBy("digest", "size")
        first_doc = F.min(struct(*_DOCUMENT_KEY, "doc_id")).alias("first")
        distinct_sets = by_digest.agg(first_doc, first("shingles").alias("shingles"))
        sets = workspace.keep(
            distinct_sets.withColumn("set_id", monotonically_increasing_id())
        )

        prefix_join = _GroupedPrefixJoin(
            _sort_shingles_by_frequency(
                texts,
                _prune_unmatchable_sets(sets, min_percent, workspace),
                words,
                workspace,
            ),
            min_percent,
            workspace,
        )
        links = prefix_join.verify(
            prefix_join.all_pairs() if all_links else prefix_join.pairs_with_centres()
        )
        components = connected_components(links.select("child", "parent"))
        if (
            not all_links
            and not (
                extra_links := prefix_join.verify(prefix_join.pairs_across(components))
            ).isEmpty()
        ):
            star_edges = components.filter("node != component").select(
                "node", "component"
            )
            components = connected_components(
                extra_links.select("child", "parent").union(star_edges)
            )
            links = links.union(extra_links)
        return materialise(
            _assign_cluster_ids(profiles, sets, components, workspace)
        ), materialise(links)


def _prune_unmatchable_sets(
    sets: DataFrame, min_percent: int, workspace: Workspace
) -> DataFrame:
    """Return one document per set, dropping sets whose sample has too many unique shingles to allow a match."""
    by_shingle = sets.select("set_id", explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    unique_shingles = by_shingle.agg(
        F.min("set_id").alias("set_id"), count("*").alias("holders")
    ).filter("holders = 1")
    with_counts = sets.join(
        unique_shingles.groupBy("set_id").count(), "set_id", "left"
    ).fillna({"count": 0})
    size = col("size")
    candidates = with_counts.filter(
        (size > 0) & (100 * (size - col("count")) >= min_percent * size)
    )
    return workspace.keep(
        candidates.select("set_id", "size", "first.order", "first.text_hash")
    )


def _sort_shingles_by_frequency(
    texts: DataFrame, candidates: DataFrame, words: int, workspace: Workspace
) -> DataFrame:
    """Return candidate sets with their ``shared`` shingles by ascending frequency. Unique shingles cannot match."""
    candidate_texts = texts.join(as_lookup(candidates), _DOCUMENT_KEY).dropDuplicates(
        _DOCUMENT_KEY
    )
    full_sets = workspace.keep(
        candidate_texts.select(
            "set_id", "size", shingle_set("text", words)["shingles"].alias("shingles")
        )
    )
    entries = full_sets.select("set_id", explode("shingles").alias("shingle"))
    frequencies = workspace.keep(entries.groupBy("shingle").count().filter("count > 1"))
    sorted_shingles = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    sorted_sets = (
        entries.join(frequencies, "shingle")
        .groupBy("set_id")
        .agg(sorted_shingles.alias("shared"))
    )
    result = workspace.keep(sorted_sets.join(full_sets.drop("shingles"), "set_id"))
    workspace.discard(full_sets, frequencies)
    return result


class _GroupedPrefixJoin:
    """Generates and verifies candidate pairs of sets, grouping sets that have the same size and prefix."""

    def __init__(self, sets: DataFrame, min_percent: int, workspace: Workspace):
        self._sets = sets
        self._percent = min_percent
        self._work = workspace
        size = col("size")
        n_shared = F.size("shared").cast("long")
        prefix_length = (
            n_shared - expr(f"({min_percent} * size + 99) div 100") + 1
        ).cast("int")
        prefixes = sets.filter(prefix_length > 0).withColumns(
            {"prefix": F.slice("shared", 1, prefix_length), "n_shared": n_shared}
        )
        grouped = workspace.keep(
            prefixes.withColumn("group", xxhash64("size", "prefix")).drop("shared")
        )
        self._members = grouped.select("group", "set_id")

        groups = grouped.groupBy("group", "size", "n_shared", "prefix").agg(
            F.min("set_id").alias("head")
        )
        entries = groups.select("*", posexplode("prefix").alias("place", "shingle"))
        # Upper bound on the size of a matching set, assuming this is the first shingle the two sets share.
        max_match_size = (
            expr(f"({100 + min_percent} * (n_shared - place)) div {min_percent}") - size
        )
        self._index = workspace.keep(
            entries.select(
                "shingle", "group", "head", "size", max_match_size.alias("reach")
            )
        )

    def pairs_with_centres(self) -> DataFrame:
        """Pair each member with the representatives of its own group and each prefix shingle's most central group."""
        centrality = struct(
            col("reach") - col("size"), -col("head"), "head", "size", "reach"
        )
        best_groups = self._index.groupBy("shingle").agg(
            F.max(centrality).alias("best")
        )
        centres = self._work.keep(
            _add_other_prefix(
                best_groups.select("shingle", "best.head", "best.size", "best.reach")
            )
        )
        representatives = (
            self._index.join(centres, "shingle")
            .filter(_passes_size_filters())
            .select("group", "other_head")
        )
        representatives = self._work.keep(
            representatives.union(self._index.select("group", "head")).distinct()
        )
        return self._members.join(representatives, "group").select(
            "set_id", col("other_head").alias("other_set_id")
        )

    def pairs_across(self, components: DataFrame) -> DataFrame:
        """Return all candidate pairs that pass the filters and span different components."""
        keep = self._work.keep
        members = keep(_with_component(self._members, components))
        probes = keep(
            self._index.drop("head").join(
                members.select("group", "component").distinct(), "group"
            )
        )
        index_entries = _filter_to_index_prefix(probes)
        bounds = F.min("size").alias("size"), F.max("reach").alias("reach")
        component_bounds = keep(
            _add_other_prefix(
                index_entries.groupBy("shingle", "component").agg(*bounds)
            )
        )

        is_cross_component = col("component") != col("other_component")
        matched_probes = keep(
            probes.join(component_bounds, "shingle")
            .filter(_passes_candidate_filters() & is_cross_component)
            .drop("other_size", "other_reach")
        )
        return self._filter_and_expand(
            matched_probes, index_entries, ["shingle", "other_component"], members
        )

    def all_pairs(self) -> DataFrame:
        """Return all candidate pairs that pass the filters."""
        return self._filter_and_expand(
            self._index,
            _filter_to_index_prefix(self._index),
            ["shingle"],
            self._members,
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct pairs that meet the similarity threshold."""
        edges = pairs.select(
            greatest(*pairs.columns).alias("child"),
            least(*pairs.columns).alias("parent"),
        )
        children = self._sets.select(col("set_id").alias("child"), "size", "shared")
        parents = children.toDF("parent", "other_size", "other_shared")
        joined = (
            edges.filter("child != parent")
            .distinct()
            .join(children, "child")
            .join(parents, "parent")
        )
        with_overlap = joined.withColumn(
            "common", evaluate_once(F.size(array_intersect("shared", "other_shared")))
        )
        overlap = col("common").cast("long")
        union_size = col("size") + col("other_size") - overlap
        similar_pairs = with_overlap.filter(100 * overlap >= self._percent * union_size)
        return self._work.keep(
            similar_pairs.select(
                "child", "parent", (overlap / union_size).alias("similarity")
            )
        )

    def _filter_and_expand(
        self,
        probes: DataFrame,
        index_entries: DataFrame,
        join_keys: list[str],
        members: DataFrame,
    ) -> DataFrame:
        """Join groups or subgroups on ``join_keys``, apply the candidate filters, and expand to member pairs."""
        group_keys = members.drop("set_id").columns
        other_group_keys = [f"other_{name}" for name in group_keys]
        joined = salted_join(
            probes,
            _add_other_prefix(index_entries),
            join_keys,
            rows_per_piece=_ROWS_PER_CHUNK,
            salt=F.hash(*group_keys),
        )
        group_pairs = (
            joined.filter(_passes_candidate_filters())
            .select(*group_keys, *other_group_keys)
            .distinct()
        )
        left_expanded = self._work.keep(group_pairs.join(members, group_keys))
        salt = F.hash("set_id")
        pairs = salted_join(
            left_expanded,
            _add_other_prefix(members),
            other_group_keys,
            rows_per_piece=_ROWS_PER_CHUNK,
            salt=salt,
        )
        return pairs.select("set_id", "other_set_id")


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(
        *(name if name == "shingle" else f"other_{name}" for name in df.columns)
    )


def _passes_size_filters() -> Column:
    """Return a predicate that combines the length and positional filters."""
    return (col("other_size") <= col("reach")) & (col("size") <= col("other_reach"))


def _passes_candidate_filters() -> Column:
    """Return the size filters, restricted to pairs where the probe set is at least as large as the other."""
    return _passes_size_filters() & (col("other_size") <= col("size"))


def _filter_to_index_prefix(index: DataFrame) -> DataFrame:
    """Keep the shorter index prefix: the smaller set of a pair must be able to match a set of its own size."""
    return index.filter("reach >= size")


def _with_link_counts(members: DataFrame, links: DataFrame) -> DataFrame:
    doc_counts = members.filter("n_shingles > 0").groupBy("set_id").count()
    symmetric_links = (
        links.select("child", "parent")
        .union(links.select("parent", "child"))
        .toDF("linked", "set_id")
    )
    neighbour_counts = skew_safe_join(symmetric_links, doc_counts, ["set_id"]).select(
        "linked", "count"
    )
    totals = (
        doc_counts.union(neighbour_counts)
        .groupBy("set_id")
        .agg((F.sum("count") - 1).alias("n_links"))
    )
    return (
        skew_safe_join(members, totals, ["set_id"], "left")
        .fillna({"n_links": 0})
        .select(*members.columns, "n_links")
    )


def _with_component(sets: DataFrame, components: DataFrame) -> DataFrame:
    joined = sets.join(
        components.select(col("node").alias("set_id"), "component"), "set_id", "left"
    )
    return joined.withColumn("component", coalesce("component", "set_id"))


def _assign_cluster_ids(
    profiles: DataFrame, sets: DataFrame, components: DataFrame, workspace: Workspace
) -> DataFrame:
    """Label each row with the smallest id in its cluster, and flag the cluster representative in ``leads``."""
    clustered_sets = workspace.keep(
        _with_component(sets.select("set_id", "digest", "first"), components)
    )
    representatives = workspace.keep(
        clustered_sets.groupBy("component").agg(F.min("first").alias("leader"))
    )
    current_doc = struct(*_DOCUMENT_KEY, "doc_id")
    representative = when(col("size") > 0, col("leader")).otherwise(current_doc)
    return profiles.join(
        clustered_sets.join(representatives, "component"), "digest"
    ).select(
        "doc_id",
        *_DOCUMENT_KEY,
        "set_id",
        col("size").alias("n_shingles"),
        representative["doc_id"].alias("component_id"),
        (representative == current_doc).alias("leads"),
    )
