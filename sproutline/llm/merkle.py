"""Merkle tree document fingerprints, built using only Spark SQL functions.

Text is split into paragraphs on line feeds. A section ends after a blank paragraph and after about one in
eight other paragraphs, selected by digest (content-defined chunking), so an insertion does not affect other
sections. Equal roots imply equal texts; when roots differ, only the differing sections need to be compared.
Sentences form the leaves under each paragraph, so edits can be located even in text without line feeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    flatten,
    get,
    inline,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from sproutline.functions.values import let
from sproutline.llm.frames import add_struct_fields, doc_id_sort_key, null_to_empty

_DIGEST_CHARS = 64
_SENTENCE_BOUNDARY_PATTERN = " (?<=[.!?] )"


def build_merkle_tree(text: Column | str = "text") -> Column:
    """Build the Merkle tree of a text as a struct with a ``root`` digest and ``sections``.

    Each section has a ``digest``, the zero-based index of its ``first`` paragraph, and its ``paragraphs``.
    Each paragraph, and each of its ``sentences``, has a ``digest`` and ``n_chars``.
    """

    def build_root(sections: Column) -> Column:
        root = _hash_node("document", array_join(sections["digest"], ""))
        return struct(root.alias("root"), sections.alias("sections"))

    return let(
        let(
            transform(split(null_to_empty(text), "\n"), _build_paragraph_node),
            _build_section_nodes,
        ),
        build_root,
    )


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add the Merkle ``tree`` of each full text and its root digest as ``fingerprint``, without a shuffle.

    Null text is treated as empty text, which has one blank paragraph. Rows are hashed independently in
    linear time, so ids may be null or duplicated. Empty input returns an empty DataFrame.
    """
    columns = let(
        build_merkle_tree(),
        lambda tree: struct(tree["root"].alias("fingerprint"), tree.alias("tree")),
    )
    return add_struct_fields(docs, columns)


def likeness(tree: Column, other: Column) -> Column:
    """Return the length-weighted Dice similarity of two trees' distinct sentences. Only equal texts score 1."""

    def distinct_leaves(doc_tree: Column) -> Column:
        sentences = flatten(flatten(doc_tree["sections"]["paragraphs"])["sentences"])
        # Encode leaves as strings: Spark intersects strings using a hash set, but compares structs pairwise.
        return array_distinct(
            transform(
                sentences, lambda leaf: concat(leaf["digest"], leaf["n_chars"] + 1)
            )
        )

    def total_length(leaves: Column) -> Column:
        sizes = transform(
            leaves, lambda leaf: substr(leaf, lit(_DIGEST_CHARS + 1)).cast("int")
        )
        return aggregate(sizes, lit(0.0), lambda total, size: total + size)

    def dice_similarity(leaf_sets: Column) -> Column:
        # Add 1 for the differing roots so that texts with reordered sentences score below 1.
        return (
            2
            * total_length(array_intersect(leaf_sets[0], leaf_sets[1]))
            / (total_length(flatten(leaf_sets)) + 1)
        )

    return when(tree["root"] == other["root"], 1.0).otherwise(
        let(array(distinct_leaves(tree), distinct_leaves(other)), dice_similarity)
    )


def first_edit(tree: Column, other: Column) -> Column:
    """Compare two trees top-down and return the index of the first differing paragraph, or null if equal."""

    def find_first_mismatch(nodes: Column, other_nodes: Column) -> Column:
        matches = zip_with(
            nodes["digest"],
            other_nodes["digest"],
            lambda left, right: left.eqNullSafe(right),
        )
        return (array_position(matches, False) - 1).cast("int")

    def find_changed_paragraph(section_index: Column) -> Column:
        section = get(tree["sections"], section_index)
        other_section = get(other["sections"], section_index)
        offset = coalesce(
            find_first_mismatch(section["paragraphs"], other_section["paragraphs"]),
            lit(0),
        )
        return coalesce(section["first"], other_section["first"]) + offset

    return when(
        tree["root"] != other["root"],
        let(
            find_first_mismatch(tree["sections"], other["sections"]),
            find_changed_paragraph,
        ),
    )


def diff_snapshots(
    before: DataFrame, after: DataFrame, by_sentence: bool = False
) -> DataFrame:
    """Return each ``paragraph`` added or removed per ``doc_id`` between two fingerprinted snapshots.

    Only documents with different roots are exploded into sections, and only unmatched sections into
    paragraphs. Moved paragraphs do not count as edits. Rows with the same id, including null, are pooled.
    With ``by_sentence``, also explode the differing paragraphs and report the index of each changed ``sentence``.
    """
    sides = [
        side.select("doc_id", doc_id_sort_key().alias("key"), "tree.*")
        for side in (before, after)
    ]
    sides = _find_unmatched_nodes(
        [side.withColumnRenamed("root", "digest") for side in sides]
    )
    sides = _find_unmatched_nodes(
        [side.select("doc_id", "key", inline("sections")) for side in sides]
    )
    exploded = [
        side.select("*", posexplode("paragraphs").alias("place", "node"))
        for side in sides
    ]
    paragraph_index = (col("first") + col("place")).alias("paragraph")
    sides = _find_unmatched_nodes(
        [side.select("doc_id", "key", paragraph_index, "node.*") for side in exploded]
    )
    if by_sentence:
        exploded = [
            side.select("*", posexplode("sentences").alias("sentence", "node"))
            for side in sides
        ]
        sides = _find_unmatched_nodes(
            [
                side.select("doc_id", "key", "paragraph", "sentence", "node.*")
                for side in exploded
            ]
        )
    removed, added = (side.drop("sentences") for side in sides)
    return (
        removed.withColumn("change", lit("removed"))
        .union(added.withColumn("change", lit("added")))
        .drop("key")
    )


def _find_unmatched_nodes(sides: list[DataFrame]) -> list[DataFrame]:
    join_keys = ["key", "digest"]
    return [
        side.join(other.select(*join_keys).distinct(), join_keys, "left_anti")
        for side, other in (sides, sides[::-1])
    ]


def _hash_node(level: str, content: Column) -> Column:
    """Hash the content prefixed with its tree level, so that raw text cannot collide with an internal node."""
    return sha2(concat(lit(f"{level}:"), content), 256)


def _build_paragraph_node(text: Column) -> Column:
    def build_leaf(sentence: Column) -> Column:
        return struct(
            _hash_node("sentence", sentence).alias("digest"),
            length(sentence).alias("n_chars"),
        )

    def build_parent(leaves: Column) -> Column:
        digest = _hash_node("paragraph", array_join(leaves["digest"], ""))
        return struct(
            digest.alias("digest"),
            length(text).alias("n_chars"),
            leaves.alias("sentences"),
        )

    return let(
        transform(split(text, _SENTENCE_BOUNDARY_PATTERN), build_leaf), build_parent
    )


def _build_section_nodes(nodes: Column) -> Column:
    def is_boundary(index: Column) -> Column:
        previous = get(nodes, index - 1)
        return (
            (index == 0)
            | (index == F.size(nodes))
            | (previous["n_chars"] == 0)
            | (previous["digest"] < "2")
        )

    def build_section(start: Column, end: Column) -> Column:
        paragraphs = F.slice(nodes, start + 1, end - start)
        digest = _hash_node("section", array_join(paragraphs["digest"], ""))
        return struct(
            digest.alias("digest"), start.alias("first"), paragraphs.alias("paragraphs")
        )

    def split_into_sections(boundaries: Column) -> Column:
        return zip_with(
            F.slice(boundaries, 1, F.size(boundaries) - 1),
            F.slice(boundaries, 2, F.size(boundaries) - 1),
            build_section,
        )

    return let(
        F.filter(sequence(lit(0), F.size(nodes)), is_boundary), split_into_sections
    )
