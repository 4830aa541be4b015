"""Exact Jaccard similarity join on word shingles, with near-duplicate grouping by connected components.

Candidates come from a :class:`~tickertone.llm.segment_index.SegmentIndex`, where every similar pair shares a posting
list. Pivot comparisons merge near-duplicate groups, then :mod:`~tickertone.llm.tiles` verifies the unresolved pairs.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm import tiles
from tickertone.llm.segment_index import SegmentIndex, Similarity
from tickertone.llm.staging import Scratch, broadcast_if_small, keep, scratch_space
from tickertone.llm.texts import unique_name, join_by_digest
from tickertone.operators.graph import connected_components

# Approximate cost of another pivot round, in tile comparisons per posting list member.
_PIVOT_PAIR_THRESHOLD = 64


def _pivot_links(index: SegmentIndex, members: DataFrame, iteration: int) -> DataFrame:
    """Compare each probing text with one pivot and return the verified links.

    All posting lists rank pivots the same way, so each group converges on a few pivots.
    """

    def select_pivot(profile: Column) -> Column:
        # The text with the fewest unique segments tends to be the original that the others were copied from.
        sort_key = profile.own_segments * int(iteration == 0), F.xxhash64(
            profile.text_id, F.lit(iteration)
        )
        return F.min_by(profile, F.struct(*sort_key))

    member_profiles = index.with_profiles(members)
    pivots = (
        member_profiles.filter("NOT reads")
        .groupBy("list")
        .agg(select_pivot(F.col("profile")).alias("profile"))
    )
    candidates = index.candidates(
        member_profiles.filter("reads"), index.scratch.table(pivots, "pivots")
    )
    pivot_pairs = candidates.groupBy(F.col("one.text_id").alias("left")).agg(
        select_pivot(F.col("other")).text_id.alias("right")
    )
    return index.verified(pivot_pairs)


def _unresolved_posting_lists(members: DataFrame) -> DataFrame:
    """Return the posting lists that still contain cross-component pairs.

    Each row has the pair count (``open_pairs``), member count (``members``) and largest component (``leading``).
    """
    probe_count = F.col("readers")
    indexed_count = F.col("listed")
    return (
        members.groupBy("list", "component")
        .agg(
            F.count_if("reads").cast("decimal(18)").alias("readers"),
            F.count_if(~F.col("reads")).alias("listed"),
        )
        .groupBy("list")
        .agg(
            (
                F.sum(probe_count) * F.sum(indexed_count)
                - F.sum(probe_count * indexed_count)
            )
            .cast("double")
            .alias("open_pairs"),
            F.sum(probe_count + indexed_count).cast("long").alias("members"),
            F.max_by(
                "component", F.struct(probe_count + indexed_count, "component")
            ).alias("leading"),
        )
        .filter("open_pairs > 0")
    )


def _unresolved_members(
    members: DataFrame, unresolved_lists: DataFrame, scratch: Scratch
) -> DataFrame:
    """Materialize the members of unresolved posting lists, with each list's ``open_pairs`` and ``leading`` component."""
    return scratch.table(
        members.join(broadcast_if_small(unresolved_lists.drop("members")), "list"),
        "members",
    )


def _connected_components(index: SegmentIndex, scratch: Scratch) -> DataFrame:
    """Map each linked text (``node``) to the ``root`` of its component. Roots have no row of their own.

    An all-pairs comparison within a posting list is quadratic for large near-duplicate groups. To merge those
    groups first, probing texts are compared with one pivot per list until further rounds stop being cost-effective.
    The pairs that still span different components are then compared in tiles, so the components are exact.
    """
    members, roots, previous_pair_count = (
        index.members.withColumn("component", F.col("text_id")),
        None,
        math.inf,
    )

    def merge_components(links: DataFrame) -> DataFrame:
        edges = links.select(F.col("left").alias("node"), F.col("right").alias("root"))
        edges = scratch.table(
            edges if roots is None else edges.unionByName(roots), "links"
        )
        return connected_components(edges, "node", "root")

    for iteration in itertools.count():
        roots = merge_components(_pivot_links(index, members, iteration))
        members = members.join(
            broadcast_if_small(roots), F.col("text_id") == F.col("node"), "left"
        ).select(
            "list", "text_id", "reads", F.coalesce("root", "text_id").alias("component")
        )
        unresolved_lists = scratch.table(
            _unresolved_posting_lists(members), "unsettled"
        )
        pair_count, member_count = unresolved_lists.agg(
            F.sum("open_pairs"), F.sum("members")
        ).first()
        if not pair_count:
            return roots
        members = _unresolved_members(members, unresolved_lists, scratch)
        if (
            pair_count <= _PIVOT_PAIR_THRESHOLD * member_count
            or pair_count > 0.75 * previous_pair_count
        ):
            return merge_components(
                tiles.compare_in_tiles(
                    index, members, tiles.spanning_links, "left long, right long"
                )
            )
        previous_pair_count = pair_count


def _text_groups(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Materialize the near-duplicate group of each distinct text, keyed by ``digest``."""
    with scratch_space(docs.sparkSession, "jaccard") as scratch:
        index = SegmentIndex(docs, similarity, scratch)
        roots = _connected_components(index, scratch).withColumnRenamed(
            "node", "text_id"
        )
        texts = (
            index.texts.drop("text")
            .join(index.sizes, "text_id")
            .join(roots, "text_id", "left")
        )
        texts = scratch.table(
            texts.withColumn("root", F.coalesce("root", "text_id")), "grouped"
        )
        sort_key = F.struct(F.isnull("first_id").alias("unnamed"), "first_id", "digest")
        canonical_texts = scratch.table(
            texts.groupBy("root").agg(F.min(sort_key).alias("leader")), "leaders"
        )
        groups = texts.join(canonical_texts.hint("merge"), "root").select(
            "digest",
            "text_id",
            "copies",
            F.col("size").cast("long").alias("n_shingles"),
            F.col("first_id").alias("representative_id"),
            F.col("leader.first_id").alias("component_id"),
            (F.col("digest") == F.col("leader.digest")).alias("leads"),
        )
        return keep(groups, "near-duplicates")


def group_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``representative_id``.

    ``component_id`` is the smallest id in the connected component, and ``representative_id`` is the smallest id
    with identical text. The similarity threshold is inclusive. A text that is null or has no words is a singleton
    and uses its own id for both. Repeated rows are treated as ordinary duplicates, and empty input produces no rows.
    Each text, however long, is shingled by a single task, and its shingle set takes eight bytes per word.
    """
    group_col = unique_name("group")
    n_shingles = F.col(group_col).n_shingles
    id_columns = {
        name: F.when(n_shingles > 0, F.col(group_col)[name]).otherwise(F.col("doc_id"))
        for name in ("component_id", "representative_id")
    }
    docs_with_groups = join_by_digest(
        docs,
        _text_groups(docs, similarity).drop("text_id", "copies", "leads"),
        group_col,
    )
    return docs_with_groups.withColumns({"n_shingles": n_shingles, **id_columns}).drop(
        group_col
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate each component of :func:`group_near_duplicates`, keeping one row with the smallest id."""
    group_col = unique_name("group")
    text_id_col = unique_name("text_id")
    group = F.col(group_col)
    duplicate_texts = _text_groups(docs, similarity).filter(
        "n_shingles > 0 AND (copies > 1 OR NOT leads)"
    )
    docs_with_groups = join_by_digest(
        docs,
        duplicate_texts.select("digest", "text_id", "component_id", "leads"),
        group_col,
    )
    canonical_docs = docs_with_groups.filter(
        group.leads & F.col("doc_id").eqNullSafe(group.component_id)
    )
    deduplicated_docs = (
        canonical_docs.withColumn(text_id_col, group.text_id)
        .dropDuplicates([text_id_col])
        .drop(text_id_col)
    )
    return (
        docs_with_groups.filter(group.isNull()).union(deduplicated_docs).drop(group_col)
    )


def similar_pairs(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Return all similar pairs of distinct texts, as representative ``left_id`` and ``right_id`` with their ``jaccard``.

    Unlike :func:`group_near_duplicates`, the output is quadratic in the size of a near-duplicate group.
    """
    with scratch_space(docs.sparkSession, "jaccard") as scratch:
        index = SegmentIndex(docs, similarity, scratch)
        members = index.members.withColumn("component", F.col("text_id"))
        members = _unresolved_members(
            members,
            scratch.table(_unresolved_posting_lists(members), "unsettled"),
            scratch,
        )
        links = tiles.compare_in_tiles(
            index, members, tiles.every_link, "left long, right long, jaccard double"
        )
        for side in ("left", "right"):
            links = links.join(
                index.texts.select("text_id", "first_id").toDF(side, f"{side}_id"), side
            )
        sorted_ids = F.array_sort(F.array("left_id", "right_id"))
        return keep(
            links.select(
                sorted_ids[0].alias("left_id"),
                sorted_ids[1].alias("right_id"),
                "jaccard",
            ),
            "similar-pairs",
        )
