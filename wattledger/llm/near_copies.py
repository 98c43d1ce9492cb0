"""Shared logic for near-duplicate detection: definitions, exact overlap filters, and clustering of matched pairs.

The prefix and positional filters follow Xiao et al., "Efficient similarity joins for near duplicate detection"
(WWW 2008). Like the odd sketch filter, they produce no false negatives.
"""

from abc import ABC, abstractmethod
from fractions import Fraction
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    greatest,
    least,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from wattledger.functions import alias_columns
from wattledger.llm.blocks import partition_into_blocks
from wattledger.llm.corpus import unpack_columns, store
from wattledger.llm.odd_sketches import hamming_distance
from wattledger.operators.components import connected_components
from wattledger.operators.joins import skew_aware_join


class NearDuplicateGroups(ABC):
    """Base class for clustering documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle set holds the distinct ``width``-word n-grams of the whole text, with A-Z lowercased. A shorter text forms
    a single shingle. Null texts and texts without words have an empty set and match nothing. Rows are compared by text
    only, so duplicate rows match like any other duplicates, and rows that only share an id do not.

    Each distinct set is a node in the similarity graph, identified by the smallest serial among the rows that have it.
    """

    # One row per document: the ``size`` and ``fingerprint`` of its shingle set, plus the columns from its block.
    _sets: DataFrame

    def __init__(
        self, docs: DataFrame, width: int, threshold: float, block_bytes: int | None
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1"
            )
        self._docs = docs
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._blocks = partition_into_blocks(docs, block_bytes)

    def components(self) -> DataFrame:
        """Return each row without its text, adding ``n_shingles`` and ``component_id``.

        ``component_id`` is the smallest id in the connected component. It is null only if all of those ids are null.
        """
        return unpack_columns(
            self._members,
            self._docs.drop("text"),
            n_shingles="size",
            component_id="first.doc_id",
        )

    def representatives(self) -> DataFrame:
        """Return exactly one document per component: the one with the smallest id, with ties broken by input order."""
        duplicates = self._members.filter(col("serial") != col("first.serial")).select(
            "block", "serial"
        )

        def flag_duplicates(block: pa.Table, block_duplicates: pa.Table) -> dict:
            return {
                "text": block["text"],
                "goes": pc.is_in(
                    block["serial"], block_duplicates["serial"].combine_chunks()
                ),
            }

        flagged = self._blocks.visit(
            flag_duplicates, "text string, goes boolean", duplicates, carried=True
        )
        return unpack_columns(flagged.filter(~col("goes")), self._docs)

    @abstractmethod
    def _links_with_leaders(self) -> DataFrame:
        """Return a subset of the edges, found at linear cost, that connects most of every large group."""

    @abstractmethod
    def _links_across(self, groups: DataFrame) -> DataFrame:
        """Return the pairs of groups, or of ungrouped nodes, that are connected by an edge."""

    @cached_property
    def _members(self) -> DataFrame:
        """Every row with its ``node`` and the ``first`` row of its component."""
        leader_groups = store(
            connected_components(self._links_with_leaders()), "groups"
        )
        merged_groups = connected_components(self._links_across(leader_groups))

        rows = self._sets.withColumn("own", struct("rank", "serial", "carried.doc_id"))
        nodes = (
            rows.filter("size > 0")
            .groupBy("fingerprint")
            .agg(*alias_columns(node=F.min("serial"), least=F.min("own")))
        )
        nodes = assign_component_groups(
            assign_component_groups(nodes, "node", leader_groups),
            "group",
            merged_groups,
        )
        first_rows = nodes.groupBy("group").agg(F.min("least").alias("first"))
        members = skew_aware_join(
            rows, skew_aware_join(nodes, first_rows, ["group"]), ["fingerprint"]
        )
        return members.withColumn("first", coalesce("first", "own"))

    def _prefixes(self, sets: DataFrame) -> DataFrame:
        """Return one posting per prefix ``shingle``, with the number of shingles ``remaining`` from that position on.

        ``places`` holds the shingles that a set of the given ``size`` shares with other sets, rarest first.
        """
        min_overlap = expr(
            f"(size * {self._threshold.numerator} - 1) div {self._threshold.denominator} + 1"
        )
        prefix = F.slice(
            "places", 1, greatest(size("places") - min_overlap + 1, lit(0)).cast("int")
        )
        passthrough_cols = sets.drop("places").columns
        prefixes = sets.select(
            *passthrough_cols, *alias_columns(n_shared=size("places"), prefix=prefix)
        )
        postings = prefixes.select(
            *passthrough_cols,
            "n_shared",
            posexplode("prefix").alias("position", "shingle"),
        )
        return postings.select(
            "shingle", *passthrough_cols, expr("n_shared - position AS remaining")
        )

    def _pairs_across_groups(
        self, postings: DataFrame, sketches: DataFrame
    ) -> DataFrame:
        """Return all cross-group node pairs that could match, assuming a shared shingle is their first in common."""
        postings = self._contested(postings, sketches)
        return self._pair_up(postings, postings)

    def _contested(self, postings: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return the postings of shingles that occur in multiple groups, joined with their nodes' odd sketches."""
        shingle_flags = postings.groupBy("shingle").agg(
            (F.min("group") < F.max("group")).alias("is_contested")
        )
        postings = skew_aware_join(
            postings,
            shingle_flags.filter("is_contested").select("shingle"),
            ["shingle"],
            "inner",
        )
        return store(postings.join(sketches, "node"), "contested")

    def _pair_up(self, postings: DataFrame, index: DataFrame) -> DataFrame:
        """Generate candidate pairs by probing an inverted ``index`` (right side) with ``postings`` (left side).

        Index entries are bucketed by shingle, set size and group, so one comparison can skip a whole group. The right
        node is the smaller set, with ties broken by the smaller group id. Texts from the same template also share rare
        shingles, so they are pruned within the join by their odd sketches (``parities``).
        """
        right_postings = index.filter(self._can_be_smaller()).select(
            "shingle",
            *alias_columns(
                right="node",
                right_size="size",
                right_group="group",
                rest="remaining",
                other="parities",
            ),
        )
        bucket_keys = ["shingle", "right_size", "right_group"]
        size_sum = col("size") + col("right_size")
        singleton_sketch = when(count("*") == 1, first("other"))
        buckets = right_postings.groupBy(*bucket_keys).agg(
            *alias_columns(rest=F.max("rest"), other=singleton_sketch)
        )
        passes_sketch_filter = col("other").isNull() | self._parities_allow(
            "parities", "other", size_sum
        )
        is_candidate = (
            self._suffices(least("remaining", "rest"), size_sum) & passes_sketch_filter
        )
        is_cross_group = (col("group") != col("right_group")) & expr(
            "(right_size, right_group) < (size, group)"
        )
        probes = (
            skew_aware_join(postings, buckets, ["shingle"], "inner")
            .filter(is_cross_group & is_candidate)
            .drop("rest", "other")
        )
        pairs = skew_aware_join(probes, right_postings, bucket_keys, "inner").filter(
            is_candidate
        )
        return pairs.select(
            *alias_columns(left="node", left_group="group"), "right", "right_group"
        ).distinct()

    def _can_be_smaller(self) -> Column:
        """Check whether a posting can be the first shingle shared with a matching set of equal or greater size."""
        return self._suffices(col("remaining"), 2 * col("size"))

    def _parities_allow(
        self, left_col: str, right_col: str, size_sum: Column
    ) -> Column:
        """Check whether the overlap bound from two odd sketches still allows a match.

        Each sketch bit is the parity of the set's shingle count in one hash bucket. Two sets differ by at least one
        shingle for every differing bit, which gives an upper bound on their overlap.
        """
        return self._suffices(
            size_sum - hamming_distance(left_col, right_col), 2 * size_sum
        )

    def _suffices(self, overlap: Column, size_sum: Column) -> Column:
        """Check in integer arithmetic whether ``overlap`` meets the threshold for two sets of total size ``size_sum``."""
        return (
            overlap * (self._threshold.denominator + self._threshold.numerator)
            >= size_sum * self._threshold.numerator
        )


def assign_component_groups(
    df: DataFrame, key: str, components: DataFrame
) -> DataFrame:
    """Set ``group`` to the component of ``key``, or to the key itself if it has no edges."""
    joined = skew_aware_join(df, components.toDF(key, "component"), [key])
    return joined.withColumn("group", coalesce("component", key)).drop("component")


def join_pair_attributes(
    pairs: DataFrame, nodes: DataFrame, *columns: str
) -> DataFrame:
    """Join the given node columns onto both sides of each pair, prefixed with ``left_`` and ``right_``."""
    for side in ("left", "right"):
        pairs = pairs.join(
            nodes.select("node", *columns).toDF(
                side, *[f"{side}_{column}" for column in columns]
            ),
            side,
        )
    return pairs
