"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning.

The global shingle ordering is split into fragments, following Rong et al., "Fast and scalable distributed set
similarity joins for big data analytics" (ICDE 2017). The overlap of two sets is computed per fragment and summed per
pair. Candidate pairs are pruned with the exact bounds in ``near_copies`` before the full sets are shuffled.

Large groups are never expanded into all their pairs. Identical sets collapse into one node. Each node is first compared
with one representative per prefix shingle, which connects most near-duplicates at linear cost. After that, only pairs
still in different connected components are verified. If even the rarest shingles of a set occur in many components, as
with templated text, the set is instead joined on hashes of whole fragments, at least one of which every match shares.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    call_function,
    col,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from wattledger.functions import alias_columns
from wattledger.llm.corpus import unpack_columns, store
from wattledger.llm.covering import MAX_PARTS, covering_keys, min_parts_for_distance
from wattledger.llm.near_copies import (
    NearDuplicateGroups,
    assign_component_groups,
    join_pair_attributes,
)
from wattledger.llm.shingles import FRAGMENT_SHIFT, build_shingle_sets
from wattledger.operators.joins import skew_aware_join
from wattledger.operators.ranking import first_per_key

# A shingle with more candidate groups than this is a hot key. Affects candidate generation only, not the result.
_FEW_GROUPS = 256


class JaccardJoin(NearDuplicateGroups):
    """Find all links between documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    See ``NearDuplicateGroups`` for the set definition and the handling of null and empty texts, ties and duplicate rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        block_bytes: int | None = None,
    ):
        super().__init__(docs, width, threshold, block_bytes)
        self._sets = build_shingle_sets(self._blocks, width, self._threshold)

    def classes(self) -> DataFrame:
        """Return each row without its text, adding a ``class_id`` shared by identical sets (null for the empty set)."""
        return unpack_columns(self._members, self._docs.drop("text"), class_id="node")

    def links(self) -> DataFrame:
        """Return one row per link between two different ``classes``: ``left``, ``right`` and ``similarity``.

        Unlike the other results, this one grows quadratically with the size of a near-duplicate group.
        """
        singleton_postings = self._postings.drop("leader").withColumn(
            "group", col("node")
        )
        return self._verify(
            self._pairs_across_groups(
                singleton_postings, self._nodes.select("node", "parities")
            )
        )

    @cached_property
    def _nodes(self) -> DataFrame:
        """One row per distinct set that can have a link. ``node`` is the smallest serial among the rows with that set."""
        set_columns = ("size", "segments", "parities")
        linkable = self._sets.filter(F.size("segments") > 0).select(
            "fingerprint", "serial", *set_columns
        )
        distinct_sets = first_per_key(linkable, ["fingerprint"], [col("serial")])
        return store(
            distinct_sets.select(col("serial").alias("node"), *set_columns), "nodes"
        )

    @cached_property
    def _postings(self) -> DataFrame:
        """Inverted index of the prefix shingles shared by two or more nodes.

        ``remaining`` counts the set's shingles from that position on. A shingle's ``leader`` (its representative) is
        the node with the smallest fraction of rarer shingles, which among near-duplicates is the original.
        """
        postings = self._prefixes(
            self._nodes.select("node", "size", flatten("segments").alias("places"))
        )
        priority = struct(
            col("remaining") / col("size"), -col("node"), "node", "size", "remaining"
        )
        leaders = postings.groupBy("shingle").agg(
            *alias_columns(leader=F.max(priority), holders=count("*"))
        )
        return store(
            skew_aware_join(
                postings,
                leaders.filter("holders > 1").drop("holders"),
                ["shingle"],
                "inner",
            ),
            "postings",
        )

    def _links_with_leaders(self) -> DataFrame:
        return self._verify(self._pairs_with_leaders()).select("left", "right")

    def _links_across(self, groups: DataFrame) -> DataFrame:
        postings = store(
            assign_component_groups(self._postings.drop("leader"), "node", groups),
            "postings",
        )
        pairs = self._pairs_across_groups(
            postings, self._nodes.select("node", "parities")
        )
        return self._verify(pairs, "left_group", "right_group").select(
            "left_group", "right_group"
        )

    def _pairs_across_groups(
        self, postings: DataFrame, parities: DataFrame
    ) -> DataFrame:
        """Generate cross-group candidate pairs, joining on covering keys instead of hot shingles where cheaper.

        A node switches to covering keys if they yield fewer candidate groups (``rivals``). Two nodes whose first common
        shingle is hot both have covering keys, so either join key finds their link.
        """
        postings = self._contested(postings, parities)
        group_count = count_distinct(when(self._can_be_smaller(), col("group")))
        hot_shingles = postings.groupBy("shingle").agg(
            *alias_columns(rivals=group_count, largest=F.max("size"))
        )
        hot_shingles = store(hot_shingles.filter(col("rivals") > _FEW_GROUPS), "crowds")
        if hot_shingles.isEmpty():
            return self._pair_up(postings, postings)

        bounds = alias_columns(
            remaining=F.max("remaining"),
            largest=F.max("largest"),
            rivals=F.sum("rivals"),
        )
        hot_nodes = (
            postings.join(hot_shingles, "shingle")
            .groupBy("node", "size", "group")
            .agg(*bounds)
        )
        hot_nodes = store(
            hot_nodes.filter(self._parts(col("size")) <= MAX_PARTS).join(
                parities, "node"
            ),
            "crowded",
        )
        keys = self._shared_covering_keys(hot_nodes)
        probe_keys = keys.filter(col("parts") == self._parts(col("size")))
        costs = hot_nodes.join(
            probe_keys.groupBy("node").agg(F.sum("rivals").alias("by_keys")),
            "node",
            "left",
        )
        keyed_nodes = store(
            costs.filter("coalesce(by_keys, 0) < rivals").selectExpr(
                "node", "true AS keyed"
            ),
            "relieved",
        )
        marked = postings.join(hot_shingles, "shingle", "left").join(
            keyed_nodes, "node", "left"
        )
        by_shingle = marked.filter("rivals IS NULL OR keyed IS NULL").select(
            postings.columns
        )
        by_key = probe_keys.join(keyed_nodes, "node", "left_semi").select(
            postings.columns
        )
        return self._pair_up(
            by_shingle.union(by_key), postings.union(keys.select(postings.columns))
        )

    def _shared_covering_keys(self, nodes: DataFrame) -> DataFrame:
        """Return postings for the covering keys that occur in more than one group, with the key in ``shingle``.

        Keys are derived from the node's parities. The larger set of a pair determines the number of ``parts``, so a
        node gets keys for every size up to the ``largest`` candidate it could link with.
        """
        max_size = least(
            "largest",
            expr(
                f"size * {self._threshold.denominator} div {self._threshold.numerator}"
            ),
        )
        with_parts = nodes.withColumn(
            "parts", explode(sequence(self._parts(col("size")), self._parts(max_size)))
        )
        key = explode(covering_keys("parities", "parts")).alias("shingle")
        keys = store(
            with_parts.select("node", "size", "group", "remaining", "parts", key),
            "covering-keys",
        )
        shared_keys = (
            keys.groupBy("shingle")
            .agg(count_distinct("group").alias("rivals"))
            .filter("rivals > 1")
        )
        keys = skew_aware_join(keys, shared_keys, ["shingle"], "inner")
        return store(keys.join(nodes.select("node", "parities"), "node"), "shared-keys")

    def _parts(self, size: Column) -> Column:
        """Return the number of parts that covers the maximum symmetric difference with a linked set of at most ``size``."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return min_parts_for_distance(
            call_function(
                "div",
                2 * size * (denominator - numerator),
                lit(denominator + numerator),
            )
        )

    def _pairs_with_leaders(self) -> DataFrame:
        total_size = col("size") + col("leader.size")
        can_reach_threshold = self._suffices(
            least("remaining", "leader.remaining"), total_size
        )
        pairs = self._postings.filter(
            (col("node") != col("leader.node")) & can_reach_threshold
        )
        pairs = pairs.select(
            *alias_columns(left="node", right="leader.node", sizes=total_size)
        ).distinct()
        parity_filter = self._parities_allow(
            "left_parities", "right_parities", col("sizes")
        )
        return (
            join_pair_attributes(pairs, self._nodes, "parities")
            .filter(parity_filter)
            .select("left", "right")
        )

    def _verify(self, pairs: DataFrame, *extra_columns: str) -> DataFrame:
        """Sum each pair's overlap across fragments and keep the pairs that meet the threshold."""
        segments = self._nodes.select(
            "node", "size", explode("segments").alias("places")
        )
        segments = segments.withColumn(
            "fragment", shiftright(col("places")[0], FRAGMENT_SHIFT)
        )
        left, right = (
            segments.toDF(side, f"{side}_size", f"{side}_places", "fragment")
            for side in ("left", "right")
        )
        segment_pairs = pairs.join(left, "left").join(right, ["right", "fragment"])
        overlaps = segment_pairs.groupBy(
            "left", "right", *extra_columns, expr("left_size + right_size AS sizes")
        ).agg(
            F.sum(F.size(array_intersect("left_places", "right_places"))).alias(
                "overlap"
            )
        )
        links = overlaps.filter(self._suffices(col("overlap"), col("sizes")))
        return links.select(
            "left",
            "right",
            *extra_columns,
            expr("overlap / (sizes - overlap) AS similarity"),
        )
