"""Near-duplicate removal with MinHash LSH, using odd sketches to filter candidates before exact verification.

Sets that share a band are candidates. The XOR of their odd sketches (128 bytes each) estimates their similarity, and
only the pairs that could reach the threshold are verified against their full sets.

Buckets are never truncated, and large ones are never expanded into all their pairs. Identical sets collapse into one
node. Each node is first verified against the most similar representatives of its buckets, which connects a large group
at linear cost. After that, only cross-group pairs within a bucket are compared. Members of a hot bucket are paired on
their rarest shingles (prefix filtering), which loses no links and avoids comparing near misses with an entire group.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    asc,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    size,
    sort_array,
    struct,
)

from wattledger.functions import alias_columns
from wattledger.llm.arrays import from_rows, offsets_to_group_ids
from wattledger.llm.corpus import store
from wattledger.llm.near_copies import (
    NearDuplicateGroups,
    assign_component_groups,
    join_pair_attributes,
)
from wattledger.llm.odd_sketches import MinHasher, hamming_distance, build_odd_sketches
from wattledger.llm.shingles import (
    SHINGLE_SET_SCHEMA,
    distinct_shingles,
    compute_fingerprints,
)
from wattledger.operators.joins import skew_aware_join
from wattledger.operators.ranking import first_per_key, top_n_per_key

DEFAULT_HASHER = MinHasher()

_SKETCH_SCHEMA = f"{SHINGLE_SET_SCHEMA}, bands array<long>, odd array<long>"
_FULL_SET_SCHEMA = "node long, shingles array<long>, parities array<long>"
_NUM_INITIAL_REPRESENTATIVES = 3
# A bucket with more nodes than this is hot. Affects candidate generation only, not the result.
_FEW_NODES = 8


class MinHashDedup(NearDuplicateGroups):
    """Find near-duplicate groups with MinHash, verifying every link against the full shingle sets.

    See ``NearDuplicateGroups`` for the set definition and the handling of null and empty texts, ties and duplicate rows.
    There are no false positives. For a pair exactly at the threshold, the false negative probability is the hasher's
    ``miss_chance`` (below one in twenty million by default) plus the ``risk`` that the sketch filter rejects it. It is
    far lower for more similar pairs. A lower threshold requires a hasher with fewer rows per band.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        hasher: MinHasher = DEFAULT_HASHER,
        risk: float = 1e-9,
        block_bytes: int | None = None,
    ):
        super().__init__(docs, width, threshold, block_bytes)
        self._width, self._hasher = width, hasher
        self._greatest_distance = hasher.greatest_distance(threshold, risk)

        def sketch_block(block: pa.Table) -> dict:
            shingles, offsets = distinct_shingles(block, width)
            bands, odd = map(from_rows, hasher.sketch(shingles, offsets))
            columns = {
                "size": np.diff(offsets),
                "fingerprint": compute_fingerprints(shingles, offsets),
                "bands": bands,
                "odd": odd,
            }
            return {name: block[name] for name in ("block", "serial", "rank")} | columns

        self._sets = store(
            self._blocks.visit(sketch_block, _SKETCH_SCHEMA, carried=True), "sketches"
        )

    @cached_property
    def _postings(self) -> DataFrame:
        """One row per ``node`` and ``bucket``, for buckets with multiple nodes. ``crowd`` is the bucket size."""
        non_empty = self._sets.filter("size > 0").select(
            "fingerprint", "serial", "bands"
        )
        nodes = first_per_key(non_empty, ["fingerprint"], [col("serial")])
        postings = nodes.select(*alias_columns(node="serial", bucket=explode("bands")))
        bucket_sizes = postings.groupBy("bucket").agg(count("*").alias("crowd"))
        # Materialize the counts so Spark has size statistics: it broadcasts them if small, or else splits skewed buckets.
        return store(
            postings.join(store(bucket_sizes.filter("crowd > 1"), "buckets"), "bucket"),
            "postings",
        )

    @cached_property
    def _candidates(self) -> DataFrame:
        """Nodes that share a bucket. ``central`` sums their bucket sizes, so the original of many copies scores highest."""
        centrality = self._postings.groupBy("node").agg(F.sum("crowd").alias("central"))
        sketches = self._sets.select(
            col("serial").alias("node"), "block", "size", "odd"
        )
        return store(sketches.join(centrality, "node"), "candidates")

    @cached_property
    def _full_sets(self) -> DataFrame:
        """The full ``shingles`` of each candidate. Shingles of other documents are never shuffled."""
        width = self._width

        def build_full_sets(block: pa.Table, block_candidates: pa.Table) -> dict:
            block = block.filter(
                pc.is_in(block["serial"], block_candidates["node"].combine_chunks())
            )
            shingles, offsets = distinct_shingles(block, width)
            return {
                "node": block["serial"],
                "shingles": pa.ListArray.from_arrays(offsets, shingles.view(np.int64)),
                "parities": from_rows(
                    build_odd_sketches(
                        shingles, offsets_to_group_ids(offsets), len(block)
                    )
                ),
            }

        candidate_nodes = self._candidates.select("block", "node")
        return store(
            self._blocks.visit(build_full_sets, _FULL_SET_SCHEMA, candidate_nodes),
            "full-sets",
        )

    def _links_with_leaders(self) -> DataFrame:
        scored_postings = self._postings.join(
            self._candidates.select("node", "central"), "node"
        )
        leaders = scored_postings.groupBy("bucket").agg(
            F.max(struct("central", "node"))["node"].alias("right")
        )
        pairs = skew_aware_join(self._postings, leaders, ["bucket"], "inner").select(
            col("node").alias("left"), "right"
        )
        pairs = (
            pairs.filter("left != right")
            .distinct()
            .select("*", *alias_columns(left_group="left", right_group="right"))
        )
        order_by = [desc("estimate"), asc("right")]
        return self._confirm(
            top_n_per_key(
                self._screen(pairs),
                ["left"],
                order_by,
                _NUM_INITIAL_REPRESENTATIVES,
                "choice",
            )
        )

    def _links_across(self, groups: DataFrame) -> DataFrame:
        postings = assign_component_groups(self._postings, "node", groups)
        buckets = postings.groupBy("bucket").agg(
            (F.min("group") < F.max("group")).alias("is_contested")
        )
        members = store(
            skew_aware_join(
                postings, buckets.filter("is_contested"), ["bucket"], "inner"
            ),
            "contested",
        )
        small_buckets = members.filter(col("crowd") <= _FEW_NODES).select(
            "bucket", "node", "group"
        )
        pairs = small_buckets.toDF("bucket", "left", "left_group").join(
            small_buckets.toDF("bucket", "right", "right_group"), "bucket"
        )
        pairs = pairs.filter("left_group < right_group").drop("bucket")
        hot_buckets = members.filter(col("crowd") > _FEW_NODES)
        if not hot_buckets.isEmpty():
            pairs = pairs.unionByName(
                self._pairs_by_rare_shingles(
                    hot_buckets.select("node", "group").distinct()
                )
            )
        return self._confirm(self._screen(pairs.distinct()))

    def _pairs_by_rare_shingles(self, nodes: DataFrame) -> DataFrame:
        sets = self._full_sets.join(store(nodes, "crowded"), "node")
        postings = sets.select(
            "node",
            "group",
            *alias_columns(
                size=size("shingles").cast("long"), shingle=explode("shingles")
            ),
        )
        shared = skew_aware_join(
            postings,
            postings.groupBy("shingle").count().filter("count > 1"),
            ["shingle"],
            "inner",
        )
        rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
        sorted_sets = shared.groupBy("node", "group", "size").agg(
            rarest_first.alias("places")
        )
        return self._pairs_across_groups(
            store(self._prefixes(sorted_sets), "prefixes"),
            sets.select("node", "parities"),
        )

    def _screen(self, pairs: DataFrame) -> DataFrame:
        """Filter pairs by set size and odd sketch distance, and add their similarity ``estimate``."""
        distance = hamming_distance("left_odd", "right_odd")
        total_size = col("left_size") + col("right_size")
        can_link = self._suffices(least("left_size", "right_size"), total_size) & (
            distance <= self._greatest_distance
        )
        filtered_pairs = join_pair_attributes(
            pairs, self._candidates, "size", "odd"
        ).filter(can_link)
        return filtered_pairs.select(
            *pairs.columns, self._hasher.similarity(distance).alias("estimate")
        )

    def _confirm(self, pairs: DataFrame) -> DataFrame:
        """Verify pairs against their full sets and return the two group ids of each pair that meets the threshold."""
        pairs_with_sets = join_pair_attributes(
            store(pairs, "pairs"), self._full_sets, "shingles"
        )
        overlap = size(array_intersect("left_shingles", "right_shingles")).cast("long")
        total_size = size("left_shingles").cast("long") + size("right_shingles")
        return pairs_with_sets.filter(self._suffices(overlap, total_size)).select(
            "left_group", "right_group"
        )
