"""Exact deduplication: group by a 128-bit content hash, then compare the bytes within each hash group."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    md5,
    struct,
)

from wattledger.functions import alias_columns
from wattledger.llm.corpus import (
    pack_columns,
    id_sort_key,
    unpack_columns,
    collapse_whitespace,
)
from wattledger.operators.joins import skew_aware_join
from wattledger.operators.ranking import first_per_key

ContentHash = Callable[[Column], Column]


def mark_exact_duplicates(
    docs: DataFrame, content_hash: ContentHash = md5
) -> DataFrame:
    """Group documents by whitespace-normalized text and flag the one to keep in each group.

    Adds ``normalized_text``, ``keep_id`` (the group's smallest id), ``group_size`` (its row count) and ``kept``.
    Null and empty texts form one group. ``keep_id`` is null only if every id in the group is null. Rows that tie for
    the smallest id are indistinguishable and are all marked kept; ``drop_exact_duplicates`` returns only one of them.

    The hash only selects candidate groups, so a collision cannot merge different texts. Duplicates are aggregated
    map-side before the shuffle, and the joins allow Spark to split skewed partitions.
    """
    # Reading the id from the carried columns lets both joins reuse one shuffle of the texts.
    hashed = _with_content_hash(docs, content_hash)
    doc_id = col("carried.doc_id")
    duplicate_hashes = (
        hashed.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )
    by_content = skew_aware_join(
        hashed, duplicate_hashes, ["digest"], "left_semi"
    ).groupBy("digest", "content")
    groups = by_content.agg(
        *alias_columns(keep_id=F.min(doc_id), group_size=count("*"))
    )
    # One entry per distinct text for each hash. There is more than one only on a hash collision.
    variants = groups.groupBy("digest").agg(
        collect_list(struct("content", "keep_id", "group_size")).alias("all")
    )
    matching_variant = get(
        F.filter("all", lambda variant: variant["content"] == col("content")), 0
    )
    marked = skew_aware_join(hashed, variants, ["digest"]).withColumn(
        "own", matching_variant
    )
    keep_id = coalesce("own.keep_id", doc_id)
    return unpack_columns(
        marked,
        docs,
        normalized_text="content",
        keep_id=keep_id,
        group_size=coalesce("own.group_size", lit(1)),
        kept=keep_id.eqNullSafe(doc_id),
    )


def drop_exact_duplicates(
    docs: DataFrame, content_hash: ContentHash = md5
) -> DataFrame:
    """Deduplicate by normalized text, keeping the row with the smallest id and breaking ties by the original text."""
    order_by = [id_sort_key("carried.doc_id"), col("text")]
    return unpack_columns(
        first_per_key(
            _with_content_hash(docs, content_hash), ["digest", "content"], order_by
        ),
        docs,
    )


def _with_content_hash(docs: DataFrame, content_hash: ContentHash) -> DataFrame:
    return pack_columns(docs, content=collapse_whitespace()).withColumn(
        "digest", content_hash(col("content"))
    )
