"""Temperature sampling: build a training stream in which each source has a target share of the tokens.

A source's weight is its share of the corpus raised to an exponent: 1 keeps the natural mix and 0 weights all sources
equally. The exponent is found by bisection. Each source is then read in a new permutation of its blocks per epoch,
until its token quota is reached. Only built-in Spark functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    pmod,
    sequence,
    shiftright,
    size,
    to_json,
    transform,
    xxhash64,
)

from wattledger.functions import ColumnLike, as_column, alias_columns
from wattledger.llm.corpus import pack_columns, unpack_columns, store, words
from wattledger.operators.joins import skew_aware_join
from wattledger.operators.ranking import first_per_key

# Each job evaluates every midpoint reachable in the next six bisection steps, so five jobs give 30 bits of precision.
_BISECTIONS_PER_JOB = 6
_BISECTION_JOBS = 5
_BUCKET_BITS = 10
# Hashes of a row's id and text, and of its other columns. Sampling is planned on these keys; texts are joined last.
_ROW_KEY_COLUMNS = ["lot", "rest"]


def mix_sources(
    docs: DataFrame,
    tokens: ColumnLike | None = None,
    target_entropy: float = 0.95,
    max_epochs: float = 2.0,
    budget: float = 1.0,
    block_tokens: int = 1 << 16,
    seed: int = 0,
) -> DataFrame:
    """Sample ``budget`` times the corpus token count, weighting each ``source`` according to ``plan_mixture``.

    ``tokens`` is each document's token count, by default its word count. Each sample is one row, with ``n_tokens``, a
    zero-based ``epoch``, and a ``position`` from 0 to 1 that interleaves the sources evenly. No document repeats until
    its whole source has been sampled. Texts are not truncated, but only the first ``n_drawn`` tokens of a source's last
    sample count. Every quota is thus met exactly for any text length, and a source's ``share`` equals its ``weight``.

    Null is treated as its own source. Documents with a null or zero token count are never sampled. Duplicate rows are
    separate documents. The sample depends on the rows and ``seed``, not on input order or partitioning.
    """
    token_count = size(words()) if tokens is None else as_column(tokens)
    doc_hash = xxhash64(lit(seed), "doc_id", "text")
    # Wrap the source in an array, which is never null, so plain equi-joins also match the null source.
    rows = pack_columns(
        docs, source=array("source"), n_tokens=token_count.cast("long"), lot=doc_hash
    )
    rows = rows.withColumn("rest", xxhash64(to_json("carried")))
    doc_sizes = store(
        rows.select("source", "n_tokens", *_ROW_KEY_COLUMNS), "sizes"
    ).filter(col("n_tokens") > 0)
    source_totals = store(
        doc_sizes.groupBy("source").agg(F.sum("n_tokens").alias("tokens")), "sources"
    )
    plan = plan_mixture(source_totals, target_entropy, max_epochs, budget)
    plan = plan.withColumn(
        "share", col("quota") / (plan.agg(F.sum("quota")).first()[0] or 1)
    )
    schedule = store(_plan_epoch_offsets(doc_sizes, plan, block_tokens, seed), "turns")

    # The schedule grows with the corpus, so force a sort-merge join to avoid broadcasting it through the driver.
    schedule = schedule.hint("merge")
    texts = rows.drop("source", "n_tokens")
    duplicates = schedule.filter(col("copies") > 1)
    samples = texts.join(schedule.filter(col("copies") == 1), _ROW_KEY_COLUMNS)
    if not duplicates.isEmpty():
        last_offset = least(col("start") + col("size"), "quota") - 1
        copies = duplicates.withColumn(
            "start", explode(sequence("start", last_offset, "n_tokens"))
        )
        distinct_texts = first_per_key(
            texts.join(duplicates, _ROW_KEY_COLUMNS, "left_semi"),
            _ROW_KEY_COLUMNS,
            [col("lot")],
        )
        samples = samples.unionByName(
            skew_aware_join(copies, distinct_texts, _ROW_KEY_COLUMNS, "inner")
        )
    derived_columns = {
        "n_drawn": expr("least(n_tokens, quota - start)"),
        "position": expr("start / quota"),
    }
    return unpack_columns(
        samples,
        docs,
        **{name: name for name in ("n_tokens", "weight", "share", "epoch")},
        **derived_columns
    )


def plan_mixture(
    sources: DataFrame, target_entropy: float, max_epochs: float, budget: float
) -> DataFrame:
    """Add ``exponent``, ``weight`` and token ``quota`` to ``sources``, one row per source with positive ``tokens``.

    The mix is flattened until its entropy reaches ``target_entropy`` times that of uniform weights, or until the
    smallest source would be read more than ``max_epochs`` times, whichever comes first. A mix that is already flat
    enough is unchanged. Sources are never collected to the driver, so there can be any number of them.
    """
    if not 0 < budget <= max_epochs:
        raise ValueError(
            "The budget must be positive, and cannot exceed max_epochs times the corpus"
        )
    n_sources, total_tokens = sources.agg(count("*"), F.sum("tokens")).first()
    share = col("tokens") / (total_tokens or 1)
    exponent = (
        _bisect_exponent(sources, share, target_entropy, max_epochs / budget)
        if n_sources > 1
        else 1.0
    )
    weight = share**exponent / (sources.agg(F.sum(share**exponent)).first()[0] or 1)
    quota = least(
        F.round(weight * budget * (total_tokens or 0)).cast("long"),
        floor(col("tokens") * max_epochs),
    )
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota}
    )


def _bisect_exponent(
    sources: DataFrame, share: Column, target_entropy: float, max_upsampling: float
) -> float:
    """Find the smallest exponent within the entropy and upsampling limits. Both quantities decrease as it increases."""
    mass = F.pow(share, "exponent")
    entropy = log(F.sum(mass)) - F.sum(mass * log(mass)) / F.sum(mass)
    too_flat = (entropy > target_entropy * log(count("*"))) | (
        F.max(mass / share) / F.sum(mass) > max_upsampling
    )
    low, high, n_intervals = 0.0, 1.0, 2**_BISECTIONS_PER_JOB
    for _ in range(_BISECTION_JOBS):
        midpoints = transform(
            sequence(lit(1), lit(n_intervals - 1)),
            lambda i: low + i * (high - low) / n_intervals,
        )
        candidates = sources.select("tokens", explode(midpoints).alias("exponent"))
        too_flat_by_exponent = dict(
            candidates.groupBy("exponent").agg(too_flat).collect()
        )
        for _ in range(_BISECTIONS_PER_JOB):
            mid = (low + high) / 2
            low, high = (mid, high) if too_flat_by_exponent[mid] else (low, mid)
    return high


def _plan_epoch_offsets(
    doc_sizes: DataFrame, plan: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Return the ``start`` token offset of each distinct row's ``copies``, for every ``epoch`` within the quota."""
    distinct_rows = doc_sizes.groupBy(*doc_sizes.columns).agg(
        *alias_columns(copies=count("*"), size=F.sum("n_tokens"))
    )
    distinct_rows = distinct_rows.join(plan, "source").withColumn(
        "block", pmod("lot", ceil(col("tokens") / block_tokens))
    )
    blocks = distinct_rows.groupBy("source", "tokens", "quota", "block").agg(
        F.sum("size").alias("size")
    )
    row_offsets = distinct_rows.withColumn(
        "within_block", _exclusive_running_sum(["source", "block"], _ROW_KEY_COLUMNS)
    )
    schedule = row_offsets.join(_permute_blocks(blocks, seed), ["source", "block"])
    return schedule.withColumn(
        "start", col("block_start") + col("within_block")
    ).filter("start < quota")


def _permute_blocks(blocks: DataFrame, seed: int) -> DataFrame:
    """Permute each source's blocks per ``epoch`` and return the ``block_start`` token offset of those within the quota.

    The running sum is computed in two stages, within range buckets of the sort key (``shelf``) and then across buckets,
    so that no single task processes all blocks of a large source.
    """
    schedule = blocks.withColumn(
        "epoch", explode(sequence(lit(0), expr("quota div tokens")))
    )
    schedule = schedule.withColumn(
        "turn", xxhash64(lit(seed), "source", "epoch", "block")
    )
    schedule = schedule.withColumn("shelf", shiftright("turn", 64 - _BUCKET_BITS))
    bucket_keys = ["source", "epoch", "shelf"]
    buckets = schedule.groupBy(*bucket_keys).agg(F.sum("size").alias("size"))
    buckets = buckets.select(
        *bucket_keys,
        _exclusive_running_sum(["source", "epoch"], ["shelf"]).alias("shelf_start")
    )
    start = (
        col("epoch") * col("tokens")
        + col("shelf_start")
        + _exclusive_running_sum(bucket_keys, ["turn", "block"])
    )
    schedule = schedule.join(buckets, bucket_keys).withColumn("block_start", start)
    return schedule.filter(col("block_start") < col("quota")).select(
        "source", "block", "epoch", "block_start"
    )


def _exclusive_running_sum(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - col("size")
