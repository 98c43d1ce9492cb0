"""Quality filters with adaptive cutoffs, derived from the corpus per language and source.

Typical values vary by language and source: German words are long, and source code is full of symbols. Each signal is
therefore summarized by a mergeable quantile sketch per language and source, and a document is rejected when it falls
far outside its group's quartiles. Unlike a fixed percentile cutoff, this drops nothing from a clean source.

The sketch counts values in logarithmic buckets, following Masson, Rim and Lee, "DDSketch" (VLDB 2019). Sketches merge
by summing counts, so cutoffs are deterministic and independent of partitioning. Only built-in Spark functions are used.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    collect_list,
    concat_ws,
    expr,
    flatten,
    floor,
    get,
    greatest,
    length,
    lit,
    log,
    map_from_entries,
    regexp_replace,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from wattledger.functions import alias_columns
from wattledger.llm.corpus import (
    WHITESPACE_PATTERN,
    pack_columns,
    unpack_columns,
    store,
    text_or_empty,
    words,
)
from wattledger.operators.sets import unpivot_values

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_letters",
)
# Ratios of 32-bit counts span at most a few thousand buckets, which bounds the size of every sketch.
_BUCKET_RATIO = 1.01
# Anscombe transform offset, which stabilizes the variance of a count's square root regardless of its magnitude.
_OFFSET = 3 / 8


class QualitySignal(NamedTuple):
    """A ratio of two SQL expressions over ``COUNT_COLUMNS``. High outliers always indicate low quality."""

    count: str
    per: str
    low_is_bad: bool = False

    @property
    def bucket(self) -> Column:
        """The ratio's sketch bucket. Both counts are smoothed, so a zero count is more significant in a longer text."""
        return floor(
            log(
                _BUCKET_RATIO, (expr(self.count) + _OFFSET) / (expr(self.per) + _OFFSET)
            )
        )

    def deviations_above(self, cutoff: Column) -> Column:
        """Return the count's z-score under Poisson noise, relative to the count expected at the ``cutoff`` ratio."""
        return 2 * (sqrt(expr(self.count)) - sqrt(cutoff * expr(self.per)))


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", low_is_bad=True),
    "non_letters": QualitySignal("word_chars - n_letters", "word_chars"),
    "capitals": QualitySignal("n_capitals", "word_chars"),
    "symbols": QualitySignal("n_symbols", "word_chars"),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines"),
    "repeated_words": QualitySignal("n_repeat_words", "n_words"),
}


def judge_quality(
    docs: DataFrame,
    signals: Mapping[str, QualitySignal] = SIGNALS,
    spreads: float = 6.0,
    borrowed_peers: int = 30,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    keep_text: bool = True,
) -> DataFrame:
    """Compute quality metrics and flag low-quality documents. The input must also have ``lang`` and ``source``.

    The result adds the ``COUNT_COLUMNS`` from ``add_quality_counts`` and

    * ``base_failed``: fewer than ``min_words`` words (including null text), or over ``max_repeat_percent`` repeated;
    * ``outliers``: the signals more than ``spreads`` Poisson standard deviations beyond their adaptive cutoffs;
    * ``kept``: the document passes the base rules and has no outliers.

    Cutoffs are computed from all rows of the same language and source that pass the base rules, including duplicates.
    Null counts as a separate language or source. Cutoffs are inclusive, so a group with identical values is kept in
    full. With ``keep_text=False`` the result omits ``text``, which avoids writing it to scratch storage.
    """
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    # Wrap the join keys in arrays, which are never null, so that plain equi-joins also match a null language or source.
    metrics_df = add_quality_counts(
        pack_columns(docs, lang=array("lang"), source=array("source"))
    )
    metrics_df = metrics_df.withColumn(
        "base_failed", (col("n_words") < min_words) | is_repetitive
    )
    if not keep_text:
        metrics_df = metrics_df.drop("text")
        docs = docs.drop("text")
    metrics_df = store(metrics_df, "measures")
    # Materialize the cutoffs so that Spark knows their size: it broadcasts them if small, or else splits skewed sources.
    cutoffs = store(
        compute_adaptive_cutoffs(metrics_df, signals, spreads, borrowed_peers),
        "cutoffs",
    )

    def flag_outlier(name: str) -> Column:
        signal = signals[name]
        cutoff = col("cutoffs")[name]
        too_low = lit(signal.low_is_bad) & (
            signal.deviations_above(cutoff["low"]) < -spreads
        )
        return when(too_low | (signal.deviations_above(cutoff["high"]) > spreads), name)

    outliers = array_compact(array(*map(flag_outlier, signals)))
    passes_filters = ~col("base_failed") & (F.size(outliers) == 0)
    joined_df = metrics_df.join(cutoffs, ["lang", "source"], "left")
    return unpack_columns(
        joined_df,
        docs,
        **{name: name for name in (*COUNT_COLUMNS, "base_failed")},
        outliers=outliers,
        kept=passes_filters,
    )


def add_quality_counts(docs: DataFrame) -> DataFrame:
    """Add the count columns used by the quality rules. All are 0 for a null text.

    The ``n_words`` words contain ``word_chars`` code points, of which ``n_letters`` are letters or combining marks,
    ``n_capitals`` are uppercase and ``n_symbols`` are in ``#*$%&|<>``. Of the ``n_lines`` non-blank lines,
    ``n_dup_lines`` duplicate an earlier line. ``n_repeat_words`` counts the words covered by a repeated trigram.
    """
    text = text_or_empty()
    word_array = col("words")
    trigrams = col("windows")

    def count_chars(char_class: str) -> Column:
        return length(text) - length(regexp_replace(text, f"{char_class}+", ""))

    def build_trigram(first_word: Column, start: Column) -> Column:
        return struct(
            *alias_columns(
                words=concat_ws(
                    " ", first_word, word_array[start + 1], word_array[start + 2]
                ),
                start=start,
            )
        )

    def is_repeated(trigram: Column, index: Column) -> Column:
        return (trigram["words"] == get(trigrams, index - 1)["words"]) | (
            trigram["words"] == get(trigrams, index + 1)["words"]
        )

    lines = F.filter(
        split(text, "\n"), lambda line: ~line.rlike(rf"\A{WHITESPACE_PATTERN}*\z")
    )
    df = pack_columns(docs, words=words(), lines=lines)
    # Sorting makes equal trigrams adjacent, which avoids quadratic time on very long texts.
    first_words = F.slice(word_array, 1, greatest(F.size(word_array) - 2, lit(0)))
    df = df.withColumn("windows", sort_array(transform(first_words, build_trigram)))
    repeated_positions = transform(
        F.filter(trigrams, is_repeated),
        lambda trigram: sequence(trigram["start"], trigram["start"] + 2),
    )
    word_chars = length(array_join(word_array, ""))
    counts = {
        "n_words": F.size(word_array),
        "word_chars": word_chars,
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(array_distinct("lines")),
        "n_repeat_words": F.size(array_distinct(flatten(repeated_positions))),
        "n_lines": F.size("lines"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_letters": word_chars
        - count_chars(rf"[^\p{{L}}{WHITESPACE_PATTERN}\p{{M}}]"),
    }
    return unpack_columns(
        df, docs, **{name: counts[name].cast("long") for name in COUNT_COLUMNS}
    )


def compute_adaptive_cutoffs(
    metrics_df: DataFrame,
    signals: Mapping[str, QualitySignal],
    spreads: float,
    borrowed_peers: int,
) -> DataFrame:
    """Return a ``cutoffs`` map from each signal to its ``low`` and ``high`` cutoff, per ``lang`` and ``source``.

    Cutoffs lie ``spreads`` interquartile ranges beyond the quartiles, on a square-root scale. Each source is smoothed
    with ``borrowed_peers`` pseudo-observations from its language, and each language with as many from the whole corpus.
    Small groups thus shrink toward their parent and large ones rely on their own data, with no group size threshold.
    """
    group_cols = ["signal", "lang", "source"]
    buckets = unpivot_values(
        {name: signal.bucket for name, signal in signals.items()}, "signal", "bucket"
    )
    observations = metrics_df.filter(~col("base_failed")).select(
        "lang", "source", buckets
    )
    source_sketches = store(
        observations.groupBy(*group_cols, "bucket").count(), "sketches"
    )
    smoothed = _merge_sketches(source_sketches, group_cols[:1])
    for parent_cols, child_cols in (
        (group_cols[:1], group_cols[:2]),
        (group_cols[:2], group_cols),
    ):
        prior = (
            source_sketches.select(*child_cols)
            .distinct()
            .join(
                _downsample_sketches(smoothed, parent_cols, borrowed_peers), parent_cols
            )
        )
        smoothed = _merge_sketches(
            source_sketches.unionByName(prior, allowMissingColumns=True), child_cols
        )

    q1, q3 = (
        F.min(when(col("reached") >= quantile, col("bucket")))
        for quantile in (0.25, 0.75)
    )
    q1 = _BUCKET_RATIO ** (q1 / 2)
    q3 = _BUCKET_RATIO ** ((q3 + 1) / 2)
    margin = spreads * (q3 - q1)
    cutoff = struct(
        *alias_columns(low=greatest(q1 - margin, lit(0)) ** 2, high=(q3 + margin) ** 2)
    )
    cutoffs = (
        _with_cumulative_shares(smoothed, group_cols)
        .groupBy(*group_cols)
        .agg(struct("signal", cutoff).alias("entry"))
    )
    return cutoffs.groupBy("lang", "source").agg(
        map_from_entries(collect_list("entry")).alias("cutoffs")
    )


def _merge_sketches(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def _with_cumulative_shares(
    sketches: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add each sketch's cumulative fraction of values, excluding (``below``) and including (``reached``) the bucket."""
    window = Window.partitionBy(*group_cols)
    running_total = F.sum("count").over(window.orderBy("bucket"))
    total = F.sum("count").over(window)
    return sketches.withColumns(
        {
            "below": (running_total - col("count")) / total,
            "reached": running_total / total,
        }
    )


def _downsample_sketches(
    sketches: DataFrame, group_cols: Sequence[str], size: int
) -> DataFrame:
    """Downsample each sketch to ``size`` evenly spaced quantiles."""
    scaled_count = (F.round(size * col("reached")) - F.round(size * col("below"))).cast(
        "long"
    )
    return (
        _with_cumulative_shares(sketches, group_cols)
        .select(*group_cols, "bucket", scaled_count.alias("count"))
        .filter("count > 0")
    )
