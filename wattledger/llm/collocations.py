"""Collocation mining: score phrases using the counts of their prefixes and suffixes.

The n-gram counts are scanned twice. Sorting in prefix order gives each phrase its prefix counts and right extensions;
sorting in suffix order gives its suffix counts and left extensions. No phrase lookup table is ever built or probed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    asc,
    call_function,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    reverse,
    sequence,
    size,
    struct,
    transform,
)

from wattledger.functions import ColumnLike, as_column, alias_columns
from wattledger.llm.corpus import configure_corpus
from wattledger.llm.count_streams import (
    RANGE_ENTRIES,
    count_phrases,
    merge_count_streams,
)
from wattledger.llm.language import UNDETERMINED
from wattledger.operators.joins import skew_aware_join
from wattledger.operators.ranking import add_global_row_number

MAX_SCORE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    subsumption_percent: int = 80,
    range_entries: int = RANGE_ENTRIES,
) -> DataFrame:
    """Return, per ``lang``, each ``phrase`` of two to ``max_words`` words with a ``count`` of at least ``min_count``.

    A-Z are lowercased, and phrases never span a line break or any of ``.,;:!?``. All occurrences are counted, including
    overlapping ones and those in duplicate rows. ``score`` is the minimum Dice coefficient over all two-way splits of
    the phrase, in millionths rounded down; ties go to the split with the fewest ``left_words``. ``left_count`` and
    ``right_count`` are the counts of the two sides, and ``corpus_words`` is the language's total word count. A phrase
    is dropped if a longer one, itself meeting ``min_count`` and ``max_words``, accounts for at least
    ``subsumption_percent`` of its occurrences.

    A null language is treated as ``und``. Null and empty texts contribute nothing, long texts are not truncated, and
    empty input returns no rows. Columns other than ``lang`` and ``text`` are ignored. ``range_entries`` sets the target
    number of entries sorted per task.
    """
    if min_count < 1 or max_words < 2 or subsumption_percent < 1:
        raise ValueError(
            "Phrases need two words or more, and the count and the percentage must be positive"
        )
    configure_corpus(docs.sparkSession)
    texts = docs.select(coalesce("lang", lit(UNDETERMINED)).alias("lang"), "text")
    counts = count_phrases(texts, max_words, min_count, range_entries)
    counts = merge_count_streams(
        counts, col("words"), "prefixes", "extended_right", range_entries
    )
    counts = merge_count_streams(
        counts, reverse("words"), "suffixes", "extended_left", range_entries
    )

    # A phrase is never more frequent than its subphrases, so it is enough to check one-word extensions.
    is_subsumed = 100 * _widen_count(
        greatest("extended_left", "extended_right")
    ) >= subsumption_percent * _widen_count("count")
    min_split = array_min(transform(sequence(lit(1), size("words") - 1), _score_split))
    scored = counts.filter((size("words") > 1) & ~is_subsumed).withColumn(
        "weakest", min_split
    )
    phrase_cols = alias_columns(
        phrase=array_join("words", " "), count="count", corpus_words=col("prefixes")[0]
    )
    return scored.select("lang", *phrase_cols, "weakest.*")


def top_collocations(collocations: DataFrame, per_language: int = 2000) -> DataFrame:
    """Return the top phrases per language with a 1-based ``rank``.

    Phrases are ordered by descending score, descending count, then phrase bytes. Row numbers come from one distributed
    sort, which avoids ranking an entire language in a single task.
    """
    order = [asc("lang"), desc("score"), desc("count"), asc("phrase")]
    numbered = add_global_row_number(collocations, order, "rank")
    offsets = numbered.groupBy("lang").agg((F.min("rank") - 1).alias("before"))
    ranked = skew_aware_join(numbered, offsets, ["lang"]).withColumn(
        "rank", col("rank") - col("before")
    )
    return ranked.filter(col("rank") <= per_language).drop("before")


def _score_split(left_words: Column) -> Column:
    left = col("prefixes")[left_words]
    right = col("suffixes")[size("words") - left_words]
    score = call_function(
        "div", 2 * MAX_SCORE * _widen_count("count"), _widen_count(left) + right
    )
    return struct(
        *alias_columns(
            score=score, left_words=left_words, left_count=left, right_count=right
        )
    )


def _widen_count(count: ColumnLike) -> Column:
    """Cast a count to decimal so that multiplying it cannot overflow."""
    return as_column(count).cast("decimal(19,0)")
