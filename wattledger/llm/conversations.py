"""Detect faults in chat transcripts and repair their structure with minimum-cost edits.

Turns are processed in segments of bounded length, and most conversations fit in one segment. Longer conversations are
sorted across tasks and split into several. Each segment is first solved for every pair of entry and exit states. A
search over the resulting transition tables, one step per segment, then selects the states at the segment boundaries.
The texts of a long conversation are never collected into a single row.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_remove,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    rtrim,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from wattledger.functions import alias_columns
from wattledger.llm.corpus import configure_corpus, store, text_or_empty
from wattledger.llm.edit_search import (
    CLOSED,
    END,
    OPENING,
    UNUSABLE,
    EditCosts,
    Transition,
    find_min_cost_path,
    compose_steps,
    replay_edits,
    build_steps_by_symbol,
)
from wattledger.operators.joins import skew_aware_join

FAULTS = ("blank", "duplicate", "truncated")
DEFAULT_COSTS = EditCosts()

_WHITESPACE = " \t\n\x0b\x0c\r"
_CACHE_ENTRIES = 1 << 12
_DIGESTS_PER_BATCH = 10_000
# Length of the text prefix in the range partitioning key, which spreads rows with the same turn number across tasks.
_SAMPLED_CHARACTERS = 32
_MOVES_TYPE = "array<array<struct<cost: long, state: int, n_turns: long>>>"
_BOUNDARIES_TYPE = "array<struct<entry: int, goal: int, position: long>>"
_REPAIR_TYPE = "struct<cost: long, audit: string, turns: array<struct<edit: string, place: int, role: string>>>"


class ConversationRepair:
    """Find the minimum-cost repair of each conversation in rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Rows are ordered by turn (nulls first), then role, then text. Each row has at most one fault, checked in this order:
    ``blank`` if its text is empty or whitespace, ``duplicate`` if an earlier row has the same role and text, and
    ``truncated`` if it does not end in one of ``.!?``. Blank and duplicate rows are always deleted. Other rows may be
    kept, reassigned to ``user`` or ``assistant``, or deleted, and empty turns may be inserted, so that the role initials
    match ``(s?(ua)+)?``. Ties on cost are broken by the lexicographically smallest ``audit``.

    A null role or text is treated as empty, and rows with a null id form one conversation. Repeated rows count as
    duplicates. Texts are compared in full, regardless of length. Other columns are ignored, and empty input returns no
    rows. ``segment_turns`` caps the number of rows per segment and affects only performance.
    """

    def __init__(
        self,
        rows: DataFrame,
        costs: EditCosts = DEFAULT_COSTS,
        segment_turns: int = 256,
    ):
        if min(costs) < 0 or min(costs.insert, segment_turns) < 1:
            raise ValueError(
                "No cost may be negative, inserting cannot be free, and a segment needs a turn"
            )
        configure_corpus(rows.sparkSession)
        self._steps = build_steps_by_symbol(costs)
        # Wrap the id in a struct, which is never null, so that equi-joins also match a null conv_id.
        message_cols = alias_columns(role=text_or_empty("role"), text=text_or_empty())
        turns = rows.select(
            struct("conv_id").alias("chat"), col("turn").cast("long"), *message_cols
        )
        long_chats = store(
            turns.groupBy("chat")
            .count()
            .where(col("count") > segment_turns)
            .drop("count"),
            "long-chats",
        )
        short_chat_turns = turns.join(long_chats, "chat", "left_anti")
        short_chat_turns = short_chat_turns.withColumns(
            {"segment": _segment_key(lit(0), lit(0)), "seen": lit(False)}
        )
        segments = _aggregate_segments(short_chat_turns).withColumns(
            {"entry": lit(OPENING), "goal": lit(CLOSED), "position": lit(0)}
        )
        if not long_chats.isEmpty():
            long_chat_segments = store(
                _aggregate_segments(
                    _assign_segments(
                        turns.join(long_chats, "chat", "left_semi"), segment_turns
                    )
                ),
                "segments",
            )
            segments = segments.unionByName(
                long_chat_segments.join(
                    self._seams(long_chat_segments), ["chat", "segment"]
                )
            )
        self._segments = store(self._repair(segments), "repairs")

    def turns(self) -> DataFrame:
        """Return the repaired turns: 0-based ``position``, ``role``, ``text``, ``edit`` and the original ``turn``."""
        rows = self._segments.select("chat.conv_id", "position", posexplode("turns"))
        return rows.select(
            "conv_id", (col("position") + col("pos")).alias("position"), "col.*"
        )

    def report(self) -> DataFrame:
        """Return one row per conversation with its fault counts and the ``cost`` and ``audit`` of its repair.

        In addition to the ``FAULTS`` columns, ``gaps`` counts missing turn numbers (null if it overflows a long) and
        ``illegal`` counts invalid role transitions between adjacent turns. ``audit`` holds the initial of each edit.
        """
        chats = self._segments.groupBy("chat.conv_id").agg(
            *[F.sum(name).alias(name) for name in (*FAULTS, "cost", "inner_numbers")],
            array_distinct(flatten(collect_list("outer_numbers"))).alias(
                "outer_numbers"
            ),
            sort_array(collect_list(struct("segment", "initials", "audit"))).alias(
                "parts"
            ),
        )
        span = (
            array_max("outer_numbers").cast("decimal(20,0)")
            - array_min("outer_numbers")
            + 1
        )
        gaps = coalesce(
            span - col("inner_numbers") - size("outer_numbers"), lit(0)
        ).try_cast("long")
        initials, audit = (
            array_join(f"parts.{name}", "") for name in ("initials", "audit")
        )
        illegal = regexp_count(initials, lit("(?!su|ua|au).(?=.)")).cast("long")
        return chats.select(
            "conv_id",
            gaps.alias("gaps"),
            *FAULTS,
            *alias_columns(illegal=illegal, cost="cost", audit=audit),
        )

    def _seams(self, segments: DataFrame) -> DataFrame:
        """Return each segment's entry state, goal state and starting output position in the optimal repair."""
        steps = self._steps

        def build_transition_table(symbols: str) -> list:
            composed = compose_steps([steps[symbol] for symbol in symbols])
            return [
                [
                    (cost, state, len(audit) - audit.count("D"))
                    for audit, cost, state in moves
                ]
                for moves in composed
            ]

        def select_boundaries(tables: list) -> list:
            # Moves are sorted by audit, so a move's index can replace its audit for tie-breaking.
            def to_transitions(moves):
                return tuple(
                    Transition(str(index), move["cost"], move["state"])
                    for index, move in enumerate(moves)
                )

            path = find_min_cost_path(
                [*(tuple(map(to_transitions, table)) for table in tables), steps[END]],
                OPENING,
                CLOSED,
            )
            entry_states, positions = [OPENING], [0]
            for table, index in zip(tables[:-1], path.audit):
                move = table[entry_states[-1]][int(index)]
                entry_states.append(move["state"])
                positions.append(positions[-1] + move["n_turns"])
            return list(zip(entry_states, [*entry_states[1:], CLOSED], positions))

        tables = segments.select(
            "chat",
            struct(
                "segment",
                _make_search_udf(build_transition_table, _MOVES_TYPE)("symbols").alias(
                    "moves"
                ),
            ),
        )
        chats = (
            tables.toDF("chat", "part")
            .groupBy("chat")
            .agg(sort_array(collect_list("part")).alias("parts"))
        )
        boundaries = _make_search_udf(
            select_boundaries, _BOUNDARIES_TYPE, cached=False
        )("parts.moves")
        with_boundaries = chats.select(
            "chat", "parts.segment", boundaries.alias("seam")
        )
        return with_boundaries.select(
            "chat", inline(arrays_zip("segment", "seam"))
        ).select("chat", "segment", "seam.*")

    def _repair(self, segments: DataFrame) -> DataFrame:
        steps = self._steps

        def find_repair(symbols: str, entry_state: int, goal_state: int) -> tuple:
            best = find_min_cost_path(
                [steps[symbol] for symbol in symbols + END * (goal_state == CLOSED)],
                entry_state,
                goal_state,
            )
            return best.cost, best.audit, replay_edits(symbols, entry_state, best.audit)

        def apply_edit(edit: Column) -> Column:
            row = get("rows", edit["place"])
            message_cols = alias_columns(
                role=coalesce(edit["role"], row["role"]),
                text=text_or_empty(row["text"]),
            )
            return struct(
                *message_cols, *alias_columns(edit=edit["edit"], turn=row["turn"])
            )

        # A segment's first and last turn numbers may also appear in adjacent segments.
        turn_numbers = array_distinct(array_compact("rows.turn"))
        turn_bounds = array_distinct(
            array_compact(array(array_min("rows.turn"), array_max("rows.turn")))
        )
        return segments.withColumn(
            "repair",
            _make_search_udf(find_repair, _REPAIR_TYPE)("symbols", "entry", "goal"),
        ).select(
            *("chat", "segment", "position", "repair.cost", "repair.audit"),
            *[
                (size("faults") - size(array_remove("faults", fault))).alias(fault)
                for fault in FAULTS
            ],
            *alias_columns(
                outer_numbers=turn_bounds,
                inner_numbers=size(turn_numbers) - size(turn_bounds),
            ),
            *alias_columns(
                initials=array_join("rows.initial", ""),
                turns=transform("repair.turns", apply_edit),
            ),
        )


def hash_transcripts(turns: DataFrame) -> DataFrame:
    """Return the ``sha256`` per ``conv_id`` of its newline-separated ``role:text`` lines, ordered by ``position``.

    Hashing is order-dependent, so turns are streamed from sorted partitions instead of being collected in memory.
    """
    schema = StructType([turns.schema["conv_id"]]).add("sha256", "string")
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        lines = (
            line
            for batch in batches
            for line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist())
        )
        for conv_id, group in groupby(lines, itemgetter(0)):
            digest = hashlib.sha256()
            for index, (_, line) in enumerate(group):
                digest.update(b"\n" + line if index else line)
            yield {"conv_id": conv_id, "sha256": digest.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_digests(batches)
        while chunk := list(islice(rows, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    lines = turns.select(
        "conv_id",
        "position",
        concat_ws(":", "role", "text").cast("binary").alias("line"),
    )
    return (
        lines.repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .mapInArrow(hash_partition, schema)
    )


def _assign_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Add a ``segment`` key that increases with turn order, and a ``seen`` flag for repeats of a role and text.

    Identical rows are collapsed into one row with a ``copies`` count before sorting, so they cannot skew a single task.
    """
    deduplicated = turns.groupBy("chat", "turn", "role", "text").agg(
        count("*").alias("copies")
    )
    partitioned = deduplicated.repartitionByRange(
        "chat", "turn", "role", substring("text", 1, _SAMPLED_CHARACTERS)
    )
    ordered = partitioned.sortWithinPartitions("chat", "turn", "role", "text")
    numbered = ordered.withColumns(
        {"serial": monotonically_increasing_id(), "digest": sha2("text", 256)}
    )
    numbered = store(numbered, "turns")
    message_keys = ["chat", "role", "digest"]
    spans = numbered.groupBy(*message_keys).agg(
        *alias_columns(first=F.min("serial"), last=F.max("serial"))
    )
    joined = skew_aware_join(numbered, spans.where("first < last"), message_keys)
    return _expand_duplicates(
        joined.withColumn("seen", coalesce("first", "serial") < col("serial")),
        segment_turns,
    )


def _expand_duplicates(deduplicated: DataFrame, segment_turns: int) -> DataFrame:
    """Split each bucket of deduplicated rows into enough segments for its copies, then explode them per segment."""
    bucketed = deduplicated.withColumn("stretch", expr(f"serial div {segment_turns}"))
    with_offsets = bucketed.withColumn(
        "stop",
        F.sum("copies").over(Window.partitionBy("chat", "stretch").orderBy("serial")),
    )
    with_offsets = with_offsets.withColumn("start", col("stop") - col("copies"))
    segment_indices = expr(
        f"sequence(start div {segment_turns}, (stop - 1) div {segment_turns})"
    )
    segmented = with_offsets.withColumn("piece", explode(segment_indices))
    segmented = segmented.withColumn(
        "segment", _segment_key(col("stretch"), col("piece"))
    ).repartition("chat", "segment")
    segment_start = col("piece") * segment_turns
    positions = sequence(
        greatest("start", segment_start),
        least("stop", segment_start + segment_turns) - 1,
    )
    exploded = segmented.withColumn("place", explode(positions))
    return exploded.withColumn("seen", col("seen") | (col("place") > col("start")))


def _segment_key(stretch: Column, piece: Column) -> Column:
    return struct(
        *alias_columns(stretch=stretch.cast("long"), piece=piece.cast("long"))
    )


def _aggregate_segments(turns: DataFrame) -> DataFrame:
    """Return one row per segment with its sorted ``rows``, their ``faults`` and the ``symbols`` for the edit search."""
    initial = substring("role", 1, 1)
    initial = when(initial.isin(*"sua"), initial).otherwise("o")
    last_char = substring(rtrim("text", lit(_WHITESPACE)), -1, 1)
    row = struct(
        "turn",
        "role",
        "text",
        "seen",
        *alias_columns(initial=initial, ending=last_char),
    )
    segments = turns.groupBy("chat", "segment").agg(
        sort_array(collect_list(row)).alias("rows")
    )

    def classify_fault(current: Column, index: Column) -> Column:
        preceding = F.slice("rows", 1, index)
        is_duplicate = exists(
            preceding,
            lambda other: (other["text"] == current["text"])
            & (other["role"] == current["role"]),
        )
        fault = when(current["ending"] == "", "blank").when(
            current["seen"] | is_duplicate, "duplicate"
        )
        return fault.when(~current["ending"].isin(*".!?"), "truncated").otherwise("")

    def to_symbol(initial: Column, fault: Column) -> Column:
        return (
            when(fault == "", initial)
            .when(fault == "truncated", upper(initial))
            .otherwise(UNUSABLE)
        )

    with_faults = segments.withColumn("faults", transform("rows", classify_fault))
    return with_faults.withColumn(
        "symbols", array_join(zip_with("rows.initial", "faults", to_symbol), "")
    )


def _make_search_udf(
    search_fn: Callable, result_ddl: str, cached: bool = True
) -> Callable[..., Column]:
    """Wrap a search function in an Arrow UDF, memoized by default as short conversations have few distinct patterns."""
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def search_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        solve = lru_cache(_CACHE_ENTRIES)(search_fn) if cached else search_fn
        for batch in batches:
            yield pa.array(
                list(map(solve, *(column.to_pylist() for column in batch.flatten()))),
                arrow_type,
            )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each reference to the result.
    return lambda *columns: search_udf.asNondeterministic()(struct(*columns))
