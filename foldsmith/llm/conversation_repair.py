"""Conversation structure repair using rank-convergence parallel Viterbi (Maleki et al., PPoPP 2014).

Turns are globally sorted and split into bounded-size chunks, so a conversation may span any number of tasks. Each
chunk is solved backwards from an initial guess of its exit cost vector. Fix-up passes recompute a chunk while its exit
costs and its successor's entry costs differ by more than a constant. The resolved vectors are used to trace the edits.
"""

import hashlib
import json
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from foldsmith.functions.binding import bind_once
from foldsmith.llm.arrays import limit_arrow_batch_size
from foldsmith.llm.corpus import measure_table_size, materialize_table
from foldsmith.llm.turn_order import (
    BLANK,
    DUPLICATE,
    INFINITE_COST,
    SOUND,
    START,
    STATES,
    TRUNCATED,
    EditCosts,
    Trellis,
)
from foldsmith.operators.lookup import lookup_join

CHUNK_ROWS = 256
# Each pass propagates costs by one chunk. A chunk's entry costs are usually independent of its exit costs, but not if
# it contains only deletions. Conversations that have not converged after this many passes fall back to matrix products.
FIX_UP_PASSES = 3
REPAIR_METRICS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_CHUNK_KEYS = ["conv_id", "chunk"]
_WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
_SENTENCE_TERMINATORS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Repair conversations given as rows of `conv_id`, `turn`, `role` and `text`, returning one row per chunk.

    Each turn is labelled with the first fault that applies: blank, duplicate (same role and text as an earlier turn),
    or truncated (no sentence terminator at the end). Blank and duplicate turns are deleted (D). The others are kept
    (K), relabelled with the expected role (R) or deleted, and empty turns are inserted (I). The edits are the cheapest
    that produce either an optional system turn followed by user/assistant pairs, or an empty conversation. Roles are
    matched by their first letter. Ties are broken by the lexicographically smallest audit string.

    Each output row has `conv_id`, an ascending `chunk` number, `is_whole` (the conversation has only this chunk), the
    `audit` string, the repaired `turns` and the chunk's `REPAIR_METRICS`: missing turn numbers, fault counts, invalid
    role transitions and edit cost.

    Turns are ordered by `turn` with nulls first, then by role and text. A null role or text is treated as empty,
    repeated rows count as duplicates, and rows with a null `conv_id` are dropped. Other columns are ignored, and empty
    input gives an empty result. A task holds the full texts of `chunk_rows` turns in memory at a time.
    """
    indexed_turns = _index_turns(turns).withColumn(
        "chunk", F.expr(f"place div {chunk_rows}")
    )
    chunks = materialize_table(_chunks(indexed_turns, chunk_rows))
    is_whole = F.col("is_first") & F.col("is_last")
    boundaries = _resolve_chunk_boundaries(
        chunks.where(~is_whole).select(*_CHUNK_KEYS, "initials", "faults"), costs
    )
    resolved_chunks = chunks.join(boundaries, _CHUNK_KEYS, "left").withColumns(
        {
            "exit_costs": F.coalesce("exit_costs", _cost_array(costs.closing)),
            "state": F.coalesce("state", F.lit(START)),
        }
    )
    trace_type = (
        "audit string, cost bigint, plan array<struct<place: int, role: string>>"
    )
    trace = _apply_trellis(
        Trellis.trace, costs, trace_type, "exit_costs", "state", "is_last"
    )

    def build_repaired_turn(step: Column) -> Column:
        source = F.get("sources", step["place"])
        role = F.coalesce(step["role"], source["role"])
        text = F.coalesce(source["text"], F.lit(""))
        return F.struct(
            source["turn"].alias("turn"), role.alias("role"), text.alias("text")
        )

    source_turns = F.sort_array(
        F.collect_list(F.struct("place", "turn", "role", "text"))
    ).alias("sources")
    traced_chunks = (
        indexed_turns.repartition(*_CHUNK_KEYS)
        .groupBy(*_CHUNK_KEYS)
        .agg(source_turns)
        .join(
            resolved_chunks.withColumn("trace", trace).hint("shuffle_hash"), _CHUNK_KEYS
        )
    )
    return traced_chunks.select(
        *_CHUNK_KEYS,
        is_whole.alias("is_whole"),
        *REPAIR_METRICS[:-1],
        "trace.cost",
        "trace.audit",
        F.transform("trace.plan", build_repaired_turn).alias("turns"),
    )


def explode_repaired_turns(chunks: DataFrame) -> DataFrame:
    """Return one row per repaired turn; `chunk` and `step` give the order. Inserted turns have a null `turn`."""
    return chunks.select(
        *_CHUNK_KEYS, F.posexplode("turns").alias("step", "row")
    ).select(*_CHUNK_KEYS, "step", "row.*")


def summarise_repairs(chunks: DataFrame, conversations: DataFrame) -> DataFrame:
    """Return the `REPAIR_METRICS`, `audit` and `repaired_sha256` for each `conv_id` in `conversations`.

    The digest covers the repaired turns formatted as `role:text` lines. A conversation with no chunks gets zero
    metrics, an empty audit and the digest of the empty string. SHA-256 cannot be parallelised, so the chunks of a long
    conversation are streamed through a single task, which buffers only the audit string.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])
    )
    transcript = F.array_join(lines, "\n")
    hashed_chunks = materialize_table(
        chunks.withColumns(
            {
                "repaired_sha256": F.when(F.col("is_whole"), F.sha2(transcript, 256)),
                "transcript": F.when(~F.col("is_whole"), transcript.cast("binary")),
            }
        ).drop("turns")
    )
    single_chunk_df = hashed_chunks.where("is_whole").select(
        "conv_id", *REPAIR_METRICS, "audit", "repaired_sha256"
    )
    schema = to_arrow_schema(single_chunk_df.schema)

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, group in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("conv_id"),
        ):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_merge_chunk_summaries(group)}], schema
            )

    limit_arrow_batch_size(chunks.sparkSession)
    multi_chunk_df = (
        hashed_chunks.where(~F.col("is_whole"))
        .repartition("conv_id")
        .sortWithinPartitions(*_CHUNK_KEYS)
    )
    summaries = single_chunk_df.unionByName(
        multi_chunk_df.mapInArrow(merge_chunks, single_chunk_df.schema)
    )
    conv_ids = conversations.select("conv_id").dropna().distinct()
    return conv_ids.join(summaries.hint("shuffle_hash"), "conv_id", "left").fillna(
        _merge_chunk_summaries(iter(()))
    )


def _merge_chunk_summaries(chunks: Iterator[dict]) -> dict:
    metrics, audit, digest, separator = (
        dict.fromkeys(REPAIR_METRICS, 0),
        [],
        hashlib.sha256(),
        b"",
    )
    for chunk in chunks:
        metrics = {name: total + chunk[name] for name, total in metrics.items()}
        audit.append(chunk["audit"])
        if chunk["transcript"]:
            digest.update(separator + chunk["transcript"])
            separator = b"\n"
    return {**metrics, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def _index_turns(turns: DataFrame) -> DataFrame:
    """Add a contiguous global index (`place`), a role/text `digest` and the last non-whitespace character (`mark`)."""
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    valid_df = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").cast("bigint"), role, text
    )
    # Use the source partition id as a tiebreaker to spread large numbers of identical rows across range partitions.
    partitioned_df = valid_df.withColumn(
        "origin", F.spark_partition_id()
    ).repartitionByRange(*valid_df.columns, "origin")
    numbered_df = materialize_table(
        partitioned_df.sortWithinPartitions(*valid_df.columns).select(
            *valid_df.columns,
            F.spark_partition_id().alias("range"),
            F.monotonically_increasing_id().alias("number"),
            F.unhex(
                F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
            ).alias("digest"),
            F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1)).alias("mark"),
        )
    )
    sizes = numbered_df.groupBy("range").agg(
        F.count("*").alias("size"), F.max("number").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("range")) - 1 - F.col("last")
    # The offsets are safe to broadcast: there is only one row per shuffle partition.
    with_offsets = numbered_df.join(
        F.broadcast(materialize_table(sizes.select("range", offset.alias("shift")))),
        "range",
    )
    initial = F.left("role", F.lit(1))
    return with_offsets.withColumns(
        {
            "place": F.col("number") + F.col("shift"),
            "initial": F.when(initial.isin("s", "u", "a"), initial).otherwise("?"),
        }
    )


def _chunks(indexed_turns: DataFrame, chunk_rows: int) -> DataFrame:
    """Aggregate turns into chunks with `initials`, `faults`, `is_first`, `is_last` and all metrics except cost."""
    digest_counts = indexed_turns.groupBy("conv_id", "digest").agg(
        F.min("place").alias("first_place"), F.count("*").alias("copies")
    )
    duplicates = measure_table_size(
        materialize_table(digest_counts.where(F.col("copies") > 1))
    )
    turns = lookup_join(
        indexed_turns.drop("role", "text"),
        duplicates,
        ["conv_id", "digest"],
        frequency="copies",
    )
    fault = (
        F.when(F.col("mark") == "", BLANK)
        .when(F.col("place") > F.col("first_place"), DUPLICATE)
        .when(~F.col("mark").isin(*_SENTENCE_TERMINATORS), TRUNCATED)
        .otherwise(SOUND)
    )
    rows = F.sort_array(
        F.collect_list(F.struct("place", "turn", "initial", fault.alias("fault")))
    ).alias("rows")
    chunks = (
        turns.repartition(*_CHUNK_KEYS)
        .groupBy(*_CHUNK_KEYS)
        .agg(rows)
        .select(
            *_CHUNK_KEYS,
            F.array_join("rows.initial", "").alias("initials"),
            F.array_join("rows.fault", "").alias("faults"),
            F.col("rows.turn").alias("numbers"),
        )
    )

    # Re-key each chunk's boundary turns so that they join to the adjacent chunks.
    position = F.col("place") % chunk_rows
    chunk = F.col("chunk")
    prev_turns = indexed_turns.where(position == chunk_rows - 1).select(
        "conv_id", (chunk + 1).alias("chunk"), "turn", "initial"
    )
    next_turns = indexed_turns.where(position == 0).select(
        "conv_id", (chunk - 1).alias("chunk"), F.col("place").alias("next")
    )
    boundaries = (
        prev_turns.unionByName(next_turns, allowMissingColumns=True)
        .groupBy(*_CHUNK_KEYS)
        .agg(*[F.max(name).alias(name) for name in ("turn", "initial", "next")])
    )
    turn_numbers = F.array_distinct(
        F.array_compact(F.array_append("numbers", F.col("turn")))
    )
    gaps = bind_once(
        lambda numbers: F.array_max(numbers)
        - F.array_min(numbers)
        + 1
        - F.size(numbers),
        turn_numbers,
    )
    initials = F.concat_ws("", "initial", "initials")
    num_valid_transitions = F.regexp_count(
        initials, F.lit(f"(?={'|'.join(_VALID_ROLE_TRANSITIONS)}).")
    )
    fault_codes = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
    return chunks.join(boundaries.hint("shuffle_hash"), _CHUNK_KEYS, "left").select(
        *_CHUNK_KEYS,
        "initials",
        "faults",
        F.isnull("initial").alias("is_first"),
        F.isnull("next").alias("is_last"),
        F.coalesce(gaps, F.lit(0)).alias("gaps"),
        *[
            F.regexp_count("faults", F.lit(code)).cast("bigint").alias(name)
            for name, code in fault_codes.items()
        ],
        (F.length(initials) - 1 - num_valid_transitions)
        .cast("bigint")
        .alias("illegal"),
    )


def _resolve_chunk_boundaries(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute the exact `exit_costs` and starting `state` for each chunk of a multi-chunk conversation."""
    solution = _apply_trellis(
        Trellis.solve,
        costs,
        "entry_costs array<bigint>, targets array<int>",
        "exit_costs",
    )

    def solve(pending: DataFrame, exit_costs: Column) -> DataFrame:
        return pending.select(
            *chunks.columns, exit_costs.alias("exit_costs")
        ).withColumn("solution", solution)

    # Start by assuming that every chunk ends its conversation, which is exact for the last chunk.
    solved = materialize_table(solve(chunks, _cost_array(costs.closing)))
    for completed_passes in range(FIX_UP_PASSES + 1):
        next_costs = solved.select(
            "conv_id", (F.col("chunk") - 1).alias("chunk"), "solution.entry_costs"
        )
        stale = materialize_table(
            solved.join(next_costs, _CHUNK_KEYS).where(
                F.col("entry_costs") != F.col("exit_costs")
            )
        )
        if stale.isEmpty():
            break
        if completed_passes == FIX_UP_PASSES:
            unconverged = measure_table_size(
                materialize_table(stale.select("conv_id").distinct())
            )
            stale = _multiply_out(
                materialize_table(
                    lookup_join(chunks, unconverged, ["conv_id"], "left_semi")
                ),
                costs,
            )
        solved = materialize_table(
            solved.join(stale, _CHUNK_KEYS, "left_anti").unionByName(
                solve(stale, F.col("entry_costs"))
            )
        )

    def compose_transitions(states: Column, targets: Column) -> Column:
        return F.transform(states, lambda state: targets[state])

    transitions = solved.select(*_CHUNK_KEYS, F.col("solution.targets").alias("value"))
    states = _scan(
        transitions,
        F.lit(list(STATES)).cast("array<int>"),
        compose_transitions,
        stride=1,
    )
    return solved.join(states, _CHUNK_KEYS).select(
        *_CHUNK_KEYS, "exit_costs", F.col("before")[START].alias("state")
    )


def _multiply_out(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    """Add the exact `entry_costs` of each chunk's successor, using min-plus products of the transfer matrices."""
    num_states = len(STATES)

    def min_plus_multiply(suffix: Column, matrix: Column) -> Column:
        def compute_cell(_: Column, index: Column) -> Column:
            row_offset = index - index % num_states
            column = index % num_states
            return F.least(
                F.lit(INFINITE_COST),
                *[
                    matrix[row_offset + k] + suffix[k * num_states + column]
                    for k in STATES
                ],
            )

        return F.transform(matrix, compute_cell)

    matrices = materialize_table(
        chunks.select(
            *_CHUNK_KEYS,
            _apply_trellis(Trellis.transfer, costs, "array<bigint>").alias("value"),
        )
    )
    identity = _cost_array(
        [INFINITE_COST * (state != other) for state in STATES for other in STATES]
    )
    totals = F.array(
        *[
            F.least(
                *[
                    F.col("before")[state * num_states + end_state] + cost
                    for end_state, cost in enumerate(costs.closing)
                ]
            )
            for state in STATES
        ]
    )
    entry_costs = bind_once(
        lambda vector: F.transform(vector, lambda total: total - F.array_min(vector)),
        totals,
    )
    next_costs = _scan(matrices, identity, min_plus_multiply, stride=-1).select(
        *_CHUNK_KEYS, entry_costs.alias("entry_costs")
    )
    return materialize_table(chunks.join(next_costs, _CHUNK_KEYS))


def _scan(
    values: DataFrame,
    identity: Column,
    combine: Callable[[Column, Column], Column],
    stride: int,
    block_bits: int = 10,
) -> DataFrame:
    """Compute `before`, the exclusive prefix scan of `value` per conversation (a suffix scan if `stride` is -1).

    Bounded-size blocks of chunks are scanned independently, then the block totals are scanned recursively.
    """
    member = F.struct((stride * F.col("chunk")).alias("order"), "chunk", "value")
    blocks = values.groupBy(
        "conv_id", F.shiftright("chunk", block_bits).alias("run")
    ).agg(F.sort_array(F.collect_list(member)).alias("members"))
    prefixes = F.aggregate(
        "members.value",
        F.array(identity).cast(
            f"array<{values.schema['value'].dataType.simpleString()}>"
        ),
        lambda acc, value: F.array_append(acc, combine(F.element_at(acc, -1), value)),
    )
    blocks = materialize_table(
        blocks.select("conv_id", "run", "members.chunk", prefixes).toDF(
            *_CHUNK_KEYS, "member", "running"
        )
    )
    if blocks.groupBy("conv_id").count().where(F.col("count") > 1).isEmpty():
        blocks = blocks.withColumn("before", identity)
    else:
        totals = blocks.select(*_CHUNK_KEYS, F.element_at("running", -1).alias("value"))
        blocks = blocks.join(
            _scan(totals, identity, combine, stride, block_bits), _CHUNK_KEYS
        )
    members = blocks.select(
        "conv_id", "before", F.inline(F.arrays_zip("member", "running"))
    ).dropna(subset="member")
    return members.select(
        "conv_id", "member", combine(F.col("before"), F.col("running"))
    ).toDF(*_CHUNK_KEYS, "before")


def _apply_trellis(
    method: Callable, costs: EditCosts, result_type: str, *extra_columns: str
) -> Column:
    """Apply a `Trellis` method as a UDF. Short chunks often repeat, so each distinct input is solved once per batch."""
    input_columns = ["initials", "faults", *extra_columns]
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def solve_chunks(payloads: pa.Array) -> pa.Array:
        encoded = payloads.dictionary_encode()
        trellis = Trellis(costs)
        results = [
            method(trellis, **json.loads(payload))
            for payload in encoded.dictionary.to_pylist()
        ]
        return pa.array(results, arrow_type).take(encoded.indices)

    return solve_chunks(F.to_json(F.struct(*input_columns)))


def _cost_array(costs: list[int]) -> Column:
    return F.lit(costs).cast("array<bigint>")
