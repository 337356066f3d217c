"""Render chat logs for training, dropping conversations that are a prefix of a longer one.

A service that logs the full conversation after every reply stores each prefix as a separate
conversation. Rolling hashes over the turns detect these prefixes without shuffling any text.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import broadcast_if_small
from tillhouse.operators.ordering import with_running_values
from tillhouse.session import materialize

# Tie-break order for rows with the same turn number. Other roles sort last.
ROLE_ORDER = ("system", "user", "assistant")
UNKNOWN_ROLE = "unknown"

_TURN_ORDER = ("unnumbered", "turn", "speaker", "digest")
_HASH_LANES = ("high", "low")
_LANE_MODULUS = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and the role whose text is trained on. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 2000,
) -> DataFrame:
    """Deduplicate conversations by prefix and render them from (conv_id, turn, role, text) rows.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies`` (the count of identical conversations),
    ``text`` and ``trained_spans``: the start and end offsets of the trained role's text, in code
    points, zero-based and end-exclusive.

    Each conversation is one row, part 0. Those with more than ``turns_per_part`` turns are split
    into parts of that size so that no task has to hold all of one. The parts concatenate to the
    full text.

    Turns are ordered by number (nulls last), then by role and text hash. Duplicate rows count once.
    A null role becomes "unknown" and null text becomes empty. Text is not truncated or escaped.
    Rows with a null ``conv_id`` are dropped, other columns are ignored, and empty input returns no
    rows.
    """
    normalized = _normalize_turns(turns)
    digests = normalized.select("conv_id", *_TURN_ORDER)
    sizes = normalized.groupBy("conv_id").count()
    long_ids = materialize(
        sizes.where(F.col("count") > turns_per_part).select("conv_id"), "long"
    )
    has_long = not long_ids.isEmpty()
    long_ids = broadcast_if_small(long_ids)

    short_digests = (
        digests.join(long_ids, "conv_id", "left_anti").repartition("conv_id").distinct()
    )
    prefixes = _with_prefix_hashes(short_digests, _running_sums_by_window)
    if has_long:
        long_prefixes = _with_prefix_hashes(
            digests.join(long_ids, "conv_id").distinct(), _running_sums_by_slice
        )
        prefixes = prefixes.unionByName(long_prefixes)
    deduplicated = materialize(_deduplicate_by_prefix(prefixes), "conversations")

    def get_turns(conversations: DataFrame) -> DataFrame:
        return normalized.join(broadcast_if_small(conversations), "conv_id")

    chunked_turns = get_turns(deduplicated.join(long_ids, "conv_id", "left_anti"))
    chunked_turns = chunked_turns.withColumn("part", F.lit(0).cast("long"))
    if has_long:
        part = F.floor((F.col("length") - 1) / turns_per_part).alias("part")
        parts = long_prefixes.select(*digests.columns, part)
        long_turns = get_turns(deduplicated.join(long_ids, "conv_id"))
        chunked_turns = chunked_turns.unionByName(
            long_turns.join(parts, digests.columns)
        )

    sorted_turns = F.sort_array(F.collect_set(F.struct(*_TURN_ORDER, "role", "text")))
    return (
        chunked_turns.groupBy("conv_id", "part", "n_copies")
        .agg(sorted_turns.alias("turns"))
        .select(
            "conv_id",
            "part",
            F.size("turns").cast("long").alias("n_turns"),
            "n_copies",
            _render_turns(F.col("turns"), template).alias("text"),
            _compute_loss_spans(F.col("turns"), template).alias("trained_spans"),
        )
    )


def _with_prefix_hashes(
    digests: DataFrame,
    with_running_sums: Callable[[DataFrame, Mapping[str, Column]], DataFrame],
) -> DataFrame:
    """Add the ``length`` and hash of the prefix ending at each turn.

    The prefix hash is a running sum of position-dependent turn hashes, computed in two lanes.
    """
    numbered = with_running_sums(digests, {"length": F.lit(1)})
    return with_running_sums(numbered, {lane: _turn_hash(lane) for lane in _HASH_LANES})


def _turn_hash(lane: str) -> Column:
    return F.xxhash64(F.lit(lane), "length", "digest").cast("decimal(28, 0)")


def _running_sums_by_window(turns: DataFrame, terms: Mapping[str, Column]) -> DataFrame:
    window = Window.partitionBy("conv_id").orderBy(*_TURN_ORDER)
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return turns.withColumns(
        {name: F.sum(term).over(cumulative) for name, term in terms.items()}
    )


def _running_sums_by_slice(turns: DataFrame, terms: Mapping[str, Column]) -> DataFrame:
    return with_running_values(
        turns, ["conv_id"], [F.col(name) for name in _TURN_ORDER], terms
    )


def _deduplicate_by_prefix(prefixes: DataFrame) -> DataFrame:
    """Drop conversations that are a prefix of a longer one; keep the lowest id among duplicates.

    Returns ``conv_id`` and ``n_copies``. Matching uses roles and text, not turn numbers.
    """

    def reduce_hash(lane: str, total: Column) -> Column:
        return F.pmod(total, F.lit(_LANE_MODULUS)).cast("long").alias(lane)

    join_keys = ["length", *_HASH_LANES]
    hashes = [reduce_hash(lane, F.col(lane)) for lane in _HASH_LANES]
    prev_hashes = [
        reduce_hash(lane, F.col(lane) - _turn_hash(lane)) for lane in _HASH_LANES
    ]
    proper_prefixes = prefixes.where("length > 1").select(
        (F.col("length") - 1).alias("length"), *prev_hashes
    )
    return (
        prefixes.groupBy("conv_id")
        .agg(F.max(F.struct("length", *hashes)).alias("whole"))
        .select("conv_id", "whole.*")
        .groupBy(*join_keys)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
        .join(proper_prefixes.distinct(), join_keys, "left_anti")
        .select("conv_id", "n_copies")
    )


def _normalize_turns(turns: DataFrame) -> DataFrame:
    role = F.coalesce(F.col("role").cast("string"), F.lit(UNKNOWN_ROLE))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return turns.dropna(subset="conv_id").select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        F.array_position(F.array(*map(F.lit, ROLE_ORDER), role), role).alias("speaker"),
        F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("digest"),
        role.alias("role"),
        text.alias("text"),
    )


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(
        F.lit(template.before_role), turn["role"], F.lit(template.after_role)
    )


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    def render_turn(turn: Column) -> Column:
        return F.concat(
            _render_header(turn, template), turn["text"], F.lit(template.after_text)
        )

    return F.array_join(F.transform(turns, render_turn), "")


def _compute_loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def merge_turn(state: Column, turn: Column) -> Column:
        start = state["written"] + F.length(_render_header(turn, template))
        end = start + F.length(turn["text"])
        extended = F.array_append(
            state["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.trained_role, extended).otherwise(
            state["spans"]
        )
        return F.struct(
            (end + len(template.after_text)).alias("written"), spans.alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: long, end: long>>")
    initial_state = F.struct(
        F.lit(0).cast("long").alias("written"), empty_spans.alias("spans")
    )
    return F.aggregate(turns, initial_state, merge_turn, lambda state: state["spans"])
