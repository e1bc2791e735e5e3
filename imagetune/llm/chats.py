"""Deduplicate chat logs and render them as training text.

A service that logs the full conversation on every request stores many prefixes of the same conversation. Rolling
hashes over the turns identify conversations that are a prefix of another; only the remaining ones are rendered.

Input logs have one row per turn, with ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from imagetune import session
from imagetune.operators import ordered
from imagetune.sources import storage

UNKNOWN_ROLE = "unknown"
_HASH_LANES = ["high", "low"]
_PART_KEY_COLUMNS = ["conv_id", "part"]


class ChatTemplate(NamedTuple):
    """The delimiters around each turn, and the role whose turns the model is trained on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_row: int = 1024,
) -> DataFrame:
    """Deduplicate conversations, drop those that are a prefix of a longer one, and render the rest.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies``, ``text`` and ``trained_spans``. Conversations are
    compared by their ordered roles and texts, regardless of turn numbers. Among ``n_copies`` duplicates, the
    smallest ID is kept. A conversation longer than ``turns_per_row`` turns is split across rows ordered by ``part``,
    so it does not have to fit in one task. ``trained_spans`` holds the start and end offsets, within the row's text,
    of each turn by the trained role, including its closing delimiter.

    Duplicate rows count once. Distinct rows with the same turn number are all kept and ordered by content hash;
    null turn numbers sort last. Null roles become ``unknown`` and null texts become empty strings. Text is never
    truncated or escaped. Rows with a null ``conv_id`` are dropped, and empty input produces no rows.
    """
    if turns_per_row < 1:
        raise ValueError("A row must hold at least one turn")
    parts_df, carry_df = _group_turns(_normalize_turns(turns_df), turns_per_row)
    part_col = explode(
        sequence(lit(0), _part_index(col("n_turns"), turns_per_row))
    ).alias("part")
    maximal_df = _find_maximal_conversations(
        _prefix_hashes(parts_df, carry_df, turns_per_row)
    ).select("conv_id", part_col, "n_turns", "n_copies")
    deduplicated_df = maximal_df.hint("shuffle_hash").join(parts_df, _PART_KEY_COLUMNS)
    return deduplicated_df.withColumns(_render_turns(col("turns"), template)).drop(
        "turns"
    )


def _normalize_turns(turns_df: DataFrame) -> DataFrame:
    role = coalesce(col("role").cast("string"), lit(UNKNOWN_ROLE))
    text = coalesce(col("text").cast("string"), lit(""))
    turn = struct(col("turn").alias("number"), role.alias("role"), text.alias("text"))
    return turns_df.filter(col("conv_id").isNotNull()).select(
        "conv_id", turn.alias("turn")
    )


def _turn_sort_key(turn: Column) -> Column:
    """Build the key that identifies and orders turns within a conversation."""
    digest = unhex(
        sha2(concat_ws(":", F.length(turn["role"]), turn["role"], turn["text"]), 224)
    ).alias("digest")
    return struct(
        turn["number"].isNull().alias("unnumbered"),
        turn["number"].alias("number"),
        digest,
    )


def _part_index(position: Column, turns_per_row: int) -> Column:
    return zeroifnull(floor((position - 1) / turns_per_row))


def _turn_hash(lane: str) -> Column:
    return xxhash64(lit(lane), col("position").cast("long"), "place.digest")


def _group_turns(
    turns_df: DataFrame, turns_per_row: int
) -> tuple[DataFrame, DataFrame]:
    """Group each conversation into parts of sorted ``turns``.

    Returns the parts and a carry DataFrame. For conversations that may span several parts, the latter holds the
    conversation ``length`` and the hash of all turns preceding each part.

    Only those long conversations need their turns numbered across partitions. All other text is shuffled just once.
    """
    counts_df = turns_df.groupBy("conv_id").count()
    long_ids_df, _ = session.broadcast_if_small(
        counts_df.filter(col("count") > turns_per_row).select("conv_id")
    )
    long_convs_df = turns_df.join(long_ids_df, "conv_id", "left_semi").withColumn(
        "place", _turn_sort_key(col("turn"))
    )
    sort_keys_df = long_convs_df.select("conv_id", "place").distinct()
    numbered_df = ordered.with_running_aggregates_by_range(
        sort_keys_df, ["conv_id"], ["place"], position=ordered.count()
    )
    numbered_df = storage.truncate_lineage(
        numbered_df.withColumn("part", _part_index(col("position"), turns_per_row))
    )

    part_hashes_df = numbered_df.groupBy(_PART_KEY_COLUMNS).agg(
        F.max("position").alias("last"),
        *(bit_xor(_turn_hash(lane)).alias(lane) for lane in _HASH_LANES),
    )
    conv_window = Window.partitionBy("conv_id")
    preceding_window = conv_window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_hashes = (
        bit_xor(lane).over(preceding_window).alias(lane) for lane in _HASH_LANES
    )
    carry_df = part_hashes_df.select(
        *_PART_KEY_COLUMNS,
        F.max("last").over(conv_window).alias("length"),
        *preceding_hashes,
    )

    short_convs_df = turns_df.join(long_ids_df, "conv_id", "left_anti").withColumn(
        "part", lit(0).cast("long")
    )
    all_turns_df = short_convs_df.unionByName(
        long_convs_df.join(numbered_df, ["conv_id", "place"]).select(
            *_PART_KEY_COLUMNS, "turn"
        )
    )
    sorted_turns = sort_array(
        transform(
            collect_set("turn"),
            lambda turn: struct(
                _turn_sort_key(turn).alias("place"),
                turn["role"].alias("role"),
                turn["text"].alias("text"),
            ),
        )
    )
    return (
        all_turns_df.groupBy(_PART_KEY_COLUMNS).agg(sorted_turns.alias("turns")),
        carry_df,
    )


def _prefix_hashes(
    parts_df: DataFrame, carry_df: DataFrame, turns_per_row: int
) -> DataFrame:
    """Return each turn's position, an ``is_last`` flag, and a 128-bit hash of the prefix ending at that turn.

    Each turn is hashed with its position and the hashes are combined with XOR, so a part can be hashed
    independently of the preceding parts.
    """
    joined_df = parts_df.join(carry_df.hint("shuffle_hash"), _PART_KEY_COLUMNS, "left")
    length = coalesce("length", size("turns")).alias("length")
    exploded_df = joined_df.select(
        *_PART_KEY_COLUMNS,
        *_HASH_LANES,
        length,
        posexplode("turns.place").alias("index", "place"),
    )
    exploded_df = exploded_df.withColumn(
        "position", col("part") * turns_per_row + col("index") + 1
    )
    running_window = (
        Window.partitionBy(_PART_KEY_COLUMNS)
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rolling_hashes = (
        bit_xor(_turn_hash(lane))
        .over(running_window)
        .bitwiseXOR(zeroifnull(lane))
        .alias(lane)
        for lane in _HASH_LANES
    )
    return exploded_df.select(
        "conv_id",
        "position",
        (col("position") == col("length")).alias("is_last"),
        *rolling_hashes,
    )


def _find_maximal_conversations(prefixes_df: DataFrame) -> DataFrame:
    """Return the distinct conversations that are not a prefix of a longer one.

    Both sides are deduplicated by hash first, so a common greeting or conversation cannot skew the anti join.
    """
    agg_exprs = (
        F.min("conv_id").alias("conv_id"),
        F.min("position").alias("n_turns"),
        count("*").alias("n_copies"),
    )
    convs_df = prefixes_df.filter("is_last").groupBy(_HASH_LANES).agg(*agg_exprs)
    return convs_df.join(
        prefixes_df.filter("NOT is_last").select(_HASH_LANES).distinct(),
        _HASH_LANES,
        "left_anti",
    )


def _render_turns(turns: Column, template: ChatTemplate) -> dict[str, Column]:
    def render_header(turn: Column) -> Column:
        return concat(lit(template.before_role), turn["role"], lit(template.after_role))

    def render_body(turn: Column) -> Column:
        return concat(turn["text"], lit(template.after_text))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(render_header(turn))
        end = start + F.length(render_body(turn))
        appended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == template.trained_role, appended_spans).otherwise(
            acc["spans"]
        )
        return struct(end.alias("end"), spans.alias("spans"))

    initial_acc = struct(
        lit(0).alias("end"),
        array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return {
        "text": array_join(
            transform(
                turns, lambda turn: concat(render_header(turn), render_body(turn))
            ),
            "",
        ),
        "trained_spans": aggregate(turns, initial_acc, accumulate_spans)["spans"],
    }
