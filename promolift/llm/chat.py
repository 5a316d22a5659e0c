"""Format chat logs as training text, dropping conversations that are prefixes of longer ones.

Many loggers store the full history after every turn, so the early turns of a conversation would
otherwise be overrepresented in training. Everything here runs in the JVM.

A regular conversation is shuffled once as hashes and once as text. An oversized one gets the same
hashes slice by slice and is rendered in parts, so only its final text is gathered in a single task.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    flatten,
    isnull,
    length,
    lit,
    md5,
    replace,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from promolift.llm.text import text_or_empty
from promolift.operators.skew import (
    broadcast_if_small,
    salted_lookup_join,
    with_running_sums,
)
from promolift.sources.scratch import materialize

UNKNOWN_ROLE = "unknown"
_TURNS_AT_ONCE = 1024
_SLICE_BITS = 12
_HASH_KEY_COLUMNS = ("conversation", "identity")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as opening, role, separator, text, closing. Defaults to ChatML.

    ``markers`` are the special tokens reserved for the template.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Deduplicate and render the conversations in a log with columns conv_id, turn, role and text.

    A conversation is dropped if its roles and texts are a prefix of a longer one. Among exact
    duplicates the lowest conv_id is kept, and ``n_copies`` counts them. The output has conv_id,
    n_turns, n_copies, text and trained_spans: the end-exclusive code point ranges of the trained role's
    messages. There is one row per conversation, regardless of its size. With ``turns_per_part`` there
    is instead one row per ``part`` of that many turns, and the parts concatenate to the full text.

    To prevent turn injection, a special token in a role or text is escaped with a backslash after
    its first character, and a separator in a role is replaced with a space.

    Turn numbers are used only for ordering. Nulls sort last, and ties are broken by content hash.
    Duplicate rows count once. A null text is treated as empty, a null role becomes ``unknown``, and
    rows with a null conv_id form one conversation. Other columns are ignored, and empty input
    produces no rows.
    """
    part_size = turns_per_part or _TURNS_AT_ONCE
    regular, oversized = _split_by_length(_with_identity(turns), part_size)
    regular_prefixes = _prefix_hashes(
        regular.select(*_HASH_KEY_COLUMNS).repartition("conversation"),
        _running_sums_unsliced,
    ).drop("identity")
    oversized_prefixes = _prefix_hashes(
        oversized.select(*_HASH_KEY_COLUMNS), _running_sums_sliced
    )
    prefixes = materialize(
        oversized_prefixes.unionByName(regular_prefixes, allowMissingColumns=True),
        "turn_prefixes",
    )
    deduplicated = materialize(
        _drop_prefix_conversations(prefixes), "maximal_conversations"
    )

    unsplit = (
        _collect_turns(regular, "conversation")
        .join(deduplicated, "conversation")
        .withColumn("part", lit(0).cast("long"))
    )
    positions = prefixes.filter("identity IS NOT NULL").withColumn(
        "part", expr(f"(position - 1) div {part_size}")
    )
    turns_with_part = oversized.dropDuplicates(["identity"]).join(
        positions.select("identity", "part"), "identity"
    )
    turn_counts = positions.filter("is_whole").withColumnRenamed("position", "count")
    parts = _collect_turns(turns_with_part, "conversation", "part")
    parts = salted_lookup_join(
        parts,
        deduplicated,
        "conversation",
        spread_by="part",
        how="inner",
        counts=turn_counts,
    )
    unsplit = _render_parts(unsplit, template)
    parts = _render_parts(parts, template)
    return (
        unsplit.unionByName(parts)
        if turns_per_part
        else unsplit.drop("part").unionByName(_concat_parts(parts))
    )


def _content_hash(role: Column, text: Column) -> Column:
    return unhex(md5(concat(md5(role), text))).alias("content")


def _with_identity(turns: DataFrame) -> DataFrame:
    role = coalesce("role", lit(UNKNOWN_ROLE))
    text = text_or_empty()
    identity = struct("conv_id", "turn", _content_hash(role, text)).alias("identity")
    conversation = struct("conv_id").alias("conversation")
    return turns.select(
        conversation, identity, "turn", role.alias("role"), text.alias("text")
    )


def _split_by_length(turns: DataFrame, max_turns: int) -> tuple[DataFrame, DataFrame]:
    """Split rows into those from conversations with at most ``max_turns`` rows and those from longer ones."""
    oversized_counts = (
        turns.groupBy("conversation").count().filter(col("count") > max_turns)
    )
    oversized_keys = broadcast_if_small(
        materialize(oversized_counts.select("conversation"), "overlong_conversations")
    )
    return turns.join(oversized_keys, "conversation", "left_anti"), turns.join(
        oversized_keys, "conversation", "left_semi"
    )


def _running_sums_unsliced(turns: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    turn_window = Window.partitionBy("conversation").orderBy(
        asc_nulls_last("identity.turn"), "identity.content"
    )
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_sums = {
        name: F.sum(value).over(running_window) for name, value in values.items()
    }
    return turns.withColumns(
        running_sums
        | {
            f"total_{name}": F.sum(value).over(full_window)
            for name, value in values.items()
        }
    )


def _running_sums_sliced(turns: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    slices = {
        "unnumbered_slice": when(
            isnull("identity.turn"), substring("identity.content", 1, 1)
        ),
        "slice": shiftright("identity.turn", _SLICE_BITS),
    }
    sliced = materialize(turns, "overlong_turns").withColumns(slices)
    return with_running_sums(
        sliced, ["conversation"], list(slices), ["identity"], values
    )


def _prefix_hashes(
    turns: DataFrame,
    add_running_sums: Callable[[DataFrame, Mapping[str, Column]], DataFrame],
) -> DataFrame:
    """Compute each distinct turn's position and the hash of the conversation prefix ending at that turn.

    The rolling hash is a sum of (position, content) hashes, so ``add_running_sums`` may group the terms in any way.
    """
    numbered = add_running_sums(turns.distinct(), {"position": lit(1)})
    hash_terms = {
        lane: xxhash64(lit(lane), "position", "identity.content").cast("decimal(20,0)")
        for lane in ("high", "low")
    }
    return add_running_sums(numbered, hash_terms).select(
        "identity",
        "conversation",
        "position",
        struct("position", "high", "low").alias("prefix"),
        (col("position") == col("total_position")).alias("is_whole"),
    )


def _drop_prefix_conversations(prefixes: DataFrame) -> DataFrame:
    """Deduplicate conversations and drop those that are a prefix of a longer one.

    Both sides of the anti-join are unique on the hash, so common prefixes do not cause skew.
    """
    min_conversation = struct(F.min("conversation.conv_id").alias("conv_id")).alias(
        "conversation"
    )
    conversations = (
        prefixes.filter("is_whole")
        .groupBy("prefix")
        .agg(min_conversation, count("*").alias("n_copies"))
    )
    proper_prefixes = prefixes.filter("not is_whole").select("prefix").distinct()
    return conversations.join(proper_prefixes, "prefix", "left_anti").drop("prefix")


def _collect_turns(turns: DataFrame, *key: str) -> DataFrame:
    return turns.groupBy(*key).agg(
        collect_set(struct("turn", "role", "text")).alias("turns")
    )


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    def escape_markers(text: Column) -> Column:
        for marker in template.markers:
            text = replace(text, lit(marker), lit(f"{marker[0]}\\{marker[1:]}"))
        return text

    def to_sortable_turn(turn: Column) -> Column:
        sort_key = struct(
            isnull(turn.turn), turn.turn, _content_hash(turn.role, turn.text)
        )
        role = replace(escape_markers(turn.role), lit(template.separator), lit(" "))
        return struct(
            sort_key, role.alias("role"), escape_markers(turn.text).alias("text")
        )

    rendered_turns = transform(
        "turns",
        lambda turn: concat(
            _render_header(turn, template), turn.text, lit(template.closing)
        ),
    )
    return parts.withColumn(
        "turns", sort_array(transform("turns", to_sortable_turn))
    ).select(
        "conversation.conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        "n_copies",
        array_join(rendered_turns, "").alias("text"),
        _loss_mask_spans(col("turns"), template).alias("trained_spans"),
    )


def _concat_parts(parts: DataFrame) -> DataFrame:
    """Concatenate each conversation's rendered parts, adjusting the span offsets."""

    def shift_span(span: Column) -> Column:
        return struct(
            *((span[bound] + col("offset")).alias(bound) for bound in ("start", "end"))
        )

    def collect_ordered(name: str) -> Column:
        return sort_array(collect_list(struct("part", name)))[name]

    offset = F.sum(length("text")).over(
        Window.partitionBy("conv_id").orderBy("part")
    ) - length("text")
    shifted = parts.withColumn("offset", offset).withColumn(
        "trained_spans", transform("trained_spans", shift_span)
    )
    return shifted.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.max("n_copies").alias("n_copies"),
        array_join(collect_ordered("text"), "").alias("text"),
        flatten(collect_ordered("trained_spans")).alias("trained_spans"),
    )


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    return concat(lit(template.opening), turn.role, lit(template.separator))


def _loss_mask_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.offset + length(_render_header(turn, template))
        end = start + length(turn.text)
        extended_spans = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn.role == template.trained_role, extended_spans).otherwise(
            acc.spans
        )
        return struct(
            (end + len(template.closing)).alias("offset"), spans.alias("spans")
        )

    empty_spans = array().cast("array<struct<start:bigint,end:bigint>>")
    return aggregate(
        turns,
        struct(lit(0).cast("long").alias("offset"), empty_spans.alias("spans")),
        accumulate_spans,
    ).spans
