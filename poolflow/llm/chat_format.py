"""Format conversations as training text with loss masks, using vectorized Arrow operations.

Each turn has six possibly empty segments: the conversation's begin token, the opening delimiter,
the role name, the role separator, the text and the closing delimiter. Each segment type is one
Arrow array. A cumulative sum of the lengths gives every segment's offset, and each array's bytes
are scattered to those offsets in a single buffer that backs the output column. No per-turn Python
strings are created.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from poolflow.errors import InvalidInputError
from poolflow.functions.numbers import integer_divide
from poolflow.llm.chat_template import INSTRUCT, ChatTemplate
from poolflow.llm.documents import text_or_empty
from poolflow.llm.lookup import Lookup
from poolflow.llm.workers import build_list_array, prepare_workers, build_struct_array
from poolflow.operators.joins import skew_aware_join
from poolflow.operators.ordering import with_position
from poolflow.sources.scratch import materialize

PART_BYTES = 16 * 2**20
# Fixed per-turn overhead, so that a part made of empty turns is also bounded in size.
TURN_BYTES = 128
# The scatter index needs eight bytes per byte of text, so text is copied in chunks of this size.
COPY_BYTES = 2**20

TEXT_SEGMENT = 4
FORMATTED_SCHEMA = """
    conv_id bigint, part bigint, n_turns bigint, text string,
    loss_spans array<struct<start: bigint, stop: bigint>>"""


class LossMask(NamedTuple):
    """The `roles` whose text counts toward the loss, and whether their closing delimiter does."""

    roles: Sequence[str] = ("assistant",)
    with_closing: bool = False


def _segment_offsets(lengths: Sequence[pa.Array]) -> np.ndarray:
    """Return each segment's start offset in turn order, followed by the final end offset."""
    lengths_by_turn = np.column_stack([column.to_numpy() for column in lengths])
    return np.concatenate([[0], np.cumsum(lengths_by_turn, dtype=np.int64)])


def _scatter(
    segments: pa.StringArray, dest_offsets: np.ndarray, output: np.ndarray
) -> None:
    _, offsets_buffer, data_buffer = segments.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(segments) + 1, 4 * segments.offset
    )
    shifts = dest_offsets - offsets[:-1]
    for start in range(offsets[0], offsets[-1], COPY_BYTES):
        stop = min(start + COPY_BYTES, int(offsets[-1]))
        indices = np.arange(start, stop) + np.repeat(
            shifts, np.diff(offsets.clip(start, stop))
        )
        output[indices] = np.frombuffer(data_buffer, np.uint8, stop - start, start)


def interleave(columns: Sequence[pa.StringArray], bounds: np.ndarray) -> pa.StringArray:
    """Concatenate `columns` row by row into one string per range of consecutive `bounds`."""
    offsets = _segment_offsets([pc.binary_length(column) for column in columns])
    buffer = pa.allocate_buffer(offsets[-1])
    for i, column in enumerate(columns):
        _scatter(
            column, offsets[i : -1 : len(columns)], np.frombuffer(buffer, np.uint8)
        )
    output_offsets = pa.array(offsets[bounds * len(columns)], pa.int32())
    return pa.StringArray.from_buffers(
        len(bounds) - 1, output_offsets.buffers()[1], buffer
    )


def _find_part_starts(turns: pa.RecordBatch) -> np.ndarray:
    ids = turns["conv_id"]
    keys = np.stack([ids.fill_null(0), ids.is_null().cast(pa.int64()), turns["part"]])
    return np.flatnonzero(
        np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
    )


def _assemble_parts(
    turns: pa.RecordBatch, template: ChatTemplate, loss: LossMask
) -> pa.RecordBatch:
    """Build one row per part. `turns` must be sorted and contain only complete parts."""
    starts = _find_part_starts(turns)
    bounds = np.append(starts, len(turns))
    roles, texts = (turns[name].cast(pa.string()) for name in ("role", "text"))
    is_first_turn = np.zeros(len(turns), bool)
    is_first_turn[starts] = turns["part"].to_numpy()[starts] == 0

    role_idx = pc.index_in(roles, pa.array(template.roles, pa.string())).fill_null(
        len(template.roles)
    )
    delimiters = zip(*template.frames, strict=True)
    openings, closings, separators = (
        pa.array(values).take(role_idx) for values in delimiters
    )
    segments = [
        pc.if_else(is_first_turn, template.begin, ""),
        openings,
        template.escape(pc.if_else(pc.equal(separators, ""), "", roles)),
        separators,
        template.escape(texts),
        closings,
    ]

    char_offsets = _segment_offsets([pc.utf8_length(segment) for segment in segments])
    loss_turns = np.flatnonzero(pc.is_in(roles, pa.array(loss.roles, pa.string())))
    part_idx = np.searchsorted(starts, loss_turns, side="right") - 1
    part_offsets = char_offsets[starts[part_idx] * len(segments)]
    base_idx = loss_turns * len(segments)
    spans = build_struct_array(
        start=char_offsets[base_idx + TEXT_SEGMENT] - part_offsets,
        stop=char_offsets[base_idx + TEXT_SEGMENT + 1 + loss.with_closing]
        - part_offsets,
    )
    return pa.record_batch(
        {
            "conv_id": turns["conv_id"].take(starts),
            "part": turns["part"].take(starts),
            "n_turns": np.diff(bounds),
            "text": interleave(segments, bounds).cast(turns["text"].type),
            "loss_spans": build_list_array(part_idx, len(starts), spans),
        }
    )


def _format_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate, loss: LossMask
) -> Iterator[pa.RecordBatch]:
    """Format sorted turns, buffering each batch's last part since the next may continue it."""
    pending = []
    for batch in batches:
        turns = pa.concat_batches([*pending, batch])
        if last_part_start := _find_part_starts(turns)[-1]:
            yield _assemble_parts(turns[:last_part_start], template, loss)
        pending = [turns[last_part_start:]]
    yield from (_assemble_parts(turns, template, loss) for turns in pending)
    pa.default_memory_pool().release_unused()


def _turn_order() -> list[Column | str]:
    return [asc_nulls_last("turn"), "role", "text"]


def _assign_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Assign turns to parts by byte offset, without moving a conversation into one partition."""
    with_ids = materialize(turns.withColumn("copy", monotonically_increasing_id()))
    positioned = with_position(
        with_ids, ["conv_id", *_turn_order(), "copy"], weight="size"
    )
    positioned = materialize(
        positioned.withColumn("before", col("position") - col("size"))
    )
    start_offsets = positioned.groupBy("conversation").agg(
        F.min("before").alias("origin")
    )
    part = integer_divide(col("before") - col("origin"), part_bytes)
    return skew_aware_join(positioned, start_offsets, ["conversation"]).withColumn(
        "part", part
    )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    loss: LossMask = LossMask(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return each `conv_id` with its `n_turns`, formatted `text` and `loss_spans`.

    `turns` has `conv_id`, `turn`, `role` and `text`. Spans are zero-based, end-exclusive code point
    offsets into `text`. A conversation of up to `part_bytes` yields one row with `part` 0 and
    `is_whole` set. A larger one is split at turn boundaries into parts of about that size, which
    give the full text when concatenated in `part` order. A single turn is never split.

    A null role or text is treated as empty, and roles not in the template are written by name. Rows
    with a null `conv_id` form one conversation. Null turn numbers sort last, ties are broken by
    role and text, and duplicate rows are preserved.
    """
    if part_bytes < 1:
        raise InvalidInputError("part_bytes must be positive")
    prepare_workers(turns.sparkSession)
    string_cols = (text_or_empty(name).alias(name) for name in ("role", "text"))
    size = octet_length("text").cast("bigint") + octet_length("role") + TURN_BYTES
    turns = turns.select(col("conv_id").cast("bigint"), "turn", *string_cols)
    turns = turns.withColumns({"conversation": struct("conv_id"), "size": size})

    def format_parts(df: DataFrame, is_whole: bool) -> DataFrame:
        return (
            df.repartition("conv_id", "part")
            .sortWithinPartitions("conv_id", "part", *_turn_order())
            .select("conv_id", col("part").cast("bigint"), "role", "text")
            .mapInArrow(
                partial(_format_batches, template=template, loss=loss), FORMATTED_SCHEMA
            )
            .withColumn("is_whole", lit(is_whole))
        )

    sizes = turns.groupBy("conversation").agg(F.sum("size").alias("size"))
    oversized = Lookup.write(
        sizes.filter(col("size") > part_bytes).select("conversation")
    )
    if not oversized.row_count:
        return format_parts(turns.withColumn("part", lit(0)), is_whole=True)
    unsplit = oversized.join(turns, "conversation", "left_anti").withColumn(
        "part", lit(0)
    )
    split = _assign_parts(
        oversized.join(turns, "conversation", "left_semi"), part_bytes
    )
    return format_parts(unsplit, is_whole=True).union(
        format_parts(split, is_whole=False)
    )
