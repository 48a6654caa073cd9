"""Compute digests from the text of formatted conversations to audit a formatted dataset."""

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from poolflow.llm.chat_template import INSTRUCT, ChatTemplate
from poolflow.llm.workers import prepare_workers

BATCH_ROWS = 10_000
DIGEST_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint"""


def _digest_conversation(
    conv_id: int | None, parts: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_hash = sha256()
    loss_hash = sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.read_turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["stop"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }


def _digest_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    rows = (
        _digest_conversation(*group, template)
        for group in groupby(parts, itemgetter("conv_id"))
    )
    while batch := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(batch, schema)


def compute_conversation_digests(
    formatted: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Return one digest row per `format_chats` conversation, using only its text and loss spans.

    `turns_sha256` covers each turn's role and text, each followed by a newline. `loss_chars` and
    `loss_sha256` cover the unescaped text in the loss spans, which may be empty. SHA-256 is
    sequential, so the parts of a split conversation are streamed through it one batch at a time.
    """
    prepare_workers(formatted.sparkSession)
    schema = StructType.fromDDL(DIGEST_SCHEMA)
    digest_fn = partial(
        _digest_batches, template=template, schema=to_arrow_schema(schema)
    )
    unsplit = formatted.where("is_whole")
    split = formatted.where("NOT is_whole")
    sorted_parts = split.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return unsplit.mapInArrow(digest_fn, schema).union(
        sorted_parts.mapInArrow(digest_fn, schema)
    )
