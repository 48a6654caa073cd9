"""Pack examples into training sequences using vector bin packing.

Each sequence has a limit on tokens, segments and loss tokens. The dot-product heuristic
(Panigrahy, Talwar, Uyeda and Wieder, 2011) fills one sequence at a time. Among the pieces that fit,
it picks the one whose demand vector has the largest dot product with the remaining capacity.

Examples are hash-partitioned into pools of bounded size, each tokenized and packed by one task.
A pool holds thousands of pieces, so packing globally would barely improve efficiency.
Input and output are streamed, so a task holds at most one pool's token ids in memory.
"""

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, lit
from pyspark.sql.pandas.types import from_arrow_schema

from poolflow.errors import InvalidInputError
from poolflow.llm.buckets import assign_buckets
from poolflow.llm.documents import text_or_empty
from poolflow.llm.tokenizing import TOKEN_DTYPE, Encoder, encoder_for
from poolflow.llm.workers import prepare_workers, release_memory, iter_text_slices

POOL_BYTES = 8 * 2**20
OUTPUT_BATCH_BYTES = 2**20
SEQUENCES_PER_POOL = 2**32
INTEGER_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "loss_tokens",
    "doc_tokens",
    "sequence_id",
    "offset",
)
PIECE_SCHEMA = pa.schema(
    {**dict.fromkeys(INTEGER_COLUMNS, pa.int64()), "token_ids": pa.binary()}
)


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of `tokens`, `segments` and `loss_tokens` per sequence."""

    tokens: int
    segments: int
    loss_tokens: int

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise InvalidInputError(f"all limits must be positive: {self}")


class Piece(NamedTuple):
    """A `length`-token slice of an example at `start`. The last `loss_tokens` count toward the loss."""

    example: int
    start: int
    length: int
    loss_tokens: int

    @property
    def demand(self) -> tuple[int, int, int]:
        """Capacity this piece consumes, as (tokens, segments, loss tokens)."""
        return self.length, 1, self.loss_tokens

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple["Piece", "Piece"]:
        """Split into the longest prefix within the given limits and a possibly empty remainder."""
        masked_tokens = self.length - self.loss_tokens
        head_length = min(self.length, max_tokens, masked_tokens + max_loss_tokens)
        head_loss_tokens = max(head_length - masked_tokens, 0)
        remainder = (
            self.start + head_length,
            self.length - head_length,
            self.loss_tokens - head_loss_tokens,
        )
        return Piece(self.example, self.start, head_length, head_loss_tokens), Piece(
            self.example, *remainder
        )


def _split_examples(examples: list[Piece], limits: SequenceLimits) -> Iterator[Piece]:
    for remainder in examples:
        while remainder.length:
            head, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
            yield head


def fill_sequences(
    examples: list[Piece], limits: SequenceLimits, max_padding: int | None = None
) -> Iterator[list[Piece]]:
    """Yield each sequence's pieces using the dot-product heuristic. Ties go to the first candidate."""
    pieces = list(_split_examples(examples, limits))
    yield from ([piece] for piece in pieces if piece.length == limits.tokens)
    pending = [piece for piece in pieces if piece.length < limits.tokens]
    if not pending:
        return

    capacity = np.array(astuple(limits), float)
    demands = np.array([piece.demand for piece in pending], float).T.copy()
    # Normalize demand and remaining capacity by each limit, and weight scarcer resources higher.
    weights = (demands.mean(axis=1) / capacity) / capacity**2
    while pending:
        sequence, remaining = [], capacity.copy()
        while pending and remaining[0] and remaining[1]:
            tokens, _, loss_tokens = pending_demands = demands[:, : len(pending)]
            scores = (weights * remaining) @ pending_demands
            fits = (tokens <= remaining[0]) & (loss_tokens <= remaining[2])
            if fits.any():
                best_idx = int((scores * fits).argmax())
                selected, pending[best_idx] = pending[best_idx], pending[-1]
                demands[:, best_idx] = pending.pop().demand
            elif (
                max_padding is not None and remaining[0] > max_padding and remaining[2]
            ):
                best_idx = int(scores.argmax())
                selected, pending[best_idx] = pending[best_idx].cut(
                    int(remaining[0]), int(remaining[2])
                )
                demands[:, best_idx] = pending[best_idx].demand
            else:
                break
            sequence.append(selected)
            remaining -= selected.demand
        yield sequence


class _Example(NamedTuple):
    draw: int
    doc_id: int | None
    ids: np.ndarray
    loss_tokens: int


def _tokenize_pool(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, eos_token_id: int
) -> Iterator[_Example]:
    """Tokenize a pool in slices, keeping only token ids so its full text is never in memory."""
    eos = np.array([eos_token_id], TOKEN_DTYPE)
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            keys = (batch[name][row_slice].to_pylist() for name in ("draw", "doc_id"))
            encoded = (
                encoder.encode(batch[name][row_slice]) for name in ("prompt", "text")
            )
            for sort_key, doc_id, prompt_ids, text_ids in zip(
                *keys, *encoded, strict=True
            ):
                yield _Example(
                    sort_key,
                    doc_id,
                    np.concatenate([prompt_ids, text_ids, eos]),
                    len(text_ids) + 1,
                )
        release_memory()


def _pack_pool(
    examples: Iterable[_Example],
    first_sequence_id: int,
    limits: SequenceLimits,
    max_padding: int | None,
) -> Iterator[tuple]:
    """Pack one pool into `PIECE_SCHEMA` rows, numbering sequences from `first_sequence_id`."""
    # Input order is nondeterministic. Sort first so that task retries produce the same packing.
    examples = sorted(examples, key=attrgetter("draw"))
    unsplit_pieces = [
        Piece(i, 0, len(example.ids), example.loss_tokens)
        for i, example in enumerate(examples)
    ]
    for sequence_id, pieces in enumerate(
        fill_sequences(unsplit_pieces, limits, max_padding), first_sequence_id
    ):
        offset = 0
        for example_idx, start, length, loss_tokens in pieces:
            _, doc_id, token_ids, _ = examples[example_idx]
            token_bytes = token_ids[start : start + length].tobytes()
            yield doc_id, start, length, loss_tokens, len(
                token_ids
            ), sequence_id, offset, token_bytes
            offset += length


def _to_record_batches(
    rows: Iterator[tuple], limits: SequenceLimits
) -> Iterator[pa.RecordBatch]:
    """Group `PIECE_SCHEMA` rows into batches, kept small because the JVM stores them off-heap."""
    batch_size = max(OUTPUT_BATCH_BYTES // (limits.tokens * TOKEN_DTYPE.itemsize), 1)
    while batch := list(islice(rows, batch_size)):
        yield pa.record_batch(
            list(map(list, zip(*batch, strict=True))), schema=PIECE_SCHEMA
        )


def pack_examples(
    examples: DataFrame,
    tokenizer_json: str,
    eos_token_id: int,
    limits: SequenceLimits,
    prompt_col: str | None = None,
    max_padding: int | None = None,
    seed: int = 0,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize and pack examples, returning one row per piece with its position and `token_ids`.

    An example consists of the tokens of the optional `prompt_col`, which are masked from the loss,
    followed by those of `text` and `eos_token_id`, which are not. `tokenizer_json` is the tokenizer
    definition. An example is split only if it exceeds a limit on its own or, when `max_padding` is
    set, to fill a gap larger than that.

    A piece holds `length` of the example's `doc_tokens` ids, beginning at `start` and encoded as
    little-endian 32-bit integers. Its last `loss_tokens` count toward the loss. It is located at
    `offset` in sequence `sequence_id`; sequence ids are unique but not consecutive. A null text or
    prompt is treated as empty, so every row yields at least the EOS token. Duplicate rows and rows
    with null or non-unique ids are all packed. Ties between equal pieces are broken by the seeded
    hash from `assign_buckets`.
    """
    spark = examples.sparkSession
    prepare_workers(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)
    prompt_text = text_or_empty(prompt_col) if prompt_col else lit("")
    texts_df = examples.select(
        "doc_id", prompt_text.alias("prompt"), text_or_empty().alias("text")
    )
    pools = assign_buckets(
        texts_df, concat_ws("\0", "prompt", "text"), pool_bytes, seed
    )

    def tokenize_and_pack(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tokenized = _tokenize_pool(
            batches, encoder_for(tokenizer_broadcast.value), eos_token_id
        )
        first_sequence_id = key[0].as_py() * SEQUENCES_PER_POOL
        yield from _to_record_batches(
            _pack_pool(tokenized, first_sequence_id, limits, max_padding), limits
        )
        release_memory()

    by_pool = pools.by_bucket(pools.rows.select("bucket", "draw", "row.*"))
    return by_pool.applyInArrow(tokenize_and_pack, from_arrow_schema(PIECE_SCHEMA))
