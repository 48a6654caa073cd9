"""Test token IDs against the reference tokenizer, and packed sequences against their limits."""

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from poolflow.llm.packing import SequenceLimits, Piece, fill_sequences, pack_examples
from poolflow.llm.tokenizing import encoder_for, read_tokenizer
from tests.llm.made_up_corpus import EDGE_CASE_ROWS, create_corpus_df, generate_text

EOS_TOKEN_ID = 50256
FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85  　«…中é𝒳'.<1",
    "  ",
    " the",
    "'s",
    "x",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def any_tokenizer(request) -> tuple[str, Tokenizer]:
    return (tokenizer_json := read_tokenizer(request.param)), Tokenizer.from_str(
        tokenizer_json
    )


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_per_word_encoding_matches_reference_tokenizer(any_tokenizer, texts):
    tokenizer_json, reference_tokenizer = any_tokenizer
    actual = encoder_for(tokenizer_json).encode(pa.array(["skipped", *texts])[1:])
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids.tolist() for ids in actual] == expected


@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(1, 30))),
    st.builds(
        SequenceLimits, st.integers(1, 24), st.integers(1, 4), st.integers(1, 24)
    ),
    st.none() | st.integers(0, 3),
)
def test_pieces_cover_all_tokens_and_respect_limits(sizes, limits, max_padding):
    examples = [
        Piece(n, 0, prompt_tokens + loss_tokens, loss_tokens)
        for n, (prompt_tokens, loss_tokens) in enumerate(sizes)
    ]
    loss_masks = defaultdict(dict)
    for sequence in fill_sequences(examples, limits, max_padding):
        total_tokens, total_segments, total_loss_tokens = np.sum(
            [piece.demand for piece in sequence], axis=0
        )
        assert total_tokens <= limits.tokens and total_segments <= limits.segments
        assert total_loss_tokens <= limits.loss_tokens
        for example_id, start, length, loss_tokens in sequence:
            assert length and start not in loss_masks[example_id]
            loss_masks[example_id] |= {
                start + n: n >= length - loss_tokens for n in range(length)
            }
    for n, (prompt_tokens, loss_tokens) in enumerate(sizes):
        assert loss_masks[n] == {
            position: position >= prompt_tokens
            for position in range(prompt_tokens + loss_tokens)
        }


def test_packs_examples_with_complementary_demands_together():
    examples = [Piece(n, 0, 50, 45 if n < 20 else 5) for n in range(40)]
    sequences = list(
        fill_sequences(examples, SequenceLimits(tokens=100, segments=4, loss_tokens=50))
    )
    assert [[piece.loss_tokens for piece in sequence] for sequence in sequences] == [
        [45, 5]
    ] * 20


def test_splits_examples_to_fill_gaps_only_when_max_padding_is_set():
    examples = [Piece(n, 0, 60, 60) for n in range(100)]
    limits = SequenceLimits(100, 8, 100)
    assert len(list(fill_sequences(examples, limits))) == 100
    assert len(list(fill_sequences(examples, limits, max_padding=2))) == 60


def test_packed_instruction_data_round_trips(spark):
    tokenizer_json = read_tokenizer("byte_bpe_50k.json")
    # The prompts and answers are synthetic test data.
    rows = [
        (n, generate_text(n, 1 + n % 25), generate_text(-n, n % 41)) for n in range(300)
    ]
    rows += [(*row, None) for row in [*EDGE_CASE_ROWS, (400, generate_text(1, 20_000))]]
    limits = SequenceLimits(tokens=256, segments=4, loss_tokens=128)
    examples_df = create_corpus_df(spark, rows, ", question string")
    packed_df = pack_examples(
        examples_df, tokenizer_json, EOS_TOKEN_ID, limits, "question", pool_bytes=10**5
    )
    pieces = packed_df.collect()

    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = Counter()
    for doc_id, *texts in rows:
        answer_ids, prompt_ids = (
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts
        )
        ids = [*prompt_ids, *answer_ids, EOS_TOKEN_ID]
        expected.update(
            (doc_id, len(ids), n, ids[n], n >= len(prompt_ids)) for n in range(len(ids))
        )
    actual, sequences = Counter(), defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
        for n, token_id in enumerate(np.frombuffer(piece.token_ids, "<u4").tolist()):
            is_loss_token = n >= piece.length - piece.loss_tokens
            actual[
                piece.doc_id, piece.doc_tokens, piece.start + n, token_id, is_loss_token
            ] += 1
    assert actual == expected

    assert all(
        piece.length == piece.doc_tokens for piece in pieces if piece.doc_id != 400
    )
    for sequence in sequences.values():
        *offsets, total_tokens = accumulate(
            (piece.length for piece in sequence), initial=0
        )
        assert offsets == [piece.offset for piece in sequence] and total_tokens <= 256
        assert (
            len(sequence) <= 4 and sum(piece.loss_tokens for piece in sequence) <= 128
        )


@given(
    st.lists(st.tuples(st.integers(0, 6), st.integers(1, 8)), min_size=1, max_size=25)
)
def test_each_placement_maximises_dot_product_among_pieces_that_fit(sizes):
    capacity = 16, 3, 10
    pending = [
        Piece(n, 0, prompt_tokens + loss_tokens, loss_tokens)
        for n, (prompt_tokens, loss_tokens) in enumerate(sizes)
    ]
    resource_weights = [
        sum(piece.demand[n] for piece in pending) / capacity[n] for n in range(3)
    ]

    def score_candidates(remaining: list[int]) -> dict[Piece, float]:
        return {
            piece: sum(
                resource_weights[n] * piece.demand[n] * remaining[n] / capacity[n] ** 2
                for n in range(3)
            )
            for piece in pending
            if all(piece.demand[n] <= remaining[n] for n in range(3))
        }

    for sequence in fill_sequences(list(pending), SequenceLimits(*capacity)):
        remaining = list(capacity)
        for piece in sequence:
            assert score_candidates(remaining)[piece] == pytest.approx(
                max(score_candidates(remaining).values())
            )
            pending.remove(piece)
            remaining = [
                available - used
                for available, used in zip(remaining, piece.demand, strict=True)
            ]
        assert not score_candidates(remaining)
    assert not pending
