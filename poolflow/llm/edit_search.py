"""Approximate multi-pattern string matching with a separate edit budget for each item.

An item with a budget of k edits is split into k + 1 pieces, so every match contains at least one
piece unchanged. All pieces are searched in a single pass. Short pieces also match by chance, so
each hit is first checked together with its neighbouring pieces: if the pieces are grouped into
sections, some section of s pieces has fewer than s edits and so itself contains an unchanged piece
(Navarro and Baeza-Yates, 1999). Only hits that pass this filter are verified against the whole
item. Neither step produces false negatives.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice, pairwise
from typing import TypeVar

import ahocorasick
import numpy as np

from poolflow.llm.words import ALPHANUMERIC_TABLE, to_code_points

PIECES_PER_SECTION = 3
# A section's bitmask must fit in a machine word. Truncation only lets more hits pass the filter.
SECTION_CHARS = 62
# Bucketing characters into classes keeps the tables small, and also only lets more hits pass.
CHARACTER_CLASSES = 64
HIT_BATCH_SIZE = 8192
# Unicode name prefixes of the scripts that don't separate every word with a space.
UNSPACED_SCRIPTS = tuple(
    "CJK IDEOGRAPHIC HIRAGANA KATAKANA HALFWIDTH HANGUL THAI LAO KHMER MYANMAR TIBETAN".split()
)

Bits = TypeVar("Bits", int, np.ndarray)


def normalise(text: str) -> str:
    """Lower-case the text and collapse each run of whitespace and ASCII punctuation to a space."""
    return " ".join(
        text.lower().encode().translate(ALPHANUMERIC_TABLE).decode().split()
    )


def myers_distances(match_masks: Iterable[Bits], length: Bits) -> Iterator[Bits]:
    """Yield, per text position, the minimum edit distance from a pattern to a span ending there.

    Uses the bit-parallel algorithm of Myers (1999). Each of `match_masks` has a bit set wherever
    that text character occurs in the pattern. Python integers support patterns of any `length`;
    arrays vectorise the computation over many short patterns.
    """
    top_bit, all_ones = length - 1, (1 << length) - 1
    vert_pos, vert_neg, distance = all_ones, 0, length
    for mask in match_masks:
        diag_zero = (((mask & vert_pos) + vert_pos) ^ vert_pos) | mask | vert_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        distance = (
            distance + ((horiz_pos >> top_bit) & 1) - ((horiz_neg >> top_bit) & 1)
        )
        horiz_pos = horiz_pos << 1
        horiz_neg = horiz_neg << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & all_ones
        vert_neg = diag_zero & horiz_pos
        yield distance


def _build_character_masks(pattern: str) -> dict[str, int]:
    masks = defaultdict(int)
    for position, character in enumerate(pattern):
        masks[character] |= 1 << position
    return masks


def min_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between the pattern and any substring of the text."""
    masks = _build_character_masks(pattern)
    return min(
        myers_distances(map(masks.__getitem__, text), len(pattern)),
        default=len(pattern),
    )


def _merge_windows(starts: Iterable[int], length: int) -> list[list[int]]:
    windows = []
    for start in sorted(starts):
        if windows and start <= windows[-1][1]:
            windows[-1][1] = start + length
        else:
            windows.append([max(start, 0), start + length])
    return windows


def _continues_word(character: str) -> bool:
    is_spaced = not unicodedata.name(character, "").startswith(UNSPACED_SCRIPTS)
    return is_spaced and unicodedata.category(character)[0] in "LMN"


def _is_word_boundary(text: str, position: int) -> bool:
    return position in (0, len(text)) or not all(
        map(_continues_word, text[position - 1 : position + 1])
    )


class VerbatimIndex:
    """Index for exact, whole-word matching of normalised, non-empty items.

    In scripts without spaces, every position counts as a word boundary.
    """

    def __init__(self, items: Sequence[str]):
        self.items = items
        item_ids_by_text = defaultdict(list)
        for item_id, item in enumerate(items):
            item_ids_by_text[item].append(item_id)
        self._finder = ahocorasick.Automaton()
        for text, item_ids in item_ids_by_text.items():
            self._finder.add_word(text, (len(text), item_ids))
        self._finder.make_automaton()

    def _found(self, text: str) -> Iterator[int]:
        for end, (length, item_ids) in self._finder.iter(text):
            if _is_word_boundary(text, end + 1 - length) and _is_word_boundary(
                text, end + 1
            ):
                yield from item_ids

    def search(self, texts: Sequence[str]) -> list[dict[int, int]]:
        """For each normalised text, map the index of each matching item to a distance of 0."""
        return [dict.fromkeys(self._found(text), 0) for text in texts]


class ItemIndex:
    """Index of pieces and sections for fuzzy matching. Requires at least one normalised item."""

    def __init__(self, items: Sequence[str], error_percent: int):
        self.items = items
        self.budgets = [len(item) * error_percent // 100 for item in items]
        piece_ids_by_text = defaultdict(list)
        pieces = []
        sections = []
        for item_id, (item, budget) in enumerate(zip(items, self.budgets, strict=True)):
            offsets = [len(item) * i // (budget + 1) for i in range(budget + 2)]
            section_count = max((budget + 1) // PIECES_PER_SECTION, 1)
            section_bounds = [
                (budget + 1) * i // section_count for i in range(section_count + 1)
            ]
            for first, last in pairwise(section_bounds):
                for start, stop in pairwise(offsets[first : last + 1]):
                    piece_ids_by_text[item[start:stop]].append(len(pieces))
                    pieces.append(
                        (item_id, stop, len(sections), offsets[first], last - first - 1)
                    )
                sections.append(item[offsets[first] : offsets[last]][:SECTION_CHARS])

        fields = "item,stop,section,section_start,section_edits"
        self._pieces = np.rec.fromrecords(pieces, names=fields)
        self._section_lengths = np.array([len(section) for section in sections])
        self._section_places = np.zeros((len(sections), CHARACTER_CLASSES), np.int64)
        for row, section in zip(self._section_places, sections, strict=True):
            for character, mask in _build_character_masks(section).items():
                row[ord(character) % CHARACTER_CLASSES] |= mask

        self._finder = ahocorasick.Automaton()
        for text, piece_ids in piece_ids_by_text.items():
            self._finder.add_word(text, piece_ids)
        self._finder.make_automaton()

    def _hits(self, text: str) -> Iterator[np.ndarray]:
        """Yield the end positions and piece indices of all exact hits, in bounded batches."""
        hits = (
            (end, piece_id)
            for end, piece_ids in self._finder.iter(text)
            for piece_id in piece_ids
        )
        flattened = chain.from_iterable(hits)
        while len(
            batch := np.fromiter(islice(flattened, 2 * HIT_BATCH_SIZE), np.int64)
        ):
            yield batch.reshape(-1, 2).T

    def _candidates(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield (end position, item index, implied item start) for hits whose section matches."""
        char_classes = (to_code_points(text) % CHARACTER_CLASSES).astype(np.uint8)
        for ends, piece_ids in self._hits(text):
            pieces = self._pieces[piece_ids]
            item_starts, lengths = (
                ends + 1 - pieces["stop"],
                self._section_lengths[pieces["section"]],
            )
            starts = item_starts + pieces["section_start"] - pieces["section_edits"]
            row_offsets = pieces["section"] * CHARACTER_CLASSES
            match_masks = (
                self._section_places.take(
                    row_offsets + char_classes.take(starts + step, mode="clip")
                )
                for step in range((lengths + 2 * pieces["section_edits"]).max())
            )
            edits = np.min(list(myers_distances(match_masks, lengths)), axis=0)
            is_candidate = edits <= pieces["section_edits"]
            yield from np.column_stack([ends, pieces["item"], item_starts])[
                is_candidate
            ].tolist()

    def search(self, texts: Sequence[str]) -> list[dict[int, int]]:
        """For each normalised text, map each matching item's index to its minimum edit distance."""
        offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        window_starts = defaultdict(set)
        for position, item_id, item_start in self._candidates("\n".join(texts)):
            text_id = int(offsets.searchsorted(position, side="right")) - 1
            window_starts[text_id, item_id].add(
                item_start - int(offsets[text_id]) - self.budgets[item_id]
            )

        matches = [{} for _ in texts]
        for (text_id, item_id), starts in window_starts.items():
            pattern, budget = self.items[item_id], self.budgets[item_id]
            windows = _merge_windows(starts, len(pattern) + 2 * budget)
            edits = min(
                min_edit_distance(pattern, texts[text_id][a:b]) for a, b in windows
            )
            if edits <= budget:
                matches[text_id][item_id] = edits
        return matches
