"""Compile SPDX License List template markup into word-level automata.

    <<beginOptional>> ... <<endOptional>>        optional text; regions may be nested
    <<var;name="holder";match=".+">>             a replaceable region that matches any words
    <<var;name="verb";match="is|has been">>      one of several literal alternatives

A region with any other `match` expression is also treated as a wildcard, and may be empty if the
expression matches the empty string. `.{0,20}` matches as many words as can fit in 20 characters.
Without such a bound, a region has no length limit but cannot contain eight consecutive words of the
template itself, which keeps it from spanning modified text or running into the next licence. All
other text is mandatory. Matching ignores ASCII case and punctuation.
"""

import re
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence

from poolflow.errors import InvalidInputError
from poolflow.llm.words import ALPHANUMERIC_TABLE

ACCEPT = 1
PHRASE_WORDS = 8

TAG_PATTERN = re.compile(r"<<((?:beginOptional|endOptional|var)\b.*?)>>", re.DOTALL)
MATCH_ATTRIBUTE_PATTERN = re.compile(r'match="(.*?)"(?:;|$)', re.DOTALL)
BOUNDED_WILDCARD_PATTERN = re.compile(r"\.\{(?:\d*,)?(\d+)\}")
ALTERNATIVES_PATTERN = re.compile(r"\(?([\w\s|,'-]*)\)?")


def tokenize_words(text: str) -> list[str]:
    """Split text into the normalized words that the automata consume."""
    return [
        word.decode()
        for word in text.encode().lower().translate(ALPHANUMERIC_TABLE).split()
    ]


class TokenAutomaton:
    """A position automaton in which each state consumes one word and state sets are bitmasks.

    A match spans the first to the last mandatory word. If `region_words` is given, each wildcard
    region matches up to that many words, overriding the limit in its expression.
    """

    def __init__(self, markup: str, region_words: int | None = None):
        self.mandatory_words: set[str] = set()
        self._followers = [0]
        self._states_by_word: dict[str | None, int] = defaultdict(int)
        self._start = self._unbounded = 0
        self._phrases: set[tuple[str, ...]] = set()

        # Build in reverse so that each state's successors are already known.
        next_states, optional_stack = ACCEPT, []
        for index, part in reversed(list(enumerate(TAG_PATTERN.split(markup)))):
            successors, has_literal = next_states, False
            if index % 2 == 0:
                next_states = self._chain(tokenize_words(part), next_states)
                has_literal = bool(tokenize_words(part))
                self.mandatory_words.update(
                    [] if optional_stack else tokenize_words(part)
                )
                shifted = (
                    tokenize_words(part)[shift:] for shift in range(PHRASE_WORDS)
                )
                self._phrases.update(zip(*shifted, strict=False))
            elif part.startswith("var"):
                next_states, has_literal = self._region(part, next_states, region_words)
            elif part.startswith("endOptional"):
                optional_stack.append(successors)
            elif optional_stack:
                next_states |= optional_stack.pop()
            else:
                raise InvalidInputError(
                    "a template has an optional region without an end"
                )
            if has_literal and not optional_stack:
                self._start = next_states
            if not self._start and not optional_stack:
                next_states = ACCEPT
        if optional_stack or not self._start:
            raise InvalidInputError(
                "a template needs mandatory words and whole optional regions"
            )

    def _chain(self, words: list[str | None], next_states: int) -> int:
        """Add a state for each word in a sequence (None is a wildcard) and return the first."""
        for word in reversed(words):
            self._followers.append(next_states)
            next_states = 1 << (len(self._followers) - 1)
            self._states_by_word[word] |= next_states
        return next_states

    def _region(
        self, tag: str, successors: int, region_words: int | None
    ) -> tuple[int, bool]:
        """Add a replaceable region; return its entry states and whether it needs literal text."""
        expression = (
            match[1] if (match := MATCH_ATTRIBUTE_PATTERN.search(tag)) else ".+"
        )
        entry_states = 0
        if alternatives := ALTERNATIVES_PATTERN.fullmatch(expression):
            choices = [tokenize_words(choice) for choice in alternatives[1].split("|")]
            for choice in choices:
                entry_states |= self._chain(choice, successors)
            return entry_states, all(choices)
        if region_words is None and (
            bound := BOUNDED_WILDCARD_PATTERN.fullmatch(expression)
        ):
            region_words = (int(bound[1]) + 1) // 2
        if region_words is None:
            entry_states = self._chain([None], successors)
            self._followers[-1] |= entry_states
            self._unbounded |= entry_states
        else:
            for _ in range(region_words):
                entry_states = self._chain([None], entry_states | successors)
        return entry_states | (successors if re.fullmatch(expression, "") else 0), False

    @property
    def first_words(self) -> list[str]:
        """The words that a match can start with."""
        return [
            word
            for word, states in self._states_by_word.items()
            if states & self._start
        ]

    def _after(self, active: int) -> int:
        successors = 0
        while active:
            state = active.bit_length() - 1
            successors = successors | self._followers[state]
            active = active ^ (1 << state)
        return successors

    def matches(
        self, words: Sequence[str], starts: Iterable[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield (start, stop) for the shortest match, if any, at each of the ascending `starts`.

        Partial matches with the same state set are merged, so the words are scanned only once.
        """
        pending, active, pos = deque(starts), {}, 0
        while (active or pending) and (pos := pos if active else pending[0]) < len(
            words
        ):
            if pending and pending[0] == pos:
                active.setdefault(self._start, []).append(pending.popleft())
            word_states = self._states_by_word.get(
                words[pos], 0
            ) | self._states_by_word.get(None, 0)
            pos += 1
            if tuple(words[max(pos - PHRASE_WORDS, 0) : pos]) in self._phrases:
                word_states &= ~self._unbounded

            previous, active = active, {}
            for states, match_starts in previous.items():
                if (states := self._after(states & word_states)) & ACCEPT:
                    yield from ((start, pos) for start in match_starts)
                elif states in active:
                    active[states] += match_starts
                elif states:
                    active[states] = match_starts

    def match(self, words: Sequence[str]) -> int:
        """Return the length of the shortest match at the start of `words`, or 0 if none exists."""
        return next((stop for _, stop in self.matches(words, [0])), 0)
