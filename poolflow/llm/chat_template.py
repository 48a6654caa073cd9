"""Chat templates that delimit turns and escape text to prevent control token injection."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

from poolflow.errors import InvalidInputError


class TurnDelimiters(NamedTuple):
    """Control tokens around a turn. If `after_role` is set, the role name follows `opening`."""

    opening: str
    closing: str
    after_role: str = ""


@dataclass(frozen=True)
class ChatTemplate:
    """A conversation format: `begin`, then each turn in its role's delimiters or in `any_role`.

    Control tokens in the text are escaped by inserting a backslash after their first character,
    even if backslashes are already present there. Escaping is exactly reversible and leaves all
    other text, including backslashes, unchanged. This requires that no control token contain a
    backslash, or the first character of any control token anywhere but at its start.
    """

    any_role: TurnDelimiters
    roles: Mapping[str, TurnDelimiters] = field(default_factory=dict)
    begin: str = ""

    def __post_init__(self) -> None:
        forbidden = {"\\", *(token[0] for token in self.controls)}
        openings = [delims.opening for delims in self.frames]
        if any(
            c[0] == "\\" or len(c) < 2 or forbidden & set(c[1:]) for c in self.controls
        ):
            raise InvalidInputError(
                f"these control strings can't be escaped: {self.controls}"
            )
        if any(
            sum(other.startswith(prefix) for other in openings) > 1
            for prefix in openings
        ):
            raise InvalidInputError(f"these openings can't be told apart: {openings}")
        if not (
            self.any_role.after_role
            and all(d.opening and d.closing for d in self.frames)
        ):
            raise InvalidInputError(
                "every frame must open and close, and `any_role` name the role"
            )

    @cached_property
    def frames(self) -> list[TurnDelimiters]:
        """The delimiters of `roles` in order, followed by `any_role`."""
        return [*self.roles.values(), self.any_role]

    @cached_property
    def controls(self) -> list[str]:
        """All distinct control tokens, sorted."""
        return sorted(
            {self.begin, *(token for delims in self.frames for token in delims)} - {""}
        )

    def _lookalike(self, escape_pattern: str) -> str:
        first_chars = "|".join(re.escape(token[0]) for token in self.controls)
        suffixes = "|".join(re.escape(token[1:]) for token in self.controls)
        return rf"({first_chars}){escape_pattern}(\\*(?:{suffixes}))"

    def escape(self, texts: pa.Array) -> pa.Array:
        """Escape all control tokens in `texts`."""
        return pc.replace_substring_regex(texts, self._lookalike(""), r"\1\\\2")

    @cached_property
    def _escaped(self) -> re.Pattern:
        return re.compile(self._lookalike(r"\\"))

    def unescape(self, text: str) -> str:
        """Reverse `escape` and return the original text."""
        return self._escaped.sub(r"\1\2", text)

    def read_turns(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation or part into (role, unescaped text) pairs."""
        turns, pos = [], len(self.begin) if formatted.startswith(self.begin) else 0
        role_delims = list(zip([*self.roles, None], self.frames, strict=True))
        while pos < len(formatted):
            matches = [
                pair
                for pair in role_delims
                if formatted.startswith(pair[1].opening, pos)
            ]
            if not matches:
                raise InvalidInputError(f"no turn opens at character {pos}")
            role, delims = matches[0]
            start = pos + len(delims.opening)
            if (stop := formatted.find(delims.closing, start)) < 0:
                raise InvalidInputError(f"the turn at character {pos} never closes")
            text, pos = formatted[start:stop], stop + len(delims.closing)
            if delims.after_role:
                name, _, text = text.partition(delims.after_role)
                role = self.unescape(name)
            turns.append((role, self.unescape(text)))
        return turns


INSTRUCT = ChatTemplate(
    any_role=TurnDelimiters("[ROLE]", "[/ROLE]", after_role="[TEXT]"),
    roles={
        "system": TurnDelimiters("[SYSTEM]", "[/SYSTEM]"),
        "user": TurnDelimiters("[INST]", "[/INST]"),
        "assistant": TurnDelimiters("[ANSWER]", "</s>"),
    },
    begin="<s>",
)
CHATML = ChatTemplate(
    any_role=TurnDelimiters("<|im_start|>", "<|im_end|>", after_role="<|im_sep|>")
)
