"""Detect license texts and notices in documents by matching marked-up templates.

Each template is compiled to a token automaton. It runs only on texts that contain all of its
mandatory words, and only from positions holding a valid start word. The scan needs no shuffle.
"""

from collections.abc import Sequence
from functools import partial
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from poolflow.llm.documents import Annotated
from poolflow.llm.token_automaton import TokenAutomaton
from poolflow.llm.words import ALPHANUMERIC_TABLE, Words
from poolflow.llm.workers import apply_text_udf

MATCH_SCHEMA = "struct<start: bigint, stop: bigint, label: string, kind: string>"
RESULT_SCHEMA = f"struct<n_words: bigint, matches: array<{MATCH_SCHEMA}>>"


class LicenseTemplate(NamedTuple):
    """A template's license `label`, `kind` (mention, notice or text) and `markup` to match."""

    label: str
    kind: str
    markup: str


def load_standard_templates() -> list[LicenseTemplate]:
    """Load notices and short texts of common licenses from bundled `<label>.<kind>.txt` files."""
    entries = sorted(
        files("poolflow.llm").joinpath("license_templates").iterdir(), key=str
    )
    return [
        LicenseTemplate(*entry.name.rsplit(".", 2)[:2], entry.read_text("utf-8"))
        for entry in entries
    ]


def _scan(
    texts: pa.Array, compiled: list[tuple[LicenseTemplate, TokenAutomaton]]
) -> list[tuple]:
    words = Words.split(pc.ascii_lower(texts), ALPHANUMERIC_TABLE)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    keywords = {
        word
        for _, matcher in compiled
        for word in (*matcher.mandatory_words, *matcher.first_words)
    }
    keyword_to_id = {word: keyword_id for keyword_id, word in enumerate(keywords)}
    vocab_keyword_ids = pc.index_in(
        words.vocabulary, pa.array(keyword_to_id, pa.string())
    )
    token_keyword_ids = vocab_keyword_ids.fill_null(len(keywords)).to_numpy()[words.ids]
    has_keyword = np.zeros((len(texts), len(keywords) + 1), bool)
    has_keyword[words.owners, token_keyword_ids] = True

    matches = [[] for _ in range(len(texts))]
    for template, automaton in compiled:
        mandatory_ids = [keyword_to_id[word] for word in automaton.mandatory_words]
        start_ids = [keyword_to_id[word] for word in automaton.first_words]
        is_candidate = has_keyword[:, mandatory_ids].all(axis=1) & has_keyword[
            :, start_ids
        ].any(axis=1)
        for doc_index in np.flatnonzero(is_candidate):
            doc_slice = slice(words.offsets[doc_index], words.offsets[doc_index + 1])
            tokens = vocabulary[words.ids[doc_slice]].tolist()
            starts = np.flatnonzero(
                np.isin(token_keyword_ids[doc_slice], start_ids)
            ).tolist()
            spans = automaton.matches(tokens, starts)
            matches[doc_index] += [
                (*span, template.label, template.kind) for span in spans
            ]
    return list(zip(words.counts.tolist(), map(sorted, matches), strict=True))


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] | None = None
) -> DataFrame:
    """Return `doc_id`, `n_words` and all template `matches` for each row.

    Uses the standard templates by default. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. Each match has zero-based `start` and `stop` word offsets and
    the template's `label` and `kind`. Matches may overlap and are sorted, so no tie-breaking is
    needed. Null or empty texts have no words or matches, and runtime is linear in text length.
    Rows are scanned independently, including duplicates and rows with a null ID.
    """
    templates = load_standard_templates() if templates is None else templates
    scan = partial(
        _scan,
        compiled=[
            (template, TokenAutomaton(template.markup)) for template in templates
        ],
    )
    texts = docs.select("doc_id", "text")
    return Annotated.by_expression(
        texts, apply_text_udf(docs.sparkSession, scan, RESULT_SCHEMA)
    ).report()
