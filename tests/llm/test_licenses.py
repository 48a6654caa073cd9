"""Test template automata against equivalent regexes, and the standard templates on sample texts."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from poolflow.errors import InvalidInputError
from poolflow.llm.licenses import scan_licenses, load_standard_templates
from poolflow.llm.token_automaton import (
    MATCH_ATTRIBUTE_PATTERN,
    TAG_PATTERN,
    TokenAutomaton,
    tokenize_words,
)
from tests.llm.made_up_corpus import EDGE_CASE_ROWS, create_corpus_df, generate_text

# Template fragments over single-letter words, mapped to their equivalent regexes.
MARKUP_TO_REGEX = {
    "a": "a",
    "b c": "bc",
    "<<beginOptional>>a b<<endOptional>>": "(ab)?",
    "<<beginOptional>>c <<beginOptional>>b<<endOptional>> a<<endOptional>>": "(cb?a)?",
    '<<var;name="any";match=".+">>': ".{1,2}",
    '<<var;name="any";original="b";match=".{0,20}">>': ".{0,2}",
    '<<var;name="choice";match="a|c b|">>': "(a|cb|)",
}


@settings(max_examples=500)
@given(
    st.lists(st.sampled_from(list(MARKUP_TO_REGEX)), max_size=4),
    st.text("abc", max_size=7),
)
def test_automaton_returns_shortest_match_of_equivalent_regex(fragments, middle):
    automaton = TokenAutomaton(f"A, {' '.join(fragments)} c.", region_words=2)
    text = f"a{middle}c"
    pattern = f"a{''.join(map(MARKUP_TO_REGEX.get, fragments))}c"
    match_ends = (
        end for end in range(len(text) + 1) if re.fullmatch(pattern, text[:end])
    )
    assert automaton.match(text) == next(match_ends, 0)


@settings(max_examples=500)
@given(
    st.lists(st.sampled_from(list(MARKUP_TO_REGEX)), max_size=4),
    st.text("abc", max_size=40),
)
def test_variable_region_is_limited_only_by_its_own_pattern(fragments, middle):
    automaton = TokenAutomaton(f"A, {' '.join(fragments)} c.")
    text = f"a{middle}c"
    pattern = f"a{''.join(map(MARKUP_TO_REGEX.get, fragments))}c"
    pattern = pattern.replace(".{1,2}", ".+").replace(".{0,2}", ".{0,10}")
    match_ends = (
        end for end in range(len(text) + 1) if re.fullmatch(pattern, text[:end])
    )
    assert automaton.match(text) == next(match_ends, 0)


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "<<beginOptional>>a<<endOptional>>",
    ],
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(InvalidInputError):
        TokenAutomaton(markup)


def render_license_template(markup: str) -> str:
    """Render a template with its optional text, first alternatives and a fictional copyright holder."""

    def render_tag(tag: re.Match) -> str:
        pattern = (
            attribute_match[1]
            if (attribute_match := MATCH_ATTRIBUTE_PATTERN.search(tag[1]))
            else ""
        )
        return (
            " Example Widgets Ltd. "
            if pattern == ".+"
            else f" {pattern.split('|')[0]} "
        )

    return TAG_PATTERN.sub(render_tag, markup)


def test_each_standard_template_matches_only_its_own_text(spark):
    templates = load_standard_templates()
    texts = {
        (template.label, template.kind): render_license_template(template.markup)
        for template in templates
    }
    mit_text = texts["mit", "text"]
    expected = {
        f"{generate_text(1, 5)}\n{text.upper()} and more": [key]
        for key, text in texts.items()
    }
    expected |= {
        mit_text.replace("(including the next paragraph)", ""): [("mit", "text")],
        mit_text.replace("free of charge", "not free of charge"): [],
        mit_text.replace("sublicense, ", ""): [],
        mit_text.replace("Example Widgets Ltd.", generate_text(2, 25)): [
            ("mit", "text")
        ],
        f"{generate_text(3, 200_000)} Released under the MIT licence": [
            ("mit", "notice")
        ],
    }
    results = scan_licenses(create_corpus_df(spark, enumerate(expected))).collect()
    labels = {
        row.doc_id: [(match.label, match.kind) for match in row.matches]
        for row in results
    }
    assert labels == dict(enumerate(expected.values()))
    (notice_match,) = max(results).matches
    assert (notice_match.start, notice_match.stop, max(results).n_words) == (
        200_000,
        200_005,
        200_005,
    )


@pytest.mark.parametrize("holder_words", [25, 3000])
@pytest.mark.parametrize("label", ["bsd-2-clause", "bsd-3-clause", "isc", "mit"])
def test_matches_copyright_holder_list_of_any_length(label, holder_words):
    (markup,) = (
        template.markup
        for template in load_standard_templates()
        if template[:2] == (label, "text")
    )
    words = tokenize_words(
        render_license_template(markup).replace(
            "Example Widgets Ltd.", generate_text(2, holder_words)
        )
    )
    automaton = TokenAutomaton(markup)
    start = next(
        index for index, word in enumerate(words) if word in automaton.first_words
    )
    assert start + automaton.match(words[start:]) == len(words)


def test_variable_region_does_not_span_altered_text_or_next_license(spark):
    texts = {
        template.label: render_license_template(template.markup)
        for template in load_standard_templates()
        if template.kind == "text"
    }
    bsd2_text = texts["bsd-2-clause"]
    bsd3_text = texts["bsd-3-clause"]
    # The first two texts are deliberately corrupted.
    prefixes = [
        bsd2_text.replace("ARE DISCLAIMED", "ARE GRANTED"),
        bsd2_text.partition('"AS IS"')[0],
        bsd2_text,
    ]
    rows = enumerate(
        f"{prefix} {generate_text(1, 500)} {bsd3_text}" for prefix in prefixes
    )
    results = sorted(scan_licenses(create_corpus_df(spark, rows)).collect())
    expected = [["bsd-3-clause"], ["bsd-3-clause"], ["bsd-2-clause", "bsd-3-clause"]]
    assert [[match.label for match in row.matches] for row in results] == expected


def test_tracks_many_open_regions_in_a_single_pass():
    automaton = TokenAutomaton('a <<var;name="any";match=".+">> b')
    count = 200_000
    spans = sorted(automaton.matches("a" * count + "b", range(count)))
    assert spans == [(start, count + 1) for start in range(count - 1)]


def test_edge_case_rows_have_word_counts_and_no_matches(spark):
    word_pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    results = scan_licenses(create_corpus_df(spark, EDGE_CASE_ROWS)).collect()
    expected = Counter(
        (doc_id, len(re.findall(word_pattern, text or "")), 0)
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        Counter((row.doc_id, row.n_words, len(row.matches)) for row in results)
        == expected
    )
