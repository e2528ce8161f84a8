"""Test that license templates match only their allowed variants. Copyright holders are fictional."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import queries
from orderlake.llm.license_templates import TEMPLATES, LicenseTemplate
from orderlake.llm.licenses import TemplateAutomaton, scan_licenses
from orderlake.llm.texts import Texts
from tests.comparing import assert_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_DOCS, documents

BSD_LICENSE_TEXT = """
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice,
 *    this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice,
 *    this list of conditions and the following disclaimer in the documentation
 *    and/or other materials provided with the distribution.
 * 3. Neither the name of Example Widgets, Inc. nor the names of its contributors
 *    may be used to endorse or promote products derived from this software
 *    without specific prior written permission.
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
"""


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        (BSD_LICENSE_TEXT, {"bsd-3-clause"}),
        (
            re.sub(r"\d\.", "-", BSD_LICENSE_TEXT).replace(
                "Example Widgets, Inc.", "Ann"
            ),
            {"bsd-3-clause"},
        ),
        (re.sub(r"(?s)3\..*permission\.", "", BSD_LICENSE_TEXT), {"bsd-2-clause"}),
        (BSD_LICENSE_TEXT.replace("are permitted", "are not permitted"), set()),
        (BSD_LICENSE_TEXT.replace("must retain", "may retain"), set()),
        (BSD_LICENSE_TEXT.replace("Example Widgets, Inc.", ""), set()),
        (BSD_LICENSE_TEXT.replace("Widgets,", "word " * 11), set()),
        (
            "Licensed under CC BY-NC 4.0. All rights\nreserved",
            {"cc-by-nc", "all-rights-reserved"},
        ),
        ("the GNU Lesser General Public License, version 2.1", {"gpl", "lgpl-2.1"}),
        ("Send a cc by mail, and submit licenses", set()),
    ],
    ids=range(10),
)
def test_mandatory_wording_must_match_exactly(text, labels):
    (scan,) = TemplateAutomaton(TEMPLATES).scan(Texts.of([text])).to_pylist()
    assert {match["label"] for match in scan["matches"]} == labels


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text("abcd", max_size=25), min_size=1, max_size=3))
def test_automaton_matches_equivalent_regex(texts):
    automaton = TemplateAutomaton(
        [LicenseTemplate("t", "terms", "a {a|b} [c [d]] {any:2} {a|c d}")]
    )
    pattern = re.compile("a[ab](cd?)?.{1,2}(a|cd)")
    scans = automaton.scan(Texts.of([" ".join(text) for text in texts])).to_pylist()
    for text, scan in zip(texts, scans):
        spans = [(a, b) for a in range(len(text)) for b in range(a, len(text) + 1)]
        longest_matches = dict(span for span in spans if pattern.fullmatch(text, *span))
        earliest_starts = {
            end: start for start, end in reversed(longest_matches.items())
        }
        assert {
            match["start"] + match["words"]: match["start"] for match in scan["matches"]
        } == earliest_starts


@pytest.mark.parametrize(
    "markup", ["a b [c", "a b c]", "a b {c", "{x:2} a b", "a [b]", ""]
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton([LicenseTemplate("t", "terms", markup)])


def test_license_mentions_match_naive_phrase_search(spark, tmp_path):
    phrases = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    rows = [
        *EDGE_CASE_DOCS,
        (20, f"MIT_license {LONG_TEXT} General-Public\nLICENSE mit mit license"),
        (21, "apache"),
        (22, "license; émit license, apache license, Apache License 2.0"),
    ]
    expected = []
    for doc_id, text in rows:
        lowercase_text = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
        matches = {
            start: label
            for phrase, label in phrases.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        offset_range = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        expected.append((doc_id, len(words), len(matches), *offset_range, labels))
    documents(spark, rows, 1).write.parquet(f"{tmp_path}/documents.parquet")
    mentions = queries.license_mentions(spark, str(tmp_path))
    assert_rows(mentions.drop("labels", "score"), expected)
    labeled_docs = mentions.filter("score > 0").select("doc_id", "labels", "score")
    assert_rows(labeled_docs, [(20, "gpl,mit", 3 / 7), (22, "apache,apache-2.0", 0.5)])


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
