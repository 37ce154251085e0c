"""Tests for the suffix automaton and for detecting license notices in modified texts."""

import re

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    get_physical_plan,
    random_text,
)
from waferlytics.llm import queries
from waferlytics.llm.license_texts import LICENSE_NAMES, NOTICES
from waferlytics.llm.licenses import LicenseScanner, scan_licenses, tokenize_words
from waferlytics.llm.suffix_automaton import SuffixAutomaton

SCANNER = LicenseScanner()
MIT_NOTICE = NOTICES[0][1]


def scan_notices(text):
    return SCANNER.scan(text.encode())[2]


@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=30))
def test_matching_statistics_equal_substring_search(templates, text):
    automaton = SuffixAutomaton(templates)
    expected = []
    for end in range(1, len(text) + 1):
        suffixes = (text[start:end] for start in range(end))
        matches = [
            suffix
            for suffix in suffixes
            if any(suffix in template for template in templates)
        ]
        if matches:
            ends = (
                (i, pos)
                for i, words in enumerate(templates)
                for pos in range(len(words) + 1)
            )
            positions = [
                (i, pos) for i, pos in ends if templates[i][:pos].endswith(matches[0])
            ]
            expected.append((end, len(matches[0]), positions))
    actual = automaton.matching_statistics(text)
    assert [
        (end, length, automaton.places[state]) for end, length, state in actual
    ] == expected


@pytest.mark.parametrize(
    ("label", "text"), NOTICES, ids=[label for label, _ in NOTICES]
)
def test_distinguishes_each_template_from_similar_licenses(label, text):
    n_words = len(tokenize_words(text.encode()))
    assert scan_notices(f"{random_text(9, 1)}\n{text}\n{random_text(9, 2)}") == [
        (label, 9, 9 + n_words, 0, n_words, 1)
    ]


def test_edited_notice_matches_as_single_span():
    edited = MIT_NOTICE.replace(
        "THE AUTHORS OR COPYRIGHT HOLDERS", "SOME MADE-UP FIRM LTD"
    )
    edited = edited.replace("merge, ", "").replace("\n", "\n * ")
    ((label, start, end, _, _, coverage),) = scan_notices(edited)
    assert (label, start, end) == ("mit", 0, len(tokenize_words(edited.encode())))
    assert coverage == pytest.approx(1 - 6 / len(tokenize_words(MIT_NOTICE.encode())))


def test_scattered_or_reversed_fragments_do_not_match():
    fragments = re.findall(r"(?:\S+\s+){10}", MIT_NOTICE)
    assert scan_notices(" ".join(reversed(fragments))) == []
    assert scan_notices(f" {random_text(50, 1)} ".join(fragments)) == []


def test_scans_edge_case_rows_without_truncation(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        *[(None, "CC-BY cc by MIT_license")] * 2,
        (-1, (MIT_NOTICE + " ") * 200),
    ]
    conflicting_cols = {"score": lit("x"), "labels": lit(1)}
    result = scan_licenses(make_docs_df(spark, rows).withColumns(conflicting_cols))
    assert "Exchange" not in get_physical_plan(result)
    *edge_case_rows, mention_row, duplicate_row, long_row = result.collect()
    assert [row.n_words for row in edge_case_rows] == [0, 0, 0, 1, 4, 0, 1, 60_000]
    assert all((row.labels, row.score) == ([], 0) for row in edge_case_rows)
    assert mention_row == duplicate_row and mention_row.mentions == [
        ("cc-by", 0),
        ("cc-by", 2),
        ("mit", 4),
    ]
    assert len(long_row.notices) == 200 and (long_row.labels, long_row.score) == (
        ["mit"],
        1,
    )
    assert scan_licenses(make_docs_df(spark, [])).collect() == []


def test_sample_corpus_positions_match_naive_search(spark, sample_dir):
    actual = collect_by_doc_id(queries.license_findings(spark, sample_dir))
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
    phrases = [(label, text.lower().split()) for label, text in LICENSE_NAMES]
    for doc_id, text in zip(docs.doc_id, docs.text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        hits = [
            (pos, label)
            for label, phrase in phrases
            for pos in range(len(words))
            if words[pos : pos + len(phrase)] == phrase
        ]
        starts = [pos for pos, _ in hits]
        labels = sorted({label for _, label in hits})
        start_range = min(starts, default=None), max(starts, default=None)
        assert actual[doc_id][1:6] == (
            len(words),
            len(hits),
            *start_range,
            ",".join(labels),
        )
        assert set(labels) <= set(actual[doc_id].labels.split(","))
        assert ("cc-by-nc" in actual[doc_id].labels) == ("cc by nc" in " ".join(words))
