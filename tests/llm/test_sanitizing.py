"""Test detection of PII and disclosing terms against brute force. All PII is synthetic."""

import hashlib
import math
import re
from collections import Counter

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    random_text,
)
from waferlytics.llm import queries, sanitizing
from waferlytics.llm.personal_data import (
    PII_KINDS,
    normalize_entity,
    find_personal_data,
)
from waferlytics.llm.sanitizing import DisclosurePolicy, Sanitizer
from waferlytics.operators import joins

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.-+ (_é10",
    "b.c",
    "x@y.z",
    "255",
    "256",
    "1.2.3",
    "4111",
    "0000",
    "+1 (555) 010",
]


def reference_pii_spans(text):
    def is_valid(kind, candidate):
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)][::-1]
        luhn_sum = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind in PII_KINDS
        for match in re.finditer(PII_PATTERNS[kind], text)
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_disclosures(texts, policy):
    term_counts = Counter()
    entity_counts = Counter()
    pair_counts = Counter()
    for text in texts:
        mentions = policy.mentions(text)
        terms, entities = policy.terms(text, mentions), {
            normalize_entity(mention, text) for mention in mentions
        }
        term_counts.update(terms)
        entity_counts.update(entities)
        pair_counts.update((entity, term) for entity in entities for term in terms)
    disclosures = {}
    for (entity, term), count in pair_counts.items():
        pmi = math.log2(
            count * len(texts) / (entity_counts[entity] * term_counts[term])
        )
        threshold = math.log2(len(texts) / entity_counts[entity]) / policy.alpha
        if pmi >= threshold - 1e-9:
            disclosures[entity, term] = pmi
    return disclosures


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_pii_spans_match_reference_regexes(text):
    assert find_personal_data(text) == reference_pii_spans(text)


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a@", "+1 ", "1-"])
def test_scans_repetitive_input_in_linear_time(unit):
    assert find_personal_data(unit * 300_000 + " , x@y.example")[-1].kind == "email"


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_disclosing_terms_are_generalized_or_removed(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(sanitizing, "COUNTED_TERMS", 3)
    texts = [
        "Ada@example.org has Xerosis in Quillby, a town",
        "in Quillby ada@example.org has xerosis once",
        "Zed  Orn has a harpoon",
        "zed orn in a harpoon",
        *(f"a harbour town has flu in {random_text(5, seed)}" for seed in range(60)),
    ]
    hypernyms = {"xerosis": "illness", "flu": "illness"}
    policy = DisclosurePolicy(alpha=1, protected=["Zed Orn"], broader=hypernyms)
    rows_by_id = collect_by_doc_id(
        Sanitizer(make_docs_df(spark, texts), policy).sanitized()
    )
    assert [rows_by_id[i].sanitized for i in range(len(texts))] == [
        "[EMAIL] has illness in [REMOVED], a town",
        "in [REMOVED] [EMAIL] has illness [REMOVED]",
        "[NAME] has a har*",
        "[NAME] in a har*",
        *texts[4:],
    ]
    assert rows_by_id[0].spans == [
        ("email", 0, 15),
        ("generalized", 20, 27),
        ("removed", 31, 38),
    ]


def test_term_unique_to_one_document_discloses_its_entity(spark):
    texts = [
        *["ask Quillby at 10.0.0.1"] * 2,
        "ask Xerosis",
        *["ask at the quiz"] * 600,
    ]
    rows_by_id = collect_by_doc_id(Sanitizer(make_docs_df(spark, texts)).sanitized())
    assert [rows_by_id[i].sanitized for i in range(3)] == [
        *["ask qui* at [IP]"] * 2,
        texts[2],
    ]


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_shared_term_discloses_entity_after_single_cooccurrence(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    # A term in four documents discloses exactly 8 of the entity's 10 bits; a term in five discloses fewer.
    texts = ["ask Quillby harbour at 10.0.0.1", *["Quillby harbour"] * 3, "harbour"]
    texts += ["ask at the quiz"] * (1024 - len(texts))
    rows_by_id = collect_by_doc_id(Sanitizer(make_docs_df(spark, texts)).sanitized())
    assert [rows_by_id[i].sanitized for i in range(1024)] == [
        "ask qui* harbour at [IP]",
        *texts[1:],
    ]
    assert rows_by_id[0].spans == [("generalized", 4, 11), ("ip", 23, 31)]


@pytest.mark.parametrize("copies", [1, 200])
def test_sanitizes_text_that_makes_up_a_third_of_corpus(spark, copies):
    clean_texts = ["ask at the quiz"] * 2 * copies
    texts = ["ask Quillby at 10.0.0.1"] * copies + clean_texts
    rows_by_id = collect_by_doc_id(Sanitizer(make_docs_df(spark, texts)).sanitized())
    assert [rows_by_id[i].sanitized for i in range(len(texts))] == [
        "ask qui* at [IP]"
    ] * copies + clean_texts


def test_sanitizes_edge_case_rows_and_preserves_columns(spark):
    overlapping_pii = "😀 +4111 1111 1111 116 ok"
    rows = [
        *EDGE_CASE_TEXTS,
        (None, overlapping_pii),
        (None, overlapping_pii),
        "x " * 50_000 + "10.0.0.1",
    ]
    conflicting_cols = {
        name: lit(7) for name in ("spans", "found", "digest", "risky", "term", "copies")
    }
    docs_df = make_docs_df(spark, rows).withColumns(conflicting_cols)
    actual = Sanitizer(docs_df).sanitized().collect()
    expected = [text or "" for text in EDGE_CASE_TEXTS]
    expected += ["😀 [PHONE] [REMOVED]"] * 2 + ["[REMOVED] " * 50_000 + "[IP]"]
    assert sorted(row.sanitized for row in actual) == sorted(expected)
    assert {
        (row.found, row.digest, row.risky, row.term, row.copies) for row in actual
    } == {(7,) * 5}
    expected_spans = [("phone", 2, 21), ("card", 3, 21), ("removed", 22, 24)]
    assert expected_spans in [row.spans for row in actual]
    assert Sanitizer(make_docs_df(spark, [])).sanitized().collect() == []


def test_cooccurrences_of_duplicated_email_list_are_computed_once(spark):
    email_list = " ".join(f"name{i} box{i}@example.org" for i in range(5_000))
    sanitizer = Sanitizer(
        make_docs_df(spark, [email_list, email_list + " again", *["a name"] * 50])
    )
    rows_by_id = collect_by_doc_id(sanitizer.sanitized())
    assert rows_by_id[0].sanitized == " ".join(["nam* [EMAIL]"] * 5_000)
    assert sanitizer._meetings.count() < 11_000


def test_sample_corpus_disclosures_match_brute_force(spark, sample_dir):
    texts = list(pd.read_parquet(f"{sample_dir}/documents.parquet").text)
    texts += [text[: len(text) * 3 // 4] for text in texts[::4]]
    expected = reference_disclosures(texts, DisclosurePolicy())
    actual = Sanitizer(make_docs_df(spark, texts)).disclosures().collect()
    assert {row[:2]: row.disclosed for row in actual} == pytest.approx(expected)
    assert (
        0
        < sum(row.disclosed < row.information for row in actual)
        < len(actual)
        == len(expected)
    )


def test_redacts_sample_corpus_pii_and_leaves_clean_documents_unchanged(
    spark, sample_dir
):
    rows_by_id = collect_by_doc_id(queries.personal_data_spans(spark, sample_dir))
    docs_pdf = pd.read_parquet(f"{sample_dir}/documents.parquet")
    for doc_id, text in zip(docs_pdf.doc_id, docs_pdf.text):
        row, spans = rows_by_id[doc_id], reference_pii_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PII_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not reference_pii_spans(row.sanitized) and (
            spans or row.sanitized == text
        )
