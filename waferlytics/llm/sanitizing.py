"""Information-theoretic sanitisation of personal data, based on Sánchez and Batet (2016).

Masking an entity is not enough if it can be inferred from its context. An entity ``c`` has an
information content of IC(c) = -log p(c) bits, of which a term ``t`` discloses
PMI(c; t) = log p(c, t) / (p(c) p(t)). Probabilities are document frequencies over the whole corpus.
In a document that mentions ``c``, a term with PMI(c; t) >= IC(c) / alpha is generalised, or removed
if its generalisation also reaches the threshold. Documents that mention no entity are unchanged.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    log2,
    struct,
    xxhash64,
)

from waferlytics.functions.values import unique_column_name
from waferlytics.llm.batches import map_batches, objects, with_arrow_columns
from waferlytics.llm.frames import materialize_as_parquet, text_or_empty
from waferlytics.llm.personal_data import Span, normalize_entity, find_personal_data
from waferlytics.operators.joins import join_lookup
from waferlytics.session import register_pickle_by_value
from waferlytics.sources.scratch import materialize

register_pickle_by_value(__name__)

# A task flushes its partial counts once it has accumulated this many distinct terms.
COUNTED_TERMS = 200_000

_TERM_PATTERN = re.compile(r"\w+")
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_TOLERANCE_BITS = 1e-9


@dataclass(frozen=True, eq=False)
class DisclosurePolicy:
    """Defines the protected entities and the disclosure threshold for terms.

    With ``alpha`` = 1, only terms that fully disclose an entity are redacted; larger values redact
    more. The threshold applies regardless of corpus size or duplicate count, so in a tiny corpus
    most words are rare enough to reach it. An entity mentioned in every document has no information
    to disclose. ``protected`` lists additional names or phrases to treat as entities. ``broader``
    maps lower-case terms to their generalisations; any other term is generalised to its first
    ``stem`` characters followed by ``*``.
    """

    alpha: float = 1.25
    protected: Sequence[str] = ()
    broader: Mapping[str, str] = field(default_factory=dict)
    stem: int = 3

    def __post_init__(self):
        if self.alpha < 1 or not all(name.strip() for name in self.protected):
            raise ValueError(
                "alpha must be at least 1, and no protected name may be blank"
            )

    @cached_property
    def _names(self) -> re.Pattern:
        longest_first = sorted(self.protected, key=len, reverse=True)
        alternation = "|".join(
            r"\s+".join(map(re.escape, name.split())) for name in longest_first
        )
        return re.compile(rf"(?<!\w)(?:{alternation})(?!\w)", re.IGNORECASE)

    def mentions(self, text: str) -> list[Span]:
        """Return the spans of all protected entities in the text, sorted by start."""
        spans = find_personal_data(text)
        if self.protected:
            spans += [
                Span("name", *match.span()) for match in self._names.finditer(text)
            ]
        return sorted(spans, key=lambda span: span.start)

    def generalize(self, term: str) -> str:
        """Return the more general replacement for a term."""
        return self.broader.get(term) or term[: self.stem] + "*"

    def terms(self, text: str, mentions: Sequence[Span]) -> set[str]:
        """Return the lower-cased words outside the mentions, plus their generalisations."""
        words = {
            word.lower()
            for word in set(_TERM_PATTERN.findall(_mask_spans(text, mentions)))
        }
        return words.union(map(self.generalize, words))

    def sanitize(self, text: str, risky_terms: set[str]) -> tuple[list[Span], str]:
        """Return the redacted spans, sorted by start, and the sanitised text."""
        mentions = self.mentions(text)
        edits = [(span, f"[{span.kind.upper()}]") for span in mentions]
        for match in (
            _TERM_PATTERN.finditer(_mask_spans(text, mentions)) if risky_terms else ()
        ):
            if match[0].lower() in risky_terms:
                generalized = self.generalize(match[0].lower())
                if generalized in risky_terms:
                    edits.append((Span("removed", *match.span()), "[REMOVED]"))
                else:
                    edits.append((Span("generalized", *match.span()), generalized))
        edits.sort(key=lambda edit: edit[0].start)
        parts, cursor = [], 0
        for span, replacement in edits:
            if span.start >= cursor:
                parts += [text[cursor : span.start], replacement]
            cursor = max(cursor, span.end)
        return [span for span, _ in edits], "".join(parts) + text[cursor:]


class Sanitizer:
    """Measures the disclosure risk of the terms in a corpus and sanitises its documents.

    Only documents that mention an entity are materialised or shuffled; the rest only contribute to
    term counts, which are pre-aggregated in each task. Duplicates count towards every probability
    but are processed as a single text.
    """

    def __init__(
        self,
        docs: DataFrame,
        policy: DisclosurePolicy = DisclosurePolicy(),
        text: str = "text",
    ):
        self._docs = docs
        self._policy = policy
        self._text = text_or_empty(text)
        self._found = unique_column_name(docs, "found")

    def disclosures(self) -> DataFrame:
        """Return ``(entity, term, information, disclosed)``, in bits, for every risky term."""
        entities = self._mentions.select("entity", "company", "with_entity").distinct()
        return entities.join(self._disclosing, "company").select(
            "entity", "term", self._information.alias("information"), "disclosed"
        )

    def sanitized(self) -> DataFrame:
        """Return the documents with ``spans`` (kind, start, end) and ``sanitized`` columns added.

        Null and empty texts produce no spans and an empty string. Texts are never truncated, and
        duplicate rows are preserved and get identical results. A term exactly at the threshold is
        redacted, and overlapping spans collapse to the first span's placeholder. Existing columns
        with either output name are overwritten. No id column is required, and empty input produces
        empty output.
        """
        policy = self._policy
        digest_col = unique_column_name(self._docs, "digest")
        risky_col = unique_column_name(self._docs, "risky")
        multi_text = self._disclosing.filter("shared")
        single_text = self._disclosing.filter("NOT shared")
        risky_terms = (
            join_lookup(
                self._meetings.filter("shared"),
                multi_text,
                ["company", "term"],
                "left_semi",
            )
            .select("digest", "term")
            .union(single_text.select("company", "term"))
            .groupBy(col("digest").alias(digest_col))
            .agg(collect_set("term").alias(risky_col))
        )
        docs_with_entities = self._exposed.withColumn(digest_col, xxhash64(self._text))

        def sanitize_batch(texts: pa.Array, term_lists: pa.Array) -> Iterable:
            risky_sets = (set(terms or ()) for terms in term_lists.to_pylist())
            return list(zip(*map(policy.sanitize, objects(texts), risky_sets)))

        sanitized_docs = with_arrow_columns(
            join_lookup(docs_with_entities, risky_terms, [digest_col], "left"),
            [self._text, col(risky_col)],
            sanitize_batch,
            f"spans {_SPANS_TYPE}, sanitized string",
        )
        unchanged_docs = self._marked.filter(~col(self._found)).withColumns(
            {"spans": array().cast(_SPANS_TYPE), "sanitized": self._text}
        )
        return unchanged_docs.unionByName(
            sanitized_docs.drop(digest_col, risky_col)
        ).drop(self._found)

    @cached_property
    def _marked(self) -> DataFrame:
        policy = self._policy
        return with_arrow_columns(
            self._docs,
            [self._text],
            lambda texts: [[bool(policy.mentions(text)) for text in objects(texts)]],
            f"{self._found} boolean",
        )

    @cached_property
    def _exposed(self) -> DataFrame:
        """The documents that mention at least one entity."""
        return materialize(self._marked.filter(self._found))

    @cached_property
    def _texts(self) -> DataFrame:
        """Deduplicated texts that mention an entity, with ``digest``, ``copies`` and ``entities``."""
        policy = self._policy

        def extract_entities(texts: pa.Array) -> Iterable:
            text_mentions = ((text, policy.mentions(text)) for text in objects(texts))
            return [
                [
                    list({normalize_entity(span, text) for span in spans})
                    for text, spans in text_mentions
                ]
            ]

        distinct_texts = self._exposed.groupBy(self._text.alias("text")).agg(
            count("*").alias("copies")
        )
        with_entities = with_arrow_columns(
            distinct_texts, [col("text")], extract_entities, "entities array<string>"
        )
        return materialize_as_parquet(
            with_entities.withColumn("digest", xxhash64("text"))
        )[0]

    @cached_property
    def _mentions(self) -> DataFrame:
        """One row per distinct text and entity, with the entity's group id in ``company``.

        Entities that occur in exactly the same texts form a group. Each group is scored once, so a
        duplicated list of addresses costs no more than a single address. ``shared`` flags groups
        that span multiple texts; any other group's id equals the digest of its only text.
        """
        mentions = self._texts.select(
            "digest", "copies", explode("entities").alias("entity")
        )
        entities = mentions.groupBy("entity").agg(
            bit_xor("digest").alias("company"),
            F.sum("copies").alias("with_entity"),
            (count("*") > 1).alias("shared"),
        )
        return join_lookup(mentions, entities, ["entity"])

    @cached_property
    def _meetings(self) -> DataFrame:
        """Co-occurrences: one row per distinct text, entity group (``company``) and term."""
        policy = self._policy
        groups_per_text = self._mentions.groupBy("digest").agg(
            collect_set(struct("company", "with_entity", "shared")).alias("companies")
        )

        def extract_terms(texts: pa.Array) -> Iterable:
            return [
                [
                    list(policy.terms(text, policy.mentions(text)))
                    for text in objects(texts)
                ]
            ]

        with_groups = join_lookup(
            self._texts.drop("entities"), groups_per_text, ["digest"]
        )
        with_terms = with_arrow_columns(
            with_groups, [col("text")], extract_terms, "terms array<string>"
        )
        per_text = materialize_as_parquet(with_terms.drop("text"))[0]
        per_group = per_text.select("digest", "copies", "terms", inline("companies"))
        return per_group.withColumn("term", explode("terms")).drop("terms")

    @cached_property
    def _frequencies(self) -> DataFrame:
        """Document frequency of each term. Terms that occur in only one document are omitted."""
        partial_counts = map_batches(
            self._docs.select(self._text.alias("text")),
            partial(_count_document_frequencies, self._policy),
            "term string, documents long",
        )
        frequencies = partial_counts.groupBy("term").agg(
            F.sum("documents").alias("with_term")
        )
        return materialize_as_parquet(frequencies.filter("with_term > 1"))[0]

    @cached_property
    def _information(self) -> Column:
        return log2(self._docs.count() / col("with_entity"))

    @cached_property
    def _disclosing(self) -> DataFrame:
        """``(company, shared, term, disclosed)`` for every term whose PMI reaches the threshold."""
        key_cols = ("company", "shared", "with_entity", "term")
        multi_text = (
            self._meetings.filter("shared").groupBy(*key_cols).agg(F.sum("copies"))
        )
        # A single-text group already has one row per term, so it needs no aggregation.
        single_text = self._meetings.filter("NOT shared").select(*key_cols, "copies")
        cooccurrence_counts = multi_text.union(single_text).toDF(*key_cols, "with_both")
        doc_frequency = coalesce("with_term", lit(1))
        pmi = self._information + log2(col("with_both") / doc_frequency)
        return materialize_as_parquet(
            cooccurrence_counts.join(self._frequencies, "term", "left")
            .filter(pmi >= self._information / self._policy.alpha - _TOLERANCE_BITS)
            .filter(pmi > _TOLERANCE_BITS)
            .select("company", "shared", "term", pmi.alias("disclosed"))
        )[0]


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Overwrite the spans with spaces. Spans must be sorted by start and may overlap."""
    parts, cursor = [], 0
    for span in spans:
        if span.end > cursor:
            parts += [
                text[cursor : span.start],
                " " * (span.end - max(cursor, span.start)),
            ]
            cursor = span.end
    return "".join(parts) + text[cursor:]


def _count_document_frequencies(
    policy: DisclosurePolicy, batches: Iterable[pa.RecordBatch]
) -> Iterator:
    """Yield partial document frequencies for the terms in one partition."""
    counts = Counter()
    for batch in batches:
        for text in objects(batch["text"]):
            counts.update(policy.terms(text, policy.mentions(text)))
        if len(counts) >= COUNTED_TERMS:
            yield list(counts), list(counts.values())
            counts = Counter()
    yield list(counts), list(counts.values())
