"""Main text extraction from web pages using a recurrent block labeller.

Following Leonhardt, Anand and Khosla (2020), a page is represented as a sequence of leaf blocks,
each encoded as a vector of its tag path and words. A bidirectional LSTM classifies each block using
the whole page as context. Training uses a bounded sample; inference is one pass with no shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from waferlytics.llm.batches import objects, with_arrow_columns
from waferlytics.llm.block_vectors import WORD_BUCKETS, BlockVectors
from waferlytics.llm.frames import bounded_sample, text_or_empty
from waferlytics.llm.html_blocks import Page, parse_page
from waferlytics.llm.lstm import BiLstm
from waferlytics.llm.page_examples import (
    LabelledPage,
    label_by_markup,
    generate_synthetic_page,
)
from waferlytics.session import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class LabellerSettings:
    """Sampling limits and hyperparameters for training the block labeller.

    Training samples at most ``sample_pages`` pages of up to ``sample_page_bytes`` each, and adds
    ``rearranged_pages`` synthetic pages built from their main text. These limits don't apply to
    extraction.
    """

    sample_pages: int = 200
    sample_page_bytes: int = 300_000
    rearranged_pages: int = 3000
    path_tokens: int = 256
    width: int = 32
    steps: int = 700
    batch_pages: int = 24
    learning_rate: float = 0.01
    word_dropout: float = 0.4
    seed: int = 0


@dataclass(frozen=True)
class BlockLabeller:
    """A trained network and the vectorizer that encodes its input."""

    vectors: BlockVectors
    network: BiLstm

    def probabilities(self, pages: Sequence[Page]) -> list[np.ndarray]:
        """Return the probability that each block is main text, as one array per page."""
        lengths = [len(page.blocks) for page in pages]
        probs = self.network.probabilities(self.vectors.of(pages), lengths)
        return np.split(probs, np.cumsum(lengths)[:-1])

    def main_texts(self, htmls: Iterable[str]) -> list[str]:
        """Return each page's main text blocks, joined by single spaces."""
        pages = [parse_page(html) for html in htmls]
        return [
            " ".join(block.text for block in compress(page.blocks, probs >= 0.5))
            for page, probs in zip(pages, self.probabilities(pages))
        ]


def train_block_labeller(
    pages: DataFrame,
    settings: LabellerSettings = LabellerSettings(),
    html_col: str = "html",
) -> BlockLabeller:
    """Train a labeller on sampled pages whose markup identifies the article, plus synthetic pages.

    The sample depends only on page contents. If no page has such markup, as in an empty table, the
    synthetic pages are filled with random words. For hand-labelled pages, use ``fit_labeller``.
    """
    eligible_df = pages.select(text_or_empty(html_col).alias("html")).filter(
        octet_length("html").between(1, settings.sample_page_bytes)
    )
    sample = bounded_sample(
        eligible_df, pages.count(), col("html"), settings.sample_pages
    )
    labelled_pages = (
        label_by_markup(parse_page(row.html)) for row in dict.fromkeys(sample)
    )
    examples = [example for example in labelled_pages if any(example.is_main)]
    main_texts = [
        block.text
        for page, is_main in examples
        for block in compress(page.blocks, is_main)
    ]
    seeds = np.random.default_rng(settings.seed).integers(
        1 << 62, size=settings.rearranged_pages
    )
    return fit_labeller(
        examples + [generate_synthetic_page(main_texts, int(seed)) for seed in seeds],
        settings,
    )


def fit_labeller(
    examples: Sequence[LabelledPage], settings: LabellerSettings
) -> BlockLabeller:
    """Fit a labeller on labelled pages. Each page must have at least one block."""
    rng = np.random.default_rng(settings.seed)
    vectorizer = BlockVectors.fit(
        (example.page for example in examples), settings.path_tokens
    )
    network = BiLstm(vectorizer.width, settings.width, rng)
    batches = _generate_training_batches(examples, vectorizer, settings, rng)
    network.train(batches, settings.steps, settings.learning_rate)
    return BlockLabeller(vectorizer, network)


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column of the blocks with main text probability >= 0.5, in page order.

    Null pages, empty pages and pages without main text produce an empty string. Pages are never
    truncated by length or depth, malformed HTML is tolerated, and duplicate rows are preserved. An
    existing ``text`` column is replaced, and empty input produces empty output.
    """
    return with_arrow_columns(
        pages,
        [text_or_empty(html_col)],
        lambda htmls: [labeller.main_texts(objects(htmls))],
        "text string",
    )


def _generate_training_batches(
    examples: Sequence[LabelledPage],
    vectorizer: BlockVectors,
    settings: LabellerSettings,
    rng: np.random.Generator,
) -> Iterator[tuple]:
    """Yield batches of randomly sampled pages indefinitely, applying word dropout per block."""
    inputs = [
        np.concatenate(list(vectorizer.of([example.page])), dtype=np.float16)
        for example in examples
    ]
    while True:
        indices = rng.integers(len(examples), size=settings.batch_pages)
        batch = np.concatenate([inputs[i] for i in indices], dtype=np.float32)
        batch[rng.random(len(batch)) < settings.word_dropout, :WORD_BUCKETS] = 0
        labels = np.concatenate(
            [examples[i].is_main for i in indices], dtype=np.float32
        )
        yield batch, [len(inputs[i]) for i in indices], labels
