"""Tests for HTML block parsing, LSTM gradients and text extraction from unseen synthetic pages."""

import html
import re

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import get_physical_plan, random_text
from waferlytics.llm import queries
from waferlytics.llm.html_blocks import parse_page
from waferlytics.llm.lstm import BiLstm
from waferlytics.llm.main_text import extract_main_text, train_block_labeller
from waferlytics.llm.page_examples import generate_synthetic_page

PARAGRAPHS = [random_text(size, size).capitalize() + "." for size in (70, 4, 120, 45)]
ARTICLE_HTML = "<h1>The title</h1>" + "".join(
    f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS
)
NAV_LINKS_HTML = "".join(
    f'<a href="/{name}">{name}</a> ' for name in ("World", "Sport", "Weather")
)
BOILERPLATE_TEXT = random_text(50, "chatter") + "."

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><article><p>{BOILERPLATE_TEXT}</p></article></section></main>
        <aside><p>{BOILERPLATE_TEXT}</p></aside><footer>Small print</footer>""",
    "named": f"""<div class="cookieBar">This site stores cookies.</div><div id="menu">{NAV_LINKS_HTML}</div>
        <div class="post-body">{ARTICLE_HTML}<div class="promo">{BOILERPLATE_TEXT}</div></div>
        <div class="comment"><p>{BOILERPLATE_TEXT}</p></div><form>Join our list<input></form>""",
    "anonymous": f"""<div class="x1">{NAV_LINKS_HTML}</div><div class="x2"><div class="x3">{ARTICLE_HTML}</div>
        <div class="x4"><h3>Views</h3><div><b>kalo</b><p>{BOILERPLATE_TEXT}</p></div></div></div>
        <div class="x5">&copy; Some site</div>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>&copy; Some site {NAV_LINKS_HTML}</table>",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def labeller(spark):
    return train_block_labeller(spark.createDataFrame([], "html string"))


def test_parse_page_decodes_entities_and_strips_markup():
    page = parse_page(
        """<title>No</title><style>p{}</style><script>var t="</p>";</script><!-- no -->
        <p><b>A&amp;B</b>s \n &#233;<br>c<p>1 &lt; 2<ul><li>x<li><a href="/">y</a></ul>end"""
    )
    assert [block.text for block in page.blocks] == [
        "A&Bs é c",
        "1 < 2",
        "x",
        "y",
        "end",
    ]
    assert [page.elements[block.element].depth for block in page.blocks] == [
        1,
        1,
        2,
        2,
        0,
    ]
    assert [block.link_chars for block in page.blocks] == [0, 0, 0, 1, 0]


@given(
    st.lists(
        st.sampled_from([*"<>/!-[]&#;=\"' \0a1", "<p>", "</div>", "<![", "<script>"])
    )
)
def test_parses_arbitrary_markup(parts):
    assert all(block.text.strip() for block in parse_page("".join(parts)).blocks)


def test_decodes_numeric_character_references_of_any_length():
    page = parse_page(f"<p>&#{'0' * 5000}65; &#{'9' * 5000};")
    assert page.blocks[0].text == "A \N{REPLACEMENT CHARACTER}"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    lengths = [3, 0, 5, 1]
    network = BiLstm(4, 3, rng)
    network.weights = {
        name: rng.normal(size=w.shape) for name, w in network.weights.items()
    }
    vectors = rng.normal(size=(9, 4))
    labels = rng.integers(2, size=9)

    def loss():
        return -np.log(
            np.abs(1 - labels - network.probabilities([vectors], lengths))
        ).mean()

    for name, gradient in network.gradients(vectors, lengths, labels).items():
        for index in np.ndindex(gradient.shape):
            base_loss = loss()
            network.weights[name][index] += 1e-7
            assert (loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_context_is_bidirectional_and_does_not_leak_across_sequences():
    rng = np.random.default_rng(1)
    network = BiLstm(4, 8, rng)
    vectors = rng.normal(size=(8, 4))
    perturbed = vectors.copy()
    perturbed[2] += 3
    before, after = (
        network.probabilities([inputs], [5, 3]) for inputs in (vectors, perturbed)
    )
    assert list(before != after) == [True] * 5 + [False] * 3


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(labeller, layout):
    assert labeller.main_texts([LAYOUTS[layout]]) == [
        " ".join(["The title", *PARAGRAPHS])
    ]


def test_block_label_accuracy_on_held_out_layouts(labeller):
    examples = [generate_synthetic_page(PARAGRAPHS, seed) for seed in range(300)]
    probs = np.concatenate(
        labeller.probabilities([example.page for example in examples])
    )
    assert (
        np.mean(
            (probs >= 0.5) == np.concatenate([example.is_main for example in examples])
        )
        > 0.97
    )


def test_extracts_edge_case_pages_without_truncation(spark, labeller):
    long_page = (
        "<article><h1>T</h1>"
        + "<p>Some more words here.</p>" * 9000
        + "</article><footer>No"
    )
    nested_page = "<div>" * 20_000 + f"<article>{ARTICLE_HTML}"
    pages = [
        None,
        "",
        "<script>x</script>",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        long_page,
        nested_page,
        nested_page,
    ]
    pages_df = spark.createDataFrame([(page,) for page in pages], "html string")
    result = extract_main_text(pages_df.withColumn("text", lit(1)), labeller)
    assert "Exchange" not in get_physical_plan(result)
    article_text = " ".join(["The title", *PARAGRAPHS])
    expected = [
        "",
        "",
        "",
        "",
        "T" + " Some more words here." * 9000,
        article_text,
        article_text,
    ]
    assert [row.text for row in result.collect()] == expected
    assert extract_main_text(pages_df.limit(0), labeller).collect() == []


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    actual = queries.page_main_texts(spark, sample_dir).toPandas().set_index("page_id")
    pages = pd.read_parquet(f"{sample_dir}/pages.parquet").set_index("page_id")
    articles = pages.html.str.extract("(?s)<article>(.*)</article>")[0]
    texts = articles.map(
        lambda inner_html: html.unescape(re.sub("<.*?>", " ", inner_html))
    )
    expected = texts.str.split().str.join(" ")
    assert actual.text.to_dict() == expected.to_dict()
    assert actual.n_chars.to_dict() == expected.str.len().to_dict()
