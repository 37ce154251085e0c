"""Generate training pages for the block classifier without manual labelling.

Pages that wrap their article in ``<article>`` or ``<main>`` are labelled from their markup. A model
trained only on those would overfit to the tags, so their text is also inserted into random layouts
with descriptive, generic or no class names, where every block's label is known.
"""

import random
import string
from collections.abc import Callable, Sequence
from html import escape
from typing import NamedTuple

from waferlytics.llm.html_blocks import Page, parse_page

# Maps each page region to its HTML5 tags and its common class or id names.
_REGIONS = {
    "article": (
        "article article main",
        "article post entry story content text body prose",
    ),
    "header": ("header", "header masthead topbar top head branding logo"),
    "menu": (
        "nav",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar",
    ),
    "notice": (
        "div dialog",
        "cookie cookies consent notice alert banner gdpr popup modal hidden",
    ),
    "advert": (
        "div aside",
        "ad ads advert advertisement adsense sponsor sponsored promo banner",
    ),
    "sharing": (
        "div aside footer",
        "share sharing social tags related recommended more",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside widget rail related popular trending complementary",
    ),
    "comments": (
        "section div",
        "comments comment replies reply responses discussion thread",
    ),
    "form": ("form", "newsletter subscribe signup search login form"),
    "footer": ("footer", "footer foot bottom copyright legal colophon contentinfo"),
}
_NEUTRAL_NAMES = tuple(
    "container wrapper wrap row col inner page site box block item main content".split()
)
_BOILERPLATE_TOKENS = {"nav", "aside", "footer", "form", "dialog", "button"} | {
    f".{name}"
    for region, (_, names) in _REGIONS.items()
    if region not in ("article", "header")
    for name in names.split()
}

# Typical boilerplate text for each region.
_STOCK_PHRASES = {
    "menu": [
        "Home",
        "About us",
        "Contact",
        "News",
        "Log in",
        "Skip to content",
        "Next page",
    ],
    "notice": [
        "We use cookies to improve your experience.",
        "Please enable JavaScript.",
        "Accept",
    ],
    "advert": ["Advertisement", "Sponsored", "Buy now and save 50%!"],
    "sharing": ["Share this article", "Read more", "Tags:", "You may also like"],
    "sidebar": ["Related articles", "Most read", "Recent posts", "Categories"],
    "comments": ["Comments", "3 comments", "Leave a reply", "Reply"],
    "form": [
        "Subscribe to our newsletter",
        "Your email",
        "Search",
        "Sign up",
        "Submit",
    ],
    "footer": ["© All rights reserved.", "Privacy policy", "Terms of use", "Copyright"],
}

# Unicode private-use character prefixed to every main text block during layout generation.
_MAIN_TEXT_MARKER = chr(0xE000)


class LabelledPage(NamedTuple):
    """A page with one label per block, indicating whether the block is main text."""

    page: Page
    is_main: Sequence[bool]


def label_by_markup(page: Page) -> LabelledPage:
    """Label blocks as main text if they are inside the article and outside boilerplate regions."""
    content_tag = (
        "article"
        if any(element.tag == "article" for element in page.elements)
        else "main"
    )
    in_content = [False] * len(page.elements)
    in_boilerplate = [False] * len(page.elements)
    for index, (tag, names, parent, _) in enumerate(page.elements):
        in_content[index] = in_content[parent] or tag == content_tag
        in_boilerplate[index] = in_boilerplate[
            parent
        ] or not _BOILERPLATE_TOKENS.isdisjoint((tag, *names))
    return LabelledPage(
        page,
        [
            in_content[block.element] > in_boilerplate[block.element]
            for block in page.blocks
        ],
    )


def generate_synthetic_page(prose: Sequence[str], seed: int) -> LabelledPage:
    """Generate a labelled random layout, sampling article and boilerplate text from ``prose``."""
    page = parse_page(_LayoutGenerator(prose, random.Random(seed)).page())
    is_main = [block.text.startswith(_MAIN_TEXT_MARKER) for block in page.blocks]
    page.blocks = [
        block._replace(text=block.text.lstrip(_MAIN_TEXT_MARKER) or ".")
        for block in page.blocks
    ]
    return LabelledPage(page, is_main)


def _strip_first_start_tag(html: str) -> str:
    """Remove a leading ``<div>`` start tag so that a table cell contains the region directly."""
    return html.partition(">")[2] if html.startswith("<div") else html


class _LayoutGenerator:
    """Generates HTML with random per-site rates of HTML5 tags, descriptive names and boilerplate."""

    def __init__(self, prose: Sequence[str], rng: random.Random):
        self._prose, self._chance = prose, rng
        self._semantic = rng.choice([0, 0, 0.6, 1])
        self._named = rng.choice([0, 0.7, 1, 1])
        self._clutter = rng.choice([0, 0.3, 0.5, 0.7, 0.7, 0.9, 1, 1])
        self._paragraph_tag = rng.choice(["p"] * 5 + ["div"])

    def page(self) -> str:
        top = self._some(self._header, self._menu, self._notice, self._advert)
        after_article = self._some(
            self._sharing, self._comments, self._form, self._advert
        )
        columns = [
            self._wrapped(self._article() + after_article),
            self._some(self._sidebar),
        ]
        self._chance.shuffle(columns)
        bottom = self._some(self._footer, rate=1.3) + self._some(
            self._notice, rate=0.25
        )
        if self._flip(0.1):
            columns = [
                self._wrapped(cell) if self._flip(0.5) else _strip_first_start_tag(cell)
                for cell in columns
            ]
            rows = (
                [top],
                columns,
                [_strip_first_start_tag(self._some(self._footer, rate=1.3))],
            )
            return "<table>" + "".join(
                "<tr><td>" + "</td><td>".join(row) + "</tr>" for row in rows
            )
        page = self._wrapped(top + self._wrapped("".join(columns)) + bottom)
        # Some sites wrap everything in a form, or in a class such as "has-sidebar".
        if self._flip(0.08):
            region = self._chance.choice(list(_REGIONS))
            tag = "form" if region == "form" else "div"
            page = f"<{tag}{self._attributes(region, True)}>{page}"
        return page

    def _article(self) -> str:
        title = self._main(self._chance.choice(["h1"] * 5 + ["h2"]), self._words(12))
        if self._flip(0.15):
            title = self._region("header", title, anonymous=False)
        part_count = self._chance.choice([1, 1, 2, 3, 4, 6, 9, 14, 30])
        body = "".join(self._article_part() for _ in range(part_count - 1))
        body = self._main(self._paragraph_tag, self._paragraph()) + body
        if self._flip(0.3):
            body = f"<div{self._attributes('article', self._flip(self._named))}>{body}</div>"
        content = title * self._flip(0.85) + body
        if not self._clutter and self._flip(0.5):
            return content if self._flip(0.7) else _MAIN_TEXT_MARKER + self._paragraph()
        boilerplate_builders = (self._sharing, self._comments, self._form)
        content += "".join(
            build(False)
            for build in boilerplate_builders
            if self._flip(0.15 * self._clutter)
        )
        return self._region("article", content)

    def _article_part(self) -> str:
        def build_items(tag: str, max_words: int) -> str:
            return self._repeated(lambda: self._main(tag, self._words(max_words)), 5)

        builder_weights = {
            lambda: self._main(self._paragraph_tag, self._paragraph()): 30,
            lambda: self._main(self._chance.choice(["h2", "h3"]), self._words(8)): 3,
            lambda: "<{0}>{1}</{0}>".format(
                self._chance.choice(["ul", "ol"]), build_items("li", 20)
            ): 2,
            lambda: f"<blockquote>{self._main('p', self._paragraph())}</blockquote>": 1,
            lambda: self._main(
                self._chance.choice(["pre", "blockquote"]), self._paragraph()
            ): 1,
            lambda: f"<table><tr>{build_items('td', 4)}</tr><tr>{build_items('td', 4)}</tr></table>": 0.7,
            lambda: f"<figure>{self._main('figcaption', self._words(12))}</figure>": 0.5,
            lambda: f"<section>{self._main('h2', self._words(6))}{build_items('p', 90)}</section>": 1,
            lambda: self._advert(False): 2 * self._clutter,
            lambda: self._sharing(False): self._clutter,
        }
        return self._chance.choices(
            list(builder_weights), list(builder_weights.values())
        )[0]()

    def _header(self) -> str:
        site_name = self._leaf(
            ["h1", "div", "p"], self._link(3) if self._flip(0.5) else self._words(3)
        )
        tagline = self._leaf(["p", "div"], self._words(10)) * self._flip(0.4)
        return self._region("header", site_name + tagline + self._some(self._menu))

    def _menu(self) -> str:
        return self._region("menu", self._links("menu", 2))

    def _notice(self) -> str:
        button = self._leaf(["button", "a"], self._phrase("notice", 2)) * self._flip(
            0.6
        )
        message = self._leaf(["p", "span"], self._phrase("notice", 40))
        return self._region("notice", message + button)

    def _advert(self, anonymous: bool = True) -> str:
        ad_text = self._link(15) if self._flip(0.4) else self._phrase("advert", 40)
        return self._region(
            "advert", self._leaf(["p", "span", "span"], ad_text), anonymous
        )

    def _sharing(self, anonymous: bool = True) -> str:
        return self._region(
            "sharing", self._heading("sharing") + self._links("menu", 9), anonymous
        )

    def _sidebar(self) -> str:
        def build_widget() -> str:
            teaser = self._leaf(["p", "div"], self._words(60)) * self._flip(0.5)
            links = self._links("sidebar", 8) if not teaser or self._flip(0.5) else ""
            return self._wrapped(self._heading("sidebar") + links + teaser)

        return self._region("sidebar", self._repeated(build_widget, 3))

    def _comments(self, anonymous: bool = True) -> str:
        tag = self._chance.choice(["div", "div", "li", "article"])
        attributes = self._attributes("comments", self._flip(self._named))
        has_author, has_author_link, has_reply_link = (
            self._flip(p) for p in (0.8, 0.4, 0.3)
        )

        def build_comment() -> str:
            name = self._link(2) if has_author_link else self._words(4)
            author = self._leaf(["div", "p", "b", "h4"], name)
            reply = '<a href="#">Reply</a>' * has_reply_link
            return f"<{tag}{attributes}>{author * has_author}<p>{self._words(120)}</p>{reply}</{tag}>"

        thread = self._repeated(build_comment, 7)
        thread = f"<ol>{thread}</ol>" if tag == "li" else thread
        return self._region("comments", self._heading("comments") + thread, anonymous)

    def _form(self, anonymous: bool = True) -> str:
        prompt = self._leaf(["label", "p", "h3"], self._phrase("form", 25))
        fields = f"{prompt}<input><button>{self._phrase('form', 2)}</button>"
        form = f"<form>{fields}</form>" if self._flip(0.7) else fields
        return self._region("form", form, anonymous)

    def _footer(self) -> str:
        copyright_text = "© " * self._flip(0.6) + self._words(
            self._chance.choice([5, 30])
        )
        parts = [
            self._links("footer", 3) * self._flip(0.5),
            self._leaf(["p", "span"], copyright_text),
        ]
        return self._region("footer", " ".join(self._chance.sample(parts, 2)))

    def _region(self, region: str, content: str, anonymous: bool = True) -> str:
        """Wrap ``content``. If ``anonymous`` is false, the tag or class must identify the region."""
        tags = (
            _REGIONS[region][0] if self._flip(self._semantic) else "div div div section"
        )
        tag = self._chance.choice(tags.split())
        requires_name = not anonymous and tag in ("div", "section")
        is_named = requires_name or self._flip(
            self._named * (1 if tag in ("div", "section") else 0.4)
        )
        return f"<{tag}{self._attributes(region, is_named)}>{content}</{tag}>"

    def _attributes(self, region: str, descriptive: bool) -> str:
        names = [self._chance.choice(_REGIONS[region][1].split())] * descriptive
        names += self._chance.sample(
            _NEUTRAL_NAMES, self._chance.choice([0, 0, 0, 1, 2])
        )
        return f' class="{"-".join(names)}"'

    def _wrapped(self, content: str) -> str:
        while self._flip(0.3):
            tag = (
                "main"
                if _MAIN_TEXT_MARKER in content and self._flip(self._semantic / 2)
                else "div"
            )
            content = f"<{tag}{self._attributes('article', False)}>{content}</{tag}>"
        return content

    def _links(self, region: str, max_words: int) -> str:
        links = [
            f'<a href="#">{self._phrase(region, max_words)}</a>'
            for _ in range(self._up_to(8))
        ]
        if self._flip(0.3):
            return self._chance.choice([" ", " | ", " > "]).join(links)
        return f"<ul><li>{'<li>'.join(links)}</ul>"

    def _heading(self, region: str) -> str:
        return self._leaf(
            ["h2", "h3", "h4", "div"], self._phrase(region, 3)
        ) * self._flip(0.7)

    def _paragraph(self) -> str:
        link_suffix = f" {self._link(5)} {self._words(30)}" if self._flip(0.25) else ""
        return self._words(400) + link_suffix

    def _main(self, tag: str, content: str) -> str:
        return f"<{tag}>{_MAIN_TEXT_MARKER}{content}</{tag}>"

    def _leaf(self, tags: list[str], content: str) -> str:
        return "<{0}>{1}</{0}>".format(self._chance.choice(tags), content)

    def _link(self, max_words: int) -> str:
        return f'<a href="#">{self._words(max_words)}</a>'

    def _phrase(self, region: str, max_words: int) -> str:
        phrases = _STOCK_PHRASES[region]
        return (
            self._chance.choice(phrases) if self._flip(0.3) else self._words(max_words)
        )

    def _words(self, max_words: int) -> str:
        """Sample prose, or occasionally random letters so unknown words do not predict the label."""
        count = self._up_to(max_words)
        if self._prose and self._flip(0.8):
            return escape(
                " ".join(self._chance.choice(self._prose).split(" ", count)[:count])
            )
        letters = self._chance.choices(
            string.ascii_lowercase + " " * 5, k=5 * min(count, 60)
        )
        return "A" + "".join(letters) + "." * self._flip(0.5)

    def _some(self, *builders: Callable[[], str], rate: float = 0.7) -> str:
        shuffled = self._chance.sample(builders, len(builders))
        return "".join(
            build() for build in shuffled if self._flip(rate * self._clutter)
        )

    def _repeated(self, build: Callable[[], str], max_count: int) -> str:
        return "".join(build() for _ in range(self._up_to(max_count)))

    def _up_to(self, max_value: int) -> int:
        return self._chance.randint(1, max_value)

    def _flip(self, probability: float) -> bool:
        return self._chance.random() < probability
