"""Generate training data for the block labeller without manual annotation.

Many pages mark up their article and boilerplate, which provides weak labels. To generalise to pages
that do not, the same text is also inserted into random layouts with varying amounts of semantic
markup, where the labels are known by construction.
"""

from collections.abc import Sequence
from html import escape
from random import Random

from millrace.llm.extraction.blocks import (
    ARTICLE,
    CONTENT,
    FURNITURE,
    HEADER,
    NAME_CUES,
    Block,
    page_blocks,
)
from millrace.llm.extraction.lstm import UNLABELLED

LabelledPage = tuple[list[Block], list[int]]

_PLACEHOLDER = (
    "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor."
)
_HEADINGS = ("h1", "h2", "h3")
_ARTICLE_PARTS = (
    "<h2>{short}</h2>",
    "<h3>{short}</h3>",
    "<pre>{long}</pre>",
    "<blockquote><p>{long}</p></blockquote>",
    "<section><h2>{short}</h2><p>{long}</p></section>",
    "<figure><figcaption>{short}</figcaption></figure>",
    "<ul><li>{short}<li>{long}<li>{short}</ul>",
    "<ol><li>{long}<li>{short}</ol>",
    "<dl><dt>{short}<dd>{long}</dl>",
    "<table><tr><th>{short}<th>{short}<tr><td>{short}<td>{long}</table>",
    "<p>{long} <a>{short}</a></p>",
    "<div>{long}</div>",
)


def weak_labels(blocks: Sequence[Block]) -> list[int]:
    """Label each block from its markup: 1 for main text, 0 for other text, or ``UNLABELLED``."""
    candidates = [block for block in blocks if not _is_boilerplate(block)]
    main_cue = next(
        (cue for cue in (ARTICLE, CONTENT) if any(b.cues & cue for b in candidates)),
        None,
    )
    if main_cue is None:
        return [
            0 if candidates and _is_boilerplate(block) else UNLABELLED
            for block in blocks
        ]
    return [
        int(bool(block.cues & main_cue) and not _is_boilerplate(block))
        for block in blocks
    ]


def _is_boilerplate(block: Block) -> bool:
    is_title = block.element.block_tag in _HEADINGS and block.cues & (ARTICLE | CONTENT)
    return bool(block.cues & FURNITURE or (block.cues & HEADER and not is_title))


class SyntheticPageGenerator:
    """Generates random labelled pages from paragraphs, or placeholder text if none are given."""

    def __init__(self, paragraphs: Sequence[str], seed: int = 0):
        placeholders = [" ".join([_PLACEHOLDER] * repeats) for repeats in range(1, 7)]
        self._paragraphs = [
            escape(paragraph) for paragraph in paragraphs
        ] or placeholders
        self._random = Random(seed)

    def page(self) -> LabelledPage:
        rng = self._random
        cue_prob = rng.choice((0.0, 0.0, 0.6, 1.0))
        top_builders = rng.sample(
            (self._banner, self._menu, self._menu, self._notice, self._links),
            rng.randint(0, 4),
        )
        bottom_builders = rng.sample(
            (self._links, self._teasers, self._comments, self._notice),
            rng.randint(0, 3),
        )
        bottom_builders += [self._footer] * (rng.random() < 0.8)
        parts = [
            (rng.choice(("", "<div>", "<div><div>", "<table><tr><td>")), 0),
            *((build(cue_prob), 0) for build in top_builders),
            *self._article(cue_prob),
            *((build(cue_prob), 0) for build in bottom_builders),
        ]
        labels = [label for html, label in parts for _ in page_blocks(html)]
        return page_blocks("".join(html for html, _ in parts)), labels

    def _article(self, cue_prob: float) -> list[tuple[str, int]]:
        rng = self._random
        content_div = f'<div class="{self._name(CONTENT)}">'
        generic_wrappers = (("<div>", "</div>"), ("<section>", "</section>"), ("", ""))
        opening, closing = rng.choice(generic_wrappers)
        title = [(f"<h1>{self._words(9)}</h1>", 1)] * (rng.random() < 0.8)
        if rng.random() < cue_prob:
            opening, closing = rng.choice(
                (
                    ("<article>", "</article>"),
                    (f"<main><article>{content_div}", "</div></article></main>"),
                    ("<main>", "</main>"),
                    (content_div, "</div>"),
                )
            )
            if rng.random() < 0.3:
                title = [
                    ("<header>", 0),
                    *title,
                    (f"<p>{self._words(5)}</p></header>", 0),
                ]
        default_template = rng.choice(("<p>{long}</p>",) * 5 + ("<div>{long}</div>",))
        parts = [(opening, 0), *title]
        for index in range(rng.choice((1, 2, 3, 5, 8, 14))):
            template = (
                rng.choice(_ARTICLE_PARTS)
                if index and rng.random() < 0.3
                else default_template
            )
            parts.append(
                (template.format(short=self._words(7), long=self._words(400)), 1)
            )
            if rng.random() < 0.12 * cue_prob:
                parts.append(
                    (rng.choice((self._notice, self._links, self._comments))(1.0), 0)
                )
        if rng.random() < 0.3 * cue_prob:
            parts.append((self._comments(1.0), 0))
        return [*parts, (closing, 0)]

    def _banner(self, cue_prob: float) -> str:
        tag = self._random.choice(("h1", "div", "p"))
        return self._box("header", f"<{tag}><a>{self._words(3)}</a></{tag}>", cue_prob)

    def _menu(self, cue_prob: float) -> str:
        links = [f"<a>{self._words(2)}</a>" for _ in range(self._random.randint(2, 8))]
        list_html = "<ul><li>" + "<li>".join(links) + "</ul>"
        return self._box(
            "nav", self._random.choice((list_html, " | ".join(links))), cue_prob
        )

    def _notice(self, cue_prob: float) -> str:
        text = self._words(self._random.choice((20, 200)) if cue_prob == 1 else 20)
        text += self._random.choice(("", f" <a>{self._words(2)}</a>"))
        tag = self._random.choice(("aside", "form", "dialog"))
        return self._box(tag, self._random.choice((text, f"<p>{text}</p>")), cue_prob)

    def _links(self, cue_prob: float) -> str:
        teaser = self._random.choice(("", "", f"<p>{self._words(25)}</p>"))
        items = "".join(
            f"<li><a>{self._words(8)}</a>" for _ in range(self._random.randint(2, 5))
        )
        return self._box(
            "aside", f"<h3>{self._words(2)}</h3>{teaser}<ul>{items}</ul>", cue_prob
        )

    def _teasers(self, cue_prob: float) -> str:
        tag = "article" if cue_prob else "div"
        teasers = "".join(
            f"<{tag}><h3><a>{self._words(8)}</a></h3><p>{self._words(25)}</p></{tag}>"
            for _ in range(self._random.randint(2, 4))
        )
        return self._box("aside", teasers, cue_prob / 2)

    def _comments(self, cue_prob: float) -> str:
        tag = "article" if cue_prob == 1 and self._random.random() < 0.3 else "div"
        author = self._random.choice(
            ("<div><a>{}</a></div>", "<h4>{}</h4>", "<b>{}</b>", "")
        )
        comments = "".join(
            f"<{tag}>{author.format(self._words(2))}<p>{self._words(80)}</p></{tag}>"
            for _ in range(self._random.randint(1, 5))
        )
        heading = f"<h3>{self._words(2)}</h3>" * (self._random.random() > cue_prob / 2)
        return self._box(None, heading + comments, cue_prob)

    def _footer(self, cue_prob: float) -> str:
        link = self._random.choice(("", f"<p><a>{self._words(2)}</a></p>"))
        return self._box("footer", f"&copy; {self._words(14)}{link}", cue_prob)

    def _box(self, tag: str | None, content: str, cue_prob: float) -> str:
        """Wrap boilerplate in a semantic tag, a tag with a boilerplate class, or a plain div."""
        if self._random.random() >= cue_prob:
            return f"<div>{content}</div>"
        if tag and self._random.random() < 0.5:
            return f"<{tag}>{content}</{tag}>"
        tag = self._random.choice(("div", "div", "section"))
        return f'<{tag} class="{self._name(FURNITURE)}">{content}</{tag}>'

    def _name(self, cue: int) -> str:
        return self._random.choice(NAME_CUES[cue].split())

    def _words(self, max_words: int) -> str:
        words = self._random.choice(self._paragraphs).split()
        return " ".join(words[: self._random.randint((max_words + 2) // 3, max_words)])
