"""Synthetic training pages for the extractor: random layouts of filler with labelled main text.

Well-structured crawled pages only provide labels that their tags already reveal. Synthetic pages
add the cases that need a model: plain ``div`` layouts with informative, misleading or meaningless
class names.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from tillhouse.llm.node_features import WORD_CUES, Cue

MAIN_TEXT_ATTRIBUTE = "data-main-text"


def generate_synthetic_page(seed: int) -> str:
    return _LayoutGenerator(seed).page()


class _LayoutGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.semantic = self.random.choice((0, 0.5, 1))
        self.named = self.random.choice((0, 0.7, 1, 1))
        self.wordiness = self.random.choice((4, 15, 40, 80))
        self.paragraph_tag = self.random.choice(("p", "p", "p", "p", "div", "br"))

    def page(self) -> str:
        if self.maybe(0.06):
            headline = self.main("h1", self.words(1, 14)) * self.maybe(0.5)
            return headline + self.several(1, 5, self.paragraph)
        if self.maybe(0.06):
            return self.wrapped(self.some(0.4, self.article, self.menu, self.link_list))
        after_article = self.some(
            0.35, self.link_list, self.advert, self.form, self.comments, self.teasers
        )
        column = (
            self.some(0.2, self.menu, self.advert, self.notice)
            + self.article()
            + after_article
        )
        if self.maybe(0.5):
            column = self.region("main", Cue.CONTENT, column)
        body = self.some(0.3, self.sidebar) + column + self.some(0.4, self.sidebar)
        if self.maybe(0.12):
            side_cell = self.random.choice((self.sidebar(), self.words(3, 30)))
            footer_row = f"<tr><td>{self.words(3, 20)}" * self.maybe(0.5)
            body = f"<table><tr><td>{self.menu()}<td>{column}<td>{side_cell}{footer_row}</table>"
        header = self.some(0.6, self.masthead, self.menu) + self.some(
            0.4, self.notice, self.advert
        )
        footer = self.some(0.9, self.footer) + self.some(0.2, self.notice)
        return self.wrapped(header + self.wrapped(body) + footer)

    def article(self) -> str:
        blocks = []
        for _ in range(self.random.choice((1, 1, 2, 3, 5, 8, 14, 30))):
            blocks.append(self.paragraph())
            blocks.append(
                self.some(0.05, self.heading, self.items, self.table, self.insert)
            )
            blocks.append(
                self.some(0.025, self.advert, self.link_list, self.form, self.callout)
            )
        if self.maybe(0.25):
            size = self.random.choice((3, 6, 12, 24))
            tag = self.random.choice(("div", "section"))
            class_name = self.random.choice(("", "", "text"))
            sections = (
                blocks[start : start + size] for start in range(0, len(blocks), size)
            )
            blocks = [
                f'<{tag} class="{class_name}">{"".join(section)}</{tag}>'
                for section in sections
            ]
        body = "".join(blocks)
        if self.maybe(0.4):
            body = self.region("div", Cue.CONTENT, body)
        headline = self.main(
            self.random.choice(("h1",) * 6 + ("h2",)), self.words(1, 14)
        )
        if self.maybe(0.25):
            headline = self.region(
                "header", Cue.HEADER, headline + self.some(0.3, self.menu)
            )
        footer = self.some(0.15, self.link_list, self.teasers)
        if 1 in (self.named, self.semantic):
            footer += self.some(0.15, self.footer) + self.some(
                0.2 * self.named, self.comments
            )
        if self.maybe(0.1):
            return headline * self.maybe(0.6) + self.region(
                "article", Cue.CONTENT, body + footer
            )
        return self.region("article", Cue.CONTENT, headline + body + footer)

    def paragraph(self) -> str:
        text = (
            self.words(1, 3) if self.maybe(0.15) else self.words(2, 2 * self.wordiness)
        )
        if self.maybe(0.2):
            text += f" {self.link()} {self.words(3, 20)}"
        if self.paragraph_tag == "br":
            return self.main("div", "<br>".join([text] * self.random.randint(1, 6)))
        return self.main(
            self.paragraph_tag, text + f"<br>{self.words(1, 30)}" * self.maybe(0.05)
        )

    def heading(self) -> str:
        return self.main("h2", self.words(1, 8))

    def items(self) -> str:
        return self.main("ul", self.several(2, 7, lambda: f"<li>{self.words(1, 14)}"))

    def table(self) -> str:
        row = "<tr>" + self.several(1, 4, lambda: f"<td>{self.words(1, 6)}")
        return self.main("table", row * self.random.randint(1, 5))

    def insert(self) -> str:
        outer_tag, inner_tag = self.random.choice(
            (
                ("blockquote", "p"),
                ("blockquote", "i"),
                ("figure", "figcaption"),
                ("div", "pre"),
            )
        )
        return self.main(outer_tag, f"<{inner_tag}>{self.words(2, 40)}</{inner_tag}>")

    def masthead(self) -> str:
        tag = self.random.choice(("div", "div", "p", "h1"))
        site_name = (
            f"<{tag}>{self.link() if self.maybe(0.6) else self.words(1, 2)}</{tag}>"
        )
        tagline = f"<p>{self.words(2, 14)}</p>" * self.maybe(0.4)
        controls = self.some(0.4, self.menu, self.form)
        return self.region("header", Cue.HEADER, site_name + tagline + controls)

    def menu(self) -> str:
        if self.maybe(0.4):
            return self.region(
                "nav", Cue.FURNITURE, self.several(2, 8, lambda: self.link() + "|")
            )
        items = self.several(2, 12, lambda: f"<li>{self.link()}</li>")
        return self.region("nav", Cue.FURNITURE, f"<ul>{items}</ul>")

    def link_list(self) -> str:
        items = self.several(2, 7, lambda: f"<li>{self.link(10)}</li>")
        return self.region("div", Cue.FURNITURE, f"{self.caption()}<ul>{items}</ul>")

    def teasers(self) -> str:
        def build_teaser() -> str:
            inner_html = f"<h3>{self.link(9)}</h3><p>{self.words(5, 30)}</p>"
            return self.region(
                self.random.choice(("article", "div")), Cue.CONTENT, inner_html
            )

        return self.region(
            "section", Cue.FURNITURE, self.caption() + self.several(1, 4, build_teaser)
        )

    def sidebar(self) -> str:
        about = self.several(
            0, 3, lambda: f"{self.caption()}<p>{self.words(5, 80)}</p>"
        )
        inner_html = about + self.some(
            0.5, self.link_list, self.teasers, self.advert, self.form
        )
        return self.region("aside", Cue.FURNITURE, inner_html)

    def advert(self) -> str:
        if self.maybe(0.5):
            return self.callout()
        return self.region("div", Cue.FURNITURE, f"{self.words(0, 2)} {self.link(12)}")

    def callout(self) -> str:
        """Generate boilerplate that differs from main text only in its markup."""
        start_tags = (
            "aside",
            "div hidden",
            'div class="ad"',
            'p class="notice"',
            'span class="ad"',
        )
        start_tag = self.random.choice(start_tags)
        text = self.words(2, 50)
        inner_html = (
            f"<p>{text}</p>" if start_tag[0] != "p" and self.maybe(0.5) else text
        )
        return f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"

    def notice(self) -> str:
        tag = self.random.choice(("p", "span"))
        inner_html = f"<{tag}>{self.words(5, 50)} {self.some(0.6, self.link)}</{tag}>"
        return self.region(
            "div", Cue.FURNITURE, inner_html + self.some(0.6, self.button)
        )

    def form(self) -> str:
        prompt = f"<p>{self.words(3, 30)}</p>" * self.maybe(0.5)
        fields = self.several(0, 3, lambda: f"<label>{self.words(1, 6)}</label><input>")
        return f"<form>{self.caption()}{prompt}{fields}{self.some(0.8, self.button)}</form>"

    def comments(self) -> str:
        tag = self.random.choice(("div", "div", "li", "article"))

        def build_comment() -> str:
            author = (
                f"<div>{self.link() if self.maybe(0.6) else self.words(1, 4)}</div>"
            )
            body = self.several(1, 2, lambda: f"<p>{self.words(3, 90)}</p>")
            body = self.region("div", Cue.CONTENT, body) if self.maybe(0.3) else body
            cue = self.random.choice((Cue.FURNITURE, Cue.FURNITURE, Cue.CONTENT))
            return self.region(
                tag, cue, author * self.maybe(1.1 - self.named / 2) + body
            )

        thread = (
            self.caption()
            + self.several(1, 7, build_comment)
            + self.some(0.3, self.form)
        )
        return self.region("section", Cue.FURNITURE, thread)

    def footer(self) -> str:
        tag = self.random.choice(("p", "span"))
        inner_html = f"{self.some(0.5, self.menu)}<{tag}>{self.words(3, 35)}</{tag}>"
        return self.region("footer", Cue.FURNITURE, inner_html)

    def wrapped(self, inner_html: str) -> str:
        start_tags = [
            "div",
            "div",
            'div id="content"',
            'div class="has-sidebar"',
            "form",
            "td",
        ]
        for start_tag in self.random.sample(
            start_tags, self.random.choice((0, 0, 1, 1, 2))
        ):
            inner_html = f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"
        return inner_html

    def region(self, tag: str, cue: Cue, inner_html: str) -> str:
        tag = tag if self.maybe(self.semantic) else "div"
        class_name = self.random.choice(
            WORD_CUES[cue].split() if self.maybe(self.named) else range(1000)
        )
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def main(self, tag: str, inner_html: str) -> str:
        return f"<{tag} {MAIN_TEXT_ATTRIBUTE}>{inner_html}</{tag}>"

    def caption(self) -> str:
        return f"<h3>{self.words(1, 4)}</h3>" * self.maybe(0.6)

    def button(self) -> str:
        return f"<button>{self.words(1, 2)}</button>"

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a>'

    def words(self, min_chars: int, max_words: int) -> str:
        """Generate filler text. Only its length is used as a feature, so the content is arbitrary."""
        return "x" * self.random.randint(min_chars, 6 * max_words)

    def maybe(self, probability: float) -> bool:
        return self.random.random() < probability

    def several(
        self, min_count: int, max_count: int, builder: Callable[[], str]
    ) -> str:
        return "".join(
            builder() for _ in range(self.random.randint(min_count, max_count))
        )

    def some(self, probability: float, *builders: Callable[[], str]) -> str:
        shuffled = self.random.sample(builders, len(builders))
        return "".join(builder() for builder in shuffled if self.maybe(probability))
