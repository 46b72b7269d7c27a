"""Generate labelled synthetic training pages in common website layouts.

Labels can be derived from semantic markup, but a model trained only on such pages would overfit to
that markup. These pages surround a known article with typical boilerplate, using semantic tags,
divs with class names, and plain divs. Features ignore words, so the text is filler of realistic
length: one repeated letter for the article and another for everything else.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from feedgate.llm.html.dom import BOILERPLATE_WORDS, CONTENT_WORDS

ARTICLE_FILLER, OTHER_FILLER = "a", "x"


class LayoutGenerator:
    """Generates a random synthetic page from a seed."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._semantic, self._named = self._random.choice(
            [
                (1.0, 1.0),
                (0.9, 0.9),
                (0.5, 0.8),
                (0.0, 1.0),
                (0.0, 0.6),
                (0.8, 0.0),
                (0.0, 0.0),
            ]
        )
        self._paragraph_chars = self._random.choice([40, 150, 300, 300, 600])

    def page(self) -> str:
        if self._chance(0.06):
            return self._article()
        parts = [self._maybe(0.95, self._article), self._maybe(0.4, self._comments)]
        main = (
            self._maybe(0.2, self._links)
            + "".join(parts)
            + self._maybe(0.3, self._inset)
        )
        columns = [self._content("main", main) if self._chance(0.5) else main]
        for _ in range(self._random.choice([0, 0, 1, 1, 2])):
            columns.insert(self._random.randint(0, len(columns)), self._sidebar())
        middle = self._wrapped("".join(columns))
        if self._chance(0.1):
            middle = f"<table><tr>{''.join(f'<td>{column}</td>' for column in columns)}</table>"
        top = [self._maybe(0.6, self._masthead), self._maybe(0.7, self._links)]
        bottom = [self._maybe(0.9, self._footer)]
        for _ in range(self._random.choice([0, 1, 1, 2])):
            region = self._random.choice([top, top, bottom])
            region.insert(self._random.randint(0, len(region)), self._notice())
        body = self._wrapped("".join([*top, middle, *bottom]))
        return f"<form>{body}</form>" if "<h1>" in body and self._chance(0.05) else body

    def _article(self) -> str:
        num_blocks = self._random.choice([0, 1, 1, 2, 3, 4, 6, 9, 14])
        paragraph_template = self._random.choice(
            ["<p>{}</p>"] * 8 + ["<div>{}</div>", "{}<br><br>"]
        )
        num_sections = self._random.choice([1, 1, 1, 1, 2, 3])
        parts = [
            self._blocks(-(-num_blocks // num_sections), paragraph_template)
            for _ in range(num_sections)
        ]
        body = parts[0]
        if num_sections > 1:
            body = self._maybe(0.4, self._inset).join(
                f"<div>{part}</div>" for part in parts
            )
        if self._chance(0.3):
            body = self._content("div", body)
        level = self._random.choice([1, 1, 1, 1, 1, 2])
        title = f"<h{level}>{self._text(45, ARTICLE_FILLER)}</h{level}>"
        if self._chance(0.2):
            tag = "header" if self._chance(self._semantic) else "div"
            lead = (
                f"<p>{self._text(100, ARTICLE_FILLER)}</p>" if self._chance(0.3) else ""
            )
            title = f"<{tag}>{title}{lead}</{tag}>"
        ending = self._maybe(0.25, self._inset) + self._maybe(0.1, self._comments)
        article = (title if self._chance(0.85) else "") + body + ending
        return self._content("article", article) if self._chance(0.85) else article

    def _blocks(self, count: int, paragraph_template: str) -> str:
        def repeat_template(template: str, chars: int) -> str:
            return self._several(
                2, 4, lambda: template.format(self._text(chars, ARTICLE_FILLER))
            )

        block_builders = [
            lambda: f"<h2>{self._text(35, ARTICLE_FILLER)}</h2>",
            lambda: f"<ul>{repeat_template('<li>{}</li>', self._paragraph_chars // 2)}</ul>",
            lambda: f"<table>{repeat_template('<tr><td>{0}</td><td>{0}</td></tr>', 20)}</table>",
            lambda: f"<blockquote><p>{self._prose(ARTICLE_FILLER)}</p></blockquote>",
            lambda: f"<pre>{self._prose(ARTICLE_FILLER)}</pre>",
            lambda: f"<figure><figcaption>{self._text(60, ARTICLE_FILLER)}</figcaption></figure>",
            self._inset,
            self._inset,
        ]
        return "".join(
            paragraph_template.format(self._prose(ARTICLE_FILLER))
            + self._maybe(0.3, self._random.choice(block_builders))
            for _ in range(count)
        )

    def _inset(self) -> str:
        """Generate in-article boilerplate. Its prose must be marked, or it would be article text."""
        prose = self._random.choice(["{}", "<p>{}</p>"]).format(
            self._prose(OTHER_FILLER)
        )
        marked_blocks = [
            f'<div class="{self._random.choice(BOILERPLATE_WORDS)}">{prose}</div>',
            f'<p class="{self._random.choice(BOILERPLATE_WORDS)}">{self._text(80)}</p>',
            f'<div><span class="ad">{self._text(60)}</span></div>',
            f"<aside>{prose}</aside>",
            self._form(),
        ]
        return self._random.choice([*marked_blocks, self._links(), self._links()])

    def _comments(self) -> str:
        chars = self._random.choice([60, 150, 400])
        author = self._random.choice(
            ["", "<div>{}</div>", '<div><a href="">{}</a></div>']
        )
        reply = self._random.choice(["", '<div><a href="">xxxxx</a></div>'])
        tag = self._random.choice(["div", "div", "li", "article"])

        def build_comment() -> str:
            body = self._several(1, 2, lambda: f"<p>{self._text(chars)}</p>")
            return f"<{tag}>{author.format(self._text(14))}{body}{reply}</{tag}>"

        thread = self._wrapped(self._several(1, 6, build_comment))
        return self._boilerplate(
            "div", self._heading() + thread + self._maybe(0.4, self._form)
        )

    def _sidebar(self) -> str:
        def build_teaser() -> str:
            inner = f"<h3>{self._link(35)}</h3><p>{self._text(110)}</p>"
            return (
                f"<article>{inner}</article>" if self._chance(self._semantic) else inner
            )

        def build_about() -> str:
            return self._wrapped(f"{self._heading()}<p>{self._text(180)}</p>")

        widgets = self._several(
            1,
            3,
            lambda: self._random.choice([self._links, build_teaser, build_about])(),
        )
        return self._boilerplate("aside", widgets)

    def _masthead(self) -> str:
        site_name = self._random.choice([self._text(15), self._link(15)])
        inner = self._random.choice(["<h1>{}</h1>", "<div>{}</div>", "{}"]).format(
            site_name
        )
        inner += self._maybe(0.4, lambda: f"<p>{self._text(50)}</p>")
        tag = "header" if self._chance(self._semantic) else "div"
        return f"<{tag}>{inner}{self._maybe(0.5, self._links)}</{tag}>"

    def _footer(self) -> str:
        lines = self._several(1, 2, lambda: f"<p>{self._text(90)}</p>")
        inner = self._random.choice([self._text(90), lines, self._links() + lines])
        return self._boilerplate("footer", inner)

    def _notice(self) -> str:
        inner = self._text(110) + self._maybe(0.4, lambda: self._link(12))
        return self._boilerplate("div", self._random.choice([inner, f"<p>{inner}</p>"]))

    def _links(self) -> str:
        chars = self._random.choice([8, 8, 40])
        link_list = (
            f"<ul>{self._several(2, 6, lambda: f'<li>{self._link(chars)}</li>')}</ul>"
        )
        inline_links = self._several(1, 7, lambda: f"{self._link(chars)} ")
        heading = self._maybe(0.3, self._heading)
        return self._boilerplate(
            "nav", heading + self._random.choice([link_list, inline_links])
        )

    def _form(self) -> str:
        return f"<form>{self._heading()}<p>{self._text(70)}</p>{self._text(10)}</form>"

    def _heading(self) -> str:
        return f"<h3>{self._text(14)}</h3>" if self._chance(0.7) else ""

    def _content(self, tag: str, inner: str) -> str:
        return self._box(tag, CONTENT_WORDS if self._chance(0.7) else [""], inner)

    def _boilerplate(self, tag: str, inner: str) -> str:
        return self._box(tag, BOILERPLATE_WORDS, inner)

    def _box(self, semantic_tag: str, class_names: list[str], inner: str) -> str:
        tag = semantic_tag if self._chance(self._semantic) else "div"
        has_class = self._chance(self._named if tag == "div" else self._named / 3)
        class_name = self._random.choice(class_names) if has_class else ""
        return f'<{tag} class="{class_name}">{self._wrapped(inner)}</{tag}>'

    def _wrapped(self, inner: str) -> str:
        depth = self._random.choice([0, 0, 0, 0, 1, 1, 2])
        return "<div>" * depth + inner + "</div>" * depth

    def _prose(self, filler: str) -> str:
        link = self._maybe(0.2, lambda: self._link(15, filler))
        return self._text(self._paragraph_chars, filler) + link

    def _link(self, chars: int, filler: str = OTHER_FILLER) -> str:
        return f'<a href="">{self._text(chars, filler)}</a>'

    def _text(self, chars: int, filler: str = OTHER_FILLER) -> str:
        sigma = 1.0 if chars >= 100 else 0.5
        return filler * (1 + int(chars * self._random.lognormvariate(-0.2, sigma)))

    def _several(
        self, min_count: int, max_count: int, build_part: Callable[[], str]
    ) -> str:
        return "".join(
            build_part() for _ in range(self._random.randint(min_count, max_count))
        )

    def _maybe(self, probability: float, build_part: Callable[[], str]) -> str:
        return build_part() if self._chance(probability) else ""

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
