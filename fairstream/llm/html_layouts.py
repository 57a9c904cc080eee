"""Generate labelled synthetic training pages for the block labeller from a list of words.

Crawled pages are unlabelled, and a sample may cover only a few templates. These random layouts
cover the common page sections in several markup styles: semantic tags, descriptive class names, a
marked-up article among unmarked prose, and generic containers or table cells, where the article
can be identified only by its text and context.
"""

import html
import random
from collections.abc import Callable, Sequence

from fairstream.llm.html_blocks import ROLES, BOILERPLATE_PHRASES, Block, read_blocks

# A private-use character that marks main text. It is stripped after the page is parsed.
MAIN_TEXT_MARKER = "\ue000"

SEMANTIC_TAGS = {
    "content": ["article", "article", "main"],
    "menu": ["nav"],
    "header": ["header"],
    "footer": ["footer"],
    "sidebar": ["aside"],
    "form": ["form"],
}

# A style lists the markup types a page can use; one is chosen at random for each section.
MARKED = ["tag", "class"]
STYLES = [["tag"], ["class"], MARKED, [*MARKED, "none", "none"], ["none"]]

# In a table-based layout, an unmarked section needs no container other than its cell.
CELL = ""


def generate_labelled_layout(
    words: Sequence[str], rng: random.Random
) -> tuple[list[Block], list[bool]]:
    """Generate a random page and return its blocks and their labels (True for main text)."""
    blocks = read_blocks(_LayoutGenerator(words, rng).page())
    cleaned = [
        block._replace(text=block.text.replace(MAIN_TEXT_MARKER, ""))
        for block in blocks
    ]
    return cleaned, [MAIN_TEXT_MARKER in block.text for block in blocks]


class _LayoutGenerator:
    """Generates the HTML of a random page, with one method per section type."""

    def __init__(self, words: Sequence[str], rng: random.Random):
        self.words = words
        self.rng = rng
        self.pick = rng.choice
        self.style = self.pick(STYLES)
        self.is_anonymous = self.style == ["none"]
        self.container = self.pick(["div", "div", "div", "table tr td", CELL])
        marks_only_boilerplate = "none" not in self.style and rng.random() < 0.12
        self.marks_article = not (self.is_anonymous or marks_only_boilerplate)

    def page(self) -> str:
        article = self.article()
        if self.rng.random() < 0.05:
            return article
        if "none" not in self.style and self.rng.random() < 0.04:
            article = ""
        columns = [
            article + self.maybe(self.comments, 0.5),
            self.maybe(self.sidebar, 0.6),
        ]
        top = [
            self.maybe(fn, 0.6)
            for fn in (self.header, self.menu, self.advert, self.notice)
        ]
        bottom = [
            self.maybe(fn, 0.25)
            for fn in (self.advert, self.form, self.menu, self.notice)
        ]
        for parts in (top, columns, bottom):
            self.rng.shuffle(parts)
        bottom.append(self.maybe(self.footer, 0.8))
        if self.container == CELL:
            return self.grid(
                [*([part] for part in top), columns, *([part] for part in bottom)]
            )
        middle = "".join(columns)
        if "none" not in self.style and self.rng.random() < 0.3:
            middle = self.part("content", middle)
        return self.wrap("".join([*top, self.wrap(middle), *bottom]))

    def grid(self, rows: Sequence[Sequence[str]]) -> str:
        """Render the page as a single table with one cell per section."""
        rendered_rows = (
            "".join(self.element("td", part) for part in row) for row in rows
        )
        return self.element(
            "table", "".join(self.element("tr", row) for row in rendered_rows)
        )

    def wrap(self, inner_html: str) -> str:
        """Randomly add a layout-only wrapper, whose markup may suggest an unrelated role."""
        if self.marks_article and self.rng.random() < 0.08:
            return self.part(
                self.pick(["form", "sidebar", "header"]), inner_html, MARKED
            )
        return self.element(self.pick(["", "", self.container]), inner_html)

    def article(self) -> str:
        num_passages = self.pick([1, 2, 3, 4, 6, 9, 14, 40])
        body = "".join(
            self.passage() + self.maybe(self.inset, 0.1) for _ in range(num_passages)
        )
        if self.rng.random() < 0.3:
            body = self.element(self.pick(["div", "section"]), body)
        title = self.element(self.pick(["h1", "h1", "h1", "h2"]), self.main_text(1, 14))
        if self.marks_article and self.rng.random() < 0.15:
            return self.part(
                "content", self.part("header", title, MARKED) + body, MARKED
            )
        if self.marks_article and self.rng.random() < 0.12:
            return self.element("div", title + self.part("content", body, MARKED))
        body = title * (self.rng.random() < 0.8) + body + self.maybe(self.inset, 0.2)
        if self.marks_article:
            return self.part("content", body, MARKED)
        return self.element(self.pick(["", self.container]), body)

    def passage(self) -> str:
        draw = self.rng.random()
        if draw < 0.72:
            text = self.main_text(*self.pick([(1, 12), (12, 40), (20, 90), (20, 90)]))
            return self.element(
                "p", text + self.maybe(self.link, 0.15) + "." * (draw < 0.6)
            )
        if draw < 0.8:
            return self.element(
                self.pick(["h2", "h3", "h4", "h5"]), self.main_text(1, 8)
            )
        if draw < 0.9:
            tags = self.pick(
                ["blockquote", "blockquote p", "pre", "div", "figure figcaption"]
            )
            return self.element(tags, self.main_text(4, 50) + ".")
        parent, item = self.pick(
            [("ul", "li"), ("ol", "li"), ("table tr", "td"), ("dl", "dd")]
        )
        item = self.pick([item, {"td": "th", "dd": "dt"}.get(item, item)])
        return self.element(
            parent, self.several(lambda: self.element(item, self.main_text(1, 15)))
        )

    def inset(self) -> str:
        """Generate a boilerplate section to embed in the article."""
        marked_sections = [
            self.advert,
            self.sidebar,
            self.form,
            self.notice,
            self.footer,
            self.comments,
        ]
        return self.pick([self.menu] + marked_sections * ("none" not in self.style))()

    def header(self) -> str:
        title = self.element(self.pick(["h1", "div", "p"]), self.phrase(1, 5))
        return self.part(
            "header", title + self.maybe(self.line, 0.4) + self.maybe(self.menu, 0.5)
        )

    def menu(self) -> str:
        if self.rng.random() < 0.3:
            return self.part(
                "menu", self.several(lambda: self.link() + self.pick([" ", " | "]))
            )
        render_item = self.link if self.is_anonymous else lambda: self.phrase(1, 3)
        items = self.several(lambda: self.element("li", render_item()), most=7)
        return self.part("menu", self.element("ul", items))

    def sidebar(self) -> str:
        def render_teaser() -> str:
            return self.part("content", self.element("h3", self.link()) + self.line())

        heading = self.maybe(self.heading, 0.6)
        render_body = self.pick(
            [self.menu, self.line, lambda: self.several(render_teaser, most=3)]
        )
        return self.part(
            "sidebar", heading + render_body() + self.menu() * self.is_anonymous
        )

    def comments(self) -> str:
        has_comments_title = self.rng.random() < 0.5
        reply_probability = 1 if self.is_anonymous and not has_comments_title else 0.4

        def render_comment() -> str:
            name = self.phrase(1, 3) + self.maybe(
                lambda: " " + self.stock("comments", 0), 0.3
            )
            author = self.maybe(lambda: self.element("div", name), 0.6)
            reply = self.maybe(
                lambda: self.element("div", self.link()), reply_probability
            )
            body = author + self.element("p", self.text(2, 60) + ".") + reply
            unmarked = self.element(self.pick(["div", "ul li", "article"]), body)
            return self.pick(
                [self.part("comments", body)] + [unmarked] * (not self.is_anonymous)
            )

        comments_title = self.element(
            self.pick(["h2", "h3", "h4"]), self.stock("comments", 2)
        )
        heading = (
            comments_title if has_comments_title else self.maybe(self.heading, 0.4)
        )
        return self.part("comments", heading + self.several(render_comment, most=3))

    def advert(self) -> str:
        label = self.maybe(lambda: self.element("div", self.stock("advert", 2)), 0.3)
        return self.part(
            "advert", label + (self.link if self.is_anonymous else self.loose_text)()
        )

    def notice(self) -> str:
        if self.rng.random() < 0.4:
            return self.part(
                "notice", self.stock_line("notice") + self.maybe(self.button, 0.4)
            )
        button = self.maybe(self.button, 0.4 + self.is_anonymous)
        return self.part("notice", self.loose_text() + button)

    def form(self) -> str:
        if self.rng.random() < 0.3:
            return self.part("form", self.stock_line("form") + "<input>")
        fields = self.loose_text() + "<input>" + self.button()
        return (
            self.element("form", fields)
            if self.is_anonymous
            else self.part("form", fields)
        )

    def footer(self) -> str:
        copyright_sign = "© " * (self.is_anonymous or self.rng.random() < 0.3)
        note = self.element(
            self.pick(["", "p"]), copyright_sign + self.text(2, 25) + self.stop()
        )
        note = self.pick([note, self.stock_line("footer")])
        return self.part("footer", self.maybe(self.menu, 0.3) + note)

    def part(self, role: str, inner_html: str, style: Sequence[str] = ()) -> str:
        """Wrap a section using a random markup type from ``style`` (default: the page's style)."""
        markup_type = self.pick(style or self.style)
        if markup_type == "none":
            return self.element(self.container, inner_html)
        if markup_type == "tag" and role in SEMANTIC_TAGS:
            return self.element(self.pick(SEMANTIC_TAGS[role]), inner_html)
        tag = self.pick(["div", "div", "section"] + ["p"] * ("<" not in inner_html))
        return f'<{tag} class="{self.pick(ROLES[role].split())}">{inner_html}</{tag}>'

    def element(self, tags: str, inner_html: str) -> str:
        for tag in reversed(tags.split()):
            inner_html = f"<{tag}>{inner_html}</{tag}>"
        return inner_html

    def maybe(self, render: Callable[[], str], probability: float) -> str:
        return render() if self.rng.random() < probability else ""

    def several(self, render: Callable[[], str], most: int = 5) -> str:
        return "".join(render() for _ in range(self.rng.randint(1, most)))

    def heading(self) -> str:
        return self.element(self.pick(["h2", "h3"]), self.text(1, 3))

    def button(self) -> str:
        return self.element("button", self.text(1, 2))

    def loose_text(self) -> str:
        return self.pick([self.line(), self.text(1, 30) + self.stop(), self.link()])

    def line(self) -> str:
        return self.element(
            "p", self.text(3, 12 if self.is_anonymous else 60) + self.stop()
        )

    def stock_line(self, role: str) -> str:
        return self.element(self.pick(["", "p"]), self.stock(role, 18) + self.stop())

    def stock(self, role: str, most: int) -> str:
        """One of the stock phrases of a part of the page, with up to ``most`` other words."""
        return f"{self.pick(BOILERPLATE_PHRASES[role])} {self.text(0, most)}".strip()

    def phrase(self, least: int, most: int) -> str:
        return self.element(self.pick(["a", ""]), self.text(least, most))

    def link(self) -> str:
        return " " + self.element("a", self.text(1, 5))

    def stop(self) -> str:
        return self.pick([".", ".", ""])

    def main_text(self, least: int, most: int) -> str:
        """Generate text prefixed with ``MAIN_TEXT_MARKER``.

        A boilerplate phrase is occasionally appended so the model cannot rely on phrases alone.
        """
        noise = self.maybe(
            lambda: " " + self.stock(self.pick(list(BOILERPLATE_PHRASES)), 0), 0.04
        )
        return MAIN_TEXT_MARKER + self.text(least, most) + noise

    def text(self, least: int, most: int) -> str:
        return html.escape(
            " ".join(self.rng.choices(self.words, k=self.rng.randint(least, most)))
        )
