"""The small labelled dataset used as the block classifier's default training data.

The pages are synthetic. Each surrounds an article with typical boilerplate, in one of three markup styles: semantic
elements, ``div`` elements, or almost no containers. The classifier only uses counts and tags, never the words
themselves, so the text is random filler.
"""

import random

PAGE_STYLES = ("semantic", "divided", "semantic", "divided", "semantic", "flat")

_PARAGRAPH_WORD_RANGES = ((1, 4), (3, 20), (20, 90), (20, 90), (20, 400))


def generate_example_pages(count: int = 3000, seed: int = 0) -> list[tuple[str, str]]:
    """Generate synthetic pages as ``(html, main_text)`` pairs."""
    rng = random.Random(seed)
    return [
        _PageGenerator(rng, PAGE_STYLES[i % len(PAGE_STYLES)]).build()
        for i in range(count)
    ]


class _PageGenerator:
    def __init__(self, rng: random.Random, style: str):
        self._dice = rng
        self._style = style
        self._main = []
        self._paragraph_tag = "div" if rng.random() < 0.05 else "p"
        self._is_brief = style == "semantic" and rng.random() < 0.3
        self._paragraph_words = _PARAGRAPH_WORD_RANGES[: 2 if self._is_brief else None]

    def build(self) -> tuple[str, str]:
        full_layout = self._flat if self._style == "flat" else self._furnished
        layout_weights = {
            full_layout: 34,
            self._article: 2,
            self._paragraph: 2,
            self._bare_text: 1,
            self._menu: 1,
        }
        body = self._dice.choices(list(layout_weights), list(layout_weights.values()))[
            0
        ]()
        body = f"<form>{body}</form>" if self._dice.random() < 0.1 else body
        return f"<html><body>{body}</body></html>", "\n\n".join(self._main)

    def _flat(self) -> str:
        prefix = self._some(self._slogan, lambda: self._links(1, 2))
        return (
            prefix
            + self._title()
            + self._body()
            + self._some(lambda: self._links(1, 4), self._slogan)
        )

    def _furnished(self) -> str:
        prefix = self._some(self._notice, self._header, self._menu, self._advert)
        content = self._article() + self._some(
            self._dice.choice([self._related, self._teasers]), self._comments
        )
        if self._dice.random() < 0.5:
            content = self._box("main", content)
        return (
            prefix
            + content
            + self._some(self._sidebar, self._form, self._advert, self._footer)
        )

    def _article(self) -> str:
        title = self._title()
        tag = self._dice.choice(["article", "article", "article", "main"])
        layout = self._dice.choices(
            ["plain", "header", "sections", "title apart", "bare"], [10, 4, 3, 3, 1]
        )[0]
        if layout == "header":
            body = self._dice.choice([self._body, self._wrapped])()
            return self._box(
                tag, self._box("header", title) + body + self._some(self._filing)
            )
        if layout == "sections" and self._style == "semantic":
            return self._box(
                tag,
                title + self._some(self._paragraph) + self._times(2, 5, self._section),
            )
        if layout == "title apart":
            return self._box("div", title + self._box(tag, self._body()))
        return (
            title + self._body()
            if layout == "bare"
            else self._box(tag, title + self._body())
        )

    def _title(self) -> str:
        tag = self._dice.choices(["h1", "h2", None], [16, 3, 1])[0]
        return (
            f"<{tag}>{self._kept(1, self._dice.choice([14, 14, 14, 40]))}</{tag}>"
            if tag
            else ""
        )

    def _wrapped(self) -> str:
        if self._style == "semantic" and self._dice.random() < 0.5:
            return self._box(
                "div",
                self._times(
                    2, 3, lambda: self._box("div", self._times(2, 4, self._paragraph))
                ),
            )
        return self._box("div", self._body())

    def _filing(self) -> str:
        return self._box("footer", self._words(1, 8))

    def _section(self) -> str:
        opening = self._dice.choice(
            [self._subheading, self._subheading, self._paragraph]
        )()
        return self._box("section", opening + self._times(0, 2, self._paragraph))

    def _bare_text(self) -> str:
        return self._kept(*self._dice.choice(_PARAGRAPH_WORD_RANGES))

    def _body(self) -> str:
        if self._dice.random() < 0.15:
            return self._times(
                2,
                12,
                lambda: self._kept(*self._dice.choice(self._paragraph_words))
                + "<br><br>",
            )
        builders = [self._paragraph] * 12 + [self._subheading, self._list, self._quote]
        builders += [self._advert, self._share, self._form]
        n_parts = self._dice.randint(0, 1 if self._is_brief else 10)
        return self._paragraph() + "".join(
            builder() for builder in self._dice.choices(builders, k=n_parts)
        )

    def _paragraph(self) -> str:
        words = self._kept(*self._dice.choice(self._paragraph_words)).split()
        if self._dice.random() < 0.3 and (self._paragraph_tag == "p" or len(words) > 6):
            words[-3:] = [self._link(" ".join(words[-3:]))]
        return f"<{self._paragraph_tag}>{' '.join(words)}</{self._paragraph_tag}>"

    def _subheading(self) -> str:
        return f"<h2>{self._kept(1, 8)}</h2>{self._paragraph()}"

    def _list(self) -> str:
        return f"<ul>{self._times(2, 5, lambda: f'<li>{self._kept(1, 25)}</li>')}</ul>"

    def _quote(self) -> str:
        return f"<blockquote>{self._kept(4, 60)}</blockquote>"

    def _slogan(self) -> str:
        return f"<div>{self._words(2, 8)}</div>"

    def _header(self) -> str:
        tag = self._dice.choice(["div", "h1"])
        site_name = self._dice.choice([self._link, str])(self._words(1, 3))
        return self._box(
            "header",
            f"<{tag}>{site_name}</{tag}>{self._some(lambda: self._text(2, 12))}",
        )

    def _menu(self) -> str:
        return self._box("nav", self._links(1, 2))

    def _notice(self) -> str:
        return self._box(
            "div",
            f"<p>{self._words(8, 50)} {self._some(lambda: self._link(self._words(1, 2)))}</p>",
        )

    def _advert(self) -> str:
        return self._box(
            "div",
            self._dice.choice([self._link, str, str, "<p>{}</p>".format])(
                self._words(1, 35)
            ),
        )

    def _share(self) -> str:
        return self._box("div", self._links(1, 8))

    def _related(self) -> str:
        return self._box("section", f"<h3>{self._words(1, 3)}</h3>{self._links(3, 12)}")

    def _teasers(self) -> str:
        def build_teaser() -> str:
            heading = self._some(lambda: f"<h3>{self._link(self._words(3, 9))}</h3>")
            return self._box("article", heading + self._text(8, 30))

        return self._times(1, 3, build_teaser)

    def _sidebar(self) -> str:
        heading = self._some(lambda: f"<h3>{self._words(1, 3)}</h3>")
        links = self._some(lambda: self._links(1, 9))
        return self._box(
            "aside", heading + "".join(self._dice.sample([self._text(5, 60), links], 2))
        )

    def _form(self) -> str:
        return (
            f"<form>{self._text(3, 20)}<label>{self._words(1, 3)}</label><input></form>"
        )

    def _footer(self) -> str:
        footer_text = self._dice.choice([self._words, self._text])(2, 30)
        return self._box("footer", self._some(lambda: self._links(1, 2)) + footer_text)

    def _comments(self) -> str:
        has_author = self._dice.random() < 0.6

        def build_comment() -> str:
            author = f"<div>{self._link(self._words(1, 2))} {self._words(1, 4)}</div>"
            return self._box(
                "article",
                author * has_author + self._text(2, self._dice.choice([30, 60, 300])),
            )

        return self._box(
            "section",
            self._some(lambda: f"<h3>{self._words(1, 3)}</h3>")
            + self._times(1, 5, build_comment),
        )

    def _box(self, tag: str, inner_html: str) -> str:
        tag = tag if self._style == "semantic" else "div"
        return f"<{tag}>{inner_html}</{tag}>"

    def _links(self, min_words: int, max_words: int) -> str:
        if self._dice.random() < 0.3:
            return f"<div>{self._times(2, 8, lambda: self._link(self._words(min_words, max_words)) + ' | ')}</div>"
        return f"<ul>{self._times(2, 8, lambda: f'<li>{self._link(self._words(min_words, max_words))}</li>')}</ul>"

    def _some(self, *builders) -> str:
        return "".join(builder() for builder in builders if self._dice.random() < 0.6)

    def _times(self, min_count: int, max_count: int, builder) -> str:
        return "".join(
            builder() for _ in range(self._dice.randint(min_count, max_count))
        )

    def _kept(self, min_words: int, max_words: int) -> str:
        self._main.append(self._words(min_words, max_words))
        return self._main[-1]

    def _text(self, min_words: int, max_words: int) -> str:
        return f"<p>{self._words(min_words, max_words)}</p>"

    def _words(self, min_words: int, max_words: int) -> str:
        return self._times(
            min_words, max_words, lambda: f"w{self._dice.randrange(10**6)} "
        ).rstrip()

    @staticmethod
    def _link(text: str) -> str:
        return f'<a href="/">{text}</a>'
