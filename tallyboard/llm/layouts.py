"""Synthetic training pages for the block labeller, built from corpus text in random layouts.

Crawled pages can only be labelled when their markup has role hints, yet those pages need a model
least. Reusing their text with the semantic tags and class names kept, mixed or removed helps the
model generalize to other pages.
"""

from random import Random

from tallyboard.llm.blocks import ROLES, Block, extract_leaf_blocks

# Private-use character that marks article text so it can be identified after parsing.
_ARTICLE_MARKER = "\ue000"

# Semantic HTML tag for each role that has one.
_TAG_BY_ROLE = {
    "article": "article",
    "main": "main",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}


def generate_synthetic_page(
    words: list[str], rng: Random
) -> tuple[list[Block], list[bool]]:
    """Generate a page from spans of HTML-escaped `words`; return its blocks and article labels."""
    blocks = extract_leaf_blocks(_LayoutGenerator(words, rng).page())
    labels = [_ARTICLE_MARKER in block.text for block in blocks]
    for block in blocks:
        block.text = block.text.replace(_ARTICLE_MARKER, "") or "-"
    return blocks, labels


class _LayoutGenerator:
    def __init__(self, words: list[str], rng: Random):
        self._words, self._random = words, rng
        self._telling = rng.choice([1, 1, 1, 0.7, 0, 0])
        self._semantic = rng.choice([1, 0.5, 0])
        self._paragraph_tag = rng.choice(["p", "p", "p", "p", "div"])

    def page(self) -> str:
        top = self._some(self._header, self._menu, self._notice, self._advert)
        before = self._some(self._menu, self._sidebar, self._advert, chance=0.25)
        after = self._some(
            self._comments, self._sidebar, self._advert, self._form, chance=0.4
        )
        middle = self._random.choice(
            [
                lambda: before + self._article() + after,
                lambda: f"<div>{before}{self._article()}{after}</div>",
                lambda: self._part("main", before + self._article() + after),
                lambda: before + self._part("main", self._article()) + after,
                lambda: before + self._part("main", self._story()) + after,
                lambda: f"<table><tr><td>{before}<td>{self._story()}<td>{after}</table>",
            ]
        )()
        bottom = self._some(self._footer, chance=0.85) + self._some(
            self._notice, chance=0.2
        )
        opening_tags = self._random.choice(
            ["<html><body>"] * 6 + ["<html><body><div>"] * 3 + [""]
        )
        if self._chance(0.06):
            return (
                opening_tags
                + self._random.choice([self._story, self._article, self._prose])()
            )
        if self._telling == 1 and self._chance(0.05):
            middle = before + after
        elif self._chance(0.08):
            # Some sites wrap everything in a form, or name the wrapper after a sidebar within it.
            middle = self._part(
                self._random.choice(["form", "sidebar", "menu"]), middle, telling=1
            )
        return opening_tags + top + middle + bottom

    def _article(self) -> str:
        return self._part("article", self._story())

    def _story(self) -> str:
        level = self._random.choice("1112")
        headline = self._some(
            lambda: f"<h{level}>{self._prose(14)}</h{level}>", chance=0.85
        )
        if level == "1" and self._chance(0.15):
            headline = f"<header>{headline}{self._some(lambda: self._line(6))}</header>"
        body = self._repeat(self._passage, 1, self._random.choice([2, 6, 12, 24]))
        if self._chance(0.25):
            body = self._part(self._random.choice(["article", "main"]), body)
        return headline + body + self._some(self._insert, chance=0.2)

    def _passage(self) -> str:
        tag = self._paragraph_tag
        if self._chance(0.72):
            return (
                f"<{tag}>{self._prose(self._random.choice([6, 60, 60, 160]))}</{tag}>"
            )
        list_tag = self._random.choice(["ul", "ol"])
        level = self._random.choice("223456")
        return self._random.choice(
            [
                lambda: f"<h{level}>{self._prose(8)}</h{level}>",
                lambda: f"<{list_tag}>{self._repeat(lambda: '<li>' + self._prose(20))}</{list_tag}>",
                lambda: f"<blockquote>{self._some(lambda: '<p>')}{self._prose()}</blockquote>",
                lambda: f"<pre>{self._prose()}</pre>",
                lambda: f"<figure><figcaption>{self._prose(12)}</figcaption></figure>",
                lambda: f"<dl><dt>{self._prose(3)}<dd>{self._prose(20)}</dl>",
                lambda: f"<section><h2>{self._prose(8)}</h2><p>{self._prose()}</section>",
                lambda: f"<div>{self._repeat(lambda: '<p>' + self._prose())}</div>",
                lambda: self._repeat(lambda: self._prose() + "<br><br>"),
                self._table,
                self._insert,
                self._insert,
            ]
        )()

    def _table(self) -> str:
        row = "<tr>" + self._repeat(
            lambda: self._random.choice(["<td>", "<th>"]) + self._prose(4)
        )
        return f"<table>{self._random.choice(['', '<thead>', '<tbody>'])}{row}</table>"

    def _insert(self) -> str:
        """Generate in-article boilerplate that is identifiable only by its markup or links."""
        role = self._random.choice(
            ["advert", "sidebar", "form", "notice", "footer", "comments"]
        )
        if self._chance(0.3):
            return self._part(role, self._links())
        return self._part(role, self._repeat(lambda: self._line(40), 1, 2), telling=1)

    def _header(self) -> str:
        title_template = self._random.choice(
            ["<h1>{}</h1>", "<div>{}</div>", "<a>{}</a>"]
        )
        content = self._some(lambda: self._line(12), self._menu, self._form, chance=0.4)
        return self._part("header", title_template.format(self._text(4)) + content)

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _notice(self) -> str:
        return self._part("notice", self._line(40) + self._some(self._link))

    def _advert(self) -> str:
        return self._part(
            "advert", self._random.choice([self._text, self._line, self._link])(25)
        )

    def _form(self) -> str:
        return self._part(
            "form", f"<form>{self._repeat(lambda: self._line(15), 1, 2)}</form>"
        )

    def _sidebar(self) -> str:
        content = self._some(
            self._links, lambda: self._line(70), self._teaser, chance=0.6
        )
        return self._part("sidebar", self._heading() + content)

    def _teaser(self) -> str:
        return self._part("article", f"<h3>{self._link(8)}</h3>{self._line(30)}")

    def _comments(self) -> str:
        def build_comment() -> str:
            author = self._random.choice([self._text, self._link])(3)
            return self._part(
                role, byline.format(author) + self._line(max_words), hint_probability
            )

        role = self._random.choice(["comments", "article"])
        max_words = self._random.choice([30, 120])
        byline = self._random.choice(["<div>{}</div>", "<h4>{}</h4>", "{}", ""])
        hint_probability = self._random.choice([0, int(self._telling)])
        return self._part(
            "comments", self._heading() + self._repeat(build_comment, 1, 6)
        )

    def _footer(self) -> str:
        legal_text = self._random.choice([self._text, self._line])(30)
        return self._part("footer", self._some(self._links, chance=0.4) + legal_text)

    def _part(self, role: str, inner_html: str, telling: float | None = None) -> str:
        """Wrap HTML in an element that may hint at its role with a semantic tag or class name.

        `telling` overrides the page's probability of including that hint.
        """
        tag = self._random.choice(["div", "div", "div", "section"])
        class_name = ""
        if self._chance(self._telling if telling is None else telling):
            if role in _TAG_BY_ROLE and self._chance(self._semantic):
                tag = _TAG_BY_ROLE[role]
            else:
                class_name = ROLES[role][0]
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _links(self) -> str:
        max_words = self._random.choice([2, 2, 10])
        if self._chance(0.7):
            return (
                f"<ul>{self._repeat(lambda: '<li>' + self._link(max_words), 2, 7)}</ul>"
            )
        return f"<div>{self._repeat(lambda: self._link(max_words) + ' | ', 2, 7)}</div>"

    def _heading(self) -> str:
        level = self._random.choice("234")
        return self._some(lambda: f"<h{level}>{self._text(3)}</h{level}>", chance=0.7)

    def _line(self, max_words: int) -> str:
        tag = self._random.choice(
            ["p", "p", "p", "div", "div", "span", "span", "h4", "li"]
        )
        return f"<{tag}>{self._text(max_words)}</{tag}>"

    def _link(self, max_words: int = 3) -> str:
        return f"<a>{self._text(max_words)}</a>"

    def _prose(self, max_words: int = 80) -> str:
        return (
            _ARTICLE_MARKER
            + self._some(self._link, chance=0.15)
            + " "
            + self._text(max_words)
        )

    def _text(self, max_words: int) -> str:
        start = self._random.randrange(len(self._words))
        text = " ".join(self._words[start : start + self._random.randint(1, max_words)])
        return text + self._some(lambda: ".", chance=0.8 if max_words > 14 else 0.3)

    def _repeat(self, builder, min_count: int = 2, max_count: int = 4) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _some(self, *builders, chance: float = 0.5) -> str:
        fragments = [builder() for builder in builders if self._chance(chance)]
        self._random.shuffle(fragments)
        return "".join(fragments)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
