"""Split HTML into leaf text blocks and extract features from each block's tag path and words."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyboard.llm.ragged import segment_ids
from tallyboard.llm.texts import Words

# HTML element categories: block-level, void (no end tag) and skipped (no visible page text).
BLOCK_TAGS = (
    """html body main article section header footer nav aside div center form fieldset
    legend dialog menu details summary address h1 h2 h3 h4 h5 h6 hgroup p pre blockquote figure
    figcaption ul ol li dl dt dd table caption thead tbody tfoot tr th td hr""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    """title script style noscript template iframe object canvas svg audio video select textarea
    button""".split()
)

# Open elements that a start tag implicitly closes. Any block also closes a paragraph or heading.
_PARAGRAPH_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "th": {"th", "td"},
    "td": {"th", "td"},
    "tr": {"th", "td", "tr"},
}

# Page region roles and the keywords that commonly identify them in tags, classes, ids and roles.
ROLES = {
    "article": "article post entry story prose articlebody".split(),
    "main": "main content contents maincontent primary".split(),
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs crumbs pagination pager toc".split(),
    "header": "header masthead topbar hdr logo".split(),
    "footer": "footer foot ftr contentinfo copyright legal colophon".split(),
    "sidebar": "aside sidebar side rail widget related recommended popular complementary".split(),
    "notice": "notice cookie cookies consent gdpr alert dialog modal popup paywall".split(),
    "advert": "ad ads advert adverts advertisement banner promo sponsor sponsored".split(),
    "form": "form search login signup subscribe newsletter share sharing social".split(),
    "comments": "comment comments commentlist reply replies responses discussion".split(),
}

_ROLE_BY_KEYWORD = {
    keyword: role for role, keywords in ROLES.items() for keyword in keywords
}
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" and "tag-social" do not indicate an element's role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:tag|category)[-_]\S*|\b(?:has|with|no)[-_]\S*"
)

# A path is encoded as a bitmask: the low bits hold all tags and roles along it, and the high bits
# hold its last tag and innermost roles.
_TAG_BIT = {tag: 1 << index for index, tag in enumerate(BLOCK_TAGS)}
_ROLE_BIT = {role: 1 << index for index, role in enumerate(ROLES, len(BLOCK_TAGS))}
_STEP_BITS = len(BLOCK_TAGS) + len(ROLES)
_CONTENT_MASK = _ROLE_BIT["article"] | _ROLE_BIT["main"]
_BOILERPLATE_MASK = sum(_ROLE_BIT.values()) - _CONTENT_MASK

WORD_BUCKETS = 32
NUM_FEATURES = 2 * _STEP_BITS + 12 + WORD_BUCKETS


@dataclass(eq=False)
class Element:
    """A block-level element; `prose` is the number of non-link characters in its subtree."""

    tag: str
    parent: "Element | None" = None
    roles: int = 0
    prose: int = 0

    def __post_init__(self):
        parent = self.parent
        self.path = _TAG_BIT[self.tag] | self.roles | (parent.path if parent else 0)
        self.depth = parent.depth + 1 if parent else 0
        self.region = parent.region if parent and not self.roles else self


@dataclass
class Block:
    """A leaf block of text.

    `shared_depth` is the depth of the lowest common ancestor of this block and the previous one.
    """

    text: str
    element: Element
    link_share: float
    shared_depth: int


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with entities decoded and whitespace collapsed.

    Missing and unmatched end tags are tolerated. One <br> is a space, and two in a row end a block.
    """
    parser = _BlockParser()
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    return parser.blocks


def infer_labels_from_markup(blocks: list[Block]) -> list[bool] | None:
    """Label each block as article content or not, based on the page's markup.

    Return None unless there is more article text than text with no role, since the marked-up
    article may only be a teaser.
    """
    labels, article_char_margin = [], 0
    for block in blocks:
        roles = block.element.path & (_BOILERPLATE_MASK | _ROLE_BIT["article"])
        is_headline = (
            block.element.tag == "h1"
            and roles == _ROLE_BIT["article"] | _ROLE_BIT["header"]
        )
        labels.append(roles == _ROLE_BIT["article"] or is_headline)
        article_char_margin += len(block.text) * (labels[-1] - (not roles))
    return labels if article_char_margin > 0 else None


def build_block_features(pages: list[list[Block]]) -> np.ndarray:
    """Build a matrix of tag path, shape and hashed word features, with one row per block."""
    blocks = [block for page in pages for block in page]
    if not blocks:
        return np.zeros((0, NUM_FEATURES), np.float32)
    num_bytes = -(-2 * _STEP_BITS // 8)
    paths = b"".join(
        _path_bits(block.element).to_bytes(num_bytes, "little") for block in blocks
    )
    paths = np.frombuffer(paths, np.uint8).reshape(-1, num_bytes)
    feature_groups = [
        np.unpackbits(paths, axis=1, count=2 * _STEP_BITS, bitorder="little"),
        [row for page in pages for row in _shape_features(page)],
        _hashed_word_features(pa.array([block.text for block in blocks])),
    ]
    return np.hstack(feature_groups, dtype=np.float32)


def _path_bits(element: Element) -> int:
    return element.path | (_TAG_BIT[element.tag] | element.region.roles) << _STEP_BITS


def _shape_features(page: list[Block]) -> list[tuple[float, ...]]:
    """Compute length, link density and DOM context features for each block.

    The context includes the fraction of the page's non-link text in the enclosing elements.
    """
    total_prose = sum(len(block.text) * (1 - block.link_share) for block in page) + 1
    has_content_markup = any(block.element.path & _CONTENT_MASK for block in page)
    rows, prev_depth = [], 0
    for block in page:
        element = block.element
        parent = element.parent or element
        containers = (element, parent, parent.parent or parent, element.region)
        levels_up = prev_depth - block.shared_depth
        levels_down = element.depth - block.shared_depth
        rows.append(
            (
                min(len(block.text).bit_length(), 10) / 5 - 1,
                block.link_share,
                block.text[-1] in ".!?",
                min(levels_up, 4) / 2,
                min(levels_down, 4) / 2,
                max(levels_up, levels_down) <= 1,
                has_content_markup,
                element.region.roles & _BOILERPLATE_MASK > 0,
                *(container.prose / total_prose for container in containers),
            )
        )
        prev_depth = element.depth
    return rows


def _hashed_word_features(texts: pa.Array) -> np.ndarray:
    """Return the fraction of each text's lowercased words in each hash bucket."""
    words = Words(pc.ascii_lower(texts))
    encoded = words.strings().dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    buckets = np.fromiter(map(crc32, vocabulary), np.int64) % WORD_BUCKETS
    flat_indices = (
        segment_ids(words.offsets) * WORD_BUCKETS + buckets[encoded.indices.to_numpy()]
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    return counts / words.counts[:, None]


def _infer_roles(tag: str, attributes: dict[str, str | None]) -> int:
    """Infer an element's role bitmask from its tag and attributes.

    Boilerplate roles take precedence, so "post-footer" is a footer rather than an article.
    """
    words = [tag]
    if attributes and tag not in ("html", "body"):
        attr_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        words += _NAME_WORD.findall(_MODIFIER_CLASS_PATTERN.sub("", attr_text))
    roles = sum(
        {_ROLE_BIT.get(_ROLE_BY_KEYWORD.get(word.lower()), 0) for word in words}
    )
    return roles & _BOILERPLATE_MASK or roles


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return "hidden" in attributes or "display:none" in style


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._element = Element("body")
        self._open: list[str] = []
        self._counts = Counter()
        self._unseen_from: int | None = None
        self._text: list[str] = []
        self._linked = self._shared_depth = 0
        self._after_break = False

    def handle_starttag(self, tag, attrs):
        if tag in _TAG_BIT:
            while self._is_ended_by(tag):
                self._close_innermost()
            if self._unseen_from is None:
                self._end_block()
        elif tag == "br" and self._unseen_from is None:
            if self._after_break:
                self._end_block()
            self.handle_data(" ")
            self._after_break = True
        if tag in _VOID_TAGS:
            return
        attributes = dict(attrs)
        if self._unseen_from is None:
            if (
                tag in _SKIPPED_TAGS
                or attrs
                and tag != "body"
                and _is_hidden(attributes)
            ):
                self._unseen_from = len(self._open)
            elif tag in _TAG_BIT:
                self._element = Element(
                    tag, self._element, _infer_roles(tag, attributes)
                )
        self._open.append(tag)
        self._counts[tag] += 1

    def handle_endtag(self, tag):
        target_count = self._counts[tag] - 1
        while self._counts[tag] > max(target_count, 0):
            self._close_innermost()

    def handle_data(self, data):
        if self._unseen_from is None:
            self._text.append(data)
            self._linked += len(data) if self._counts["a"] else 0
            self._after_break &= data.isspace()

    def parse_marked_section(self, i, report=True):
        """Skip "<![...>" sections as browsers do; the base class raises on most of them."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        while self._open:
            self._close_innermost()
        self._end_block()

    def _is_ended_by(self, tag: str) -> bool:
        innermost = self._element.tag if self._unseen_from is None else self._open[-1]
        return innermost in _PARAGRAPH_TAGS or innermost in _IMPLIED_END_TAGS.get(
            tag, ()
        )

    def _close_innermost(self) -> None:
        tag = self._open.pop()
        self._counts[tag] -= 1
        if self._unseen_from == len(self._open):
            self._unseen_from = None
        elif self._unseen_from is None and tag in _TAG_BIT:
            self._end_block()
            closed_element, self._element = self._element, self._element.parent
            self._element.prose += closed_element.prose
            self._shared_depth = min(self._shared_depth, self._element.depth)

    def _end_block(self) -> None:
        raw_text = "".join(self._text)
        if text := " ".join(raw_text.split()):
            link_density = min(self._linked / len(text), 1)
            self.blocks.append(
                Block(text, self._element, link_density, self._shared_depth)
            )
            self._element.prose += len(text) * (1 - link_density)
            self._shared_depth = self._element.depth
        self._text, self._linked, self._after_break = [], 0, False
