"""Parse HTML pages into trees of block elements and text blocks, and extract per-node features."""

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser

import numpy as np

from downrange.llm.arrays import lengths_to_offsets, find_run_starts

# Block-level HTML tags, grouped by role.
ROLES = {
    "text": "",
    "page": "",
    "paragraph": "p blockquote pre address figure figcaption",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup summary",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "article": "article main",
    "menu": "nav menu",
    "header": "header",
    "footer": "footer",
    "aside": "aside dialog",
    "form": "form fieldset legend search",
    "box": "div section center details",
}
# Elements whose content is never rendered as body text.
SKIPPED_TAGS = frozenset(
    "script style title template noscript svg iframe object select textarea button video audio"
    " canvas".split()
)
# Start tag -> open elements that it implicitly closes, since their end tags are optional.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    "tfoot": {"td", "th", "tr", "tbody"},
}
# Token patterns by category, matched against the class, id, role and itemprop attributes.
ATTRIBUTE_TOKENS = {
    "content": r"article|content|\bmain|\bpost|entry|story|\btext\b|\bbody\b|prose|blog",
    "menu": r"nav|menu|crumb|pagina|pager|toolbar|topbar|\btabs\b|skip|\blinks\b",
    "frame": r"head(?!line|ing)|\bhdr\b|\btop\b|logo|brand",
    "footer": r"foot(?!note)|\bftr\b|bottom|copyright|legal|colophon|contentinfo|imprint",
    "aside": r"side|widget|related|recommend|popular|trending|\brail\b|complementary|teaser|\bmore",
    "advert": r"\bads?\b|advert|adsby|adbox|adslot|sponsor|promo|banner|commercial|partner",
    "comment": r"comment(?!ary)|\bcmts?\b|repl(y|ies)|discuss|disqus|respon(d|ses?\b)|feedback",
    "notice": r"cookie|consent|gdpr|notice|alert|modal|popup|overlay|dialog|disclaim|paywall",
    "action": r"shar(e|ing)|social|newsletter|subscri|sign ?up|login|search|\bform\b|\btags\b",
    "hidden": r"hidden|\bsr only",
}
# Modifier tokens such as `has-sidebar` describe the surrounding layout, not the element itself.
_MODIFIER = re.compile(r"(?<![a-z])(?:has|with|without|no)[-_]\S+")

ROLE = {name: role_id for role_id, name in enumerate(ROLES)}
_ROLE_OF_TAG = {tag: ROLE[name] for name, tags in ROLES.items() for tag in tags.split()}
_TOKEN_PATTERNS = [re.compile(pattern) for pattern in ATTRIBUTE_TOKENS.values()]
_LANDMARKS = [
    ROLE[name] for name in ("article", "menu", "header", "footer", "aside", "form")
]
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Forest:
    """DOM nodes for a batch of pages in document order, so parents precede their children.

    `texts` holds the content of each text block and is empty for elements. Each page root is
    its own parent. Elements that contain no text are omitted.
    """

    def __init__(self, pages: Iterable[str]):
        nodes, self.texts = [], []
        for html in pages:
            _TreeBuilder(nodes, self.texts).read(html)
        columns = np.array(nodes, np.int64).reshape(-1, 6).T
        (
            self.parent,
            self.depth,
            self.role,
            self.tokens,
            self.linked,
            self.inline_tags,
        ) = columns
        self.roots = np.flatnonzero(self.depth == 0)
        self.page = np.cumsum(self.depth == 0) - 1
        self.is_text = self.role == ROLE["text"]
        by_depth = np.argsort(self.depth, kind="stable")
        self.levels = np.split(by_depth, find_run_starts(self.depth[by_depth]))[2:]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its descendants."""
        sums = values.astype(np.float64)
        for level in reversed(self.levels):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def features(self) -> np.ndarray:
        """Return a matrix of markup, subtree, ancestor and sibling features, one row per node."""
        text_lengths = np.fromiter(map(len, self.texts), np.int64, len(self.texts))
        is_title = self.role == ROLE["title"]
        root = self.roots[self.page]
        stats = (
            text_lengths,
            self.linked,
            self.is_text,
            self.inline_tags + ~self.is_text,
            is_title,
        )
        chars, link_chars, blocks, tags, titles = map(self.subtree_sums, stats)
        prose_chars = np.isin(self.role, [ROLE["text"], ROLE["paragraph"]]) * (
            chars - link_chars
        )
        subtree_features = np.column_stack(
            (
                link_chars / np.maximum(chars, 1),
                (chars - link_chars) / np.maximum(chars - link_chars, 1)[root],
                np.bincount(self.parent, prose_chars, len(prose_chars))
                / np.maximum(chars, 1),
                titles > 0,
                blocks,
            )
        )
        chars_before = lengths_to_offsets(text_lengths)[:-1]
        titles_before = lengths_to_offsets(is_title)[:-1]
        return np.column_stack(
            (
                *self._markup_features(titles > 0),
                chars,
                chars / np.maximum(tags, 1),
                subtree_features,
                subtree_features[self.parent],
                subtree_features[self.parent[self.parent]],
                self.depth,
                (chars_before - chars_before[root]) / np.maximum(chars[root], 1),
                titles_before > titles_before[root],
                titles[root] > 0,
                *self._sibling_features(chars),
            )
        ).astype(np.float32)

    def _markup_features(self, has_title: np.ndarray) -> tuple[np.ndarray, ...]:
        """Encode each node's role and its own, inherited and nearest content/boilerplate flags."""
        roles = self.role[:, None] == np.arange(len(ROLES))
        tokens = self.tokens[:, None] >> np.arange(len(ATTRIBUTE_TOKENS)) & 1 == 1
        content = np.column_stack((roles[:, _LANDMARKS[0]], tokens[:, 0]))
        boilerplate = np.column_stack((roles[:, _LANDMARKS[1:]], tokens[:, 1:]))
        is_boilerplate = boilerplate.any(axis=1)
        inherited = np.column_stack((content, boilerplate, is_boilerplate & ~has_title))
        nearest = np.where(is_boilerplate, -1, content.any(axis=1))
        for level in self.levels:
            inherited[level] |= inherited[self.parent[level]]
            nearest[level] = np.where(
                nearest[level], nearest[level], nearest[self.parent[level]]
            )
        page_has_content = self.subtree_sums(content)[self.roots[self.page]] > 0
        return (
            roles,
            is_boilerplate,
            content.any(axis=1),
            inherited,
            nearest,
            page_has_content,
        )

    def _sibling_features(self, chars: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each node's sibling count, same-role sibling fraction and relative text length."""
        n_siblings = np.bincount(self.parent, minlength=len(chars))[self.parent]
        group_keys = self.parent * len(ROLES) + self.role
        ratio = chars / np.maximum(chars[self.parent], 1)
        return (
            n_siblings,
            np.bincount(group_keys)[group_keys] / n_siblings,
            ratio,
            ratio * n_siblings,
        )


class _TreeBuilder(HTMLParser):
    """Parse one page into `nodes` and `texts`. Elements are added lazily once they contain text."""

    def __init__(self, nodes: list[tuple[int, ...]], texts: list[str]):
        super().__init__()
        self.nodes, self.texts = nodes, texts
        self.open: list[tuple[str, int]] = []
        self.open_tags: Counter = Counter()
        self.path = [len(nodes)]
        self.unseen, self.unseen_depth = None, 0
        self.in_link = False
        self.pieces = []
        self.linked = 0
        self.inline_tags = 0
        self._add(ROLE["page"], depth=0)

    def read(self, html: str) -> None:
        self.feed(html)
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen_depth:
            self.unseen_depth += tag == self.unseen
        elif tag in SKIPPED_TAGS:
            self.unseen, self.unseen_depth = tag, 1
        elif tag in _ROLE_OF_TAG:
            self._end_block()
            while self.open and self.open[-1][0] in {
                "p",
                *IMPLICITLY_CLOSED_BY.get(tag, ()),
            }:
                self._end_element()
            self.open.append((tag, _token_bitmask(attrs)))
            self.open_tags[tag] += 1
        elif tag in ("br", "hr"):
            self._end_block()
        else:
            self.inline_tags += 1
            self.in_link |= tag == "a" and any(name == "href" for name, _ in attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.unseen_depth:
            self.unseen_depth -= tag == self.unseen
        elif self.open_tags[tag]:
            self._end_block()
            while self._end_element() != tag:
                pass
            self.in_link = False
        elif tag == "a":
            self.in_link = False

    def handle_data(self, data: str) -> None:
        if not self.unseen_depth:
            self.pieces.append(data)
            self.linked += self.in_link * len(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat `<![...>` as a comment, as browsers do; the base class raises on unknown ones."""
        return self.parse_bogus_comment(start, report)

    def _end_element(self) -> str:
        tag, _ = self.open.pop()
        self.open_tags[tag] -= 1
        del self.path[len(self.open) + 1 :]
        return tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            for tag, token_mask in self.open[len(self.path) - 1 :]:
                self._add(_ROLE_OF_TAG[tag], len(self.path), token_mask)
                self.path.append(len(self.nodes) - 1)
            self._add(ROLE["text"], len(self.path), text=text)
        self.pieces, self.linked, self.inline_tags = [], 0, 0

    def _add(self, role: int, depth: int, token_mask: int = 0, text: str = "") -> None:
        inline_counts = (
            (min(self.linked, len(text)), self.inline_tags) if text else (0, 0)
        )
        self.nodes.append((self.path[-1], depth, role, token_mask, *inline_counts))
        self.texts.append(text)


def _token_bitmask(attrs: list[tuple[str, str | None]]) -> int:
    """Return a bitmask of the `ATTRIBUTE_TOKENS` categories that match an element's attributes."""
    if not attrs:
        return 0
    values = {name: value or "" for name, value in attrs}
    attr_text = " ".join(values.get(name, "") for name in _NAMING_ATTRIBUTES)
    attr_text = _MODIFIER.sub(
        " ", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", attr_text).lower()
    )
    is_hidden = "hidden" in values or values.get("aria-hidden") == "true"
    if is_hidden or _HIDDEN_STYLE.search(values.get("style", "")):
        attr_text += " hidden"
    words = re.sub(r"[^a-z]+", " ", attr_text)
    return sum(
        1 << bit for bit, pattern in enumerate(_TOKEN_PATTERNS) if pattern.search(words)
    )
