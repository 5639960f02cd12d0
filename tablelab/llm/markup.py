"""Reading web pages leniently into blocks of text and the boxes that hold them."""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape

import xxhash

#: Elements whose content is never text of the page.
_RAW = "script|style|title|textarea|noscript|iframe|template|noembed|noframes"
_TOKEN = re.compile(
    r"<!--(?:>|->|.*?(?:-->|\Z))"
    rf"|(?i:<({_RAW})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*(?:>|\Z)|\Z))"
    r"|<[!?][^>]*(?:>|\Z)"
    # In attributes a > may stand within quotes.
    r"""|<(/?)([a-zA-Z][^\s/>]*)([^>=]*+(?:=\s*(?:"[^"]*"|'[^']*'|)[^>=]*+)*+)(?:>|\Z)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""(?i)(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_PIECES = re.compile(r"[-_:]+|(?<=[a-z])(?=[A-Z])")

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = set(
    "address article aside blockquote caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol "
    "optgroup option p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that carry the text of an article.
_PROSE = set("article blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li main p pre td th".split())
#: A start tag ends these elements if they are open in the same list, table or text.
_ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
    "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"}, "tfoot": {"td", "th", "tr", "thead", "tbody"},
}

#: Elements and roles that are no part of an article by definition.
_APART = set(
    "aside audio button canvas dialog footer form menu nav object search select svg video".split()
)
_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search "
    "toolbar".split()
)
#: Parts of class names and ids that say the same.
_NAMES = set(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice notices pager pagination popup promo related respond share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar".split()
)
#: With these a name tells about the box around, as in "has-sidebar" and "content-with-menu".
_AROUND = set("has with no without content main".split())


@lru_cache(maxsize=65536)
def _marks(tag: str, attributes: str) -> tuple[str, bool, bool, bool]:
    """How an element looks, whether its names say that it is no article text, whether they say
    that it is the page's header, and whether it is marked as the main text."""
    names, classes, role = [], "", ""
    for key, *values in _ATTRIBUTE.findall(attributes):
        value = "".join(values)
        if key.lower() == "role":
            role = value.strip().lower()
            continue
        names += value.split()
        if key.lower() == "class":
            classes = " ".join(sorted(value.split()))
    named = header = False
    for name in names:
        pieces = [p.lower() for p in _PIECES.split(name)]
        if not _AROUND.intersection(pieces):
            # The classes of an article also list its subjects.
            named |= not _NAMES.isdisjoint(pieces[:1] if tag == "article" else pieces)
            header |= name.lower() in ("header", "site-header", "page-header")
    main = tag in ("article", "main") or role in ("article", "main")
    return f"{tag}.{classes}", (named and tag != "main") or role in _ROLES, header or tag == "header", main


class Page:
    """The elements of a page in page order, and its text.

    Element 0 is the page itself. ``runs`` has (element, text) pairs; a text of None ends a
    block. ``apart`` marks elements that are no article text by their tag or name, ``prose``
    those that carry the text of a marked article.
    """

    def __init__(self, html: str) -> None:
        self.looks, self.parents = [""], [-1]
        self.apart, self.prose = [False], [False]
        self.runs: list[tuple[int, str | None]] = []
        self._tags, self._inside, self._wrappers, self._mains = [""], [False], [], []
        self._read(html)
        self._spare_wrappers()

    def _open(self, tag: str, parent: int, marks: tuple[str, bool, bool, bool]) -> int:
        look, named, header, main = marks
        inside = self._inside[parent]
        node = len(self.looks)
        if main and not named:
            self._mains.append(node)
        elif tag == "form" or (named and tag not in _APART):
            self._wrappers.append(node)
        self.looks.append(look)
        self.parents.append(parent)
        self.apart.append(named or tag in _APART or (header and not inside))
        self._tags.append(tag)
        self._inside.append(inside or main)
        self.prose.append((inside or main) and tag in _PROSE)
        return node

    def _read(self, html: str) -> None:
        stack, runs, at = [0], self.runs, 0
        inline = 0  # how many elements of the name of an open inline element are open in it
        for token in _TOKEN.finditer(html):
            if token.start() > at:
                runs.append((stack[-1], html[at : token.start()]))
            at = token.end()
            _, closing, tag, attributes = token.groups()
            if tag is None:
                continue
            tag = tag.lower()
            top = stack[-1]
            if tag in _BLOCKS:
                runs.append((top, None))
                if inline:
                    inline = 0
                    stack.pop()
                if closing:
                    self._close(stack, tag)
                    continue
                ends = _ENDS.get(tag, ())
                while self._tags[stack[-1]] == "p" or self._tags[stack[-1]] in ends:
                    stack.pop()
                stack.append(self._open(tag, stack[-1], _marks(tag, attributes if "=" in attributes else "")))
            elif tag == "br":
                runs.append((top, "\n"))
            elif tag == "hr":
                runs.append((top, None))
            elif inline:
                if tag == self._tags[top]:
                    inline += -1 if closing else 1
                    if not inline:
                        stack.pop()
            elif not closing and tag not in _VOID and (tag in _APART or _ATTRIBUTE.search(attributes)):
                marks = _marks(tag, attributes)
                if marks[1] or tag in _APART:
                    stack.append(self._open(tag, top, marks))
                    inline = 1
        if at < len(html):
            runs.append((stack[-1], html[at:]))
        runs.append((0, None))

    def _close(self, stack: list[int], tag: str) -> None:
        """End the innermost open ``tag`` with all that is open in it; a table cell holds its own."""
        cells = tag not in ("table", "thead", "tbody", "tfoot", "tr", "td", "th")
        for k in range(len(stack) - 1, 0, -1):
            if self._tags[stack[k]] == tag:
                del stack[k:]
                return
            if cells and self._tags[stack[k]] in ("td", "th"):
                return

    def _spare_wrappers(self) -> None:
        """A named box or form around the longest marked article is only a frame of it."""
        if not self._wrappers or not self._mains:
            return
        sizes = [0] * len(self.looks)
        for node, text in self.runs:
            sizes[node] += len(text or "")
        for node in range(len(sizes) - 1, 0, -1):
            sizes[self.parents[node]] += sizes[node]
        node = max(self._mains, key=lambda n: sizes[n])
        while node > 0:
            if node in self._wrappers:
                self.apart[node] = False
            node = self.parents[node]

    def holds_prose(self) -> list[bool]:
        """For each element, whether it or one in it carries the text of a marked article."""
        holds = self.prose.copy()
        for node in range(len(holds) - 1, 0, -1):
            if holds[node]:
                holds[self.parents[node]] = True
        return holds

    def places(self, site: str) -> list[tuple[int, int]]:
        """The place of each element in the site's style tree, and what the page has there.

        A place is known by the elements beside it and those above. What is there is the look of
        the elements within and the text directly in it. Both are 64-bit hashes.
        """
        inner: list[list[str]] = [[] for _ in self.looks]
        order = [0] * len(self.looks)
        for node in range(1, len(self.looks)):
            siblings = inner[self.parents[node]]
            order[node] = len(siblings)
            siblings.append(self.looks[node])
        own: list[list[str]] = [[] for _ in self.looks]
        for node, text in self.runs:
            if text and not text.isspace():
                own[node].append(text)
        styles = [" ".join(looks) for looks in inner]
        places, found = [xxhash.xxh64_intdigest(site)], []
        for node, style in enumerate(styles):
            if node:
                parent = self.parents[node]
                places.append(
                    xxhash.xxh64_intdigest(f"{places[parent]} {order[node]} {styles[parent]}")
                )
            text = "\n".join(own[node])
            found.append((places[node], xxhash.xxh64_intdigest(f"{style}\n{text}")))
        return found

    def text(self, removed: list[bool]) -> str:
        """The page's blocks outside the removed elements, one per line."""
        gone = removed.copy()
        for node in range(1, len(gone)):
            gone[node] |= gone[self.parents[node]]
        blocks, parts = [], []
        for node, text in self.runs:
            if text is None:
                if parts:
                    blocks.append(" ".join("".join(parts).split()))
                    parts = []
            elif not gone[node]:
                parts.append(unescape(text) if "&" in text else text)
        return "\n".join(filter(None, blocks))
