"""Main text of web pages by composite text density."""

from __future__ import annotations

import html
import re
from collections.abc import Iterable
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>",
    re.S,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is plain characters up to their own end tag.
RAW = frozenset("script style title textarea noscript iframe noembed noframes xmp".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: A start tag closes these open elements, up to the nearest one of the second set.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"}),
}
PARAGRAPH_LIMITS = frozenset("table td th button object caption html".split())
#: Elements that never hold the article's own text.
ASIDE = frozenset(
    "head nav footer aside script style title textarea noscript iframe noembed noframes xmp template object svg annotation "
    "annotation-xml canvas audio video button select input label fieldset dialog menu".split()
)
#: Words of class, id and role attributes that name page furniture.
FURNITURE = frozenset(
    "advert adverts advertisement sponsored cookie cookies gdpr newsletter signup login popup modal overlay sidebar nav navbar "
    "breadcrumb breadcrumbs footer masthead comment comments disqus toolbar pagination pager complementary contentinfo".split()
)
#: Words that do so alone or beside layout words, but not in a name such as social-history.
OFTEN_FURNITURE = frozenset(
    "ad ads advertising sponsor sponsors promo promos promotion promotions banner consent notice notices alert subscribe "
    "subscription side menu navigation respond replies share sharing social related recommended widget search dialog".split()
)
LAYOUT = frozenset(
    "area articles bar block body bottom box button buttons center col column container content form frame group header holder icons "
    "inner item items left link links list main media message outer page panel posts primary results right row secondary section "
    "site slot stories text title top unit widgets wrap wrapper".split()
)
#: Of all these, the words that name readers' replies and notices.
REPLIES = frozenset("cookie cookies consent gdpr comment comments disqus respond replies".split())
MAIN = ("article", "main")
#: What may hold an article after all: forms and named elements, then replies and notices. The rest never does.
NAMED, REPLY, NEVER = 1, 2, 3


def furniture_kind(names: str) -> int:
    """What the names of an element, in lower case, tell of it: page furniture, replies or notices, or neither (0)."""
    kind = 0
    for name in names.split():
        parts = {p.rstrip("0123456789") for p in re.split("[_-]", name) if not p[:1].isdigit()} - {""}
        if parts & FURNITURE or parts & OFTEN_FURNITURE and parts <= OFTEN_FURNITURE | LAYOUT:
            kind = max(kind, REPLY if parts & REPLIES else NAMED)
    return kind


def density(chars: int, tags: int, link_chars: int, link_tags: int, link_share: float) -> float:
    """Characters per tag, lowered where links hold many of the characters."""
    if not chars:
        return 0.0
    base = log(chars / max(chars - link_chars, 1) * link_chars + link_share * chars + e)
    weight = chars / max(link_chars, 1) * max(tags, 1) / max(link_tags, 1)
    return chars / max(tags, 1) * log(max(weight, 1.0)) / max(log(base), 0.1)


def inherited(parents: list[int], own: list[bool]) -> list[bool]:
    """Whether an element or one around it is marked."""
    marked = []
    for up, mark in zip(parents, own):
        marked.append(mark or up >= 0 and marked[up])
    return marked


def densities(tags: list[str], parents: list[int], dropped: list[bool], *counts: list[int]) -> tuple[list[int], list[int], list[float], list[float]]:
    """Characters, those in links, and density of each element that isn't dropped, and the sum of its children's densities."""
    chars, elements, link_chars, link_tags = map(list, counts)
    for node in range(len(tags) - 1, -1, -1):
        if dropped[node]:
            chars[node] = 0
        elif node:
            up = parents[node]
            chars[up] += chars[node]
            elements[up] += elements[node] + 1
            link_chars[up] += link_chars[node]
            link_tags[up] += link_tags[node] + (tags[node] == "a")
    share = link_chars[0] / max(chars[0], 1)
    dense = [0.0 if d else density(*x, share) for d, *x in zip(dropped, chars, elements, link_chars, link_tags)]
    sums = [0.0] * len(tags)
    for node in range(1, len(tags)):
        sums[parents[node]] += dense[node]
    return chars, link_chars, dense, sums


def without_furniture(tags: list[str], parents: list[int], kinds: list[int], *counts: list[int]) -> list[bool]:
    """Which elements are dropped: all furniture but what holds the article.

    The article is sought in article and main elements outside furniture, else in those
    inside, else everywhere: it is the densest subtree, or what holds most of its characters.
    """
    for level in (NAMED, REPLY):
        chars, _, dense, sums = densities(tags, parents, inherited(parents, [k > level for k in kinds]), *counts)
        if chars[0]:
            break
    furniture, filled = inherited(parents, [k > 0 for k in kinds]), [n for n in range(len(tags)) if chars[n]]
    tops = {n for n in filled if tags[n] in MAIN}
    tops = {n for n in tops if not furniture[n]} or tops
    inside = inherited(parents, [n in tops for n in range(len(tags))])
    best = max((n for n in filled if inside[n] or not tops), key=lambda n: (sums[n], dense[n]), default=0)
    heaviest: dict[int, int] = {}
    for node in filled[1:]:
        if 2 * chars[node] > chars[parents[node]]:
            heaviest[parents[node]] = node
    while best in heaviest:
        best = heaviest[best]
    kinds = [*kinds]
    while best >= 0:
        kinds[best], best = 0, parents[best]
    return inherited(parents, [k > 0 for k in kinds])


def main_text(page: str | None) -> str:
    """The article's blocks in page order, one per line; empty if the page has no text."""
    page = page or ""
    tags, parents, kinds, never, linked = ["html"], [-1], [0], [False], [False]
    chars, elements, link_chars, link_tags = [0], [0], [0], [0]
    stack = [0]
    places: dict[str, list[int]] = {}  # where elements of each name stand in the stack
    runs: list[tuple[int, str] | None] = []  # text with its element; None ends a block
    at = 0

    def text(raw: str) -> None:
        if raw:
            node = stack[-1]
            if not never[node]:
                raw = html.unescape(raw) if "&" in raw else raw
                runs.append((node, raw))
                n = len("".join(raw.split()))
                chars[node] += n
                if linked[node]:
                    link_chars[node] += n

    def innermost(names: Iterable[str]) -> int:
        return max((places[n][-1] for n in names if places.get(n)), default=0)

    def close(depth: int) -> None:
        """End the element at this place and all inside it; 0 ends nothing."""
        while 0 < depth < len(stack):
            places[tags[stack.pop()]].pop()

    last = page.rfind(">") + 1  # no tag ends beyond
    while (m := TOKEN.search(page, at, last)) is not None:
        text(page[at : m.start()])
        at = m.end()
        if m[0].startswith("<!--") and not m[0].endswith("-->"):
            at = len(page)
        name = m[2] or m[5]
        if not name:
            continue
        name, closing, attributes = name.lower(), m[1] or m[4], m[3] or m[6] or ""
        block = name in BLOCKS
        if closing:
            close(innermost([name]))
            if block:
                runs.append(None)
            continue
        if block:
            runs.append(None)
            if (depth := innermost("p")) > innermost(PARAGRAPH_LIMITS):  # a block ends an open paragraph
                close(depth)
        if name in CLOSES:
            closed, limits = CLOSES[name]
            if (depth := innermost(closed)) > innermost(limits):
                close(depth)
        parent = stack[-1]
        if name == "br":
            runs.append((parent, " "))
        if name in ("html", "br", "wbr"):
            elements[parent] += name == "br"
            continue
        kind = NEVER if name in ASIDE or name == "header" and not innermost(MAIN) else 0
        kind = NAMED if name == "form" else kind
        if kind < NEVER and attributes and name not in ("body", *MAIN):
            kind = max(kind, furniture_kind(" ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower()))
        node = len(tags)
        tags.append(name)
        parents.append(parent)
        kinds.append(kind)
        never.append(never[parent] or kind == NEVER)
        linked.append(linked[parent] or name == "a")
        chars.append(0)
        elements.append(0)
        link_chars.append(0)
        link_tags.append(0)
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID:
            places.setdefault(name, []).append(len(stack))
            stack.append(node)
    text(page[at:].partition("<!--")[0])

    counts = chars, elements, link_chars, link_tags
    named = any(0 < k < NEVER for k in kinds)
    dropped = without_furniture(tags, parents, kinds, *counts) if named else never
    filled, in_links, dense, sums = densities(tags, parents, dropped, *counts)
    best = max(range(len(tags)), key=lambda n: (sums[n], dense[n]))

    path = [best]
    while parents[path[-1]] >= 0:
        path.append(parents[path[-1]])
    top = next((n for n in reversed(path) if tags[n] in MAIN), best)  # the article that holds the densest subtree
    least = min(dense[n] for n in path)
    kept, on_path = [False] * len(tags), {*path[path.index(top) + 1 :]}
    for node in range(len(tags)):
        up = parents[node]
        inside = up >= 0 and kept[up] and up not in on_path
        prose = dense[node] >= least or 2 * in_links[node] < filled[node] or tags[node][0] == "h" and tags[node][1:].isdigit()
        beside = up in on_path and node not in on_path and prose
        kept[node] = not dropped[node] and (inside or node == top or node in on_path or beside)

    blocks: list[str] = []
    current: list[str] = []
    for run in [*runs, None]:
        if run is None:
            if line := " ".join("".join(current).split()):
                blocks.append(line)
            current = []
        elif kept[run[0]]:
            current.append(run[1])
    return "\n".join(blocks)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text, n_chars) per page row, repeated or not; a null or empty page has an empty text.

    Every element's density is its characters per tag, adjusted for links. The subtree
    whose children's densities have the largest sum is the article; elements beside the
    path from it to the body stay if they are at least as dense as the least dense
    element of that path, or if less than half of their text is links. Menus, adverts and other
    page furniture never count; a form, or an element only named like furniture, does if it
    holds the article. The time a page takes grows with its length, however deep it nests.
    An empty table gives no rows; other columns are left out.
    """

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype="object")

    found = pages.select(F.col(id_col), F.col(url_col), text(F.col(html_col)).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
