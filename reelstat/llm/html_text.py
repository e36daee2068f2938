"""The main text of web pages, found by the tag paths that carry it.

A page falls into blocks of text, each at the end of a path of tags. Per path, the length of its
text and its punctuation are added up and related to its number of blocks; these ratios are
smoothed over neighbouring blocks, fused into one, and added up per enclosing element. The element
with the largest sum holds the article; the article or main element around it is taken whole, and
others count as part of it from a share of that sum on. Elements whose tag, role, class or id says
that they hold menus, notices, adverts, forms, comments and the like are left out beforehand,
unless they wrap the page's main part.

Real pages leave out end tags. A head ends at the first element that can't stand in it, and a menu or
the like that is never closed ends where an article or main element begins. A header belongs to the text
inside an article only. Elements are numbered and know the one around them, so the time for a page grows
with its size, however deeply it is nested.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

SHARE = 0.3  # of the best element's sum that another needs

#: Elements that never hold main text.
SKIPPED = frozenset("head title script style noscript template nav header footer aside button select option textarea input label dialog menu iframe object svg canvas audio video".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that don't end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that can stand in a head.
IN_HEAD = frozenset("title meta link script style base noscript template".split())
#: Words that mark an element as no part of the main text, if a name in its class, id or role has no others but those of BESIDE.
MARKED = frozenset(
    "ad ads advert adverts advertisement advertising adsense banner sponsor sponsored sponsors promo promotion promoted nav navbar navigation menu submenu breadcrumb breadcrumbs "
    "sidebar complementary footer contentinfo header masthead toolbar cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login "
    "share sharing social related recommended recommendations widget pagination pager comment comments commentlist disqus reply replies respond search skip".split()
)
BESIDE = frozenset("site top bottom left right upper lower primary secondary global mobile box bar block area wrap wrapper container inner outer section list item items links icons buttons button form posts articles unit slot google dfp js".split())
#: Tags before which an open element of these kinds ends by itself.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: Elements that belong to the element around them, as lines of one text.
LINES = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption table thead tbody tfoot tr td th caption".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title|noscript|iframe)\b[^>]*+>.*?(?:</(?P=raw)\s*+[^>]*+>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|</?[a-z!?][^>]*+>",
    re.S | re.I,
)
_SKIPPED_START, _SKIPPED_END = (re.compile(rf"<{end}({'|'.join(sorted(SKIPPED - {'head', 'input'}))})\b", re.I) for end in ("", "/"))
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")


def _marked(names: str) -> bool:
    words = [{x.lower() for x in _WORD.findall(name)} for name in names.split()]
    return any(own & MARKED and own <= MARKED | BESIDE for own in words)


@dataclass
class Page:
    """A page's elements outside skipped ones, each by number behind the element around it, and its blocks of text.

    Inline elements count as part of the element around them. Elements with equal tags and names inside
    equal ones share a path; paths are numbered in the same way. Number 0 is the page itself.
    """

    around: list[int] = field(default_factory=lambda: [0])
    named: list[bool] = field(default_factory=lambda: [False])  # its class, id or role is marked
    path: list[int] = field(default_factory=lambda: [0])
    path_around: list[int] = field(default_factory=lambda: [0])
    path_tag: list[str] = field(default_factory=lambda: [""])
    blocks: list[tuple[int, str]] = field(default_factory=list)  # element and text
    known: dict[tuple[int, str], int] = field(default_factory=dict)

    def tag(self, element: int) -> str:
        return self.path_tag[self.path[element]]

    def add(self, around: int, tag: str, names: str) -> int:
        key = self.path[around], f"{tag}.{names}"
        if key not in self.known:
            self.known[key] = len(self.path_tag)
            self.path_around.append(key[0])
            self.path_tag.append(tag)
        self.around.append(around)
        self.named.append(tag not in ("html", "body", "main", "article") and _marked(names))
        self.path.append(self.known[key])
        return len(self.around) - 1


def read(html: str) -> Page:
    """The elements and blocks of a page."""
    page, parts = Page(), []
    stack: list[tuple[str, int, bool]] = []  # open elements: tag, number, whether to skip what is inside
    opened: Counter[str] = Counter()  # how many of them have this tag
    unclosed = Counter(x.lower() for x in _SKIPPED_START.findall(html))
    unclosed.subtract(x.lower() for x in _SKIPPED_END.findall(html))
    skipped = 0

    def block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            page.blocks.append((stack[-1][1] if stack else 0, text))

    def close(count: int) -> None:
        nonlocal skipped
        while len(stack) > count:
            tag, _, skip = stack.pop()
            opened[tag] -= 1
            skipped -= skip

    last = 0
    for token in _TOKEN.finditer(html):
        if not skipped:
            parts.append(html[last : token.start()])
        last = token.end()
        if not (tag := (token["tag"] or "").lower()):
            continue
        if tag not in INLINE:
            block()
        elif tag == "br" and not skipped:
            parts.append(" ")
        if token["end"]:
            if opened[tag]:
                at = len(stack) - 1
                while stack[at][0] != tag and (tag not in INLINE or stack[at][0] in INLINE):
                    at -= 1
                if stack[at][0] == tag:
                    close(at)
            continue
        if opened["head"] and tag not in IN_HEAD:
            close(next(i for i, x in enumerate(stack) if x[0] == "head"))
        if tag in ("article", "main") and skipped:
            lost = next((i for i, x in enumerate(stack) if x[2] and unclosed[x[0]] > 0), None)
            if lost is not None:
                unclosed[stack[lost][0]] -= 1
                close(lost)
        if tag in VOID:
            continue
        if tag not in INLINE:
            while stack and stack[-1][0] in INLINE:  # formatting that was left open
                close(len(stack) - 1)
            if stack and (stack[-1][0] == "p" or stack[-1][0] in ENDS.get(tag, ())):
                close(len(stack) - 1)
        around = stack[-1][1] if stack else 0
        names = " ".join(x.strip("\"'") for x in _NAMES.findall(token["rest"])) if "=" in token["rest"] else ""
        if tag in INLINE:
            skip, element = tag in SKIPPED or _marked(names), around
        else:
            skip = tag in SKIPPED and not (tag == "header" and (opened["article"] or opened["main"]))
            element = around if skip or skipped else page.add(around, tag, names)
        stack.append((tag, element, skip))
        opened[tag] += 1
        skipped += skip
    if not skipped:
        parts.append(html[last:])
    block()
    return page


def _unmarked(page: Page) -> list[tuple[int, str]]:
    """The blocks whose marked elements all wrap the page's main part.

    Such an element holds a main element, or else an article or the page's heading (a form: any
    paragraph) and most of the text that lies in elements like it or outside all marked ones.
    """
    count = len(page.around)
    marked = [page.named[i] or page.tag(i) == "form" for i in range(count)]
    size, holds = [0] * count, [frozenset()] * count  # of the text inside; which telling tags are inside
    for element, text in page.blocks:
        size[element] += len(text)
    for i in range(count - 1, 0, -1):
        if size[i]:
            tag = page.tag(i)
            own = {tag} if tag in ("main", "article", "h1", "p") and not page.named[i] else ()
            size[page.around[i]] += size[i]
            holds[page.around[i]] = holds[page.around[i]].union(holds[i], own)
    likely = [marked[i] and bool(holds[i] & {"article", "h1"} or "p" in holds[i] and page.tag(i) == "form" and not page.named[i]) for i in range(count)]
    inside, in_likely = [False] * count, [False] * count
    for i in range(1, count):
        inside[i], in_likely[i] = inside[page.around[i]] or marked[i], in_likely[page.around[i]] or likely[i]
    open_text = sum(len(text) for element, text in page.blocks if not inside[element] or in_likely[element])
    kept = [True] * count
    for i in range(1, count):
        wraps = marked[i] and ("main" in holds[i] or likely[i] and 2 * size[i] > open_text)
        kept[i] = kept[page.around[i]] and (wraps or not marked[i])
    return [(element, text) for element, text in page.blocks if kept[element]]


def main_text(html: str | None) -> str:
    """The article's blocks, one to a line; empty if there are none."""
    page = read(html or "")
    found = [(page.path[element], text) for element, text in _unmarked(page)]
    if not found:
        return ""
    tags, count = page.path_tag, len(page.path_tag)
    outer, in_article = list(range(count)), [False] * count  # the element that a path's text belongs to
    for i in range(1, count):
        outer[i] = outer[page.path_around[i]] if tags[i] in LINES else i
        in_article[i] = in_article[page.path_around[i]] or tags[i] in ("article", "main")
    sums: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])
    for path, text in found:
        for i, x in enumerate((len(text), len(_PUNCTUATION.findall(text)), 1)):
            sums[path][i] += x
    own = [(sums[path][0] / sums[path][2], sums[path][1] / sums[path][2]) for path, _ in found]
    fused: dict[int, float] = defaultdict(float)
    for k, (path, _) in enumerate(found):
        near = own[max(0, k - 1) : k + 2]
        length, marks = (sum(x[i] for x in near) / len(near) for i in (0, 1))
        fused[outer[path]] += (10.0 if in_article[path] else 1.0) * (length * (1 + marks)) ** 0.5
    best = max(fused, key=fused.get)
    chosen = {path for path, x in fused.items() if x >= SHARE * fused[best]}
    around, direct = best, set()
    if in_article[best]:
        while tags[around] not in ("article", "main"):
            around = page.path_around[around]
        chosen.add(around)
    else:  # what stands directly in the elements around the best one, like its heading
        while around := page.path_around[around]:
            if tags[around] not in ("html", "body"):
                direct.add(around)
    inside = [i in chosen for i in range(count)]
    for i in range(1, count):
        inside[i] = inside[i] or inside[page.path_around[i]]
    return "\n".join(text for path, text in found if inside[path] or outer[path] in direct)


def extracted(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row; a NULL html has an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                texts = [main_text(x.as_py()) for x in batch.column(2)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "cast(html as string) html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
