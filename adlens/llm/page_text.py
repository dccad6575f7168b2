"""Main text of web pages, chosen by tag-path ratios.

Each piece of text has a path, the tags from the root to it.  For every path of a page the text length and
the punctuation are summed and divided by the number of pieces: articles have long, punctuated pieces, menus
short bare ones.  The two ratios are multiplied, smoothed over the paths of the same container (so a short
heading counts with its article), and paths far below the best container are left out.  Within an article each
container also counts with the article's best one, so titles and table cells stay with their paragraphs.  Elements that can't
hold an article, such as menus, adverts and reader comments, are left out from the start.  A form, page header or
labelled element around all articles of the page, or around most paragraphs of a page without any, is kept.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment, a tag (end mark, name, attributes) or a declaration.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']+|"[^"<]*"|'[^'<]*'|["'])*+)>|<[!?][^>]*>""", re.S)
LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content isn't markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that never hold an article.
FURNITURE = {"head", "nav", "footer", "aside", "form", "button", "select", "svg", "template", "dialog", "menu", "object", *RAW}
#: Elements that group blocks.
CONTAINERS = {"html", "body", "main", "article", "section", "div", "table", "tbody", "tr", "td", "center", "header"}
#: Elements that begin a block of text of their own.
BLOCKS = {"address", "blockquote", "caption", "dd", "details", "dl", "dt", "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "li", "ol", "p", "pre", "summary", "th", "thead", "tfoot", "ul", *CONTAINERS, *FURNITURE}
#: Open elements that a new one ends, and how far up it looks for them.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
#: Words in a container's class, id or role that mark page furniture.
FURNITURE_LABELS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|banners?|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|masthead|menu|modal|navbar|nav|navigation|newsletter|notice|popup|promo|related|replies|respond|share|sidebar|social|sponsored|sponsor|subscribe|toolbar|widget)(?=$|[\s_-])",
    re.I,
)
#: Parts of names that say nothing about what an element holds.
LAYOUT = re.compile(r"(?:\d+|area|bar|block|box|bottom|button|buttons|container|form|group|icons|inner|item|items|left|links?|list|module|outer|panel|posts?|right|row|section|signup|slot|top|unit|wrap|wrapper|)\Z", re.I)
#: Names such as has-sidebar, which tell what stands beside or inside an element.
BESIDE = re.compile(r"(?:^|(?<=\s))(?:has|with|without|no)[_-]\S+", re.I)
#: Labels of what readers wrote, which can be longer than the article.
READERS = re.compile(r"comment|disqus|replies|respond", re.I)
#: Class, id or role of an element that holds the article of a page.
CONTENT_LABELS = {"article", "article-body", "content", "entry", "entry-content", "main", "post", "post-content", "story"}
PUNCTUATION = re.compile(r"[.,;:!?。，；：！？]")
#: Elements that only format text.  Browsers repeat an unclosed one three times at most, and nest elements 512 deep.
FORMATTING = {"a", "b", "big", "code", "em", "font", "i", "nobr", "s", "small", "strike", "strong", "tt", "u"}
DEEPEST = 512
KEPT_SHARE = 0.1  # of the best container's ratio that a path needs


def _pieces(html: str) -> list[tuple[int, tuple[str, ...], str, int]]:
    """Pieces of text outside page furniture: number of the block, path, text and number of the article, 0 for none."""
    articles: list[tuple] = []
    found = list(_scan(html, articles))
    letters: dict[tuple | None, int] = defaultdict(int)  # in each wrapper and, under None, on the page
    for _, _, text, _, around in found:
        for wrapper in (None, *around):
            letters[wrapper] += len(text.strip())
    shown = {w for w in letters if w and (all(w in around for around in articles) if articles else not w[2] and 2 * letters[w] > letters[None])}
    return [(block, path, text, home) for block, path, text, home, around in found if shown.issuperset(around)]


def _scan(html: str, articles: list[tuple]) -> Iterator[tuple[int, tuple[str, ...], str, int, tuple]]:
    """Like `_pieces`, with the wrappers around each piece that may be page furniture: depth, place, and whether readers wrote it.

    Adds the wrappers around each article to `articles`.
    """
    around: tuple = ()
    stack: list[str] = []
    homes = [(0, 0)]  # depth and number of the open articles
    hidden = 0  # depth of the outermost element of page furniture, else 0
    block, at, size = 0, 0, len(html)
    while at < size:
        while homes[-1][0] > len(stack):
            homes.pop()
        around = tuple(w for w in around if w[0] <= len(stack))
        tag = MARKUP.search(html, at)
        begin = tag.start() if tag else size
        if begin > at and not hidden:
            yield block, tuple(stack), unescape(html[at:begin]), homes[-1][1], around
        if not tag:
            return
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        block += name in BLOCKS
        if tag[1]:
            if name in stack:
                while stack.pop() != name:
                    pass
                hidden = hidden if len(stack) >= hidden else 0
            continue
        if name == "br" and not hidden:
            yield block, tuple(stack), " ", homes[-1][1], around
        if name in VOID:
            continue
        ended, bounds = ENDS.get(name, ({"p"}, CONTAINERS) if name in BLOCKS else ((), ()))
        for depth in range(len(stack), 0, -1):
            if stack[depth - 1] in bounds:
                break
            if stack[depth - 1] in ended:
                del stack[depth - 1 :]
                hidden = hidden if len(stack) >= hidden else 0
                break
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else size
            continue
        while homes[-1][0] > len(stack):
            homes.pop()
        around = tuple(w for w in around if w[0] <= len(stack))
        if len(stack) >= DEEPEST or name in FORMATTING and stack.count(name) >= 3:
            continue
        stack.append(name)
        if name in ("article", "main") or name in CONTAINERS and CONTENT_LABELS & {x for found in LABEL.findall(tag[3]) for x in "".join(found).lower().split()}:
            homes.append((len(stack), at))
        if hidden:
            continue
        labelled = name not in ("html", "body") and _labelled(name, tag[3], homes[-1][1] > 0 and homes[-1][0] < len(stack))
        if name in ("article", "main"):
            if not labelled:
                articles.append(around)
        elif name in FURNITURE and name != "form":
            hidden = len(stack)
        elif labelled or name == "form" or name == "header" and not {"article", "main"} & {*stack}:
            around = (*around, (len(stack), at, bool(READERS.search(tag[3]))))


def _labelled(name: str, attributes: str, in_article: bool) -> bool:
    """Whether a label marks page furniture.

    Within an article, a name such as social-history is one of its subjects: there all parts of a name must be
    furniture or layout, as in share-buttons, or tell of readers' comments.
    """
    if not attributes or name not in CONTAINERS and name not in BLOCKS and name != "span":
        return False
    for found in LABEL.findall(attributes):
        for label in BESIDE.sub("", "".join(found)).split():
            if FURNITURE_LABELS.search(label) and (not in_article or READERS.search(label) or all(LAYOUT.match(x) or FURNITURE_LABELS.match(x) for x in re.split("[_-]", label))):
                return True
    return False


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, joined by one space; empty if there is none."""
    pieces = _pieces(html)
    containers = {path: max((i for i, name in enumerate(path, 1) if name in CONTAINERS), default=0) for path in {p for _, p, _, _ in pieces}}
    sums = defaultdict(lambda: [0, 0, 0])  # characters, punctuation and pieces
    for _, path, text, _ in pieces:
        if length := len(text.strip()):
            container = containers[path]
            for key in {path, path[:container]}:
                held = sums[key, key is path and container < len(path)]
                held[0] += length
                held[1] += len(PUNCTUATION.findall(text))
                held[2] += 1
    ratio = {key: chars / count * (1 + marks / count) for key, (chars, marks, count) in sums.items()}
    best = max((r * (1 + 4 * bool({"article", "main"} & {*path})) for (path, leaf), r in ratio.items() if not leaf), default=0)
    homes: dict[int, float] = defaultdict(float)  # ratio of the best container of each article
    for _, path, _, home in pieces:
        if home:
            homes[home] = max(homes[home], ratio.get((path[: containers[path]], False), 0))
    kept: dict[tuple[tuple[str, ...], int], bool] = {}
    blocks: dict[int, list[str]] = defaultdict(list)
    for block, path, text, home in pieces:
        if (path, home) not in kept:
            whole = ratio.get((path[: containers[path]], False), 0)
            own = max((ratio.get((path, True), whole) + whole) / 2, homes[home] / 2 if home else 0) * (1 + 4 * bool({"article", "main"} & {*path}))
            kept[path, home] = own >= KEPT_SHARE * best
        if kept[path, home]:
            blocks[block].append(text)
    return " ".join(filter(None, (" ".join("".join(parts).split()) for parts in blocks.values())))


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """All columns of `pages`, with the html replaced by `text`, its main text.

    A NULL or empty html, or a page without an article, gives an empty text.  Broken markup is read as
    browsers do: missing end tags are implied, unknown ones ignored.  A column named text is replaced.
    """
    rest = [c for c in pages.columns if c not in (html, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py() or "").encode("utf-8", "replace").decode() for x in batch["__html"]], pa.string())
            yield pa.record_batch([*(batch[c] for c in rest), texts], names=[*rest, "text"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*rest).schema)
    return pages.select(*rest, F.col(html).alias("__html")).mapInArrow(run, f"{schema}, text string" if schema else "text string")
