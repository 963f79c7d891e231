"""Main text of web pages, by the template that the pages of a host share.

A page is a sequence of tokens: elements, each named by its path of tags and classes, and
the text blocks in them.  Per host, tokens that occur equally often on every page form an
equivalence class.  The class of the page itself, whose elements every page has once, is the
outer template; a class is nested in it if all of its elements lie in the same slot, that is
below the same element of the outer class.  Texts in a class with elements never change and
belong to the template.  The slots that are left hold the pages' own text, and the article is
the innermost element of the template with most of it.

What a template can't tell is whether a changing part beside or inside the article is an
advertisement.  There, tags and class names are a hint.  They decide alone on hosts with
fewer than ``TEMPLATE_PAGES`` different pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from transitlens.llm.names import unused
from transitlens.llm.worker import rows_by_size
from transitlens.session import reusable

# different pages of a host from which on its template is trusted
TEMPLATE_PAGES = 5

# templates of up to this many bytes together go to every task; more of them meet their pages in a join
BROADCAST_BYTES = 16 << 20

# elements without text to read, and those that stand around an article
NEVER_TEXT = frozenset("head title form button select textarea menu dialog iframe object svg noscript template".split())
AROUND = frozenset("nav footer aside".split())
# a class name means furniture if all of its words do or say where or how the element is shown
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo menu nav navbar navigation breadcrumb "
    "breadcrumbs sidebar header footer cookie cookies consent notice popup modal comment comments reply replies "
    "newsletter subscribe social share sharing related widget".split())
PLACE_WORDS = frozenset("area bar block bottom box btn button buttons container global inner item items left links list "
                        "main outer page right section site slot thread top wrap wrapper".split())
# names of elements that hold text, such as a paragraph, say nothing about what surrounds it
TEXT_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p pre blockquote figcaption caption td th dt dd html body article main".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# an element that ends when one of the same kind begins
REPEATED = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|[^<]+|<", re.S | re.I)
NAMES = re.compile(r"(?:\s|\A)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
DIGITS = re.compile(r"\d+")


def is_furniture(tag: str, names: str, in_article: bool) -> bool:
    """Whether an element's tag and names say that it is no part of an article."""
    if tag in NEVER_TEXT or tag in AROUND or tag == "header" and not in_article:
        return True
    words = [re.split(r"[_-]+", name) for name in names.split()] if tag not in TEXT_TAGS else []
    return any(not FURNITURE_WORDS.isdisjoint(name) and FURNITURE_WORDS.union(PLACE_WORDS).issuperset(name) for name in words)


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], bool, bool, str, int]]:
    """Every element and text block in page order: path, furniture, in article, text, link characters.

    An element comes with an empty text when it begins.  Inline elements belong to the
    text around them; white space is one space and character references are decoded.
    """
    stack: list[tuple[str, str, bool, bool]] = []
    text: list[str] = []
    linked = in_link = 0

    def block() -> tuple | None:
        nonlocal linked
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        size, linked = linked, 0
        return (tuple(x[1] for x in stack), *(stack[-1][2:] if stack else (False, False)), words, size) if words else None

    for found in TOKEN.finditer(page):
        tag = (found[3] or "").lower()
        if not tag:
            if found[0][0] != "<" or len(found[0]) == 1:
                text.append(found[0])
                linked += len(found[0]) * in_link
            continue
        if tag in INLINE:
            in_link = int(not found[2]) if tag == "a" else in_link
            if tag == "br":
                text.append(" ")
            continue
        if done := block():
            yield done
        if found[2]:
            if any(x[0] == tag for x in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        if tag in REPEATED and stack and stack[-1][0] in REPEATED[tag]:
            stack.pop()
        if tag in EMPTY:
            continue
        names = " ".join(a or b or c for a, b, c in NAMES.findall(found[4])).lower() if found[4] else ""
        furniture, article = stack[-1][2:] if stack else (False, False)
        article = article or tag in ("article", "main")
        furniture = furniture or is_furniture(tag, names, article)
        label = f"{tag}.{DIGITS.sub('0', names)}" if names else tag
        stack.append((tag, label, furniture, article))
        yield tuple(x[1] for x in stack), furniture, article, "", 0
    if done := block():
        yield done


def _token(path: str, text: str = "") -> int:
    return xxhash.xxh64_intdigest(f"{path}\n{text}") >> 1


def main_text(page: str, article: str | None = None, slots: frozenset[str] = frozenset(),
              fixed: frozenset[int] = frozenset()) -> str:
    """The article's blocks, one a line.

    ``article`` is the path of the element that has it on a host's pages, ``slots`` are the
    paths of link lists and ``fixed`` the tokens of template texts.  Without that element
    ``article`` and ``main`` elements limit the page, if it has any.
    """
    found = [("/".join(path) + "/", marked, furniture, text) for path, furniture, marked, text, _ in blocks(page) if text]
    inside = f"{article}/" if article else ""
    if not any(path.startswith(inside) for path, *_ in found):
        inside = ""
    found = [x for x in found if x[0].startswith(inside) and not x[2]]
    limited = any(marked for _, marked, _, _ in found)
    slots = {f"{path}/" for path in slots}
    return "\n".join(text for path, marked, _, text in found if marked >= limited
                     and not (fixed and _token(path[:-1], text) in fixed)
                     and not (slots and any(path[:at + 1] in slots for at in _ends(path))))


def _ends(path: str) -> list[int]:
    return [at for at, c in enumerate(path) if c == "/"]


def _tokens(page: str) -> Iterator[tuple[int, str | None, int, int, int, int]]:
    """(token, path, mark, times, characters, those in links) of a page; texts have no path.

    An element's characters include those of the elements in it; the path of the page is
    empty.  The mark is equal for pages whose text outside links is the same.
    """
    elements: dict[tuple[str, ...], list[int]] = {(): [1, 0, 0]}
    texts: dict[int, list[int]] = {}
    own = []
    for path, _, _, text, linked in blocks(page):
        if not NEVER_TEXT.isdisjoint(x.split(".", 1)[0] for x in path):
            continue
        # text before the first element has the page's path
        element = elements.setdefault(path, [0, 0, 0])
        if not text:
            element[0] += 1
            continue
        if 2 * linked <= len(text):
            own.append(text)
        token = _token("/".join(path), text)
        for item in (element, texts.setdefault(token, [0, 0, 0])):
            item[1] += len(text)
            item[2] += min(linked, len(text))
        texts[token][0] += 1
    for path in sorted(elements, key=len, reverse=True):
        if path:
            above = elements.get(path[:-1]) or elements[()]
            above[1] += elements[path][1]
            above[2] += elements[path][2]
    mark = _token("", "\n".join(own))
    for path, item in elements.items():
        yield _token("/".join(path)), "/".join(path), mark, *item
    for token, item in texts.items():
        yield token, None, mark, *item


def nearest_above(path: str, known: set[str]) -> str:
    """The innermost element of ``known`` around a path."""
    while path and path not in known:
        path = path.rpartition("/")[0]
    return path


def deduce_template(rows: pd.DataFrame) -> pd.DataFrame:
    """The template of a host from its tokens, as (host, article, slots, fixed)."""
    rows["plain"] = rows["chars"] - rows["linked"]
    elements, texts = rows[rows["path"].notna()].copy(), rows[rows["path"].isna()]
    page = elements[elements["path"] == ""].iloc[0]
    fixed = texts[texts["vector"].isin(elements["vector"])]
    # where most text never changes, the pages are edited copies of one article
    if 2 * fixed["plain"].sum() > page["plain"]:
        fixed = fixed[:0]
    outer = set(elements.loc[elements["vector"] == page["vector"], "path"])
    # a class is nested if one slot of the outer template has all of its elements
    elements["slot"] = [nearest_above(p.rpartition("/")[0], outer) for p in elements["path"]]
    nested = elements.groupby("vector")["slot"].transform("nunique") == 1
    valid = elements[nested | elements["path"].isin(outer)]
    # what holds most of the text is no link list, however many links it has
    lists = valid[(2 * valid["linked"] > valid["chars"]) & (2 * valid["plain"] < page["plain"])]
    holds_most = elements[elements["path"].isin(outer) & (2 * elements["plain"] > page["plain"])]
    article = max(holds_most["path"], key=lambda p: (p.count("/"), p), default="")
    return pd.DataFrame({"host": [page["host"]], "article": [article], "slots": [sorted(lists["path"])],
                         "fixed": [sorted(fixed["token"])]})


def host_template(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """(host, article, slots, fixed): see ``main_text``; hosts with too few different pages have none.

    ``pages`` has a ``host``.  Copies of a page count once.  Tokens are summed up before a
    host's rows meet, and only those found on half of its pages do.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.int64(), pa.string(), *[pa.int64()] * 4]
        for batch in rows_by_size(batches, "page", 2 << 20):
            rows = [(host, *token) for host, page in zip(
                *(batch.column(c).to_pylist() for c in ("host", "page")), strict=True) for token in _tokens(page or "")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                names=["host", "token", "path", "mark", "times", "chars", "linked"])

    tokens = pages.select("host", F.col(html_column).alias("page")).mapInArrow(
        run, "host string, token long, path string, mark long, times long, chars long, linked long")
    sums = reusable(tokens.groupBy("host", "token", "path", "mark").agg(
        *(F.max(c).alias(c) for c in ("times", "chars", "linked"))).groupBy("host", "token", "path").agg(
            F.count("*").alias("pages"), F.bit_xor(F.xxhash64("mark", "times")).alias("vector"),
            F.sum("chars").alias("chars"), F.sum("linked").alias("linked")).where(F.col("pages") >= TEMPLATE_PAGES))
    hosts = sums.where("path = ''").select("host", F.col("pages").alias("whole"))

    return sums.join(hosts, "host").where("2 * pages >= whole").groupBy("host").applyInPandas(
        deduce_template, "host string, article string, slots array<string>, fixed array<long>")


def extract(pages: DataFrame, url_column: str = "url", html_column: str = "html", text_column: str = "text") -> DataFrame:
    """Replaces the html by the article's text; all other columns stay.  Null or no article: empty.

    Hosts with fewer than ``TEMPLATE_PAGES`` different pages have no template; there, tags and
    class names decide.  A column that already has the name of the result is replaced.
    """
    if text_column != html_column:
        pages = pages.drop(text_column)
    own_host, own_article, own_slots, own_fixed = unused(pages, "page_host", "page_article", "page_slots", "page_fixed")
    host = F.coalesce(F.regexp_extract(url_column, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    known = reusable(host_template(pages.select(host.alias("host"), html_column), html_column))
    held = F.octet_length(F.concat_ws(" ", "host", "article", "slots")) + 8 * F.size("fixed")
    small = (known.agg(F.sum(held)).first()[0] or 0) <= BROADCAST_BYTES
    others = [c for c in pages.columns if c != html_column]
    joined = pages.withColumn(own_host, host).join(
        (F.broadcast(known) if small else known).withColumnsRenamed({"host": own_host, "article": own_article, "slots": own_slots, "fixed": own_fixed}),
        own_host, "left").select(*others, html_column, own_article, own_slots, own_fixed)
    schema = pages.select(*others).schema.add(text_column, StringType())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_by_size(batches, html_column, 8 << 20):
            texts = [main_text(page or "", article, frozenset(slots or ()), frozenset(fixed or ()))
                     for page, article, slots, fixed in zip(*(batch.column(c).to_pylist() for c in (
                         html_column, own_article, own_slots, own_fixed)), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(texts, pa.string())],
                                             names=[*others, text_column])

    return joined.mapInArrow(run, schema)
