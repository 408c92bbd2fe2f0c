"""Main text of web pages, found by agreement between the pages of a host.

Every page scores its containers by the running text in them and votes for
one, named by its path of tags and classes with numbers left out. Pages of a
host share a layout, so the path with most votes is where the host keeps its
articles, also on pages whose own text would mislead. Each page is then read
again at its host's path.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.text import free_name, saved
from innsight.llm.url_rules import url_host

BROADCAST_HOSTS = 100_000
"""Up to this many hosts, their paths are sent to all executors; beyond, pages are joined to them by host."""

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|svg|iframe|object|select|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>", re.DOTALL | re.IGNORECASE)
_ATTRIBUTE = re.compile(r"(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?",
                        re.IGNORECASE)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s "
                    "samp small span strike strong sub sup time tt u var".split())
# Elements that hold blocks of text but are no container of an article.
_BLOCK = frozenset("address blockquote caption center dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre "
                   "summary table tbody td tfoot th thead tr ul".split())
_DROPPED_TAGS = frozenset("aside button dialog footer form menu nav".split())
# Words in class names, ids and roles of what surrounds an article.
_DROPPED_NAMES = frozenset(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disqus footer form gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice notification overlay pager pagination popup promo promotion recommended related "
    "reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split())
_HEADER_NAMES = frozenset(("header",))
# Words that say which part or place a name means; with one of the above they still name what surrounds an article.
_NEUTRAL_WORDS = frozenset(
    "area article articles bar block bottom box button buttons container content entry footer group head header holder icon "
    "icons inline inner item items js label left links list main media outer page panel post posts reader right section "
    "site slot story stories text title tools top unit user widget wrap wrapper zone".split())
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
              "th": {"td", "th"}}
_NUMBER, _WORDS = re.compile(r"\d+"), re.compile(r"[a-z]{2,}")
_ROOTS = ("article", "main")
_MOST_DEPTH = 256
"""Elements nested deeper belong to the container at this depth."""


def _dropped(tag: str, attributes: str, in_article: bool) -> tuple[bool, str]:
    """Whether an element holds no article text, and its name in a path."""
    if not attributes.strip():
        return tag in _DROPPED_TAGS or tag == "header" and not in_article, tag
    found = {}
    for name, *values in _ATTRIBUTE.findall(attributes):
        found.setdefault(name.lower(), "".join(values).lower())
    classes = found.get("class", "").split()
    path = ".".join([tag, *sorted(_NUMBER.sub("#", c) for c in classes)])
    if tag in _DROPPED_TAGS or tag == "header" and not in_article:
        return True, path
    if "hidden" in found or found.get("aria-hidden") == "true" or "display:none" in found.get("style", "").replace(" ", ""):
        return True, path
    if tag in ("html", "body", *_ROOTS):
        return False, path
    names = _DROPPED_NAMES if in_article else _DROPPED_NAMES | _HEADER_NAMES
    for name in (*classes, found.get("id", ""), found.get("role", "")):
        words = set(_WORDS.findall(name))
        # "share-buttons" is about sharing, "share-price" is not.
        if words & names and words <= names | _NEUTRAL_WORDS:
            return True, path
    return False, path


def text_blocks(html: str) -> list[tuple[str, str, int]]:
    """``(container path, text, characters inside links)`` of each block that may belong to an article."""
    blocks, pieces, linked = [], [], 0
    # Open elements: tag, path of the innermost container, whether dropped, whether in an article.
    stack = [("", "", False, False)]
    opened: Counter[str] = Counter()

    def end_block() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                blocks.append((stack[-1][1], text, linked))
            pieces.clear()
        linked = 0

    def close(depth: int) -> None:
        if any(e[0] not in _INLINE for e in stack[depth:]):
            end_block()
        opened.subtract(e[0] for e in stack[depth:])
        del stack[depth:]

    def add(text: str) -> None:
        nonlocal linked
        if text and not stack[-1][2]:
            pieces.append(text)
            if any(e[0] == "a" for e in stack[-3:]):
                linked += len(text)

    at = 0
    for token in _TOKEN.finditer(html):
        add(html[at:token.start()])
        at = token.end()
        _, slash, tag, attributes = token.groups()
        if not tag:
            continue
        tag = tag.lower()
        if slash:
            if opened[tag]:
                close(next(k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag))
        elif tag in ("br", "wbr", "hr", "img"):
            if tag == "hr":
                end_block()
            elif tag != "wbr":
                add(" ")
        elif tag not in _VOID:
            _, path, dropped, in_article = stack[-1]
            if tag not in _INLINE:
                end_block()
                ends = _CLOSED_BY.get(tag, ())
                for k in range(len(stack) - 1, 0, -1) if any(opened[e] for e in ("p", *ends)) else ():
                    if stack[k][0] == "p" or stack[k][0] in ends:
                        close(k)
                        break
                    if stack[k][0] not in _INLINE and stack[k][0] not in ends:
                        break
                _, path, dropped, in_article = stack[-1]
            off, name = _dropped(tag, attributes, in_article)
            if tag not in _INLINE and tag not in _BLOCK and len(stack) < _MOST_DEPTH:
                path = f"{path}/{name}"
            stack.append((tag, path, dropped or off, in_article or tag in _ROOTS))
            opened[tag] += 1
    add(html[at:])
    end_block()
    return blocks


def _root(steps: list[str]) -> int | None:
    """The place of the first article or main element in a path."""
    return next((k for k, step in enumerate(steps) if step.split(".")[0] in _ROOTS), None)


def _running(blocks: list[tuple[str, str, int]]) -> bool:
    """Whether there is text, and little of it in links."""
    return 5 * sum(linked for *_, linked in blocks) < sum(len(text) for _, text, _ in blocks)


def best_container(blocks: list[tuple[str, str, int]]) -> str:
    """The path with the most running text; text counts less for each container between it and the path.

    Inside an article or main element, that is the path. Elsewhere an article
    may be spread over several containers: as long as what else the container
    around them holds is running text too, that one is taken instead.
    """
    scores: Counter[str] = Counter()
    for path, text, linked in blocks:
        score = max(0, len(text) - 2 * linked)
        while True:
            scores[path] += score
            if not path:
                break
            path, score = path.rpartition("/")[0], score * 0.7
    if not scores:
        return ""
    best = min(scores, key=lambda p: (-scores[p], p))
    steps = best.split("/")
    root = _root(steps)
    if root is not None:
        return "/".join(steps[:root + 1])
    around = best
    while (around := around.rpartition("/")[0]) and around.rpartition("/")[2].split(".")[0] not in ("html", "body"):
        others = [b for b in blocks if _inside(b[0], around) and not _inside(b[0], best)]
        if others and not _running(others):
            break
        best = around if others else best
    return best


def _inside(path: str, container: str) -> bool:
    return path == container or path.startswith(container + "/")


def text_at(html: str, path: str | None) -> str:
    """Blocks under ``path``, one a line; those of the page's own best container if it has none there.

    Without an article or main element, running text directly in the
    containers around ``path``, such as a title, belongs to the article as well.
    """
    blocks = text_blocks(html)
    for root in (path, best_container(blocks)):
        if root is not None and any(_inside(p, root) for p, *_ in blocks):
            alone = _root(root.split("/")) is None
            return "\n".join([b[1] for b in blocks if _inside(b[0], root) or alone and _inside(root, b[0]) and _running([b])])
    return ""


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html",
                      into: str = "text") -> DataFrame:
    """``pages`` with the column ``into``: the main text of each page, empty if it has none.

    Character references are decoded, white space inside a block is one space,
    and blocks are joined by a line break. Null html is empty. Pages without a
    host in their url (null, or no ``://``) vote together. A column named like
    ``into`` is replaced.
    """

    @F.arrow_udf("string")
    def vote(html: pa.Array) -> pa.Array:
        best = ((text_blocks(h.as_py()) if h.is_valid else []) for h in html)
        return pa.array([best_container(b) if b else None for b in best], pa.string())

    @F.arrow_udf("string")
    def extract(html: pa.Array, path: pa.Array) -> pa.Array:
        return pa.array([text_at(h.as_py() or "", p.as_py()) for h, p in zip(html, path)], pa.string())

    host, path = free_name(pages, "_host"), free_name(pages, "_path")
    votes = (pages.select(url_host(F.col(url_col)).alias(host), vote(F.col(html_col)).alias(path))
             .where(F.col(path).isNotNull()).groupBy(host, path).agg(F.count("*").alias("votes")))
    winners = saved(votes.groupBy(host).agg(F.max(F.struct("votes", path)).alias("best"))
                    .select(host, F.col(f"best.{path}").alias(path)))
    if winners.count() <= BROADCAST_HOSTS:
        winners = F.broadcast(winners)
    read = pages.withColumn(host, url_host(F.col(url_col))).join(winners, host, "left")
    return read.withColumn(into, extract(F.col(html_col), F.col(path))).drop(host, path)
