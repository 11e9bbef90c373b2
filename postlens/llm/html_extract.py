"""Main text of web pages: the best-scoring contiguous region of words and tags."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import map_texts
from postlens.llm.language import sample_rows

#: Elements whose content is no markup and no text of the page.
RAW = frozenset("script style title textarea noscript iframe".split())
#: Elements whose content is markup, but no text of the page; the first two never hold one another.
HIDDEN = frozenset("button select template svg object annotation annotation-xml".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split())
#: Elements, roles and words of a class or id that mark what surrounds an article.
ASIDE_TAGS = frozenset("nav footer aside form menu dialog head".split())
ASIDE_ROLES = frozenset("navigation banner complementary contentinfo search dialog alert".split())
ASIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    consent cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices popup
    promo replies reply responses share sharing sidebar signup social sponsor sponsored subscribe""".split())
#: Names that mark such an element only as a whole: parts of them are common in the names of other elements.
ASIDE_NAMES = frozenset("related widget related-posts related-articles related-links related-stories".split())
#: First words of names that tell how a page is laid out, not what the element is.
LAYOUT_WORDS = frozenset("has with without no is".split())

_NAME = re.compile(r"</?([a-zA-Z][^\s/>]*)")
_ATTRIBUTE = r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>][^\s>]*+))?+)?+"""
_ATTRIBUTES = re.compile(_ATTRIBUTE)
_REST = re.compile(rf"(?:[\s/]++|{_ATTRIBUTE})*+>")

#: (kind, text or None): kind is a tag such as "<p" or "</p", or "word:" and where the text stands.
Token = tuple[str, str | None]


def _named_aside(attributes: str) -> str:
    """The word in a class, id or role that marks the element as no part of an article, or an empty text.

    In a name of several words the first and the last say what the element is.
    """
    for attribute, *values in _ATTRIBUTES.findall(attributes):
        kind = attribute.lower()
        if kind in ("class", "id", "role"):
            for name in "".join(values).lower().split():
                words = re.findall("[a-z]+", name) or [""]
                if kind == "role":
                    if name in ASIDE_ROLES:
                        return name
                elif name in ASIDE_NAMES:
                    return name
                elif words[0] not in LAYOUT_WORDS and (found := ASIDE_WORDS & {words[0], words[-1]}):
                    return min(found)
    return ""


@dataclass
class _Named:
    """An element whose name marks it as an aside; what it holds decides whether it is one."""

    word: str
    parent: _Named | None
    words: int = 0
    has_article: bool = False
    is_aside: bool = False

    def judge(self, page_words: int) -> None:
        """Elements around an article, or around most of the page's text, only carry such a name. Comments may be long."""
        own = not self.has_article and (self.word.startswith("comment") or 2 * self.words <= page_words)
        self.is_aside = own or self.parent is not None and self.parent.is_aside


def tokens(page: str) -> list[Token]:
    """The page's tags and texts in order, in time linear in its length.

    Texts carry where they stand: in an ``article``, ``beside`` one in an element
    that surrounds articles, in such an element ``inside`` an article, or ``open``.
    """
    found: list[tuple[str, str | None, _Named | None]] = []
    at, stack, depth, kinds = 0, [], Counter(), Counter()  # stack: (name, what it opens, the named element around it)
    named: _Named | None = None
    every: list[_Named] = []
    later: dict[str, tuple[int, bool]] = {}  # where the next tag of a hidden element stands, and whether it closes

    def closed_later(name: str, start: int) -> bool:
        if start > later.get(name, (-1, False))[0]:
            pattern = rf"<(/?){name}(?=[\s/>])" if name in ("button", "select") else rf"<(/){name}(?=[\s/>])"
            tag = re.compile(pattern, re.IGNORECASE).search(page, start)
            later[name] = (tag.start(), tag[1] == "/") if tag else (len(page), False)
        return later[name][1]

    while at < len(page):
        start = page.find("<", at)
        start = len(page) if start < 0 else start
        after = _NAME.match(page, start)
        if start > at or start < len(page) and not after and page[start + 1:start + 2] not in ("!", "?", "/"):
            end = start if start > at else start + 1  # a lone "<" is text
            text = page[at:end]
            if not kinds["hidden"]:
                place = ("inside" if kinds["article"] else "beside") if kinds["aside"] else (
                    "article" if kinds["article"] else "open")
                found.append((f"word:{place}", text, named))
                if named and not kinds["aside"]:
                    named.words += len(text.split())
            at = end
            continue
        if not after:
            closing = "-->" if page.startswith("<!--", start) else ">"
            end = page.find(closing, start + (4 if closing == "-->" else 1))
            at = len(page) if end < 0 else end + len(closing)
            continue
        name, closes = after[1].lower(), page[start + 1] == "/"
        rest = _REST.match(page, after.end())
        end = rest.end() if rest else page.find(">", after.end()) + 1 or len(page)
        if closes:
            while depth[name]:
                last, kind, around = stack.pop()
                depth[last] -= 1
                kinds[kind] -= 1
                if named is not around:
                    if around:
                        around.words += named.words
                        around.has_article |= named.has_article
                    named = around
                if last == name:
                    break
        elif name in RAW:
            last = re.compile(rf"</{re.escape(name)}(?=[\s/>])", re.IGNORECASE).search(page, end)
            end = (page.find(">", last.end()) + 1 or len(page)) if last else len(page)
        elif name in HIDDEN:
            if not (name == "svg" and page.endswith("/>", start, end)) and closed_later(name, end):
                stack.append((name, "hidden", named))
                depth[name] += 1
                kinds["hidden"] += 1
        elif name not in VOID:
            kind, around = "", named
            word = "" if name in ("html", "body") else _named_aside(page[after.end():end])
            if name in ASIDE_TAGS or name == "header" and not kinds["article"]:
                kind = "aside"
            elif name in ("article", "main") and not word.startswith("comment"):
                kind = "article"
                if named:
                    named.has_article |= not kinds["article"]
            elif word:
                named = _Named(word, named)
                every.append(named)
            stack.append((name, kind, around))
            depth[name] += 1
            kinds[kind] += 1
        if not kinds["hidden"]:
            found.append((f"<{'/' * closes}{name}", None, None))
        at = end
    for _, _, around in reversed(stack):  # elements that never close end with the page
        if named is not around:
            if around:
                around.words += named.words
                around.has_article |= named.has_article
            named = around
    total = sum(len(text.split()) for kind, text, _ in found if kind in ("word:article", "word:open"))
    for element in every:  # outer ones come first
        element.judge(total)
    asides = {"word:article": "word:inside", "word:open": "word:beside"}
    return [(asides.get(kind, kind) if around and around.is_aside else kind, text) for kind, text, around in found]


#: Least and greatest weight of a word by place, and of a tag.
BOUNDS = {"word:article": (1.0, 4.0), "word:open": (-4.0, 1.0), "word:beside": (-4.0, -0.5), "word:inside": (0.0, 0.0)}
TAG_BOUNDS = (-0.2, -0.01)
#: Most that an advert or menu between two texts costs on a page without an article element, in words of text.
GAP_COST = 10.0


def _weights(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    """Log odds of standing in the article, within the bounds."""
    out = {}
    for kind, (inside, outside) in counts.items():
        low, high = BOUNDS.get(kind, TAG_BOUNDS)
        out[kind] = min(high, max(low, math.log((inside + 1) / (outside + 1))))
    return out


def fit_weights(pages: DataFrame, html_col: str = "html", *, max_pages: int = 5000) -> dict[str, float]:
    """Weights of words and tags, from about ``max_pages`` pages whose markup labels the article.

    Pages without an ``article`` or ``main`` element teach nothing.
    """

    def apply(batch: pa.RecordBatch):
        inside, outside = Counter(), Counter()
        for page in batch.column(0):
            found = tokens(page.as_py())
            marks = [i for i, (kind, _) in enumerate(found) if kind == "word:article"]
            for i, (kind, text) in enumerate(found) if marks else ():
                (inside if marks[0] <= i <= marks[-1] else outside)[kind] += len(text.split()) if text else 1
        kinds = [k for k in {**inside, **outside} if k in BOUNDS or k.lstrip("</") in BLOCKS | {"a", "b", "i", "br", "span"}]
        yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array([inside[k] for k in kinds], pa.int64()),
                                          pa.array([outside[k] for k in kinds], pa.int64())], ["kind", "inside", "outside"])

    labelled = pages.select(F.col(html_col).alias("html")).where(F.lower("html").rlike("<(article|main)[ >]"))
    counted = map_texts(sample_rows(labelled, "html", max_pages), [F.col("html")],
                        "kind string, inside bigint, outside bigint", lambda: apply)
    rows = counted.groupBy("kind").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect()
    return _weights({r["kind"]: (r["inside"], r["outside"]) for r in rows})


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The blocks of the best region, one to a line.

    Words score positive and tags negative; one pass finds the contiguous run of
    tokens with the highest sum. Words beside an article count against a run,
    those of elements inside it (adverts, comments) neither way, and neither are
    kept. On a page without an article element, open words are its text, and a run
    reaches over an advert of any length when both sides of it are longer than a few words.
    """
    found = tokens(page) if page else []
    marked = any(kind == "word:article" and text.strip() for kind, text in found)
    best, first, last, total, start, gap = 0.0, 0, 0, 0.0, 0, GAP_COST
    for i, (kind, text) in enumerate(found):
        if text is None:
            total += weights.get(kind, TAG_BOUNDS[0] / 2)
        else:
            weight = 1.0 if kind == "word:open" and not marked else weights.get(kind, BOUNDS[kind][0])
            value = weight * len(text.split())
            if not marked:
                value = max(value, -gap)
                gap = GAP_COST if value > 0 else gap + min(value, 0.0)
            total += value
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, first, last = total, start, i + 1
    blocks, block = [], []
    for kind, text in [*found[first:last], ("<p", None)]:
        if text is not None:
            if kind == "word:article" or kind == "word:open" and not marked:
                block.append(html.unescape(text))
        elif kind.lstrip("</") in BLOCKS:
            if line := " ".join("".join(block).split()):
                blocks.append(line)
            block = []
        elif kind == "<br":
            block.append(" ")
    return "\n".join(blocks)


def extract_main_text(pages: DataFrame, weights: dict[str, float], keep: list[str], html_col: str = "html") -> DataFrame:
    """The columns to keep and ``main_text`` for every row, from the whole page.

    Null and empty pages, and pages without text, give an empty text. Markup
    that is cut off or never closed is read as far as it goes.
    """
    names = list(keep)

    def apply(batch: pa.RecordBatch):
        texts = pa.array([main_text(p.as_py(), weights) for p in batch.column(len(names))], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns[:len(names)], texts], [*names, "main_text"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*names).schema)
    return map_texts(pages, [*(F.col(n) for n in names), F.col(html_col).alias("page to read")],
                     f"{fields}, main_text string", lambda: apply)
