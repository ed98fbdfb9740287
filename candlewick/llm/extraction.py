"""Main text of web pages by deducing the template that pages of a host share.

Each element that can hold text blocks is a token, named by its tags and
classes from the page's root down, and so is each text block at its place.
Tokens that occur equally often on the same pages of a host have equal
occurrence vectors and form an equivalence class.  A class is valid if enough
pages hold it and an element is in it; a text in a valid class comes with that
element, not with the article, and belongs to the template.  A token's name holds
those of the elements around it, so valid classes nest.  What their texts leave of
an element is its slot.  Slots that carry the same text on most pages, or mostly
links, belong to the template too.  Template texts, such slots and the elements
whose meaning says that they are not the article go; the other slots are the text.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.url_rules import host
from candlewick.plans.storage import new_folder

#: A class is valid from this many pages on; a slot with one text on this share of its pages, or this share of links, is template.
LEAST_PAGES, SAME_TEXT, LINKS = 5, 0.6, 0.6
#: A text needs more pages than an element to be template, as a few articles may well quote the same line.
LEAST_TEXT_PAGES = 10
#: Template texts are at most this share of a slot; where more is alike, the pages are versions of one article.
FIXED_TEXT = 0.5

#: Elements whose text is its own block and which can hold others.
CONTAINERS = frozenset("html body article main section div nav header footer aside form ul ol table tbody thead tr td th dl details figure blockquote fieldset menu dialog center".split())
#: Elements that only begin a new block.
BREAKS = frozenset("p h1 h2 h3 h4 h5 h6 li pre hr dt dd figcaption caption address summary legend option".split())
#: Elements that never hold article text.
NOT_TEXT = frozenset("head nav footer aside form menu dialog button select".split())
#: Elements whose content is not markup.
RAW = "script style noscript template textarea iframe svg title"
#: Elements that hold the page or its article, whatever their classes say about its layout.
WHOLE = frozenset("html body main article".split())
#: Classes, ids and roles that mark menus, notices, adverts and comments.
NOT_ARTICLE = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer login masthead menu menus "
    "modal nav navbar navigation newsletter notice notices pagination popup promo promotion related reply replies search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)

_MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<({'|'.join(RAW.split())})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?][^>]*>", re.S | re.I)
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_NOT_SHOWN = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)


def _attributes(inside: str) -> dict[str, str]:
    """Attributes of a tag by their lower-case names; the first of a name counts."""
    found: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(inside):
        found.setdefault(name.lower(), html.unescape("".join(value)))
    return found


def _hidden(attributes: dict[str, str]) -> bool:
    return attributes.get("hidden", "false").lower() != "false" or attributes.get("aria-hidden", "").lower() == "true" or bool(_NOT_SHOWN.search(attributes.get("style", "")))


class TextBlock(NamedTuple):
    """A block of text, the token it lies in, whether meaning rules it out, whether it is in an article, and its characters in links."""

    text: str
    token: str
    dropped: bool
    in_article: bool
    linked: int


def text_blocks(page: str) -> tuple[list[TextBlock], dict[str, int]]:
    """The text blocks of a page in order, and how often each token occurs."""
    found: list[TextBlock] = []
    tokens: dict[str, int] = {}
    stack: list[tuple[str, str, bool, bool]] = [("", "", False, False)]
    parts: list[str] = []
    linked = links = at = 0

    def end() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(TextBlock(text, stack[-1][1], stack[-1][2], stack[-1][3], linked))
        parts.clear()
        linked = 0

    for m in _MARKUP.finditer(page):
        between = page[at : m.start()]
        parts.append(between)
        linked += len(between) if links else 0
        at = m.end()
        closing, tag = m[2], (m[3] or "").lower()
        if tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            parts.append(" ")
        elif tag in BREAKS:
            end()
        elif tag in CONTAINERS or tag in NOT_TEXT:
            end()
            if not closing:
                attributes = _attributes(m[4])
                names = " ".join(filter(None, (attributes.get(a) for a in ("class", "id", "role")))).lower()
                _, name, dropped, article = stack[-1]
                alike = re.sub(r"[0-9]+", "0", names)  # many pages number their article, as in post-12
                name = f"{name}/{tag}.{alike}" if names else f"{name}/{tag}"
                dropped |= tag in NOT_TEXT or tag == "header" and not article or tag not in WHOLE and not NOT_ARTICLE.isdisjoint(names.split()) or _hidden(attributes)
                stack.append((tag, name, dropped, article or tag in ("article", "main")))
                tokens[name] = tokens.get(name, 0) + 1
            elif any(s[0] == tag for s in stack):
                while stack.pop()[0] != tag:
                    pass
    rest = page[at:]
    parts.append(re.sub(r"<[a-zA-Z/!][^<>]*\Z", "", rest))  # a page may end inside a tag
    end()
    return found, tokens


_EVIDENCE = pa.schema([("host", pa.string()), ("page", pa.int64()), ("token", pa.string()), ("block", pa.int64()), ("times", pa.int32()), ("text", pa.int64()), ("chars", pa.int64()), ("linked", pa.int64())])


def _digest(texts: Iterable[str]) -> int:
    return int.from_bytes(hashlib.blake2b("\n".join(texts).encode(), digest_size=8).digest(), signed=True)


def _evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page and element: how often it occurs, and a hash and the size of the text directly in it; the same for each text block."""
    for batch in batches:
        for first in range(0, batch.num_rows, 100):
            rows = []
            for site, content in zip(*(batch[c].slice(first, 100).to_pylist() for c in ("host", "html")), strict=True):
                blocks, tokens = text_blocks(content or "")
                page = _digest(b.text for b in blocks if not b.dropped)
                inside: dict[str, list[TextBlock]] = {}
                for b in blocks:
                    if not b.dropped:
                        inside.setdefault(b.token, []).append(b)
                for token, times in tokens.items():
                    own = inside.get(token, [])
                    rows.append({"host": site, "page": page, "token": token, "times": times, "text": _digest(b.text for b in own), "chars": sum(len(b.text) for b in own), "linked": sum(b.linked for b in own)})
                    for text, n in Counter(b.text for b in own).items():
                        rows.append({"host": site, "page": page, "token": token, "block": _digest((token, text)), "times": n, "text": 0, "chars": n * len(text), "linked": 0})
            yield pa.RecordBatch.from_pylist(rows, schema=_EVIDENCE)


def templates(pages: DataFrame) -> DataFrame:
    """The template of each host: slots, an array of element names, and fixed, an array of hashes of text blocks.

    pages has host and html.  Hosts without a template have no row.  Pages with
    the same text count once, so an article found under many URLs is no template.
    """
    found = pages.mapInArrow(_evidence, "host string, page long, token string, block long, times int, text long, chars long, linked long").distinct()
    # The exclusive or of one hash per page and count stands for a token's occurrence vector.
    by_text = found.groupBy("host", "token", "block", "text").agg(
        F.count("*").alias("pages"), F.bit_xor(F.xxhash64("page", "times")).alias("vector"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked")
    )
    tokens = by_text.groupBy("host", "token", "block").agg(
        F.sum("pages").alias("pages"), F.max(F.when(F.col("chars") > 0, F.col("pages"))).alias("same"), F.bit_xor("vector").alias("vector"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked")
    ).where(F.col("pages") >= F.when(F.col("block").isNull(), LEAST_PAGES).otherwise(LEAST_TEXT_PAGES))
    classes = tokens.groupBy("host", "vector").agg(F.collect_list(F.struct("token", "block", "pages", "same", "chars", "linked")).alias("members"))
    valid = classes.where(F.exists("members", lambda m: m["block"].isNull())).select("host", F.inline("members"))
    of_element, of_block = (lambda c: F.when(F.col("block").isNull(), c)), (lambda c: F.when(F.col("block").isNotNull(), c))
    slots = valid.groupBy("host", "token").agg(
        *(F.max(of_element(F.col(c))).alias(c) for c in ("pages", "same", "chars", "linked")),
        F.sum(of_block(F.col("chars") / F.col("pages"))).alias("fixed_chars"), F.collect_list(of_block(F.col("block"))).alias("fixed"),
    )
    template = (F.col("same") >= SAME_TEXT * F.col("pages")) | (F.col("linked") >= LINKS * F.col("chars"))
    within = F.col("fixed_chars") <= FIXED_TEXT * F.col("chars") / F.col("pages")
    judged = slots.where("chars > 0").select("host", F.when(template, F.col("token")).alias("slot"), F.when(within & ~template, F.col("fixed")).alias("fixed"))
    return judged.where("slot is not null or size(fixed) > 0").groupBy("host").agg(F.collect_list("slot").alias("slots"), F.flatten(F.collect_list("fixed")).alias("fixed"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 100):
            part = batch.slice(first, 100)
            texts = []
            for page, slots, fixed in zip(*(part[c].to_pylist() for c in ("html", "slots", "fixed")), strict=True):
                slots, fixed = set(slots or ()), set(fixed or ())
                blocks = [b for b in text_blocks(page or "")[0] if not b.dropped and b.token not in slots and not (fixed and _digest((b.token, b.text)) in fixed)]
                articles = [b for b in blocks if b.in_article]
                texts.append("\n".join(b.text for b in articles or blocks))
            kept = part.drop_columns(["html", "slots", "fixed"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(texts, pa.string())], names=[*kept.schema.names, "text"])


def extract_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """Every row of pages with text, the main text of its html, in place of the html.

    The text is what no rule ascribes to the template; if some of that lies in
    what a page marks as its article, only that part.  Blocks are joined by newlines
    in page order, with single spaces inside.  Null and empty pages and pages
    without article text give an empty text.  Null URLs count as one host.
    Repeated rows stay.  Columns of pages named text, slots or fixed are replaced.
    """
    kept = [f"`{c}`" for c in pages.columns if c not in (page, "text", "slots", "fixed")]
    rows = pages.select(*kept, F.col(f"`{page}`").alias("html"), host(F.col(f"`{url}`")).alias("_host"))
    # Once templates are stored, their size is known: small ones are broadcast, so that pages stay where they are.
    # Beyond that both sides are shuffled by host, and adaptive execution splits the pages of a busy one.
    stored = new_folder(pages.sparkSession, "page-templates")
    templates(rows.select(F.col("_host").alias("host"), "html")).write.parquet(stored)
    shared = pages.sparkSession.read.parquet(stored).withColumnRenamed("host", "_host")
    joined = rows.join(shared, "_host", "left").select(*kept, "html", "slots", "fixed")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.drop("html", "slots", "fixed").schema)
    return joined.mapInArrow(_extract, f"{columns}, text string")
