"""Main text of web pages by a tree-structured graphical model.

The block elements of a page form a tree. Each is either part of the article or not. What an element
looks like (tag, names, links, text) speaks for one or the other, and potentials between parent and child
say how likely both agree. Sum-product messages, up the tree and down again, give each element's
probability of being article, and the text of probable elements is the result. All weights are learned by
maximum likelihood from labelled pages.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.tables import read_corpus
from examflow.llm.words import by_bytes

# Attribute that marks the elements of the article in labelled pages.
LABEL = "data-article"

# A quote opens a value only after "="; the value runs to the same quote or, without one, to the end of the page.
_VALUE = r"=\s*+(?:\"[^\"]*+\"?+|'[^']*+'?+|[^\s>\"'][^\s>]*+)?+"
_TAG = re.compile(rf"<(?:!--|(/?)([A-Za-z][A-Za-z0-9:-]*+)((?:[^>=]++|{_VALUE})*+)>?|[!?/][^>]*+>?)")
_ATTRIBUTE = re.compile(rf"([^\s/>=]++)\s*+({_VALUE})?+")
_NAMES = frozenset(["class", "id", "role", "aria-label", LABEL])
# Elements that hold no tags, only text up to their end tag, and elements with tags inside whose text is not part of the page.
_RAW = frozenset(["script", "style", "noscript", "title", "textarea", "iframe"])
_HIDDEN = frozenset(["template", "svg", "select", "option", "object", "canvas", "button", "video", "audio"])
_VOID = frozenset(["area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr", "br"])
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
                    "time tt u var br img wbr".split())
_LISTED = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
_ROWS = frozenset(["ul", "ol", "dl", "table"])

# What tags and the names given to elements usually hold.
_TAGS = {
    "article": "article main", "prose": "p h1 h2 h3 h4 h5 h6 blockquote pre", "list": "ul ol li dl dt dd table thead tbody tr td th figure figcaption",
    "frame": "nav header footer aside menu", "form": "form button fieldset input dialog", "plain": "div section center body html head",
}
_TAG_GROUP = {tag: n for n, tags in enumerate(_TAGS.values()) for tag in tags.split()}
# Elements that start a block of their own, and those that hold one paragraph. Elements of any other name are part of their paragraph.
_BLOCKS = frozenset(_TAG_GROUP) - {"input"} | frozenset("address caption details dir hgroup hr legend search summary tfoot".split())
_PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th caption figcaption pre summary".split())
_WORD = re.compile(r"[a-z]+")
_FOREIGN = frozenset("ad ads advert adverts advertisement sponsor sponsored promo promotion banner cookie cookies consent gdpr notice alert sidebar "
                     "nav navigation navbar menu breadcrumb breadcrumbs footer header masthead comment comments reply replies respond disqus share "
                     "sharing social related recommended widget popup modal overlay newsletter subscribe signup login search pagination pager "
                     "toolbar copyright legal complementary contentinfo".split())
_OWN = frozenset("article content post entry story main maincontent text body prose".split())
N_FEATURES = len(_TAGS) + 9


class Hidden:
    """An element whose text is left out, and what is open inside it.

    It ends at its end tag or, if that is missing, at the end tag of an element around it; a drawing also ends where
    page elements start again.
    """

    def __init__(self, tag: str) -> None:
        self.tag, self.opened = tag, Counter([tag])

    def ended_by(self, tag: str, closing: bool) -> bool:
        """True if the tag belongs to the page around the element."""
        if closing:
            return tag not in _VOID and tag not in _RAW and not self.opened[tag]
        return self.tag == "svg" and not self.opened["foreignobject"] and (tag in _TAG_GROUP or tag in _INLINE and tag != "a")

    def read(self, tag: str, closing: bool) -> bool:
        """Take a tag inside the element; False if it was the element's end."""
        if closing:
            self.opened[tag] -= self.opened[tag] > 0
        elif tag not in _VOID:
            self.opened[tag] = 1 if tag == "option" else self.opened[tag] + 1
        return self.opened[self.tag] > 0


@dataclass
class Page:
    """Elements in page order (a parent before its children) and the blocks of text between their tags."""

    parent: list[int]
    depth: list[int]
    features: np.ndarray
    labels: list[bool]
    blocks: list[tuple[int, str]]


def parse(source: str) -> Page:
    """Read a page as browsers do: unclosed and stray tags, comments and truncated pages are fine."""
    parent, depth, tags, names, labels = [-1], [0], ["html"], [""], [False]
    stack, blocks, pieces = [0], [], []
    length, linked = [0], [0]
    in_link, at = False, 0
    hidden: Hidden | None = None

    def flush() -> None:
        text = " ".join(html.unescape("".join(pieces)).split()) if pieces else ""
        pieces.clear()
        if text:
            blocks.append((stack[-1], text))
            length[stack[-1]] += len(text)

    while True:
        m = _TAG.search(source, at)
        if m is None:
            pieces.append("" if hidden else source[at:])
            break
        if m.start() > at and not hidden:
            pieces.append(source[at:m.start()])
            if in_link:
                linked[stack[-1]] += m.start() - at
        at = m.end()
        if m[2] is None:
            if m[0] == "<!--":
                end = source.find("-->", at - 2)
                at = len(source) if end < 0 else end + 3
            continue
        tag, closing, alone = m[2].lower(), bool(m[1]), m[3].endswith("/")
        if hidden and hidden.ended_by(tag, closing):
            hidden = None
        if hidden and (closing or alone or tag not in _RAW):
            if (closing or not alone) and not hidden.read(tag, closing):
                hidden = None
            continue
        if tag in _INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                pieces.append(" ")
            continue
        if closing:
            opened = next((n for n in range(len(stack) - 1, 0, -1) if tags[stack[n]] == tag), None)
            if tag in _BLOCKS or opened:
                flush()
            if opened:
                del stack[opened:]
                in_link = False
            continue
        if tag in _RAW:
            end = re.compile(rf"(?i)</{tag}\b[^>]*+>?").search(source, at)
            at = len(source) if end is None else end.end()
            continue
        if tag in _HIDDEN:
            hidden = None if alone else Hidden(tag)
            continue
        if tag not in _BLOCKS and (tag in _VOID or tags[stack[-1]] in _PARAGRAPHS or any(map(str.strip, pieces))):
            continue
        flush()
        if tag in _VOID:
            continue
        if tags[stack[-1]] == "p" or tags[stack[-1]][0] == "h" and tags[stack[-1]][1:].isdigit():
            stack.pop()
        for n in range(len(stack) - 1, 0, -1) if tag in _LISTED else ():
            if tags[stack[n]] in _ROWS:
                break
            if tags[stack[n]] in _LISTED[tag]:
                del stack[n:]
                break
        found = {k.lower(): v[1:].strip(" \t\n\r\f\"'") for k, v in _ATTRIBUTE.findall(m[3]) if k.lower() in _NAMES} if m[3] else {}
        labels.append(LABEL in found)
        names.append(" ".join(v for k, v in found.items() if k != LABEL))
        parent.append(stack[-1])
        depth.append(depth[stack[-1]] + 1)
        tags.append(tag)
        length.append(0)
        linked.append(0)
        stack.append(len(tags) - 1)
    flush()
    return Page(parent, depth, _features(parent, tags, names, length, linked), labels, blocks)


def _features(parent: list[int], tags: list[str], names: list[str], length: list[int], linked: list[int]) -> np.ndarray:
    out = np.zeros((len(tags), N_FEATURES))
    whole, links = length.copy(), linked.copy()
    for i in range(len(tags) - 1, 0, -1):
        whole[parent[i]] += whole[i]
        links[parent[i]] += links[i]
    base = len(_TAGS)
    for i, tag in enumerate(tags):
        group = _TAG_GROUP.get(tag)
        if group is not None:
            out[i, group] = 1
        if names[i]:
            words = _WORD.findall(re.sub(r"([a-z])([A-Z])", r"\1 \2", names[i]).lower())
            foreign = any(w in _FOREIGN for w in words)
            out[i, base], out[i, base + 1] = foreign, not foreign and any(w in _OWN for w in words)
    whole, links, own = np.array(whole), np.array(links), np.array(length)
    out[:, base + 2] = links > 0.5 * np.maximum(whole, 1)
    out[:, base + 3] = own > 0
    out[:, base + 4] = own > 80
    out[:, base + 5] = own > 300
    out[:, base + 6] = whole > 500
    out[:, base + 7] = 1
    out[:, base + 8] = [_TAG_GROUP.get(tag) in (1, 2, None) and tags[above] in ("body", "html") for tag, above in zip(tags, parent)]
    return out


@dataclass
class TreeModel:
    """`unary` weighs an element's features for "article"; `pair[p, c]` is the potential of parent p and child c.

    Children that look foreign have no potential with their parent: an advert says nothing against the article
    around it, nor the article for the advert.
    """

    unary: np.ndarray
    pair: np.ndarray

    def marginals(self, features: np.ndarray, parent: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each element's probability of being article, and of each (parent, child) combination."""
        own = np.stack([np.zeros(len(features)), features @ self.unary], axis=1)
        pair = self.pair * ~foreign_looking(features)[:, None, None]
        levels = [np.flatnonzero(depth == d) for d in range(1, depth.max() + 1)] if len(depth) else []
        # A parent hears the mean of its children, so very many small ones don't outweigh what it is itself.
        share = 1 / np.maximum(np.bincount(parent[depth > 0], minlength=len(own)), 1)[parent][:, None]
        belief, up = own.copy(), np.zeros_like(own)
        for at in reversed(levels):
            up[at] = share[at] * np.logaddexp(pair[at, :, 0] + belief[at, :1], pair[at, :, 1] + belief[at, 1:])
            np.add.at(belief, parent[at], up[at])
        both = np.zeros((len(features), 2, 2))
        for at in levels:
            above = belief[parent[at]] - up[at]
            joint = above[:, :, None] + pair[at] + belief[at][:, None, :]
            joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
            both[at] = joint / joint.sum(axis=(1, 2), keepdims=True)
            belief[at] += np.logaddexp(above[:, :1] + pair[at, 0], above[:, 1:] + pair[at, 1])
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), both


def foreign_looking(features: np.ndarray) -> np.ndarray:
    """True for frames, forms and elements with a foreign name."""
    kinds = list(_TAGS)
    return features[:, [kinds.index("frame"), kinds.index("form"), len(_TAGS)]].any(axis=1)


def _joined(pages: list[Page]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts = np.cumsum([0, *(len(p.parent) for p in pages)])
    parent = np.concatenate([np.array(p.parent) + s for p, s in zip(pages, starts)])
    return np.concatenate([p.features for p in pages]), parent, np.concatenate([p.depth for p in pages])


def fit(labelled: list[str], steps: int = 300) -> TreeModel:
    """Maximum likelihood on pages whose article elements carry the attribute `data-article`."""
    pages = [parse(p) for p in labelled]
    features, parent, depth = _joined(pages)
    truth = np.concatenate([p.labels for p in pages]).astype(int)
    tied = np.flatnonzero((depth > 0) & ~foreign_looking(features))
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[parent[tied]], truth[tied]), 1)
    model = TreeModel(np.zeros(N_FEATURES), np.zeros((2, 2)))
    values, speed = np.zeros(N_FEATURES + 4), np.zeros(N_FEATURES + 4)
    for _ in range(steps):
        chance, both = model.marginals(features, parent, depth)
        slope = np.concatenate([features.T @ (truth - chance), (seen - both[tied].sum(axis=0)).ravel()]) / len(pages) - 0.002 * values
        speed = 0.9 * speed + 0.1 * slope ** 2
        values = values + 0.05 * slope / (np.sqrt(speed) + 1e-6)
        model = TreeModel(values[:N_FEATURES], values[N_FEATURES:].reshape(2, 2))
    return model


def labelled_pages(n: int = 400, seed: int = 3) -> list[str]:
    """Made-up pages of many layouts, with the article's elements marked."""
    rng = random.Random(seed)
    words = "a river ran past the old mill and people came to see it every year when rain had fallen".split()

    def text(low: int, high: int) -> str:
        return " ".join(rng.choice(words) for _ in range(rng.randint(low, high))).capitalize() + "."

    def links(k: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/{i}">{text(1, 3)}</a></li>' for i in range(k)) + "</ul>"

    def foreign() -> str:
        name = rng.choice(["ad", "ad-slot", "cookie-notice", "sidebar", "comments", "related", "share", "newsletter", "menu", "promo banner", "site-footer"])
        return rng.choice([
            lambda: f'<div class="{name}">{text(3, 40)}</div>', lambda: f'<div id="{name}"><p>{text(3, 60)}</p><p>{text(3, 60)}</p></div>',
            lambda: f"<aside><h3>{text(1, 4)}</h3><p>{text(4, 40)}</p></aside>", lambda: f"<form><p>{text(2, 8)}</p><input><button>{text(1, 2)}</button></form>",
            lambda: f'<section class="{name}"><h2>{text(1, 3)}</h2><div>{text(5, 60)}</div></section>', lambda: f"<nav>{links(rng.randint(2, 8))}</nav>",
        ])()

    def piece() -> str:
        m = f" {LABEL}"
        return rng.choices([
            lambda: f"<p{m}=1>{text(1, 120)}</p>", lambda: f"<h2{m}=1>{text(1, 6)}</h2>", lambda: f"<ul{m}=1><li{m}=1>{text(2, 20)}</li><li{m}=1>{text(2, 20)}</li></ul>",
            lambda: f"<blockquote{m}=1><p{m}=1>{text(3, 40)}</p></blockquote>", lambda: f"<div{m}=1>{text(3, 90)}</div>", foreign,
            lambda: f"<table{m}=1><tr{m}=1><td{m}=1>{text(1, 3)}</td></tr></table>", lambda: f'<p{m}=1><a href="/x">{text(2, 9)}</a></p>',
        ], [12, 2, 1, 1, 2, 3, 1, 1])[0]()

    pages = []
    for _ in range(n):
        inner = f"<h1 {LABEL}=1>{text(2, 9)}</h1>" * (rng.random() < 0.8) + "".join(piece() for _ in range(rng.randint(1, 9)))
        start, end = rng.choice([(f"<article {LABEL}=1>", "</article>")] * 4 + [
            (f"<main {LABEL}=1>", "</main>"), (f'<div class="content" {LABEL}=1>', "</div>"), (f'<div id="post-body" {LABEL}=1>', "</div>"),
            (f"<div><article {LABEL}=1>", "</article></div>"), ("", "")])
        before = [f"<header><p>{text(1, 8)}</p></header>", f"<nav>{links(5)}</nav>", foreign(), foreign()]
        after = [foreign(), f'<div class="comments"><div class="comment"><p>{text(4, 80)}</p></div></div>', f"<footer>{text(3, 30)}</footer>"]
        pages.append("<html><body>" + "".join(x for x in before if rng.random() < 0.5) + start + inner + end
                     + "".join(x for x in after if rng.random() < 0.6) + "</body></html>")
    return pages


def extract(sources: list[str | None], model: TreeModel) -> list[str]:
    """The main text of each page: its blocks in page order, one to a line."""
    pages = [parse(s or "") for s in sources]
    if not pages:
        return []
    chance = model.marginals(*_joined(pages))[0]
    out, start = [], 0
    for page in pages:
        out.append("\n".join(text for node, text in page.blocks if chance[start + node] > 0.5))
        start += len(page.parent)
    return out


def _extract_batches(model: TreeModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "html", 2 << 20):
            rest = [c for c in batch.schema.names if c != "html"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(extract(batch.column("html").to_pylist(), model), pa.string())],
                                             names=[*rest, "text"])
    return run


def main_text(pages: DataFrame, keep: list[str], model: TreeModel | None = None) -> DataFrame:
    """The columns `keep` and the main `text` of every row of `pages`, read from column `html`.

    Character references are decoded and white space within a block becomes one space; blocks are joined by
    line breaks. Pages that are null, empty or without an article give an empty text. Without a model, one is
    trained on made-up labelled pages. `keep` must not hold `html` or `text`.
    """
    rows = pages.select(*keep, F.col("html").cast("string").alias("html"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name != "html"), "text string"])
    return rows.mapInArrow(_extract_batches(model or fit(labelled_pages())), schema)


def run_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = main_text(read_corpus(spark, folder, "pages"), ["page_id", "url"])
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
