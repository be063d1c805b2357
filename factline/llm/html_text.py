"""The main text of web pages, by a conditional random field over a page's text blocks.

A page is cut into leaf blocks: runs of text between tags that start a new line on
screen. A linear-chain conditional random field labels the blocks in page order as
article or not, from the tags and class names around each block and from the look of
its text. Viterbi finds the best labels of a whole page at once.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr br img".split())
"""Tags that don't start a new block."""
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("head script style noscript template svg iframe object select".split())
"""What these hold isn't text on the page."""
IN_HEAD = set("html head title base basefont bgsound link meta style script noscript noframes template".split())
"""Tags that don't end a head whose end tag is left out."""

TRAINING_PAGES = 250
TRAINING_ROUNDS = 120


class Blocks(HTMLParser):
    """``found``: per block its text, the open tags with their class names, and the characters within links."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, tuple[str, ...], int]] = []
        self.open: list[tuple[str, str]] = []
        self.hidden = self.links = self.linked = 0
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.found.append((text, tuple(names for _, names in self.open), self.linked))
        self.text, self.linked = [], 0

    def _close(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[at:]

    def _leave_head(self) -> None:
        """Close a head that has no end tag, where something comes right in it that can't stand there."""
        if self.open and self.open[-1][0] == "head":
            self._close(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body":
            self.handle_endtag("head")
        elif tag not in IN_HEAD:
            self._leave_head()
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self._end_block()
            tags = [t for t, _ in self.open]
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and tag in tags:  # their end tags may be left out
                last = len(tags) - 1 - tags[::-1].index(tag)
                if not {"ul", "ol", "dl", "table", "div", "article", "section", "blockquote"} & set(tags[last + 1 :]):
                    self._close(last)
        if tag not in VOID:
            named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            self.open.append((tag, f"{tag} {named}".lower()))
            self.hidden += tag in HIDDEN
            self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        tags = [t for t, _ in self.open]
        if tag in tags:
            self._close(len(tags) - 1 - tags[::-1].index(tag))

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._leave_head()
        if not self.hidden:
            self.text.append(data)
            self.linked += len(data) if self.links else 0


@lru_cache(maxsize=1 << 12)
def _around(ancestors: tuple[str, ...]) -> frozenset[str]:
    """The tags around a block, the innermost one that isn't inline, and the words of their names."""
    tags = [names.split(" ")[0] for names in ancestors]
    inner = next((t for t in reversed(tags) if t not in INLINE), "")
    named = {f"name:{w}" for names in ancestors for w in re.split(r"[^a-z]+", names.partition(" ")[2]) if w}
    return frozenset({f"in:{t}" for t in tags if t not in INLINE} | named | {f"leaf:{inner}"})


def features(text: str, ancestors: tuple[str, ...], linked: int) -> set[str]:
    size = min(len(text).bit_length(), 10)
    look = {"bias", f"size:{size}", f"links:{min(4 * linked // len(text), 4)}", f"commas:{min(text.count(','), 3)}"}
    if text[-1] in ".!?:\"'”»":
        look.add("sentence")
    if re.search(r"[©|·»›]", text):
        look.add("symbols")
    return look | _around(ancestors)


def training_pages(count: int, seed: int = 7) -> list[list[tuple[set[str], int]]]:
    """Labelled pages, made up for training: per block its features and 1 if it belongs to the article.

    Layouts vary in what holds the article and what stands around and within it.
    """
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ta", "ren", "o", "li", "es", "mu", "in", "de", "sar"]) for _ in range(rng.randint(1, 4)))
    words = lambda a, b: " ".join(word() for _ in range(rng.randint(a, b)))
    sentence = lambda a=3, b=40: f"{words(a, b).capitalize()}{', ' + words(2, 12) if rng.random() < 0.5 else ''}."
    link = lambda: f'<a href="/x">{words(1, 3)}</a>'
    links = lambda tag="li": "".join(f"<{tag}>{link()}</{tag}>" for _ in range(rng.randint(2, 7)))
    some = lambda *parts: "".join(p() for p in parts if rng.random() < 0.5)
    pick = lambda *names: rng.choice(names)
    small = lambda: pick(sentence, lambda: words(1, 6), link)()
    div = lambda names, inside: f'<{(tag := pick("div", "section", "aside"))} class="{pick(*names.split())}">{inside}</{tag}>'
    advert = lambda: div("ad ads advert advertisement banner sponsored promo", pick("", "<p>") + sentence(2, 25))
    notice = lambda: div("notice cookie consent gdpr alert popup newsletter", f"<p>{sentence(4, 25)}</p><button>{words(1, 2)}</button>")
    form = lambda: f'<form><label>{words(1, 3)}</label><input><p>{small()}</p><button>{words(1, 2)}</button></form>'
    side = lambda: pick(f"<aside><h3>{words(1, 4)}</h3><ul>{links()}</ul><p>{sentence()}</p></aside>", div("sidebar side widget related recommended share social", f"<h3>{words(1, 4)}</h3><ul>{links()}</ul><p>{small()}</p>"))
    comments = lambda: div("comments comment replies discussion respond", "".join(f'<div class="comment"><b>{word()}</b><p>{sentence()}</p></div>' for _ in range(rng.randint(1, 5))))
    menu = lambda: pick(f"<nav><ul>{links()}</ul></nav>", f"<nav>{links('span')}</nav>", div("menu nav navbar navigation breadcrumb breadcrumbs topbar", f"<ul>{links()}</ul>"))
    header = lambda: pick(f"<header><h1>{words(1, 4)}</h1><p>{small()}</p></header>", div("header masthead", f"<p>{small()}</p>"))
    footer = lambda: pick(f"<footer>&copy; {word()} &middot; {small()}</footer>", f"<footer><p>{small()}</p><ul>{links()}</ul></footer>", div("footer copyright bottom", f"<p>&copy; {words(1, 6)}</p>"))
    true = lambda text: f"\x01{text}"
    kinds = [lambda: f"<p>{true(sentence(1, 90))}</p>"] * 8 + [
        lambda: f"<p>{true(words(1, 8))}</p>",
        lambda: f"<p><b>{true(sentence())}<br>",
        lambda: f"<p>{true(sentence())} {link()} {words(1, 20)}.</p>",
        lambda: f"<h2>{true(words(1, 7))}</h2>",
        lambda: f"<blockquote>{true(sentence())}</blockquote>",
        lambda: f"<pre>{true(words(3, 30))}</pre>",
        lambda: f"<ul>{''.join(f'<li>{true(words(1, 15))}</li>' for _ in range(rng.randint(1, 4)))}</ul>",
        lambda: f"<table><tr><td>{true(word())}</td><td>{true(words(1, 3))}</td></tr></table>",
    ]
    pages = []
    for _ in range(count):
        body = [rng.choice(kinds)() for _ in range(rng.randint(0, 12))]
        if body and rng.random() < 0.3:
            body.insert(rng.randint(0, len(body)), pick(advert, side, notice, form)())
        start, end = pick(*[("<article>", "</article>")] * 3, ("<main>", "</main>"), *[(f'<div class="{c}">', "</div>") for c in ("content", "post", "article", "entry")])
        article = f"{start}<h1>{true(words(1, 12))}</h1>{''.join(body)}{end}"
        html = f"<html><head><title>{words(2, 9)}</title></head><body>{some(notice, header)}{some(menu, menu)}{some(advert, side)}{article}{some(comments, side, form, advert)}{some(footer, footer)}</body></html>"
        found = [(text.replace("\x01", ""), text.startswith("\x01"), around, linked) for text, around, linked in Blocks(html).found]
        pages.append([(features(text, around, linked), int(label)) for text, label, around, linked in found])
    return pages


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(values - top).sum(axis=axis, keepdims=True))).squeeze(axis)


@lru_cache(maxsize=1)
def trained(count: int = TRAINING_PAGES, rounds: int = TRAINING_ROUNDS) -> tuple[dict[str, float], np.ndarray]:
    """(weight of each feature for "article", scores of label pairs), by gradient ascent on the likelihood of the labels."""
    pages = [p for p in training_pages(count) if p]
    names = {n: i for i, n in enumerate(sorted({f for page in pages for own, _ in page for f in own}))}
    longest = max(map(len, pages))
    x = np.zeros((len(pages), longest, len(names)), np.float32)
    y, real = np.zeros((len(pages), longest), int), np.zeros((len(pages), longest), bool)
    for i, page in enumerate(pages):
        for j, (own, label) in enumerate(page):
            x[i, j, [names[f] for f in own]] = 1
            y[i, j], real[i, j] = label, True
    flat, pair = x[real], real[:, 1:] & real[:, :-1]
    weights, moves = np.zeros(len(names)), np.zeros((2, 2))
    seen = np.array([[(pair & (y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    speed = [np.zeros(len(names)), np.zeros((2, 2))]
    for _ in range(rounds):
        score = np.zeros((*y.shape, 2))
        score[real, 1] = flat @ weights
        ahead, back = score.copy(), np.zeros_like(score)
        for j in range(1, longest):
            step = _log_sum(ahead[:, j - 1, :, None] + moves, 1) + score[:, j]
            ahead[:, j] = np.where(real[:, j, None], step, ahead[:, j - 1])
        for j in range(longest - 2, -1, -1):
            step = _log_sum(moves + (score[:, j + 1] + back[:, j + 1])[:, None, :], 2)
            back[:, j] = np.where(real[:, j + 1, None], step, 0)
        total = _log_sum(ahead[:, -1], 1)
        label = np.exp(ahead + back - total[:, None, None])[real, 1]
        both = np.exp(ahead[:, :-1, :, None] + moves + (score + back)[:, 1:, None, :] - total[:, None, None, None])[pair].sum(axis=0)
        slopes = flat.T @ (y[real] - label) - 0.5 * weights, seen - both - 0.5 * moves
        for i, (value, slope) in enumerate(((weights, slopes[0]), (moves, slopes[1]))):
            speed[i] = 0.9 * speed[i] + slope / len(flat)
            value += 0.5 * speed[i]
    return {n: float(weights[i]) for n, i in names.items()}, moves


def labels(blocks: list, weights: dict[str, float], moves: np.ndarray) -> list[int]:
    """The most likely labels of a page's blocks, by Viterbi."""
    (stay, start), (end, go_on) = moves.tolist()
    out, within, back = 0.0, 0.0, []
    for i, block in enumerate(blocks):
        score = sum(weights.get(f, 0.0) for f in features(*block))
        if i:
            back.append((within + end > out + stay, within + go_on >= out + start))
            out, within = max(out + stay, within + end), max(out + start, within + go_on)
        within += score
    path = [int(within > out)] if blocks else []
    for choice in reversed(back):
        path.append(int(choice[path[-1]]))
    return path[::-1]


def page_text(model: tuple[dict[str, float], np.ndarray]) -> Callable[[str], str]:
    def text(html: str) -> str:
        blocks = Blocks(html).found
        return "\n\n".join(block[0] for block, label in zip(blocks, labels(blocks, *model)) if label)

    return text


def main_text(html: Column, training: int = TRAINING_PAGES) -> Column:
    """string: the article of a page, its blocks in page order joined by two line breaks.

    The whole page is read, character references are decoded, and white space
    within a block becomes one space. NULL, empty and article-less pages give an
    empty string. The model is trained on ``training`` made-up pages.
    """
    extract = page_text(trained(training))

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([extract(page.as_py() or "") for page in pages], pa.string())

    return texts(html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return pages.select("page_id", "url", main_text(F.col("html")).alias("text")).select("*", F.char_length("text").cast("long").alias("n_chars"))
