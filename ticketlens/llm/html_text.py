"""Extracts the main text of web pages with a conditional random field over text blocks.

A page is cut into leaf blocks: runs of text that no block-level tag interrupts. Each
block is described by the tags, class and id words of its ancestors, the nearest ones on their own,
and by its own text (length, sentences, commas, share of links, closing mark). A linear-chain conditional random
field labels the blocks of a page as article or not, so that neighbours support each other,
and Viterbi decoding picks the best labelling of the whole page.

The model is trained on labelled pages. By default these are composed here, in many
layouts with and without semantic tags or telling names: the words are random, the role of every
block is known. As many articles there stand in elements without a name, with a generated or even a
misleading one, text counts as much as names. Training is seeded, so reruns agree.

Null, empty and tag-free input works: text outside any tag is a block like others.
A page without article text gives an empty string. Broken markup is read as browsers read
it: a comment that never closes hides the rest, and a tag that never closes is no text.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 4096
BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section select summary table tbody td tfoot th "
    "thead tr ul".split()
)
#: Tags of text within a part of the page.
TEXT_TAGS = frozenset("blockquote dd dl dt figcaption h1 h2 h3 h4 h5 h6 hr li ol p pre ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text is never shown as part of the page.
SILENT_TAGS = frozenset("script style template noscript title textarea iframe object svg".split())

#: Names that begin so tell what an element has around or in it, not what it is.
_STATES = frozenset("has no not with without is js page layout theme".split())
_COMMENT_END = re.compile("--!?>")
_TAG_START = re.compile("<[A-Za-z/!?]")


@lru_cache(maxsize=100_000)
def _number(feature: str) -> int:
    return crc32(feature.encode("utf-8", "replace")) % FEATURES


class _Blocks(HTMLParser):
    """Collects ``(text, features)`` per leaf block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, list[int]]] = []
        self.open: list[tuple[str, frozenset[int], tuple[int, ...]]] = [("", frozenset(), ())]
        self.depth: Counter[str] = Counter()  # open elements by tag
        self.parts: list[str] = []
        self.linked = self.links = self.silent = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.flush()
            self._leave("p")  # a paragraph ends where the next block begins
            if tag in ("li", "dt", "dd", "tr", "td", "th", "option") and self.open[-1][0] == tag:
                self._leave(tag)
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        names = [f"tag {tag}"] if tag in BLOCK_TAGS else []
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                tokens = [re.findall("[a-z]+", token) for token in value.lower().split()]
                names += [f"name {word}" for token in tokens if token and token[0] not in _STATES for word in token]
        _, above, nearest = self.open[-1]
        if names:
            above = above.union(map(_number, names))
            if len(names) > 1 or tag not in TEXT_TAGS:
                nearest = tuple(_number(f"near {name}") for name in names)
        self.open.append((tag, above, nearest))
        self.depth[tag] += 1
        self.links += tag == "a"
        self.silent += tag in SILENT_TAGS

    def parse_comment(self, i: int, report: bool = True) -> int:
        end = _COMMENT_END.search(self.rawdata, i + 2)
        return end.end() if end else len(self.rawdata)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.flush()
        self._leave(tag)

    def _leave(self, tag: str) -> None:
        if self.depth[tag]:
            while True:
                name = self.open.pop()[0]
                self.depth[name] -= 1
                self.links -= name == "a"
                self.silent -= name in SILENT_TAGS
                if name == tag:
                    break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, above, nearest = self.open[-1]
            own = [
                f"length {min(8, text.count(' ').bit_length())}",
                f"sentences {min(4, sum(map(text.count, ('. ', '? ', '! '))).bit_length())}",
                f"commas {min(4, text.count(',').bit_length())}",
                f"links {round(4 * min(1, self.linked / len(text)))}",
                f"mark {text[-1] in '.!?:;'}",
                f"sign {'©' in text}",
            ]
            self.found.append((text, [0, *above, *nearest, *map(_number, own)]))
        self.parts, self.linked = [], 0


def leaf_blocks(html: str | None) -> list[tuple[str, list[int]]]:
    """Texts of a page's blocks in page order, with the numbers of their features."""
    parser = _Blocks()
    closed = (html or "").rfind(">") + 1
    parser.feed((html or "")[:closed] + _TAG_START.split((html or "")[closed:], maxsplit=1)[0])
    parser.close()
    parser.flush()
    return parser.found


@dataclass
class Model:
    """Weights of features per label, and of label pairs; label 1 is article text."""

    emission: np.ndarray
    transition: np.ndarray

    def decode(self, features: list[list[int]]) -> list[int]:
        """The most likely labels of a page's blocks, by Viterbi."""
        (stay0, go1), (go0, stay1) = self.transition.tolist()
        best0 = best1 = 0.0
        came = []
        for i, numbers in enumerate(features):
            own0, own1 = self.emission[numbers].sum(0).tolist()
            if i:
                from0, from1 = best0 + stay0 < best1 + go0, best0 + go1 < best1 + stay1
                came.append((int(from0), int(from1)))
                best0, best1 = max(best0 + stay0, best1 + go0), max(best0 + go1, best1 + stay1)
            best0, best1 = best0 + own0, best1 + own1
        labels = [int(best1 > best0)] if features else []
        for step in reversed(came):
            labels.append(step[labels[-1]])
        return labels[::-1]


def train(pages: list[tuple[list[list[int]], list[int]]], steps: int = 120, ridge: float = 0.3) -> Model:
    """Maximises the likelihood of the labels of ``pages(features per block, labels)``."""
    n, longest = len(pages), max(len(labels) for _, labels in pages)
    truth = np.zeros((n, longest), int)
    valid = np.zeros((n, longest), bool)
    page, block, number = [], [], []
    for i, (features, labels) in enumerate(pages):
        truth[i, : len(labels)], valid[i, : len(labels)] = labels, True
        for t, numbers in enumerate(features):
            page += [i] * len(numbers)
            block += [t] * len(numbers)
            number += numbers
    cell, number = np.array(page) * longest + np.array(block), np.array(number)
    weights = [np.zeros((FEATURES, 2)), np.zeros((2, 2))]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    right = np.eye(2)[truth] * valid[..., None]
    both = valid[:, 1:] & valid[:, :-1]
    right_pairs = np.array([[(both & (truth[:, :-1] == a) & (truth[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    total = lambda x, axis: np.logaddexp.reduce(x, axis=axis)
    for step in range(1, steps + 1):
        emission, transition = weights
        own = np.stack([np.bincount(cell, emission[number, y], n * longest) for y in (0, 1)], -1).reshape(n, longest, 2)
        ahead, behind = own.copy(), np.zeros_like(own)
        for t in range(1, longest):
            ahead[:, t] += total(ahead[:, t - 1, :, None] + transition, 1) * valid[:, t, None]
        for t in range(longest - 2, -1, -1):
            behind[:, t] = total(transition + (own + behind)[:, t + 1, None, :], 2) * valid[:, t + 1, None]
        joint = ahead + behind
        likely = np.exp(joint - total(joint, 2)[..., None]) * valid[..., None]
        pairs = ahead[:, :-1, :, None] + transition + (own + behind)[:, 1:, None, :]
        pairs = np.exp(pairs - total(total(pairs, 3), 2)[..., None, None]) * both[..., None, None]
        off = (likely - right).reshape(-1, 2)
        slopes = [
            np.stack([np.bincount(number, off[cell, y], FEATURES) for y in (0, 1)], -1) + ridge * emission,
            pairs.sum((0, 1)) - right_pairs + ridge * transition,
        ]
        for w, slope, (mean, square) in zip(weights, slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            w -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return Model(*weights)


#: Names that sites give to parts outside the article, by part, and to the article itself.
PART_NAMES = {
    "nav": "nav menu navbar navigation breadcrumb breadcrumbs topnav pagination toc skip tabs",
    "header": "header masthead banner topbar logo branding site-header",
    "footer": "footer copyright legal bottom site-footer imprint colophon",
    "aside": "sidebar aside widget related recommended trending tags share social rail more-stories popular",
    "ad": "ad ads advert advertisement sponsor sponsored promo adsense ad-slot banner-ad promotion",
    "notice": "cookie notice consent alert gdpr popup modal overlay paywall message cookie-banner warning",
    "form": "form search login newsletter subscribe signup contact",
    "comments": "comment comments reply replies disqus discussion respond comment-list responses feedback",
}
ARTICLE_NAMES = "article content post entry story main text body post-content entry-content article-body page-content"


def labelled_page(rng: random.Random) -> tuple[str, set[str]]:
    """A made-up page in a random layout, and the texts of its article blocks."""
    article: set[str] = set()

    def words(low: int, high: int) -> str:
        made = ["".join(rng.choice(("an", "re", "to", "il", "su", "ka", "ent", "or")) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(low, high))]
        text = " ".join(made).capitalize() + rng.choice((".", ".", "", "!", "!!", "?"))
        return rng.choice((text, text, text, text.upper()))

    def prose(sentences: int) -> str:
        """Sentences with commas, as running text has them."""
        made = [words(4, 18).rstrip(".!?").capitalize() for _ in range(sentences)]
        return " ".join(s.replace(" ", ", ", rng.randint(0, 2)) + rng.choice("...?") for s in made)

    def name_of(kind: str) -> str:
        return rng.choice((ARTICLE_NAMES if kind == "article" else PART_NAMES[kind]).split())

    def no_name() -> str:
        """Nothing, or a name that tells nothing."""
        made = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=rng.randint(4, 8)))
        return rng.choice(("", "", f' class="css-{made}"', f' class="{made}"', f' id="{made}"'))

    def link(text: str) -> str:
        return f'<a href="/{rng.random()}">{text}</a>'

    def part(kind: str) -> str:
        tag = {"ad": "div", "notice": "div", "comments": rng.choice(("section", "div", "ol"))}.get(kind, kind)
        named = rng.random() < 0.6 or tag in ("div", "section", "ol")
        tag = rng.choice((tag, "div")) if named else tag
        name = f' {rng.choice(("class", "id"))}="{rng.choice(PART_NAMES[kind].split())}"' if named else ""
        if kind in ("nav", "aside") and rng.random() < 0.7:
            inside = "<ul>" + "".join(f"<li>{link(words(1, 6))}</li>" for _ in range(rng.randint(2, 7))) + "</ul>"
        elif kind == "footer":
            inside = f"{rng.choice(('&copy; ', ''))}{rng.choice((words(2, 20), prose(rng.randint(1, 3))))}"
        elif kind == "header":
            inside = rng.choice(("<h1>{}</h1>", "<h2>{}</h2>", "<div>{}</div>", "<p>{}</p>")).format(rng.choice((str, link, link))(words(1, 6)))
        elif kind == "form":
            inside = f"<label>{words(1, 4)}</label><input name=q><button>{words(1, 2)}</button>"
        else:
            inside = "".join(rng.choice(("<p>{}</p>", "<div>{}</div>", "{}")).format(words(2, 40)) for _ in range(rng.randint(1, 4)))
        return f"<{tag}{name}>{inside}</{tag}>"

    def some(kinds: str, chance: float) -> str:
        return "".join(part(kind) for kind in kinds.split() if rng.random() < chance)

    def body(plain: bool) -> str:
        """Article blocks; in an element without a telling name they are running text."""
        blocks = []
        for i in range(rng.randint(2, 12) if plain else rng.randint(1, 12)):
            text = prose(rng.randint(1, 6)) if i and rng.random() < (0.9 if plain else 0.3) else words(1, rng.choice((3, 12, 80)))
            article.add(text)
            tag = rng.choice(("h1", "h2")) if i == 0 else rng.choice(("p", "p", "p", "p", "h2", "h3", "blockquote", "pre", "li", "td", "figcaption"))
            block = f"<{tag}>{rng.choice(('{}', '{}', '<b>{}</b>', '<span>{}</span>')).format(text)}</{tag}>"
            blocks.append(f"<header>{block}</header>" if i == 0 and rng.random() < 0.2 else block)
            if rng.random() < 0.08:
                blocks.append(part(rng.choice(("ad", "aside", "form", "notice"))))
        return "".join(blocks)

    plain = rng.random() < 0.4
    tag = rng.choice(("div", "div", "section", "td")) if plain else rng.choice(("article", "article", "main", "div", "section"))
    named = tag in ("div", "section") or rng.random() < 0.4
    name = no_name() if plain else f' {rng.choice(("class", "id"))}="{name_of("article")}"' if named else ""
    wrap = rng.choice(("{}", "{}", "<main>{}</main>", '<div class="container">{}</div>', '<div id="wrapper">{}</div>'))
    inner = f"<{tag}{name}>{body(plain)}{some('comments', 0.15)}</{tag}>"
    if tag == "td":
        menu = "".join(f"{link(words(1, 4))}<br>" for _ in range(rng.randint(2, 8)))
        inner = f"<table><tr><td>{menu}</td>{inner}</tr></table>"
    page = some("notice header nav ad", 0.5) + wrap.format(some("aside", 0.2) + inner + some("aside comments", 0.3)) + some("ad form footer", 0.5)
    if rng.random() < 0.15:  # a name that belongs to one part, on an element around everything
        page = f'<div class="{name_of(rng.choice(list(PART_NAMES)))}{rng.choice(("", "-wrapper", "-page"))}">{page}</div>'
    return f"<html><head><title>{words(1, 5)}</title></head><body>{page}</body></html>", article


@lru_cache(maxsize=4)
def default_model(pages: int = 800, seed: int = 7) -> Model:
    """The model trained on ``pages`` composed pages."""
    rng = random.Random(seed)
    labelled = []
    for _ in range(pages):
        html, article = labelled_page(rng)
        blocks = leaf_blocks(html)
        labelled.append(([numbers for _, numbers in blocks], [int(text in article) for text, _ in blocks]))
    return train([page for page in labelled if page[1]])


def main_text(html: str | None, model: Model) -> str:
    """Article blocks in page order, an empty line between them."""
    blocks = leaf_blocks(html)
    labels = model.decode([numbers for _, numbers in blocks])
    return "\n\n".join(text for (text, _), label in zip(blocks, labels) if label)


def extract_text(pages: DataFrame, html_column: str = "html", model: Model | None = None) -> DataFrame:
    """``pages`` with the main ``text`` of each page and its length ``n_chars``, which replace columns of those names.

    Repeated rows get equal texts; an empty table gives an empty one."""
    model = model or default_model()

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield pd.Series([main_text(page, model) for page in html], dtype=object)

    return pages.withColumn("text", extract(html_column)).withColumn("n_chars", F.length("text").cast("long"))
