"""Main text of web pages with a recurrent block labeller.

A page becomes its sequence of leaf blocks.  Each block is described by hashed
vectors of its tag path, class names included, and of its words.  A
bidirectional LSTM, trained in numpy, reads the whole sequence in both
directions and labels every block as main text or not.

It learns from pages laid out anew around blocks of the given pages: an article
among menus, notices, adverts, forms, sidebars, comments and footers, in many
tag and class spellings, so no hand-made labels are needed.
"""

from __future__ import annotations

import html as entities
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songtrail.llm.common import sigmoid, slices
from songtrail.sources.tables import read_table

SAMPLE_PAGES = 300
PATH, NEAR, WORDS = 192, 96, 32  # widths of the hashed vectors
WIDTH = PATH + NEAR + WORDS + 3

# Elements whose content is never text of the page: those of plain characters, which run to the page's end
# if nothing closes them, and those that hold elements, of which only the tag is left out then.
PLAIN = "script style textarea title".split()
SILENT = "template noscript svg math iframe object select".split()
CLOSING = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in SILENT}
TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(?P<plain>" + "|".join(PLAIN) + r")(?=[\s/>])[^>]*>.*?(?:</(?P=plain)\s*>|$)"
    r"|<(?P<silent>" + "|".join(SILENT) + r")(?=[\s/>])(?P<inside>(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>"
    r"|<[!?][^>]*>|<(?P<close>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
NAME = re.compile(r"[a-z]+")
# Elements that run inside a line, and those that have no end.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br img input".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a new one of the same kind ends.
ENDS = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}


def blocks(page: str | None) -> list[tuple[tuple[str, ...], str, int]]:
    """Leaf blocks in page order: path of tags and class words, text, characters inside links."""
    found: list[tuple[tuple[str, ...], str, int]] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    text: list[str] = []
    linked = links = 0

    def flush() -> None:
        nonlocal linked
        joined = " ".join(entities.unescape("".join(text)).split())
        if joined:
            found.append((tuple(word for tag, names in stack for word in (tag, *names) if tag not in INLINE), joined, min(linked, len(joined))))
        text.clear()
        linked = 0

    page, at = page or "", 0
    unclosed: set[str] = set()
    while token := TOKEN.search(page, at):
        piece = page[at : token.start()]
        at = token.end()
        text.append(piece)
        linked += len(piece) * (links > 0)
        if token["silent"]:
            tag = token["silent"].lower()
            empty = tag in ("svg", "math") and token["inside"].endswith("/")
            if not empty and tag not in unclosed:
                closing = CLOSING[tag].search(page, at)
                if closing:
                    at = closing.end()
                else:
                    unclosed.add(tag)
            continue
        if token["tag"] is None:
            continue
        tag = token["tag"].lower()
        if tag == "br":
            text.append(" ")
            continue
        if tag not in INLINE:
            flush()
        if token["close"]:
            if any(open_tag == tag for open_tag, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in VOID and not token["attrs"].endswith("/"):
            if tag not in INLINE:
                closes = ENDS.get(tag, {"p"} if tag not in ("html", "body") else set())
                last = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] not in INLINE), -1)
                if last >= 0 and stack[last][0] in closes:
                    del stack[last:]
            names = NAME.findall(" ".join(map("".join, NAMES.findall(token["attrs"]))).lower()) if "=" in token["attrs"] else []
            stack.append((tag, tuple("." + n for n in names)))
        links = sum(t == "a" for t, _ in stack) if tag == "a" or len(stack) == 0 else links
    text.append(page[at:])
    flush()
    return found


def _slot(word: str, width: int) -> int:
    return zlib.crc32(word.encode(errors="replace")) % width


def vectors(page: list[tuple[tuple[str, ...], str, int]]) -> np.ndarray:
    """One row per block: its whole path, the nearest four names, its words, and its size."""
    x = np.zeros((len(page), WIDTH), dtype=np.float32)
    for row, (path, text, linked) in zip(x, page, strict=True):
        for word in path:
            row[_slot(word, PATH)] = 1.0
        for word in path[-4:]:
            row[PATH + _slot(word, NEAR)] = 1.0
        words = text.split()
        slots = np.fromiter((_slot(w, WORDS) for w in words), dtype=np.int64, count=len(words))
        row[PATH + NEAR : PATH + NEAR + WORDS] = np.bincount(slots, minlength=WORDS) / len(words)
        row[-3:] = np.log1p(len(words)) / 5, linked / len(text), 1.0
    return x


def _lstm(w: np.ndarray, u: np.ndarray, x: np.ndarray, mask: np.ndarray):
    """States of one direction by (time, page); a masked step keeps the state it had."""
    size = u.shape[0]
    h = c = np.zeros((x.shape[1], size), dtype=np.float32)
    out, saved = np.empty((*x.shape[:2], size), dtype=np.float32), []
    inputs = x @ w
    for t in range(len(x)):
        a = inputs[t] + h @ u
        i, f, o = np.split(sigmoid(a[:, : 3 * size]), 3, axis=1)
        g = np.tanh(a[:, 3 * size :])
        m = mask[t][:, None]
        new = f * c + i * g
        squashed = np.tanh(new)
        saved.append((h, c, i, f, o, g, squashed, m))
        h, c = m * o * squashed + (1 - m) * h, m * new + (1 - m) * c
        out[t] = h
    return out, saved


def _lstm_back(u: np.ndarray, x: np.ndarray, saved: list, d_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input and state weights of one direction."""
    d_u, da = np.zeros_like(u), np.empty((*x.shape[:2], u.shape[1]), dtype=np.float32)
    dh = dc = np.zeros_like(d_out[0])
    for t in range(len(x) - 1, -1, -1):
        h, c, i, f, o, g, squashed, m = saved[t]
        dh = dh + d_out[t]
        new_h, new_c = m * dh, m * dc
        new_c = new_c + new_h * o * (1 - squashed**2)
        da[t] = np.concatenate([new_c * g * i * (1 - i), new_c * c * f * (1 - f), new_h * squashed * o * (1 - o), new_c * i * (1 - g * g)], axis=1)
        d_u += h.T @ da[t]
        dh = da[t] @ u.T + (1 - m) * dh
        dc = new_c * f + (1 - m) * dc
    return x.reshape(-1, x.shape[2]).T @ da.reshape(-1, da.shape[2]), d_u


def _stacked(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages padded to one length, by (time, page), and which steps are real."""
    longest = max(map(len, pages))
    x, mask = np.zeros((longest, len(pages), WIDTH), dtype=np.float32), np.zeros((longest, len(pages)), dtype=np.float32)
    for k, page in enumerate(pages):
        x[: len(page), k], mask[: len(page), k] = page, 1.0
    return x, mask


@dataclass
class BlockModel:
    weights: dict[str, np.ndarray]

    def margins(self, x: np.ndarray, mask: np.ndarray):
        w = self.weights
        ahead, first = _lstm(w["w1"], w["u1"], x, mask)
        behind, second = _lstm(w["w2"], w["u2"], x[::-1], mask[::-1])
        states = np.concatenate([ahead, behind[::-1]], axis=2)
        return (states @ w["out"] + w["bias"])[:, :, 0], states, first, second

    def texts(self, pages: pd.Series, most: int = 4096) -> pd.Series:
        """Main text of each page; pages of like length are read together."""
        parsed = [blocks(p) for p in pages]
        order = sorted((k for k in range(len(parsed)) if parsed[k]), key=lambda k: len(parsed[k]))
        out = [""] * len(parsed)
        while order:
            count = max(1, most // len(parsed[order[-1]]))
            batch, order = order[-count:], order[:-count]
            margin = self.margins(*_stacked([vectors(parsed[k]) for k in batch]))[0]
            for column, k in zip(margin.T, batch, strict=True):
                out[k] = "\n\n".join(text for (_, text, _), m in zip(parsed[k], column, strict=False) if m > 0)
        return pd.Series(out, index=pages.index, dtype="object")


# Spellings of the page parts that the training layouts are made of.
ARTICLE = (
    "article|main|main article|div.content|div#content|div.post|div.entry-content|div.article-body|section.story|div#main div.text|"
    "article.post div.body|div.page-content|body|div.container article|div.wrapper main|section.article"
).split("|")
AROUND = {
    "menu": "nav|div.nav|div.menu|ul.navigation|div#navbar|header nav|div.breadcrumbs|div.topbar|nav.pagination|div.toc",
    "header": "header|div.header|div#header|div.masthead|header.site-header|div.banner|div.logo",
    "advert": "div.ad|div.ads|div.advert|div.advertisement|aside.ad|div.sponsored|div.promo|section.sponsor|div#ad-top|p.ad",
    "notice": "div.cookie|div.notice|div#cookie-banner|div.consent|div.alert|div.popup|section.newsletter|div.modal|div.privacy|p.notice",
    "form": "form|div.search form|form.subscribe|div.login form|form.signup|fieldset|div.form",
    "sidebar": "aside|div.sidebar|div#sidebar|aside.related|div.widget|section.recommended|div.side|div.related|ul.trending|div.share|div.social",
    "comments": "section.comments|div#comments|div.comment|ol.commentlist|div.comments div.comment|article.comment|div.replies|ul.comment-list|section.responses|div.discussion",
    "footer": "footer|div.footer|div#footer|footer.site-footer|div.copyright|div.legal|div.bottom|small.copyright",
}


def _opened(spelling: str) -> tuple[str, ...]:
    path: list[str] = []
    for element in spelling.split():
        tag, *names = re.split(r"[.#]", element)
        path += [tag, *("." + n for name in names for n in NAME.findall(name))]
    return tuple(path)


def layout(texts: list[str], rng: np.random.Generator) -> tuple[list[tuple[tuple[str, ...], str, int]], list[int]]:
    """A made-up page: the texts as an article, short pieces of them in everything around it."""
    page: list[tuple[tuple[str, ...], str, int]] = []
    labels: list[int] = []
    pick = lambda options: options[rng.integers(len(options))]

    def around(kind: str, outer: tuple[str, ...]) -> None:
        path = outer + _opened(pick(AROUND[kind].split("|")))
        inner = pick([(), ("ul", "li"), ("p",), ("div",), ("h3",), ("div", "p"), ("span",)])
        for _ in range(rng.integers(1, 7 if kind in ("menu", "comments", "sidebar") else 3)):
            words = pick(texts).split()
            size = rng.integers(1, 3 if kind == "menu" else 40)
            at = rng.integers(0, max(1, len(words) - size))
            text = " ".join(words[at : at + size]) or "menu"
            page.append((path + tuple(w for w in inner if w not in INLINE), text, len(text) if kind == "menu" or rng.random() < 0.2 else 0))
            labels.append(0)

    outer = ("html", "body") + pick([(), (), ("div",), ("div", ".page"), ("div", ".wrapper"), ("div", ".container")])
    for kind in ("header", "menu", "notice", "advert", "form", "sidebar"):
        if rng.random() < 0.45:
            around(kind, outer)
    inside = outer + tuple(w for w in _opened(pick(ARTICLE)) if w != "body")
    if not page and rng.random() < 0.1:  # text with hardly any markup
        inside = ()
        if rng.random() < 0.5:
            return [((), text, 0) for text in texts], [1] * len(texts)
    for k, text in enumerate(texts):
        tag = pick(["h1", "h1", "h2", "p"]) if k == 0 else pick(["p"] * 12 + ["h2", "h3", "li", "blockquote", "pre", "td", "div", "figcaption"])
        more = {"li": ("ul",), "td": ("table", "tr"), "figcaption": ("figure",)}.get(tag, ())
        page.append((inside + more + (tag,), text, len(text) // 5 if rng.random() < 0.1 else 0))
        labels.append(1)
        if rng.random() < 0.06:
            around(pick(["advert", "sidebar", "form", "notice", "menu"]), inside)
    if rng.random() < 0.3:
        around("comments", inside)
    for kind in ("comments", "sidebar", "advert", "form", "menu", "notice", "footer"):
        if rng.random() < 0.4:
            around(kind, outer)
    return page, labels


def train(texts: list[list[str]], hidden: int = 12, steps: int = 240, batch: int = 32, seed: int = 3) -> BlockModel:
    """Adam on the cross-entropy of every block of made-up layouts around the given texts."""
    rng = np.random.default_rng(seed)
    texts = [t for t in texts if t] or [["text of a page"]]
    shapes = {"w1": (WIDTH, 4 * hidden), "w2": (WIDTH, 4 * hidden), "u1": (hidden, 4 * hidden), "u2": (hidden, 4 * hidden), "out": (2 * hidden, 1)}
    w = {k: rng.normal(0, 0.15, s).astype(np.float32) for k, s in shapes.items()} | {"bias": np.zeros(1, dtype=np.float32)}
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    model = BlockModel(w)
    for step in range(1, steps + 1):
        made = []
        for _ in range(batch):
            source = texts[rng.integers(len(texts))]
            at = rng.integers(0, len(source))
            made.append(layout(source[at : at + rng.integers(1, 16)], rng))
        x, mask = _stacked([vectors(p) for p, _ in made])
        y = np.zeros(mask.shape, dtype=np.float32)
        for k, (_, labels) in enumerate(made):
            y[: len(labels), k] = labels
        margin, states, ahead, behind = model.margins(x, mask)
        slope = ((sigmoid(margin) - y) * mask / mask.sum()).astype(np.float32)[:, :, None]
        d_states = slope @ w["out"].T
        grads = {"out": states.reshape(-1, 2 * hidden).T @ slope.reshape(-1, 1), "bias": slope.sum(axis=(0, 1))}
        grads["w1"], grads["u1"] = _lstm_back(w["u1"], x, ahead, d_states[:, :, :hidden])
        grads["w2"], grads["u2"] = _lstm_back(w["u2"], x[::-1], behind, d_states[::-1, :, hidden:])
        for k, g in grads.items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            w[k] -= 0.02 * (1 - step / (steps + 1)) * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return model


def fit(pages: DataFrame, limit: int = SAMPLE_PAGES) -> BlockModel:
    """Train on layouts around the longer blocks of about ``limit`` pages, chosen by a hash of their id."""
    share = min(1.0, limit / max(1, pages.count()))
    chosen = F.pmod(F.xxhash64("page_id", F.lit(13)), F.lit(1 << 20)) < int(share * (1 << 20))
    rows = pages.select("page_id", "html").where(chosen & F.col("html").isNotNull()).toPandas().sort_values("page_id")
    return train([[text for _, text, _ in blocks(h) if len(text) > 20] for h in rows.html])


def main_text(html: Column, model: BlockModel) -> Column:
    """The page's main text, blocks joined by an empty line; empty for null or where there is none."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.concat([model.texts(part) for part in slices(pages)] or [pd.Series(dtype="object")])

    return extract(html)


def extract_pages(spark, root: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars."""
    pages = read_table(spark, root, "pages")
    found = pages.select("page_id", "url", main_text(F.col("html"), fit(pages)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
