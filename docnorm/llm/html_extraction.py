"""Extract the main text of web pages with a conditional random field over their blocks.

A page is cut into leaf blocks: stretches of text without a block element inside.  Each
block is described by the elements around it, by the words in their class names and ids, and
by the form of its text.  A linear-chain conditional random field, trained on pages whose
main text is known, scores these features and the change from one block to the next, and the
Viterbi algorithm picks the most likely labelling of the whole page.

Pages are read in one pass whatever their markup, so broken ones take no longer than others.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docnorm.llm.corpus import table, text_batches
from docnorm.llm.labelled_pages import labelled_pages

#: Elements that begin and end blocks of text.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html label legend li main menu nav ol optgroup option p pre search section select summary table "
    "tbody td tfoot th thead tr ul".split()
)
#: Elements without text of the page; all up to their end tag is skipped.
SKIPPED = frozenset("script style title noscript template iframe noembed noframes textarea object svg math audio video canvas xmp".split())
#: Elements that are never around others, or rarely closed: they describe their own block only.
LEAVES = frozenset("hr p h1 h2 h3 h4 h5 h6 li dt dd td th tr option".split())

MARKUP = re.compile(r"<(?=[a-zA-Z/!?])")
TAG = re.compile(r"(/?)([a-zA-Z][^\s/>]*+)")
TAG_REST = re.compile(r"""(?:[^"'>]++|"[^"]*+"|'[^']*+')*+>""")
NAMES = re.compile(r"""\s(?:class|id|role)\s*+=\s*+(?:"([^"]*+)|'([^']*+)|([^\s>"']++))""", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    text: str
    around: int  #: a bit for each known name around the block
    form: tuple  #: the block's own tag and the form of its text


def decoded(text: str) -> str:
    """``text`` with character references decoded and each white space turned into one space."""
    if "&" in text:
        text = html.unescape(re.sub(r"&#[0-9]{4000,}+;?", "�", text))  # far beyond any character, and too long for int()
    return " ".join(text.split())


def _form(tag: str, text: str, linked: int) -> tuple:
    return (
        tag, min(3, 4 * linked // len(text)), min(6, (text.count(" ") + 1).bit_length()), text[-1] in ".!?…。！？",
        "©" in text or text[:9].lower() == "copyright", " | " in text or " · " in text,
    )


def form_features(form: tuple) -> list[str]:
    """The names of the features that a block's form has."""
    tag, links, words, sentence, sign, separator = form
    return [
        f"tag {tag}", f"links {links}", f"words {words}", f"links {links} words {words}",
        f"sentence {sentence}", f"copyright {sign}", f"separator {separator}",
    ]


def blocks(page: str, bit: Callable[[str], int | None]) -> Iterator[Block]:
    """The page's leaf blocks; ``bit`` numbers the names of elements, classes and ids that count as features."""
    around, open_, count = 0, [("", 0, "body")], defaultdict(int)
    parts: list[str] = []
    at, tag, linked, in_link, quotes = 0, "body", 0, False, True

    def block() -> Iterator[Block]:
        nonlocal linked
        if parts and (text := decoded("".join(parts))):
            yield Block(text, around, _form(tag, text, linked))
        parts.clear()
        linked = 0

    while True:
        found = MARKUP.search(page, at)
        piece = page[at : found.start() if found else len(page)]
        if piece:
            parts.append(piece)
            linked += len(piece) * in_link
        if not found:
            break
        at = found.end()
        name = TAG.match(page, at)
        if not name:  # a comment, a declaration or a stray end tag
            comment = page.startswith("!--", at)
            end = page.find("-->", at + 1) if comment else page.find(">", at)
            if end < 0:
                break
            at = end + (3 if comment else 1)
            continue
        rest = TAG_REST.match(page, name.end()) if quotes else None
        if rest:
            end = rest.end()
        else:  # a quote that is never closed: from here on tags end at the next >
            quotes, end = False, page.find(">", name.end()) + 1
            if not end:
                break
        at, closing, kind = end, bool(name[1]), name[2].lower()
        if kind in SKIPPED:
            if not closing and page[end - 2] != "/":
                stop = re.compile(rf"</{kind}(?=[\s/>])", re.I).search(page, end)
                if not stop:
                    break
                at = stop.start()
        elif kind == "a":
            in_link = not closing
        elif kind == "br":
            parts.append(" ")
        elif kind in BLOCKS:
            yield from block()
            if kind in LEAVES:
                tag = open_[-1][2] if closing else kind
            elif not closing:
                own = around
                names = " ".join(filter(None, (word for m in NAMES.findall(page[name.end() : end]) for word in m)))
                for word in {f"<{kind}>", *(w.lower().rstrip("s") for w in WORDS.findall(names))}:
                    if (b := bit(word)) is not None:
                        own |= 1 << b
                open_.append((kind, around, kind))
                around, tag = own, kind
                count[kind] += 1
            elif count[kind]:
                while True:
                    last, around, _ = open_.pop()
                    count[last] -= 1
                    if last == kind:
                        break
                tag = open_[-1][2]
    yield from block()


def _bits(number: int) -> list[int]:
    return [i for i, b in enumerate(reversed(bin(number)[2:])) if b == "1"]


@dataclass
class Extractor:
    """A trained field: weights that speak for main text, and of the four changes between other (0) and main text (1)."""

    names: dict[str, int]
    around: np.ndarray
    features: dict[str, float]
    change: np.ndarray
    start: float

    def main_text(self, page: str | None) -> str:
        """The blocks of main text in page order, with an empty line between them; none gives an empty text."""
        found = list(blocks(page or "", self.names.get))
        if not found:
            return ""
        around = {a: float(self.around[_bits(a)].sum()) for a in {b.around for b in found}}
        form = {f: sum(self.features.get(name, 0.0) for name in form_features(f)) for f in {b.form for b in found}}
        scores = [around[b.around] + form[b.form] for b in found]
        (stay, enter), (leave, keep) = self.change.tolist()
        other, main, came = 0.0, self.start + scores[0], []
        for score in scores[1:]:
            came.append((main + leave > other + stay, main + keep > other + enter))
            other, main = max(other + stay, main + leave), max(other + enter, main + keep) + score
        state, kept = main > other, []
        for i in range(len(found) - 1, -1, -1):
            if state:
                kept.append(found[i].text)
            if i:
                state = came[i - 1][state]
        return "\n\n".join(reversed(kept))


class _Part:
    """Labelled pages as arrays: a row of ``x`` for each block, and its page and place."""

    def __init__(self, pages: list[tuple[list[Block], set[str]]], names: dict[str, int], features: dict[str, int]):
        blocks_ = [b for page, _ in pages for b in page]
        self.x = np.zeros((len(blocks_), len(names) + len(features)), np.float32)
        for row, b in enumerate(blocks_):
            self.x[row, _bits(b.around)] = 1
            self.x[row, [len(names) + features[f] for f in form_features(b.form)]] = 1
        self.at = np.repeat(np.arange(len(pages)), [len(b) for b, _ in pages]), np.concatenate([np.arange(len(b)) for b, _ in pages])
        shape = len(pages), int(self.at[1].max()) + 1
        self.label, self.real = np.zeros(shape, np.int64), np.zeros(shape, bool)
        self.label[self.at] = [b.text in text for page, text in pages for b in page]
        self.real[self.at] = True
        self.seen = np.zeros((2, 2))
        np.add.at(self.seen, (self.label[:, :-1][self.real[:, 1:]], self.label[:, 1:][self.real[:, 1:]]), 1)

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        """How the mean log-likelihood of the labels grows with each weight, by the forward-backward algorithm."""
        change, start, real = weights[-5:-1].reshape(2, 2), weights[-1], self.real
        score = np.zeros((*real.shape, 2))
        score[(*self.at, 1)] = self.x @ weights[:-5].astype(np.float32)
        forward, backward = np.zeros_like(score), np.zeros_like(score)
        forward[:, 0] = score[:, 0] + [0, start]
        for t in range(1, real.shape[1]):
            both = np.logaddexp(forward[:, t - 1, :1] + change[0], forward[:, t - 1, 1:] + change[1]) + score[:, t]
            forward[:, t] = np.where(real[:, t, None], both, forward[:, t - 1])
        for t in range(real.shape[1] - 2, -1, -1):
            after = backward[:, t + 1] + score[:, t + 1]
            both = np.logaddexp(change[:, 0] + after[:, :1], change[:, 1] + after[:, 1:])
            backward[:, t] = np.where(real[:, t + 1, None], both, 0)
        total = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])[:, None]
        wrong = self.label - np.exp(forward[..., 1] + backward[..., 1] - total)
        joint = forward[:, :-1, :, None] + change + (backward + score)[:, 1:, None, :] - total[:, :, None, None]
        changes = self.seen - np.exp(joint[real[:, 1:]]).sum(axis=0)
        return np.concatenate([self.x.T @ wrong[self.at].astype(np.float32), changes.ravel(), [wrong[:, 0].sum()]]) / len(self.x)


def train(pages: list[tuple[str, str]], steps: int = 250, rate: float = 0.3, decay: float = 1e-5, parts: int = 5) -> Extractor:
    """Fit the field to ``pages``, pairs of a page and its main text (blocks with an empty line between them).

    Each step follows the gradient over one of ``parts`` parts of the pages.
    """
    names: dict[str, int] = defaultdict(lambda: len(names))
    found = [(list(blocks(page, names.__getitem__)), set(text.split("\n\n"))) for page, text in pages]
    found = [(b, text) for b, text in found if b]
    features = {f: i for i, f in enumerate(sorted({f for page, _ in found for b in page for f in form_features(b.form)}))}
    groups = [_Part(found[i::parts], names, features) for i in range(min(parts, len(found)))]
    weights = np.zeros(len(names) + len(features) + 5)  # of the features, the four changes and the start
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        gradient = groups[step % len(groups)].gradient(weights) - decay * weights
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        weights += rate * (1 - step / steps) * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return Extractor(
        dict(names), weights[: len(names)], {f: float(weights[len(names) + i]) for f, i in features.items()}, weights[-5:-1].reshape(2, 2), float(weights[-1]),
    )


@lru_cache(maxsize=1)
def default_extractor() -> Extractor:
    """The field trained on 1,500 made-up pages."""
    return train(labelled_pages(1500))


def extract_text(pages: DataFrame, extractor: Extractor | None = None) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id``, ``url``, ``html``): the page's main text.

    Menus, headers, footers, sidebars, notices, adverts, forms and readers' comments are left
    out.  Blocks are joined by an empty line.  A page without main text, or null, gives an
    empty text.  Repeated rows give a row each, other columns are ignored, and an empty table
    gives no rows.  Pass an ``extractor`` trained on pages of your own to follow their layout.
    """
    extractor = extractor or default_extractor()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "html", 4 << 20):
            texts = pa.array([extractor.main_text(page.as_py()) for page in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    columns = [F.col("page_id").cast("long").alias("page_id"), *(F.col(c).cast("string").alias(c) for c in ("url", "html"))]
    return pages.select(*columns).mapInArrow(run, "page_id bigint, url string, text string")


def web_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each of the folder's pages, and its length in characters."""
    return extract_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
