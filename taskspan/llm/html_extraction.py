"""Main text of web pages, chosen by a linear-chain conditional random field.

A page is cut into leaf blocks: runs of text between the borders of block
elements.  Features of a block are its ancestors' tags and class words and a
few of its text; the field also weighs which label follows which.  It is
trained on labelled pages, and Viterbi decoding picks the best labelling.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskspan.llm.batches import text_blocks

SCHEMA = "page_id long, url string, text string"

# Comments, declarations and tags, also cut off at the end of a page.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)""", re.S)
_CLASSES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")
# Elements without content, elements that don't end a block, and elements whose content is no text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
NO_TEXT = frozenset("script style template noscript textarea select option button svg iframe object title head".split())
RAW = frozenset("script style textarea title noscript iframe".split())


# An open paragraph ends where one of these begins.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup "
                           "hr main menu nav ol p pre section table ul".split())


class Block(NamedTuple):
    """One run of text, the names of its ancestors, and how much of it is links."""

    text: str
    ancestors: tuple[str, ...]
    link_share: float


def leaf_blocks(html: str) -> Iterator[Block]:
    """The blocks of a page in page order, white space collapsed, character references decoded, empty blocks left out."""
    opened: list[tuple[str, str]] = []  # tags and what the features see of them
    texts: list[str] = []
    linked, at = 0, 0

    def finish() -> Iterator[Block]:
        nonlocal linked
        text = " ".join(unescape("".join(texts)).split())
        if text and not any(tag in NO_TEXT for tag, _ in opened):
            yield Block(text, tuple(name for _, name in opened), min(1.0, linked / len(text)))
        texts.clear()
        linked = 0

    while at < len(html):
        found = _MARKUP.search(html, at)
        piece = html[at:found.start() if found else len(html)]
        texts.append(piece)
        if any(tag == "a" for tag, _ in opened[-3:]):
            linked += len(piece)
        if not found:
            break
        at, (closing, tag, attributes) = found.end(), found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            yield from finish()
        elif tag in ("br", "img", "wbr"):
            texts.append(" " if tag == "br" else "")
        if not closing and tag in ENDS_PARAGRAPH and any(name == "p" for name, _ in opened):
            del opened[max(depth for depth, (name, _) in enumerate(opened) if name == "p"):]
        if closing:
            for depth in range(len(opened) - 1, -1, -1):
                if opened[depth][0] == tag:
                    del opened[depth:]
                    break
        elif tag in RAW:
            end = re.compile(f"</{tag}", re.I).search(html, at)
            at = end.start() if end else len(html)
            opened.append((tag, tag))
        elif tag not in VOID:
            words = " ".join("".join(groups) for groups in _CLASSES.findall(attributes)) if attributes else ""
            mark = " data-main" * ("data-main" in attributes) + " data-rest" * ("data-rest" in attributes)
            opened.append((tag, f"{tag} {words.lower()}{mark}".strip()))
    yield from finish()


def features(block: Block) -> list[str]:
    """Names of the features that a block has."""
    found = set()
    for ancestor in block.ancestors:
        tag, _, words = ancestor.partition(" ")
        found.add(f"in {tag}")
        found.update(f"class {word}" for word in _WORD.findall(words.replace("data-main", "").replace("data-rest", "")))
    found.add(f"leaf {block.ancestors[-1].partition(' ')[0] if block.ancestors else ''}")
    found.add(f"links {round(2 * block.link_share)}")
    found.add(f"length {min(len(block.text), 999).bit_length() // 2}")
    if block.text[-1] in ".!?\"":
        found.add("ends a sentence")
    if block.text[0] in "©":
        found.add("begins with a copyright sign")
    return sorted(found)


@dataclass(frozen=True)
class Field:
    """Weights of the features for main text, and of a label after another; label 1 is main text."""

    weights: dict[str, float]
    steps: np.ndarray
    start: np.ndarray

    def main_blocks(self, blocks: list[Block]) -> list[bool]:
        """The best labelling of a page's blocks, by Viterbi decoding."""
        (stay, leave), (enter, keep) = self.steps.tolist()
        rest, main, back = *self.start.tolist(), []
        for at, block in enumerate(blocks):
            gain = sum(self.weights.get(name, 0.0) for name in features(block))
            if at:
                back.append((enter + main > stay + rest, keep + main > leave + rest))
                rest, main = max(stay + rest, enter + main), max(leave + rest, keep + main)
            main += gain
        label, labels = main > rest, []
        for choice in reversed(back):
            labels.append(label)
            label = choice[label]
        return [*([label] if blocks else []), *reversed(labels)]


def fit(pages: Iterable[str], rounds: int = 300, rate: float = 0.5, penalty: float = 0.01) -> Field:
    """Train a field on pages whose elements carry ``data-main`` and ``data-rest``.

    Maximises the penalised likelihood of the labellings by gradient ascent; the
    expected counts come from the forward-backward recursion.
    """
    chains = []
    for page in pages:
        blocks = list(leaf_blocks(page))
        marks = [[word for name in block.ancestors for word in ("data-main", "data-rest") if word in name] for block in blocks]
        chains.append(([features(block) for block in blocks], [int(bool(mark) and mark[-1] == "data-main") for mark in marks]))
    names = sorted({name for found, _ in chains for block in found for name in block})
    place = {name: at for at, name in enumerate(names)}
    inputs = []
    for found, labels in chains:
        matrix = np.zeros((len(found), len(names)))
        for row, block in enumerate(found):
            matrix[row, [place[name] for name in block]] = 1
        inputs.append((matrix, np.array(labels)))
    weights, steps, start = np.zeros(len(names)), np.zeros((2, 2)), np.zeros(2)
    for _ in range(rounds):
        by_weight, by_step, by_start = -penalty * weights * len(inputs), -penalty * steps * len(inputs), -penalty * start * len(inputs)
        for matrix, labels in inputs:
            gains = np.column_stack([np.zeros(len(matrix)), matrix @ weights])
            forward, backward = np.zeros_like(gains), np.zeros_like(gains)
            forward[0] = start + gains[0]
            for at in range(1, len(gains)):
                forward[at] = gains[at] + np.logaddexp(*(forward[at - 1][:, None] + steps))
            for at in range(len(gains) - 2, -1, -1):
                backward[at] = np.logaddexp(*(steps + gains[at + 1] + backward[at + 1]).T)
            total = np.logaddexp(*forward[-1])
            chance = np.exp(forward + backward - total)
            by_weight += matrix.T @ (labels - chance[:, 1])
            by_start += np.eye(2)[labels[0]] - chance[0]
            for at in range(1, len(gains)):
                by_step -= np.exp(forward[at - 1][:, None] + steps + gains[at] + backward[at] - total)
                by_step[labels[at - 1], labels[at]] += 1
        scale = rate / len(inputs)
        weights, steps, start = weights + scale * by_weight, steps + scale * by_step, start + scale * by_start
    return Field(dict(zip(names, weights.tolist())), steps, start)


def main_text(html: str, field: Field) -> str:
    """Main blocks of a page in page order, joined by line feeds."""
    blocks = list(leaf_blocks(html))
    return "\n".join(block.text for block, main in zip(blocks, field.main_blocks(blocks)) if main)


def extract(frame: DataFrame, field: Field, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text``, one row for each input row.

    A null or empty page, and one without main text, gives an empty text.
    """
    shared = frame.sparkSession.sparkContext.broadcast(field)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, pages in text_blocks(batches):
            texts = pa.array([main_text(page, shared.value) for page in pages], pa.string())
            yield pa.RecordBatch.from_arrays([rows.column("page_id"), rows.column("url"), texts], ["page_id", "url", "text"])

    return frame.select(F.col(f"`{id_column}`").cast("long").alias("page_id"), F.col(f"`{url_column}`").alias("url"),
                        F.col(f"`{html_column}`").alias("text")).mapInArrow(read, SCHEMA)
