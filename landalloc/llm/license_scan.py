"""Find licence phrases and licence texts in documents.

Phrases are places where given words stand consecutively. Licence texts are found by an
exact set-similarity join of texts with templates: words are ordered from the rarest in the
corpus to the most frequent, and a text is compared with a template only if it holds a word
of the template's prefix and enough further words can still follow. Where a whole text holds
a template's words, its lines are compared alone, and so is every run of as many words as the
template has, as licence texts are mostly wrapped over several lines.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from importlib.resources import files
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landalloc.llm.textrows import map_texts

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LINE_END = re.compile(rb"\n")

#: Words that stand together, and the label they give.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def read_templates(text: str) -> dict[str, list[str]]:
    """Texts by label, from a file in which each begins with a line ``== label``."""
    found: dict[str, list[str]] = {}
    for part in re.split(r"^== ", text, flags=re.M)[1:]:
        label, _, body = part.partition("\n")
        found.setdefault(label.strip(), []).append(body.strip())
    return found


#: Licence texts, and notices by which works are put under a licence, by the label each gives.
TEMPLATES = read_templates(files(__package__).joinpath("license_texts.txt").read_text(encoding="utf-8"))
#: Share of a template's distinct words that a line or run of words must hold.
MIN_CONTAINMENT = 0.85

FOUND = (
    "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, "
    "score double, blocks array<struct<block:int,label:string,containment:double>>"
)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, with A to Z in lower case; other letters stay as they are."""
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


class Template(NamedTuple):
    label: str
    words: list[bytes]
    need: int
    length: int


class Place(NamedTuple):
    """Where a template stands: the share of its words found, their number, the first word, the one after the last, and the line."""

    share: float
    n: int
    first: int
    end: int
    line: int
    template: Template


def best_places(places: list[Place]) -> list[Place]:
    """Without templates that stand where another one, which differs from them in a few words only, fits better.

    So the text of a licence does not count as one of its variants. Of two that fit alike, the longer one is right.
    """
    kept: list[Place] = []
    active: list[Place] = []
    for place in sorted(places, key=lambda p: (p.first, p.end)):
        active = [p for p in active if p.end > place.first]
        alike = [p for p in active if len(set(p.template.words) & set(place.template.words)) >= min(p.template.need, place.template.need)]
        if any(p[:2] > place[:2] for p in alike):
            continue
        worse = {id(p) for p in alike if p[:2] < place[:2]}
        active = [p for p in active if id(p) not in worse] + [place]
        kept = [p for p in kept if id(p) not in worse] + [place]
    return kept


class TemplateIndex:
    """Templates by the words of their prefixes."""

    def __init__(self, templates: dict[str, list[str]], frequency: dict[bytes, int], share: float) -> None:
        self.order = lambda w: (frequency.get(w, 0), w)
        self.by_word: dict[bytes, list[tuple[int, Template]]] = {}
        for label, texts in templates.items():
            for text in texts:
                given = words_of(text)
                words = sorted(set(given), key=self.order)
                need = math.ceil(share * len(words))
                for place, w in enumerate(words[: len(words) - need + 1]):
                    self.by_word.setdefault(w, []).append((place, Template(label, words, need, len(given))))

    def matches(self, block: set[bytes]) -> Iterator[tuple[Template, float]]:
        """Templates that a block's words hold sufficiently, with their containment."""
        for w in block & self.by_word.keys():
            for place, template in self.by_word[w]:
                _, words, need, _ = template
                # Too short a block, or too few words from this one on, cannot reach the threshold.
                # A template's first word in the block is the one to count from.
                if len(block) < need or len(words) - place < need or any(x in block for x in words[:place]):
                    continue
                held = sum(x in block for x in words[place:])
                if held >= need:
                    yield template, held / len(words)


def runs(words: list[bytes], template: Template) -> Iterator[tuple[int, float]]:
    """Where runs of a template's length hold it sufficiently: first word and containment of the best of those that overlap."""
    sought = set(template.words)
    at = [i for i, w in enumerate(words) if w in sought]
    held: Counter[bytes] = Counter()
    low, best, end = 0, None, -1
    for i in at:
        held[words[i]] += 1
        # The run ends here; what stands too far before it goes, and so do first words that it holds again.
        while at[low] <= i - template.length or held[words[at[low]]] > 1:
            held[words[at[low]]] -= 1
            if not held[words[at[low]]]:
                del held[words[at[low]]]
            low += 1
        if len(held) < template.need:
            continue
        if best and at[low] > end:
            yield best[1], best[0] / len(template.words)
            best = None
        if not best or len(held) > best[0]:
            best, end = (len(held), at[low]), i
    if best:
        yield best[1], best[0] / len(template.words)


def word_documents(df: DataFrame, text: str, words: set[bytes]) -> dict[bytes, int]:
    """In how many texts each of ``words`` stands, over all rows; as many entries as ``words``."""

    def start() -> Callable[[list], list[tuple]]:
        def count(texts: list) -> list[tuple]:
            held = Counter(w for t in texts for w in words.intersection(words_of(t)))
            return [(list(held), list(held.values()))] + [([], [])] * (len(texts) - 1)

        return count

    counts = map_texts(df, [], text, "word array<binary>, n array<bigint>", start)
    pairs = counts.select(F.explode(F.arrays_zip("word", "n")).alias("x")).select("x.*")
    return {bytes(r["word"]): r["total"] for r in pairs.groupBy("word").agg(F.sum("n").alias("total")).collect()}


def license_scan(df: DataFrame, keys: list[str], text: str = "text", phrases: dict[str, str] = PHRASES,
                 templates: dict[str, list[str]] = TEMPLATES, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``keys`` and the columns of ``FOUND`` for every row.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the phrases; ``blocks``
    has the lines in which a template stands or starts, and ``labels`` those of both. ``score`` is 1 if a phrase
    stands in the text, else the best containment, else 0. Null and empty texts have no words
    and no labels; repeated rows are scanned alike.
    """
    frequency = word_documents(df, text, {w for texts in templates.values() for t in texts for w in words_of(t)})
    sought = [(words_of(phrase), label) for phrase, label in phrases.items()]

    def scan(text: str | None, index: TemplateIndex) -> tuple:
        lines = [WORD.findall(line) for line in LINE_END.split((text or "").encode("utf-8", "surrogatepass").lower())]
        words = [w for line in lines for w in line]
        held = set(words)
        places: list[int] = []
        base: set[str] = set()
        for phrase, label in sought:
            if held.issuperset(phrase):
                n = len(phrase)
                at = [i for i, w in enumerate(words) if w == phrase[0] and words[i : i + n] == phrase]
                places += at
                base |= {label} if at else set()
        found: dict[tuple[int, str], float] = {}
        if whole := [template for template, _ in index.matches(held)]:
            ends = [0, *accumulate(map(len, lines))]
            standing = [Place(share, len(t.words), ends[i], ends[i + 1], i, t) for i, line in enumerate(lines) for t, share in index.matches(set(line))]
            standing += [Place(share, len(t.words), first, first + t.length, bisect_right(ends, first) - 1, t) for t in whole for first, share in runs(words, t)]
            for place in best_places(standing):
                found[place.line, place.template.label] = max(found.get((place.line, place.template.label), 0.0), place.share)
        blocks = [(*place, share) for place, share in sorted(found.items())]
        return (
            len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | {b[1] for b in blocks})), 1.0 if places else max((b[2] for b in blocks), default=0.0),
            [dict(zip(("block", "label", "containment"), b, strict=True)) for b in blocks],
        )

    def start() -> Callable[[list], list[tuple]]:
        index = TemplateIndex(templates, frequency, min_containment)
        return lambda texts: [scan(t, index) for t in texts]

    return map_texts(df, keys, text, FOUND, start)
