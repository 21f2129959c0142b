"""Line-first cleaning: drop failing lines, then reject documents that lose too much of their text.

Lines fail as symbols or shouting (punctuation), as lists of links (navigation), or as
repeats and notices (boilerplate). Documents are also rejected when they are very short or
say the same few words again and again.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landalloc.llm.textrows import map_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")
SEPARATOR = re.compile(r"^(?:[|»›•·/>-]|::|->)$")
SHOUT = re.compile(r"[!?]{2,}$")
PROSE_SEPARATORS = {"-", "/"}
#: Marks that end a clause, which no link's label does.
CLAUSE_END = re.compile(r"[.,;:!?…。，！？]$")
#: Phrases of notices in English, German, French and Spanish.
NOTICE = re.compile(
    r"\b(?:all rights reserved|accept (?:all )?cookies|cookie policy|privacy policy|terms of (?:use|service)"
    r"|enable javascript|sign up for our newsletter|skip to (?:main )?content|share this"
    r"|alle rechte vorbehalten|(?:alle )?cookies akzeptieren|datenschutzerklärung|nutzungsbedingungen|zum inhalt springen|newsletter abonnieren"
    r"|tous droits réservés|accepter (?:tous )?les cookies|politique de confidentialité|mentions légales|aller au contenu|conditions d'utilisation"
    r"|todos los derechos reservados|aceptar (?:todas )?las cookies|política de privacidad|aviso legal|saltar al contenido|términos de uso)\b", re.I)

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5

MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, n_failed_lines bigint, clean_text string"
)


def is_menu(words: list[str]) -> bool:
    """Whether a line is a list of links: three labels at least, and most words in labels of up to three.

    Dashes and slashes also stand in prose, so between them labels must be shorter still and without marks. A
    line that begins with a separator is a row of a table, an item of a list or speech.
    """
    if not words or SEPARATOR.match(words[0]):
        return False
    labels = [list(part) for is_separator, part in groupby(words, key=lambda w: bool(SEPARATOR.match(w))) if not is_separator]
    n = sum(map(len, labels))
    if not PROSE_SEPARATORS.isdisjoint(words) and (n > 2 * len(labels) or any(CLAUSE_END.search(label[-1]) for label in labels)):
        return False
    return len(labels) >= 3 and 2 * sum(len(label) for label in labels if len(label) <= 3) > n


def line_fails(words: list[str]) -> bool:
    """Whether a line's words look like decoration, shouting, a menu, a notice or one word over and over."""
    n = len(words)
    symbols = sum(len(SYMBOL.findall(w)) for w in words if w != "|")
    shouts = sum(bool(SHOUT.search(w)) for w in words)
    echoes = sum(a == b for a, b in zip(words, words[1:], strict=False))
    if 10 * max(symbols, 2 * shouts, 2 * echoes) > 4 * n and n > 2 or is_menu(words):
        return True
    return n <= 15 and bool(NOTICE.search(" ".join(words)))


def repeated_words(words: list[str]) -> int:
    """Words that stand in a window of five words found at least twice in ``words``."""
    windows = list(zip(*(words[i:] for i in range(WINDOW)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple[str, ...], int] = {}
    inside = bytearray(len(words))
    for i, w in enumerate(windows):
        j = first.setdefault(w, i)
        if j < i:
            inside[i : i + WINDOW] = inside[j : j + WINDOW] = b"\1" * WINDOW
    return sum(inside)


def measure(text: str | None, max_lost_percent: int) -> tuple:
    """The values of ``MEASURES`` for one text."""
    text = text or ""
    seen: set[str] = set()
    kept_lines, words, duplicates, failed, kept_words = [], [], 0, 0, 0
    for line in text.split("\n"):
        own = WORD.findall(line)
        repeated = bool(own) and line in seen
        duplicates += repeated
        seen.add(line)
        words += own
        if repeated or own and line_fails(own):
            failed += 1
        else:
            kept_lines.append(line)
            kept_words += len(own)
    n, again = len(words), repeated_words(words)
    base_failed = n < MIN_WORDS or 100 * again > MAX_REPEATED_PERCENT * n
    kept = not base_failed and 100 * (n - kept_words) <= max_lost_percent * n
    return (n, sum(map(len, words)), len(SYMBOL.findall(text)), duplicates, again, base_failed, kept, failed, "\n".join(kept_lines))


def quality_rules(df: DataFrame, keys: list[str], text: str = "text", max_lost_percent: int = 40) -> DataFrame:
    """``keys``, the counts and verdicts of ``MEASURES`` and the text without its failed lines, for every row.

    ``kept`` is false for fewer than ten words, for more than a fifth of the words in repeated
    five-word windows, and when failed lines hold over ``max_lost_percent`` of the words. A null
    text counts as empty and is not kept. Repeated rows are judged alike.
    """

    def start() -> Callable[[list], list[tuple]]:
        return lambda texts: [measure(t, max_lost_percent) for t in texts]

    return map_texts(df, keys, text, MEASURES, start)


def without_poor_texts(df: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``df`` that are kept, their texts without the failed lines; other columns stay as they are."""
    others = [c for c in df.columns if c != text]
    named = df.select(*[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(others)], F.col(f"`{text}`").alias("text"))
    judged = quality_rules(named, named.columns[:-1]).where("kept")
    values = {c: F.col(f"k{i}") for i, c in enumerate(others)} | {text: F.col("clean_text")}
    return judged.select(*[values[c].alias(c) for c in df.columns])
