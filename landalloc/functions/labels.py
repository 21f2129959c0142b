"""Column expressions that decode coded land-allocation labels.

A label such as ``Root_Tuber_NelsonR_RFD_lo`` packs a land class, a basin abbreviation,
a water use and a management level into one string. Decoding is done with built-in
array and string expressions so that it stays inside whole-stage code generation; the
label is split once and every part reads the same token array.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from landalloc.settings import (
    COMPOUND_CLASS_TOKENS,
    IRRIGATED_TOKEN,
    LABEL_DELIMITER,
    RAINFED_TOKEN,
)


@dataclass(frozen=True)
class LabelGrammar:
    """How labels are built: delimiter, compound-class tokens and water-use tokens."""

    delimiter: str = LABEL_DELIMITER
    compound_tokens: tuple[str, ...] = COMPOUND_CLASS_TOKENS
    irrigated: str = IRRIGATED_TOKEN
    rainfed: str = RAINFED_TOKEN


DEFAULT_GRAMMAR = LabelGrammar()


@dataclass(frozen=True)
class DecodedLabel:
    """The parts of a label as column expressions over one shared token array."""

    tokens: Column
    decodable: Column
    base_class: Column
    basin: Column
    use_suffix: Column
    landclass: Column


def label_tokens(label: Column, grammar: LabelGrammar = DEFAULT_GRAMMAR) -> Column:
    """Split a label into tokens, keeping empty ones (``"Corn_"`` gives ``["Corn", ""]``)."""
    return F.split(label, re.escape(grammar.delimiter), -1)


def decode(label: Column, grammar: LabelGrammar = DEFAULT_GRAMMAR, tokens: Column | None = None) -> DecodedLabel:
    """Decode ``label`` into base class, basin, use suffix and final class.

    ``tokens`` may be a column that already holds :func:`label_tokens` of the label, so
    that a projection computes the split once. Parts are null when the label cannot be
    decoded: it is null, has no second token, or is compound with no third token.
    """
    t = label_tokens(label, grammar) if tokens is None else tokens
    n = F.size(t)
    second = F.get(t, 1)
    compound = F.coalesce(second.isin(*grammar.compound_tokens), F.lit(False))
    decodable = label.isNotNull() & (n >= 2) & (~compound | (n >= 3))
    base = F.when(compound, F.concat_ws(grammar.delimiter, F.get(t, 0), second)).otherwise(F.get(t, 0))
    basin = F.when(compound, F.get(t, 2)).otherwise(second)
    use = (
        F.when(F.array_contains(t, grammar.irrigated), F.lit(grammar.delimiter + grammar.irrigated))
        .when(F.array_contains(t, grammar.rainfed), F.lit(grammar.delimiter + grammar.rainfed))
        .otherwise(F.lit(""))
    )

    def only_if_decodable(c: Column) -> Column:
        return F.when(decodable, c)

    return DecodedLabel(
        tokens=t,
        decodable=decodable,
        base_class=only_if_decodable(base),
        basin=only_if_decodable(basin),
        use_suffix=only_if_decodable(use),
        landclass=only_if_decodable(F.concat(base, use)),
    )
