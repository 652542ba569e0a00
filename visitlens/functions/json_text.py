"""Texts that must be exactly one JSON object, read strictly.

Spark's parsers stop after the first value and don't look at what follows, so a
text goes into an array together with a seal: an object that holds the text's own
digest. Only if the text is one value, with nothing after it, does the array have
two elements of which the seal is the second; no text can hold its own digest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEAL = "_seal"
#: What Spark's reader takes by default although it isn't JSON.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _sealed(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(f',{{"{SEAL}":"'), F.sha1(text), F.lit('"}]'))


def _first_if_sealed(elements: Column, text: Column) -> Column:
    """The first of two elements if the second is the seal; ``elements`` are computed once."""
    seal = F.sha1(text)
    whole = F.filter(F.array(elements), lambda e: (F.size(e) == 2) & (F.get(e, F.lit(1))[SEAL].cast("string") == seal))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def object_fields(text: Column, fields: str) -> Column:
    """A struct of the given fields (``name: type, ...``) of one JSON object; null for any other text.

    Fields of a wrong type are null. Each value is read by itself, so a text may
    be far larger than the largest variant.
    """
    return _first_if_sealed(F.from_json(_sealed(text), f"array<struct<{fields}, {SEAL}: string>>", STRICT), text)


def object_map(text: Column) -> Column:
    """All keys and values of one JSON object, as a map of variants; null for any other text, or if a key repeats."""
    return _first_if_sealed(F.try_variant_get(F.try_parse_json(_sealed(text)), "$", "array<map<string,variant>>"), text)
