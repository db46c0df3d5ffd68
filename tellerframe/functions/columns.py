"""Scalar Column helpers: JSON payloads, text cleaning, positional splits, flags, scores.

Every helper returns a native Column expression, so it stays inside
whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerframe.schemas import PAYLOAD_PATHS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unwrap_payload(attrs: Column | str) -> Column:
    """The payload text with its outer JSON string encoding removed.

    ``attrs`` holds either a JSON string literal whose content is the payload
    or the bare payload object. ``get_json_object(x, '$')`` returns the
    content of a string literal and the text of an object, and NULL when the
    outer text is not valid JSON.
    """
    return F.get_json_object(_col(attrs), "$")


def payload_variant(attrs: Column | str) -> Column:
    """The payload parsed once into a ``VARIANT``, its outer string encoding removed.

    A JSON string literal is parsed again from its content; a bare object is
    used as is. Invalid JSON at either level gives NULL, so a truncated
    payload yields NULL for every path instead of a partial parse.
    """
    a = _col(attrs)
    outer = F.try_parse_json(a)
    inner = F.try_parse_json(F.try_variant_get(outer, "$", "string"))
    return F.when(F.startswith(F.ltrim(a), F.lit('"')), inner).otherwise(outer)


def payload_fields(attrs: Column | str,
                   paths: Sequence[tuple[str, str, str]] = PAYLOAD_PATHS) -> list[Column]:
    """One string Column per payload path, named after the path's output name.

    Non-string JSON values (numbers, booleans, objects) come back as their
    JSON text; JSON null and missing members come back as NULL.
    """
    v = payload_variant(attrs)
    return [F.try_variant_get(v, f"$.{obj}.{member}", "string").alias(name)
            for name, obj, member in paths]


def json_attr(attrs: Column | str, path: str) -> Column:
    """A single payload field by dotted path, e.g. ``channel.card_level``."""
    return F.try_variant_get(payload_variant(attrs), f"$.{path}", "string").alias(path.split(".")[-1])


def strip_spaces(c: Column | str) -> Column:
    """Remove every space, inner ones included."""
    return F.replace(_col(c), F.lit(" "), F.lit(""))


def split_anchored(c: Column | str, head: int, tail: int, sep: str = ",") -> tuple[Column, Column, Column]:
    """Split on ``sep`` keeping empty fields; return (first ``head`` fields,
    the middle rejoined with ``sep``, last ``tail`` fields) as Columns.

    Fields of a line may contain the separator only in the middle part,
    which is how comma-bearing payloads survive a plain comma split.
    """
    parts = F.split(_col(c), sep, -1)
    n = F.size(parts)
    first = F.slice(parts, 1, head)
    last = F.slice(parts, n - tail + 1, F.lit(tail))
    middle = F.array_join(F.slice(parts, head + 1, n - head - tail), sep)
    return first, middle, last


def cast_fields(parts: Column | str, types: Sequence[tuple[str, str]]) -> list[Column]:
    """Positional fields of an array as typed, named Columns; empty text is NULL.

    ``types`` lists (name, Spark type) in field order. Casts are safe: text
    that is not a valid value gives NULL.
    """
    p = _col(parts)
    return [F.nullif(F.get(p, i), F.lit("")).try_cast(t).alias(name) for i, (name, t) in enumerate(types)]


def flag_or_null(c: Column | str) -> Column:
    """Product flag text to an integer: empty or ``NA`` give 0, a base-10
    integer its value, anything else NULL (the caller rejects the line).

    ``try_cast`` accepts only integer text (``1.0``, ``1e2`` and overflowing
    values give NULL), so no pattern match is needed.
    """
    x = _col(c)
    return F.when(x.isin("", "NA"), F.lit(0)).otherwise(x.try_cast("int"))


def log_score(c: Column | str, eps: float = 1e-4) -> Column:
    """Natural log of (count + eps), a NULL count counting as 0."""
    return F.log(F.coalesce(_col(c).cast("double"), F.lit(0.0)) + F.lit(eps))


def distinct_size(c: Column | str) -> Column:
    """Number of distinct elements of an array."""
    return F.size(F.array_distinct(_col(c)))


def count_matches(cols: Iterable[Column | str], value) -> Column:
    """How many of the columns equal ``value`` (NULL counts as no match)."""
    terms = [F.when(_col(c) == F.lit(value), 1).otherwise(0) for c in cols]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total
