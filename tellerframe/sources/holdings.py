"""The monthly product-holdings file: one raw CSV line per row.

A plain comma split of a well-formed line gives 48 fields, or 49 when the
province name holds a quoted comma. The extra field always lies between the
join date and the flags, so the reporting date (field 0), the customer
(field 1), the join date (field 6) and the last 24 fields are read by
position in both cases. Values are padded with spaces, which are removed.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerframe.functions.columns import strip_spaces
from tellerframe.schemas import (
    HOLDINGS_CUSTOMER_FIELD,
    HOLDINGS_DATE_FIELD,
    HOLDINGS_FLAGS,
    HOLDINGS_JOIN_DATE_FIELD,
    HOLDINGS_WIDTHS,
)


def header_line(lines: DataFrame, line: str = "line", order: str | None = "line_no") -> str | None:
    """The header: the line with the smallest ``order`` value (or the first line)."""
    if order is None:
        row = lines.select(line).first()
    else:
        row = lines.agg(F.min_by(line, order).alias("h")).first()
    return None if row is None else row[0]


def drop_header(lines: DataFrame, header: str | None, line: str = "line") -> DataFrame:
    """Remove every line equal to the header, repeats inside the file included."""
    if header is None:
        return lines
    return lines.where(F.col(line) != F.lit(header))


def _split(line: str = "line"):
    return F.split(strip_spaces(F.col(line)), ",", -1)


def field_widths(lines: DataFrame, expected: int = 48, line: str = "line") -> DataFrame:
    """Lines per number of comma-separated fields (spaces removed, empty fields kept)."""
    return (lines
            .select(F.size(_split(line)).alias("width"))
            .groupBy("width").agg(F.count(F.lit(1)).alias("lines"))
            .select("width", "lines", (F.col("width") != expected).alias("unexpected")))


def flag_values(tail):
    """The flag fields as ``array<int>``: empty and ``NA`` become 0, integer text
    its value, anything else a NULL element.

    Empty and ``NA`` fields are rewritten to ``0`` in the joined text, then
    the array is cast once; ``try_cast`` accepts only integer text, so
    ``1.0``, ``x`` and overflowing values give NULL.
    """
    # Every field is preceded by a comma, so each match consumes one and no
    # match is empty (an empty match at the start would skip the next field).
    joined = F.concat(F.lit(","), F.array_join(tail, ","))
    normalised = F.regexp_replace(joined, ",(NA)?(?=,|$)", ",0")
    return F.split(F.substring(normalised, 2, 1 << 30), ",", -1).try_cast("array<int>")


def parse_holdings(lines: DataFrame, line: str = "line") -> DataFrame:
    """Split header-free lines into typed fields and mark which lines are accepted.

    Output: ``line_no`` (when present), ``line``, ``fecha_dato``, ``ncodpers``,
    ``fecha_alta``, the 24 integer flags and ``accepted``. A line is accepted
    when it has 48 or 49 fields and every flag is empty, ``NA`` or an integer.
    The flags are parsed as one array expression, which keeps the generated
    code small whether the rows are filtered or projected.
    """
    keep = [c for c in ("line_no",) if c in lines.columns]
    k = len(HOLDINGS_FLAGS)
    parts = F.split(strip_spaces(F.col(line)), ",", -1)
    staged = lines.select(*keep, F.col(line).alias("line"), parts.alias("parts"))
    staged = staged.select(*keep, "line", "parts", flag_values(F.slice("parts", -k, k)).alias("vals"))
    accepted = F.coalesce(F.size("parts").isin(*HOLDINGS_WIDTHS) & (F.size(F.array_compact("vals")) == k),
                          F.lit(False))
    return staged.select(
        *keep, "line",
        F.get("parts", HOLDINGS_DATE_FIELD).alias("fecha_dato"),
        F.get("parts", HOLDINGS_CUSTOMER_FIELD).alias("ncodpers"),
        F.get("parts", HOLDINGS_JOIN_DATE_FIELD).alias("fecha_alta"),
        *[F.get("vals", i).alias(name) for i, name in enumerate(HOLDINGS_FLAGS)],
        accepted.alias("accepted"),
    )


def clean_holdings(lines: DataFrame, with_tenure: bool = False, line: str = "line") -> DataFrame:
    """Accepted holdings rows: reporting date, customer, optionally join date, 24 flags.

    ``lines`` must already be free of header lines (see :func:`drop_header`).
    """
    cols = ["fecha_dato", "ncodpers"] + (["fecha_alta"] if with_tenure else []) + HOLDINGS_FLAGS
    return parse_holdings(lines, line).where("accepted").select(*cols)


def rejected_holdings(lines: DataFrame, line: str = "line") -> DataFrame:
    """Lines that give no row (wrong width or a bad flag), with their ``line_no``."""
    parsed = parse_holdings(lines, line)
    keep = [c for c in ("line_no",) if c in parsed.columns]
    return parsed.where(~F.col("accepted")).select(*keep, "line")


def read_holdings(spark: SparkSession, path: str, with_tenure: bool = False) -> DataFrame:
    """Clean a raw holdings CSV file: the first line is the header, and every
    repeat of it is dropped before parsing."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return clean_holdings(drop_header(lines, header_line(lines, order=None)), with_tenure)
