"""Column expressions shared by the graph jobs.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so
the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from typedgraph.functions.vocabulary import TYPE_COLOURS, TYPE_NAMES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(code: Column | str) -> Column:
    """True when a raw code is null or the empty string."""
    c = _col(code)
    return c.isNull() | (c == F.lit(""))


def is_present(code: Column | str) -> Column:
    """True when a raw code is usable: neither null nor empty."""
    c = _col(code)
    return c.isNotNull() & (c != F.lit(""))


def type_name(ordinal: Column | str) -> Column:
    """Ordinal (0, 1) to type name; null for an ordinal that names no type."""
    o = _col(ordinal)
    expr = F.lit(None).cast("string")
    for i, name in reversed(list(enumerate(TYPE_NAMES))):
        expr = F.when(o == F.lit(i), F.lit(name)).otherwise(expr)
    return expr


def type_ordinal(name: Column | str) -> Column:
    """Type name to its ordinal; null for an unknown or null name."""
    n = _col(name)
    expr = F.lit(None).cast("int")
    for i, t in reversed(list(enumerate(TYPE_NAMES))):
        expr = F.when(n == F.lit(t), F.lit(i)).otherwise(expr)
    return expr


def strict_type_name(ordinal: Column | str) -> Column:
    """Like ``type_name`` but an unknown ordinal fails the job."""
    o = _col(ordinal)
    name = type_name(o)
    return F.when(name.isNotNull(), name).otherwise(
        F.raise_error(F.concat(F.lit("unknown vertex type ordinal: "), o.cast("string")))
    )


def strict_type_ordinal(name: Column | str) -> Column:
    """Like ``type_ordinal`` but an unknown or null name fails the job."""
    n = _col(name)
    o = type_ordinal(n)
    return F.when(o.isNotNull(), o).otherwise(
        F.raise_error(F.concat(F.lit("unknown vertex type name: "), F.coalesce(n, F.lit("<null>"))))
    )


def hash_vertex_id(vtype: Column | str, code: Column | str) -> Column:
    """Stable 60-bit vertex id: the first 15 hex digits of md5('type:code').

    The id depends on the type and code only, so graphs built from different
    inputs agree on the ids of the vertices they share.
    """
    digest = F.md5(F.concat(_col(vtype), F.lit(":"), _col(code)))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def vertex_label(vtype: Column | str, code: Column | str) -> Column:
    """Display label '<Type> <code>'."""
    return F.concat(_col(vtype), F.lit(" "), _col(code))


def colour_channel(vtype: Column | str, channel: int) -> Column:
    """One channel (0 = r, 1 = g, 2 = b) of the display colour of a type."""
    t = _col(vtype)
    expr = F.lit(None).cast("int")
    for name, rgb in TYPE_COLOURS.items():
        expr = F.when(t == F.lit(name), F.lit(rgb[channel])).otherwise(expr)
    return expr


def xml_escape(text: Column | str) -> Column:
    """Escape text for use inside XML element content or a quoted attribute.

    Fails on text with a control character that XML cannot hold, and names the text.
    """
    message = F.concat(F.lit("XML cannot hold a control character of: "), _col(text))
    c = F.when(_col(text).rlike(r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"), F.raise_error(message)).otherwise(_col(text))
    c = F.replace(c, F.lit("&"), F.lit("&amp;"))
    c = F.replace(c, F.lit("<"), F.lit("&lt;"))
    c = F.replace(c, F.lit(">"), F.lit("&gt;"))
    c = F.replace(c, F.lit('"'), F.lit("&quot;"))
    c = F.replace(c, F.lit("'"), F.lit("&apos;"))
    # Tabs and line breaks would be normalised by XML parsers; keep them exact.
    c = F.replace(c, F.lit("\t"), F.lit("&#9;"))
    c = F.replace(c, F.lit("\n"), F.lit("&#10;"))
    c = F.replace(c, F.lit("\r"), F.lit("&#13;"))
    return c
