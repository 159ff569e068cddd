"""Column-level text functions. All run as JVM expressions inside codegen."""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_leading_zeros(col: Column) -> Column:
    """'017033' -> '17033'; an all-zero code becomes ''. Null stays null."""
    return F.regexp_replace(col, r"^0+", "")


def collapse_whitespace(col: Column) -> Column:
    """Every run of white space becomes one space; outer space is trimmed."""
    return F.trim(F.regexp_replace(col, r"\s+", " "))


def letter_tokens(col: Column) -> Column:
    """Maximal runs of a-z in the lower-cased text (accented letters break runs)."""
    return F.regexp_extract_all(F.lower(col), F.lit(r"([a-z]+)"), 1)


def topic_words(col: Column) -> Column:
    """Distinct white-space separated words of a trimmed, lower-cased topic."""
    return F.array_distinct(F.split(F.trim(F.lower(col)), r"\s+"))


def wrap_text(col: Column, width: int = 500) -> Column:
    """Greedy word wrap into lines of at most ``width`` characters.

    White-space runs collapse to one space first.  The pattern takes, from the
    current position, the longest run of whole words that fits in ``width``
    characters; a word longer than ``width`` is cut into ``width``-long pieces.
    Lines are joined with newlines.  Null stays null and '' stays ''.
    """
    collapsed = collapse_whitespace(col)
    pattern = rf"(\S.{{0,{width - 1}}}(?=\s|$)|\S{{{width}}})"
    lines = F.regexp_extract_all(collapsed, F.lit(pattern), 1)
    return F.when(collapsed.isNull(), F.lit(None)).otherwise(F.array_join(lines, "\n"))


# The named and numeric character references decoded in landed HTML.
# Named entities: the HTML 4 set, and two that are read differently.
HTML_ENTITIES = {name: chr(code) for name, code in name2codepoint.items()} | {"apos": "'", "nbsp": " "}


def html_unescape(col: Column) -> Column:
    """Decode named entities and decimal and hexadecimal character references.

    Unknown names and impossible code points stay as they are.  References to
    ``&`` are decoded last, so that ``&amp;lt;`` comes out as the text ``&lt;``.
    """
    names = F.create_map(*(F.lit(x) for pair in HTML_ENTITIES.items() for x in pair))

    def character(ref: Column) -> Column:
        digits = F.when(ref.rlike("^#[xX]"), F.conv(F.substring(ref, 3, 8), 16, 10)).otherwise(F.substring(ref, 2, 9))
        code = F.when(ref.startswith("#"), digits.try_cast("long"))
        real = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        return (F.when(real, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))
                .when(~ref.startswith("#"), F.try_element_at(names, ref)))

    refs = F.array_distinct(F.regexp_extract_all(
        col, F.lit("&(#[0-9]{1,9}|#[xX][0-9a-fA-F]{1,8}|[A-Za-z][A-Za-z0-9]*);"), 1))
    known = F.filter(F.transform(refs, lambda r: F.struct(r.alias("ref"), character(r).alias("char"))),
                     lambda r: r["char"].isNotNull())
    ordered = F.concat(F.filter(known, lambda r: r["char"] != "&"), F.filter(known, lambda r: r["char"] == "&"))
    return F.aggregate(ordered, col, lambda text, r: F.replace(
        text, F.concat(F.lit("&"), r["ref"], F.lit(";")), r["char"]))
