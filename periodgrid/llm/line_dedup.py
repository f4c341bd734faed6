"""Removal of the lines that a site repeats on many of its pages, such as menus, footers and notices.

Frequency is relative to the site, so a large site does not lose lines just for being large, and a line that
is boilerplate on one site survives on another. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    log2,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from periodgrid.llm.columns import (
    WORD_REGEX,
    let,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from periodgrid.llm.hot_keys import lookup
from periodgrid.storage import stage

# HTML that shows no text; the tags that end a line; any other tag.
INVISIBLE_HTML_REGEX = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z))"
BLOCK_TAG_REGEX = (
    r"(?i)</?(?:article|aside|blockquote|body|br|dd|div|dt|footer|h[1-6]|head|header|hr|li|main|nav|ol|p|pre"
    r"|section|table|td|th|title|tr|ul)\b[^<>]*+>"
)
TAG_REGEX = r"<[/!?a-zA-Z][^<>]*+>"
# The most common character references. The ampersand comes last, so that nothing is decoded twice.
HTML_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def drop_boilerplate(
    pages: DataFrame,
    site: Column,
    ratio: float = 0.05,
    min_pages: int = 5,
    *,
    copies_once: bool = False,
) -> DataFrame:
    """Remove each site's boilerplate from the column ``text``, and count it in ``n_dropped_lines``.

    A line, split at line feeds and compared exactly, is boilerplate if it is on more than ``ratio`` of the
    site's pages and on at least ``min_pages`` of them; a line exactly at the ratio stays. All its occurrences
    go. Lines without a word always stay, and so does the order of the rest.

    Every row is a page, repeated rows included, and every row is returned with all its columns. A null or
    empty text counts towards its site's pages and is returned as it is. Pages with a null site belong to no
    site and lose nothing. An existing ``n_dropped_lines`` is replaced. No rows give no rows.

    With ``copies_once``, a site's rows that have the same set of lines with words count as one page, for each
    line and in the site's total. Copying a text then never makes it boilerplate. All copies are still returned.
    """
    found = find_boilerplate_lines(
        pages, site, ratio, min_pages, copies_once=copies_once
    )
    # A site has fewer than (its mean number of lines per page) / ratio of these, however many pages it has.
    per_site = found.groupBy("site").agg(
        sort_array(collect_list("line_hash")).alias("boilerplate")
    )
    rows = pack_columns(pages, site=site, text=col("text"))
    rows = lookup(rows, stage(per_site, "boilerplate"), ["site"], "text")

    def cleaned(lines: Column) -> Column:
        def outcome(kept: Column) -> Column:
            return struct(
                array_join(kept, "\n").alias("clean"),
                (size(lines) - size(kept)).alias("lost"),
            )

        return let(
            F.filter(
                lines,
                lambda line: ~_sorted_contains(col("boilerplate"), xxhash64(line)),
            ),
            outcome,
        )

    rows = rows.select("*", inline(array(let(split("text", "\n"), cleaned))))
    return unpack_columns(
        rows, text=col("clean"), n_dropped_lines=coalesce("lost", lit(0)).cast("long")
    )


def find_boilerplate_lines(
    pages: DataFrame,
    site: Column,
    ratio: float = 0.05,
    min_pages: int = 5,
    *,
    copies_once: bool = False,
) -> DataFrame:
    """The boilerplate as (site, line_hash, pages, site_pages). Only 64-bit hashes and their counts are shuffled."""
    if not 0 < ratio <= 1:
        raise ValueError("ratio must be above 0 and at most 1")
    lines = F.filter(split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_REGEX))
    hashes = array_distinct(transform(lines, lambda line: xxhash64(line)))
    hashed = pages.filter(site.isNotNull()).select(
        site.alias("site"), hashes.alias("hashes")
    )
    if copies_once:
        hashed = hashed.withColumn("hashes", sort_array("hashes")).distinct()
    # Every page also has the null line, so the same pass counts the site's pages.
    marks = hashed.select(
        "site",
        explode(array_append("hashes", lit(None).cast("long"))).alias("line_hash"),
    )
    counts = (
        marks.groupBy("site", "line_hash")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    counts = stage(counts, "line_counts")
    totals = counts.filter(col("line_hash").isNull()).select(
        "site", col("pages").alias("site_pages")
    )
    shared = lookup(
        counts.filter(col("line_hash").isNotNull()),
        totals,
        ["site"],
        "line_hash",
        "inner",
    )
    return shared.filter(col("pages") / col("site_pages") > ratio)


def extract_visible_text(html: Column) -> Column:
    """The text of a web page, with one line for each block element. Null stays null."""
    text = regexp_replace(
        regexp_replace(
            regexp_replace(html, INVISIBLE_HTML_REGEX, ""), BLOCK_TAG_REGEX, "\n"
        ),
        TAG_REGEX,
        "",
    )
    lines = transform(split(text, "\n"), lambda line: btrim(line, lit(" \t\r")))
    return array_join(transform(array_remove(lines, ""), _decode_html_entities), "\n")


def _decode_html_entities(line: Column) -> Column:
    decoded = line
    for entity, character in HTML_ENTITIES.items():
        decoded = replace(decoded, lit(entity), lit(character))
    return when(line.contains("&"), decoded).otherwise(line)


def _sorted_contains(values: Column, wanted: Column) -> Column:
    """Binary search, so that a very long page against a long list is not quadratic. A null list is empty."""

    def search(value: Column) -> Column:
        def advance(place: Column, bit: Column) -> Column:
            further = place + call_function("shiftleft", lit(1), bit)
            return when(get(values, further) <= value, further).otherwise(place)

        bits = sequence(ceil(log2(size(values))).cast("int"), lit(0))
        return get(values, aggregate(bits, lit(0), advance)) == value

    return values.isNotNull() & let(wanted, search)
