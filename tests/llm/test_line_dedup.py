from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from periodgrid.llm.line_dedup import drop_boilerplate, extract_visible_text
from periodgrid.llm.queries import pages_without_boilerplate, read_table
from periodgrid.llm.urls import extract_host
from tests.llm.support import get_plan_string, with_conflicting_columns, split_words
from tests.support import data_folder, make_df, collect_sorted_rows

PAGES_SCHEMA = "id long, host string, text string"


def brute_force_line_dedup(pages, ratio, min_pages):
    pages_per_site = Counter(site for _, site, _ in pages)
    pages_per_line = Counter(
        (site, line)
        for _, site, text in pages
        for line in set((text or "").split("\n"))
        if split_words(line)
    )
    boilerplate = {
        key
        for key, count in pages_per_line.items()
        if key[0] is not None
        and count >= min_pages
        and count / pages_per_site[key[0]] > ratio
    }
    for page_id, site, text in pages:
        lines = (text or "").split("\n")
        content_lines = [line for line in lines if (site, line) not in boilerplate]
        yield page_id, site, text and "\n".join(content_lines), len(lines) - len(
            content_lines
        )


@pytest.mark.parametrize("large", [False, True])
def test_drops_repeated_lines_per_site(spark, request, large):
    if large:
        request.getfixturevalue("no_broadcasts")
    pages = [
        (1, "a", "menu\none\n\nmenu\nhalf\none"),
        (2, "a", "menu\n\nhalf"),
        (3, "a", "menu"),
        (4, "a", None),
        (5, "b", "menu\nmenu\nmenu"),
        (6, "b", ""),
        *[(None, None, "menu")] * 3,
    ]
    pages_df = with_conflicting_columns(make_df(spark, PAGES_SCHEMA, pages)).withColumn(
        "n_dropped_lines", lit("old")
    )
    cleaned_df = drop_boilerplate(pages_df, col("host"), ratio=0.5, min_pages=2)
    assert cleaned_df.columns == pages_df.columns
    assert collect_sorted_rows(cleaned_df, "id", "text", "n_dropped_lines", "site") == [
        (1, "one\n\nhalf\none", 2, "site"),
        (2, "\nhalf", 1, "site"),
        (3, "", 1, "site"),
        (4, None, 0, "site"),
        (5, "menu\nmenu\nmenu", 0, "site"),
        (6, "", 0, "site"),
        *[(None, "menu", 0, "site")] * 3,
    ]
    assert "Python" not in get_plan_string(cleaned_df)


def test_handles_very_long_duplicate_pages(spark):
    shared_text = "\n".join(f"line {i}" for i in range(60_000))
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(1, "a", f"{shared_text}\nown"), (2, "a", shared_text), (2, "a", shared_text)],
    )
    cleaned_df = drop_boilerplate(pages_df, col("host"), min_pages=3)
    assert collect_sorted_rows(cleaned_df, "id", "text", "n_dropped_lines") == [
        (1, "own", 60_000),
        (2, "", 60_000),
        (2, "", 60_000),
    ]


def test_duplicate_pages_counted_once_do_not_affect_boilerplate_detection(spark):
    texts = ["menu\none", "menu\ntwo", "end\n\nstory", *["story\nend"] * 20]
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, "a", text) for page_id, text in enumerate(texts)],
    )
    cleaned_df = drop_boilerplate(
        pages_df, col("host"), ratio=0.4, min_pages=2, copies_once=True
    )
    assert collect_sorted_rows(cleaned_df, "id", "text") == list(
        enumerate(["one", "two", *texts[2:]])
    )
    assert "Python" not in get_plan_string(cleaned_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_boilerplate(make_df(spark, PAGES_SCHEMA, []), col("host")).count() == 0


def test_visible_text_has_one_line_per_html_block(spark):
    html = '<title>T</title><script>x="</p>"</script><!-- <p>no --><P>a <b>b</b> &amp;lt; 1 < 2<br/> c </p><style>open'
    texts_df = make_df(spark, "html string", [(html,), ("",), (None,)]).select(
        extract_visible_text(col("html"))
    )
    assert collect_sorted_rows(texts_df) == [("",), ("T\na b &lt; 1 < 2\nc",), (None,)]


def test_sample_pages_match_brute_force(spark):
    data_dir = data_folder("sf0.1")
    pages = collect_sorted_rows(
        read_table(spark, data_dir, "pages").select(
            "page_id", extract_host(col("url")), extract_visible_text(col("html"))
        )
    )
    expected = list(brute_force_line_dedup(pages, 0.02, 3))
    assert collect_sorted_rows(pages_without_boilerplate(spark, data_dir)) == expected
    assert sum(row[3] for row in expected) > 0
