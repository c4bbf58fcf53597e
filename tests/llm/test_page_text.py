"""The article of made-up web pages."""

from __future__ import annotations

from tillroll.llm.page_text import extract_main_text, main_text

PARAGRAPH = "A paragraph with enough words in it to count as part of the article, not of what lies around it."
MENU = "".join(f'<li><a href="/{i}">Part {i}</a>' for i in range(8))


def test_article_without_what_lies_around_it():
    page = f"""<!DOCTYPE html><html><head><title>Title</title><style>p {{}}</style></head><body class="has-sidebar">
    <header><h1>Site</h1></header><nav><ul>{MENU}</ul></nav><div class="cookie-notice">We use cookies.</div>
    <article><header><h1>Caf&eacute; &amp; bar</h1></header><p><b>{PARAGRAPH}<br><p>Short.
    <script>if (a < b) document.write("</p>")</script> Still  the
    same block.<!-- <p>not shown</p> --><ul><li>one<li>two</ul><form>Your mail <input></form>
    <p>{PARAGRAPH}</article><section id="comments"><article class="comment"><p>{PARAGRAPH * 5}</article></section>
    <aside>{PARAGRAPH}</aside><footer>&copy; Site"""
    assert main_text(page).split("\n") == [
        "Café & bar", PARAGRAPH, "Short. Still the same block.", "one", "two", PARAGRAPH
    ]


def test_density_finds_an_article_that_no_element_names():
    page = f"""<div><div><ul>{MENU}</ul></div><div><h2>Heading</h2><div><p>{PARAGRAPH}</p><p>Short.</p><p>{PARAGRAPH}</p>
    </div></div><div><div><a href="/a">Read this too</a> <a href="/b">And this</a></div></div></div>"""
    assert main_text(page).split("\n") == ["Heading", PARAGRAPH, "Short.", PARAGRAPH]


def test_pages_with_little_or_broken_markup():
    assert [main_text(x) for x in (None, "", "<p>", "just text", "<p>1 < 2 &lt; 3")] == ["", "", "", "just text", "1 < 2 < 3"]
    assert main_text("<!-- never closed <p>text</p>") == main_text("<script>never closed") == main_text("<a href='x") == ""
    assert main_text("<div>" * 20_000 + "deep") == "deep" and main_text("<a <" * 50_000) == ""


def test_table_keeps_rows_and_columns(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, f"<p>{PARAGRAPH}</p>", "x"), (3, f"<p>{PARAGRAPH}</p>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, main_text string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "html", "main_text"]
    assert sorted(r["main_text"] for r in found.collect()) == ["", "", PARAGRAPH, PARAGRAPH]
    assert extract_main_text(pages.limit(0)).count() == 0
