"""Main text, web archives and similar vectors, each against a plain reading of the same rows."""

import hashlib

import numpy as np
import pytest

from wicketgraph.llm import warc
from wicketgraph.llm.html_text import main_text


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p></p>", ""), ("plain words", "plain words"),
    ("<body><nav><a>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two<br>three <b>four</b>.<p>Five.</article>"
     "<div class='comments'><p>A long reader comment that is no part of the article at all.</div><footer>(c)</footer>",
     "A & B\n\nOne two three four.\n\nFive."),
    ("<article><p>Text<script>var t='</p>';</script> goes on.</p><form><p>Mail</p></form><aside>More</aside>", "Text goes on."),
])
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("name", ["content-sidebar-wrap", "has-sidebar", "no-sidebar", "menu-open", "page right_sidebar"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_a_wrapper_named_after_furniture_keeps_its_article(name, tag):
    page = (f"<body><div class='{name}'><{tag}><p>The text of the page.</p></{tag}><div class='cookie-banner'>We use cookies on this page.</div>"
            "<div id='comments'><article><p>A reader's comment, which is long enough.</p></article></div></div>")
    assert main_text(page) == "The text of the page."


def test_an_article_within_a_form_is_kept():
    assert main_text("<form><label>Search</label><main><p>The text.</p></main></form><nav><article>Teaser</article></nav>") == "The text."


@pytest.mark.parametrize("files", [1, 3])
def test_archives_return_every_page(spark, tmp_path, files):
    # Made-up pages that quote web archive records, so that payloads look like record starts.
    quoted = "x" * 40 + "WARC/1.1\r\nWARC-Record-ID: <urn:page:7>\r\nContent-Length: 5\r\n\r\nabcde"
    pages = ["a", "", None, quoted, quoted + "\r\n\r\n", "WARC/1.1\r\n" * 3, quoted * 20, "ü" * 600, "ü" * 600, "z" * 999, "z" * 999]
    rows = [(i, "http://a\nb", html) for i, html in enumerate(pages)]
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(files), str(tmp_path / "w"))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        found = {r.record_id: r for r in warc.read_warc(spark, str(tmp_path / "w")).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(found) == len(pages)
    for i, html in enumerate(pages):
        r, data = found[f"<urn:page:{i}>"], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "<urn:page:8>") if i == 7 else ("response", None))
