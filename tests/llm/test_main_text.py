from pyspark.sql import functions as F

from inflow.llm.main_text import article, extract_text

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body class="with-sidebar">
<header><h2>No</h2></header><nav><ul><li><a href="/">No</a></li></ul></nav><div class="cookie-notice">No</div>
<div id="c7" class="content7"><h1>A &amp; B</h1><p><b>One<br>two&nbsp; &#233;<p>Three <a href="x">linked</a>
words<script>var no = "</p>";</script><ul><li>four<li>five</ul><form><input>No</form><table><tr><td>six<td>seven</table>
<section class="comments"><p>No, says a reader at some length, and goes on and on.</p></section></div>
<aside>No</aside><div class="ad">No</div><footer>No</footer></body></html>"""
TEXT = "A & B\n\nOne two é\n\nThree linked words\n\nfour\n\nfive\n\nsix\n\nseven"


def test_article_without_its_surroundings(spark):
    rows = [(1, "http://a.example/1", PAGE), (1, "http://a.example/1", PAGE), (2, None, PAGE), (3, "http://a.example/2", None), (4, "x", ""),
            (None, "", "plain &lt;text&gt; <"), (5, "http://b.example", "<p>" + "long " * 200_000), (6, "http://b.example", "<div><p>unclosed")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit(0)).withColumn("text", F.lit(0))
    got = sorted(((r.page_id, r.text) for r in extract_text(pages).collect()), key=str)
    want = [(1, TEXT), (1, TEXT), (2, TEXT), (3, ""), (4, ""), (None, "plain <text> <"), (5, ("long " * 200_000).strip()), (6, "unclosed")]
    assert got == sorted(want, key=str)
    assert extract_text(pages.limit(0)).count() == 0


def test_pages_of_a_host_agree_on_the_place(spark):
    usual = '<body><div class="content{0}"><p>{1}</p></div><div class="extra"><p>{2}</p></div>'
    rows = [(i, "https://u@Host.example:80/x", usual.format(i, "right " * 30, "wrong " * 5)) for i in range(5)]
    rows.append((9, "https://host.example/y", usual.format(9, "right", "wrong " * 50)))
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[9] == "right" and got[0] == ("right " * 30).strip()


def test_names_of_a_layout_do_not_lose_the_article():
    text, rest = "right " * 30, '<div class="sidebar"><p>wrong</p></div>'
    for page in (
        f"<div id='content-sidebar-wrap'><main><p>{text}</p></main>{rest}</div>",
        f"<div class='main-with-sidebar'><p>{text}</p>{rest}</div>",
        f"<article class='post category-social-media'><p>{text}</p></article>{rest}",
        f"<article><p>{text}</p><div class='related'><article><p>wrong</p></article></div></article>",
        f"<div class='content'><p>{text}</p><div class='comments'><p>{'wrong ' * 99}</p></div></div>",
    ):
        assert article(f"<html><body>{page}</body></html>", None) == text.strip(), page


def test_articles_in_a_form_and_titles_in_a_header():
    text, rest = "right " * 30, "<nav>wrong</nav><form><label>wrong</label><input></form>"
    page = f"<body><form id='aspnetForm'><div class='page'><p>{text}</p></div></form>{rest}</body>"
    assert article(page, None) == text.strip()
    page = f"<body><header><h1>wrong</h1></header><article><header><h1>Title</h1><p>wrong</p></header><p>{text}</p></article>{rest}</body>"
    assert article(page, None) == f"Title\n\n{text.strip()}"
