from shoplytics.llm.main_text import extract_main_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T &amp; t</title><script>var t="</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- <p>no</p> -->
<div class="ad">Buy <b>this</b></div>%s<div id="sidebar">Side</div>
<footer>&copy; 2024</footer></body></html>"""


def test_article_without_what_surrounds_it():
    body = "<article><h1>A &lt;b&gt;</h1><p>One\n  two <b>three</b>.<br><p>Short.<div class='ad'>x</div><p>End</p>" \
           "<section class=comments><p>First!</p></section></article>"
    assert main_text(PAGE % body) == "A <b>\nOne two three.\nShort.\nEnd"


def test_page_without_article_keeps_the_dense_lines():
    body = "<div id='content'><p>" + "Long text. " * 20 + "</p><p>Last.</p></div>"
    assert main_text(PAGE % body) == ("Long text. " * 20).strip() + "\nLast."


def test_page_without_article_goes_on_after_an_advert():
    links = "".join(f"<div><a href='/{i}'>Link {i}</a> |</div>" for i in range(5))
    body = links + "<div><p>First part.</p><div class='ad'>Buy</div><div class='cookieNotice'>Yes?</div>" \
                   "<p>See <a href='/x'>the second</a> part.</p></div>" + links
    assert main_text(PAGE % body) == "First part.\nSee the second part."
    assert main_text("<p><a href='/x'>Nothing but a link</a></p>") == "Nothing but a link"


def test_main_text_in_elements_named_otherwise():
    text = "<h1>Title</h1><p>" + "Long text. " * 20 + "</p>"
    plain = "Title\n" + ("Long text. " * 20).strip()
    for wrapped in (f"<form id='aspnetForm'>{text}</form>", f"<div class='content with-sidebar'>{text}</div>",
                    f"<form><nav>Menu</nav><article>{text}</article><div class='ad'>Buy</div></form>",
                    f"<article><h1>Title</h1><div class='elementor-widget'>{text[14:]}</div></article>"):
        assert main_text(PAGE % wrapped) == plain
    parts = "".join(f"<div class='elementor-widget elementor-widget-text'><p>Part {i}.</p></div>" for i in range(4))
    assert main_text(PAGE % f"<article>{parts}</article>") == "Part 0.\nPart 1.\nPart 2.\nPart 3."
    comments = "<section class='comments'>" + "<article class='comment-body'><p>I think so too.</p></article>" * 50 + "</section>"
    assert main_text(PAGE % f"<article>{text}{comments}</article>") == plain


def test_text_on_both_sides_of_a_list_of_links():
    part = lambda name: f"<p>{name} {'words ' * 50}</p>"
    links = "".join(f"<li><a href='/{i}'>Link {i}</a></li>" for i in range(5))
    got = main_text(PAGE % f"<div><ul>{links}</ul>{part('First')}<ul>{links}</ul>{part('Second')}<ul>{links}</ul></div>").split("\n")
    assert [line.split()[0] for line in got] == ["First", *["Link"] * 5, "Second"]


def test_short_parts_between_lists_of_links():
    links = "".join(f"<li><a href='/{i}'>Link {i}</a></li>" for i in range(5))
    lead, end = "What this page tells, in a few words of its own.", "And this is how the whole story came to its end."
    body = f"<h1>Title</h1><ul>{links}</ul><p>{lead}</p><ul>{links}</ul><p>{'words ' * 60}</p><ul>{links}</ul><p>{end}</p>"
    got = main_text(PAGE % f"<div><ul>{links}</ul>{body}<ul>{links}</ul><p>Top</p></div>").split("\n")
    assert [line for line in got if not line.startswith("Link")] == ["Title", lead, ("words " * 60).strip(), end]
    assert got[0] == "Title" and got[-1] == end


def test_names_in_an_article_count_as_a_whole():
    text = "<h1>Title</h1><p>" + "Long text. " * 20 + "</p>"
    plain = "Title\n" + ("Long text. " * 20).strip()
    for name in ("share-price", "social-history", "menuEngineering"):
        assert main_text(PAGE % f"<article>{text}<div class='{name}'><p>Kept.</p></div></article>") == plain + "\nKept."
    for name in ("share-buttons", "x ad-slot-2", "newsletterSignup", "comment-thread", "side-bar"):
        assert main_text(PAGE % f"<article>{text}<div class='{name}'><p>Gone.</p></div></article>") == plain
    assert main_text(PAGE % f"<article>{text}<div class='related-stories'><a href='/x'>Another story</a></div></article>") == plain


def test_text_that_spans_articles():
    text = "Long text. " * 20
    assert main_text(PAGE % f"<main><h1>Title</h1><p>Introduction.</p><article><p>{text}</p></article></main>") == \
        f"Title\nIntroduction.\n{text.strip()}"
    assert main_text(PAGE % f"<article><p>One. {text}</p></article><p>Between</p><article><p>Two.</p></article>") == \
        f"One. {text.strip()}\nTwo."


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<p></p>") == ""
    assert main_text("a < b & c") == "a < b & c"
    assert main_text("<article><p title='>'>x") == "x"
    assert main_text("<div class=ad>never closed<article><p>kept</p></article>") == "kept"
    assert main_text("<p " + 'a="' * 3000) == "<p " + 'a="' * 3000


def test_rows_and_other_columns_stay(spark):
    rows = [(1, "u", "<p>é&nbsp;x</p>", "old"), (1, "u", "<p>é&nbsp;x</p>", "old"), (2, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extract_main_text(pages)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, got.collect())) == [(1, "u", "é x", 3), (1, "u", "é x", 3), (2, None, "", 0)]
    assert extract_main_text(pages.limit(0)).collect() == []
