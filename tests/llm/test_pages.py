"""Pages whose names and texts look like parts around the main text, but are it."""

import time

import pytest

from flightdeck.llm.html import extract_text, main_text

STORY = "<h1>Storm</h1>" + "<p>It rained for days and the river rose.</p>" * 5
WANTED = "\n\n".join(["Storm", *["It rained for days and the river rose."] * 5])


@pytest.mark.parametrize("name", ["no-sidebar", "has-sidebar", "header-fixed", "comments-open"])
def test_names_that_only_describe_a_page_hide_nothing(name):
    around = "<nav>Home</nav><div class=sidebar>More</div>"
    for page in (
        f"<body class={name}>{around}{STORY}",
        f"<body>{around}<main class={name}>{STORY}</main>",
        f"<body>{around}<article class={name}>{STORY}</article>",
        f"<body><div class={name}>{around}{STORY}</div>",
    ):
        assert main_text(page) == WANTED


def test_long_comments_stay_apart():
    comments = "<div class=comments>" + "<article><p>Well said, I think so too!</p></article>" * 50 + "</div>"
    assert main_text(f"<body><article>{STORY}</article>{comments}") == WANTED
    assert main_text("<body><article><h1>A</h1><section class=related-work><p>B</p></section><div class=related>C</div></article>") == "A\n\nB"


def test_text_that_many_articles_share_stays(spark):
    page = "<body><div>Daily News</div><article><h1>Story {0}</h1>{1}<p>Own {0}</p><p>Read more soon</p></article>"
    rows = [(k, "http://h.org", page.format(k, "<p>Quoted by most</p>" if k < 4 else "")) for k in range(6)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Story {k}" + ("\n\nQuoted by most" if k < 4 else "") + f"\n\nOwn {k}" for k in range(6)}


def test_deeply_nested_pages_are_quick():
    start = time.monotonic()
    assert main_text("<div>" * 20000 + "deep" + "</p></div>" * 20000) == "deep"
    assert time.monotonic() - start < 3
