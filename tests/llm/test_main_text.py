"""Pages made up for the test, in which names and forms surround articles."""

import time

import pytest

from feedspark.llm import main_text

LONG = "This sentence is part of the article and says something at some length about the subject. " * 3
BODY = " ".join(LONG.split())
ARTICLE = f"<h1>A title</h1><p>{LONG}</p><p>{LONG}</p>"
WANTED = f"A title\n{BODY}\n{BODY}"
TREE = main_text.fitted()


@pytest.mark.parametrize("page", [
    f"<div class='site no-sidebar'><article>{ARTICLE}</article></div>",
    f"<main class='has-navbar'>{ARTICLE}</main>",
    f"<article id=search-engines-explained>{ARTICLE}</article>",
    f"<form action=/><div><article>{ARTICLE}</article></div><input></form>",
    f"<article><h1 id='related-work'>A title</h1><p class='notice'>{LONG}</p><p>{LONG}</p></article>",
    f"<div class='widget'><article>{ARTICLE}</article></div>",
    f"<div>We use cookies to make this site better.</div><article>{ARTICLE}</article><div>© 2024 Us. All rights reserved.</div>",
    f"<div class='cookieBanner'><p>{LONG}</p></div><article>{ARTICLE}</article><div id=comment-list><article><p>{LONG}</p></article></div>",
    f"<article>{ARTICLE}</article><div class=promo-box><p>Buy this now.</p></div><form><p>Your name</p><p>Send it</p></form>",
])
def test_articles_keep_their_text(page):
    assert main_text.main_text(page, TREE) == WANTED


def test_text_in_a_form_is_kept_and_labels_go():
    page = f"<form><p>Name</p><p>{LONG}</p><p>{LONG}</p><p>Send</p></form>"
    assert main_text.main_text(page, TREE) == f"{BODY}\n{BODY}"


@pytest.mark.parametrize("piece", ["<div>", "<svg>", "<div></section>", "<a>", "<p"])
def test_deep_and_broken_markup_takes_seconds(piece):
    began = time.process_time()
    main_text.main_text("<section>" + piece * 100_000 + ARTICLE, TREE)
    assert time.process_time() - began < 15
