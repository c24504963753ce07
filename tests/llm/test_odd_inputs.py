"""Inputs that are easy to get wrong: short items, replaced words, plain pages, repeated credentials.

All texts, pages and credentials are made up for these tests.
"""

import time
from itertools import combinations

import pytest

from shopstar.llm import leaks, pages, secrets

ITEM = [f"word{i}" for i in range(13)]


def test_any_two_replaced_words_leave_a_leak_visible(spark):
    docs = []
    for lead in (0, 1):
        for i, gone in enumerate(combinations(range(13), 2)):
            text = " ".join("other" if k in gone else w for k, w in enumerate(ITEM))
            docs.append((1000 * lead + i, "intro " * lead + text + " and the end"))
    benchmark = spark.createDataFrame([(1, " ".join(ITEM))], "item_id long, text string")
    assert leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).count() == len(docs) == 156


def test_one_replaced_word_leaves_items_of_nine_words_visible(spark):
    docs = [(i, " ".join("other" if k == i else w for k, w in enumerate(ITEM[:9]))) for i in range(9)]
    benchmark = spark.createDataFrame([(1, " ".join(ITEM[:9]) + ".")], "item_id long, text string")
    assert leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).count() == 9


def test_short_items_match_word_for_word(spark):
    docs = [(1, "So: Seven words are enough to tell it, he said"), (2, "seven words are enough to tell them"), (3, "a b c d"), (4, None), (5, "")]
    items = [(1, "Seven words are enough to tell it."), (2, "a b c d"), (3, None), (4, "")]
    found = leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert [(r.doc_id, r.item_id, r.matched_words, r.item_words) for r in found.collect()] == [(1, 1, 7, 7)]


@pytest.fixture(scope="module")
def model():
    return pages.ContentModel(pages.starter_pages())


@pytest.mark.parametrize("page", ["<body>{}</body>", '<div class="zzz">{}</div>', '<div class="qux"><p>{}</p></div>', "{}", "<p>{}"])
def test_plain_pages_keep_their_text(model, page):
    text = "A sentence that tells what happened there. " * 3
    assert model.main_text(page.format(text)) == text.strip()


def test_many_short_blocks_are_still_an_article(model):
    blocks = [f"<p>Line {i}</p>" for i in range(200)]
    page = f"<nav><a href=/>Home</a></nav><article><h1>Title</h1>{''.join(blocks)}</article><footer>End</footer>"
    assert model.main_text(page).split("\n\n") == ["Title", *(f"Line {i}" for i in range(200))]


def test_unclosed_markup_takes_linear_time(model):
    start = time.process_time()
    assert model.main_text("<a " * 300_000 + "<!-- hidden > text") is not None
    assert "hidden" not in model.main_text("<p>Shown to all readers of it.</p><!-- hidden > text")
    assert time.process_time() - start < 20


def test_one_secret_gives_one_span():
    found = secrets.find_secrets("my credential secret-token-q8Zt3Lw0Vx7Rk2Nf5Yb9Jd4Hs6 ends")
    assert [(kind, start) for kind, start, _, _ in found] == [("novel", 14)]


def test_spans_never_overlap_and_long_dumps_stay_fast():
    line = "token=hunter22 credential q8Zt3Lw0Vx7Rk2Nf5Yb9\n"
    start = time.process_time()
    found = secrets.find_secrets(line * 20_000)
    assert len(found) >= 20_000 and time.process_time() - start < 60
    assert all(a[2] <= b[1] for a, b in zip(found, found[1:], strict=False))
