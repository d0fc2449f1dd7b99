"""Main text of web pages: what the cut changes, what the odds learn, and broken or missing pages."""

from __future__ import annotations

import time

import numpy as np
import pytest

from candlewick.llm import main_text

STORY = ["The council met on Monday to talk about the bridge.", "It has been closed since the flood of last spring.",
         "Read the whole report here.", "Work on it may start before the end of the year."]
MENU = ["Home", "Everything that happened in town today", "Sports"]


def plain_page() -> str:
    """A page whose markup names neither article nor menu."""
    menu = "".join(f"<li>{m if ' ' in m else f'<a href=/>{m}</a>'}</li>" for m in MENU)
    story = "".join(f"<p>{f'<a href=/r>{s}</a>' if s.startswith('Read') else s}</p>" for s in STORY)
    return f"<html><body><ul>{menu}</ul><div>{story}</div></body></html>"


def test_the_cut_corrects_blocks_that_their_own_odds_get_wrong(monkeypatch):
    assert main_text.main_text(plain_page()).split("\n\n") == STORY
    monkeypatch.setattr(main_text, "TIE", 0.0)
    alone = main_text.main_text(plain_page()).split("\n\n")
    assert alone == [MENU[1], STORY[0], STORY[1], STORY[3]]


def test_odds_are_learnt_from_pages_with_an_article_element(spark):
    """In these pages, made up for the test, articles are lists and plain paragraphs are not part of them."""
    pages = [(i, f"<body><p>Paragraph {i} is about something else.</p><article><ul><li>Item {i} tells the news of today.</li>"
                 f"<li>Another item.</li></ul></article><p>The end of page {i} has more.</p></body>") for i in range(60)]
    odds = dict(zip(main_text.FEATURES, main_text.fit_odds(spark.createDataFrame(pages, "page_id long, html string"))))
    assert odds["item"] > 1 > -1 > odds["paragraph"]
    learnt = np.array(list(odds.values()))
    assert main_text.main_text("<ul><li>One item of news.</li></ul><div><p>Some other paragraph.</p></div>", learnt) == "One item of news."


def test_pages_without_labels_null_pages_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, plain_page(), None), (3, plain_page(), None)], "page_id long, html string, text string")
    assert np.array_equal(main_text.fit_odds(pages), main_text.PRIOR)
    found = main_text.extract_main_text(pages)
    assert found.columns == pages.columns
    assert sorted((r.page_id, r.text) for r in found.collect()) == [(1, ""), (2, ""), *[(3, "\n\n".join(STORY))] * 2]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("markup", ["<div>some words here ", "<b><p>words</i>", "<div><a href=x>t</b></p>"])
def test_a_megabyte_of_unclosed_tags_is_read_in_seconds(markup):
    started = time.process_time()
    main_text.main_text(markup * (1_000_000 // len(markup)))
    assert time.process_time() - started < 30
