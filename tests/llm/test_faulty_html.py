"""Pages with faulty markup. All pages are made up."""

import time

import pytest

from courtside.llm.html_text import main_text

SENTENCE = "This is the text of the page that a reader has come for, and it is long enough to count as such."


@pytest.mark.parametrize("tag", ["<p title=it's>", '<p class="a"">', "<p data-x='>' id=b>", "<p a=b\"c>", '<p title = "a > b">', "<p '>"])
def test_stray_quotes_lose_no_text_and_leave_no_markup(tag):
    assert main_text(f"<body><article>{tag}{SENTENCE}</p><p>It's {SENTENCE}</p></article></body>") == f"{SENTENCE}\nIt's {SENTENCE}"


@pytest.mark.parametrize("piece", ["<a ", "<!x ", '<a b="', "<p>short", "<div>short</div>", "<a b='c\">"])
def test_time_grows_in_line_with_length(piece):
    def seconds(times):
        start = time.process_time()
        main_text(f"<article><p>{SENTENCE}</p>" + piece * times)
        return time.process_time() - start

    assert seconds(80_000) < 12 * max(seconds(20_000), 0.05)
