"""Pages that browsers forgive; all of them are made up."""

import time

import pytest

from tallyhook.llm.page_blocks import page_blocks


def texts(html):
    return [text for _, text, _ in page_blocks(html)]


@pytest.mark.parametrize("html,want", [
    ('<h1>A</h1><svg class="i"/><p>B</p><p>C</p>', ["A", "B", "C"]),
    ("<h1>A</h1><svg><text>no</text></svg><p>B</p>", ["A", "B"]),
    ("<video-card><p>A</p></video-card><p>B</p>", ["A", "B"]),
    ("<script>no</script ><p>A<script src=x>no", ["A"]),
    ('<p>A</p><div title="a > b">B</div>', ["A", "B"]),
    ('<p>A</p><div title="cut>B</div><p>C', ["A", "B", "C"]),
    ("<p>A</p><div <p>B</p>", ["A", "B"]),
    ("<p>1 < 2 & 3 > 2</p>", ["1 < 2 & 3 > 2"]),
    ("<p>A</p><div class=" + "x" * 8000, ["A"]),
])
def test_keeps_text_around_odd_tags(html, want):
    assert texts(html) == want


@pytest.mark.parametrize("part", ["<a", "<a \"", "<a '\"", '"<a" ', "<a b=", "<!", "<svg ", "<svg/", "< ", "<!--"])
def test_reads_a_long_broken_page_in_time(part):
    start = time.perf_counter()
    page_blocks(part * (1_000_000 // len(part)))
    assert time.perf_counter() - start < 20
