"""Damaged markup, made up for the test, does not end the extraction."""

import pytest

from larder.llm.html_extraction import PageTree


@pytest.mark.parametrize("damage", ["<![foo[bar]]>", "<![ x>", "<![CDATA[x]]>", "<![if !IE]>", "<![endif]>"])
def test_text_around_an_odd_section_is_read(damage):
    page = PageTree(f"<p>before</p>{damage}<p>after</p>")
    assert [text for _, _, text in page.runs] == ["before", "after"]


def test_an_open_section_at_the_end():
    assert PageTree("<p>before</p><![foo").runs[0][2] == "before"
