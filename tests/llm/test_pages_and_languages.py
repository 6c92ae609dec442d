import random

from pyspark.sql import functions as F

from taskspan.llm import language_id
from taskspan.llm.graph import components
from taskspan.llm.html_extraction import leaf_blocks


def test_a_paragraph_ends_where_a_block_begins():
    blocks = list(leaf_blocks("<article><p>One.<div class='comments'><p>Nice one!</p></div><p>Two.<ul><li>Three</ul></article>"))
    assert [block.text for block in blocks] == ["One.", "Nice one!", "Two.", "Three"]
    assert blocks[1].ancestors == ("article", "div comments", "p") and blocks[3].ancestors == ("article", "ul", "li")


def test_quotes_count_only_at_the_start_of_a_value():
    page = "<p>One<p><img alt=it's>Two</p><p title=\"a > b\" id='c>' x = \"d>\">Three</p><p>it's</p><p class=\"open>Four</p>"
    assert [block.text for block in leaf_blocks(page)] == ["One", "Two", "Three", "it's", "Four"]


def test_unclosed_and_very_long_pages():
    assert [block.text for block in leaf_blocks("<div><b>a" + "<div>" * 300 + "b &amp; c<!-- never closed")] == ["a", "b & c"]
    long = "<p>" + "word " * 100_000
    assert len(next(leaf_blocks(long)).text) == 499_999 and list(leaf_blocks("")) == []


def test_hundreds_of_languages_are_told_apart(spark):
    """Languages made up for the test: each has syllables of its own."""
    random.seed(6)
    rows = []
    for number in range(250):
        syllables = ["".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(12)]
        rows += [(f"l{number:03}", " ".join("".join(random.choices(syllables, k=2)) for _ in range(40))) for _ in range(8)]
    table = spark.createDataFrame([(at, *row) for at, row in enumerate(rows)], "doc_id long, lang string, text string")
    models = language_id.fit(table.where("doc_id % 8 <> 0"))
    found = language_id.identify(table.where("doc_id % 8 = 0"), models).join(table, "doc_id")
    assert len(models.languages) == 250 and found.where("language = lang").count() >= 245


def test_one_language_and_a_very_long_text(spark):
    table = spark.createDataFrame([(1, "en", "some words here"), (2, "en", "more words " * 50_000), (3, None, "x")], "doc_id long, lang string, text string")
    assert {row["language"] for row in language_id.identify(table, language_id.fit(table)).collect()} == {"en"}


def test_components_of_chains_stars_and_loops(spark):
    random.seed(8)
    links = [(at, at + 1) for at in range(200)] + [(1000, 1000 + at) for at in range(1, 150)] + [(5000, 5000), (6000, 6001), (6001, 6002), (6002, 6000)]
    links += [(random.randrange(7000, 7400), random.randrange(7000, 7400)) for _ in range(250)]
    group = {node: node for link in links for node in link}

    def top(node):
        while group[node] != node:
            node = group[node]
        return node

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        group[b] = a
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long").orderBy(F.rand(1))).collect()))
    linked = {node for a, b in links if a != b for node in (a, b)}
    assert found == {node: top(node) for node in linked}


