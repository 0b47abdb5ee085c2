"""Test the CRF against brute-force enumeration, and extraction on synthetic and corpus pages."""

import html
import random
import re
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.helpers import random_words, with_conflicting_columns
from tonewatch.llm import crf, html_extraction, queries
from tonewatch.llm.html_blocks import extract_leaf_blocks

PROSE = "A sentence that is long enough to be taken for the running text of an article, twice over."

LAYOUTS = {
    None: "",
    "": "",
    "<nav><a href=/>Home</a></nav><script>var p = '<p>no</p>'</script><!-- <p>no</p> -->": "",
    f"<header><h1>Site</h1></header><div class='cookie-notice'><p>{PROSE}</div><main><article>"
    f"<header><h1>Fish &amp;\n chips</h1></header><p>One<br>two&nbsp;<b>th</b>ree<aside><p>{PROSE}"
    "</aside><ul><li>salt<li><a href=/>vinegar</a></ul><table><tr><td>1<td>2</table>"
    f"<p hidden>no<form><p>{PROSE}</form></article><section id=comments><article><p>{PROSE}"
    "</article></section></main><footer>Imprint": (
        "Fish & chips\n\nOne two three\n\nsalt\n\nvinegar\n\n1\n\n2"
    ),
    f"<div class='page has-sidebar'><div id=topMenu>News</div><div class=post-body><div>{PROSE}"
    f"</div><div class=ad-slot>{PROSE}</div>Bye.</div><div class=sidebar><p>{PROSE}": (
        f"{PROSE}\n\nBye."
    ),
    f"<ul><li><a>Home</a><li><a>Shop</a></ul><div><p>{PROSE}<p>Yes.<p>{PROSE}</div><div>© Us": (
        f"{PROSE}\n\nYes.\n\n{PROSE}"
    ),
    f"<div class=a1><p>{PROSE}</div><div class=a2><h2>Title</h2><p>{PROSE}<ul><li>one</ul>"
    f"<p>{PROSE}</div><div class=a3><div><b>Ann</b><p>{PROSE}</div><div><b>Bo</b><p>{PROSE}": (
        f"Title\n\n{PROSE}\n\none\n\n{PROSE}"
    ),
    f"<table><tr><td><a>Home</a><td>{PROSE}<br><br>{PROSE}<tr><td>Call us today.</table>": (
        f"{PROSE}\n\n{PROSE}"
    ),
    f"<div><a>Home</a></div><div><div>{PROSE}</div><div>{PROSE}</div><div>{PROSE}</div></div>Hi": (
        f"{PROSE}\n\n{PROSE}\n\n{PROSE}"
    ),
    "<article>" + "<div>" * 20_000 + "deep</i></span>": "deep",
    "<article>" + "<p>again" * 20_000: "\n\n".join(["again"] * 20_000),
    "<ARTICLE><P title='a>b'>1 < 2<svg/> holds" + "<a x" * 100_000: "1 < 2 holds",
    "<article>&#" + "9" * 5_000 + "; &#x41; <![odd <": "\ufffd A",
}


def test_viterbi_and_forward_backward_match_enumeration():
    rng = np.random.default_rng(7)
    for length in range(1, 7):
        scores, transitions = rng.normal(size=8), rng.normal(size=(2, 2))
        labellings = np.array(list(product((0, 1), repeat=length)))
        transition_scores = [
            sum(transitions[step] for step in pairwise(labels)) for labels in labellings
        ]
        probs = np.exp(labellings @ scores[:length] + transition_scores)
        probs /= probs.sum()
        model = crf.ChainModel(scores.tolist(), transitions.tolist())
        assert (
            model.decode([[n] for n in range(length)])
            == labellings[probs.argmax()].tolist()
        )
        mask = (np.arange(8) < length)[:, None]
        marginals, transition_counts = crf.forward_backward(
            scores[:, None], mask, transitions
        )
        assert marginals[:length, 0] == pytest.approx(probs @ labellings)
        positive_pair_counts = (labellings[:, 1:] * labellings[:, :-1]).sum(axis=1)
        assert transition_counts[1, 1] == pytest.approx(probs @ positive_pair_counts)


def test_extracts_article_blocks_from_corpus_pages(spark, corpus_dir):
    extracted = queries.page_texts(spark, corpus_dir).drop("url")
    for row in extracted.join(
        queries.read(spark, corpus_dir, "pages"), "page_id"
    ).collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", part) for part in re.split("</?p>|</?h1>", article)
        )
        expected = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        assert (row.text, row.n_chars) == (expected, len(expected))


def test_model_without_prior_extracts_held_out_pages(spark, corpus_dir):
    pages = queries.read(spark, corpus_dir, "pages")
    model = html_extraction.fit(pages.filter("page_id % 2 = 0"), prior_strength=0)
    held_out = pages.filter("page_id % 2 = 1").join(
        queries.page_texts(spark, corpus_dir), "page_id"
    )
    rows = held_out.select("text", html_extraction.main_text(model)).collect()
    assert rows and all(expected == actual for expected, actual in rows)


def test_extracts_main_text_from_unseen_layouts(spark, corpus_dir):
    model = html_extraction.fit(queries.read(spark, corpus_dir, "pages"))
    pages = with_conflicting_columns(spark.createDataFrame(zip(LAYOUTS), "html string"))
    actual = [
        row[0] for row in pages.select(html_extraction.main_text(model)).collect()
    ]
    assert actual == list(LAYOUTS.values())


def test_labelled_pages_override_the_prior(spark):
    def make_page(page_id):
        rng = random.Random(page_id)
        lines = [
            " ".join(random_words(rng.random(), 3)) for _ in range(rng.randint(2, 6))
        ]
        cells = "".join(f"<tr><td>{line}" for line in lines)
        return (
            page_id,
            f"<p>{PROSE}<table>{cells}</table><p>{PROSE}",
            "\n\n".join(lines),
        )

    schema = "page_id bigint, html string, gold string"
    train_rows = [
        *map(make_page, range(40)),
        make_page(0),
        (None, None, None),
        (50, "<p>unlabelled", None),
    ]
    held_out = spark.createDataFrame(map(make_page, range(100, 120)), schema)
    trained_model = html_extraction.fit(
        spark.createDataFrame(train_rows, schema), main_text_column="gold"
    )
    prior_model = html_extraction.fit(held_out.limit(0))
    assert (
        held_out.filter(
            html_extraction.main_text(trained_model) == held_out.gold
        ).count()
        == 20
    )
    assert (
        held_out.filter(html_extraction.main_text(prior_model) == held_out.gold).count()
        == 0
    )


def test_blocks_record_ancestors_and_link_density():
    [block] = extract_leaf_blocks("<section><ul><li>ab<a href=/>cd</a>")
    assert (block.link_share, block.place.block_tag) == (0.5, "li")
    assert block.place.ancestors == {"body", "section", "ul"}
