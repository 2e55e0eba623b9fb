"""Language, toxicity and main-text extraction on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokehouse.llm import language, toxicity
from spokehouse.llm.main_text import Block, content_labels, main_text, extract_main_text


def _words(letters: str, n: int, seed: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice(letters) for _ in range(r.randint(2, 6))) for _ in range(n))


def test_languages(spark, odd_docs, no_docs):
    letters = {"xx": "abcdeeee", "yy": "uvwxyyyy", "zz": "lmnoabuv"}
    rows = [(i, _words(letters[k], 3 + i % 40, i), k) for i, k in enumerate(["xx", "yy", "zz"] * 40)]
    docs = spark.createDataFrame([*rows, (900, None, "xx"), (901, "12 !", "yy"), (902, "abc", None)],
                                 "doc_id bigint, text string, lang string")
    profiles = language.learn_profiles(docs.where(F.col("doc_id") % 4 > 0))
    found = {r["doc_id"]: r for r in language.predict_language(docs, profiles).collect()}
    held_out = [i for i, *_ in rows if i % 4 == 0]
    assert sum(found[i]["lang_pred"] == found[i]["lang"] for i in held_out) >= 0.95 * len(held_out)
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und" and found[902]["lang_pred"] == "xx"
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert language.predict_language(odd_docs, profiles).count() == odd_docs.count()
    nothing = language.learn_profiles(no_docs)
    assert {r["lang_pred"] for r in language.predict_language(odd_docs, nothing).collect()} == {"und"}


def test_texts_in_a_script_without_profile_go(spark):
    from corpus_pipeline import drop_unidentified
    rows = [(i, "the weather was fine and the people of the town went out", "en") for i in range(5)]
    mixed = "Сегодня мы с друзьями долго гуляли по старому городу и говорили о Windows и о погоде"
    foreign = [(10, "Сегодня хорошая погода", None), (11, "今日は天気がいい", None), (12, mixed, None)]
    docs = spark.createDataFrame([*rows, (9, "the fine town", None), *foreign], "doc_id bigint, text string, lang string")
    assert {r["doc_id"] for r in drop_unidentified(spark, docs, "").collect()} == {0, 1, 2, 3, 4, 9}


def _plain_prediction(text: str, lists: dict[str, list[int]], size: int) -> tuple[str, float]:
    """The language with the least sum of places that n-grams are off, one by one."""
    own = language.ranked(language.ngrams(text), size).tolist()
    off = {name: sum(abs(i - grams.index(g)) if g in grams else size for i, g in enumerate(own))
           for name, grams in lists.items()}
    best = min(sorted(off), key=off.get)
    return best, 1 - off[best] / (size * len(own))


def test_every_text_with_a_letter_gets_a_learned_language():
    texts = {"en": "the weather was fine and the people went out", "de": "das wetter war schön und die leute gingen aus",
             "fr": "le temps était beau et les gens sont sortis"}
    lists = {name: language.ranked(language.ngrams(text), 60) for name, text in texts.items()}
    profiles = language.Profiles.of(lists, 60)
    plain = {name: grams.tolist() for name, grams in lists.items()}
    for text in [*texts.values(), "the leute", "Сегодня хорошая погода", "今日は天気がいい", "Ω", "Żółć", "a", "et les people"]:
        name, lead, fit = profiles.predict(text)
        want, distance = _plain_prediction(text, plain, 60)
        assert name == want and fit == pytest.approx(distance) and 0 <= lead <= 1
    many = {f"l{i:04}": np.array([i, 5_000 + i % 7]) for i in range(2_000)}
    assert len(language.Profiles.of(many, 2).languages) == 2_000


def test_rank_order_distance_prefers_the_same_order():
    lists = {"a": language.ranked(language.ngrams("aaa bb c"), 50), "b": language.ranked(language.ngrams("ccc bb a"), 50)}
    assert language.Profiles.of(lists, 50).predict("aaa bb c")[0] == "a"


def test_toxicity_generalises_to_misspellings(spark, odd_docs, no_docs):
    bad = ["grumblefix", "snortwaddle", "blatherskite"]  # invented insults
    def text(i: int, words: list[str]) -> str:
        return " ".join([_words("abcdefghij", 20, i), *(words[(i + k) % len(words)] for k in range(2 * (i % 4 == 0)))])
    docs = spark.createDataFrame([(i, text(i, bad)) for i in range(400)], "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    odd = spark.createDataFrame([(None, 1), (5, None), (9_999, 1)], "doc_id bigint, toxic int")
    model = toxicity.train_toxicity(docs, labels.unionByName(odd))
    misspelt = ["grumblefixx", "snortwadddle", "blathersskite"]
    new = spark.createDataFrame([(i, text(i, misspelt)) for i in range(1_000, 1_100)], "doc_id bigint, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(new, model).collect()}
    assert sum((s >= 0.3) == (i % 4 == 0) for i, s in scores.items()) >= 90
    assert all(0 <= r["score"] <= 1 for r in toxicity.score_toxicity(odd_docs, model).collect())
    assert toxicity.train_toxicity(no_docs, labels).score("any", {}) < 0.3


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<div id="cookie-notice">We use cookies</div><nav><a href=/>Home</a></nav><main><article><header><h1>Title &amp; more</h1></header>
<p>One<br>two <a href=x>three</a>   four.<p><b>Five <i>six</i></b><div class=ad>Buy!</div><ul><li>x<li>y</ul>
<form><label>Name</label></form><script>var a = "</p>";</script>
<section class="comments"><p>A long comment of a reader that goes on and on</p></section></article></main>
<aside>Elsewhere</aside><footer>&copy;</footer></body></html>"""


def test_main_text(spark):
    assert main_text(PAGE) == "Title & more\n\nOne two three four.\n\nFive six\n\nx\n\ny"
    assert main_text(None) == main_text("") == main_text("<p></p>") == ""
    prose = "This paragraph says a lot about things and goes on for quite a while, as articles do."
    unmarked = f"<body><div><a>Home</a> <a>News</a></div><div><h2>Head</h2><p>{prose}</p></div><div><a>Terms</a></div></body>"
    assert main_text(unmarked) == f"Head\n\n{prose}"
    pages = spark.createDataFrame([(1, "u", PAGE), (1, "u", PAGE), (2, None, None)], "page_id long, url string, html string")
    assert [len(r["text"]) > 0 for r in extract_main_text(pages).orderBy("page_id").collect()] == [True, True, False]


def test_main_text_where_names_mislead():
    prose = "This paragraph says a lot about things and goes on for quite a while, as articles do."
    menu, end = "<nav><a href=/>Home</a></nav>", "<footer>All rights reserved</footer>"
    titled = f'{menu}<h1 class="post-title">Head</h1><div><p>{prose}</p><p>{prose}</p></div>{end}'
    assert main_text(titled) == f"Head\n\n{prose}\n\n{prose}"
    article = f"<article><h1>Head</h1><p>{prose}</p></article>"
    for names in ("site-content has-sidebar", "has-sidebar", "content sidebar"):
        beside = '<div class="sidebar"><p>Other news of the day</p></div>'
        assert main_text(f'{menu}<div class="{names}">{article}{beside}</div>{end}') == f"Head\n\n{prose}"
    discussed = f'{article}<div class="comments"><div class="comment-body"><p>{prose * 5}</p></div></div>'
    assert main_text(f"{menu}{discussed}{end}") == f"Head\n\n{prose}"
    assert main_text(f"{article}<p hidden>{prose} Hidden.</p>") == f"Head\n\n{prose}"


def test_articles_keep_links_and_titled_sections():
    prose = "This paragraph says a lot about things and goes on for quite a while, as articles do."
    inside = [("<ul><li><a href=x>First source</a></li></ul>", "First source"),
              ("<table><tr><td><a href=x>Cell</a></td></tr></table>", "Cell"),
              ('<h2 id="discussion">Discussion</h2>', "Discussion"), ('<h2 id="related-work">Related work</h2>', "Related work"),
              (f'<section id="discussion"><h2>Discussion</h2><p>{prose}</p></section>', f"Discussion\n\n{prose}"),
              (f'<section id="comments"><p>{prose}</p></section>', None)]
    for html, text in inside:
        want = "\n\n".join(t for t in (prose, text, prose) if t)
        assert main_text(f"<nav><a href=/>Home</a></nav><article><p>{prose}</p>{html}<p>{prose}</p></article>") == want
    for html in ("<ul><li>Short item</li></ul>", "<div>Short item</div>"):
        assert main_text(f"<div><p>{prose}</p>{html}<p>{prose}</p></div>") == f"{prose}\n\nShort item\n\n{prose}"


def test_minimum_cut_matches_brute_force():
    from itertools import product

    from spokehouse.llm import main_text as m
    r = random.Random(4)
    for _ in range(20):
        found = [Block("w" * r.randint(1, 300), 0, r.randint(0, 2), r.choice(["p", "div"]), False, False) for _ in range(8)]
        for b in found:
            b.linked = r.randint(0, len(b.text))

        def cost(labels: tuple[bool, ...]) -> float:
            total = sum(m.costs(b)[keep] for b, keep in zip(found, labels, strict=True))
            last: dict[int, bool] = {}
            for i, (b, keep) in enumerate(zip(found, labels, strict=True)):
                total += m._NEIGHBOURS * (i > 0 and labels[i - 1] != keep)
                total += m._SAME_ELEMENT * (b.element in last and last[b.element] != keep)
                last[b.element] = keep
            return total
        assert abs(cost(tuple(content_labels(found))) - min(map(cost, product((False, True), repeat=8)))) < 1e-6
