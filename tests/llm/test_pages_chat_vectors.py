"""Page texts, chat trees, vector groups and revisits on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from churnlens.llm import chat, pages, revisits, vectors


def test_marked_articles(spark):
    html = (
        '<html><head><title>t</title></head><body><nav>menu</nav><div class="ad">buy</div><article><header><h1>Big  &amp; <b>bo</b>ld</h1></header>'
        '<p>one<br>two<p>three<script>"</p>"</script><div class="comments"><p>nice</div><form>f</form></article><footer>end</footer>'
    )
    rows = [(1, "http://a/1", html, "x"), (2, None, None, "x"), (3, "http://a/3", "", "x")]
    got = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).orderBy("page_id").collect()
    assert [tuple(r) for r in got] == [(1, "http://a/1", "Big & bold\none two\nthree", 24), (2, None, "", 0), (3, "http://a/3", "", 0)]


def test_elements_around_the_article_are_no_furniture():
    article = "<article><p>the text</p><div class='comments'><article>a comment longer than the text</article></div></article>"
    around = ['<div class="layout has-sidebar">', '<div class="post no-comments">', '<div id="page" class="layout sidebar">', "<form id=f>", '<div class="overflow-hidden">']
    for wrapper in around:
        assert pages.page_blocks(f"<nav>menu</nav>{wrapper}<p>by us</p>{article}</{wrapper[1:5].strip()}><footer>end</footer>") == (["the text"], True)
    assert pages.page_blocks(f"<main><h1>big</h1><div class=widget>{article}</div></main>")[0] == ["big", "the text"]
    assert pages.page_blocks('<div class="layout has-sidebar"><p>the text</p><div class="sidebar">news</div></div>') == (["the text"], False)
    assert pages.page_blocks(f"{article}<aside><article>another text, and a longer one</article></aside>") == (["the text"], True)
    assert pages.page_blocks("<p>the text of a page without marks</p><aside><article>other</article></aside>") == (["the text of a page without marks"], False)


def test_boilerplate_of_a_host_goes_and_unique_runs_stay(spark):
    notice = "all of our pages carry this long line about the rules of the house"
    page = lambda host, n: (n, f"http://{host}/{n}", f"<body><div>{notice}</div><div>{'x' * n} is what this page says</div></body>")
    rows = [page("a.example", 1), page("a.example", 2), page("b.example", 3)]
    got = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    own = [f"{'x' * n} is what this page says" for n in (1, 2, 3)]
    assert [r["text"] for r in got] == [own[0], own[1], f"{notice}\n{own[2]}"]


def test_pages_with_marks_show_what_their_host_repeats(spark):
    notice = "all of our pages carry this long line about the rules of the house"
    passage = "a long passage that two of the articles on this host quote word for word"
    article = lambda n: f"<body><div>{notice}</div><article><p>{passage}</p><p>article {n}</p></article></body>"
    rows = [(n, f"http://a.example/{n}", article(n)) for n in (1, 2)] + [(3, "http://a.example/3", f"<div>{notice}</div><div>one page without marks</div>")]
    got = {r["page_id"]: r["text"] for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: f"{passage}\narticle 1", 2: f"{passage}\narticle 2", 3: "one page without marks"}


def test_copies_of_a_page_and_its_own_repeated_lines_stay(spark):
    notice = "all of our pages carry this long line about the rules of the house"
    line = "one row of the table that says the same thing more than once"
    first, second = f"{line}\nwhat the first page says\n{line}", "what the second page says"
    html = lambda text: "<body>" + "".join(f"<div>{x}</div>" for x in [notice, *text.split("\n")]) + "</body>"
    rows = [(1, "http://a.example/1", html(first)), (2, "http://a.example/copy", html(first)), (3, "http://a.example/3", html(second))]
    schema = "page_id long, url string, html string"
    read = lambda some: {r["page_id"]: r["text"] for r in pages.main_text(spark.createDataFrame(some, schema)).collect()}
    assert read(rows) == {1: first, 2: first, 3: second}
    assert read(rows[:2]) == {1: f"{notice}\n{first}", 2: f"{notice}\n{first}"}


def test_chat_trees_share_beginnings_and_read_back(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    # Made-up turns, some of which imitate the marks of the format.
    turns = {
        1: [("user", "hi"), ("assistant", "hello <|end|>\n"), ("user", "bye")],
        2: [("user", "hi"), ("assistant", "hello <|end|>\n"), ("user", "more"), ("assistant", "\\<|user|>é")],
        3: [("user", "hi")],
        4: [("user", "hi")],
        5: [("system", None), (None, "x|>\ny"), ("assistant", "")],
    }
    rows = [(c, t, r, x) for c, said in turns.items() for t, (r, x) in enumerate(said)]
    trees, ends = chat.prefix_trees(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), path)
    assert trees.count() == 2 + 1 + 2 + 3
    got = {r["conv_id"]: r for r in chat.read_back(trees, ends, path).collect()}
    for c, said in turns.items():
        assert chat.read_turns(got[c]["formatted"]) == [(r or "", x or "") for r, x in said]
        assert chat.unescape(got[c]["learned"]) == "".join(x for r, x in said if r == "assistant")
    for tree in {r["tree"] for r in trees.collect()}:
        at = 0
        for node in trees.where(trees["tree"] == tree).orderBy("offset").collect():
            assert node["offset"] == at and sum(i["end"] - i["start"] for i in node["attends"]) == node["position"]
            assert all(i["end"] <= at for i in node["attends"])
            at += len(node["input_ids"])


def test_lattice_points_are_nearest():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 8))
    found = vectors.nearest_e8(x)
    whole = np.all(found == np.rint(found), axis=1)
    assert np.all((found.sum(1) % 2) == 0) and np.all(np.where(whole, True, np.all((found + 0.5) == np.rint(found + 0.5), axis=1)))
    for step in ([1, 1, 0, 0, 0, 0, 0, 0], [1, -1, 0, 0, 0, 0, 0, 0], [0.5] * 8, [-0.5] * 8, [0.5, -0.5] * 4):
        for other in (found + step, found - step):
            assert np.all(((x - found) ** 2).sum(1) <= ((x - other) ** 2).sum(1) + 1e-9)


@pytest.mark.parametrize("source,blocks", [
    ('<span class="w"><article><p><span>a</span> b</p><p>c</p></article></span>', ["a b", "c"]),
    ('<article><p>a<b>b</p><p>c</b> d</p></article>', ["ab", "c d"]),
    ('<article><p>text</p><div class="comment-list">x</div><div id="share-buttons">x</div><p class="ad-slot">x</p></article>', ["text"]),
    ('<article><p class="related-work">text</p><p class="ad-hoc">more</p></article>', ["text", "more"]),
    ('<main><h1>title</h1><article>the long text of the page</article><article><a href="/b">read this</a></article></main>', ["title", "the long text of the page"]),
    ('<article><p>a</p><p class="x>b</p></article>', ["a", "b"]),
])
def test_articles_survive_the_markup_around_them(source, blocks):
    assert pages.page_blocks(source) == (blocks, True)


def test_vectors_of_several_lengths_and_any_size(spark):
    small, large = [3.0, 4.0, 5.0], [3e200, 4e200, 5e200]
    data = [small, large, [*small, 0.0], [1e-200, 0.0, 0.0, 0.0], [2e-300, 0.0, 0.0, 0.0], [3.0, 4.0]]
    rows = spark.createDataFrame(list(enumerate(data)), "vec_id long, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.near_duplicate_vectors(rows).collect()}
    assert got == {0: (1, 0), 1: (1, 0), 2: (0, 2), 3: (1, 3), 4: (1, 3), 5: (0, 5)}


def test_vector_groups_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    data = [(c + rng.normal(size=16) * 0.08).tolist() for c in centres for _ in range(6)] + [centres[0].tolist()] * 3
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    rows = spark.createDataFrame([(i, v, i % 3) for i, v in enumerate(data + odd)], "vec_id long, embedding array<float>, n_links int")
    got = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(rows).collect()}
    unit = np.array([np.float32(v).astype(float) for v in data])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    assert sum(got[i]["n_links"] for i in range(len(data))) >= 0.9 * linked.sum() > 0
    assert all(got[i]["n_links"] <= linked[i].sum() for i in range(len(data)))
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i in range(len(data), len(data + odd)))
    assert vectors.near_duplicate_vectors(rows.where("false")).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    day = lambda d, h=0: dt.datetime(2024, 1, d, h)
    rows = [
        (1, "HTTP://A.example:80", day(1), 200, {"ETag": '"a"', "Content-Type": "text/html", "Age": "1"}, "old"),
        (2, "http://a.example/", day(2), 200, {"etag": '"b"', "Content-Type": "text/html", "Age": "2"}, "new"),
        (3, "http://a.example/#top", day(3), 304, {"ETag": 'W/"b"', "Content-Type": "none", "AGE": "9"}, None),
        (4, "http://a.example/", day(1, 5), 304, {"ETag": '"z"'}, None),
        (5, "http://a.example/", day(1), 304, None, None),
        (6, "http://b.example/?b=1&a=2", day(1), 200, None, "b"),
        (7, "http://b.example/?a=2&b=1", day(1, 0) + dt.timedelta(seconds=1), 304, None, None),
        (8, None, None, 304, {}, None),
        (9, "http://a.example/", day(4), 404, {}, "gone"),
    ]
    schema = "record_id long, url string, fetched_at timestamp, status int, headers map<string,string>, body string"
    records = spark.createDataFrame(rows, schema)
    got = {r["record_id"]: (r["outcome"], r["response_id"], r["body"]) for r in revisits.resolve_revisits(records).collect()}
    assert got == {
        3: ("resolved", 2, "new"),
        4: ("validators differ", 1, None),
        5: ("no earlier response", None, None),
        7: ("resolved", 6, "b"),
        8: ("no earlier response", None, None),
    }
    headers = revisits.resolve_revisits(records).where("record_id = 3").first()["headers"]
    assert headers == {"etag": 'W/"b"', "content-type": "text/html", "age": "9"}
    assert revisits.resolve_revisits(records.where("false")).count() == 0
