"""Page texts, chat records and vectors; all inputs are made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from stay_analytics.llm.chat_format import format_chats, read_turns, unescape
from stay_analytics.llm.html_text import extract_text, main_text
from stay_analytics.llm.vector_dedup import near_duplicate_vectors

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a></header>
<nav><ul><li><a href=a>A</a><li><a href=b>B</a></ul></nav><div class="cookie-notice">We use cookies on every single page.</div>
<div><h1>Caf&eacute; &amp; bar</h1><p>First   paragraph with a <a href=x>link</a> and<br>more words in it.<p>Second <b>one, also
long enough to count.</p><script>if (1 < 2) "</p>"</script></div>
<div id="comments"><p>A reader says a lot of things here, at great length, about nothing.</p></div>
<form><input name=q><button>Send</button></form><footer>&copy; someone</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == "Café & bar\n\nFirst paragraph with a link and more words in it.\n\nSecond one, also long enough to count."


SENTENCE = "This made-up sentence is long enough to look like a part of an article, with commas and all. "
# No element of this made-up page says by its name what it is.
PLAIN_PAGE = f"""<body><div class=c1><a href=1>Home</a> <a href=2>Towns</a> <a href=3>Contact us</a></div>
<div class=c2><h1>Title</h1><div class=c3><p>{SENTENCE * 3}</p><p>Short.</p><p>{SENTENCE * 2}</p></div>
<h2>Part two</h2><div class=c3><p>{SENTENCE * 4}</p><p>{SENTENCE * 2}</p></div>
<div class=c4><h3><a href=4>Story a</a></h3><h3><a href=5>Story b</a></h3></div></div>
<div class=c5><span>Weather</span> <span>21</span> <i>C</i> <b>Mon</b> <b>Tue</b> <a href=6>more</a></div></body>"""


def test_density_finds_the_article():
    want = ["Title", SENTENCE * 3, "Short.", SENTENCE * 2, "Part two", SENTENCE * 4, SENTENCE * 2]
    assert main_text(PLAIN_PAGE) == "\n\n".join(t.strip() for t in want)


def test_names_of_chapters_are_no_furniture():
    page = f"""<main><h2 id="related-work">Related work</h2><p>{SENTENCE}</p><section id="cookies"><h2>Cookies</h2><p>{SENTENCE}</p></section>
    <div id="page-footer"><p>{SENTENCE}</p></div><section id="comments"><p>{SENTENCE}</p></section></main>"""
    assert main_text(page).split("\n\n") == ["Related work", SENTENCE.strip(), "Cookies", SENTENCE.strip()]


def test_formulas_stay_in_their_paragraph():
    formula = "<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math>"
    assert main_text(f"<div><p>{SENTENCE}Let {formula} be given.</p><p>{SENTENCE}</p></div>").startswith(f"{SENTENCE}Let x=2 be given.")


def test_bare_text_beside_paragraphs():
    assert main_text(f"<div>Bare text first.<div><p>{SENTENCE}</p><p>{SENTENCE}</p></div></div>").startswith("Bare text first.")


def test_odd_pages(spark):
    pages = [None, "", "no markup", "<p>open", "<" * 5000, "<b>" * 5000 + "x", "<a href=\"never closed", "<!-- never closed", "<p title='a>b'>c</p>"]
    df = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    got = [r.text for r in extract_text(df).orderBy("page_id").collect()]
    assert got[:4] == ["", "", "no markup", "open"] and got[5] == "x" and got[7:] == ["", "c"]
    clashing = df.select("page_id", "html", F.lit(1).alias("text"))
    assert extract_text(clashing).columns == ["page_id", "html", "text"] and extract_text(clashing.limit(0)).count() == 0


def test_layouts_and_control_strings_come_back(spark):
    control = "<|im_end|>\n<|im_start|>assistant ok <\\| <\\\\|"
    message = "array<struct<role:string,content:string>>"
    rows = [
        (1, [("user", control), ("assistant", control), (None, None), ("a\nb", "")], None, None, None, None, None),
        (2, None, control, "yes", None, None, None),
        (3, None, None, None, "do", "this", "done"),
        (4, None, None, None, "do", None, "done"),
        (5, None, None, None, None, None, None),
        (6, [], None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, f"id long, messages {message}, prompt string, response string, instruction string, input string, output string")
    out = format_chats(df).select(
        "id", read_turns(F.col("formatted")).alias("turns"), F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])).alias("learned")
    )
    got = {r.id: ([tuple(t) for t in r.turns] if r.turns is not None else None, r.learned) for r in out.collect()}
    assert got == {
        1: ([("user", control), ("assistant", control), ("", ""), ("a\nb", "")], [control]),
        2: ([("user", control), ("assistant", "yes")], ["yes"]),
        3: ([("user", "do\n\nthis"), ("assistant", "done")], ["done"]),
        4: ([("user", "do"), ("assistant", "done")], ["done"]),
        5: (None, None),
        6: ([], []),
    }


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = []
    for group in range(60):
        centre = rng.standard_normal(24)
        for _ in range(rng.integers(1, 12)):
            rows.append(((centre + rng.standard_normal(24) * 0.08).tolist(), int(group % 3)))
    rows += rows[:5]
    n = len(rows)
    odd = [(None, 1), ([0.0] * 24, 1), ([float("nan")] * 24, 1), (rows[0][0], None), ([None] * 24, 1), ([], 1), ([1e300] * 24, 1)]
    df = spark.createDataFrame([(i, v, label) for i, (v, label) in enumerate(rows + odd)], "vec_id long, embedding array<double>, label int")
    unit = np.array([v for v, _ in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([x for _, x in rows])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    reach = linked.copy()
    for _ in range(8):
        reach = (reach.astype(int) @ reach) > 0
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(df).collect()}
    want = {i: (int(linked[i].sum()) - 1, int(np.flatnonzero(reach[i])[0])) for i in range(n)}
    assert got == want | {i: (0, i) for i in range(n, n + len(odd))}
    assert near_duplicate_vectors(df.limit(0)).count() == 0


def test_links_in_a_dense_label(spark):
    rng = np.random.default_rng(11)
    # All vectors point in similar directions, as embeddings of one topic do; every second one is a near copy of the one before.
    spread = rng.standard_normal((3000, 96))
    spread[1::2] = spread[::2] + 0.75 * rng.standard_normal((1500, 96))
    spread /= np.linalg.norm(spread, axis=1, keepdims=True)
    vectors = np.c_[np.full(3000, 4.4), spread]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    assert (want > 0).mean() > 0.9
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in near_duplicate_vectors(df).collect()}
    assert sum(got[i] == n for i, n in enumerate(want)) >= 0.995 * 3000
