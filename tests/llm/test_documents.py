"""Quality scores, rules, near-duplicates, pages and languages on small made-up rows."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter

import numpy as np

from tidemark.llm import embedding_join, jaccard_join, language_id, links, page_text, quality_classifier, quality_rules
from tidemark.llm.storage import stored

DOCUMENT = "doc_id long, text string, lang string, n_words string"


def prose(rnd: random.Random, n: int) -> str:
    words = ["the", "of", "and", "to", "in", *("".join(rnd.choices("abcdefgh", k=6)) for _ in range(n))]
    return " ".join(rnd.choices(words, k=n)) + "."


def test_classifier_learns_form_and_scores_odd_rows(spark):
    rnd = random.Random(1)
    rows = [(i, prose(rnd, 80) if i % 3 else prose(rnd, 80).replace(" ", "$$$ "), "en", "x") for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, "", "en", None)], DOCUMENT)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(901, None)], "doc_id long, quality int")
    scored = {r.doc_id: r.quality_score for r in quality_classifier.score(docs, quality_classifier.train(docs, labels)).collect()}
    assert all((scored[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300))
    assert scored[900] == scored[901] and 0 <= scored[900] <= 1
    unlearned = quality_classifier.train(docs, labels.limit(0))
    assert {r.quality_score for r in quality_classifier.score(docs, unlearned).collect()} == {0.5}


def test_rule_counts_equal_plain_counting(spark):
    rnd = random.Random(2)
    texts = [None, "", "  \n\t", "a b c a b c d", "a a a a a", "x\ny\nx\n \n", "Ünï #1 $2 |%", "tick tock " * 4000]
    texts += [" ".join(rnd.choices(["a", "b", "c,", "D#", "e\n"], k=rnd.randint(0, 80))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "en", "x") for i, t in enumerate(texts)], DOCUMENT)
    common = quality_rules.common_words(docs)
    measured = quality_rules.measure(docs, common)
    judged = quality_rules.judge(measured, quality_rules.language_references(measured, common)).collect()
    assert len(judged) == len(texts)
    for r in judged:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = list(zip(words, words[1:], words[2:]))
        times, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            if times[w] > 1:
                covered |= {i, i + 1, i + 2}
        lines = [x for x in (r.text or "").split("\n") if x.strip(" \t\r\x0b\x0c")]
        expected = (len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", r.text or "")), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r.kept and r.base_failed)


def test_copies_do_not_move_the_usual_shares(spark):
    rnd = random.Random(6)
    own = [(i, prose(rnd, 80), "en", "x") for i in range(30)]
    # Made-up shouting, once copied and once with a few words changed.
    shout = prose(rnd, 200).upper().split()
    near = [" ".join(f"NEW{i}" if rnd.random() < 0.02 else w for w in shout) for i in range(60)]
    copies = [(100 + i, text, "en", "x") for i, text in enumerate([" ".join(shout)] * 60 + near)]
    docs = spark.createDataFrame(own + copies, DOCUMENT)
    common = quality_rules.common_words(docs)
    assert {"the", "of", "and", "to", "in"} <= set(common["en"])
    measured = stored(quality_rules.measure(docs, common), "measured")
    references = quality_rules.language_references(measured, common)
    assert references["en"]["q_classes"][0] < 0.1
    kept = {r.doc_id for r in quality_rules.judge(measured, references).where("kept").collect()}
    assert kept == set(range(30))


def test_every_language_with_documents_has_a_reference(spark):
    rnd = random.Random(8)
    little = {"en": "the of and to in is", "it": "di che il la un per", "xx": "qa qe qi qo qu qy"}

    def text(lang, n=200):
        rare = ["".join(rnd.choices("abcdefgh", k=6)) for _ in range(n)]
        return " ".join(rnd.choice(little[lang].split()) if rnd.random() < 0.4 else w for w in rare)

    rows = [(i, text(lang), lang, "x") for i, lang in enumerate(["en"] * 200 + ["it"] * 30 + ["xx"] * 5)]
    # Made-up word lists without any common word.
    rows += [(900 + i, " ".join("".join(rnd.choices("abcdefgh", k=6)) for _ in range(300)), lang, "x") for i, lang in enumerate(["en", "it", None])]
    docs = spark.createDataFrame(rows, DOCUMENT)
    common = quality_rules.common_words(docs)
    assert set(common) == {"en", "it"} and all(set(little[x].split()) <= set(common[x]) for x in common)
    measured = stored(quality_rules.measure(docs, common), "measured")
    references = quality_rules.language_references(measured, common)
    judged = {r.doc_id: r for r in quality_rules.judge(measured, references).collect()}
    assert {i for i, r in judged.items() if r.kept} == set(range(235))

    def distance(p, q):
        return math.sqrt(sum(x * math.log2(2 * x / (x + y)) for a in (p, q) for x, y in zip(a, q if a is p else p) if x > 0) / 2)

    vocabulary = sorted({w for words in common.values() for w in words})
    for doc_id, words in [(r[0], r[1].split()) for r in rows[::10]]:
        shares = [words.count(w) / len(words) for w in vocabulary]
        shares.append(1 - sum(shares))
        nearest = min(distance(shares, usual["q_common"]) for usual in references.values())
        assert abs(judged[doc_id].word_distance - nearest) < 1e-6
    empty = docs.limit(0)
    assert quality_rules.common_words(empty) == {} and quality_rules.judge(quality_rules.measure(empty, {}), {}).collect() == []


def test_jaccard_join_equals_brute_force(spark):
    rnd = random.Random(3)
    texts = [None, "", "two words", "two words", "two word"]
    for size in (1, 2, 30, 700):
        base = prose(rnd, 60).split()
        for _ in range(size):
            words = list(base)
            for _ in range(rnd.randint(0, 2)):
                words[rnd.randrange(len(words))] = f"new{rnd.random()}"
            texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, "en", "x") for i, t in enumerate(texts)], DOCUMENT)
    found = {r.doc_id: r for r in jaccard_join.near_duplicates(docs).collect()}
    sets = [set(jaccard_join.shingles(t or "").tolist()) for t in texts]
    for i, own in enumerate(sets):
        links = [j for j, other in enumerate(sets) if i != j and own and len(own & other) >= 0.8 * len(own | other) - 1e-9]
        assert found[i].n_links == len(links)
        assert all(found[j].class_id == found[i].class_id for j in links)
        assert found[i].class_id <= i
    assert jaccard_join.near_duplicates(docs.limit(0)).collect() == []


def test_pairs_in_groups_that_stay_large_are_found(spark, monkeypatch):
    monkeypatch.setattr(links, "BLOCK", 5)  # so that small groups are dealt into blocks
    monkeypatch.setattr(jaccard_join, "RUNS", 1)  # so that each pair has one chance to meet
    # The least hash of 42 of these 48 texts is that of one shared shingle.
    shared = " ".join(f"both{i}" for i in range(90))
    rows = []
    for pair in range(24):
        own = " ".join(f"own{pair}x{i}" for i in range(110))
        rows += [(2 * pair, f"{shared} {own} first"), (2 * pair + 1, f"{shared} {own} second")]
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in found) == [(i, i - i % 2, 1) for i in range(48)]


def test_embedding_join_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    groups = [rng.standard_normal(16) + 0.15 * rng.standard_normal((n, 16)) for n in (1, 2, 40, 600)]
    vectors = [v.astype(np.float32).tolist() for g in groups for v in g]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0] * 3, [None] + [1.0] * 15]
    rows = [(i, v, "x") for i, v in enumerate(vectors + [vectors[0]] + odd)]
    found = {r.vec_id: r for r in embedding_join.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, kept string")).collect()}
    x = np.array(vectors + [vectors[0]], dtype=np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.9).sum(axis=1) - 1
    assert sum(found[i].n_links for i in range(len(x))) >= 0.98 * links.sum()
    assert all(found[i].n_links <= links[i] for i in range(len(x)))
    assert all(found[i].n_links == 0 and found[i].kept for i in range(len(x), len(rows)))


def test_pairs_inside_a_large_loose_topic_are_found(spark, monkeypatch):
    monkeypatch.setattr(links, "BLOCK", 10)  # so that small buckets are dealt into blocks
    rng = np.random.default_rng(7)

    def unit(x):
        return x / np.linalg.norm(x, axis=-1, keepdims=True)

    own = unit(rng.standard_normal((200, 256)))
    twins = unit(own + 0.8 * unit(rng.standard_normal((200, 256))))
    x = unit(np.sqrt(3) * unit(rng.standard_normal(256)) + np.concatenate([own, twins])).astype(np.float32)
    alike = x.astype(float) @ x.T.astype(float) >= 0.9
    assert alike.sum() == 800  # each vector with itself and its twin
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    found = embedding_join.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sum(r.n_links for r in found) >= 0.98 * 400


# Made-up page with a notice that only counting can tell from the text around it.
PAGE = """<html lang="en"><head><title>t</title></head><body><header>Site</header><nav><ul><li>Menu</ul></nav>
<div class="x1">Site notice of today</div><article><header><h1>Title &amp; more</h1></header><p><b>One</b>
 two<br>three<p>Refrain</p><script>var a = "<p>";</script></article>
<div id="comments"><p>Reader says</p></div><form>Send</form><footer>&copy;</footer>"""


def test_page_text_keeps_the_article_only(spark):
    pages = [(i, f"http://site.example/{i}", PAGE.replace("Title", f"Title {i}").replace("One", f"One{i} " + "long " * 20), "x") for i in range(8)]
    pages += [(50, None, None, "x"), (51, "no url", "", "x"), (52, "http://a.example", "plain text", "x")]
    rows = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string, text string")).collect()}
    assert rows[3] == "Title 3 & more\nOne3 " + "long " * 20 + "two three\nRefrain"
    assert (rows[50], rows[51], rows[52]) == ("", "", "plain text")


def test_recurring_subtrees_go_where_no_article_is_marked(spark):
    page = "<body><div class='x1'>Notice of the site</div><div><p>Own text {} " + "word " * 20 + "</p></div></body>"
    pages = [(i, "http://site.example/", page.format(i)) for i in range(6)] + [(9, "http://other.example/", page.format(9))]
    rows = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert "Notice" not in rows[0] and rows[0].startswith("Own text 0") and "Notice" in rows[9]


def test_articles_on_several_pages_keep_their_sections(spark):
    # Made-up print views: one article in three sections, each time with another menu.
    sections = "".join(f"<section><ul><li>Part {i} " + "word " * 20 + "</ul></section>" for i in range(3))
    page = "<body><div class='x1'>Menu {}</div><article><h1>Title</h1>" + sections + "</article></body>"
    rows = [(i, "http://site.example/", page.format(i)) for i in range(6)]
    # On a large host without article tags, five equal boxes are no template.
    box = "<body><div><p>Own text {} " + "word " * 20 + "</p></div>{}</body>"
    rows += [(100 + i, "http://large.example/", box.format(i, "<div>Quoted</div>" if i < 5 else "")) for i in range(80)]
    texts = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(f"Part {i}" in texts[0] for i in range(3))
    assert "Quoted" in texts[100]


def test_wrappers_and_titles_of_articles_stay():
    # Made-up pages whose class names tell of the layout or of the title.
    article = "<article><div class='article-header'><h1>Title</h1></div><header class='entry-header'>By</header><p>Text</article>"
    for wrapper in ("div class='content has-sidebar'", "div class='sidebar-right'", "form id=x", "div class='search'"):
        page = f"<body><{wrapper}>{article}<div class='sidebar'>Side</div></{wrapper.split()[0]}><div class='comments'><article class='comment-body'>Reader</article></div>"
        assert page_text.main_text(page, set()) == "Title\nBy\nText", wrapper


def test_names_inside_an_article_tell_of_its_contents():
    # Made-up article whose headings are named for what they say.
    parts = ["<h2 id='related-work'>Related</h2>", "<h2 id='social-impact'>Impact</h2>", "<p class='notice'>Note</p>", "<section data-id='ad'>Data</section>"]
    inside = "<p>Text</p>" + "".join(parts) + "<div class='ad'>Buy</div>"
    assert page_text.main_text(f"<article>{inside}</article>", set()) == "Text\nRelated\nImpact\nNote\nData"
    assert page_text.main_text(f"<div>{inside}</div>", set()) == "Text\nRelated\nImpact\nData"


def test_a_short_article_comes_without_the_site_text():
    site = "<div>" + "Unmarked text of the site. " * 50 + "</div>"
    teaser = "<div class='related'><article>Other page</article></div><article class='comment'>Reader</article>"
    assert page_text.main_text(f"{site}<article>Short</article>{site}{teaser}", set()) == "Short"


def test_long_templates_go_from_short_pages_and_pages_without_id(spark):
    legal = "<div>" + "Legal text. " * 50 + "</div>"
    rows = [(i if i % 2 else None, "http://site.example/", f"<body>{legal}<div>Own {i}</div></body>") for i in range(8)]
    # Pages that have nothing but what recurs keep it.
    rows += [(20 + i, "http://copies.example/", f"<!-- {i} --><body><div>Same text</div></body>") for i in range(6)]
    found = page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(r.text for r in found) == sorted([f"Own {i}" for i in range(8)] + ["Same text"] * 6)


def test_broken_pages_take_time_by_their_length():
    start = time.monotonic()
    for page in ("<a " * 200_000, "<div>" * 100_000 + "x", "<div>" * 50_000 + "</p>" * 50_000, "<article>" * 50_000, "<a \"'" * 100_000):
        page_text.main_text("Text<p>" + page, set())
    assert time.monotonic() - start < 20


def test_language_from_text_and_from_signs_alone(spark):
    words = {"en": "the house and the garden with this that there ", "de": "das haus und der garten mit nicht auch schon "}
    docs = spark.createDataFrame([(w * 5, lang) for lang, w in words.items()] * 10, "text string, lang string")
    pages = [(i, f"http://h.{lang}.example/", f'<html lang="{lang}"><p>{w * 3}') for i, (lang, w) in enumerate(list(words.items()) * 10)]
    # Wrong declaration with plain text, and no text at all.
    pages += [(90, "http://h.en.example/", f'<html lang="en">{words["de"] * 9}'), (91, "http://h.de.example/", '<html lang="de">'), (92, None, None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r.page_id: r for r in language_id.identify(table, *language_id.train(docs)).collect()}
    assert len(rows) == 23 and all(rows[i].lang == ("en", "de")[i % 2] for i in range(20))
    assert rows[90].lang == "de" and rows[91].lang == "de" and 0 < rows[92].probability <= 1
