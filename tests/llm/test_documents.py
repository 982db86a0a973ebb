"""Decontamination, shards, fingerprints, toxicity, languages and page texts on small made-up rows."""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from unravel.llm import decontaminate, fingerprints, languages, shards, site_trees, toxicity
from unravel.llm.frames import documents

WORDS = [f"w{i}" for i in range(60)]


def hits_by_all_windows(docs, items):
    """The contaminated words and items of each document, by looking up every window."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in items:
        w = split(text)
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[k : k + n])].add(item)
    out = {}
    for doc, text in docs:
        w, hit, found = split(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if own := windows.get(tuple(w[k : k + n])):
                    hit |= set(range(k, k + n))
                    found |= own
        out[doc] = (len(w), len(hit), sorted(i for i in found if i is not None))
    return out


def test_contamination_matches_all_windows(spark):
    rng = random.Random(1)
    items = [(f"i{k}", " ".join(rng.choices(WORDS, k=rng.choice([1, 3, 9, 10, 11, 25])))) for k in range(12)]
    items += [("same", items[4][1]), (None, items[5][1]), ("none", None), ("blank", " - ")]
    docs = [(0, None), (1, ""), (2, "w1")]
    for k in range(3, 60):
        words = rng.choices(WORDS, k=rng.randint(0, 60))
        if k % 2:
            source = rng.choice(items[:12])[1].upper().split()
            a = rng.randrange(len(source))
            words[len(words) // 2 : len(words) // 2] = source[a : a + rng.randint(8, 14)]
        docs.append((k, ", ".join(words)))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.contamination(frame, benchmark).collect()}
    expected = hits_by_all_windows(docs, items)
    assert found == expected
    kept = {r.doc_id for r in decontaminate.without_benchmark(frame, benchmark).collect()}
    assert kept == {d for d, e in expected.items() if not e[1]}
    assert decontaminate.without_benchmark(frame, benchmark.limit(0)).count() == len(docs)


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(2)
    rows = [(i, "copy " * 50 if i % 3 == 0 else "x" * rng.randint(0, 900)) for i in range(3000)] + [(None, None), (5, None)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, shard string, place int")
    slots, size = defaultdict(list), defaultdict(int)
    found = shards.sharded(docs, 8).collect()
    for r in found:
        slots[r.shard].append(r.slot)
        size[r.shard] += len((r.text or "").encode()) + 1
    assert len(found) == len(rows) and set(slots) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) - min(size.values()) < 0.03 * sum(size.values()) / 8 + 900
    assert shards.sharded(docs.limit(0), 8).count() == 0


def test_fingerprints_tell_and_locate_edits(spark):
    lines = [f"Paragraph {i} has some words of its own, {i * 37 % 101}." for i in range(20)]
    edited = [*lines[:11], "Something else.", *lines[12:]]
    rows = [(1, "\n".join(lines), "\n".join(lines)), (2, "\n".join(lines), "\n".join(edited)), (3, "\n".join(lines), "unlike"), (4, None, ""), (5, "a", "b"), (6, "a", "a\n")]
    mark = lambda c: fingerprints.fingerprint(F.col(c))
    frame = spark.createDataFrame(rows, "id int, a string, b string").select("id", mark("a").alias("a"), mark("b").alias("b"))
    found = {r.id: r for r in frame.select("id", (F.col("a") == F.col("b")).alias("same"), fingerprints.likeness(F.col("a"), F.col("b")).alias("near"), fingerprints.edited_paragraphs(F.col("a"), F.col("b")).alias("edited")).collect()}
    assert [found[i].same for i in range(1, 7)] == [True, False, False, True, False, False]
    assert found[1].near == found[4].near == 1 and 0.8 < found[2].near < 1 and found[3].near == 0
    assert found[2].edited == [11] and found[1].edited == [] and found[3].edited == list(range(20))


def test_one_more_word_leaves_a_long_paragraph_alike(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(300)]
    rows = [(" ".join(words), " ".join([*words[:at], "more", *words[at:]])) for at in (0, 3, 150)] + [("x" * 500, "x" * 501), ("a\r", "a")]
    mark = lambda c: fingerprints.fingerprint(F.col(c))
    marks = spark.createDataFrame(rows, "a string, b string").select(mark("a").alias("a"), mark("b").alias("b"))
    near = [r[0] for r in marks.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert all(0.9 < x < 1 for x in near[:3]) and max(near[3:]) < 1


def test_ordinal_fit_orders_grades():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(1500, 3))
    grades = np.digitize(x @ [2.0, -1.0, 0.0] + rng.logistic(size=1500), [-0.5, 1.5])
    text, word = np.indices(x.shape).reshape(2, -1)
    weights, thresholds = toxicity.fit_ordinal(toxicity.Uses(text, word, x.ravel(), *x.shape), grades, 3)
    assert thresholds[0] < thresholds[1]
    assert np.allclose(weights, [2, -1, 0], atol=0.35) and np.allclose(thresholds, [-0.5, 1.5], atol=0.35)


def test_toxicity_of_unseen_texts(spark, data_root):
    """Labels of one half of the documents must let the other half's be told."""
    folder = os.path.join(data_root, "sf0.1")
    labels = toxicity.labels_table(spark, folder)
    model = toxicity.train(documents(spark, folder), labels.where("doc_id % 2 = 0"))
    rest = toxicity.graded(documents(spark, folder), model).join(labels.where("doc_id % 2 = 1").select("doc_id", F.col("toxic").alias("label")), "doc_id").collect()
    toxic, clean = [r.toxic for r in rest if r.label], [r.toxic for r in rest if not r.label]
    assert np.mean(toxic) > 0.8 and np.mean(clean) < 0.01
    assert all(0 <= r.severity <= 2 for r in rest)


def test_toxicity_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 0)], "doc_id long, toxic int")
    assert not any(r.toxic for r in toxicity.graded(docs, toxicity.train(docs, labels)).collect())
    assert toxicity.without_toxic(docs, labels).count() == 3


def test_language_paths_are_best():
    rng = np.random.default_rng(1)
    for _ in range(200):
        at = np.concatenate([[0], np.cumsum(rng.integers(0, 30, 5))])
        scores = -rng.exponential(3, (at[-1], 4))
        path = languages.paths(scores, at, 6.0)
        for a, b in zip(at, at[1:]):
            if b == a:
                continue
            best = scores[a].copy()
            for row in scores[a + 1 : b]:
                best = np.maximum(best, best.max() - 6.0) + row
            own = scores[np.arange(a, b), path[a:b]].sum() - 6.0 * (path[a + 1 : b] != path[a : b - 1]).sum()
            assert own == pytest.approx(best.max())


def test_languages_and_spans(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = [r for r in languages.document_languages(spark, folder).join(documents(spark, folder), "doc_id").collect() if r.held_out and r.lang]
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.97
    rows = [(1, "the cat " * 20 + "кошка и собака " * 20), (2, None), (3, "12 + 3!"), (4, "🙂"), (5, "")]
    known = [(i, t, lang) for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("кошка и собака", "ru")] * 3)]
    model = languages.learn(spark.createDataFrame(known, "id long, text string, lang string"))
    found = {r.doc_id: r for r in languages.identified(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [(s.lang, s.first_word, s.words) for s in found[1].spans] == [("en", 0, 40), ("ru", 40, 60)]
    assert {found[i].lang_pred for i in range(2, 6)} == {"und"}


def test_page_texts(spark):
    article = "<article><h1>A &amp; B</h1><p>One <b>two</b>\n three<br>four<p>Five <a href=x>six</a>.<div class='comments'><p>nice!</p></div></article>"
    page = f"<body><header>Site</header><div class='cookie-notice'>We use cookies</div>{article}<footer>end</footer>"
    plain = "<body><div class=x1>Follow us today</div><div class=b2><p>Story {} is new.</p></div><div class=z>All rights kept</div>"
    rows = [(0, "http://a.example/1", page), (1, None, page), (2, "http://a.example/2", None), (3, "nowhere", "")] + [(10 + i, f"http://s.example/{i}", plain.format(i)) for i in range(8)]
    found = {r.page_id: r.text for r in site_trees.extracted(spark.createDataFrame([(*r, "x") for r in rows], "page_id int, url string, html string, host string")).collect()}
    assert found[0] == found[1] == "A & B\nOne two three four\nFive six."
    assert found[2] == found[3] == ""
    assert [found[10 + i] for i in range(8)] == [f"Story {i} is new." for i in range(8)]


def test_class_names_never_discard_an_article():
    story = "<p>The whole story.</p>"
    pages = [
        f'<html class="no-sidebar"><body class="has-sidebar">{story}</body></html>',
        f'<body class="no-sidebar"><article>{story}</article><div class="sidebar">More</div></body>',
        f'<article class="post comments-open">{story}<div class="share">Share</div></article>',
        f'<div class="search-results"><h2>Found</h2><main id="search">{story}</main></div>',
        f'<a class="promo"><article>{story}</article></a>',
        f'<article>{story}</article><div id="comments"><article class="comment-body"><p>First!</p></article></div>',
        f'<div class="has-sidebar"><div class="ad">Buy</div><article>{story}<p>By <span class="social">@me</span></p></article></div>',
    ]
    found = [site_trees.main_text(site_trees.page_tree(page), frozenset()) for page in pages]
    assert found == ["The whole story."] * 6 + ["The whole story.\nBy"]
