"""Page text, vectors, languages, secrets and the pipeline.  All inputs are made up."""

import os
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

import corpus_pipeline
from kinship.llm import html_text, language_id, quality_rules, secrets, vectors

PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body class="has-sidebar">
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<div class="post post-{n}"><header><p>site</p></header><h1>Title&nbsp;{n}</h1><p>First <b>bold
text &amp; more<p>Second &lt;one&gt;<br>line, and a good deal of text to read here</p><form><p>Mail</p></form></div>
<div id="comments"><p>Reader says a lot of things that are longer than the article itself, again and again.</p></div>
<footer>&copy; x</footer></body></html>"""


def test_text_of_pages(spark):
    thin = '<body><div class="post post-9"><p>Short</p></div><div class="teasers"><p>{}</p></div></body>'.format("More to read " * 20)
    rows = [(n, f"http://a.example/{n}", PAGE.format(n=n)) for n in range(3)] + [
        (7, "https://www.a.example/x", thin), (8, None, None), (9, "::not a url[", "plain & simple"), (10, "http://b.example", "<p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(1))
    got = {r.id: r.text for r in html_text.extract_text(pages).collect()}
    article = "Title {}\n\nFirst bold text & more\n\nSecond <one> line, and a good deal of text to read here"
    assert got == {n: article.format(n) for n in range(3)} | {7: "Short", 8: "", 9: "plain & simple", 10: ""}


def test_wrappers_of_a_whole_page_are_not_left_out():
    inner = "<nav>Menu</nav><div><h1>Title</h1><p>{}</p></div><div class='sidebar'><p>Aside</p></div>".format("Text to read. " * 9)
    text = "Title\n\n" + ("Text to read. " * 9).strip()
    controls = "<label>Your name</label><select><option>One</option></select><button>Send</button>"
    assert html_text.main_text(f"<body><form id='aspnetForm'>{inner}{controls}</form></body>", None) == text
    assert html_text.main_text(f"<body><div class='has-sidebar'>{inner}</div><p>Stray</p></body>", None).startswith(text)
    comments = "<div class='comments'><p>{}</p></div>".format("A reader says much. " * 50)
    assert html_text.main_text(f"<body>{inner}{comments}</body>", None) == text


def test_headlines_stay_in_articles_of_any_length():
    for words in (10, 10_000):
        page = f"<article><h1>Headline</h1><div class='body'><p>{'word ' * words}</p></div></article>"
        for articles in (None, {"page/article": 5}, {"page/article/div.body": 5}):
            assert html_text.main_text(page, articles) == "Headline\n\n" + ("word " * words).strip()


def test_pages_of_a_host_agree_on_their_article(spark):
    prose = lambda n: "It is told here at length. " * n
    beside = "<div class='teasers'><p>{}</p></div><div id='discussion'><p>{}</p></div>"
    post = "<h1>Title {}</h1><div class='post'><p>{}</p></div>" + beside
    story = "<div class='post'><p>See also</p></div><div class='story'><p>{}</p></div>" + beside
    rows = [(i, "http://a.example/", f"<body>{post.format(i, prose(9).strip(), prose(2), prose(3))}</body>") for i in range(6)]
    # On this page the discussion is longest, and the other pages tell that it is none of the article.
    rows.append((6, "http://a.example/", f"<body>{post.format(6, prose(2).strip(), prose(1), prose(20))}</body>"))
    rows += [(i, "http://a.example/", f"<body>{story.format(prose(9).strip(), prose(2), prose(3))}</body>") for i in (7, 8)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    expected = {i: f"Title {i}\n\n{prose(9).strip()}" for i in range(6)} | {6: f"Title 6\n\n{prose(2).strip()}"}
    assert {r.id: r.text for r in found} == expected | {7: prose(9).strip(), 8: prose(9).strip()}
    assert html_text.main_text(rows[6][2], None) != expected[6]
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_broken_pages_take_no_longer_than_others():
    started = time.perf_counter()
    assert html_text.main_text("<div class='a1 b'>" * 50_000 + "<p>Deep", None) == "Deep"
    assert html_text.main_text("<p>Text</p>" + "<a " * 300_000, None).startswith("Text")
    assert html_text.main_text("<section><p>Some text</p></em></b></nav>" * 20_000, None).count("Some text") == 20_000
    assert time.perf_counter() - started < 20


def test_vector_groups_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + 0.3 * rng.normal(size=16)).tolist(), i % 2) for i in range(900)]
    rows += [(900 + i, rows[i][1], rows[i][2]) for i in range(50)] + [
        (2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, rows[0][1], None),
        (2004, [1.0, None], 1), (2005, [], 0), (2006, [1.0, 2.0], 0), (2007, [2.0, 4.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)
    links, group = Counter(), {i: i for i, *_ in rows}
    usable = [r for r in rows if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    pairs = []
    for width in (16, 2):
        for label in (0, 1):
            ids = [r[0] for r in usable if r[2] == label and len(r[1]) == width]
            units = np.array([r[1] for r in usable if r[2] == label and len(r[1]) == width]).reshape(-1, width)
            units = units / np.linalg.norm(units, axis=1, keepdims=True)
            pairs += [(ids[a], ids[b]) for a, b in zip(*np.nonzero(units @ units.T >= 0.93)) if a != b]
    links.update(a for a, _ in pairs)
    for _ in range(20):
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    got = {r.id: (r.n_links, r.component_id, r.kept) for r in vectors.near_duplicates(table).collect()}
    assert got == {i: (links[i], group[i], group[i] == i) for i, *_ in rows} and len(pairs) > 1000
    assert vectors.near_duplicates(table.limit(0)).count() == 0


def test_vectors_wider_than_the_sampled_ones(spark, monkeypatch):
    monkeypatch.setattr(vectors, "_SAMPLE", 1)
    rows = [(i, [1.0 + i] * (2 + i % 9), 0) for i in range(18)]
    table = spark.createDataFrame([(i, [x + (k == 0) for k, x in enumerate(v)], g) for i, v, g in rows],
                                  "vec_id long, embedding array<double>, label int")
    got = {r.id: (r.n_links, r.component_id) for r in vectors.near_duplicates(table).collect()}
    assert got == {i: (1, i % 9) for i in range(18)}


def test_blocks_split_below_their_size(spark, monkeypatch):
    monkeypatch.setattr(vectors, "_BLOCK_ROWS", 16)
    test_vector_groups_equal_brute_force(spark)


def sentences(language, rng, n):
    words = {"xa": "the of and that with from this have over under", "xb": "der und die das mit von nicht ein auf über"}[language]
    return " ".join(rng.choice(words.split(), n))


def test_languages_and_code_switching(spark):
    rng = np.random.default_rng(9)
    rows = [(i, sentences(lang, rng, 30), lang) for i, lang in enumerate(["xa", "xb"] * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs)
    mixed = sentences("xa", rng, 30) + " " + sentences("xb", rng, 10)
    texts = [sentences("xa", rng, 5), sentences("xb", rng, 5000), mixed, None, "", "12 ½ !!", "x" * 99_999]
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.id: (r.lang_pred, r.score) for r in language_id.identify(asked, model).collect()}
    assert [got[i][0] for i in range(6)] == ["xa", "xb", "xa", "und", "und", "und"] and abs(got[2][1] - 0.75) < 0.1
    nothing = language_id.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify(asked, nothing).collect()} == {"und"}


def test_copies_of_a_text_are_learned_from_once(spark):
    rows = [("copied text", "xa")] * 5000 + [(f"text number {i}", "xa") for i in range(50)] + [("another", "xb")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    got = Counter(language_id.fragments(docs, "text", "lang", 100))
    assert got == Counter(set(rows))
    assert Counter(lang for _, lang in language_id.fragments(docs, "text", "lang", 20)) == {"xa": 20, "xb": 1}


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(10)
    scores, transitions = rng.normal(size=(4, 3)), rng.normal(size=(3, 3))
    expected = np.zeros((4, 3))
    for path in np.ndindex(3, 3, 3, 3):
        weight = np.exp(sum(scores[t, y] for t, y in enumerate(path)) + sum(transitions[a, b] for a, b in zip(path, path[1:])))
        for t, y in enumerate(path):
            expected[t, y] += weight
    got = language_id.forward_backward(scores, np.array([4]), transitions)
    assert np.allclose(got, expected / expected.sum(axis=1, keepdims=True))


def test_forest_tells_secrets_from_hashes(spark):
    rng = np.random.default_rng(12)
    value = lambda: "".join(rng.choice(list("0123456789abcdef"), 40))
    # Invented credentials and commit hashes.
    rows = [(i, f'text api_key = "{value()}" end' if i % 2 else f"merged commit {value()} today", "src/a.py") for i in range(300)]
    found = secrets.candidates(spark.createDataFrame(rows + [(999, None, None)], "doc_id long, text string, source string"))
    forest = secrets.fit_forest(found.where("id < 200").withColumn("is_secret", F.col("id") % 2 == 1))
    judged = secrets.judge(found.where("id >= 200"), forest).collect()
    assert len(judged) == 100 and all(r.is_secret == (r.id % 2 == 1) for r in judged)


def test_forest_works_after_a_job_that_observes_its_rows(spark):
    observation = Observation()
    spark.range(5).observe(observation, F.count(F.lit(1)).alias("n")).write.format("noop").mode("overwrite").save()
    assert observation.get == {"n": 5}
    # An invented credential and an invented build number.
    docs = spark.createDataFrame([(1, "token = 'a1b2c3d4e5f6a7b8c9'", "a"), (2, "build 99887766554433221100aa", "a")],
                                 "doc_id long, text string, source string")
    found = secrets.candidates(docs)
    forest = secrets.fit_forest(found.withColumn("is_secret", F.col("id") == 1))
    assert secrets.judge(found, forest).count() == 2


def test_unlabelled_documents_with_letters_stay(spark):
    rows = [(1, "some text", None), (2, "été", None), (3, "12 ½ !!", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 2}


def test_every_place_of_a_candidate_is_judged(spark):
    # Invented credentials and commit hashes.
    key, letters = "0123456789abcdef0123", "QWERTZUIOPASDFGHJK"
    text = f"merged commit {key} then {key}, api_token = '{key}' and password: {letters}"
    docs = spark.createDataFrame([(1, text, "a"), (1, text, "a"), (2, None, "a")], "doc_id long, text string, source string")
    found = secrets.candidates(docs)
    assert {(r.value, r.before, r.after) for r in found.collect()} == {
        (v, text[max(0, at - 40):at], text[at + len(v):][:20]) for v in (key, letters)
        for at in range(len(text)) if text.startswith(v, at)}
    labelled = found.withColumn("is_secret", F.col("before").rlike("(token = '|password: )$"))
    judged = secrets.judge(found, secrets.fit_forest(labelled)).collect()
    assert Counter((r.value, r.is_secret) for r in judged) == {(key, True): 2, (letters, True): 2}
    unknown = secrets.judge(found, secrets.fit_forest(labelled.limit(0))).collect()
    assert len(unknown) == 4 and {(r.score, r.is_secret) for r in unknown} == {(None, None)}


def test_pipeline_keeps_clean_documents_and_one_of_each_group(spark):
    rng = np.random.default_rng(11)
    texts = [" ".join(f"{w}{rng.integers(10 ** 6)}x" for w in sentences("xa", rng, 40).split()) for _ in range(30)]
    rows = [(i, t, "xa", "s", len(t or "")) for i, t in enumerate([*texts, texts[3], None, "123"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(r.doc_id for r in docs.collect()) == list(range(30))


def test_pipeline_drops_documents_for_their_language(spark):
    rng = np.random.default_rng(4)
    rows = [(i, sentences(("xa", "xb")[i % 2], rng, 30), ("xa", "xb")[i % 2]) for i in range(40)]
    docs = spark.createDataFrame([*rows, (40, None, "xa"), (41, "7 8", None)], "doc_id long, text string, lang string")
    kept = lambda **how: {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "", **how).collect()}
    assert kept() == set(range(40))
    assert kept(languages=["xb"]) == set(range(1, 40, 2))
    assert kept(languages=["xc"]) == kept(least=1.1) == set()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_all_pipeline_stages(spark, tmp_path):
    rng = np.random.default_rng(12)
    texts = [" ".join(f"{w}{rng.integers(10 ** 6)}x" for w in sentences("xa", rng, 40).split()) for _ in range(12)]
    rows = [(i, t, "xa", "s", len(t or "")) for i, t in enumerate([*texts, texts[3], None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/some/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    placed = corpus_pipeline.run(spark, f"{tmp_path}/some").collect()
    assert {r.doc_id for r in placed} == set(range(12))
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0


def test_fragments_of_text_without_spaces_are_bounded(spark):
    docs = spark.createDataFrame([("ab" * 50_000, "xa")], "text string, lang string")
    assert [len(text) for text, _ in language_id.fragments(docs, "text", "lang", 10)] == [2000]


def test_samples_by_hash_are_little_larger_than_asked_for(spark):
    rows = spark.range(20_000).withColumn("at", F.xxhash64("id"))
    chosen = quality_rules.below_hash(rows, "at", 1000)
    assert 1000 <= chosen.count() < 1700
    assert chosen.agg(F.max("at")).first()[0] < rows.join(chosen, "id", "left_anti").agg(F.min("at")).first()[0]
    assert quality_rules.below_hash(rows, "at", 19_000).count() == 20_000
