"""Passage removal, spelling variants and collocations against plain statements
of what they do.  All texts are made up."""

import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from kinship.llm import collocations, passages, variants

SCHEMA = "doc_id bigint, text string, known string, row int"


def texts_with_passages():
    rng = random.Random(7)
    prose = lambda n: " ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(40)) for _ in range(n))
    shared = [prose(n) for n in (12, 13, 14, 60)]
    texts = [None, "", "  \n ", "one two", "same " * 40, "same " * 13, prose(3000)]
    for i in range(60):
        texts.append("\n".join([prose(rng.randrange(30)), rng.choice(shared), prose(5), rng.choice(shared), rng.choice(shared)]))
    texts += [texts[20]] * 3 + [" ".join(texts[30].split()[4:40] + texts[31].split()[:30]), "\x1c\x85 é　ü " * 20, "x" * 70_000]
    return texts


def kept_by_brute_force(rows):
    first = {}
    words = [(i, (t or "").encode().split()) for i, t in rows]
    for i, w in words:
        for at in range(len(w) - 12):
            key = tuple(w[at:at + 13])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, w in words:
        gone = {at + j for at in range(len(w) - 12) if first[tuple(w[at:at + 13])] < i for j in range(13)}
        out.append((i, b" ".join(x for j, x in enumerate(w) if j not in gone).decode(), len(w), len(gone)))
    return out


def test_passages_equal_brute_force(spark):
    rows = list(enumerate(texts_with_passages()))
    rows += [rows[-1], (3, rows[40][1]), (40, rows[20][1])]  # a repeated row and ids with two texts
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(i, t, "k", 0) for i, t in rows], SCHEMA).repartition(5)
    got = passages.remove_passages(docs).select("row.doc_id", "kept_text", "n_words", "n_removed")
    expected = kept_by_brute_force(rows)
    assert Counter(map(tuple, got.collect())) == Counter(expected)
    assert sum(n for *_, n in expected) > 1000


def test_passages_without_ids_or_rows(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(None, text, "", 0), (None, text, "", 0), (5, text, "", 0)], SCHEMA)
    got = passages.remove_passages(docs).select("row.doc_id", "n_removed").collect()
    assert Counter(map(tuple, got)) == Counter({(None, 0): 2, (5, 0): 1})
    assert passages.remove_passages(docs.limit(0)).count() == 0


def one_edit_apart(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants_by_brute_force(rows):
    words = Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-z\u00C0-\u00FF]+", text or ""):
            run = run.encode().lower().decode()
            h = zlib.crc32(f"{i}:{run}".encode())
            words[run[:h % len(run)] + run[h % len(run) + 1:] if h % 199 == 0 else run] += 1
    words = {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit_apart(v, w)] for w in words}
    form = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: f if f and words[f] >= 5 * words[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, n, len(near[w]), form[w], words.get(form[w]), root(w)) for w, n in words.items()}


def test_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(variants, "_BLOCK_WORDS", 3)
    rng = random.Random(3)
    stems = ["".join(rng.choice("abcé\u00DFo") for _ in range(rng.randrange(5, 9))) for _ in range(60)]
    bag = [w for s in stems for w in [s] * rng.choice((5, 30, 160)) + [s + "a", s[1:], s[:2] + "e" + s[3:]] * rng.choice((1, 5, 6))]
    bag += ["L" + "o" * 5000 + "ng"] * 30 + ["l" + "o" * 4999 + "ng"] * 5
    bag += ["chaina"] * 5 + ["chainab"] * 30 + ["chainabc"] * 160
    rng.shuffle(bag)
    texts = [None, "", "123 ... \u0416"] + [rng.choice((" ", "1", "-\n")).join(bag[i:i + 40]).title() for i in range(0, len(bag), 40)]
    rows = [*enumerate(texts), (7, texts[7])]
    docs = spark.createDataFrame([(i, t, "k", 0) for i, t in rows], SCHEMA).repartition(5)
    got = variants.spelling_variants(docs).select("word", "n", "n_near", "form", "form_n", "root").collect()
    expected = variants_by_brute_force(rows)
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    assert any(r.form and r.root != r.form for r in got)
    assert variants.spelling_variants(docs.limit(0)).count() == 0


def collocations_by_brute_force(rows, top):
    counts, total = {}, Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts.setdefault(lang or "und", Counter()).update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < 10:
                continue
            if any(len(p) == 3 and len(phrase) == 2 and phrase in (p[:2], p[1:]) and n >= 10 and 2 * n >= a for p, n in f.items()):
                continue
            score, _, left, right = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                        for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        out |= {(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)}
    return out


def test_collocations_equal_brute_force(spark):
    rng = random.Random(5)
    words = [*"abcdefghij", "\u00c9", "\x1c", "New", "York", "City", "the", "of"]
    weights = [5] * 12 + [1, 1, 1, 30, 30]

    def text():
        parts = [rng.choice(["new york city", "New York,", "a b c d e", "the of", " ".join(rng.choices(words, weights, k=6))])
                 for _ in range(rng.randrange(30))]
        return "".join(p + rng.choice((" ", "\t", ". ", "\r\n", " ; ")) for p in parts)

    rows = [(text(), rng.choice(("en", "en", "de", None))) for _ in range(150)] + [(None, "en"), ("", "fr"), ("one word", "fr")]
    docs = spark.createDataFrame([(i, t, lang, 0) for i, (t, lang) in enumerate(rows)], "doc_id long, text string, lang string, word1 int")
    for top in (7, 2000):
        got = collocations.collocations(docs.repartition(4), top=top)
        assert set(map(tuple, got.collect())) == collocations_by_brute_force(rows, top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert collocations.collocations(docs.limit(0)).collect() == [] and collocations.collocations(docs.limit(1)).count() >= 0


def test_pairs_are_shuffled_before_spark_adds_them_up(spark):
    docs = spark.createDataFrame([("a b a b", "en")], "text string, lang string")
    plan = collocations.count_pairs(docs, "text", "lang", 1)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("partial_sum") < plan.index("Exchange")
    frames = docs.select(F.sequence(F.lit(1), F.lit(90_000)).cast("array<string>").alias("words"), "lang").select(F.concat_ws(" ", "words").alias("text"), "lang")
    counted = collocations.count_pairs(frames, "text", "lang", 1).where("w1 != 0").groupBy(F.col("w2") == 0).agg(F.count("*"), F.sum("n")).collect()
    assert {tuple(r) for r in counted} == {(True, 90_000, 90_000), (False, 89_999, 89_999)}
