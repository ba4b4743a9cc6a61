"""Corpus operators against plain statements of what they do.  All texts are made up."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kinship.llm import line_dedup, mixing, packing, quality_rules, simhash, token_counts

SCHEMA = "doc_id bigint, text string, source string, id int, label string"
BLANKS = " \t\n\x0b\f\r"
LONG = "  A Line that MANY documents share \t"
TEXTS = [None, "", "   ", "\n\n", LONG + "\nown line of the first text here", "x\n" + LONG.upper() + "\n" + LONG + "\n",
         "É " + LONG.strip() + "\n" + LONG, LONG, "short\nshort\nshort", "word " * 3000, "a\x1cb\x85c d", "one two",
         "<|endoftext|> it's  here <|endoftext|>", "漢字かな交じり文 and 🙂🙂", "x" * 50_000, "it's we'll 12 ½ ²x '' 's"]


def made_up(spark, texts=TEXTS, twice=True):
    """Documents with clashing column names, and the last row twice."""
    rows = [(i, t, [None, "a", "b"][i % 3], 7, "l") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:] * twice, SCHEMA).repartition(3)


def ascii_lower(text):
    return text.encode().lower().decode()


def test_line_dedup_equals_brute_force(spark):
    docs = made_up(spark)
    where = defaultdict(set)
    for i, text in enumerate(TEXTS):
        for line in (text or "").split("\n"):
            if len(key := ascii_lower(line.strip(BLANKS))) >= 20:
                where[key].add(i)
    expected = Counter()
    for i, text in [*enumerate(TEXTS), (len(TEXTS) - 1, TEXTS[-1])]:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(where[k := ascii_lower(x.strip(BLANKS))]) < 3 or max(where[k]) == i]
        expected[i, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    got = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs)).select("row.doc_id", "kept_text", "n_lines", "n_dropped")
    assert Counter(map(tuple, got.collect())) == expected
    assert sum(n for *_, n in expected) > 0


def test_bitmaps_of_texts_with_very_many_lines(spark):
    lines = [f"line number {i} of the text" for i in range(200)]
    docs = made_up(spark, ["\n".join(lines), "\n".join(lines[70:71]), "\n".join(lines[130:] + lines[70:71])])
    got = {r.doc_id: r.kept_text.split("\n") for r in line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs))
           .select("row.doc_id", "kept_text").collect()}
    assert got == {0: lines[:70] + lines[71:], 1: [""], 2: lines[130:] + lines[70:71]}


def test_golay_keys_meet_for_all_close_pairs():
    rng = np.random.default_rng(5)
    values = rng.integers(0, 2 ** 63, 3000, np.uint64)
    flips = np.zeros(len(values), np.uint64)
    for _ in range(3):
        flips |= np.uint64(1) << rng.integers(0, 64, len(values), np.uint64)
    a, b = simhash.golay_keys(values), simhash.golay_keys(values ^ flips)
    assert (a == b[:, :, :1]).any(axis=(1, 2)).all()


def test_simhash_groups_equal_brute_force(spark):
    base = " ".join(f"w{i}" for i in range(400))
    texts = TEXTS + [base, base + " more", base.replace("w7 ", "v7 "), base.upper(), base.replace("w300", "zzz")]

    def bits(text):
        words = ascii_lower(text or "").encode().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [bits(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    got = simhash.near_duplicates(made_up(spark, texts)).collect()
    assert {(r.id, r.fingerprint & (2 ** 64 - 1), r.component_id) for r in got} == set(zip(range(len(texts)), prints, group))
    assert len(got) == len(texts) + 1 and group[-2] == len(TEXTS)


def test_targets_share_what_exceeds_the_limit():
    assert mixing.targets([100, 100, 1000], [5, 2, 1], 3) == [300, 300, 600]
    assert mixing.targets([0, 0], [5, 2], 3) == [0, 0]
    assert mixing.targets([], [], 3) == []


def test_split_quotas_are_exact():
    blocks = [100, 7, 0, 933]
    quotas = mixing.split_quotas(blocks, 7, np.random.default_rng(1))
    assert quotas.sum(axis=0).tolist() == blocks and np.ptp(quotas.sum(axis=1)) <= 4 and (quotas >= 0).all()


def test_mix_meets_its_targets_and_is_repeatable(spark):
    rng = np.random.default_rng(2)
    rows = [(i, "w " * int(rng.integers(1, 80)), ["a", "a", "a", "b", None][i % 5], 0, "") for i in range(1000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    drawn = mixing.draw(docs)
    again = mixing.draw(docs.repartition(7, "text"))
    assert sorted(map(str, drawn.collect())) == sorted(map(str, again.collect()))
    by_source = drawn.groupBy("source").agg(F.sum(F.size("shards") * F.col("size")).alias("taken"), F.first("target").alias("target"))
    assert all(abs(r.taken - r.target) <= 0.02 * r.target for r in by_source.collect())
    mixed = mixing.mixed(docs, drawn)
    assert mixed.columns == docs.columns
    copies = {r.id: len(r.shards) for r in drawn.collect()}
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({i: n for i, n in copies.items() if n}) and max(copies.values()) <= 3


def test_mix_of_very_many_sources(spark):
    docs = spark.range(10_500).select(F.col("id").alias("doc_id"), F.format_string("s%05d", "id").alias("source"),
                                      F.repeat(F.lit("w "), (F.col("id") % 50).cast("int")).alias("text"))
    got = sorted(mixing.draw(docs).collect(), key=lambda r: r.id)
    sizes = [i % 50 for i in range(10_500)]
    assert np.allclose([r.target for r in got], mixing.targets(sizes, [(5, 2, 1)[i % 3] for i in range(10_500)], 3))
    shards = Counter(s for r in got for s in r.shards)
    assert len(shards) == 16 and max(shards.values()) - min(shards.values()) <= 4
    assert mixing.split_quotas([2 * 10 ** 9, 7], 7, np.random.default_rng(1)).sum(axis=0).tolist() == [2 * 10 ** 9, 7]


@pytest.fixture(scope="module")
def tokenizer_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_equal_the_library(spark, tokenizer_path):
    odd = "".join(f"a{chr(c)}b {chr(c)}" for c in range(0x3100) if not 0xD800 <= c < 0xE000)
    texts = [*TEXTS, odd]
    library = Tokenizer.from_file(tokenizer_path)
    expected = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    got = token_counts.count_tokens(made_up(spark, texts), tokenizer_path).collect()
    assert {r.id: r.n_tokens for r in got} == expected


def test_packing_round_trip(spark, tokenizer_path):
    library, capacity = Tokenizer.from_file(tokenizer_path), 64
    placed = packing.pack(packing.token_pieces(made_up(spark, twice=False), tokenizer_path, 0, capacity), capacity).collect()
    sequences = defaultdict(list)
    for i, text in enumerate(TEXTS):
        ids, at = library.encode(text or "", add_special_tokens=False).ids + [0], 0
        for r in sorted((r for r in placed if r.id == i), key=lambda r: r.piece):
            part = ids[at:at + r.length]
            assert r.start == at and r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
            at += r.length
            sequences[r.sequence_id].append((r.offset, r.length))
        assert at == len(ids)
    for slots in sequences.values():
        slots.sort()
        assert [o for o, _ in slots] == [sum(n for _, n in slots[:i]) for i in range(len(slots))]
        assert sum(n for _, n in slots) <= capacity


def test_plan_is_small_and_tight():
    rng = np.random.default_rng(4)
    histogram = {int(n): int(c) for n, c in enumerate(rng.integers(0, 10 ** 9, 2049)) if n}
    plan = packing.plan_slots(histogram, 2048)
    used = sum(n * c for n, c in histogram.items())
    assert len(plan) < 50_000 and sum(histogram.values()) > 10 ** 11
    assert (max(p[2] for p in plan) + 1) * 2048 < 1.5 * used


def test_text_statistics():
    text = "a b c d e f g h x a b c d e f g h\nline |#\nline |#\n \n \n"
    assert quality_rules.text_statistics(text) == (21, len(re.sub(r"\s", "", text)), 4, 1, 16)
    assert quality_rules.text_statistics("same " * 9)[4] == 9
    assert quality_rules.text_statistics("") == (0, 0, 0, 0, 0)


def test_rules_find_a_planted_conjunction(spark):
    rng = np.random.default_rng(6)
    frame = {"n_words": rng.integers(20, 900, 3000), "n_symbols": rng.integers(0, 900, 3000)}
    bad = (frame["n_words"] > 300) & (frame["n_symbols"] > frame["n_words"])
    rows = [(i, int(w), int(w) * 5, int(s), 0, 0, int(not b)) for i, (w, s, b) in enumerate(zip(*frame.values(), bad))]
    measured = spark.createDataFrame(rows, "id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                           "n_repeat_words long, quality int")
    rules = quality_rules.fit_rules(measured.drop("quality"), measured.select(F.col("id").alias("doc_id"), "quality"))
    right = measured.where(quality_rules.verdict(rules) == (F.col("quality") == 1)).count()
    assert right > 0.97 * len(rows)
    assert quality_rules.fit_rules(measured.limit(0).drop("quality"), measured.selectExpr("id AS doc_id", "quality")) == []


def test_empty_tables(spark, tokenizer_path):
    none = made_up(spark).limit(0)
    assert line_dedup.apply_bitmaps(none, line_dedup.keep_bitmaps(none)).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert mixing.mixed(none, mixing.draw(none)).count() == 0
    assert packing.pack(packing.token_pieces(none, tokenizer_path, 0, 64), 64).count() == 0


def test_null_ids_are_kept_apart_or_together_as_stated(spark):
    docs = spark.createDataFrame([(None, LONG, None, 0, ""), (None, "b c d e", "a", 0, ""), (1, LONG, "a", 0, ""),
                                  (2, LONG, "a", 0, "")], SCHEMA)
    kept = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs)).select("row.doc_id", "kept_text").collect()
    assert Counter(map(tuple, kept)) == Counter([(None, ""), (None, "b c d e"), (1, ""), (2, LONG)])
    assert Counter((r.id, r.component_id) for r in simhash.near_duplicates(docs).collect()) == Counter(
        [(None, 1), (None, None), (1, 1), (2, 1)])
    assert mixing.draw(docs).count() == 4
