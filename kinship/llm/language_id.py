"""Language of documents by a linear-chain conditional random field over words.

Every word gets a language, so text that switches language is labelled span by
span; a document's language is the one with the largest part of its words.
The score of a word for a language sums learned weights of its prefixes and
suffixes, its letter bigrams and trigrams, and of the word itself if it belongs
to the learned lexicon; learned transitions tie neighbouring words together.
The forward-backward algorithm gives each word's probabilities.

Chains of many texts run side by side, one numpy step per word position.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNDETERMINED = "und"
_WORD = re.compile(r"[^\W\d_]+")
_CHAIN = 1000  # words; a longer text is labelled in several chains
_WORDS_AT_ONCE = 250_000
_REMEMBERED = 300_000


def word_features(word: str) -> list[str]:
    """Affixes, letter n-grams with word ends, and the word itself."""
    edged = f"<{word}>"
    grams = [edged[i:i + 2] for i in range(len(edged) - 1)] + [edged[i:i + 3] for i in range(len(edged) - 2)]
    return ["=" + word, "^" + word[:3], "^" + word[:4], "$" + word[-3:], "$" + word[-4:], *grams]


def messages(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, ...]:
    """Forward and backward messages of chains, each row scaled to sum to one,
    with the potentials of words and of label pairs that they come from.

    ``scores`` has a row per word, chain after chain; ``lengths`` gives the
    words per chain, longest chain first; ``transitions`` scores label pairs.
    """
    potential = np.exp(scores - scores.max(axis=1, keepdims=True))
    pairs = np.exp(transitions - transitions.max())
    starts = np.cumsum(lengths) - lengths
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
    forward, backward = np.empty_like(potential), np.ones_like(potential)
    state = None
    for t, n in enumerate(active):
        at = starts[:n] + t
        state = potential[at] if state is None else state[:n] @ pairs * potential[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    for t in range(len(active) - 2, -1, -1):
        at = starts[:active[t + 1]] + t
        state = (backward[at + 1] * potential[at + 1]) @ pairs.T
        backward[at] = state / state.sum(axis=1, keepdims=True)
    return forward, backward, potential, pairs


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Probabilities of each label for each word, for arguments of ``messages``."""
    forward, backward, _, _ = messages(scores, lengths, transitions)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True)


@dataclass
class WordCrf:
    """A fitted model: languages, feature numbers, weights and transitions."""

    languages: list[str]
    index: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray
    known: dict[str, int] = field(default_factory=dict)
    table: np.ndarray | None = None

    def numbers(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers of the words, one after another, and where each starts;
        feature 0 belongs to every word."""
        get, flat, starts = self.index.get, [], []
        for word in words:
            starts.append(len(flat))
            flat.append(0)
            flat += [i for f in word_features(word) if (i := get(f)) is not None]
        return np.array(flat, np.int64), np.array(starts, np.int64)

    def scores(self, words: Sequence[str]) -> np.ndarray:
        """Scores of words for each language; words seen before are looked up."""
        if len(self.known) > _REMEMBERED:
            self.known, self.table = {}, None
        new = list(dict.fromkeys(w for w in words if w not in self.known))
        if new:
            flat, starts = self.numbers(new)
            rows = np.add.reduceat(self.weights[flat], starts, axis=0)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.table = rows if self.table is None else np.concatenate([self.table, rows])
        return self.table[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], list[float]]:
        """The language and the mean probability of its words, text by text."""
        labels, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        chains: list[tuple[int, list[str]]] = []
        waiting = 0
        for i in sorted(range(len(texts)), key=lambda i: -len(texts[i] or "")):
            text = texts[i]
            if not self.languages or not text or not any(map(str.isalpha, text)):
                continue
            words = _WORD.findall(text.lower())
            chains += [(i, words[a:a + _CHAIN]) for a in range(0, len(words), _CHAIN)]
            waiting += len(words)
            if waiting >= _WORDS_AT_ONCE:
                self._label(chains, labels, scores)
                chains, waiting = [], 0
        self._label(chains, labels, scores)
        return labels, scores

    def _label(self, chains: list, labels: list[str], scores: list[float]) -> None:
        """Sets the results of the texts whose chains are all in ``chains``."""
        if not chains:
            return
        chains = sorted(chains, key=lambda c: -len(c[1]))
        lengths = np.array([len(c[1]) for c in chains])
        found = forward_backward(self.scores([w for _, words in chains for w in words]), lengths, self.transitions)
        sums = np.add.reduceat(found, np.cumsum(lengths) - lengths, axis=0)
        owners, at = np.unique([i for i, _ in chains], return_inverse=True)
        totals = np.zeros((len(owners), len(self.languages)))
        np.add.at(totals, at, sums)
        share = totals / totals.sum(axis=1, keepdims=True)
        for i, best, row in zip(owners.tolist(), share.argmax(axis=1).tolist(), share):
            labels[i], scores[i] = self.languages[best], float(min(row[best], 1.0))


def fit(samples: Sequence[tuple[str, str]], steps: int = 60, penalty: float = 1e-4, seed: int = 1) -> WordCrf:
    """Fits the model to (fragment of text, language) pairs.

    Chains are spliced from runs of different fragments, so that transitions
    between languages are learned as well.
    """
    rng = np.random.default_rng(seed)
    runs = [(w, lang) for text, lang in sorted(samples) if (w := _WORD.findall(text.lower()))]
    languages = sorted({lang for _, lang in runs})
    if not languages:
        return WordCrf([], {}, np.zeros((1, 0)), np.zeros((0, 0)))
    counts = Counter(f for words, _ in runs for w in words for f in word_features(w))
    index = {f: i for i, f in enumerate(sorted(f for f, n in counts.items() if n >= 3), 1)}
    k = len(languages)
    model = WordCrf(languages, index, np.zeros((len(index) + 1, k)), np.zeros((k, k)))

    chains: list[list[tuple[str, int]]] = []
    for i in rng.permutation(len(runs)):
        words, lang = runs[i]
        tagged = [(w, languages.index(lang)) for w in words]
        if chains and len(chains[-1]) < 100 and rng.random() < 0.5:
            chains[-1] += tagged
        else:
            chains.append(tagged)
    chains.sort(key=len, reverse=True)
    lengths = np.array([len(c) for c in chains])
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for c in chains for w, _ in c))}
    at = np.array([vocabulary[w] for c in chains for w, _ in c])
    gold = np.array([lang for c in chains for _, lang in c])
    flat, starts = model.numbers(list(vocabulary))
    owner = np.repeat(np.arange(len(vocabulary)), np.diff(np.append(starts, len(flat))))
    inner = np.ones(len(at), bool)
    inner[np.cumsum(lengths) - 1] = False
    before = np.flatnonzero(inner)
    observed = np.zeros((k, k))
    np.add.at(observed, (gold[before], gold[before + 1]), 1)

    truth = np.eye(k)[gold]
    moments = [np.zeros_like(model.weights), np.zeros_like(model.transitions)]
    for _ in range(steps):
        scores = np.add.reduceat(model.weights[flat], starts, axis=0)[at]
        forward, backward, potential, pairs = messages(scores, lengths, model.transitions)
        both = forward * backward
        wrong = both / both.sum(axis=1, keepdims=True) - truth
        by_word = np.stack([np.bincount(at, wrong[:, j], len(vocabulary)) for j in range(k)], axis=1)
        gradient = np.stack([np.bincount(flat, by_word[owner, j], len(model.weights)) for j in range(k)], axis=1)
        joint = forward[before][:, :, None] * pairs * (backward * potential)[before + 1][:, None, :]
        expected = (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        for value, slope, moment, rate in ((model.weights, gradient / len(at) + penalty * model.weights, moments[0], 0.2),
                                           (model.transitions, (expected - observed) / len(at), moments[1], 0.1)):
            moment += slope ** 2
            value -= rate * slope / np.sqrt(moment + 1e-12)
    return model


def fragments(docs: DataFrame, text: str, language: str, per_language: int, words: int = 60,
              most_chars: int = 2000) -> list[tuple[str, str]]:
    """A fragment of ``words`` words, or of ``most_chars`` characters where words are
    longer than that or not parted by spaces, from each of the first ``per_language``
    different texts of every language in the order of their hashes, or from
    all if there are fewer.  Copies of a text count once."""
    labelled = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        F.col(text).alias("text"), F.col(language).alias("lang"), F.xxhash64(text).alias("at"))
    counts = labelled.select("lang", "at").distinct().groupBy("lang").count().collect()
    if not counts:
        return []
    # Hashes are spread evenly, so twice the part needed surely holds enough texts, and few more.
    part = {r["lang"]: min(1.0, (2 * per_language + 30) / r["count"]) for r in counts}
    last = F.create_map(*[F.lit(x) for lang, p in part.items() for x in (lang, min(int(p * 2 ** 64) - 2 ** 63, 2 ** 63 - 1))])
    chosen = labelled.where(F.col("at") <= last[F.col("lang")]).distinct()
    parts = F.split("text", " ")
    start = F.pmod(F.hash("text"), F.greatest(F.size(parts) - words + 1, F.lit(1))) + 1
    fragment = F.left(F.array_join(F.slice(parts, start, F.lit(words)), " "), F.lit(most_chars))
    rows = chosen.select("lang", "at", fragment.alias("text")).collect()
    by_language: dict[str, list[tuple[int, str]]] = defaultdict(list)
    for r in rows:
        by_language[r["lang"]].append((r["at"], r["text"]))
    return [(fragment, lang) for lang, found in by_language.items() for _, fragment in sorted(found)[:per_language]]


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  learn_from: Column | None = None, per_language: int = 1000) -> WordCrf:
    """A model from the labelled documents for which ``learn_from`` holds."""
    rows = docs if learn_from is None else docs.where(learn_from)
    rows = rows.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    return fit(fragments(rows, "text", "lang", per_language))


def identify(docs: DataFrame, model: WordCrf, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score): one row per document.

    ``und`` with score 0 stands for a null text, one without letters, and for
    everything if the model has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.index, model.weights, model.transitions))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = WordCrf(*shared.value)
        for batch in batches:
            labels, scores = own.predict(batch["text"].tolist())
            yield pd.DataFrame({"id": batch["id"], "lang_pred": labels, "score": scores})

    schema = T.StructType([source.schema["id"], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return source.mapInPandas(run, schema)
