"""Toxicity scores from a support vector machine with a subsequence string kernel.

Two words are alike when they share ordered characters, even with gaps between them, so an insult
with inserted characters stays close to the plain one. Sentences are compared by summing over their
words. Nyström landmarks, words taken from the labelled sentences, turn the kernel into a fixed
number of features, on which a linear machine is trained. Because the kernel is a sum over common
subsequences, the trained machine folds into one weight per subsequence: scoring a word is a few
table look-ups, done once for each distinct word.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.tables import documents_of
from cadence.llm.words import mix

#: Characters in a subsequence, the most places it may span, and the price of each gap.
LENGTH, SPAN, DECAY = 4, 7, 0.5
STEPS = [(0, *s) for s in combinations(range(1, SPAN), LENGTH - 1)]
TABLE_BITS = 20
LANDMARKS = 240
REMEMBERED_WORDS = 500_000
#: Sentences worked on together while training; bounds the memory beside the table of their features.
SENTENCES_AT_ONCE = 1000

SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n")
#: Letters set apart by single spaces, as in "i d i o t".
SPELLED = re.compile(r"(?<!\S)\w(?: \w(?!\S)){2,}")
#: Marks set between or around the letters of a word.
INSERTED = re.compile(r"[\W_]+")


def sentences(text: str) -> list[str]:
    """Lower-cased sentences; words spelled out letter by letter are joined."""
    text = SPELLED.sub(lambda m: m[0].replace(" ", ""), text.lower())
    return [s for s in SENTENCE_END.split(text) if s and not s.isspace()]


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word number, table slot, weight) of every gapped subsequence; each word has unit weight.

    A mark before and after a word lets a subsequence tell its start and end.
    """
    points = np.frombuffer("".join(f"\x02{w}\x03" for w in words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    sizes = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
    owner = np.repeat(np.arange(len(words)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(points))
    found = []
    for step in STEPS:
        at = np.flatnonzero(left > step[-1])
        value = np.zeros(len(at), np.uint64)
        for k in step:
            value = value * np.uint64(0x9E3779B97F4A7C15) + points[at + k]
        slot = (mix(value) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        found.append((owner[at], slot, np.full(len(at), DECAY ** (step[-1] + 1 - LENGTH))))
    owner, slot, weight = map(np.concatenate, zip(*found))
    norm = np.sqrt(np.bincount(owner, weight**2, len(words)))
    return owner, slot, weight / np.maximum(norm, 1e-9)[owner]


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Similarity of each word to each landmark, from 0 to about 1."""
    owner, slot, weight = subsequences(landmarks)
    used, column = np.unique(slot, return_inverse=True)
    table = np.zeros((len(used), len(landmarks)))
    np.add.at(table, (column, owner), weight)
    result = np.zeros((len(words), len(landmarks)))
    for a in range(0, len(words), 5000):
        owner, slot, weight = subsequences(words[a : a + 5000])
        at = np.minimum(np.searchsorted(used, slot), len(used) - 1)
        hit = np.flatnonzero(used[at] == slot)
        hit = hit[np.argsort(owner[hit], kind="stable")]
        for b in range(0, len(hit), 20_000):
            part = hit[b : b + 20_000]
            starts = np.flatnonzero(np.append(True, np.diff(owner[part]) > 0))
            result[a + owner[part][starts]] += np.add.reduceat(table[at[part]] * weight[part, None], starts)
    return result


def _fit_linear(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float, hinge: bool) -> np.ndarray:
    """Newton steps for a linear machine (squared hinge) or a logistic curve; y is 1 or -1."""
    penalty = np.append(np.full(x.shape[1], ridge), 1e-6)
    beta = np.zeros(len(penalty))
    for _ in range(25):
        gradient, curvature = penalty * beta, np.diag(penalty)
        for a in range(0, len(x), SENTENCES_AT_ONCE):
            rows = slice(a, a + SENTENCES_AT_ONCE)
            part = np.hstack([x[rows], np.ones((len(x[rows]), 1))])
            margin = y[rows] * (part @ beta)
            if hinge:
                active = weight[rows] * (margin < 1)
                slope, curve = -active * y[rows] * (1 - margin), active
            else:
                chance = 1 / (1 + np.exp(np.clip(margin, -30, 30)))
                slope, curve = -weight[rows] * y[rows] * chance, weight[rows] * chance * (1 - chance)
            gradient += part.T @ slope
            curvature += (part * curve[:, None]).T @ part
        step = np.linalg.solve(curvature, gradient)
        beta = beta - step
        if np.abs(step).max() < 1e-3 * np.abs(beta).max():
            break
    return beta


@dataclass
class ToxicityModel:
    """Weight of each subsequence, and the curve from a text's sentence scores to a probability."""

    weights: np.ndarray
    curve: np.ndarray

    def __post_init__(self):
        self.known: dict[str, float] = {}

    def __getstate__(self):
        return {"weights": self.weights, "curve": self.curve}

    def __setstate__(self, state):
        self.__dict__.update(state, known={})

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known, new = {}, list(words)
        for a in range(0, len(new), 5000):
            part = new[a : a + 5000]
            plain = [INSERTED.sub("", w) or w for w in part]  # "st*up*id" is read as both forms
            forms = list({*part, *plain})
            owner, slot, weight = subsequences(forms)
            scores = dict(zip(forms, np.bincount(owner, self.weights[slot] * weight, len(forms)).tolist()))
            self.known.update((w, max(scores[w], scores[p])) for w, p in zip(part, plain))

    def evidence(self, texts: list[str]) -> np.ndarray:
        """Highest and second highest sentence score of each text, not below zero."""
        found = np.zeros((len(texts), 2))
        for i, text in enumerate(texts):
            split = [s.split() for s in sentences(text)]
            self.learn(set().union(*split))
            scores = sorted((sum(map(self.known.__getitem__, words)) for words in split), reverse=True)[:2]
            found[i, : len(scores)] = np.clip(scores, 0, None)
        return found

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(texts) @ self.curve[:-1] + self.curve[-1], -30, 30)))


def fit(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Train on labelled texts, in any order. With one kind of label only, every text gets its share."""
    texts, labels = zip(*sorted(zip(texts, labels))) if texts else ((), ())
    y = np.where(np.array(labels, np.int64) == 1, 1.0, -1.0)
    if len(set(y.tolist())) < 2:
        return ToxicityModel(np.zeros(1 << TABLE_BITS), np.array([0.0, 0.0, 4.0 if len(y) and y[0] > 0 else -4.0]))
    split = [[s.split() for s in sentences(t)] for t in texts]
    owner = np.array([i for i, s in enumerate(split) for _ in s])
    rows = [words for s in split for words in s]
    names = {w: k for k, w in enumerate(sorted({w for words in rows for w in words}))}

    # Landmarks: the words whose share of toxic texts differs most from their share of others.
    share = np.zeros((2, len(names)))
    for kind, s in zip((y > 0).astype(int), split):
        share[kind, [names[w] for w in {w for words in s for w in words}]] += 1
    share /= np.array([[max(1, (y < 0).sum())], [max(1, (y > 0).sum())]])
    order = np.argsort(-np.abs(share[1] - share[0]), kind="stable")[:LANDMARKS]
    vocabulary = list(names)
    landmarks = [vocabulary[k] for k in order]

    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks))
    good = values > 1e-3 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    x = np.zeros((len(rows), root.shape[1]))
    for a in range(0, len(rows), SENTENCES_AT_ONCE):
        part = rows[a : a + SENTENCES_AT_ONCE]
        local = {w: k for k, w in enumerate({w for words in part for w in words})}
        by_word = kernel(list(local), landmarks) @ root
        for k, words in enumerate(part, a):
            x[k] = by_word[[local[w] for w in words]].sum(axis=0)

    # A toxic text may have harmless sentences: after each fit only its worst ones count as toxic.
    positive = y[owner] > 0
    use = np.ones(len(rows), bool)
    for _ in range(4):
        share_of = np.where(positive, 0.5 / max(1, (positive & use).sum()), 0.5 / max(1, (~positive).sum())) * len(rows)
        beta = _fit_linear(x, y[owner], share_of * use, 1.0, hinge=True)
        score = x @ beta[:-1]
        best = np.full(len(texts), -np.inf)
        np.maximum.at(best, owner, score)
        use = ~positive | (score >= best[owner] - 1e-9) | (score >= 0.5 * np.maximum(best[owner], 0.5))
    slots, slot, weight = subsequences(landmarks)
    weights = np.bincount(slot, weight * (root @ beta[:-1])[slots], 1 << TABLE_BITS)
    model = ToxicityModel(weights, np.zeros(3))
    model.curve = _fit_linear(model.evidence(texts), y, np.ones(len(y)), 0.01, hinge=False)
    return model


def sampled_labels(docs: DataFrame, labels: DataFrame, per_label: int) -> list[tuple[str, int]]:
    """At most ``per_label`` labelled texts of each label, picked by a hash of their id.

    The ids are picked first, so no other text leaves its task.
    """
    known = docs.where("text IS NOT NULL").select("doc_id")
    rows = labels.where("toxic IN (0, 1)").select("doc_id", "toxic").join(known, "doc_id", "left_semi").distinct()
    picked = [rows.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for label in (1, 0)]
    # Ids may be shared, so the bound holds for the texts as well.
    texts = docs.where("text IS NOT NULL").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    found = [texts.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(per_label).select("text", "toxic") for label in (1, 0)]
    return [tuple(r) for part in found for r in part.collect()]


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out: Column | None = None, per_label: int = 1000) -> DataFrame:
    """Score every document from 0 to 1; higher means that label 1 is likelier.

    labels has doc_id and toxic (0 or 1; others are ignored). Training uses at most ``per_label``
    texts of each label, the only rows that reach the driver; rows of labels where ``held_out``
    holds are never learned from. NULL and empty texts get the score of a text without evidence,
    and so does everything if no label can be learned. Repeated rows are scored alike.

    Returns (doc_id, score).
    """
    source = documents_of(docs)
    if held_out is not None:
        labels = labels.where(~held_out)
    sample = sampled_labels(source, labels, per_label)
    model = docs.sparkSession.sparkContext.broadcast(fit([t for t, _ in sample], [y for _, y in sample]))

    def run(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.value.scores(texts))], ["doc_id", "score"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, score double")
