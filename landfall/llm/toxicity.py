"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A document is toxic when at least one of its sentences is, so its score is the noisy-or
of its sentences' scores.  Sentence scores are logistic in the words and in how words
begin, so that rare forms of an offending word count as well; the weights are fitted so
that the noisy-or agrees with the documents' labels.  The fitted model then names the
sentences that made a document toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm import tokens
from landfall.llm.common import saved

# Words are known by themselves and by their first characters, this many.
BEGINNINGS = (4, 5, 6, 7, 8)
# The model is fitted in one task on at most this many labelled documents and bytes of
# text, chosen by a hash of their ids.  It takes some 25 bytes of memory for a byte of text.
TRAINING_DOCUMENTS, TRAINING_BYTES = 10_000, 32_000_000
# No id may fill more than this part of either bound.
LARGEST_PART = 0.01
# Steps that choose the features, under a penalty, and steps that then weigh them without it.
CHOOSING_STEPS = 100
WEIGHING_STEPS = 150
LEARNING_RATE = 0.5
# A feature gets a weight when toxic documents hold it more often than chance explains, by
# this many standard deviations.
MIN_DEVIATIONS = 3
# In how many training documents a feature must stand, and the penalty on weights.  Each
# pair is tried on a part of the training documents; the one that misjudges fewest of the
# rest, one document in VALIDATION, is taken.
SETTINGS = tuple((documents, sparsity) for documents in (3, 8) for sparsity in (1e-3, 3e-4, 1e-4))
VALIDATION = 4
OFFENDING = 0.5

_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?\n")] = True


def sentences(w: tokens.Words) -> tuple[np.ndarray, np.ndarray]:
    """The sentence number of each word, and the document of each sentence.

    A sentence ends at a full stop, an exclamation or question mark, or a line break.
    """
    ends = np.cumsum(_ENDS[w.data]) if len(w.data) else np.zeros(0, np.int64)
    if not len(w.start):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = ends[w.start]
    new = np.concatenate([[True], (np.diff(place) != 0) | (np.diff(w.doc) != 0)])
    return np.cumsum(new) - 1, w.doc[new]


def features(w: tokens.Words) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words and of their beginnings, and the place of the word each belongs to."""
    sums = tokens.prefix_sums(w.data)
    heads = np.flatnonzero((w.data & 0xC0) != 0x80)  # the first byte of each character
    first = np.searchsorted(heads, w.start)
    heads = np.append(heads, np.full(max(BEGINNINGS) + 1, len(w.data)))
    keys, words = [w.key], [np.arange(len(w.key))]
    for n in BEGINNINGS:
        end = heads[first + n]
        longer = np.flatnonzero(end < w.end)
        keys.append(tokens.range_keys(sums, w.start[longer], end[longer]))
        words.append(longer)
    return np.concatenate(keys), np.concatenate(words)


class Examples(NamedTuple):
    """Labelled documents: ``feature`` and ``sentence`` run over features found, ``doc`` over sentences."""

    feature: np.ndarray
    sentence: np.ndarray
    doc: np.ndarray
    toxic: np.ndarray

    def only(self, chosen: np.ndarray) -> Examples:
        """The chosen documents."""
        stays = chosen[self.doc]
        found = stays[self.sentence]
        return Examples(self.feature[found], (np.cumsum(stays) - 1)[self.sentence[found]],
                        (np.cumsum(chosen) - 1)[self.doc[stays]], self.toxic[chosen])

    def telling(self, n_features: int, min_documents: int) -> Examples:
        """Without the features that say nothing about toxicity or stand in too few documents."""
        seen = np.unique(self.doc[self.sentence] * n_features + self.feature)
        doc, feature = np.divmod(seen, n_features)
        n = np.bincount(feature, minlength=n_features)
        n_toxic = np.bincount(feature[self.toxic[doc]], minlength=n_features)
        rate = self.toxic.mean()
        found = ((n >= min_documents) & (n_toxic - n * rate > MIN_DEVIATIONS * np.sqrt(n * rate * (1 - rate))))[self.feature]
        return self._replace(feature=self.feature[found], sentence=self.sentence[found])

    def scores(self, weights: np.ndarray, bias: float) -> np.ndarray:
        z = np.bincount(self.sentence, weights[self.feature], len(self.doc)) + bias
        return 1 - np.exp(np.bincount(self.doc, -np.logaddexp(0, z), len(self.toxic)))


def weighed(examples: Examples, n_features: int, sparsity: float) -> tuple[np.ndarray, float]:
    """Weights per feature and the bias."""
    feature, sentence, doc, toxic = examples
    used, feature = np.unique(feature, return_inverse=True)
    weights, bias = np.zeros(len(used)), -6.0
    squares, bias_square = np.full(len(used), 1e-8), 1e-8
    for i in range(CHOOSING_STEPS + WEIGHING_STEPS):
        z = np.bincount(sentence, weights[feature], len(doc)) + bias
        p = np.exp(-np.logaddexp(0, -z))
        clean = np.minimum(np.exp(np.bincount(doc, -np.logaddexp(0, z), len(toxic))), 1 - 1e-9)
        pull = np.where(toxic, -clean / (1 - clean), 1.0) / len(toxic)
        slope = p * pull[doc]
        gradient = np.bincount(feature, slope[sentence], len(used))
        squares += gradient ** 2
        step = LEARNING_RATE / np.sqrt(squares)
        weights -= step * gradient
        if i < CHOOSING_STEPS:  # features that explain little are set back to exactly nothing
            weights = np.sign(weights) * np.maximum(np.abs(weights) - step * sparsity, 0)
        if i == CHOOSING_STEPS - 1:
            keep = weights[feature] != 0
            feature, sentence = feature[keep], sentence[keep]
        bias_square += slope.sum() ** 2
        bias -= LEARNING_RATE * slope.sum() / np.sqrt(bias_square)
    every = np.zeros(n_features)
    every[used] = weights
    return every, float(bias)


def fit(examples: Examples, n_features: int) -> tuple[np.ndarray, float]:
    """Weights per feature and the bias, under the settings that do best on documents set aside."""
    aside = np.arange(len(examples.toxic)) % VALIDATION == VALIDATION - 1
    learnt, judged = examples.only(~aside), examples.only(aside)

    def misjudged(setting: tuple[int, float]) -> int:
        model = weighed(learnt.telling(n_features, setting[0]), n_features, setting[1])
        return int(((judged.scores(*model) >= OFFENDING) != judged.toxic).sum())

    min_documents, sparsity = min(SETTINGS, key=misjudged)
    return weighed(examples.telling(n_features, min_documents), n_features, sparsity)


def sampled(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            max_documents: int = TRAINING_DOCUMENTS, max_bytes: int = TRAINING_BYTES,
            size_col: str | None = None) -> DataFrame:
    """Labelled documents to learn from: as many as fit both bounds, in order of a hash of their ids.

    Ids whose texts fill more than a hundredth of a bound are left out, so one long text never
    takes the place of many.  So are rows without an id.

    ``size_col`` names a column with the bytes of each text.  Where labels are joined to the
    documents, take it before the join: then only sizes are shuffled until the choice is made.
    """
    size = F.octet_length(text_col) if size_col is None else F.col(size_col)
    sizes = (labelled.groupBy(F.col(id_col).alias("chosen"))
             .agg(F.count("*").alias("n"), F.coalesce(F.sum(size), F.lit(0)).alias("bytes"))
             .filter(F.col("chosen").isNotNull() & (F.col("n") <= max(1, LARGEST_PART * max_documents))
                     & (F.col("bytes") <= LARGEST_PART * max_bytes)))
    order = [F.xxhash64("chosen"), "chosen"]
    so_far = Window.partitionBy(F.lit(0)).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chosen = (sizes.orderBy(*order).limit(max_documents)
              .select("chosen", F.sum("n").over(so_far).alias("documents"), F.sum("bytes").over(so_far).alias("bytes"))
              .filter((F.col("documents") <= max_documents) & (F.col("bytes") <= max_bytes)))
    return labelled.join(saved(chosen.select("chosen"), "training-documents"), F.col(id_col) == F.col("chosen"), "left_semi")


def fitted(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           label_col: str = "toxic") -> tuple[np.ndarray, np.ndarray, float]:
    """Keys of features with a weight, in order, their weights and the bias, from documents labelled 0 or 1.

    The documents meet in one task, so pass a bounded number of them (see ``sampled``).
    Rows without a label are left out.  Without any toxic or any clean document the model
    has no weights and scores every text near 0.
    """
    sample = (labelled.filter(F.col(label_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label"))
              .repartition(1).sortWithinPartitions("id"))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sentence, doc, toxic, n_docs, n_sentences = [], [], [], [], 0, 0
        for batch in batches:
            toxic.append(np.asarray(batch.column(2).to_pylist(), np.int64) == 1)
            for w in tokens.words(batch.column(1), tokens.NOT_ALPHANUMERIC):
                of_word, of_sentence = sentences(w)
                keys, words = features(w)
                key.append(keys)
                sentence.append(of_word[words] + n_sentences)
                doc.append(of_sentence + n_docs + w.first)
                n_sentences += len(of_sentence)
            n_docs += len(batch)
        labels = np.concatenate(toxic) if toxic else np.zeros(0, bool)
        used, weights, bias = np.zeros(0, np.uint64), np.zeros(0), -6.0
        if key and labels.any() and not labels.all():
            used, feature = np.unique(np.concatenate(key), return_inverse=True)
            key.clear()
            weights, bias = fit(Examples(feature, np.concatenate(sentence), np.concatenate(doc), labels), len(used))
            used, weights = used[weights != 0], weights[weights != 0]
        yield pa.RecordBatch.from_pydict({"keys": [used.view(np.int64)], "weights": [weights], "bias": [bias]})

    model = sample.mapInArrow(train, "keys array<long>, weights array<double>, bias double").first()
    if model is None:
        return np.zeros(0, np.uint64), np.zeros(0), -6.0
    return np.array(model["keys"], np.int64).view(np.uint64), np.array(model["weights"], float), model["bias"]


def toxicity_scores(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], id_col: str = "doc_id",
                    text_col: str = "text", offending: float = OFFENDING) -> DataFrame:
    """One row per document: its ``score`` (0 to 1) and the ``sentences`` that score over ``offending``.

    Null, empty and wordless texts have no sentence and score 0.  Rows are scored one by
    one, so repeated ids, ties and extra columns make no difference.  A null id stays null.
    """
    used, values, bias = model
    schema = pa.schema([("id", pa.int64()), ("score", pa.float64()), ("sentences", pa.list_(pa.string()))])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, found = np.zeros(len(batch)), [[] for _ in range(len(batch))]
            for w in tokens.words(batch.column(1), tokens.NOT_ALPHANUMERIC):
                of_word, of_sentence = sentences(w)
                z = np.full(len(of_sentence), bias)
                if len(used):
                    keys, words = features(w)
                    at = np.minimum(np.searchsorted(used, keys), len(used) - 1)
                    known = np.flatnonzero(used[at] == keys)
                    z += np.bincount(of_word[words[known]], values[at[known]], len(of_sentence))
                clean = np.exp(np.bincount(of_sentence, -np.logaddexp(0, z), w.n_docs))
                scores[w.first:w.first + w.n_docs] = 1 - clean
                for s in np.flatnonzero(z > np.log(offending / (1 - offending))):
                    a, b = np.searchsorted(of_word, [s, s + 1])
                    text = w.data[w.start[a]:w.end[b - 1]].tobytes().decode("utf-8", "replace")
                    found[w.first + of_sentence[s]].append(text)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(found, pa.list_(pa.string()))],
                                             schema=schema)

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(score, "id long, score double, sentences array<string>").withColumnRenamed("id", id_col))
