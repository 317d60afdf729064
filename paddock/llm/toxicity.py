"""Score texts for toxicity and locate the offending sentences, learning from labels of whole texts only.

Multiple-instance learning: a text is toxic if at least one of its sentences is. Each sentence gets a
probability from a logistic model over its words and their beginnings, and the text's score is the
noisy-or of its sentences, ``1 - product(1 - p)``. Training follows the gradient of the texts' labels
through the noisy-or, so that the weights settle on the sentences that explain the labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.store import free_name

# The most labelled texts that training uses; it runs on the driver, so this bounds its memory.
TRAINING_TEXTS = 4_000
# Words that a task remembers before it starts afresh.
REMEMBERED = 100_000

sentences = re.compile(r"[^.!?\n]*[.!?\n]?").findall
words = re.compile(r"[^\W\d_]+").findall


def features(word: str) -> tuple[str, ...]:
    """A word in lower case, and its first four and five letters, which catch inflected forms."""
    return (word, *(f"{word[:n]}*" for n in (4, 5) if len(word) > n))


class Model(dict):
    """Feature weights and the bias of a sentence; scores whole texts."""

    def __init__(self, weights: dict[str, float], bias: float):
        super().__init__()
        self.weights, self.bias = weights, bias

    def __reduce__(self):
        return Model, (self.weights, self.bias)

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = weight = sum(self.weights.get(f, 0.0) for f in features(word))
        return weight

    def sentence_scores(self, text: str) -> Iterator[tuple[str, float]]:
        """Each sentence with the probability that it is toxic."""
        for sentence in sentences(text):
            if found := words(sentence.lower()):
                yield sentence, float(1 / (1 + np.exp(-self.bias - sum(map(self.__getitem__, found)))))

    def score(self, text: str | None) -> float:
        """The noisy-or of the sentences; texts without words score 0."""
        total = [sum(map(self.__getitem__, found)) for s in sentences((text or "").lower()) if (found := words(s))]
        return float(-np.expm1(-np.logaddexp(0, np.array(total) + self.bias).sum())) if total else 0.0


def train(texts: list[str | None], toxic: list[int], weight: list[float] | None = None, steps: int = 400,
          penalty: float = 1e-5, least_excess: float = 4.0, least_texts: int = 3) -> Model:
    """Fit the weights to labels of whole texts by gradient steps on their likelihood.

    ``weight`` counts a text as that many. Only features that toxic texts hold more often than chance
    explains take part: by ``least_excess`` standard deviations, and in ``least_texts`` texts or more.
    Without texts of both labels the model has no weights, and scores the share of toxic ones.
    """
    label = np.array(toxic, float)
    weight = np.ones(len(label)) if weight is None else np.array(weight, float)
    held = lambda t: {f for word in set(words((t or "").lower())) for f in features(word)}
    toxic_counts = Counter(f for t, y in zip(texts, label) if y for f in held(t))
    toxic_counts = {f: k for f, k in toxic_counts.items() if k >= least_texts}
    all_counts = Counter(f for t in texts for f in held(t) if f in toxic_counts)
    share = label.mean() if len(label) else 0.0
    number = {f: i for i, f in enumerate(
        f for f, k in toxic_counts.items()
        if k - all_counts[f] * share >= least_excess * (all_counts[f] * share * (1 - share)) ** 0.5)}
    names, text_of, pairs = list(number), [], []
    for i, t in enumerate(texts):
        for sentence in sentences((t or "").lower()):
            if found := set(words(sentence)):
                pairs += [(len(text_of), k) for k in {number[f] for w in found for f in features(w) if f in number}]
                text_of.append(i)
    text_of = np.array(text_of, int)
    if not len(text_of) or not 0 < label.mean() < 1:
        rate = float(np.clip(label.mean() if len(label) else 0.0, 1e-6, 1 - 1e-6))
        return Model({}, float(np.log(rate / (1 - rate))))
    row, column = np.array(pairs, int).reshape(-1, 2).T
    value = np.zeros(len(names) + 1)  # the last is the bias
    value[-1] = np.log(np.average(label, weights=weight) * len(label) / len(text_of))
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        logit = value[-1] + np.bincount(row, value[column], len(text_of))
        total = np.bincount(text_of, np.logaddexp(0, logit), len(label))  # -log(1 - score)
        pull = weight * np.where(label > 0, 1 / np.expm1(np.clip(total, 1e-9, 700)), -1.0)
        by_sentence = pull[text_of] / (1 + np.exp(-logit))
        slope = np.append(np.bincount(column, by_sentence[row], len(names)), by_sentence.sum()) / weight.sum()
        slope[:-1] -= penalty * value[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        value += 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Model({f: float(v) for f, v in zip(names, value) if abs(v) > 1e-3}, float(value[-1]))


def train_on(docs: DataFrame, labels: DataFrame, most_texts: int = TRAINING_TEXTS) -> Model:
    """Train on documents (doc_id, text) that ``labels`` (doc_id, toxic) marks 0 or 1.

    Takes up to half of ``most_texts`` from each label, picked by a hash of their ids, and weighs them
    to the shares they have among all labels.
    """
    labels = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    shares = {r.toxic: r.n for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    picked = None
    for toxic in (0, 1):
        some = labels.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts // 2)
        picked = some if picked is None else picked.union(some)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").orderBy("doc_id", "text").collect()
    found = Counter(r.toxic for r in rows)
    return train([r.text for r in rows], [r.toxic for r in rows], [shares[r.toxic] / found[r.toxic] for r in rows])


def score(df: DataFrame, text: str, model: Model, name: str = "score") -> DataFrame:
    """``df`` with the score of each text, from 0 to 1; texts that are null or have no words score 0.

    Every row is scored on its own, so repeated rows agree and an empty table stays empty. If ``df``
    has a column of that name already, the new one starts with an underscore.
    """
    model, at = df.sparkSession.sparkContext.broadcast(model), df.columns.index(text)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(model.value.weights, model.value.bias)  # what it remembers goes with the task
        for batch in batches:
            scores = pa.array([own.score(t.as_py()) for t in batch.column(at)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, free])

    free = free_name(df, name)
    return df.mapInArrow(scored, T.StructType([*df.schema, T.StructField(free, T.DoubleType())]))


def offending_sentences(df: DataFrame, key: str, text: str, model: Model, least: float = 0.5) -> DataFrame:
    """(``key``, position, sentence, score) of every sentence that scores ``least`` or more."""
    model = df.sparkSession.sparkContext.broadcast(model)

    @F.udf("array<struct<position: int, sentence: string, score: double>>")
    def found(text: str | None):
        scored = enumerate(model.value.sentence_scores(text or ""))
        return [(i, sentence, p) for i, (sentence, p) in scored if p >= least]

    return df.select(key, F.inline(found(text)))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of all, by the checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of the labelled ones is held out to measure it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = score(docs, "text", train_on(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
