"""Toxicity of whole texts: a weighted lexicon matched by an Aho-Corasick automaton.

Texts are folded first, so that look-alike letters and digits (Cyrillic
letters, ``1`` for ``i`` or ``l``, ``0`` for ``o``, ``$`` for ``s``) match the plain word.
The lexicon holds beginnings of words, weighted by how much more often labelled
toxic documents hold them than others do. The longest match at each word
counts; exception phrases are longer entries of weight zero, so they switch off
the insult inside them. The summed weight is normalised by the text's length,
and a logistic curve turns it into a score.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import table_path

# Harmless phrases that begin like an insult.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "scum line", "clown fish", "clownfish", "pathetic fallacy")

# Letters of other scripts, digits and signs that stand for a Latin letter.
LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o",
    "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
    "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
    "l": "i",
}

TRAINING_ROWS = 10_000
LEXICON_SIZE = 5_000
# An entry must occur in this share of the toxic training texts, or it may be there by chance.
COMMON = 0.012
SHORTEST, LONGEST = 4, 12


class _Folding(dict):
    """A translation table filled as characters are met: one folded letter, or a space for what is no letter."""

    def __missing__(self, code: int) -> str:
        char = unicodedata.normalize("NFKC", chr(code)).lower()[:1]
        char = LOOK_ALIKES.get(char, char)
        self[code] = char if char.isalnum() or unicodedata.combining(char) else " "
        return self[code]


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """The text in folded lower-case letters, with a space before its first word and after its last."""
    return f" {(text or '').translate(_FOLDING)} "


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    curve: tuple[float, ...]

    def automaton(self) -> ahocorasick.Automaton:
        """Each entry begins with a space, so it matches at the start of a word only."""
        automaton = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            automaton.add_word(entry, weight)
        for phrase in EXCEPTIONS:
            automaton.add_word(fold(phrase).rstrip(), 0.0)
        automaton.make_automaton()
        return automaton


def _features(automaton: ahocorasick.Automaton, text: str | None) -> tuple[float, float]:
    """Constant, and the matched weight by the number of words on a logarithmic scale."""
    folded = fold(text)
    total = sum(weight for _, weight in automaton.iter_long(folded)) if len(automaton) else 0.0
    words = max(10, len(folded.split()))
    return 1.0, float(np.log1p(100 * total / words))


def _fit_curve(x: np.ndarray, y: np.ndarray, steps: int = 50, ridge: float = 1e-2) -> tuple[float, ...]:
    """Logistic regression by Newton's method."""
    curve = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (y - p) - ridge * curve
        curve += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1]), slope)
    return tuple(curve.tolist())


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """(text, toxic) of up to ``rows`` labelled documents, chosen by a hash of the id.

    Only ids are shuffled. The chosen ones, at most ``rows``, are sent to the tasks that read the texts.
    """
    chosen = labels.where("toxic is not null").join(docs.select("doc_id"), "doc_id", "left_semi").select(
        "doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def fit_toxicity(labelled: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn lexicon weights and the score's curve from (text, toxic) rows.

    At most ``rows`` rows are used, chosen by a hash of the text. Rows without
    a label are left out. Without rows of both labels nothing is toxic.
    """
    sample = labelled.where("toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic")).orderBy(
        F.xxhash64("text"), "toxic").limit(rows)
    counted: dict[int, Counter] = {0: Counter(), 1: Counter()}
    texts = [(row.text, int(row.toxic > 0)) for row in sample.toLocalIterator()]
    labels = Counter(y for _, y in texts)
    if len(labels) < 2:
        return ToxicityModel({}, (-6.0, 0.0))
    for text, y in texts:
        words = set(fold(text).split())
        counted[y].update({f" {w[:n]}" for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)})
    weights = {}
    for entry, held in counted[1].items():
        weight = np.log((held + 0.5) / (labels[1] + 1)) - np.log((counted[0][entry] + 0.5) / (labels[0] + 1))
        if held >= max(3, COMMON * labels[1]) and weight > 1:
            weights[entry] = float(weight)
    top = sorted(weights, key=lambda e: (-weights[e] * counted[1][e], e))[:LEXICON_SIZE]
    model = ToxicityModel({e: weights[e] for e in top}, ())
    automaton = model.automaton()
    x = np.array([_features(automaton, text) for text, _ in texts])
    return ToxicityModel(model.weights, _fit_curve(x, np.array([y for _, y in texts], dtype=float)))


def with_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``name`` from 0 to 1, replacing one of that name.

    Null and empty texts get the score of a text without any match.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton, curve = shared.value.automaton(), np.array(shared.value.curve)
        for texts in batches:
            z = np.array([_features(automaton, text) for text in texts]).reshape(-1, 2) @ curve
            yield pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return docs.withColumn(name, score("text"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity; a quarter of the documents is held out from training."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "toxic")
    model = fit_toxicity(labelled_texts(docs.where(~held_out), labels))
    return with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))
