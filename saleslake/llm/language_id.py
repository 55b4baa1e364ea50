"""Language identification by averaged hashed subword embeddings and a linear softmax.

A text is the average of the embeddings of its subwords (1 to 4 characters of a
letter run and its boundaries), hashed into a fixed table; a softmax over that
average gives the language. Embeddings and softmax are
trained together by stochastic gradient descent in numpy, on a bounded sample
of labelled rows. Part of the sample is held back to calibrate the
probabilities, and predictions more likely wrong than right are rejected.

Both layers are linear, so their product is one small table of subword scores.
Executors score whole texts in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.plans.tables import load
from saleslake.session import ship_package

BUCKETS = 1 << 16
UNKNOWN = "und"
LEAST_SCORE = 0.5  # a prediction below it is more likely wrong than right
BLOCK = 1 << 20  # characters looked at in one go


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def subword_counts(text: str) -> np.ndarray:
    """How often each hash bucket occurs among the text's subwords; all zero without a letter."""
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(text), BLOCK):
        points = np.frombuffer(f" {text[at : at + BLOCK].lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[points]
        points = np.where(letter, points, np.uint32(32))
        mixed, found = np.zeros(len(points), np.uint32), []
        for n in range(1, 5):
            # Each value covers n characters, of which only the first and last may lie outside the letter run.
            mixed = mixed[: len(points) - n + 1] * np.uint32(0x01000193) ^ points[n - 1 :] * np.uint32(0x9E3779B1)
            if n == 1:
                whole = letter
            elif n == 2:
                whole = letter[:-1] | letter[1:]
            elif n == 3:
                whole = inner = letter[1:-1]
            else:
                whole = inner[:-1] & inner[1:]
            found.append((mixed[whole] ^ (mixed[whole] >> np.uint32(15))) & np.uint32(BUCKETS - 1))
        counts += np.bincount(np.concatenate(found), minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    """Learned scores per subword and language, and the calibrated limits of a prediction."""

    languages: list[str]
    scores: np.ndarray  # BUCKETS x languages
    sharpness: float
    least_score: float

    def probabilities(self, means: np.ndarray) -> np.ndarray:
        raised = means * self.sharpness
        e = np.exp(raised - raised.max(axis=-1, keepdims=True))
        return e / e.sum(axis=-1, keepdims=True)


def _sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` rows of each language, chosen by a hash of doc_id."""
    counts = labelled.groupBy("lang").count().collect()
    if not counts:
        return labelled.limit(0)
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], per_language / r["count"])])
    place = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return labelled.where(place < share[F.col("lang")])


def _features(sample: DataFrame) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """(language, buckets, shares) of each sampled text; at most BUCKETS entries a text, however long it is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for lang, text in zip(b.column(0).to_pylist(), b.column(1)):
                counts = subword_counts(text.as_py())
                ids = np.flatnonzero(counts)
                if len(ids):
                    share = (counts[ids] / counts.sum()).astype(np.float32)
                    row = [pa.array([lang]), pa.array([ids.astype(np.int32).tobytes()]), pa.array([share.tobytes()])]
                    yield pa.RecordBatch.from_arrays(row, ["lang", "ids", "share"])

    rows = sample.select("lang", "text").mapInArrow(run, "lang string, ids binary, share binary").collect()
    found = [(r.lang, np.frombuffer(r.ids, np.int32), np.frombuffer(r.share, np.float32)) for r in rows]
    return sorted(found, key=lambda f: (f[0], len(f[1]), f[1].tobytes(), f[2].tobytes()))


def train(docs: DataFrame, per_language: int = 500, size: int = 16, epochs: int = 12, rate: float = 8.0) -> LanguageModel:
    """Learns from columns doc_id, text and lang of ``docs``; rows with a null text or lang are left out.

    ``per_language`` bounds the sample: about so many whole texts of each
    language are learned from. A tenth of them is held back for calibration.
    """
    ship_package(docs.sparkSession)
    rows = _features(_sample(docs.select("doc_id", "text", "lang").where("text is not null and lang is not null"), per_language))
    languages = sorted({r[0] for r in rows})
    rnd = np.random.default_rng(7)
    order = rnd.permutation(len(rows))
    held, learned = order[::10], np.setdiff1d(order, order[::10])
    if not len(learned):
        held, learned = order[:0], order
    vectors = rnd.normal(0, 0.001, (BUCKETS, size))
    weights = rnd.normal(0, 0.1, (size, len(languages)))
    truth = np.array([languages.index(r[0]) for r in rows], int)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rnd.permutation(learned):
            _, ids, share = rows[i]
            mean = share @ vectors[ids]
            out = mean @ weights
            slope = np.exp(out - out.max())
            slope /= slope.sum()
            slope[truth[i]] -= 1
            back = weights @ slope
            weights -= step * 0.1 * np.outer(mean, slope)
            vectors[ids] -= step * np.outer(share, back)
    model = LanguageModel(languages, (vectors @ weights).astype(np.float32), 1.0, LEAST_SCORE)
    if len(held):
        _calibrate(model, np.array([rows[i][2] @ model.scores[rows[i][1]] for i in held]), truth[held])
    return model


def _calibrate(model: LanguageModel, means: np.ndarray, truth: np.ndarray) -> None:
    """Sets the sharpness with the least log loss, so that a score is about the chance of being right."""

    def loss(sharpness: float) -> float:
        model.sharpness = sharpness
        return -np.log(np.maximum(model.probabilities(means)[np.arange(len(truth)), truth], 1e-9)).mean()

    model.sharpness = float(min(2.0 ** np.arange(-4, 3, 0.5), key=loss))


def _judged(texts: pa.Array, model: LanguageModel) -> list[tuple[str, float]]:
    found = []
    for text in texts:
        counts = subword_counts(text.as_py() or "")
        total = counts.sum()
        if not total or not model.languages:
            found.append((UNKNOWN, 0.0))
        else:
            p = model.probabilities((counts / total).astype(np.float32) @ model.scores)
            found.append((model.languages[int(p.argmax())], float(p.max())))
    return found


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, accepted) of each row, from its whole text alone.

    A text that is null or has no letter is ``und`` with score 0 and is
    rejected, as is everything if the model has seen no language. Any other
    text gets the most likely learned language, and is rejected if its score
    is below the calibrated limit.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed table of BUCKETS rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = _judged(b.column(1), shared.value)
            langs, scores = [f[0] for f in found], [f[1] for f in found]
            accepted = [lang != UNKNOWN and s >= shared.value.least_score for lang, s in found]
            columns = [b.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "accepted"])

    source = docs.select(F.col("doc_id").cast("long"), "text")
    return source.mapInArrow(run, "doc_id long, lang_pred string, score double, accepted boolean")


def identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose language the model accepts.

    Texts that are null or have no letter go. A model that has seen no language
    can't tell any apart and keeps all others.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if shared.value.languages:
                kept = [lang != UNKNOWN and s >= shared.value.least_score for lang, s in _judged(b.column(at), shared.value)]
            else:
                kept = [subword_counts(text.as_py() or "").any() for text in b.column(at)]
            yield b.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(docs: DataFrame) -> DataFrame:
    """Adds held_out: true for the fifth of the rows, by a checksum of doc_id, that training never sees."""
    rest = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return docs.withColumn("held_out", F.coalesce(rest == 0, F.lit(True)))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicts the language of all documents with a model trained on four fifths of them."""
    docs = load(spark, root, "documents")
    model = train(held_out(docs).where("not held_out"))
    return held_out(predict(docs, model)).select("doc_id", "held_out", "lang_pred", "score", "accepted")
