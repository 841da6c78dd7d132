"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages with one label. Every passage of the whole text
is encoded; gated attention gives each encoding a weight, learnt from document
labels alone; and the weighted sum of the encodings is scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.storage import table
from velocast.llm.tasks import map_batches

PASSAGE_WORDS = 100
# The model learns from about this many labelled documents, chosen by a hash of their id.
TRAINING_DOCUMENTS = 6000
THRESHOLD = 0.3
HIDDEN, ATTENTION = 16, 8
EPOCHS, BATCH, RATE = 30, 64, 0.01


def passage_features(text: str | None) -> np.ndarray:
    """Features of each passage of ``PASSAGE_WORDS`` words, a row each; an empty text is one empty passage.

    They describe form, not topic or language: word lengths, repetition, letter
    case, digits, marks and line breaks.
    """
    words = (text or "").split(" ")
    rows = []
    for i in range(0, len(words), PASSAGE_WORDS):
        part = words[i:i + PASSAGE_WORDS]
        passage = " ".join(part)
        size, n = max(1, len(passage)), len(part)
        code = np.frombuffer(passage.encode("utf-32-le", "replace"), "<u4")
        upper = np.count_nonzero((code >= 65) & (code <= 90))
        lower = np.count_nonzero((code >= 97) & (code <= 122))
        digit = np.count_nonzero((code >= 48) & (code <= 57))
        space = np.count_nonzero(code <= 32)
        mark = np.count_nonzero(code < 128) - upper - lower - digit - space
        stops = passage.count(".") + passage.count(",")
        rows.append((
            size / n / 10, len(set(part)) / n, len({w.lower() for w in part}) / n,
            sum(a == b for a, b in zip(part, part[1:])) / n, upper / size, lower / size, digit / size,
            mark / size, (mark - stops) / size, stops / n, passage.count("\n") / n,
            len(set(passage)) / 64, np.log1p(n) / 5, float(not passage.strip())))
    return np.array(rows, dtype=np.float32)


class AttentionModel:
    """Gated attention over encoded passages: ``weight ~ exp(w . (tanh(V h) * sigmoid(U h)))``."""

    def __init__(self, features: int, seed: int = 0):
        draw = np.random.default_rng(seed)
        made = lambda *shape: draw.normal(0, 1 / np.sqrt(shape[0]), shape)
        self.mean, self.scale = np.zeros(features), np.ones(features)
        self.p = {"E": made(features, HIDDEN), "e": np.zeros(HIDDEN), "V": made(HIDDEN, ATTENTION),
                  "U": made(HIDDEN, ATTENTION), "w": made(ATTENTION), "c": made(HIDDEN), "b": np.zeros(1)}

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Scores of bags; bag ``k`` holds the rows from ``starts[k]`` to the next start."""
        p = self.p
        x = (rows - self.mean) / self.scale
        h = np.tanh(x @ p["E"] + p["e"])
        v, u = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-(h @ p["U"])))
        logit = (v * u) @ p["w"]
        bag = np.repeat(np.arange(len(starts)), np.diff([*starts, len(rows)]))
        weight = np.exp(logit - np.maximum.reduceat(logit, starts)[bag])
        weight /= np.add.reduceat(weight, starts)[bag]
        z = np.add.reduceat(weight[:, None] * h, starts)
        score = 1 / (1 + np.exp(-np.clip(z @ p["c"] + p["b"], -30, 30)))
        return score, (x, h, v, u, bag, weight, z)

    def gradient(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss."""
        p = self.p
        score, (x, h, v, u, bag, weight, z) = self.forward(rows, starts)
        d = (score - labels) / len(labels)
        dz = d[:, None] * p["c"]
        dweight = (dz[bag] * h).sum(axis=1)
        dlogit = weight * (dweight - np.add.reduceat(weight * dweight, starts)[bag])
        dv, du = (dlogit[:, None] * p["w"] * g for g in (u * (1 - v**2), v * u * (1 - u)))
        dh = weight[:, None] * dz[bag] + dv @ p["V"].T + du @ p["U"].T
        dx = dh * (1 - h**2)
        return {"E": x.T @ dx, "e": dx.sum(axis=0), "V": h.T @ dv, "U": h.T @ du, "w": (v * u).T @ dlogit,
                "c": z.T @ d, "b": d.sum(keepdims=True)}

    def train(self, bags: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> None:
        """Adam over shuffled batches of bags."""
        rows = np.concatenate(bags)
        self.mean, self.scale = rows.mean(axis=0), rows.std(axis=0) + 1e-6
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        draw, step = np.random.default_rng(seed), 0
        for _ in range(EPOCHS):
            order = draw.permutation(len(bags))
            for i in range(0, len(order), BATCH):
                own = [bags[k] for k in order[i:i + BATCH]]
                starts = np.cumsum([0, *map(len, own[:-1])])
                step += 1
                for k, g in self.gradient(np.concatenate(own), starts, labels[order[i:i + BATCH]]).items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g**2 - second[k])
                    self.p[k] -= RATE * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)


def fit(texts: DataFrame) -> AttentionModel:
    """Learn from ``doc_id, text, quality`` with labels 0 and 1; rows with a null label teach nothing.

    The passages' features of a bounded sample of documents are gathered where the
    job runs. Unless both labels occur there is nothing to learn, and all texts score 0.5.
    """
    known = texts.select("doc_id", "text", "quality").where("quality in (0, 1)")
    share = min(1.0, TRAINING_DOCUMENTS / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def describe(batches):
        for batch in batches:
            yield pa.record_batch(
                [batch.column("quality"), batch.column("doc_id"),
                 pa.array([passage_features(t).tobytes() for t in batch.column("text").to_pylist()], pa.binary())],
                names=["quality", "doc_id", "passages"])

    rows = map_batches(sample.select("doc_id", "text", F.col("quality").cast("int").alias("quality")), describe,
                       "quality int, doc_id long, passages binary").toPandas().sort_values("doc_id")
    width = passage_features("").shape[1]
    model = AttentionModel(width)
    if rows["quality"].nunique() < 2:
        model.p["c"][:] = 0
    else:
        bags = [np.frombuffer(b, np.float32).reshape(-1, width) for b in rows["passages"]]
        model.train(bags, rows["quality"].to_numpy(dtype=float))
    return model


def score(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """Quality of every whole text, 0 to 1: ``doc_id, score``. Null and empty texts get one score. Other columns are ignored."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                bags = [passage_features(text) for text in part.column(1).to_pylist()]
                found, _ = sent.value.forward(np.concatenate(bags), np.cumsum([0, *map(len, bags[:-1])]))
                yield pa.record_batch([part.column(0), pa.array(found)], names=["doc_id", "score"])

    return map_batches(documents.select("doc_id", "text"), run, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """The fifth of documents that the model never learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def labelled(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled training documents outside the held-out fifth."""
    return documents.select("doc_id", "text").join(labels.select("doc_id", "quality"), "doc_id").where(~held_out())


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn quality from four fifths of the labelled documents and score every document."""
    documents = table(spark, sf_dir, "documents")
    model = fit(labelled(documents, table(spark, sf_dir, "labels")))
    return score(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
