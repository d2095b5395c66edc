"""Language of whole texts, from a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text's bytes, each keeps its
strongest response, and a softmax turns these into languages. The network is trained in numpy
on windows of labelled texts. Prediction covers every window of a text: the languages'
probabilities are averaged over the text's letters, so long and mixed texts need no prefix.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.llm.common import hashed_sample, in_training_part, map_rows

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 20
EMBEDDING = 8
UNKNOWN = "und"
SAMPLE_WINDOWS = 16_000

#: Lower-case ASCII letters and the bytes of other characters stay; the rest becomes a space.
PLAIN = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def plain_bytes(text: str) -> bytes:
    return text.lower().encode("utf-8").translate(PLAIN)


class ByteNetwork:
    """Embedding, one bank of filters for each width, max pooling and softmax."""

    def __init__(self, classes: int, seed: int = 7):
        draw = np.random.default_rng(seed).normal
        self.weights = {"bytes": draw(0, 0.5, (256, EMBEDDING)).astype("f4"),
                        "out": draw(0, 0.1, (FILTERS * len(WIDTHS), classes)).astype("f4"),
                        "bias": np.zeros(classes, "f4")}
        for width in WIDTHS:
            self.weights[f"filter{width}"] = draw(
                0, 1 / np.sqrt(width * EMBEDDING), (width * EMBEDDING, FILTERS)).astype("f4")
            self.weights[f"shift{width}"] = np.zeros(FILTERS, "f4")

    @staticmethod
    def softmax(scores: np.ndarray) -> np.ndarray:
        powers = np.exp(scores - scores.max(axis=1, keepdims=True))
        return powers / powers.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Only the position that wins the pooling of a filter takes part in its gradient."""
        w, rows = self.weights, np.arange(len(windows))[:, None]
        vectors = w["bytes"][windows]
        pooled, where = [], []
        for width in WIDTHS:
            places = windows.shape[1] - width + 1
            patches = np.concatenate([vectors[:, k:k + places] for k in range(width)], axis=2)
            answers = patches @ w[f"filter{width}"] + w[f"shift{width}"]
            best = answers.argmax(axis=1)
            pooled.append(np.take_along_axis(answers, best[:, None], axis=1)[:, 0])
            where.append((patches[rows, best], best))
        features = np.maximum(np.concatenate(pooled, axis=1), 0)
        error = self.softmax(features @ w["out"] + w["bias"])
        error[rows[:, 0], labels] -= 1
        error /= len(windows)
        back = (error @ w["out"].T) * (features > 0)
        found = {"out": features.T @ error, "bias": error.sum(axis=0), "bytes": np.zeros_like(w["bytes"])}
        for n, width in enumerate(WIDTHS):
            patches, best = where[n]
            part = back[:, n * FILTERS:(n + 1) * FILTERS]
            found[f"filter{width}"] = np.einsum("bfd,bf->df", patches, part)
            found[f"shift{width}"] = part.sum(axis=0)
            for k in range(width):
                step = part[:, :, None] * w[f"filter{width}"][k * EMBEDDING:(k + 1) * EMBEDDING].T
                np.add.at(found["bytes"], windows[rows, best + k], step)
        return found

    def fit(self, windows: np.ndarray, labels: np.ndarray, passes: int = 5, batch: int = 256,
            rate: float = 0.005, seed: int = 7) -> None:
        """Adam over shuffled batches."""
        mean = {name: np.zeros_like(v) for name, v in self.weights.items()}
        square = {name: np.zeros_like(v) for name, v in self.weights.items()}
        order, step = np.random.default_rng(seed), 0
        for _ in range(passes):
            for rows in np.array_split(order.permutation(len(windows)), -(-len(windows) // batch)):
                step += 1
                for name, slope in self.gradients(windows[rows], labels[rows]).items():
                    mean[name] += 0.1 * (slope - mean[name])
                    square[name] += 0.01 * (slope ** 2 - square[name])
                    size = np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-7
                    self.weights[name] -= rate * mean[name] / (1 - 0.9 ** step) / size

    def tables(self) -> list[tuple[int, list[np.ndarray]]]:
        """Responses to all pairs of bytes, so that a filter needs half as many look-ups."""
        out = []
        for width in WIDTHS:
            parts = self.weights[f"filter{width}"].reshape(width, EMBEDDING, FILTERS)
            single = [self.weights["bytes"] @ part for part in parts]
            pairs = []
            for k in range(0, width, 2):
                second = single[k + 1] if k + 1 < width else np.zeros_like(single[k])
                pairs.append((single[k][:, None] + second[None]).reshape(65536, FILTERS))
            pairs[0] += self.weights[f"shift{width}"]
            out.append((width, pairs))
        return out

    def predict(self, windows: np.ndarray, tables: list[tuple[int, list[np.ndarray]]]) -> np.ndarray:
        pairs = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
        pairs = np.concatenate([pairs, windows[:, -1:].astype(np.int32) * 256], axis=1)
        pooled = []
        for width, parts in tables:
            places = windows.shape[1] - width + 1
            answers = parts[0].take(pairs[:, :places], axis=0)
            for k, part in enumerate(parts[1:], 1):
                answers += part.take(pairs[:, 2 * k:2 * k + places], axis=0)
            pooled.append(answers.max(axis=1))
        features = np.maximum(np.concatenate(pooled, axis=1), 0)
        return self.softmax(features @ self.weights["out"] + self.weights["bias"])


def cut(data: bytes) -> np.ndarray:
    """All windows of a text; the last is filled up with spaces."""
    count = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(count * WINDOW), dtype=np.uint8).reshape(count, WINDOW)


def training_windows(documents: DataFrame, limit: int = SAMPLE_WINDOWS) -> tuple[np.ndarray, list[str]]:
    """Up to ``limit`` windows of labelled texts, at most three from each text, at places and
    from texts picked by hash. Little more than this bounded sample reaches the Spark driver."""
    start = lambda k: F.pmod(F.xxhash64("doc_id", F.lit(k)), F.greatest(F.length("text") - WINDOW, F.lit(1)))
    pieces = (documents.where(in_training_part(F.col("doc_id")) & F.col("lang").isNotNull()
                              & F.col("text").rlike(r"\p{L}"))
              .select("lang", F.explode(F.array([
                  F.struct(F.substr("text", start(k).cast("int") + 1, F.lit(WINDOW)).alias("piece"),
                           F.xxhash64("doc_id", "text", F.lit(-k)).alias("place")) for k in (1, 2, 3)])).alias("w"))
              .select("lang", "w.piece", "w.place"))
    rows = hashed_sample(pieces, "place", limit).toPandas().sort_values(["place", "lang", "piece"])
    if rows.empty:
        return np.empty((0, WINDOW), np.uint8), []
    return np.concatenate([cut(plain_bytes(piece)[:WINDOW]) for piece in rows["piece"]]), list(rows["lang"])


def predict_language(documents: DataFrame) -> DataFrame:
    """Predict the language of every whole text.

    Learns from ``text`` and ``lang`` of the training part alone. Returns doc_id, held_out
    (not in the training part), lang_pred and score, the mean probability of that language.
    Texts that are null or have no letter get ``und`` and score 0, as all texts do when there
    is nothing to learn from. Other columns are ignored.
    """
    windows, labels = training_windows(documents)
    names = sorted(set(labels))
    network = ByteNetwork(len(names))
    if names:
        network.fit(windows, np.searchsorted(names, labels))

    def make():
        tables = network.tables()

        def work(rows: dict) -> dict:
            found = [(UNKNOWN, 0.0)] * len(rows["text"])
            readable = [row for row, text in enumerate(rows["text"])
                        if names and any(map(str.isalpha, text or ""))]
            if readable:
                texts = [cut(plain_bytes(rows["text"][row])) for row in readable]
                windows = np.concatenate(texts)
                chances = np.concatenate([network.predict(windows[i:i + 512], tables)
                                          for i in range(0, len(windows), 512)])
                chances *= (windows != 32).sum(axis=1, keepdims=True)
                begins = np.cumsum([0] + [len(text) for text in texts[:-1]])
                totals = np.add.reduceat(chances, begins, axis=0)
                totals /= totals.sum(axis=1, keepdims=True)
                for row, total in zip(readable, totals):
                    best = int(total.argmax())
                    found[row] = names[best], float(min(total[best], 1.0))
            return {"doc_id": rows["doc_id"], "held_out": rows["held_out"],
                    "lang_pred": [name for name, _ in found], "score": [score for _, score in found]}

        return work

    return map_rows(documents.select("doc_id", (~in_training_part(F.col("doc_id"))).alias("held_out"), "text"),
                    make, "doc_id long, held_out boolean, lang_pred string, score double")
