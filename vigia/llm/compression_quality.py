"""Quality classifier from compressed sizes.

Two zstandard dictionaries are trained, on texts labelled good and on texts labelled bad. A
text compresses better with the dictionary of the texts that it resembles. Two figures enter
the score: the difference of the two sizes divided by their sum, and the compressed share of
the text, which is very small where a text repeats itself. A logistic curve fitted on labelled
texts that the dictionaries have not seen turns them into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigia.llm import words

_BLOCK = 1024  # bytes compressed at a time, so a dictionary weighs as much in long texts as in short ones
_PLAIN_SHARE = 0.4  # prose compresses to this share or more; above it the share says nothing


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries of bad and good texts, and the weights of (1, difference, share)."""

    bad: bytes
    good: bytes
    weights: tuple[float, float, float]

    @property
    def fitted(self) -> bool:
        """False if there were no texts of both classes to learn from."""
        return bool(self.bad and self.good)

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        plain = dict(level=3, write_content_size=False, write_checksum=False, write_dict_id=False)
        made = [zstandard.ZstdCompressionDict(d) for d in (self.bad, self.good)]
        for d in made:
            d.precompute_compress(level=3)
        return [zstandard.ZstdCompressor(dict_data=d, **plain) for d in made]


def _dictionary(texts: list[bytes], size: int) -> bytes:
    blocks = [t[i: i + 2 * _BLOCK] for t in texts for i in range(0, len(t), 2 * _BLOCK)]
    try:
        return zstandard.train_dictionary(size, blocks).as_bytes()
    except zstandard.ZstdError:  # too few texts to train on: use them as they are
        return b"\n".join(texts)[-size:]


def _figures(compressors: list, text: bytes) -> tuple[float, float]:
    bad = good = 0
    for i in range(0, max(len(text), 1), _BLOCK):
        block = text[i: i + _BLOCK]
        bad += len(compressors[0].compress(block))
        good += len(compressors[1].compress(block))
    return (bad - good) / (bad + good), min((bad + good) / 2 / max(len(text), 1), _PLAIN_SHARE)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic regression with a slight pull to 0, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(w))
        w += np.linalg.solve(slope, x.T @ (y - p) - 1e-3 * w)
    return tuple(map(float, w))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000, max_chars: int = 20_000,
          dictionary_bytes: int = 112_640, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> CompressionModel:
    """Fits a model on at most ``sample_rows`` labelled texts of each class.

    The sample is drawn by a hash of the id from the texts of at most ``max_chars`` characters,
    which bounds what reaches the driver. Half of it goes to the dictionaries and half to the
    curve. NULL labels and ids are left out. Without texts of both classes all scores are 0.5.
    """
    order = F.xxhash64(F.lit("sample"), id_col)
    known = labels.where(F.col(id_col).isNotNull()).select(id_col, label_col)
    chosen = [known.where(F.col(label_col) == c).orderBy(order, id_col).limit(sample_rows) for c in (0, 1)]
    rows = (docs.where(F.length(text_col) <= max_chars).select(id_col, text_col)
            .join(F.broadcast(chosen[0].unionByName(chosen[1])), id_col)
            .select(F.col(text_col).alias("t"), F.col(label_col).alias("y"), (order % 2 == 0).alias("d"))
            .orderBy(order, id_col).collect())
    seen = {y: [r["t"].encode() for r in rows if r["y"] == y and r["d"]] for y in (0, 1)}
    rest = [(r["t"].encode(), r["y"]) for r in rows if not r["d"]]
    if not all(map(any, seen.values())) or len({y for _, y in rest}) < 2:
        return CompressionModel(b"", b"", (0.0, 0.0, 0.0))
    raw = CompressionModel(*(_dictionary(seen[y], dictionary_bytes) for y in (0, 1)), (0.0, 0.0, 0.0))
    compressors = raw.compressors()
    x = np.array([(1.0, *_figures(compressors, t)) for t, _ in rest])
    return CompressionModel(raw.bad, raw.good, _logistic(x, np.array([y for _, y in rest], float)))


def score(docs: DataFrame, model: CompressionModel, text_col: str = "text",
          columns: list[str] | None = None) -> DataFrame:
    """Adds ``score``: the probability that a text is good, from its whole text alone.

    Returns the given ``columns``, by default all. NULL texts are scored as empty ones. A
    column named ``score`` is replaced. Rows that repeat are all returned.
    """
    kept = [c for c in (docs.columns if columns is None else columns) if c != "score"]

    @words.frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors, w = model.compressors(), np.array(model.weights)
        for batch in batches:
            x = np.array([(1.0, *_figures(compressors, (t.as_py() or "").encode())) for t in batch.columns[-1]])
            p = 1 / (1 + np.exp(-np.clip(x.reshape(-1, 3) @ w, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(p, pa.float64())], [*kept, "score"])

    chosen = docs.select(*kept)
    schema = T.StructType([*chosen.schema.fields]).add("score", T.DoubleType())
    return docs.select(*kept, F.col(text_col).alias("_text")).mapInArrow(run, schema)
