"""A word language model: interpolated modified Kneser-Ney over pairs of words.

Tasks hash words to 48 bits and count pairs locally. Spark deals the counts to shards by the
pair's hash, so no frequent word gathers in one task. Each shard merges its counts and writes
them as sorted arrays to the shared folder; a second exchange does the same for what each word
needs: its count, and how many different words it follows and is followed by. Scoring tasks
map these files into memory and look up all words of a batch in sorted order. Counts are stored
as 32-bit floats, which are exact up to 16 million and close enough beyond. The driver sees
a few sums per shard, from which it gets the discounts.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.llm import words
from vigia.session import work_path

END, START = np.uint64(0), np.uint64(1)
_MASK = np.uint64((1 << 48) - 1)
_CHARS_PER_SHARD = 12_000_000  # about a million different pairs, which merge in some 100 MB
_FLUSH = 2_000_000
_STATS = ("count", "total", "once", "twice", "more", "before")


@dataclass(frozen=True)
class NgramModel:
    """Files of a trained model (2**bits shards of pairs and of words) and its totals."""

    path: str
    bits: int
    tokens: int
    vocabulary: int
    discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    follows: int
    word_left: float


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(each token's predecessor, each token, start of each text plus the end); A to Z lower-cased."""
    hashes, bounds = words.word_hashes(texts, fold_case=True)
    token = np.insert(np.maximum(hashes & _MASK, np.uint64(2)), bounds[1:], END)
    before = np.concatenate([[START], token[:-1]])[: len(token)]
    before[before == END] = START
    return before, token, bounds + np.arange(len(bounds))


def _pair_key(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return words.pair_up(before, token)


def _planes(values: np.ndarray) -> bytes:
    """Byte columns of a number array; the exchange compresses the columns that hardly change."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _pack(keys: np.ndarray, *columns: np.ndarray) -> bytes:
    """Rows in the order of their first key, which is stored as steps."""
    order = np.argsort(keys, kind="stable")
    return b"".join([_planes(np.diff(keys[order], prepend=np.uint64(0))), *(_planes(c[order]) for c in columns)])


def _unpack(blocks: pa.ChunkedArray, types: tuple) -> list[np.ndarray]:
    parts = []
    for block in blocks:
        raw, at, columns = np.frombuffer(block.as_buffer(), np.uint8), 0, []
        n = len(raw) // sum(np.dtype(t).itemsize for t in types)
        for t in types:
            size = np.dtype(t).itemsize
            columns.append(np.ascontiguousarray(raw[at: at + n * size].reshape(size, n).T).view(t).ravel())
            at += n * size
        columns[0] = np.cumsum(columns[0], dtype=np.uint64)
        parts.append(columns)
    return [np.concatenate(c) for c in zip(*parts)]


def _shards(keys: np.ndarray, width: int, bits: int) -> np.ndarray:
    """Limits of the shards within sorted keys of ``width`` bits."""
    starts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(width - bits) if bits else np.zeros(1, np.uint64)
    return np.append(np.searchsorted(keys, starts), len(keys))


def _count_pairs(bits: int):
    def flush(held: list) -> Iterator[pa.RecordBatch]:
        before, token = map(np.concatenate, zip(*held))
        keys, first, counts = np.unique(_pair_key(before, token), return_index=True, return_counts=True)
        before, token, counts = before[first], token[first], counts.astype(np.uint32)
        limits = _shards(keys, 64, bits)
        shards = np.flatnonzero(np.diff(limits))
        blocks = [_pack(before[a:b], token[a:b], counts[a:b]) for a, b in zip(limits[shards], limits[shards + 1])]
        yield pa.RecordBatch.from_arrays([pa.array(shards.astype(np.int32)), pa.array(blocks, pa.binary())], ["shard", "block"])

    @words.frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for whole in batches:
            for i in range(0, len(whole), 1000):
                before, token, _ = _tokens(whole.column(0).slice(i, 1000))
                held.append((before, token))
                size += len(token)
                if size >= _FLUSH:
                    yield from flush(held)
                    held, size = [], 0
        if held:
            yield from flush(held)
    return run


def _write(path: str, *arrays: np.ndarray) -> None:
    """Writes arrays one after the other; the file appears under its name only when complete."""
    system, at = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
    system.create_dir(at.rpartition("/")[0], recursive=True)
    part = f"{at}.{np.random.SeedSequence().entropy:x}"
    with system.open_output_stream(part) as out:
        for a in arrays:
            out.write(np.ascontiguousarray(a).data)
    system.move(part, at)


def _summed(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct keys with the sums of their columns."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return [keys[starts], *(np.add.reduceat(c[order], starts) for c in columns)]


def _of_counts(counts: np.ndarray) -> list[int]:
    return [int((counts == i).sum()) for i in range(1, 5)]


def _merge_pairs(path: str, bits: int):
    def run(table: pa.Table) -> pa.Table:
        before, token, counts = _unpack(table["block"], (np.uint64, np.uint64, np.uint32))
        keys = _pair_key(before, token)
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
        keys, first = keys[order][starts], order[starts]
        counts = np.add.reduceat(counts[order], starts)
        before, token = before[first], token[first]
        _write(f"{path}/pairs-{table['shard'][0].as_py()}", keys, counts.astype(np.float32))
        # One row for each end of each pair, summed by word.
        one, none = np.ones(len(keys), np.uint64), np.zeros(len(keys), np.uint64)
        is_n = [(counts == 1).astype(np.uint64), (counts == 2).astype(np.uint64), (counts > 2).astype(np.uint64)]
        word, *stats = _summed(np.concatenate([token, before]), *(np.concatenate(c) for c in (
            (counts, none), (none, counts), *((none, n) for n in is_n), (one, none))))
        limits = _shards(word, 48, bits)
        shards = np.flatnonzero(np.diff(limits))
        blocks = [_pack(word[a:b], *(s[a:b] for s in stats)) for a, b in zip(limits[shards], limits[shards + 1])]
        seen = np.zeros((len(shards), 4), np.int64)
        seen[0] = _of_counts(counts)  # carried by one row only
        return pa.table({"shard": shards.astype(np.int32), "block": pa.array(blocks, pa.binary()), "seen": seen.tolist()})
    return run


def _merge_words(path: str):
    def run(table: pa.Table) -> pa.Table:
        word, *stats = _summed(*_unpack(table["block"], (np.uint64, *[np.uint64] * len(_STATS))))
        _write(f"{path}/words-{table['shard'][0].as_py()}", word, *(s.astype(np.float32) for s in stats))
        before = stats[-1]
        return pa.table({"sums": [[
            int(stats[0].sum(dtype=np.int64)), int((stats[0] > 0).sum()), int(before.sum(dtype=np.int64)),
            int((before > 2).sum()), *_of_counts(before)]], "seen": [np.array(table["seen"].to_pylist()).sum(axis=0).tolist()]})
    return run


def _discounts(n: list[int]) -> tuple[float, ...]:
    """What is taken off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    y = n[0] / max(1, n[0] + 2 * n[1])
    raw = [i - (i + 1) * y * n[i] / n[i - 1] if n[i - 1] else i / 2 for i in (1, 2, 3)]
    return 0.0, *(min(max(d, 0.1), i - 0.1) for i, d in enumerate(raw, 1))


def train(docs: DataFrame, text_col: str = "text") -> NgramModel:
    """Counts the model over all texts; each text is a sequence that ends with an end token.

    NULL and blank texts are sequences of the end token alone. Without any text the model knows
    nothing and gives every token probability 1.
    """
    spark = docs.sparkSession
    path = work_path(spark, "ngrams")
    chars = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    bits = max(0, int(np.ceil(np.log2(max(1, chars / _CHARS_PER_SHARD)))))
    sums = (docs.select(text_col).mapInArrow(_count_pairs(bits), "shard int, block binary")
            .groupBy("shard").applyInArrow(_merge_pairs(path, bits), "shard int, block binary, seen array<long>")
            .groupBy("shard").applyInArrow(_merge_words(path), "sums array<long>, seen array<long>").collect())
    total = np.array([r["sums"] for r in sums] or [[0] * 8]).sum(axis=0).tolist()
    seen = np.array([r["seen"] for r in sums] or [[0] * 4]).sum(axis=0).tolist()
    tokens, vocabulary, follows, many = total[:4]
    of_words = _discounts(total[4:])
    left = of_words[1] * total[4] + of_words[2] * total[5] + of_words[3] * many
    return NgramModel(path, bits, tokens, vocabulary, _discounts(seen), of_words, follows, left)


class _Arrays:
    """Sorted keys and their columns in files by shard, mapped into memory when first needed."""

    def __init__(self, path: str, name: str, columns: int, width: int, bits: int):
        self.path, self.name, self.columns, self.width, self.bits = path, name, columns, width, bits
        self.open: dict[int, tuple] = {}

    def _shard(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        if i not in self.open:
            uri = f"{self.path}/{self.name}-{i}"
            system, at = fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)
            found = system.get_file_info(at)
            if found.type == fs.FileType.NotFound:  # a shard without rows
                raw = np.zeros(0, np.uint8)
            elif isinstance(system, fs.LocalFileSystem):
                raw = np.memmap(at, np.uint8, "r")
            else:  # an unnamed copy, gone when the task's process lets go of it
                with system.open_input_stream(at) as source, tempfile.TemporaryFile() as copy:
                    while chunk := source.read(1 << 24):
                        copy.write(chunk)
                    copy.flush()
                    raw = np.memmap(copy, np.uint8, "r")
            n = len(raw) // (8 + 4 * self.columns)
            self.open[i] = raw[: 8 * n].view(np.uint64), raw[8 * n:].view(np.float32).reshape(self.columns, n)
        return self.open[i]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The columns of every key, 0 where it is unknown."""
        wanted, back = np.unique(keys, return_inverse=True)
        out = np.zeros((self.columns, len(wanted)), np.float32)
        limits = _shards(wanted, self.width, self.bits)
        for i in np.flatnonzero(np.diff(limits)).tolist():
            known, columns = self._shard(i)
            if len(known):
                part = wanted[limits[i]: limits[i + 1]]
                at = np.minimum(np.searchsorted(known, part), len(known) - 1)
                out[:, limits[i]: limits[i + 1]] = np.where(known[at] == part, columns[:, at], 0)
        return out[:, back]


def score(docs: DataFrame, model: NgramModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores every whole text: id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the text and its end; ``base_score`` is that of a
    model of single words with add-one smoothing. Perplexity is ``10 ** (-score / n_tokens)``.
    NULL texts are scored as empty ones.
    """
    @words.frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _Arrays(model.path, "pairs", 1, 64, model.bits)
        singles = _Arrays(model.path, "words", len(_STATS), 48, model.bits)
        off, off_word = np.array(model.discounts), np.array(model.word_discounts)
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, len(whole), 1000)):
                before, token, bounds = _tokens(batch.column(1))
                n = len(token)
                found = singles.find(np.concatenate([token, before]))
                count, preceded = found[0, :n].astype(np.float64), found[5, :n].astype(np.float64)
                total, once, twice, more = found[1:5, n:].astype(np.float64)
                seen = pairs.find(_pair_key(before, token))[0].astype(np.float64)
                taken = lambda table, counts: table[np.minimum(counts, 3).astype(np.int8)]
                unknown = 1 / (model.vocabulary + 1)
                word = ((preceded - taken(off_word, preceded) + model.word_left * unknown) / model.follows
                        if model.follows else np.full(n, unknown))
                rest = off[1] * once + off[2] * twice + off[3] * more
                chance = np.where(total > 0, (seen - taken(off, seen) + rest * word) / np.maximum(total, 1), word)
                base = np.log10((count + 1) / (model.tokens + model.vocabulary + 1))
                each = lambda x: np.add.reduceat(x, bounds[:-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.diff(bounds)), pa.array(each((count > 0).astype(np.int64))),
                     pa.array(each(base)), pa.array(each(np.log10(chance)))],
                    [id_col, "n_tokens", "n_known", "base_score", "score"])

    kind = dict(docs.dtypes)[id_col]
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, n_tokens long, n_known long, base_score double, score double")
