"""Best-fit packing of documents into sequences, planned on a histogram of lengths.

1. Tasks turn each text into token ids and cut only texts longer than a sequence.
2. The driver sees how many pieces there are of each length, never the pieces. Best-fit
   decreasing over these counts gives slots: so many pieces of this length go to these
   sequences at this place.
3. Each piece takes the slot of its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigia.llm import words
from vigia.session import cut_lineage

_CACHED_WORDS = 1_000_000


class _WordIds:
    """Token ids of words, encoded once each while they stay among the latest million.

    The tokenizer drops white space and encodes what stands between it independently, so a
    text's ids are those of its words in order. Words in Latin letters go through a fast
    encoder built from the same file, in which a space ends a token where the file's
    vocabulary marks a word's end. All others go to the tokenizer itself.
    """

    _LATIN = re.compile("[!-~\u00a1-\u024f]+")  # composed already, and lower-cased letter by letter

    def __init__(self, tokenizer_json: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        rules = json.loads(tokenizer_json)
        # Strings of special tokens in a text become those tokens, which the fast encoder does not know.
        self.special = re.compile("|".join(re.escape(t["content"]) for t in rules["added_tokens"]) or "(?!)", re.I)
        suffix, of = rules["model"]["end_of_word_suffix"], words.byte_letters()
        ranks = {}
        for token, i in rules["model"]["vocab"].items():
            ends = token.endswith(suffix)
            ranks[bytes(of[c] for c in (token.removesuffix(suffix) if ends else token)) + b" " * ends] = i
        self.fast = tiktoken.Encoding("words", pat_str=r"[^ \n]+ |\n", mergeable_ranks=ranks, special_tokens={})
        self.newline = ranks[b"\n"]
        self.parts = regex.compile(rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.end_id = end_id
        self._reset()

    def _reset(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.start = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.ids = np.array([self.end_id], np.uint32)

    def _coded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, number of each one's ids)."""
        marked = self.parts.sub(r"\g<0> ", "\n".join(texts).lower() + "\n")
        ids = self.fast.encode_to_numpy(marked)
        ends = ids == self.newline
        return ids[~ends], np.diff(np.flatnonzero(ends), prepend=-1) - 1

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        latin = np.fromiter((self._LATIN.fullmatch(t) is not None and not self.special.search(t) for t in texts), bool, len(texts))
        ids, length = self._coded([t for t, ok in zip(texts, latin) if ok]) if latin.any() else (self.ids[:0], latin[:0])
        coded = [e.ids for e in self.tokenizer.encode_batch_fast(
            [t for t, ok in zip(texts, latin) if not ok], add_special_tokens=False)]
        keys = np.concatenate([keys[latin], keys[~latin]])
        length = np.concatenate([length, np.array([len(c) for c in coded], np.int64)]).astype(np.int64)
        start = len(self.ids) + np.cumsum(length) - length
        self.ids = np.concatenate([self.ids, ids, np.array([i for c in coded for i in c], np.uint32)]).astype(np.uint32)
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.start = np.concatenate([self.start, start])[order]
        self.length = np.concatenate([self.length, length])[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts with the end id after each, start of each text plus the end)."""
        data, offsets = words.text_bytes(texts)
        starts, ends, bounds = words.word_spans(data, offsets)
        hashes, _ = words.word_hashes(texts, fold_case=False)
        coded = pa.array(hashes).dictionary_encode()
        unique, of = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        first = np.zeros(len(unique), np.int64)
        first[of[::-1]] = np.arange(len(of))[::-1]
        if len(self.keys) > _CACHED_WORDS:
            self._reset()
        at = np.searchsorted(self.keys, unique)
        new = np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] != unique) if len(self.keys) else np.arange(len(unique))
        if len(new):
            raw = data.tobytes()
            self._learn(unique[new], [raw[starts[i]:ends[i]].decode("utf-8", "replace") for i in first[new].tolist()])
            at = np.searchsorted(self.keys, unique)
        # Each text is followed by one more "word": the end id, stored first.
        start = np.insert(self.start[at][of], bounds[1:], 0)
        length = np.insert(self.length[at][of], bounds[1:], 1)
        to = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(start - to[:-1], length) + np.arange(to[-1])]
        return ids, to[bounds + np.arange(len(bounds))]


def _piece_task(tokenizer_json: str, length: int, end_id: int, keep_ids: bool):
    @words.frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _WordIds(tokenizer_json, end_id)
        for whole in batches:
            for batch in (whole.slice(i, 500) for i in range(0, len(whole), 500)):
                ids, bounds = coder.encode(batch.column(1))
                counts = -(-np.diff(bounds) // length)
                of = np.repeat(np.arange(len(counts)), counts)
                piece = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = bounds[:-1][of] + piece * length
                end = np.minimum(start + length, bounds[1:][of])
                raw = memoryview(ids.astype("<u4")).cast("B")
                sums = [zlib.crc32(raw[4 * a: 4 * b]) for a, b in zip(start.tolist(), end.tolist())]
                columns = [batch.column(0).take(pa.array(of)), pa.array(piece.astype(np.int32)),
                           pa.array(piece * length), pa.array(end - start), pa.array(sums, pa.int64())]
                names = ["_id", "piece", "start", "length", "ids_crc32"]
                if keep_ids:  # pieces follow each other without gaps
                    columns.append(pa.ListArray.from_arrays(
                        pa.array(np.append(start, len(ids)).astype(np.int32)), pa.array(ids.astype(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)
    return run


def token_pieces(docs: DataFrame, tokenizer_json: str, length: int, end_id: int = 0, keep_ids: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token pieces of every text: id, piece, start, length, ids_crc32 and, if asked for, ids.

    Each text is followed by ``end_id``; NULL and blank texts hold that id alone. Texts longer
    than ``length`` tokens are cut into full pieces and a shorter last one.
    """
    kind = dict(docs.dtypes)[id_col]
    schema = f"_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .mapInArrow(_piece_task(tokenizer_json, length, end_id, keep_ids), schema)
            .withColumnRenamed("_id", id_col))


def plan_slots(histogram: dict[int, int], length: int) -> list[tuple]:
    """Best-fit decreasing over counts of equal lengths.

    Returns (length, first rank, end rank, pieces per sequence, first sequence, offset): the
    ranks fill one sequence after the other, each taking so many pieces side by side. Open
    sequences are held as ranges by the room left in them, so the work depends on the number
    of different lengths and not on the number of pieces.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # room left -> [(first sequence, how many)]
    slots, sequences = [], 0
    for size in sorted(histogram, reverse=True):
        rank, left = 0, histogram[size]
        while left:
            best = min((r for r in room if r >= size), default=length)
            if best in room:
                first, many = room[best].pop()
                if not room[best]:
                    del room[best]
            else:
                first, many = sequences, -(-left // (length // size))
                sequences += many
            each = best // size
            # Full sequences take `each` pieces; the last one takes what is left over.
            for use, fill in ((min(many, left // each), each), (1, left % each)):
                use = min(use, many)
                if not use or not fill or not left or (fill < each and left >= each):
                    continue
                slots.append((size, rank, rank + use * fill, fill, first, length - best))
                room.setdefault(best - fill * size, []).append((first, use))
                rank, left, first, many = rank + use * fill, left - use * fill, first + use, many - use
            if many:
                room.setdefault(best, []).append((first, many))
        room.pop(0, None)
    return slots


def pack(pieces: DataFrame, length: int, id_col: str = "doc_id", rows_per_task: int = 500_000) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to stored pieces (no longer than ``length``).

    Ranks are taken within (length, part), where a part is a share of the pieces by hash, and
    shifted by the counts of the parts before. So a length that many pieces have does not meet
    in one task. Ties are broken by id and piece; the plan is the same in every run.
    """
    spark = pieces.sparkSession
    parts = max(1, -(-pieces.count() // rows_per_task))
    part = F.pmod(F.xxhash64(id_col, "piece"), F.lit(parts)).alias("_part")
    counts = cut_lineage(pieces.groupBy("length", part).agg(F.count(F.lit(1)).alias("_n")), "lengths")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    slots = spark.createDataFrame(plan_slots(histogram, length),
                                  "length long, _from long, _to long, _fill long, _first long, _at long")
    before = counts.select("length", "_part", (F.sum("_n").over(
        Window.partitionBy("length").orderBy("_part")) - F.col("_n")).alias("_before"))
    local = F.row_number().over(Window.partitionBy("length", "_part").orderBy(id_col, "piece"))
    ranked = (pieces.withColumn("_part", part).withColumn("_local", local).join(before, ["length", "_part"])
              .withColumn("_rank", F.col("_before") + F.col("_local") - 1))
    # The plan has a few rows per different length, of which there are at most `length`.
    placed = ranked.join(F.broadcast(slots), (ranked["length"] == slots["length"]) & F.col("_rank").between(
        F.col("_from"), F.col("_to") - 1)).drop(slots["length"])
    nth = F.col("_rank") - F.col("_from")
    return placed.select(*pieces.columns, (F.col("_first") + F.floor(nth / F.col("_fill"))).alias("sequence_id"),
                         (F.col("_at") + nth % F.col("_fill") * F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0, keep_ids: bool = False,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Packs all documents into sequences of at most ``length`` tokens, in as few as best-fit gives.

    Returns one row per piece with its place; pieces of a sequence follow each other from offset
    0 without gaps. ``tokenizer_path`` is a tokenizer file that the driver can open.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    pieces = cut_lineage(token_pieces(docs, tokenizer_json, length, end_id, keep_ids, id_col, text_col), "pieces")
    return pack(pieces, length, id_col)
