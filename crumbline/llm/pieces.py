"""Sampled SentencePiece segmentations that are reproducible and decode without loss.

All segmentations of a text into vocabulary pieces form a lattice. Filtering forward gives the
total probability of reaching each position; sampling backward from the end draws one
segmentation exactly in proportion to its probability. Pieces never reach across the start of
a word, so the lattice falls apart into words: each distinct word of a chunk is filtered once, and
all its occurrences are sampled together. Random numbers are hashes of the row's key
and the place in the text, so a row gets the same pieces on every run and every machine.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbline.llm.hashing import BASES, KeyTable, mix, range_hashes, text_chunks
from crumbline.llm.tables import read_table

BLANK = 32


def extend(keys: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Keys of byte strings made one byte longer."""
    return keys * np.uint64(BASES[1]) + codes.astype(np.uint64) + np.uint64(1)


@dataclass
class Vocabulary:
    """Pieces as bytes (the word mark as a blank), their log-probabilities, and the prefixes that lead to them."""

    pieces: list[bytes]
    log_p: np.ndarray
    byte_ids: np.ndarray
    prefixes: KeyTable
    piece_of: np.ndarray

    @staticmethod
    def load(path: str, sharpness: float = 1.0) -> Vocabulary:
        """Read a SentencePiece model with byte fallback.

        Merge-rank models have no probabilities: a piece's score is its rank, so it weighs
        1 / rank ** ``sharpness``. Lower values sample more evenly.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        pieces, byte_ids, ranks = [b""] * size, np.zeros(256, np.int32), np.full(size, float(size))
        prefixes: dict[bytes, int] = {}
        for i in range(size):
            name = model.id_to_piece(i)
            if model.is_byte(i):
                pieces[i] = bytes([int(name[3:5], 16)])
                byte_ids[pieces[i][0]] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                pieces[i] = name.replace("▁", " ").encode()
                ranks[i] = min(1 - model.get_score(i), size)
                for n in range(1, len(pieces[i])):
                    prefixes.setdefault(pieces[i][:n], -1)
                prefixes[pieces[i]] = i
        weights = ranks ** -sharpness
        keys = np.zeros(len(prefixes), np.uint64)
        for row, prefix in enumerate(prefixes):
            key = 1
            for code in prefix:
                key = (key * BASES[1] + code + 1) % (1 << 64)
            keys[row] = key
        return Vocabulary(pieces, np.log(weights / weights.sum()), byte_ids, KeyTable.build(keys),
                          np.array(list(prefixes.values()), np.int32))

    def edges(self, data: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of every piece found in ``data``; ``room`` bytes are left in the word at each place.

        Bytes of characters that are no piece themselves become single-byte pieces.
        """
        heads = np.flatnonzero((data & 0xC0) != 0x80)
        width = np.diff(np.append(heads, len(data)))
        at, keys, found = heads, np.ones(len(heads), np.uint64), []
        known = np.zeros(len(data), bool)
        widths = np.zeros(len(data), np.int64)
        widths[heads] = width
        size = 0
        while len(at):
            inside = room[at] > size
            at, keys = at[inside], keys[inside]
            keys = extend(keys, data[at + size])
            size += 1
            rows = self.prefixes.find(keys)
            at, keys, ids = at[rows >= 0], keys[rows >= 0], self.piece_of[rows[rows >= 0]]
            whole = ids >= 0
            found.append((at[whole], at[whole] + size, ids[whole]))
            known[at[whole][widths[at[whole]] == size]] = True
        single = np.flatnonzero(~np.repeat(known[heads], width))
        found.append((single, single + 1, self.byte_ids[data[single]]))
        return tuple(np.concatenate(x) for x in zip(*found))

    def decode(self, ids: list[int]) -> str:
        """The text that pieces were made from."""
        return b"".join([self.pieces[i] for i in ids])[1:].decode()


def word_bounds(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts joined with a blank before each; where words begin (with their blanks), and each text's first word."""
    data = np.frombuffer(b"".join([b" " + t for t in texts]), np.uint8)
    blank = data == BLANK
    begins = blank.copy()
    begins[1:] &= ~blank[:-1]
    heads = np.cumsum([0] + [len(t) + 1 for t in texts])
    begins[heads[:-1]] = True
    starts = np.flatnonzero(begins)
    return data, np.append(starts, len(data)), np.searchsorted(starts, heads)


def sample_pieces(texts: list[bytes], seeds: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """One sampled segmentation of each text: piece ids, text after text, and where each text's begin."""
    data, bounds, first_word = word_bounds(texts)
    starts, ends = bounds[:-1], bounds[1:]
    _, example, kind = np.unique(range_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends),
                                 return_index=True, return_inverse=True)
    # The distinct words, end to end. Each word has one more place than bytes: its end.
    sizes = (ends - starts)[example]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    byte = np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)
    letters = data[np.repeat(starts[example], sizes) + byte]
    word = np.repeat(np.arange(len(sizes)), sizes)
    start, end, ids = vocabulary.edges(letters, np.repeat(sizes, sizes) - byte)
    depth = byte[end - 1] + 1
    order = np.lexsort((start, end, depth))
    start, end, ids, depth = start[order], end[order] + word[end[order] - 1], ids[order], depth[order]
    start = start + word[start]
    log_p = vocabulary.log_p[ids]
    # Forward: log-probability of reaching each place, for all words one byte further at a time.
    reach = np.zeros(offsets[-1] + len(sizes))
    groups = np.flatnonzero(np.append(True, end[1:] != end[:-1]))
    group_depth = depth[groups]
    steps = np.searchsorted(group_depth, np.arange(1, group_depth[-1] + 2)) if len(groups) else []
    stops = np.append(groups, len(end))
    share = np.empty(len(end))
    for a, b in zip(steps[:-1], steps[1:]):
        i, j = stops[a], stops[b]
        into = reach[start[i:j]] + log_p[i:j]
        cuts, counts = stops[a:b] - i, np.diff(stops[a:b + 1])
        top = np.maximum.reduceat(into, cuts)
        weight = np.exp(into - np.repeat(top, counts))
        total = np.add.reduceat(weight, cuts)
        reach[end[groups[a:b]]] = top + np.log(total)
        share[i:j] = weight / np.repeat(total, counts)
    # Backward: from each occurrence's end, draw the last piece, go to its start, and so on.
    ticks = np.cumsum(np.maximum(share * 2.0 ** 32, 1).astype(np.uint64))
    below = np.append(np.uint64(0), ticks)
    group_at = np.zeros(len(reach), np.int64)
    group_at[end[groups]] = np.arange(len(groups))
    begin = offsets[:-1] + np.arange(len(sizes))
    text = np.repeat(np.arange(len(texts)), np.diff(first_word))
    nth = np.arange(len(starts)) - first_word[text]
    noise = mix(seeds[text] + nth.astype(np.uint64) * np.uint64(BASES[0]))
    live, place, drawn = np.arange(len(starts)), begin[kind] + sizes[kind], []
    while len(live):
        noise = mix(noise + np.uint64(1))
        group = group_at[place]
        low, high = below[stops[group]], below[stops[group + 1]]
        aim = low + (((noise >> np.uint64(32)) * (high - low)) >> np.uint64(32))
        edge = stops[group]
        short = np.flatnonzero(ticks[edge] <= aim)
        while len(short):  # likely pieces come first, so few need more than a step or two
            edge[short] += 1
            short = short[ticks[edge[short]] <= aim[short]]
        drawn.append((live, ids[edge]))
        place = start[edge]
        more = place > begin[kind[live]]
        live, place, noise = live[more], place[more], noise[more]
    counts = np.zeros(len(starts), np.int64)
    for live, _ in drawn:
        counts[live] += 1
    after = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(after[-1], np.int32)
    for step, (live, chosen) in enumerate(drawn):
        out[after[live + 1] - 1 - step] = chosen
    return out, after[first_word]


def encode_sampled(docs: DataFrame, model_path: str, sharpness: float = 1.0, seed: int = 0, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """A sampled segmentation of every text: ``<key>, pieces`` (ids of the SentencePiece model).

    A null text has null pieces, an empty text the word mark alone. Rows with equal key and text get
    equal pieces. The model file is read where the job is started and sent along.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(model_path, sharpness))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in text_chunks(batches):
            ids, first = sample_pieces(chunk, rows.column("seed").to_numpy().view(np.uint64), shared.value)
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids),
                                             mask=rows.column("text").is_null())
            yield pa.RecordBatch.from_arrays([rows.column("id"), lists], [key, "pieces"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"),
                       F.xxhash64(F.lit(seed), F.col(key)).alias("seed"))
    return rows.mapInArrow(encode, f"`{key}` {kind}, pieces array<int>")


def decode_pieces(encoded: DataFrame, model_path: str, key: str = "doc_id", pieces: str = "pieces") -> DataFrame:
    """The texts that segmentations were made from: ``<key>, text``; null pieces give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary.load(model_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                texts = [None if ids is None else shared.value.decode(ids) for ids in rows.column("pieces").to_pylist()]
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(texts, pa.string())], [key, "text"])

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(F.col(key).alias("id"), F.col(pieces).alias("pieces")).mapInArrow(
        decode, f"`{key}` {kind}, text string")


def model_file(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sampled pieces of all ``documents``."""
    return encode_sampled(read_table(spark, source_dir, "documents"), model_file()).select(
        "doc_id", F.size("pieces").alias("n_pieces"), "pieces")
