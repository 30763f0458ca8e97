"""Language identification by unigrams of pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary. A word, with the space
before it, can be cut into pieces in many ways; its probability is the sum over all of them, which a
forward pass over its bytes gives. Pieces do not reach over words, so a text's probability is the
product of those of its words. Training counts how often each piece is expected in the words of a
language, over all segmentations, and repeats that with the new probabilities.

Words are runs of letters: ASCII letters, lower-cased, and all characters outside ASCII.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.llm import frames
from lustra.llm.bpe import text_slices, vocabulary_file
from lustra.llm.unit_ids import REMEMBERED, Places
from lustra.llm.words import LOWER, buffers, ragged, span_hashes
from lustra.session import materialize

#: Longer pieces are left out of the vocabulary.
PIECE_BYTES = 16
#: A language is learnt from about so many of its documents, chosen by a hash of their text.
TRAIN_DOCUMENTS = 2000
#: Training leaves out longer words; predictions read all.
TRAIN_WORD_BYTES = 32
ROUNDS = 3
#: Tasks that share the words of the chosen documents.
TRAIN_TASKS = 32
#: Added to the expected count of every piece.
SMOOTHING = 0.01
#: Bytes of words that are looked up together.
TOGETHER = 1 << 16
UNKNOWN = "und"
LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(0x80, 0x100)]] = True


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of all texts, and the index of each text's first one."""
    inside = np.concatenate([[False], LETTER[data], [False]])
    edge = inside[1:] != inside[:-1]
    starts, ends = edge & inside[1:], edge & inside[:-1]
    between = offsets[(offsets > 0) & (offsets < len(data))]
    cut = between[inside[between] & inside[between + 1]]
    starts[cut] = ends[cut] = True
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends), np.searchsorted(starts, offsets)


class Pieces:
    """The pieces of a vocabulary that words can be cut into, and all single bytes of words."""

    def __init__(self, pieces: list[bytes]):
        single = [b" ", *(bytes([b]) for b in np.flatnonzero(LETTER) if LOWER[b] == b)]
        usable = {p for p in pieces if len(p) <= PIECE_BYTES and p == p.lower() and p != b" " and LETTER[list(p.removeprefix(b" "))].all()}
        self.pieces = sorted(usable.union(single))
        sizes = np.array([len(p) for p in self.pieces])
        ends = np.cumsum(sizes)
        self.places = Places()
        self.places.add(self._hashes(np.frombuffer(b"".join(self.pieces), np.uint8), ends - sizes, ends))

    @staticmethod
    def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.maximum(span_hashes(data, starts, ends), np.uint64(1))

    def ending(self, words: np.ndarray) -> np.ndarray:
        """For words of one length, given as rows: the piece that ends at each byte and has 1, 2,
        ... bytes, as (word, byte, length). Where there is none, the number of pieces."""
        data = words.ravel()
        out = np.full((len(data), PIECE_BYTES), len(self.pieces), np.int64)
        for k in range(min(PIECE_BYTES, words.shape[1])):
            ends = np.arange(k + 1, len(data) + 1)
            found = self.places.find(self._hashes(data, ends - k - 1, ends))
            out[k:, k] = np.where(found < 0, len(self.pieces), found)
        return out.reshape(*words.shape, PIECE_BYTES)


def _rows(data: np.ndarray, starts: np.ndarray, first: int, last: int) -> np.ndarray:
    """Bytes ``first`` to ``last`` of words that start at ``starts``; byte 0 is the space before."""
    at = np.arange(first - 1, last - 1)
    out = data[np.maximum(starts[:, None] + at, 0)]
    if first == 0:
        out[:, 0] = 0x20
    return out


@dataclass
class LanguageModel:
    """Piece probabilities by language, about 0.3 MB a language for a vocabulary of 40,000."""

    languages: list[str]
    pieces: Pieces
    #: (piece, language), with a last row of zeros for "no piece".
    probabilities: np.ndarray
    #: Log of each language's share of the labelled documents.
    prior: np.ndarray
    _known: Places = field(default_factory=Places, repr=False)
    _scores: np.ndarray | None = field(default=None, repr=False)

    def word_scores(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log probability of each word (lower-cased bytes) in each language."""
        out = np.zeros((len(starts), len(self.languages)))
        sizes = ends - starts + 1
        for size in np.unique(sizes).tolist():
            alike = np.flatnonzero(sizes == size)
            step = max(1, TOGETHER // size)
            for i in range(0, len(alike), step):
                out[alike[i: i + step]] = self._forward(data, starts[alike[i: i + step]], size)
        return out

    def _forward(self, data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        # before[:, k] is the probability of the word up to k bytes before the current one.
        before = np.zeros((len(starts), PIECE_BYTES, len(self.languages)))
        before[:, 0] = 1
        scale = np.zeros((len(starts), len(self.languages)))
        for first in range(0, size, TOGETHER):
            context = max(0, first - PIECE_BYTES + 1)
            last = min(size, first + TOGETHER)
            ending = self.pieces.ending(_rows(data, starts, context, last))
            for j in range(first, last):
                here = (before * self.probabilities[ending[:, j - context]]).sum(axis=1)
                before[:, 1:] = before[:, :-1]
                before[:, 0] = here
                if j % 8 == 7:
                    top = before.max(axis=1)
                    before /= top[:, None]
                    scale += np.log(top)
        return np.log(before[:, 0]) + scale

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Log probability of each text and language, the share of the language included."""
        data, offsets = buffers(texts)
        data = LOWER[data]
        starts, ends, first = letter_runs(data, offsets)
        out = np.tile(self.prior, (len(offsets) - 1, 1))
        if not len(starts):
            return out
        if self._scores is None or self._known.count > REMEMBERED:
            self._known, self._scores = Places(), np.empty((0, len(self.languages)))
        hashes = np.maximum(span_hashes(data, starts, ends), np.uint64(1))
        places = self._known.find(hashes)
        missing = np.flatnonzero(places < 0)
        if len(missing):
            fresh, one = np.unique(hashes[missing], return_index=True)
            self._scores = np.concatenate([self._scores, self.word_scores(data, starts[missing[one]], ends[missing[one]])])
            self._known.add(fresh)
            places[missing] = self._known.find(hashes[missing])
        full = np.flatnonzero(np.diff(first))
        out[full] += np.add.reduceat(self._scores[places], first[full], axis=0)
        return out


def expected_counts(pieces: Pieces, probabilities: np.ndarray, words: pa.Array, counts: np.ndarray) -> np.ndarray:
    """How often each piece is expected in the words of each language, over all segmentations.
    ``counts`` has a row per word and a column per language."""
    data, offsets = buffers(words)
    out = np.zeros_like(probabilities)
    sizes = np.diff(offsets) + 1
    for size in np.unique(sizes).tolist():
        alike = np.flatnonzero(sizes == size)
        step = max(1, TOGETHER // size)
        for i in range(0, len(alike), step):
            own = alike[i: i + step]
            ending = pieces.ending(_rows(data, offsets[own], 0, size))
            forward = np.zeros((size + 1, len(own), probabilities.shape[1]))
            forward[0] = 1
            for j in range(1, size + 1):
                for k in range(min(j, PIECE_BYTES)):
                    held = np.flatnonzero(ending[:, j - 1, k] < len(pieces.pieces))
                    forward[j, held] += forward[j - 1 - k, held] * probabilities[ending[held, j - 1, k]]
            backward = np.zeros_like(forward)
            backward[size] = counts[own] / forward[size]
            for j in range(size, 0, -1):
                for k in range(min(j, PIECE_BYTES)):
                    held = np.flatnonzero(ending[:, j - 1, k] < len(pieces.pieces))
                    found = ending[held, j - 1, k]
                    after = probabilities[found] * backward[j, held]
                    backward[j - 1 - k, held] += after
                    np.add.at(out, found, after * forward[j - 1 - k, held])
    return out


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, word, n) for the words of labelled texts."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            data, offsets = buffers(part.column(1))
            data = LOWER[data]
            starts, ends, first = letter_runs(data, offsets)
            short = np.flatnonzero(ends - starts < TRAIN_WORD_BYTES)
            codes = part.column(0).dictionary_encode()
            lang = np.repeat(codes.indices.to_numpy(), np.diff(first))[short]
            key = span_hashes(data, starts[short], ends[short]) + lang.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            _, one, n = np.unique(key, return_index=True, return_counts=True)
            begin, size = starts[short[one]], (ends - starts)[short[one]]
            words = pa.Array.from_buffers(pa.large_string(), len(one), [
                None, pa.py_buffer(np.concatenate([[0], np.cumsum(size)]).astype(np.int64)), pa.py_buffer(data[ragged(begin, size)].copy())])
            yield pa.RecordBatch.from_arrays([codes.dictionary.take(pa.array(lang[one])), words.cast(pa.string()), pa.array(n.astype(np.int64))],
                                             names=["lang", "word", "n"])


def train(labelled: DataFrame, vocabulary: str | None = None, documents: int = TRAIN_DOCUMENTS, rounds: int = ROUNDS) -> LanguageModel:
    """Learn from (text, lang). Rows without a language or text are left out.

    ``vocabulary`` is the path of a byte-level rank file; see ``vocabulary_file``. ``documents``
    bounds the rows that each language is learnt from.
    """
    ranks = vocabulary_file(vocabulary, "byte_bpe_multi_50k.tiktoken")
    pieces = Pieces([base64.b64decode(line.split()[0]) for line in ranks.splitlines() if line.strip()])
    rows = labelled.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).dropna()
    sizes = rows.groupBy("lang").agg(F.count("*").alias("rows"))
    languages = sorted((r.lang, r.rows) for r in sizes.collect())
    names = [lang for lang, _ in languages]
    # One of so many rows of each language; a join by language would meet most texts in one task.
    steps = F.create_map(*[F.lit(x) for lang, n in languages for x in (lang, -(-n // documents))]) if languages else F.lit(None)
    chosen = rows.where(F.pmod(F.xxhash64("text"), steps[F.col("lang")]) == 0) if languages else rows
    words = materialize(chosen.select("lang", "text").mapInArrow(_word_counts, "lang string, word string, n long").groupBy("lang", "word").agg(
        F.sum("n").alias("n")).repartition(TRAIN_TASKS), "language-words")
    none = np.zeros((1, len(names)))
    probabilities = np.concatenate([np.full((len(pieces.pieces), len(names)), 1 / len(pieces.pieces)), none])
    place = {lang: i for i, lang in enumerate(names)}
    for _ in range(rounds if names else 0):
        known = words.sparkSession.sparkContext.broadcast((pieces, probabilities))

        def expect(batches, known=known):
            own, before = known.value
            total = np.zeros_like(before)
            for batch in batches:
                counts = np.zeros((batch.num_rows, len(place)))
                counts[np.arange(batch.num_rows), [place[x] for x in batch.column(0).to_pylist()]] = batch.column(2).to_numpy()
                total += expected_counts(own, before, batch.column(1), counts)
            piece, lang = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(total[piece, lang])], names=["piece", "lang", "n"])

        found = words.mapInArrow(expect, "piece long, lang long, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n")).toArrow()
        counts = np.full((len(pieces.pieces), len(names)), SMOOTHING)
        counts[found["piece"].to_numpy(), found["lang"].to_numpy()] += found["n"].to_numpy()
        probabilities = np.concatenate([counts / counts.sum(axis=0), none])
    shares = np.array([n for _, n in languages], float)
    return LanguageModel(names, pieces, probabilities, np.log(shares / shares.sum()))


def identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score): the most probable language of each whole text, and its
    probability among those of the model. Texts that are null or have no letter get ``und`` and 0,
    as do all texts where the model knows no language. Other columns are not read."""
    known = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        own = known.value
        for batch in batches:
            for part in text_slices(batch, "text"):
                scores = own.scores(part.column(1))
                best = scores.argmax(axis=1)
                share = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array([own.languages[i] for i in best], pa.string()), pa.array(share)],
                                                 names=["doc_id", "letters", "best", "share"])

    text = F.col("text").cast("string")
    letters = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    rows = docs.select("doc_id", text.alias("text"), letters.alias("letters"))
    found = rows.mapInArrow(run, frames.with_fields(rows, ["doc_id", "letters"], "best string, share double"))
    return found.select("doc_id", F.when(F.col("letters"), F.col("best")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("letters"), F.col("share")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language. A quarter of the documents, chosen by a checksum of the
    id, is never learnt from, so that accuracy can be measured on it."""
    docs = frames.documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs.where(~held_out))
    return identified(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
