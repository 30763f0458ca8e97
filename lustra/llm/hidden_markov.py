"""A hidden Markov language model that scores whole texts.

A text is its words in lower case (A-Z) and one end token. The model emits one symbol per token:
frequent words are symbols of their own, all others share symbols by their last letters and are then
told apart by how often each occurs among the words of its symbol. So the model has a bounded number
of parameters while every word of the corpus keeps its own count.

Latent states are trained with Baum-Welch: every pass runs over all training texts, tasks sum their
expected counts, and Spark adds them up. A text's likelihood is exact, from the scaled forward
recursion over all its tokens. Words are known by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.llm import frames
from lustra.llm.unit_ids import Places
from lustra.llm.words import Words, blocks, signed
from lustra.session import materialize

STATES = 6
PASSES = 6
#: Words with at least this share of all tokens are symbols; at most 2 ** 14 can be.
SYMBOL_SHARE = 2.0 ** -14
#: Counts of words with at least this share are sent to every task; at most 2 ** 20 can be.
COMMON_SHARE = 2.0 ** -20
#: Symbols shared by the other words.
ENDINGS = 1024
#: In training, longer texts are taken in stretches of this many tokens.
STRETCH = 1024
#: Tokens that are worked on together.
TOGETHER = 1 << 20


def _endings(words: Words) -> np.ndarray:
    """The shared symbol of each word: its last two bytes, folded."""
    last = words.data[words.ends - 1].astype(np.int64)
    second = np.where(words.ends - words.starts > 1, words.data[np.maximum(words.ends - 2, 0)], 0)
    return (last * 37 + second) % ENDINGS


def _count(batches):
    for batch in batches:
        for _, words in blocks(batch, lower=True):
            hashes, first, counts = np.unique(words.hashes(), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(hashes)), pa.array(_endings(words)[first].astype(np.int32)), pa.array(counts.astype(np.int64))],
                names=["word", "ending", "n"])


@dataclass
class Counts:
    """What every task must know of the training corpus. Symbols are numbered: shared endings, the
    end token, then frequent words; ``symbols`` has a word's symbol, -1 for its ending's."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    ends: int
    tokens: int
    distinct: int
    ending_words: np.ndarray
    ending_tokens: np.ndarray

    @property
    def size(self) -> int:
        return ENDINGS + 1 + int((self.symbols >= 0).sum())

    def symbol_counts(self) -> np.ndarray:
        own = self.symbols >= 0
        out = np.zeros(self.size)
        out[:ENDINGS], out[ENDINGS] = self.ending_tokens, self.ends
        out[self.symbols[own]] = self.counts[own]
        return out


def corpus_counts(words: DataFrame, texts: int) -> Counts:
    """Totals of (word, ending, n) over ``texts`` training texts, and the bounded list of common words."""
    total = words.agg(F.count("*").alias("v"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    tokens = total.n + texts
    common = words.where(F.col("n") >= max(1.0, COMMON_SHARE * tokens)).select("word", "n").toPandas().sort_values(["n", "word"], ascending=False)
    frequent = F.col("n") >= max(1.0, SYMBOL_SHARE * tokens)
    endings = words.where(~frequent).groupBy("ending").agg(F.count("*").alias("v"), F.sum("n").alias("n")).toPandas()
    of_ending = np.zeros((2, ENDINGS), np.int64)
    of_ending[:, endings["ending"].to_numpy(np.int64)] = endings["v"].to_numpy(np.int64), endings["n"].to_numpy(np.int64)
    n = common["n"].to_numpy(np.int64)
    symbols = np.where(n >= max(1.0, SYMBOL_SHARE * tokens), np.arange(len(n)) + ENDINGS + 1, -1)
    return Counts(common["word"].to_numpy(np.int64).view(np.uint64), n, symbols, texts, tokens, total.v + (texts > 0), *of_ending)


def _read_texts(shared):
    """Per text: its symbols, what is known of its common words, and its other words with counts."""

    def run(batches):
        known: Counts = shared.value
        places = Places()
        places.add(np.maximum(known.words, np.uint64(1)))
        log_ending = np.log10(known.ending_tokens + known.ending_words + 1.0)
        log_count = np.log10(known.counts + 1.0)
        for batch in batches:
            for part, words in blocks(batch, lower=True):
                n, texts = len(words.counts), words.texts()
                hashes = words.hashes()
                at = places.find(np.maximum(hashes, np.uint64(1)))
                common = at >= 0
                symbol = np.where(common, known.symbols[at] if len(known.symbols) else -1, -1)
                ending = symbol < 0
                symbol[ending] = _endings(words)[ending]
                log = np.where(common, log_count[at] if len(log_count) else 0.0, 0.0)
                within = np.where(ending, log - log_ending[np.minimum(symbol, ENDINGS - 1)], 0.0)
                stream = np.insert(symbol, words.first[1:], ENDINGS).astype("<u2")
                cuts = (2 * (words.first + np.arange(n + 1))).astype(np.int32)
                rare = np.flatnonzero(~common)
                order = rare[np.lexsort((hashes[rare], texts[rare]))]
                new = np.ones(len(order), dtype=bool)
                new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (texts[order][1:] != texts[order][:-1])
                first = np.flatnonzero(new)
                offsets = np.concatenate([[0], np.cumsum(np.bincount(texts[order][first], minlength=n))]).astype(np.int32)
                times = np.diff(np.append(first, len(order))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [c for c, f in zip(part.columns, part.schema) if f.name != "text"]
                    + [pa.array((words.counts + 1).astype(np.int64)),
                       pa.array(np.bincount(texts[common], minlength=n) + int(known.ends > 0)),
                       pa.array(np.bincount(texts, log, minlength=n) + np.log10(known.ends + 1.0)),
                       pa.array(np.bincount(texts, within, minlength=n).astype(float)),
                       pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(cuts), pa.py_buffer(stream)]),
                       pa.ListArray.from_arrays(offsets, pa.array(signed(hashes[order][first]))),
                       pa.ListArray.from_arrays(offsets, pa.array(times))],
                    names=[f.name for f in part.schema if f.name != "text"]
                    + ["n_tokens", "known", "log_counts", "log_within", "symbols", "rare", "times"])

    return run


class Steps:
    """Token sequences side by side: step ``t`` holds the ``t``-th token of all that have one."""

    def __init__(self, flat: np.ndarray, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        sorted_lengths = lengths[self.order]
        steps = int(sorted_lengths[0]) if len(lengths) else 0
        self.active = np.searchsorted(-sorted_lengths, -np.arange(steps), side="left")
        self.at = np.concatenate([[0], np.cumsum(self.active)])
        rank = np.empty(len(lengths), np.int64)
        rank[self.order] = np.arange(len(lengths))
        step = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.symbols = np.empty(len(flat), np.int64)
        self.symbols[self.at[step] + np.repeat(rank, lengths)] = flat


@dataclass
class Model:
    """Probabilities of the first state, of the next state, and of each symbol (rows) per state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def initial(cls, counts: np.ndarray, states: int = STATES, seed: int = 5) -> Model:
        """The corpus frequencies, disturbed differently in each state; states tend to stay."""
        noise = np.random.default_rng(seed).uniform(0.5, 1.5, (len(counts), states))
        emit = (counts + 0.5)[:, None] * noise
        move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return cls(np.full(states, 1 / states), move, emit / emit.sum(axis=0))

    @classmethod
    def of_counts(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray, prior: np.ndarray) -> Model:
        """Normalised expected counts; every symbol keeps a share of its corpus frequency."""
        start, move = start + 0.1, move + 0.1
        emit = emit + (prior + 0.5)[:, None] * (10.0 / (prior + 0.5).sum())
        return cls(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))

    def forward(self, steps: Steps, keep: bool = False) -> tuple[np.ndarray, np.ndarray | None, np.ndarray | None]:
        """log10 likelihoods in the order given, and with ``keep`` the scaled forward values."""
        total = np.zeros(len(steps.order))
        kept = np.empty((len(steps.symbols), len(self.start))) if keep else None
        scales = np.empty(len(steps.symbols)) if keep else None
        value = np.broadcast_to(self.start, (len(total), len(self.start)))
        for t, n in enumerate(steps.active.tolist()):
            a = steps.at[t]
            value = (value[:n] @ self.move if t else value[:n]) * self.emit[steps.symbols[a: a + n]]
            scale = value.sum(axis=1)
            value /= scale[:, None]
            total[:n] += np.log10(scale)
            if keep:
                kept[a: a + n], scales[a: a + n] = value, scale
        out = np.empty(len(total))
        out[steps.order] = total
        return out, kept, scales

    def expected(self, steps: Steps) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected counts of first states, moves and emissions, given the sequences."""
        states = len(self.start)
        _, values, scales = self.forward(steps, keep=True)
        moves = np.zeros((states, states))
        after = np.ones((0, states))
        for t in range(len(steps.active) - 1, -1, -1):
            a, n = steps.at[t], int(steps.active[t])
            back = np.ones((n, states))
            if len(after):
                b, m = steps.at[t + 1], len(after)
                ahead = self.emit[steps.symbols[b: b + m]] * after / scales[b: b + m, None]
                moves += values[a: a + m].T @ ahead
                back[:m] = ahead @ self.move.T
            after = back
            values[a: a + n] *= back
        emit = np.stack([np.bincount(steps.symbols, values[:, k], minlength=len(self.emit)) for k in range(states)], axis=1)
        return values[: len(steps.order)].sum(axis=0), moves * self.move, emit


def _sequences(batches, stretch: int | None):
    """Symbols and lengths of the texts of a task, about ``TOGETHER`` tokens at a time."""
    flats, lengths, size = [], [], 0
    for batch in batches:
        for value in batch.column(batch.schema.get_field_index("symbols")):
            own = np.frombuffer(value.as_buffer(), "<u2")
            flats.append(own)
            size += len(own)
            lengths += [len(own)] if stretch is None else [stretch] * (len(own) // stretch) + [len(own) % stretch] * (len(own) % stretch > 0)
            if size >= TOGETHER:
                yield np.concatenate(flats), np.array(lengths)
                flats, lengths, size = [], [], 0
    if flats:
        yield np.concatenate(flats), np.array(lengths)


def train(texts: DataFrame, prior: np.ndarray, states: int = STATES, passes: int = PASSES) -> Model:
    """Baum-Welch over a table of ``symbols`` (binary, two bytes each); ``prior`` has the number of
    times each symbol occurs. Without texts the model keeps its initial values."""
    model, size = Model.initial(prior, states), len(prior)
    names = [f"s{k}" for k in range(states)]
    for _ in range(passes if prior.sum() else 0):
        def run(batches, model=model):
            total = np.zeros((size + states + 1, states))
            for flat, lengths in _sequences(batches, STRETCH):
                start, moves, emit = model.expected(Steps(flat, lengths))
                total[:size] += emit
                total[size: size + states] += moves
                total[-1] += start
            used = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(total[used, k]) for k in range(states))], names=["i", *names])

        sums = texts.select("symbols").mapInArrow(run, "i long, " + ", ".join(f"{c} double" for c in names))
        found = sums.groupBy("i").agg(*(F.sum(c).alias(c) for c in names)).toPandas()
        total = np.zeros((size + states + 1, states))
        total[found["i"].to_numpy(np.int64)] = found[names].to_numpy(float)
        model = Model.of_counts(total[-1], total[size: size + states], total[:size], prior)
    return model


def _score(model: Model):
    def run(batches):
        for batch in batches:
            column = batch.schema.get_field_index("symbols")
            sizes = [len(v.as_buffer()) // 2 for v in batch.column(column)]
            scores = [model.forward(Steps(flat, lengths))[0] for flat, lengths in _sequences([batch], None)]
            assert sum(map(len, scores)) == len(sizes)
            yield pa.RecordBatch.from_arrays(
                [c for i, c in enumerate(batch.columns) if i != column] + [pa.array(np.concatenate(scores) if scores else np.empty(0))],
                names=[f.name for f in batch.schema if f.name != "symbols"] + ["log_symbols"])

    return run


def text_scores(docs: DataFrame, held_out: F.Column) -> DataFrame:
    """Score every row of (doc_id, text) by a model of the rows that are not ``held_out``.

    Returns doc_id, held_out, n_tokens, n_known (tokens that occur in training), train_tokens,
    base_score (log10 probability under smoothed word counts) and score (under the hidden Markov
    model). Null texts count as empty: they consist of the end token alone.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("string").alias("text"))
    training = rows.where(~F.col("held_out"))
    words = materialize(training.select("text").mapInArrow(_count, "word long, ending int, n long").groupBy("word", "ending").agg(
        F.sum("n").alias("n")), "word-counts")
    known = corpus_counts(words, training.count())
    fields = ("n_tokens long, known long, log_counts double, log_within double, symbols binary, rare array<long>, times array<int>")
    keyed = rows.withColumn("row", F.monotonically_increasing_id())
    texts = materialize(keyed.mapInArrow(_read_texts(spark.sparkContext.broadcast(known)),
                                         frames.with_fields(keyed, ["doc_id", "held_out", "row"], fields)), "symbols")
    model = train(texts.where(~F.col("held_out")), known.symbol_counts())

    rare = texts.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("row", F.col("r.rare").alias("word"), "r.times")
    found = rare.join(words.select("word", "n"), "word").groupBy("row").agg(
        F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_log"))
    scored = texts.select("doc_id", "held_out", "row", "n_tokens", "known", "log_counts", "log_within", "symbols")
    scored = scored.mapInArrow(_score(model), frames.with_fields(scored, [c for c in scored.columns if c != "symbols"], "log_symbols double"))
    more = F.coalesce("rare_log", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + more - F.col("n_tokens") * float(np.log10(known.tokens + known.distinct + 1))).alias("base_score"),
        (F.col("log_symbols") + F.col("log_within") + more).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; one in seven, by a checksum of its id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return text_scores(frames.documents(spark, folder), held_out)
