"""Passages that occur more than once in a corpus, and their removal from every text.

A window is 35 consecutive words of one document. Every word that lies in a window which occurs
anywhere else is removed. Comparing all windows would shuffle one row per word, so recurring
passages are first confirmed and then looked for, each step exact:

1. Each window is named by its anchor, the 12-word phrase inside it with the smallest hash. Equal
   windows have equal anchors, and neighbouring windows mostly share one, which leaves about one
   row for ten words. Anchors that occur once are settled: their windows are unique.
2. The stretch of words behind an anchor's windows is compared as a whole. In copied passages
   nearly all stretches recur whole, and so do their windows: these are the confirmed passages.
3. Documents with confirmed passages are dealt into small shards. An Aho-Corasick automaton of a
   shard's passages, over words instead of characters, reads the shard's texts and finds every
   occurrence. A shard learns only passages that its own documents hold, so automata and the work
   to run them grow in proportion to the corpus, and a frequent passage is spread over all shards.
4. Around anchors with differing stretches, at the edges of passages and at edits, single windows
   are counted.

Counts are sums that tasks make before the shuffle, so a passage in a third of all documents does
not gather in one task.
"""

from __future__ import annotations

import hashlib

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.llm import frames
from lustra.llm.words import Words, blocks, buffers, gram_starts, grams, mix, ragged, signed
from lustra.session import materialize

WINDOW = 35
ANCHOR = 12
#: Words of the corpus for each shard; a longer document makes its shard longer.
SHARD_WORDS = 100_000


def _least_of(values: np.ndarray, n: int) -> np.ndarray:
    """The minimum of every ``n`` consecutive values."""
    step = 1
    while 2 * step <= n:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: len(values) - (n - step)], values[n - step:]) if n > step else values


def _words_of(words: Words, text: int) -> list[bytes]:
    return words.data[words.offsets[text]: words.offsets[text + 1]].tobytes().split()


def _find_anchors(batches):
    """Per document: word count, digest of its words, and its runs of windows with one anchor."""
    for batch in batches:
        for part, words in blocks(batch):
            starts = gram_starts(words, WINDOW)
            runs = np.zeros(len(words.counts), np.int64)
            first = n = np.empty(0, np.int64)
            anchors = stretches = np.empty(0, np.uint64)
            if len(starts):
                hashes = words.hashes()
                phrases = grams(hashes, ANCHOR)
                named = _least_of(phrases, WINDOW - ANCHOR + 1)[starts]
                new = np.ones(len(starts), dtype=bool)
                new[1:] = (named[1:] != named[:-1]) | (phrases[starts[:-1]] == named[:-1]) | (starts[1:] != starts[:-1] + 1)
                at = np.flatnonzero(new)
                n = np.diff(np.append(at, len(starts)))
                windows = mix(grams(hashes, WINDOW)[starts] + (np.arange(len(starts)) - np.repeat(at, n)).astype(np.uint64))
                anchors, stretches = named[at], np.add.reduceat(windows, at)
                texts = words.texts()[starts[at]]
                first = starts[at] - words.first[texts]
                runs = np.bincount(texts, minlength=len(runs))
            offsets = np.concatenate([[0], np.cumsum(runs)]).astype(np.int32)
            digests = [hashlib.sha256(b" ".join(_words_of(words, i))).digest() for i in range(len(runs))]
            yield pa.RecordBatch.from_arrays(
                [c for c, f in zip(part.columns, part.schema) if f.name != "text"]
                + [pa.array(words.counts.astype(np.int64)), pa.array(digests, pa.binary())]
                + [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in (
                    first.astype(np.int32), n.astype(np.int32), signed(anchors), signed(stretches))],
                names=[f.name for f in part.schema if f.name != "text"] + ["n_words", "digest", "start", "n", "anchor", "stretch"])


def _window_digests(batches):
    """The digests of the windows in the open runs of each text."""
    for batch in batches:
        for part, words in blocks(batch):
            runs = part.column(part.schema.get_field_index("open"))
            owner = np.repeat(np.arange(len(words.counts)), np.diff(runs.offsets.to_numpy()))
            flat = runs.flatten()
            start, n, weight = (flat.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3))
            at = ragged(start, n)
            owner = np.repeat(owner, n)
            digests = grams(words.hashes(), WINDOW)[at + words.first[owner]] if len(at) else np.empty(0, np.uint64)
            doc = part.column(part.schema.get_field_index("doc")).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(digests)), pa.array(doc[owner]), pa.array(at.astype(np.int32)), pa.array(np.repeat(weight, n).astype(np.int32))],
                names=["window", "doc", "start", "weight"])


def _automaton(ids: np.ndarray, first: np.ndarray, length: np.ndarray) -> ahocorasick.Automaton:
    """Recognises the passages ``ids[first: first + length]``."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    for a, n in zip(first.tolist(), length.tolist()):
        automaton.add_word(tuple(ids[a: a + n].tolist()))
    automaton.make_automaton()
    return automaton


def _cut(texts: pa.Table, windows: pa.Table) -> pa.Table:
    """Delete from a shard's texts all occurrences of its passages, and the recurring windows.
    Texts that keep all their words are left out."""
    words = Words(*buffers(texts["text"]))
    doc = texts["doc"].to_numpy()
    change = np.zeros(len(words) + 1, np.int64)

    passages = texts["passages"].combine_chunks()
    flat = passages.flatten()
    if len(flat):
        owner = np.repeat(np.arange(len(doc)), pc.fill_null(pc.list_value_length(passages), 0).to_numpy(zero_copy_only=False))
        start, n = (flat.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(2))
        ids = np.unique(words.hashes(), return_inverse=True)[1]
        automaton = _automaton(ids, words.first[owner] + start, n + WINDOW - 1)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            hits = np.array(list(automaton.iter(tuple(ids[a:b].tolist()))), np.int64).reshape(-1, 2)
            np.add.at(change, a + hits[:, 0] + 1 - hits[:, 1], 1)
            np.add.at(change, a + hits[:, 0] + 1, -1)

    if len(windows):
        order = np.argsort(doc)
        text = order[np.searchsorted(doc, windows["doc"].to_numpy(), sorter=order)]
        at = words.first[text] + windows["start"].to_numpy()
        np.add.at(change, at, 1)
        np.add.at(change, at + WINDOW, -1)

    keep = np.cumsum(change[:-1]) == 0
    left = np.diff(np.concatenate([[0], np.cumsum(keep)])[words.first])
    changed = np.flatnonzero(left < words.counts)
    digests, kept = [], []
    for i in changed.tolist():
        own = keep[words.first[i]: words.first[i + 1]].tolist()
        text = b" ".join(w for w, k in zip(_words_of(words, i), own) if k)
        digests.append(hashlib.sha256(text).digest())
        kept.append(text.decode())
    return pa.table([pa.array(doc[changed]), pa.array((words.counts - left)[changed].astype(np.int64)), pa.array(digests, pa.binary()), pa.array(kept, pa.string())],
                    names=["doc", "n_removed", "kept_digest", "kept_text"])


def _recurring(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All documents with counts, and (doc, n_removed, kept_digest, kept_text) of those with
    recurring windows."""
    text = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    text = text.withColumn("doc", F.xxhash64("doc_id", "text"))
    fields = "n_words long, digest binary, start array<int>, n array<int>, anchor array<long>, stretch array<long>"
    found = materialize(text.mapInArrow(_find_anchors, frames.with_fields(text, ["doc_id", "doc"], fields)), "anchors")
    shards = 1 + (found.agg(F.sum("n_words")).first()[0] or 0) // SHARD_WORDS
    shard = F.pmod("doc", F.lit(shards))

    runs = found.select("doc", F.explode(F.arrays_zip("anchor", "stretch", "start", "n")).alias("r")).select("doc", "r.*")
    # Written first, so that the join below shuffles both sides and can split a frequent anchor.
    repeated = materialize(runs.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor"), "repeated-anchors")
    runs = materialize(runs.join(repeated, "anchor"), "recurring-anchors")
    stretches = runs.groupBy("anchor", "stretch").agg(F.count("*").alias("times"), F.min(F.struct("doc", "start", "n")).alias("home"))
    whole = runs.join(stretches.where("times > 1").select("anchor", "stretch"), ["anchor", "stretch"], "left_semi")
    learnt = whole.groupBy(shard.alias("shard"), "anchor", "stretch").agg(F.min(F.struct("doc", "start", "n")).alias("at"))
    holders = whole.select("doc", F.lit(None).cast("struct<start:int,n:int>").alias("passage")).distinct()
    passages = learnt.select("at.doc", F.struct("at.start", "at.n").alias("passage")).unionByName(holders).groupBy("doc").agg(
        F.collect_list("passage").alias("passages"))

    mixed = stretches.where("times = 1").select("anchor").distinct()
    homes = stretches.join(mixed, "anchor", "left_semi").select(
        "home.doc", F.struct("home.start", "home.n", F.least("times", F.lit(2)).cast("int").alias("weight")).alias("run"))
    opened = homes.groupBy("doc").agg(F.collect_list("run").alias("open"))
    touched = text.select("doc", "text").join(passages.join(opened, "doc", "full_outer"), "doc").dropDuplicates(["doc"])
    touched = materialize(touched, "touched-texts")
    windows = touched.where("open is not null").select("doc", "text", "open").mapInArrow(
        _window_digests, "window long, doc long, start int, weight int")
    again = windows.groupBy("window").agg(F.sum("weight").alias("times")).where("times > 1").select("window")
    single = materialize(windows.where("weight = 1").join(again, "window", "left_semi").select("doc", "start"), "recurring-windows")

    cut = touched.drop("open").groupBy(shard).cogroup(single.groupBy(shard)).applyInArrow(
        _cut, "doc long, n_removed long, kept_digest binary, kept_text string")
    return found.select("doc_id", "doc", "n_words", "digest"), cut


def passage_removal(docs: DataFrame) -> DataFrame:
    """One row per row of (doc_id, text): doc_id, n_words, n_removed and kept_sha256, the digest
    of the words that are left, joined by single spaces.

    Null texts have no words. Repeated rows count as occurrences of each other's windows.
    """
    found, cut = _recurring(docs)
    return found.join(cut.drop("kept_text"), "doc", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.lower(F.hex(F.coalesce("kept_digest", "digest"))).alias("kept_sha256"))


def without_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with recurring passages cut from ``text``; texts without any stay as they are."""
    key, kept = frames.unused(docs, "_doc"), frames.unused(docs, "_kept_text")
    _, cut = _recurring(docs)
    keyed = docs.withColumn(key, F.xxhash64("doc_id", F.coalesce(F.col("text").cast("string"), F.lit(""))))
    joined = keyed.join(cut.select(F.col("doc").alias(key), F.col("kept_text").alias(kept)), key, "left")
    return joined.withColumn("text", F.coalesce(kept, "text")).select(*frames.same_columns(docs))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from every document the passages of 35 words or more that occur elsewhere too."""
    return passage_removal(frames.documents(spark, folder))
