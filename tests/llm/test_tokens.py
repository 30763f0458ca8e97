import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lustra.llm import bpe, counting, token_store
from tests.llm.corpus import SCHEMA, frame, prose, rows

TEXTS = [t or "" for _, t, *_ in rows()] + [
    "a   b    c", "日本語テキスト 🎉🎉" * 40, "''s we'RE _x_ ½٣", "\x1c a\x85b", "≠ = ̸ İ ΑΣ", "<|endof", "text|>x"]


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def expected_ids(name, texts):
    return [e.ids for e in tokenizer(name).encode_batch(texts, add_special_tokens=False)]


def split(ids, lengths):
    return [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])]


def test_byte_level_ids_equal_those_of_the_library():
    own = bpe.encoder(bpe.vocabulary_file(None, "byte_bpe_50k.json"))
    assert split(*own.encode(pa.array(TEXTS))) == expected_ids("byte_bpe_50k.json", TEXTS)


def test_one_tree_and_many_trees_merge_alike():
    vocabulary = bpe.encoder(bpe.vocabulary_file(None, "byte_bpe_50k.json")).vocabulary
    rnd = random.Random(3)
    pieces = ["".join(rnd.choice("aehlnorst ") for _ in range(rnd.randint(1, 16))).encode() for _ in range(300)]
    grid = np.full((len(pieces), 16), -1)
    for i, piece in enumerate(pieces):
        grid[i, : len(piece)] = vocabulary.of_byte[list(piece)]
    together = [row[row >= 0].tolist() for row in bpe.merge_together(vocabulary, grid)]
    assert together == [bpe.merge_long(vocabulary, vocabulary.of_byte[list(p)].tolist()) for p in pieces]


def test_round_trip_of_a_table(spark):
    found = {r.doc_id: r for r in bpe.round_trip(frame(spark)).collect()}
    texts = {i: t or "" for i, t, *_ in rows()}
    for (i, text), ids in zip(texts.items(), expected_ids("byte_bpe_50k.json", list(texts.values()))):
        assert found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_stored_ids_come_back_in_order(spark):
    data = sorted(rows(), key=lambda r: r[0])
    start, expected = 0, []
    for (i, *_), ids in zip(data, expected_ids("word_bpe_49k.json", [t or "" for _, t, *_ in data])):
        expected.append((i, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4").tobytes())))
        start += len(ids) + 1
    shards, dictionary = token_store.write_tokens(frame(spark))
    found = token_store.read_tokens(shards, dictionary).collect()
    assert sorted((r.doc_id, r.start, r.n_tokens, zlib.crc32(r.ids)) for r in found) == expected


def test_one_document_is_read_alone_and_only_with_its_dictionary(spark):
    shards, dictionary = token_store.write_tokens(frame(spark, [(i, prose(i, 40), "s", "en", 1) for i in range(50)]))
    path = shards.orderBy("part", "no").first().path
    reader = token_store.ShardReader(path, dictionary)
    assert reader.ids(7).tolist() == expected_ids("word_bpe_49k.json", [prose(int(reader.index["doc_id"][7]), 40)])[0] + [2]
    with pytest.raises(ValueError, match="another dictionary"):
        token_store.ShardReader(path, dictionary + b"x")


def test_counts_follow_random_edits():
    own = bpe.encoder(bpe.vocabulary_file(None, "byte_bpe_50k.json"))
    rnd = random.Random(1)
    for text in TEXTS:
        data = text.encode()
        starts, counts = own.units.counts(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
        at = np.arange(0, len(starts), 3)
        sizes = np.diff(np.append(starts, len(data)))
        tree = counting.TokenTree.of_leaves(*(np.add.reduceat(v, at) if len(at) else np.zeros(1, np.int64) for v in (sizes, counts)))
        for _ in range(8):
            text = data.decode()
            a = rnd.randint(0, len(text))
            b = min(len(text), a + rnd.choice([0, 1, 3, 40, 300]))
            new = rnd.choice(["", " ", "  ", "x", "\n\n", " new word", "é", "'s", " "])
            data, _ = counting.edit(own, data, tree, len(text[:a].encode()), len(text[:b].encode()), new.encode())
            assert data.decode() == text[:a] + new + text[b:]
            assert tree.tokens == len(own.encode(pa.array([data.decode()]))[0])


def test_masking_addresses_changes_the_counts(spark):
    # The addresses are made up for this test.
    texts = ["write to ann.lee@mail.example.com now", "no address @ all", None, "a@b.example " * 300]
    found = counting.redacted_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    masked = ["write to [email] now", "no address @ all", "", "[email] " * 300]
    assert [r.n_tokens for r in found] == [len(x) for x in expected_ids("byte_bpe_50k.json", [t or "" for t in texts])]
    assert [r.n_tokens_after for r in found] == [len(x) for x in expected_ids("byte_bpe_50k.json", masked)]
    assert [r.n_edits for r in found] == [1, 0, 0, 300]


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert bpe.round_trip(empty).count() == 0
    assert counting.redacted_counts(empty).count() == 0
    assert token_store.read_tokens(*token_store.write_tokens(empty)).count() == 0


def test_encoding_keeps_columns_with_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a b", 5, "u")], "doc_id long, text string, IDS long, `meta.url` string")
    found = bpe.encode(docs).first()
    assert found.__fields__ == ["doc_id", "IDS", "meta.url", "ids_"]
    assert found["IDS"] == 5 and found["ids_"] == expected_ids("byte_bpe_50k.json", ["a b"])[0]


def test_shards_are_read_by_many_tasks(spark):
    docs = spark.range(200).selectExpr("id AS doc_id", "repeat('some words ', 30) AS text")
    shards, dictionary = token_store.write_tokens(docs)
    many = spark.createDataFrame([(0, i, r.path, r.n_tokens) for r in shards.limit(1).collect() for i in range(12)], shards.schema)
    assert token_store.read_tokens(many, dictionary).select(F.spark_partition_id()).distinct().count() > 6
