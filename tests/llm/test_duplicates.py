import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lustra.llm import exact, near, passages
from lustra.llm.components import components
from tests.llm.corpus import SCHEMA, SPACE, frame, lower, prose, rows, words


def collected(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_fingerprints_of_pieces_combine():
    data = np.frombuffer(prose(1, 30_000).encode(), np.uint8)
    for cut in (0, 1, 70_000, len(data)):
        joined = exact.combine(exact.fingerprint(data[:cut]), exact.fingerprint(data[cut:]), len(data) - cut)
        assert joined == exact.fingerprint(data)


@pytest.mark.parametrize("piece", [exact.PIECE_CHARS, 97])
def test_equal_texts_form_groups(spark, piece):
    groups = {}
    for i, text, *_ in rows():
        groups.setdefault(re.sub(f"[{SPACE}]", "", text or ""), []).append((-len(text or ""), i))
    expected = sorted((i, min(g)[1], len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g)
    found = exact.duplicate_groups(frame(spark), piece)
    assert collected(found, "doc_id", "keep_id", "group_size", "text_sha256") == expected
    assert found.where("kept").count() == len(groups)


def test_equal_fingerprints_of_different_texts_are_told_apart(spark, monkeypatch):
    data = [(1, "abcd"), (2, "abce"), (3, "ab cd"), (4, "abce"), (5, "x")]

    real = exact._fingerprints

    def weak(df, piece):
        zero = F.lit(0).cast("long")  # texts of one length share a fingerprint
        return real(df, piece).withColumns({"h1": zero, "h2": zero})

    monkeypatch.setattr(exact, "_fingerprints", weak)
    found = exact.duplicate_groups(spark.createDataFrame(data, "doc_id long, text string"))
    assert collected(found, "doc_id", "keep_id") == [(1, 3), (2, 2), (3, 3), (4, 2), (5, 5)]


def test_near_copies_form_groups(spark):
    data = rows()
    sets = []
    for _, text, *_ in data:
        own = words(lower(text))
        sets.append({tuple(own[k: k + 5]) for k in range(max(1, len(own) - 4))} if own else set())
    label = list(range(len(data)))
    for a in range(len(data)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
    least = {x: min(data[k][0] for k in range(len(data)) if label[k] == x) for x in set(label)}
    expected = sorted((data[k][0], len(sets[k]), least[label[k]]) for k in range(len(data)))
    assert collected(near.near_duplicate_groups(frame(spark)), "doc_id", "n_shingles", "component_id") == expected


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(29, 3), (5, 5), (3, 29)]
    found = dict(collected(components(spark.createDataFrame(edges, "a long, b long")), "a", "root"))
    assert found == {i: 100 for i in range(101, 141)} | {i: 3 for i in range(7, 30)}


def test_passages_that_recur_are_removed(spark):
    data = [(i, words(t)) for i, t, *_ in rows()]
    seen = Counter(tuple(w[k: k + 35]) for _, w in data for k in range(len(w) - 34))
    expected = []
    for i, own in data:
        gone = {j for k in range(len(own) - 34) if seen[tuple(own[k: k + 35])] > 1 for j in range(k, k + 35)}
        kept = " ".join(w for j, w in enumerate(own) if j not in gone)
        expected.append((i, len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    found = passages.passage_removal(frame(spark))
    assert collected(found, "doc_id", "n_words", "n_removed", "kept_sha256") == sorted(expected)


@pytest.mark.parametrize("step", [exact.distinct_documents, near.one_of_each_group, passages.without_passages])
def test_filters_keep_columns_and_accept_empty_tables(spark, step):
    extra = frame(spark).selectExpr("*", "1 AS row", "2 AS _text_key", "3 AS _doc", "4 AS component_id", "5 AS `meta.url`")
    assert step(extra).columns == extra.columns
    assert step(extra).count() > 0
    assert step(spark.createDataFrame([], SCHEMA)).count() == 0


def edited(own, places, mark):
    """``own`` with a new word at each of the places."""
    out = list(own)
    for k in places:
        out[k] = f"{mark}x{k}"
    return " ".join(out)


def test_copies_that_only_resemble_their_original_form_one_group(spark):
    own = prose(500, 900, 5000).split()
    copies = [edited(own, random.Random(i).sample(range(5, 890), 20), i) for i in range(600)]
    data = [(i, t) for i, t in enumerate(copies[:400] + [" ".join(own)] + copies[400:])]
    found = near.near_duplicate_groups(spark.createDataFrame(data, "doc_id long, text string").coalesce(1))
    assert found.select("component_id").distinct().count() == 1


def test_pairs_are_found_among_documents_with_one_template(spark):
    template = prose(600, 830, 5000)
    data = []
    for i in range(300):
        own = prose(1000 + i, 180, 10**6).split()
        # Twins have 0.76 of their shingles in common, other documents 0.70.
        data += [(2 * i, f"{template} {' '.join(own)}"), (2 * i + 1, f"{template} {' '.join(own[:45])} {prose(5000 + i, 135, 10**6)}")]
    found = near.near_duplicate_groups(spark.createDataFrame(data, "doc_id long, text string"))
    assert collected(found, "doc_id", "component_id") == [(i, i - i % 2) for i in range(600)]


@pytest.mark.parametrize("step", [exact.distinct_documents, near.one_of_each_group])
def test_different_texts_stay_without_ids_and_under_one_id(spark, step):
    data = [(None, prose(1, 50)), (None, prose(2, 50)), (7, prose(3, 50)), (7, prose(4, 50)), (8, prose(2, 50)), (None, prose(1, 50)), (7, prose(3, 50))]
    found = step(spark.createDataFrame(data, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == sorted([(0, prose(1, 50)), (8, prose(2, 50)), (7, prose(3, 50)), (7, prose(4, 50))])
