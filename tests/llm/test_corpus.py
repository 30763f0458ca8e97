import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lustra.llm import hidden_markov, mixing, quality, warc
from lustra.session import fresh_folder
from tests.llm.corpus import SCHEMA, frame, lower, prose, rows, words


def test_counts_of_the_base_rules(spark):
    expected = []
    for i, text, *_ in rows():
        own, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        seen = Counter(tuple(own[k: k + 5]) for k in range(len(own) - 4))
        repeated = len({j for k in range(len(own) - 4) if seen[tuple(own[k: k + 5])] > 1 for j in range(k, k + 5)})
        failed = len(own) < 10 or 100 * repeated > 20 * len(own)
        expected.append((i, len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), repeated, failed))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert sorted(map(tuple, quality.line_quality(frame(spark)).select(columns).collect())) == sorted(expected)


def test_lines_of_a_host_are_removed_and_depleted_documents_rejected(spark):
    menu = "Home  About us Contact PRIVACY terms of use and more\n"
    data = [(i, menu + prose(i, 50), "a", "en", 0) for i in range(40)]
    data += [(100, menu.lower() + prose(100, 8), "a", "en", 0), (101, menu + prose(101, 8), "b", "en", 0), (102, prose(102, 30), None, None, None)]
    data += [(200 + i, prose(7, 60), "c", "en", 0) for i in range(60)]
    limits = quality.Limits(share=0.5)
    verdicts = {r.doc_id: r.kept for r in quality.line_quality(frame(spark, data), limits).collect()}
    assert [i for i, kept in verdicts.items() if not kept] == [100]
    cleaned = {r.doc_id: r for r in quality.clean_documents(frame(spark, data), limits).collect()}
    assert cleaned[3].text == prose(3, 50) and cleaned[3].n_chars == len(prose(3, 50))
    assert cleaned[101].text == menu + prose(101, 8)
    assert len(cleaned) == len(data) - 1


def test_a_notice_longer_than_the_text_beside_it_is_removed(spark):
    notice, menu = prose(900, 40), "Home  About us Contact"
    data = [(i, f"{menu}\n{notice}\n" + "\n".join(prose(100 * i + k, 20) for k in range(4)), "a", "en", 0) for i in range(30)]
    # Copies in another layout are one document and do not raise the number that a line needs.
    data += [(100 + i, prose(7, 60).replace(" ", " " * (1 + i % 2)), "a", "en", 0) for i in range(600)]
    found = {r.doc_id: r.removed_words for r in quality.line_quality(frame(spark, data)).collect()}
    assert found == {i: 44 if i < 100 else 0 for i in found}


def test_boilerplate_is_found_in_small_and_large_hosts(spark):
    menu = "Home  About us Contact Privacy"
    data = [(i, (f"{menu}\n" if i % 50 < 4 else "") + prose(i, 40), "large", "en", 0) for i in range(500)]
    data += [(1000 + i, (f"{menu}\n" if i < 8 else "See also\n" if i < 13 else "") + prose(1000 + i, 40), "small", "en", 0) for i in range(50)]
    found = {r.doc_id for r in quality.line_quality(frame(spark, data)).where("removed_words > 0").collect()}
    assert found == {i for i in range(500) if i % 50 < 4} | set(range(1000, 1008))


def test_long_lines_of_very_many_documents_are_removed_at_any_share(spark):
    data = [(i, ("Home  About us Contact Privacy\nSee also\n" if i < 40 else "") + prose(i, 40), "a", "en", 0) for i in range(1000)]
    found = quality.line_quality(frame(spark, data), quality.Limits(many=30)).where("removed_words > 0")
    assert sorted(map(tuple, found.select("doc_id", "removed_words").collect())) == [(i, 5) for i in range(40)]


def test_targets_stop_at_twice_the_source():
    assert mixing.source_targets({"b": 100, "a": 100, None: 100}) == {"a": 200.0, "b": 500 / 3, None: 250 / 3}
    assert mixing.source_targets({"a": 0}) == {"a": 0.0}


def test_overlapping_sources_repeat_as_little_as_possible():
    flow = mixing.least_repetition({("a",): 10, ("b",): 10, ("a", "b"): 10}, {"a": 20, "b": 12})
    assert sum(flow["a", "b"].values()) + flow["a",]["a"] + flow["b",]["b"] == 32
    assert flow["a",]["a"] + flow["a", "b"]["a"] == 20
    assert max(sum(f.values()) for f in flow.values()) <= 12


def test_sources_meet_their_targets(spark):
    data = [(i, prose(i, 20 + i % 50), None if i % 9 == 0 else f"s{i % 4}", "en", 0) for i in range(600)]
    found = mixing.mix(frame(spark, data)).toPandas()
    found["source"] = found["doc_id"].map({r[0]: r[2] or "none" for r in data})
    for _, own in found.groupby("source"):
        assert own["source_size"].eq(own["size"].sum()).all()
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 20  # the shortest document
    assert (found["taken"] <= 2 * found["size"]).all()
    again = mixing.mix(frame(spark, data).repartition(5)).toPandas()
    assert dict(zip(found["doc_id"], found["taken"])) == dict(zip(again["doc_id"], again["taken"]))


def test_archives_store_repeated_payloads_once(spark):
    # The pages are made up for this test.
    long = "<p>" + prose(1, 60) + "</p>\r\n\r\nWARC/1.1\r\n"
    pages = [(5, "http://x.example/a b\r\nX: 1", long), (2, None, long), (9, "http://y.example", long), (1, "u", "short"), (3, "u", "short"),
             (4, "u", None), (6, "ü", "é" * 50), (7, "v", "é" * 50), (8, "v", "e" * 99), (10, "v", "e" * 99), (2, None, long)]
    path = fresh_folder(spark, "test-archives")
    warc.write_archives(warc.resolve_revisits(spark.createDataFrame(pages, "page_id long, url string, html string")), path)
    records = warc.read_archives(spark, path, payloads=True)
    held = {r.page_id: bytes(r.payload).decode() for r in records.collect()}
    assert held == {2: long, 5: "", 9: "", 1: "short", 3: "short", 4: "", 6: "é" * 50, 7: "", 8: "e" * 99, 10: "e" * 99}
    expected = [(i, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(), {5: 2, 9: 2, 7: 6}.get(i)) for i, _, h in pages]
    found = warc.restored(records).select("page_id", "payload_bytes", "payload_digest", "refers_to").collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_forward_recursion_sums_over_all_paths():
    rnd = np.random.default_rng(2)
    model = hidden_markov.Model(*(m / m.sum(axis=a, keepdims=True) for m, a in ((rnd.random(2), 0), (rnd.random((2, 2)), 1), (rnd.random((3, 2)), 0))))
    texts = [[0, 1, 2, 1], [2], [1, 1]]
    scores = model.forward(hidden_markov.Steps(np.concatenate(texts), np.array([4, 1, 2])))[0]
    for text, score in zip(texts, scores):
        total = 0.0
        for path in np.ndindex(*(2,) * len(text)):
            p = model.start[path[0]]
            for t, (s, symbol) in enumerate(zip(path, text)):
                p *= model.emit[symbol, s] * (model.move[path[t - 1], s] if t else 1)
            total += p
        assert score == pytest.approx(math.log10(total))


def test_training_never_lowers_the_likelihood():
    rnd = np.random.default_rng(4)
    flat, lengths = rnd.integers(0, 20, 3000), np.full(30, 100)
    prior = np.bincount(flat, minlength=20).astype(float)
    model, steps, last = hidden_markov.Model.initial(prior), hidden_markov.Steps(flat, lengths), -np.inf
    for _ in range(5):
        total = model.forward(steps)[0].sum()
        assert total >= last - 1e-9
        start, move, emit = model.expected(steps)
        assert emit.sum() == pytest.approx(3000) and move.sum() == pytest.approx(2970)
        model, last = hidden_markov.Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0)), total


def test_scores_of_held_out_texts(spark):
    data = rows() + [(1000 + i, " ".join(f"{'xy'[i % 2]}{w}" for w in prose(i, 80, 2).split()), "s", "en", 0) for i in range(200)]
    tokens = [(i, i % 7 == 2, [*words(lower(t)), None]) for i, t, *_ in data]
    seen = Counter(w for _, out, own in tokens if not out for w in own)
    n, v = sum(seen.values()), len(seen)
    found = hidden_markov.text_scores(frame(spark, data), F.col("doc_id") % 7 == 2).toPandas()
    base = sorted((i, out, len(own), sum(seen[w] > 0 for w in own), round(sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in own), 6)) for i, out, own in tokens)
    assert sorted(zip(found["doc_id"], found["held_out"], found["n_tokens"], found["n_known"], found["base_score"].round(6))) == base
    mixed = found[found["held_out"] & (found["doc_id"] >= 1000)]
    assert mixed["score"].sum() > mixed["base_score"].sum() + 20 * len(mixed) * math.log10(2)


def test_stages_run_in_order_and_keep_the_columns(spark):
    docs = frame(spark).selectExpr("*", "1 AS row", "2 AS _row_key", "3 AS _key", "4 AS size", "5 AS `meta.url`")
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, "")
        assert after.columns == docs.columns, name
        assert after.count() > 0, name
        before = after
    assert "ids" in corpus_pipeline.STAGES[-1][1](spark, before, "").columns


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert quality.line_quality(empty).count() == 0
    assert mixing.mix(empty).count() == 0
    assert hidden_markov.text_scores(empty, F.lit(False)).count() == 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").count() == 0
