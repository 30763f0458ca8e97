"""Document and vector jobs against result SQL, laws and brute-force checks."""

import os

import numpy as np
import pytest
from lustra.plans import documents as jobs
from tests.compare import assert_same, duck

PAIRS = [
    (jobs.document_parse, jobs.DOCUMENT_PARSE_SQL),
    (jobs.parse_status, jobs.PARSE_STATUS_SQL),
    (jobs.document_chunk, jobs.DOCUMENT_CHUNK_SQL),
    (jobs.chunks_per_source, jobs.CHUNKS_PER_SOURCE_SQL),
    (jobs.chunk_preview, jobs.CHUNK_PREVIEW_SQL),
    (jobs.chunk_changes, jobs.CHUNK_CHANGES_SQL),
    (jobs.embed_text, jobs.EMBED_TEXT_SQL),
    (jobs.vector_topk, jobs.VECTOR_TOPK_SQL),
    (jobs.document_search_batch, jobs.DOCUMENT_SEARCH_BATCH_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_result_sql(spark, data_dir, job, sql, scale):
    folder = os.path.join(data_dir, scale)
    assert_same(job(spark, folder), duck(folder, sql))


def test_centroids_are_a_fixed_point(spark, sf001):
    table = jobs.index_centroids_train(spark, sf001).orderBy("cell").collect()
    vecs = np.array([r.embedding for r in spark.read.parquet(os.path.join(sf001, "embeddings.parquet")).collect()
                     if r.embedding is not None and len(r.embedding) > 0], dtype=np.float64)
    cents = np.array([r.centroid for r in table], dtype=np.float64)
    assert len(cents) == round(np.sqrt(len(vecs)))
    assign = np.argmax(vecs @ cents.T, axis=1)
    assert sum(r.members for r in table) == len(vecs)
    for c in range(len(cents)):
        members = vecs[assign == c]
        assert len(members) == table[c].members > 0
        mean = members.sum(axis=0)
        assert np.max(np.abs(mean / np.linalg.norm(mean) - cents[c])) < 1e-4


def test_ann_recall_laws(spark, sf001):
    rows = {r.nprobe: r.recall for r in jobs.ann_recall(spark, sf001).collect()}
    probes = sorted(rows)
    assert probes[:4] == [1, 2, 4, 8]
    assert all(rows[a] <= rows[b] + 1e-12 for a, b in zip(probes, probes[1:]))
    assert rows[probes[-1]] == 1.0 and rows[4] >= 0.9
    assert all(0.0 <= v <= 1.0 for v in rows.values())


def test_index_build_cells_and_reuse(spark, sf001):
    first = jobs.vector_index_build(spark, sf001)
    rows = first.collect()
    assert {r.chunk_id for r in rows} == {r.chunk_id for r in jobs.chunks_of(
        spark.read.parquet(os.path.join(sf001, "doc_files.parquet"))).collect()}
    second = jobs.vector_index_build(spark, sf001)
    assert second.inputFiles() == first.inputFiles()


def test_flatten_chunks_round_trip(spark, sf001):
    assert_same(jobs.flatten_chunks(spark, sf001), duck(sf001, jobs.FLATTEN_CHUNKS_SQL))
