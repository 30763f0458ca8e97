"""Document and retrieval jobs: parse, chunk, diff, embed, index and search the policy files."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.functions.embedding import embed
from lustra.functions.text import TOKEN_PATTERN, WHITE_SPACE
from lustra.operators import documents as docs
from lustra.operators import vectors as vx
from lustra.operators.current import current_files
from lustra.plans.sql_parts import CUR_FILES, strip_sql
from lustra.session import fresh_folder, materialize, shared_root
from lustra.sources.feeds import Feeds
from lustra.streaming.common import KeyedLog

SNAPSHOT_CUTOFF = "2024-10-01 00:00:00"
# Version of the stored centroid and index layout; stored artifacts of another version are
# never reused.
FORMAT = "f1"
SEARCH_K = 3
# Version of the parsing rules; files parsed by others are parsed again.
PARSED_FORMAT = "p1"


def _html_sql(expr: str) -> str:
    out = (f"regexp_replace(regexp_replace({expr}, '(?is)<script\\b[^>]*>.*?</script\\s*>|<style\\b[^>]*>.*?</style\\s*>|<!--.*?-->', '', 'g'), "
           "'<[^>]*>', chr(10), 'g')")
    for entity, char in [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "''"), ("&amp;", "&")]:
        out = f"replace({out}, '{entity}', '{char}')"
    return out


def parsed_sql(files_cte: str) -> str:
    """CTEs ``parsed_h`` and ``parsed`` over a CTE of current files named ``files_cte``."""
    return rf"""
parsed_f AS (SELECT path, content, lower(regexp_extract(path, '\.([^./]*)$', 1)) AS ext, try(decode(content)) AS txt FROM {files_cte}),
parsed_g AS (SELECT path,
    CASE WHEN ext NOT IN ('txt', 'md', 'html') THEN 'unsupported_format'
         WHEN content IS NOT NULL AND txt IS NULL THEN 'invalid_encoding' END AS error_status,
    CASE WHEN ext = 'html' THEN {_html_sql('txt')} ELSE txt END AS body FROM parsed_f),
parsed_h AS (SELECT path, error_status,
    CASE WHEN error_status IS NULL THEN list_filter(list_transform(string_split_regex(body, '\r\n|\r|\n'),
         lambda x: {strip_sql('x')}), lambda x: x <> '') END AS els FROM parsed_g),
parsed AS (
  SELECT path, CAST(element_index AS INTEGER) AS element_index, element_text, CAST(NULL AS VARCHAR) AS error_status
  FROM (SELECT path, unnest(range(0, len(els))) AS element_index, unnest(els) AS element_text FROM parsed_h WHERE len(els) > 0)
  UNION ALL
  SELECT path, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), error_status FROM parsed_h WHERE els IS NULL OR len(els) = 0)"""


def chunks_sql(parsed_cte: str = "parsed", prefix: str = "") -> str:
    """CTE ``{prefix}chunks`` cutting the elements of ``parsed_cte`` into passages."""
    p = prefix
    return rf"""
{p}el AS (SELECT path, element_index, string_split_regex(element_text, '[{WHITE_SPACE}]+') AS words FROM {parsed_cte}
       WHERE error_status IS NULL AND element_text IS NOT NULL),
{p}pl AS (SELECT *, len(words) AS n, coalesce(sum(len(words)) OVER (PARTITION BY path ORDER BY element_index
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS w FROM {p}el),
{p}pj AS (SELECT path, element_index, w, words, unnest(range(0, CAST(ceil(n / 120.0) AS BIGINT))) AS j FROM {p}pl),
{p}pc AS (SELECT path, element_index, j, CAST(floor((w + j * 120) / 120) AS INTEGER) AS chunk_position,
        array_to_string(words[j * 120 + 1 : j * 120 + 120], ' ') AS txt FROM {p}pj),
{p}ch AS (SELECT path, chunk_position, string_agg(txt, chr(10) ORDER BY element_index, j) AS r FROM {p}pc GROUP BY 1, 2),
{p}chunks AS (SELECT md5(path || '#' || CAST(chunk_position AS VARCHAR)) AS chunk_id, chunk_position,
        r AS chunk_to_retrieve, path || chr(10) || r AS chunk_to_embed, path AS source_file FROM {p}ch)"""


DOCUMENT_PARSE_SQL = f"WITH {CUR_FILES}, {parsed_sql('cur_files')} SELECT * FROM parsed"
PARSE_STATUS_SQL = (f"WITH {CUR_FILES}, {parsed_sql('cur_files')} "
                    "SELECT path, error_status IS NULL AS parse_ok, error_status FROM parsed_h")
DOCUMENT_CHUNK_SQL = f"WITH {CUR_FILES}, {parsed_sql('cur_files')}, {chunks_sql()} SELECT * FROM chunks"
CHUNKS_PER_SOURCE_SQL = (f"WITH {CUR_FILES}, {parsed_sql('cur_files')}, {chunks_sql()} "
                         "SELECT source_file, COUNT(*) AS chunk_count FROM chunks GROUP BY 1")
CHUNK_PREVIEW_SQL = (f"WITH {CUR_FILES}, {parsed_sql('cur_files')}, {chunks_sql()} "
                     "SELECT chunk_id, chunk_position, source_file, left(chunk_to_embed, 200) AS preview "
                     "FROM chunks ORDER BY chunk_id LIMIT 3")

_OLD_FILES = (
    "old_files AS (SELECT * FROM (SELECT * FROM doc_files WHERE modification_time < TIMESTAMP '2024-10-01 00:00:00' "
    "QUALIFY row_number() OVER (PARTITION BY path ORDER BY modification_time DESC) = 1) WHERE NOT is_deleted)"
)
CHUNK_CHANGES_SQL = (
    f"WITH {CUR_FILES}, {parsed_sql('cur_files')}, {chunks_sql()}, {_OLD_FILES}, "
    + parsed_sql("old_files").replace("parsed_", "oldparsed_").replace("parsed AS (", "oldparsed AS (")
    + ", " + chunks_sql("oldparsed", "old_") + """
SELECT coalesce(n.chunk_id, o.chunk_id) AS chunk_id,
  CASE WHEN o.chunk_id IS NULL THEN 'insert' WHEN n.chunk_id IS NULL THEN 'delete' ELSE 'update' END AS change
FROM chunks n FULL OUTER JOIN old_chunks o ON n.chunk_id = o.chunk_id
WHERE o.chunk_id IS NULL OR n.chunk_id IS NULL
   OR n.chunk_position IS DISTINCT FROM o.chunk_position OR n.chunk_to_retrieve IS DISTINCT FROM o.chunk_to_retrieve
   OR n.chunk_to_embed IS DISTINCT FROM o.chunk_to_embed OR n.source_file IS DISTINCT FROM o.source_file
""")


def _parsed(spark, folder):
    return docs.parse_current_files(Feeds(spark, folder).doc_files)


def parsed_store(spark: SparkSession, folder: str) -> KeyedLog:
    """The parsed files of ``folder``, by the digest of their bytes and their format."""
    return KeyedLog(spark, f"{shared_root(spark)}/lustra/parsed/{PARSED_FORMAT}-{_folder_tag(folder)}", key=["digest", "format"], order=[])


def parse_new_files(files: DataFrame, store: KeyedLog) -> DataFrame:
    """The text elements of ``files``, of which only those are parsed whose bytes the store lacks.

    A file that was renamed or copied is known by its bytes. Two runs at a time may parse the same
    file; the store then has it twice and reads it once.
    """
    known = ["digest", "format"]
    files = files.withColumns({"digest": F.coalesce(F.sha2("content", 256), F.lit("")), "format": docs.extension(F.col("path"))})
    stored = store.read((files, known))
    new = (files if stored is None else files.join(stored, known, "left_anti")).dropDuplicates(known)
    # The format is all that parsing takes from a path.
    named = new.select(F.concat_ws(".", "digest", "format").alias("path"), "content")
    read = materialize(docs.read_files(named).select(
        F.substring_index("path", ".", 1).alias("digest"), docs.extension(F.col("path")).alias("format"), "error_status", "elements"), "parsed")
    if not read.isEmpty():
        store.append(read, store.next_id())
    stored = store.read((files, known))
    return docs.by_element(files.select("path", *known).join(read if stored is None else stored, known))


def document_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every current policy file as ordered text elements. What was parsed is kept, so that a later run,
    or one that cuts passages, parses only new and changed files."""
    return parse_new_files(current_files(Feeds(spark, folder).doc_files), parsed_store(spark, folder))


def parse_status(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each current file parsed and, if not, why."""
    return docs.parse_status(_parsed(spark, folder))


def chunks_of(files: DataFrame) -> DataFrame:
    return docs.chunk_documents(docs.parse_current_files(files))


def document_chunk(spark: SparkSession, folder: str) -> DataFrame:
    """Chunks of the current files: key-checked, then written as a new version with the changes
    against the version before it."""
    from lustra.plans.pipeline import write_chunk_version

    chunks = docs.chunk_documents(document_parse(spark, folder))
    table = write_chunk_version(spark, chunks, shared_root(spark) + "/lustra/chunks/" + _folder_tag(folder))
    return table


def _folder_tag(folder: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in folder.strip("/"))[-80:]


def flatten_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Chunks of the current files nested per file in a VARIANT, then unnested again: the
    typed chunk table a nested chunker output becomes."""
    return docs.flatten_chunks(docs.nest_chunks(chunks_of(Feeds(spark, folder).doc_files)))


FLATTEN_CHUNKS_SQL = DOCUMENT_CHUNK_SQL


def chunks_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Passages per source file."""
    return docs.chunks_per_source(chunks_of(Feeds(spark, folder).doc_files))


def chunk_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The three chunks with the smallest ids and the start of their embed text."""
    return docs.chunk_preview(chunks_of(Feeds(spark, folder).doc_files))


def chunk_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Chunk inserts, updates and deletes between the files known before 2024-10-01 and now."""
    files = Feeds(spark, folder).doc_files
    return docs.chunk_changes(chunks_of(docs.snapshot_before(files, SNAPSHOT_CUTOFF)), chunks_of(files))


def embed_sql(source: str, key: str, text: str, prefix: str) -> str:
    """CTE ``{prefix}vec(key, embedding)``: the hashed embedding of ``text`` per ``key`` of ``source``."""
    p = prefix
    return f"""
{p}t AS (SELECT {key} AS k, unnest(list_transform(regexp_extract_all({text}, '{TOKEN_PATTERN}'), lambda x: lower(x))) AS tok FROM {source}),
{p}c AS (SELECT k, CAST('0x' || substr(md5(tok), 30, 3) AS INTEGER) AS code FROM {p}t),
{p}g AS (SELECT k, code & 255 AS pos, SUM(CASE WHEN (code >> 8) & 1 = 0 THEN 1 ELSE -1 END) AS v FROM {p}c GROUP BY 1, 2),
{p}nm AS (SELECT k, sqrt(SUM(CAST(v AS DOUBLE) * v)) AS norm FROM {p}g GROUP BY 1),
{p}grid AS (SELECT s.{key} AS k, i.range AS pos FROM {source} s CROSS JOIN range(256) i WHERE s.{text} IS NOT NULL),
{p}full AS (SELECT grid.k, grid.pos, coalesce(g.v, 0) AS v FROM {p}grid grid LEFT JOIN {p}g g USING (k, pos)),
{p}vec AS (SELECT f.k, list(CAST(CASE WHEN coalesce(nm.norm, 0) > 0 THEN CAST(f.v AS DOUBLE) / nm.norm ELSE 0.0 END AS FLOAT)
          ORDER BY f.pos) AS embedding FROM {p}full f LEFT JOIN {p}nm nm USING (k) GROUP BY f.k)"""


EMBED_TEXT_SQL = f"""
WITH runs AS (SELECT DISTINCT ON (run_id) run_id, query FROM answer_runs), {embed_sql('runs', 'run_id', 'query', 'q')}
SELECT r.run_id, v.embedding FROM runs r LEFT JOIN qvec v ON r.run_id = v.k
"""


def embed_text(spark: SparkSession, folder: str) -> DataFrame:
    """The hashed 256-value embedding of every logged question."""
    runs = Feeds(spark, folder).answer_runs.dropDuplicates(["run_id"])
    return runs.select("run_id", embed("query").alias("embedding"))


def _score_sql(a: str, b: str) -> str:
    d = f"list_dot_product(CAST({a} AS DOUBLE[]), CAST({b} AS DOUBLE[]))"
    return f"(sign({d}) * floor(abs({d}) * 1000000.0 + 0.5) / 1000000.0)"


VECTOR_TOPK_SQL = f"""
WITH v AS (SELECT vec_id, embedding FROM embeddings WHERE embedding IS NOT NULL AND len(embedding) > 0),
p AS (SELECT a.vec_id, b.vec_id AS match_id, {_score_sql('a.embedding', 'b.embedding')} AS score
      FROM v a JOIN v b ON a.vec_id <> b.vec_id)
SELECT vec_id, CAST(rank AS INTEGER) AS rank, match_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY score DESC, match_id) AS rank FROM p) WHERE rank <= 3
"""


def _vectors(feed: DataFrame) -> DataFrame:
    return vx.usable(feed).select("vec_id", "embedding")


def _trained(vectors: DataFrame):
    """Centroids for these vectors: reused when the same vectors were trained before, else
    trained and stored under the vectors' fingerprint in the shared folder."""
    from lustra.plans.pipeline import centroids_array

    spark = vectors.sparkSession
    row = vectors.agg(F.count(F.lit(1)).alias("n"),
                      F.bit_xor(F.xxhash64("vec_id", "embedding")).alias("h")).collect()[0]
    path = f"{shared_root(spark)}/lustra/centroids/{FORMAT}-{row.n}-{(row.h or 0) & 0xFFFFFFFFFFFFFFFF:016x}"
    try:
        return centroids_array(spark.read.parquet(path))
    except AnalysisException:
        pass
    cents = vx.train_centroids(vectors, vx.nlist_for(row.n))
    try:
        vx.centroid_table(spark, cents).write.mode("errorifexists").parquet(path)
    except AnalysisException:
        return centroids_array(spark.read.parquet(path))
    return cents


def _indexed(vectors: DataFrame, cents: np.ndarray):
    fitted = vx._with_fit(vectors, cents, "embedding").persist()
    radii = vx.cell_radii(fitted, len(cents))
    return fitted, radii


def vector_topk(spark: SparkSession, folder: str) -> DataFrame:
    """Exact three nearest neighbours of every vector."""
    vectors = _vectors(Feeds(spark, folder).embeddings)
    cents = _trained(vectors)
    index, radii = _indexed(vectors, cents)
    res = vx.exact_search(index, index, cents, radii, k=SEARCH_K)
    return res.select("vec_id", "rank", F.col("match").alias("match_id"), "score")


def vector_ann(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate three nearest neighbours, probing the four nearest cells."""
    vectors = _vectors(Feeds(spark, folder).passage_vectors)
    cents = _trained(vectors)
    index = vx.assign_cells(vectors, cents)
    res = vx.ann_search(index, index, cents, k=SEARCH_K, nprobe=4)
    return res.select("vec_id", "rank", F.col("match").alias("match_id"), "score")


def index_centroids_train(spark: SparkSession, folder: str) -> DataFrame:
    """Trained cell centroids of the vectors with their member counts; the centroids are stored."""
    vectors = _vectors(Feeds(spark, folder).embeddings)
    cents = _trained(vectors)
    table = vx.centroid_table(spark, cents, vx.assign_cells(vectors, cents))
    out = fresh_folder(spark, "centroids")
    table.write.parquet(out)
    return spark.read.parquet(out)


def ann_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Recall@3 of the approximate passage search at 1, 2, 4, 8 and all probed cells."""
    vectors = _vectors(Feeds(spark, folder).passage_vectors)
    cents = _trained(vectors)
    index, radii = _indexed(vectors, cents)
    exact = materialize(vx.exact_search(index, index, cents, radii, k=SEARCH_K), "neighbours")
    nlist = len(cents)
    return reduce(DataFrame.unionByName, [
        vx.recall_at(vx.ann_search(index, index, cents, k=SEARCH_K, nprobe=nprobe), exact)
        .select(F.lit(nprobe).cast("int").alias("nprobe"), "recall")
        for nprobe in sorted({min(n, nlist) for n in (1, 2, 4, 8, nlist)})
    ])


def vector_index_build(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed vector index of the current chunks, with a coarse cell per vector."""
    from lustra.plans.pipeline import build_index

    chunks = materialize(chunks_of(Feeds(spark, folder).doc_files), "chunks")
    index, _ = build_index(spark, chunks, shared_root(spark) + "/lustra/index")
    return index


def search_context(hits: DataFrame, chunks: DataFrame, qkey: str = "query") -> DataFrame:
    """Per question and rank: the hit with its source and one cited context text per question."""
    detail = hits.join(chunks.select(F.col("chunk_id").alias("match"), "source_file", "chunk_to_retrieve"), "match")
    entry = F.concat(
        F.lit("Result "), F.col("rank").cast("string"), F.lit(" | Source: "), F.col("source_file"),
        F.lit(" | Score: "), F.round(F.col("score").cast("decimal(18,6)"), 4).cast("string"), F.lit("\n"),
        F.substring("chunk_to_retrieve", 1, 200), F.lit("..."),
    )
    blocks = detail.groupBy(qkey).agg(F.sort_array(F.collect_list(F.struct("rank", entry.alias("e")))).alias("_es"))
    context = blocks.select(qkey, F.array_join(F.transform("_es", lambda s: s["e"]), "\n\n").alias("context"))
    return detail.join(context, qkey).select(
        qkey, "rank", F.col("match").alias("chunk_id"), "source_file", "score", "context"
    )


def document_search_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The three best passages and a cited context for every distinct logged question."""
    from lustra.plans.pipeline import search_questions

    f = Feeds(spark, folder)
    questions = f.answer_runs.filter(F.col("query").isNotNull()).select("query").distinct()
    return search_questions(spark, questions, materialize(chunks_of(f.doc_files), "chunks"))


DOCUMENT_SEARCH_BATCH_SQL = f"""
WITH {CUR_FILES}, {parsed_sql('cur_files')}, {chunks_sql()},
questions AS (SELECT DISTINCT query FROM answer_runs WHERE query IS NOT NULL),
{embed_sql('questions', 'query', 'query', 'q')},
{embed_sql('chunks', 'chunk_id', 'chunk_to_embed', 'c')},
pairs AS (SELECT q.k AS query, c.k AS chunk_id, {_score_sql('q.embedding', 'c.embedding')} AS score FROM qvec q CROSS JOIN cvec c),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query ORDER BY score DESC, chunk_id) AS rank FROM pairs),
hits AS (SELECT r.query, CAST(r.rank AS INTEGER) AS rank, r.chunk_id, ch.source_file, r.score, ch.chunk_to_retrieve
         FROM ranked r JOIN chunks ch USING (chunk_id) WHERE r.rank <= 3),
ctx AS (SELECT query, string_agg('Result ' || CAST(rank AS VARCHAR) || ' | Source: ' || source_file || ' | Score: '
          || CAST(round(CAST(score AS DECIMAL(18,6)), 4) AS VARCHAR) || chr(10) || left(chunk_to_retrieve, 200) || '...',
          chr(10) || chr(10) ORDER BY rank) AS context FROM hits GROUP BY query)
SELECT h.query, h.rank, h.chunk_id, h.source_file, h.score, c.context FROM hits h JOIN ctx c USING (query)
"""


def retrieval_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Tells for every evaluated question whether missing facts were lost by the search or by the answer."""
    from lustra.operators.evaluate import retrieval_evaluation as evaluate
    from lustra.plans.pipeline import search_questions

    f = Feeds(spark, folder)
    chunks = materialize(chunks_of(f.doc_files), "chunks")
    questions = f.answer_runs.filter(F.col("query").isNotNull()).select("query").distinct()
    hits = search_questions(spark, questions, chunks).join(chunks.select("chunk_id", F.col("chunk_to_retrieve").alias("text")), "chunk_id")
    return evaluate(f.answer_runs, hits.select("query", "rank", "text"))


RETRIEVAL_EVALUATION_SQL = f"""
WITH found AS (SELECT query, rank, lower(chunk_to_retrieve) AS text FROM ({DOCUMENT_SEARCH_BATCH_SQL}) JOIN ({DOCUMENT_CHUNK_SQL}) USING (chunk_id)),
runs AS (SELECT DISTINCT ON (run_id) * FROM answer_runs WHERE len(expected_facts) > 0),
facts AS (SELECT run_id, route, query, response, unnest(expected_facts) AS fact FROM runs),
judged AS (SELECT run_id, route, coalesce(contains(lower(response), lower(fact)), false) AS answered,
    (SELECT min(rank) FROM found f WHERE f.query = facts.query AND contains(f.text, lower(fact))) AS rank FROM facts)
SELECT run_id, route, CAST(COUNT(*) AS INTEGER) AS facts, CAST(COUNT(rank) AS INTEGER) AS in_passages,
    CAST(COUNT(*) FILTER (WHERE answered) AS INTEGER) AS in_answer,
    CAST(COUNT(*) FILTER (WHERE NOT answered AND rank IS NOT NULL) AS INTEGER) AS lost_by_answer,
    CAST(COUNT(*) FILTER (WHERE NOT answered AND rank IS NULL) AS INTEGER) AS lost_by_search, min(rank) AS first_rank
FROM judged GROUP BY run_id, route
"""
