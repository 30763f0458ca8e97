import hashlib
import random
import re

import zstandard

from lustra.llm import infill
from tests.llm.corpus import SCHEMA, frame, prose, rows


def expected(doc_id, text, share=100, suffix_first=50):
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[8 * k: 8 * k + 8], 16) for k in range(4))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(p) for p in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= share:
        return len(units), "plain", None, None, text
    if h4 % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def lines(seed, n, width):
    return "\n".join(prose(1000 * seed + k, width) for k in range(n))


LONG = [lines(i, 400 + 40 * i, 90) + "é\n" * i for i in range(12)] + ["ö" * 200_000, "\n" * 150_000, "<" * 70_000 + "\n<S\n>"]
ODD = ["\n", "a\n\n", "x<P>y", "<S", "<M", "é", "\n\na", "<P\n>"]


def test_cuts_equal_those_of_plain_strings_and_restore(spark):
    data = [(i, t) for i, t, *_ in rows()] + [(1000 + i, t) for i, t in enumerate([*LONG, *ODD] * 3)]
    cuts = infill.infilled(infill.framed_texts(spark.createDataFrame(data, "doc_id long, text string"))).collect()
    found = sorted((r.doc_id, r.n, r.form, r.prefix_chars or 0, r.middle_chars or 0, infill.text_of(r.output)) for r in cuts)
    assert found == sorted((i, n, form, a or 0, b or 0, out) for i, t in data for n, form, a, b, out in [expected(i, t or "")])
    assert {r.form for r in cuts} == {"plain", "psm", "spm"}
    texts = {i: t or "" for i, t in data}
    for r in cuts:
        assert b"".join(infill.restored(infill.FramedText(r.output), r.form)).decode() == texts[r.doc_id]


def test_shares_of_forms(spark):
    data = [(i, lines(i, 5, 4)) for i in range(200)]
    stored = infill.framed_texts(spark.createDataFrame(data, "doc_id long, text string"))
    found = sorted((r.doc_id, r.form) for r in infill.infilled(stored, share=30, suffix_first=10).collect())
    assert found == [(i, expected(i, t, 30, 10)[1]) for i, t in data]


def test_only_cut_frames_are_read(monkeypatch):
    writer = infill.FrameWriter()
    text = lines(1, 3000, 60)
    for k in range(0, len(text), infill.FRAME_BYTES):
        writer.write(text[k: k + infill.FRAME_BYTES].encode())
    stored = infill.FramedText(writer.finish())
    read, own = [], infill.FramedText.frame
    monkeypatch.setattr(infill.FramedText, "frame", lambda self, i: read.append(i) or own(self, i))
    a, b = stored.end_of(700)[0], stored.end_of(2100)[0]
    output = infill.cut(stored, "psm", a, b, writer)
    assert len(stored.at) > 15 and len(set(read)) == 2
    assert infill.text_of(output) == f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_any_zstandard_reader_reads_the_text():
    writer, rnd = infill.FrameWriter(), random.Random(4)
    pieces = [prose(i, rnd.randint(1, 9000)).encode() for i in range(20)]
    for piece in pieces:
        writer.write(piece)
    reader = zstandard.ZstdDecompressor().stream_reader(writer.finish(), read_across_frames=True)
    assert reader.read() == b"".join(pieces)


def test_digests_of_odd_rows_and_empty_tables(spark):
    extra = frame(spark).selectExpr("*", "1 AS frames", "2 AS output", "3 AS `meta.url`").union(
        spark.sql("SELECT NULL, 'a\nb', NULL, NULL, NULL, 1, 2, 3"))
    found = infill.with_digests(infill.infilled(infill.framed_texts(extra))).collect()
    assert len(found) == len(rows()) + 1
    texts = {i: t or "" for i, t, *_ in rows()} | {None: "a\nb"}
    assert all(r.restored_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in found)
    assert infill.with_digests(infill.infilled(infill.framed_texts(spark.createDataFrame([], SCHEMA)))).count() == 0
