"""Vector search against brute force, and a round trip through web archives."""

import hashlib

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from ledgerflow.llm import archives, fm_index, graph, neighbours, topk


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(900, 8)) * np.exp(rng.normal(size=(900, 1))) * 100).astype(np.int64)
    x[::3] = x[0]  # a third are copies
    return x


def test_largest_products_are_exact(spark, vectors):
    rows = [(i, x.tolist()) for i, x in enumerate(vectors)] + [(-1, None), (-2, [1, None] * 4), (-3, [5, 5])]
    df = spark.createDataFrame(rows, "id long, vector array<long>")
    found = topk.largest_products(df, df.where("id % 50 = 0"), k=10, shard_rows=200, block_rows=7).collect()
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in found}
    expected = {}
    for q in range(0, len(vectors), 50):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(len(scores)), -scores)).tolist() if i != q][:10]
        expected |= {(q, n): (i, scores[i]) for n, i in enumerate(order, 1)}
    assert got == expected


def test_short_vectors_are_skipped_by_whole_bands(spark):
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(3200, 8)) * 1000 / (1 + np.arange(3200)[:, None] // 100)).astype(np.int64)
    df = topk.with_lengths(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<long>"))
    visited = {}
    for rows in (400, 100):
        banded, bands = topk.length_bands(df, rows)
        longest = np.array([r.id for r in banded.where("band = 0").collect()])
        least = [(q, int(np.sort(x[longest] @ x[q])[-10])) for q in range(0, 3200, 100)]
        asked = df.join(spark.createDataFrame(least, "id long, least long"), "id")
        visited[len(bands)] = topk.visited_bands(asked, bands).count() / len(least)
    assert set(visited) == {8, 32} and visited[8] < 4 and visited[32] < 12


def test_neighbour_graph_finds_most_neighbours(spark):
    x = np.random.default_rng(3).normal(size=(1500, 16)).astype(np.float32)
    x[::4] = x[0]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<float>")
    found = neighbours.nearest_neighbours(neighbours.build_graph(df, shard_rows=700), df.where("id % 100 = 1"), k=20).collect()
    exact, hits = x.astype(float), 0
    for q in range(1, 1500, 100):
        scores = exact @ exact[q]
        best = [i for i in np.lexsort((np.arange(len(x)), -scores)).tolist() if i != q][:20]
        hits += len(set(best) & {r.vec_id for r in found if r.query_id == q})
    assert hits / (15 * 20) >= 0.9


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (50, 60), (60, 55)]
    found = dict(map(tuple, graph.components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 50: 50, 60: 50, 55: 50}


def test_index_finds_the_earliest_occurrence():
    rng = np.random.default_rng(0)
    for depth in (1, 3, 5, 6):
        text = rng.integers(1, 4, 200)
        text[[30, 90, -1]] = 0
        starts = [i for i in range(200 - depth) if text[i:i + depth].all()]
        first = {}
        expected = [first.setdefault(tuple(text[i:i + depth]), i) for i in starts]
        assert fm_index.FmIndex(text, depth).earliest(text, np.array(starts)).tolist() == expected


def test_archives_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(archives, "FRAME_BYTES", 2000)
    page = "<p>é</p>\r\n\r\n" * 20
    rows = [(5, "http://a/ b\n", page), (3, None, page), (9, "u", page), (1, "u", None), (2, "u", ""), (4, "u", "short"),
            (6, "u", "short")] + [(k, "u", f"{k} " * 100) for k in range(10, 40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    archives.write_archives(pages, f"{scratch}/warc")
    found = {int(r.page_id): r for r in archives.read_archives(spark, f"{scratch}/warc").collect()}
    assert len(found) == len(rows)
    for i, _, html in rows:
        payload, r = (html or "").encode(), found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "3") if i in (5, 9) else ("response", None))
        with open(r.file.removeprefix("file:"), "rb") as f:
            fields, stored = archives.read_record(f, r.frame, r.offset)
            f.seek(0)
            assert zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read(8) == b"WARC/1.1"
        assert fields["WARC-Record-ID"] == f"<urn:page:{i}>" and stored == (b"" if i in (5, 9) else payload)


def test_one_page_is_read_by_unpacking_one_frame(spark, scratch, monkeypatch):
    monkeypatch.setattr(archives, "FRAME_BYTES", 2000)
    pages = spark.createDataFrame([(k, "u", f"{k} " * 100) for k in range(60)], "page_id long, url string, html string")
    archives.write_archives(pages.coalesce(1), f"{scratch}/warc")
    archives.write_record_map(spark, f"{scratch}/warc", f"{scratch}/map")
    places = spark.read.parquet(f"{scratch}/map")
    found = archives.read_pages(places, ["7", "41", "unknown"]).collect()
    assert {(r.page_id, r.record_type, r.refers_to, bytes(r.payload)) for r in found} == {
        (str(k), "response", None, f"{k} ".encode() * 100) for k in (7, 41)}
    assert archives.read_pages(places, ["unknown"]).count() == 0
    # The same bundle, deliberately corrupted for the test in every frame but the one that holds page 7.
    place = places.where("page_id = 7").first()
    with open(place.file.removeprefix("file:"), "rb") as bundle:
        content, parts = bytearray(bundle.read()), archives.frames(bundle)
    for k, (position, size) in enumerate(parts):
        if k != place.frame:
            content[position:position + size] = bytes(size)
    assert len(parts) > 3
    with open(f"{scratch}/damaged", "wb") as out:
        out.write(content)
    moved = places.withColumn("file", F.lit(f"file:{scratch}/damaged"))
    assert [bytes(r.payload) for r in archives.read_pages(moved, ["7"]).collect()] == [b"7 " * 100]


def test_searches_and_archives_of_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "id long, vector array<long>")
    assert topk.largest_products(none, none, k=10).count() == 0
    archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert archives.read_archives(spark, f"{scratch}/none").count() == 0
