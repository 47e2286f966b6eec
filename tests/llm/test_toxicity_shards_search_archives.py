"""Toxicity, shards, vector search and web archives on small tables made up for the tests."""

import hashlib
import random
import zlib

import numpy as np

from streetflow.llm import metric_search, size_shards, toxicity, web_archives


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(4)
    plain = [f"word{chr(97 + a)}{chr(97 + b)}" for a in range(20) for b in range(10)]
    # "blarg" and forms of "snerk" stand in for insults.
    text = lambda bad: " ".join(rng.sample(plain, 30) + (["blarg", f"snerk{rng.choice(['a', 'ol', 'um'])}"] if bad else []))
    rows = [(i, text(i % 5 == 0), int(i % 5 == 0), 0.5) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score double")
    model = toxicity.fit_toxicity(docs.where("doc_id < 450"))
    odd = spark.createDataFrame([(900, None, None, 0.0), (901, "", None, 0.0), (902, "calm " * 50_000, None, 0.0)], docs.schema)
    found = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(docs.union(odd), model).collect()}
    assert [i for i, _, bad, _ in rows if (found[i] >= 0.5) != bool(bad)] == []
    assert all(0 <= found[i] < 0.5 for i in (900, 901, 902))
    assert model.accuracies["annotator"] > 0.9


def test_toxicity_with_one_class_or_none(spark):
    docs = spark.createDataFrame([(1, "a b", 0)], "doc_id long, text string, toxic int")
    assert toxicity.fit_toxicity(docs).score("a b") < 0.01
    assert toxicity.fit_toxicity(docs.limit(0)).score(None) < 0.01


def test_label_model_finds_good_voters():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.2
    votes = np.column_stack([np.where(rng.random(4000) < a, truth, rng.random(4000) < 0.2) for a in (0.9, 0.9, 0.8, 0.0)])
    posterior, accuracy, _ = toxicity.model_votes(votes.astype(float), np.ones(4000), 0.2)
    assert ((posterior > 0.5) == truth).mean() > 0.95
    assert accuracy[:3].min() > 0.8 > accuracy[3]


def test_shards_of_equal_bytes(spark):
    rng = random.Random(3)
    texts = ["copy " * 20] * 700 + ["é" * rng.randint(0, 300) for _ in range(1300)] + [None, ""]
    docs = spark.createDataFrame([(i if i else None, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, range int")
    rows = size_shards.shard_by_size(docs, 8).collect()
    assert len(rows) == len(texts)
    sizes = {k: sum(r["size"] for r in rows if r["shard"] == k) for k in range(8)}
    assert sum(sizes.values()) == sum(len((t or "").encode()) + 1 for t in texts)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in rows)
    for k in range(8):
        slots = sorted(r["slot"] for r in rows if r["shard"] == k)
        assert slots == list(range(len(slots)))
    assert size_shards.shard_by_size(docs.limit(0), 8).count() == 0


def test_splitters_subdivide_full_ranges(spark):
    rows = spark.range(4000).selectExpr("lpad(hex(id * id), 12, '0') key", "1 / 4000D weight")
    splitters = size_shards.choose_splitters(rows, 40)
    keys = np.array([f"{i * i:012X}" for i in range(4000)])
    assert np.bincount(np.searchsorted(splitters, keys, side="right")).max() <= 2 * 100


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = np.round(rng.normal(size=(300, 6)), 1)
    vectors[100:140] = vectors[99]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(1000, None, "x"), (1020, [1.0, None] + [0.0] * 4, "x"), (1040, [float("nan")] * 6, "x"), (None, [9.0] * 6, "x"), (3, vectors[3].tolist(), "x"), (60, vectors[60].tolist(), "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    best = metric_search.top_products(table, "id % 20 = 0")
    found = sorted(map(tuple, best.collect()))
    assert best.count() == len(found)
    # Vector 3 is there twice, and so is query 60.
    ids = [*range(300), 3, 60]
    whole = np.floor(vectors[ids] * 256).astype(int)
    expected = []
    for row, q in enumerate(ids):
        if q % 20 == 0:
            best = sorted((-int(whole[row] @ whole[i]), ids[i]) for i in range(302) if i != row)[:5]
            expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert found == sorted(expected)
    assert metric_search.top_products(table.limit(0), "id % 20 = 0").count() == 0


def test_loser_tree_merges_sorted_runs():
    rng = random.Random(8)
    for k in range(9):
        runs = [sorted((rng.choice("abc"), "t", rng.randrange(50)) for _ in range(rng.randrange(7))) for _ in range(k)]
        assert list(web_archives.merge_runs(runs)) == sorted(x for r in runs for x in r)


def test_archives_round_trip(spark, tmp_path):
    same, long = "same é page " * 100, "WARC/1.1\r\n\r\nnot a record\r\n\r\n" * 20_000
    rows = [(1, "http://b.example.com/x", same, 0), (5, "http://a.example.com/", same, 0), (3, "http://b.example.com/x", same, 0),
            (7, None, None, 0), (8, "odd url [", "", 0), (9, "http://a.example.com/", long, 0), (10, "u", "short", 0), (11, "u", "short", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, bytes int")
    web_archives.write_archives(pages, str(tmp_path / "warc"))
    found = web_archives.index_archives(spark, str(tmp_path / "warc"), len(rows)).collect()
    for i, _, html, _ in rows:
        row, payload = next(r for r in found if r["page_id"] == i), (html or "").encode()
        revisit = i in (1, 3)
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", 5) if revisit else ("response", None))
    assert [(r["url_key"], r["captured"]) for r in found] == sorted((r["url_key"], r["captured"]) for r in found)
    assert len(found) == len(rows)
    web_archives.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert web_archives.index_archives(spark, str(tmp_path / "none"), 0).count() == 0


def test_repeated_pages_are_stored_once(spark, tmp_path):
    rows = [(1, "u", "page " * 300), (4, "u", "page " * 300), (4, "u", "page " * 300), (None, "u", "page " * 300),
            (None, "v", "other " * 300), (None, "v", "other " * 300)]
    spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3).write.parquet(str(tmp_path / "pages"))
    web_archives.write_archives(spark.read.parquet(str(tmp_path / "pages")), str(tmp_path / "warc"))
    found = web_archives.index_archives(spark, str(tmp_path / "warc"), len(rows)).collect()
    assert sorted((r["page_id"] or 0, r["record_type"], r["refers_to"] or 0) for r in found) == [
        (0, "response", 0), (0, "response", 0), (0, "revisit", 4), (1, "revisit", 4), (4, "response", 0), (4, "revisit", 4)]


def test_toxicity_job_holds_out_a_fifth_of_the_ids(spark, small_dir):
    rows = toxicity.run_document_toxicity(spark, small_dir).collect()
    assert len(rows) == len({r["doc_id"] for r in rows}) == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5) for r in rows)


def test_archives_are_compressed(spark, tmp_path):
    # Made-up pages, each with its own long and repetitive content.
    pages = spark.range(50).selectExpr("id AS page_id", "'http://a.example/' AS url", "repeat(concat('<p>', id), 5000) AS html")
    web_archives.write_archives(pages, str(tmp_path / "warc"))
    files = list((tmp_path / "warc").glob("part-*"))
    assert files and sum(f.stat().st_size for f in files) < 50 * 5000
    assert web_archives.index_archives(spark, str(tmp_path / "warc"), 50).count() == 50
