"""Near-duplicate vectors against all pairs, and the corpus pipeline, on rows made up for these tests."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from beaconflow.llm.links import components
from beaconflow.llm.similar_vectors import audit, choose_shards, similar_vectors


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, k) for k in range(501, 540)] + [(7, 7)]
    found = {r.id: r.component for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{k: 500 for k in range(500, 540)}}


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(1200, 16))
    near = base[:60].repeat(5, axis=0) + rng.normal(size=(300, 16)) * 0.12
    hot = base[99] + rng.normal(size=(400, 16)) * 0.05
    vectors = np.vstack([base, near, hot]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [None] * 16), (5003, [float("nan")] * 16), (5004, [1.0]), (None, rows[0][1]), rows[5], rows[5]]
    found = similar_vectors(spark.createDataFrame(rows + odd, "id bigint, vector array<float>")).collect()
    assert len(found) == len(rows) + len(odd)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95).sum(1) - 1
    told = {r.id: r for r in found}
    n_links = np.array([told[i].n_links for i in range(len(rows))])
    assert (n_links <= linked).all() and n_links.sum() >= 0.95 * linked.sum()
    for i in (5000, 5001, 5002, 5003, 5004):
        assert (told[i].n_links, told[i].component_id, told[i].kept) == (0, i, True)
    assert similar_vectors(spark.createDataFrame([], "id bigint, vector array<float>")).count() == 0


def test_audit_sees_lost_pairs_beside_a_large_group(spark):
    rng = np.random.default_rng(8)
    pairs = rng.normal(size=(300, 32)).repeat(2, axis=0)
    vectors = np.vstack([pairs, np.tile(rng.normal(size=32), (900, 1))])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id bigint, vector array<double>")
    counts = [(i, 899) for i in range(600, 1500)]
    found = lambda some: audit(table, spark.createDataFrame(counts + some, "id bigint, n_links bigint"), 0.95)
    assert found([(i, 1) for i in range(600)]) == 1
    assert found([(i, 1) for i in range(300)]) < 0.7
    assert found([]) == 0


def test_pairs_at_the_lowest_cosine_share_a_shard_at_any_size():
    rng = np.random.default_rng(9)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    drawn, a = unit(rng.normal(size=(6000, 64))), unit(rng.normal(size=(2000, 64)))
    away = rng.normal(size=a.shape)
    b = 0.95 * a + np.sqrt(1 - 0.95 ** 2) * unit(away - (away * a).sum(1, keepdims=True) * a)
    for n in (20_000, 200_000):
        middle, overlap = choose_shards(drawn, n, 0.95, 2)
        near = [np.argsort(-(x @ middle.T), axis=1)[:, :overlap] for x in (a, b)]
        assert (near[0][:, :, None] == near[1][:, None]).any((1, 2)).mean() >= 0.97


def test_pipeline_keeps_document_columns_until_the_last_stage(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns and 0 < docs.count() <= left, name
    whole = corpus_pipeline.run(spark, sf0001)
    assert set(columns) < set(whole.columns) and whole.where("intact").count() == whole.count() > 0


def test_pipeline_takes_odd_rows(spark, scratch_dir):
    """Rows made up for the test: null, empty and repeated ones, without labels, and an empty table."""
    text = "the thing that the others were thinking of when {} went there with them in the rain"
    rows = [(k, text.format(f"w{k} x{k * 7} y{k * 3} z{k}"), "en", None if k % 2 else "s", "mine") for k in range(12)]
    rows += [(50, None, "en", "s", ""), (51, "", None, "s", ""), (52, "12 34", None, None, ""), rows[3], rows[3], (3, "other words " * 9, "en", "s", "")]
    rows += [(None, "no id but quite a few words of text here", "en", "s", "")] * 2
    schema = "doc_id bigint, text string, lang string, source string, mix_copies string"
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    for some in (rows, []):
        spark.createDataFrame(some, schema).write.mode("overwrite").parquet(f"{scratch_dir}/documents.parquet")
        docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
        for _, stage in corpus_pipeline.STAGES[:3]:
            docs = stage(spark, docs, scratch_dir)
        ids = [r.doc_id for r in docs.collect()]
        assert len(ids) == len(set(ids)) and set(ids) == ({None, *range(12)} if some else set())
        assert corpus_pipeline.run(spark, scratch_dir).where("not intact").count() == 0
