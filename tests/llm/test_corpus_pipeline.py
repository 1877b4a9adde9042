"""The corpus pipeline on a small table with odd rows: every stage keeps the columns, and the last adds shards."""

import random

import corpus_pipeline


def test_stages_on_odd_rows(spark, tmp_path):
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(["the", "of", f"word{rng.randrange(5000)}", f"thing{rng.randrange(5000)}"]) for _ in range(n))
    texts = [prose(80) for _ in range(40)]
    passage = prose(30)
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[0], None, None, None), (101, None, "en", "s1", 0), (102, "", "en", "s1", 0), (103, f"{prose(70)} {passage}", "en", "s1", 5)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, counts = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        counts.append(docs.count())
        assert docs.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
    assert counts[:3] == [42, 41, 40] and 0 < counts[3] == counts[4] <= 40
    assert docs.columns[5:] == ["shard", "slot"]


def test_mixing_stage_raises_small_sources(spark, tmp_path):
    rows = [(i, f"word{i % 7} thing{i % 3} of the same length", "en", "small" if i % 20 == 0 else "large") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = corpus_pipeline.mix(spark, docs, str(tmp_path))
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    share = 100**0.7 / (100**0.7 + 1900**0.7)
    assert mixed.columns == docs.columns and abs(counts["small"] / sum(counts.values()) - share) < 0.02
