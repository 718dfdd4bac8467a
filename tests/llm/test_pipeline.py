"""The corpus pipeline on a few made-up documents: each stage's decisions take effect."""

import random

import corpus_pipeline


def test_stages_drop_what_they_should(spark, tmp_path):
    draw = random.Random(4)
    text = lambda n: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))
    item, copied = text(30), text(200)
    texts = [text(100) for _ in range(20)] + [copied, copied + " end", f"{text(50)} {item}", "...", None]
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        kept.append({r.doc_id for r in docs.collect()})
    assert kept == [set(range(23)), set(range(23)) - {21}, set(range(21))]
    final = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in final} <= set(range(21)) and len({(r.shard, r.slot) for r in final}) == len(final)


def test_null_and_repeated_ids_are_decided_by_text(spark, tmp_path):
    draw = random.Random(5)
    text = lambda n: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))
    item, a, b, c, d = text(30), *(text(100) for _ in range(4))
    rows = [(1, a), (1, a), (None, a), (None, b), (None, b), (2, c), (2, "..."), (None, "..."), (None, None), (None, f"{text(50)} {item}"), (3, d)]
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], "doc_id long, text string, lang string, source string")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    assert sorted(((r.doc_id or 0, r.text) for r in docs.collect())) == sorted([(1, a), (0, b), (2, c), (3, d)])


def test_other_columns_and_empty_tables(spark, tmp_path):
    draw = random.Random(6)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(12)]
    names = ["text_key", "first_id", "shard", "slot", "row", "component_id", "size", "copies", "item_id", "count"]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{n}` string" for n in names)
    rows = [(i, t, "en", "s", 1, *["x"] * len(names)) for i, t in enumerate([*texts, texts[0], "..."])]
    for folder, some in ("some", rows), ("none", []):
        spark.createDataFrame(some, schema).write.parquet(f"{tmp_path}/{folder}/documents.parquet")
        spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/{folder}/benchmark.parquet")
    found = corpus_pipeline.run(spark, f"{tmp_path}/some").collect()
    assert {r.doc_id for r in found} <= set(range(12)) and len(found) >= 12 and {(r.row, r.size) for r in found} == {("x", "x")}
    assert sorted(r.slot * 40 + r.shard for r in found) == list(range(len(found)))
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
