"""The document pipeline, stage by stage, on rows made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    draw = random.Random(1)
    words = "the of and to in is that for on with".split() + ["".join(draw.choices("aeioulnrst", k=6)) for _ in range(200)]
    text = lambda: " ".join(draw.choices(words, k=90))
    rows = [(i, text(), "en", "s", 7) for i in range(120)]
    rows += [(200 + i, text() + " grumblewort snarlbag", "en", "s", 7) for i in range(30)]  # invented insults
    rows += [(300, rows[0][1], "en", "s", 7), (300, rows[0][1], "en", "s", 7), (301, None, None, None, None), (302, "short", "en", "s", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, verdict int")
    spark.createDataFrame([(i, int(i >= 200)) for i in [*range(120), *range(200, 230)]], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "verdict"]
        docs = pipeline.stored(docs, "test_stage")
        kept[name] = sorted(r[0] for r in docs.select("doc_id").collect())
    assert not [i for i in kept["toxicity"] if 200 <= i < 230] and len(kept["toxicity"]) >= 120
    assert kept["quality rules"] == [*range(120), 300, 300]
    assert kept["near duplicates"] == [*range(120)]
