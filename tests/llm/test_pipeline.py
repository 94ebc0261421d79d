"""The pipeline from raw documents to packed sequences, on documents that the test builds."""

from __future__ import annotations

import random

import numpy as np
from odd_rows import documents, sentence

import corpus_pipeline
from traitlens.llm import quality


def test_every_stage_takes_effect(spark, tmp_path):
    # Junk, insults and a credential made up for the test.
    choose = random.Random(12)

    def private(k: int) -> str:
        secret = "".join(choose.choices("0123456789abcdef", k=40))
        return f'{sentence(k, 50)} token = "{secret}" mail ann{k}@mail.example.com'

    good = [private(k) if k % 10 == 0 else sentence(k, 60) for k in range(150)]
    junk = [" ".join(f"{word}&&&***" for word in sentence(k, 60).split()) for k in range(200, 210)]
    toxic = [f"{sentence(k, 40)} you gnarfel, gnarfels" for k in range(300, 340)]
    texts = [*good, *junk, *toxic, good[0], private(400), None, ""]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(k, text, "en", "web", len(text or "")) for k, text in enumerate(texts)]
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, int(k < 150), int(160 <= k < 200)) for k in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    left = set(packed.doc_id)
    assert len(left & set(range(150))) >= 140 and 201 in left
    assert not left & {*range(150, 200), 200, 202, 203}
    places = packed.sort_values(["sequence_id", "offset"])
    assert (places.offset == places.groupby("sequence_id").length.cumsum() - places.length).all()

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    texts = corpus_pipeline.redact_personal_data(spark, docs, str(tmp_path)).filter("doc_id = 201")
    assert "<EMAIL>" in texts.first().text and "ann400" not in texts.first().text


def test_the_first_stage_learns_from_every_trusted_document(spark, monkeypatch, tmp_path):
    docs = documents(spark, [sentence(seed, 30) for seed in range(24)])
    labels = [(at, int(at < 16)) for at in range(24)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    models, apply = [], corpus_pipeline.apply_quality_rules
    monkeypatch.setattr(
        corpus_pipeline, "apply_quality_rules", lambda docs, model: models.append(model) or apply(docs, model)
    )
    corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path))
    size = 1 << quality.BUCKET_BITS
    texts = [row.text or "" for row in docs.orderBy("doc_id").collect()]
    single = [np.bincount(quality.hashed_trigrams(text), minlength=size) for text in texts]
    assert np.array_equal(models[0].weights, quality.log_ratios(sum(single[:16]), sum(single)))
