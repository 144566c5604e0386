"""The corpus pipeline over made-up documents."""

import random

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    rng = random.Random(9)
    text = lambda n: " ".join("".join(rng.choice(["tho", "ing", "wha", "re"]) for _ in range(3)) for _ in range(n))
    clean = [(i, text(120), "en", "a" if i % 3 else "b", 0) for i in range(60)]
    item, passage = text(30), text(70)
    rows = clean + [
        (100, clean[5][1], "en", "a", 0), (101, clean[6][1] + " end", "en", "a", 0),
        (102, text(80) + " " + passage + " " + text(80), "en", "a", 0), (103, text(80) + " " + passage, "en", "b", 0),
        (104, text(90) + " " + item + " " + text(90), "en", "a", 0), (105, "1234 5678", "en", "a", 0), (106, None, None, None, None), clean[7]]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    found = {r.doc_id: r for r in result.collect()}
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "mix_passes", "mix_places"]
    assert set(found) == {*range(60), 102, 103} and result.count() == 62
    assert passage[5:-5] not in found[102].text and all(found[i].text == t for i, t, *_ in clean)
