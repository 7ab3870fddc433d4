"""Each stage's decisions take effect, and odd rows pass through all of them."""

import random

import corpus_pipeline


def test_stages(spark, scratch):
    # Prose, copies, a leaked passage and odd rows, made up for the test.
    draw = random.Random(6)
    say = lambda n: " ".join("".join(draw.choices("etaoinsrhl", k=draw.randint(2, 8))) for _ in range(n)) + "."
    item, footer = say(30), say(12)
    rows = [(i, f"{say(40)}\n{say(60)}\n{footer}") for i in range(40)]
    rows += [(50, rows[3][1]), (51, rows[4][1] + " more"), (52, f"{say(30)} {item} {say(20)}")]
    rows += [(60, None), (61, ""), (None, say(50)), (62, "word " * 20_000)]
    rows += [(100 + i, "$$$ !!! ### " * 40) for i in range(20)]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i, _ in rows if i is not None],
                          "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    now, ids = docs, {}
    for name, apply in corpus_pipeline.STAGES:
        now = apply(spark, now, scratch).cache()
        ids[name] = {r["doc_id"] for r in now.collect()}
        assert name == "encoding" or now.columns == docs.columns
    assert not any(i and i >= 100 for i in ids["quality"]) and ids["quality"] >= set(range(40)) | {50, 51, 52, None}
    assert ids["line_dedup"] == ids["quality"]
    assert ids["near_duplicates"] == ids["line_dedup"] - {50, 51}
    assert ids["decontamination"] == ids["near_duplicates"] - {52}
    texts = {r["doc_id"]: r["text"] for r in now.collect()}
    assert texts[0] == rows[0][1] and texts[7] == rows[7][1].removesuffix("\n" + footer)
    assert corpus_pipeline.run(spark, scratch).count() == len(ids["encoding"])
