"""All stages of the corpus pipeline over small made-up tables."""

import random

import corpus_pipeline


def words(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("river stone morning letter garden window silver teacher quiet street".split()) + str(rng.randrange(300)) for _ in range(n))


def write_tables(spark, folder, docs, benchmark, labels):
    columns = "doc_id long, text string, lang string, source string, n_chars long, score double, dropped_lines string"
    rows = [(i, t, "en", s, None if t is None else len(t), 5.0, "x") for i, t, s in docs]
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_each_stage_works_on_what_the_one_before_kept(spark, scratch):
    good = [(i, f"{words(i, 80)}.\nShared footer {i % 2}", f"site{i % 2}") for i in range(60)]
    bad = [(100 + i, "!!! BUY NOW $$$ ### " * 20 + str(i), "site0") for i in range(60)]
    passage = words(999, 12)
    docs = [*good, *bad, (200, good[4][1], "site0"), good[6], (202, None, None)]
    docs.append((201, f"{words(201, 60)} {passage} {words(202, 20)}.\nShared footer 1", "site1"))
    labels = [(i, 1, 0) for i, _, _ in good] + [(i, 0, 0) for i, _, _ in bad]
    write_tables(spark, scratch, docs, [(1, passage)], labels)
    stages, kept = dict(corpus_pipeline.STAGES), {}
    frame = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in list(stages.items())[:-1]:
        frame = stage(spark, frame, scratch)
        rows = frame.collect()
        assert frame.columns == "doc_id text lang source n_chars score dropped_lines".split()
        assert {(r.score, r.dropped_lines) for r in rows} == {(5.0, "x")}
        kept[name] = {r.doc_id: r.text for r in rows}
    after = list(kept.values())
    clean = {i for i, _, _ in good}
    assert clean <= set(after[0]) and not set(after[0]) & {i for i, _, _ in bad}
    assert after[1][3] == good[3][1].split("\n")[0] and after[1].keys() == after[0].keys()
    assert after[1].keys() - after[2].keys() == {200}
    assert after[2].keys() - after[3].keys() == {201}
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).select("doc_id").collect()} >= clean


def test_empty_tables_give_an_empty_result(spark, scratch):
    write_tables(spark, scratch, [], [], [])
    assert corpus_pipeline.run(spark, scratch).collect() == []
