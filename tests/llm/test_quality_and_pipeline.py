"""Quality scores on held-out rows, and the whole pipeline on a small made-up corpus."""

import random
import zlib

import corpus_pipeline
from ledgerspark.llm.quality import fit_quality, held_out, score_quality

from .rows import ODD_TEXTS, documents

GOOD = "the report describes how each reader compared careful results and explained every finding clearly".split()
BAD = "buy cheap now click free winner bonus deal xxx offer promo casino".split()


def corpus():
    """Rows ``(doc_id, text, source)`` and labels: odd ids are good text, even ids are junk."""
    draw = random.Random(10)
    rows = [(i, " ".join(draw.choice(GOOD if i % 2 else BAD) for _ in range(draw.randrange(20, 90))), draw.choice("xyz"))
            for i in range(400)]
    return rows, [(i, i % 2, 0) for i in range(400)]


def label_table(spark, labels):
    return spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")


def test_held_out_rows_are_told_apart(spark):
    rows, labels = corpus()
    docs = documents(spark, rows + [(1000 + i, text, None) for i, text in enumerate(ODD_TEXTS)] + [(None, "x", "s")])
    model = fit_quality(docs, label_table(spark, labels + [(None, 1, 0), (1, None, 0), (3, 1, 0)]))
    scored = score_quality(docs, model)
    assert scored.columns == [*docs.columns, "score"]
    got = {r.doc_id: r.score for r in scored.collect()}
    assert all(0 <= score <= 1 for score in got.values())
    unseen = [i for i, _, _ in rows if zlib.crc32(str(i).encode()) % 3 == 1]
    assert {r.doc_id for r in docs.where(held_out(docs["doc_id"])).where("doc_id < 1000").collect()} == set(unseen)
    assert sum((got[i] >= 0.5) == (i % 2 == 1) for i in unseen) >= 0.97 * len(unseen)


def test_words_with_one_ending_are_told_apart(spark):
    draw = random.Random(11)
    rows = [(i, " ".join(f"{draw.choice(GOOD if i % 2 else BAD)}ing" for _ in range(40)), "s") for i in range(400)]
    docs = documents(spark, rows)
    scored = score_quality(docs, fit_quality(docs, label_table(spark, [(i, i % 2, 0) for i in range(400)])))
    unseen = scored.where(held_out(docs["doc_id"])).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in unseen) >= 0.97 * len(unseen)


def test_without_labels_or_rows_every_score_is_defined(spark):
    docs = documents(spark, [(1, "a b", "s"), (2, None, None)])
    model = fit_quality(docs, label_table(spark, []))
    assert [r.score for r in score_quality(docs, model).collect()] == [0.5, 0.5]
    nothing = docs.limit(0)
    assert score_quality(nothing, fit_quality(nothing, label_table(spark, []))).count() == 0


def test_pipeline_keeps_one_good_document_of_each_group(spark, tmp_path):
    rows, labels = corpus()
    good = {i: text for i, text, _ in rows if i % 2}
    copies = [(2001, good[1], "x"), (2003, good[3] + " indeed", "y"), (2005, good[5].replace(" ", "  "), "z")]
    docs = documents(spark, rows + copies)
    label_table(spark, labels).write.parquet(f"{tmp_path}/labels.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.materialize(stage(spark, docs, str(tmp_path)))
        assert after.columns == docs.columns, name
        docs = after
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert len(kept[0] & good.keys()) >= 0.97 * len(good) and len(kept[0] - good.keys() - {2001, 2003, 2005}) <= 6
    assert 2001 not in kept[1] and 5 not in kept[1] and 2005 in kept[1]
    assert 2003 not in kept[2] and 3 in kept[2]
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert tokens.count() == docs.count() and tokens.where("not exact").count() == 0


def test_pipeline_of_empty_tables(spark, tmp_path):
    label_table(spark, []).write.parquet(f"{tmp_path}/labels.parquet")
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
