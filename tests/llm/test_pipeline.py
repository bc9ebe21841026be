"""The five stages on a small corpus with repeated ids and rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_models import two_languages
from tests.llm.texts import odd_rows, prose, table


def test_language_stage(spark):
    """Documents with a letter stay unless their language is not wanted; missing languages are filled in."""
    docs = table(spark, two_languages(200) + odd_rows() + [(901, "été", "en", "s", 3)])
    lettered = [901, 903, 904, 904, 906]
    for lang in (F.col("lang"), F.lit(None).cast("string")):
        kept = corpus_pipeline.keep_known_languages(spark, docs.withColumn("lang", lang), "")
        assert kept.columns == docs.columns
        assert sorted(x.doc_id for x in kept.collect()) == [*range(200), *lettered]
    missing = docs.where("doc_id < 200").withColumn("lang", F.when(F.col("doc_id") % 7 > 0, F.col("lang")))
    filled = corpus_pipeline.keep_known_languages(spark, missing, "").collect()
    assert len(filled) == 200 and all(x.lang == ("aa", "bb")[x.doc_id % 2] for x in filled)
    wanted = corpus_pipeline.keep_known_languages(spark, missing, "", languages=["bb"]).collect()
    assert sorted(x.doc_id for x in wanted) == [*range(1, 200, 2)]


def test_all_stages(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    copied, passage, item = prose(1, 200), prose(2, 70), prose(3, 40)
    rows = [(1, copied, "en", "s", 1), (1, copied, "en", "s", 1),  # a row delivered twice
            (9, copied.replace("\n", " ").replace(copied.split()[50], "other", 1), "en", "s", 1),  # a near copy ...
            (9, prose(4, 90), "en", "s", 1),  # ... whose id another text has too
            (3, prose(5, 40) + "\n" + passage, "en", "s", 1), (4, prose(6, 40) + "\n" + passage, "en", "s", 1),
            (5, item, "en", "s", 1), (5, prose(7, 80), "en", "s", 1), (6, "123 ...", "en", "s", 1), (7, None, "en", "s", 1),
            (8, "lone words", None, "s", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, texts = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        kept.write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        texts.append(sorted((x.doc_id, x.text) for x in docs.collect()))
    assert texts[0] == sorted((r[0], r[1]) for r in rows if r[0] not in (6, 7))
    assert texts[2] == sorted([(1, copied), (3, rows[4][1]), (4, prose(6, 40)), (5, item), (5, prose(7, 80)), (8, "lone words"), (9, prose(4, 90))])
    assert texts[3] == sorted(t for t in texts[2] if t[1] != item)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(x.doc_id for x in packed) == [1, 3, 4, 5, 8, 9] and len({x.sequence_id for x in packed}) == 1
