"""The jobs on a stored corpus: digests, folds and counts against plain Python, and empty tables."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest

from keyfold.llm import decontamination, language_id, quality, secret_scan
from tests.llm.texts import odd_rows, prose, table

# Made up for the test: none of these credentials exist.
SECRETS = ["password: hunter22, 'ToKeN' = \"abc\" api_key=Zz9/+._-= é😀 secret=0123456789abcdef0123456789", "AKIA" + "Z9" * 12 + "x",
           "f" * 23 + " " + "0a" * 14 + "AKIASHORT", "passwd=" + "a" * 5 + " apikey\": 'abcdef'"]
KINDS = {"assign": (r"(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"
                    r"|[aA][pP][iI]_?[kK][eE][yY])[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 6),
         "access": (r"(AKIA[A-Z0-9]+)", 20), "hex": (r"([0-9a-f]+)", 24)}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def in_fold(doc_id: int, parts: int, part: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % parts == part


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of tables, and its documents as rows."""
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = odd_rows() + [(i, prose(i, 60), ("en", "de")[i % 2], "s", 1) for i in range(40)]
    rows += [(50 + i, text, "en", "s", 1) for i, text in enumerate(SECRETS)]
    rows += [(70, prose(200, 30) + " " + prose(201, 20), "en", "s", 1), (71, prose(201, 20).upper(), "en", "s", 1)]
    table(spark, rows).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(10, prose(201, 20)), (9, prose(201, 14)), (2, prose(200, 13)), (3, None)],
                          "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(r[0], r[0] % 2) for r in rows if r[0] != 904], "doc_id long, quality int").write.parquet(
        f"{root}/labels.parquet")
    return root, rows


def test_digest_of_benchmark_items(spark, corpus):
    root, _ = corpus
    got = {r.doc_id: r for r in decontamination.contaminated_documents(spark, root).collect()}
    assert (got[70].n_words, got[70].n_hit, got[70].n_items, got[70].contaminated) == (50, 33, 3, True)
    assert got[70].items_sha256 == sha("10,2,9")  # ids in the order of their text
    assert (got[71].n_hit, got[71].items_sha256) == (20, sha("10,9"))
    assert all(r.items_sha256 == sha("") and r.n_hit == 0 and not r.contaminated for i, r in got.items() if i not in (70, 71))


def test_digest_of_secrets(spark, corpus):
    root, rows = corpus
    text = {r[0]: r[1] or "" for r in rows}
    got = secret_scan.scanned_documents(spark, root).collect()
    assert len(got) == len(rows)
    for r in got:
        spans = [(m.start(), k, kind, m.end()) for k, (kind, (pattern, least)) in enumerate(KINDS.items())
                 for m in re.finditer(pattern, text[r.doc_id]) if len(m[1]) >= least]
        assert r.base_sha256 == sha(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))), r.doc_id
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[2] == kind for s in spans) for kind in KINDS)


def test_folds_and_scores(spark, corpus):
    root, rows = corpus
    scored = quality.scored_documents(spark, root).collect()
    named = language_id.predicted_languages(spark, root).collect()
    assert sorted(r.doc_id for r in scored) == sorted(r.doc_id for r in named) == sorted(r[0] for r in rows)
    assert all(r.held_out == in_fold(r.doc_id, 3, 1) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in scored)
    assert all(r.held_out == in_fold(r.doc_id, 5, 0) and 0 <= r.score <= 1 for r in named)
    assert {r.doc_id for r in named if r.lang_pred == "und"} == {900, 901, 902, 905}


def test_empty_documents_and_benchmark(spark, corpus):
    docs, items = table(spark, odd_rows()), spark.createDataFrame([(1, prose(2, 20))], "item_id int, text string")
    assert decontamination.contamination(docs.limit(0), items).count() == 0
    clean = decontamination.contamination(docs, items.limit(0)).collect()
    assert len(clean) == len(odd_rows()) and not any(r.n_hit or r.contaminated or r["items"] for r in clean)
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0
