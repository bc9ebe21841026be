"""Fill-in-the-middle examples against a plain Python version, and their exact round trip."""

from __future__ import annotations

import hashlib
import re

from keyfold.llm import middle_fill
from tests.llm.texts import odd_rows, prose, table


def example(doc_id, text):
    """(n, form, prefix length, middle length, output), one text at a time."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
    n = len(units)
    if not text or re.search("<[PSM]>", text) or three % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((one % (n + 1), two % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if four % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_match_a_plain_version_and_restore(spark):
    pieces = ["<", "P>", "<P", ">", "ab", "Zz9", "é", "日本", "🙂🙂", " ", "\n", "<M>", "x"]
    rows = [(i, "".join(pieces[(i * 7 + k * k) % len(pieces)] for k in range(i % 9)), "en", "s", 1) for i in range(300)]
    rows += [(1000 + i, prose(i, 80), "en", "s", 1) for i in range(40)] + odd_rows()
    rows += [(2000, "a<P>b", "en", "s", 1), (2001, "word " * 400_000, "en", "s", 1)]
    texts = {(r[0], r[1] or "") for r in rows}
    got = middle_fill.restore_texts(middle_fill.fill_in_middle(table(spark, rows))).collect()
    assert len(got) == len(rows)
    assert {(r.id, r.restored) for r in got} == texts
    assert {(r.id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got} == {(i, *example(i, t)) for i, t in texts}
    assert {r.form for r in got} == {"plain", "spm", "psm"}


def test_empty_table(spark):
    assert middle_fill.restore_texts(middle_fill.fill_in_middle(table(spark, []))).count() == 0


def test_registered_digests(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = sorted((r.doc_id, *(e := example(r.doc_id, r.text))[:4], digest(e[4]), digest(r.text or "")) for r in documents)
    got = middle_fill.middle_fill_examples(spark, odd).collect()
    key = lambda r: (r[0], r[-1])
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
