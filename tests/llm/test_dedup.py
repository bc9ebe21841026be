"""Near, exact and line deduplication against brute force on small corpora."""

from __future__ import annotations

import hashlib
import random
import re

from keyfold.llm import exact_dedup, line_dedup, near_dedup
from tests.llm.texts import WORDS, odd_rows, prose, table


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def near_copies() -> list[tuple]:
    """Texts with copies that differ in one to twelve words, and unlike texts that share a long passage."""
    r, rows, passage = random.Random(4), [], prose(99, 60)
    for base in range(8):
        words = prose(base, 150).split(" ")
        for edits in (0, 0, 1, 2, 4, 6, 8, 12):
            own = list(words)
            for _ in range(edits):
                own[r.randrange(len(own))] = r.choice(WORDS) + "x"
            rows.append((len(rows), " ".join(own), "en", "s", 1))
    return rows + [(500 + i, passage + "\n" + prose(500 + i, 25), "en", "s", 1) for i in range(30)]


def test_near_duplicates_match_brute_force(spark):
    rows = near_copies() + odd_rows()
    sets = {r[0]: shingles(r[1]) for r in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    got = near_dedup.near_duplicate_groups(table(spark, rows)).collect()
    assert len(got) == len(rows)
    assert {(r.id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (i, len(s), root(i), root(i) == i) for i, s in sets.items()}


def test_exact_duplicates(spark):
    rows = odd_rows() + [(i, "same text" if i % 3 else f"own {i}", "en", "s", 1) for i in range(60)]
    groups = {}
    for r in rows:
        groups.setdefault(r[1] or "", []).append(r[0])
    want = sorted((r[0], max(g := groups[r[1] or ""]), len(g), max(g) == r[0], hashlib.sha256((r[1] or "").encode()).hexdigest())
                  for r in rows)
    assert sorted(map(tuple, exact_dedup.exact_duplicate_groups(table(spark, rows)).collect())) == want


def later_copies(rows, min_words):
    """Lines covered by a run of enough words that also occurs earlier, by trying every run."""
    size = lambda lines: sum(max(1, len(x.split())) for x in lines)
    docs = sorted({(r[0], r[1]) for r in rows if r[1] is not None})
    seen, removed = set(), {}
    for doc, text in docs:
        lines = text.split("\n")
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(lines[a:b])
                if size(run) >= min_words:
                    if run in seen:
                        removed.setdefault(doc, set()).update(range(a, b))
                    seen.add(run)
    return removed


def test_repeated_line_runs_match_brute_force(spark):
    r = random.Random(8)
    pool = [prose(i, n) for i, n in enumerate((3, 5, 6, 8, 9, 10, 12, 12, 11, 7))]
    rows = [(i, "\n".join(r.choice(pool) if r.random() < 0.8 else prose(1000 + 50 * i + k, 9) for k in range(r.randrange(1, 14))),
             "en", "s", 1) for i in range(60)]
    rows += [row for row in odd_rows() if row[0] != 906]
    removed = later_copies(rows, 20)
    assert removed
    got = line_dedup.remove_repeated_lines(table(spark, rows), min_words=20)
    for row in got.collect():
        gone = {i for run in row.removed_runs for i in range(run.first, run.last + 1)}
        text = dict((x[0], x[1]) for x in rows)[row.doc_id]
        assert gone == removed.get(row.doc_id, set()), row.doc_id
        assert row.text == (text if not gone else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone))


def test_words_may_be_parted_by_tabs(spark):
    passage = prose(77, 36).replace(" ", "\t")
    rows = [(i, f"{i} own line\n{passage}\nend {i}", "en", "s", 1) for i in range(4)]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(table(spark, rows), min_words=30).collect()}
    assert got == {0: rows[0][1], **{i: f"{i} own line\nend {i}" for i in range(1, 4)}}


def test_empty_tables(spark):
    none = table(spark, [])
    assert near_dedup.near_duplicate_groups(none).count() == 0
    assert exact_dedup.exact_duplicate_groups(none).count() == 0
    assert line_dedup.remove_repeated_lines(none).count() == 0
