"""Groups of similar shingle sets against brute force."""

from __future__ import annotations

import random
import re

import numpy as np

from keyfold.llm import jaccard_join
from tests.llm.texts import WORDS, odd_rows, prose, table


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 3]) for i in range(len(words) - 2)} if len(words) >= 3 else {tuple(words)} if words else set()


def components(rows):
    """(id, set size, smallest id reachable) by comparing every pair."""
    sets = {r[0]: shingles(r[1]) for r in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b]) if a < b else 0
            if both and 100 * both >= 90 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {(i, len(s), root(i)) for i, s in sets.items()}


def edited_copies():
    """Texts of many lengths, each with copies that lose, gain or change a few words, in chains."""
    r, rows = random.Random(11), []
    for base, length in enumerate((11, 12, 14, 20, 22, 31, 45, 60, 100, 160, 161, 240, 600)):
        words = prose(base, length).split()
        for step in range(14):
            rows.append((len(rows), " ".join(words), "en", "s", 1))
            words = list(words)
            for _ in range(1 + length * (step % 3) // 120):
                at = r.randrange(len(words))
                words[at:at + 1] = r.choice(([], [r.choice(WORDS) + "x"], [words[at], r.choice(WORDS)]))
    return rows


def test_groups_match_brute_force(spark):
    passage = prose(99, 60)
    rows = edited_copies() + [(5000 + i, passage + "\n" + prose(500 + i, 12), "en", "s", 1) for i in range(30)] + odd_rows()
    want = components(rows)
    assert len({c for _, _, c in want}) < len(want) - 60
    got = jaccard_join.similar_groups(table(spark, rows)).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == want


def test_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", 3)
    rows = edited_copies()
    assert {tuple(r) for r in jaccard_join.similar_groups(table(spark, rows)).collect()} == components(rows)


def test_linked_sets_share_a_tile():
    """Random sets at the very limit of the similarity meet in at least one tile."""
    r = np.random.default_rng(3)
    tiles = lambda s: jaccard_join._tiles(s, np.concatenate((np.zeros(1, np.uint64), np.cumsum(s * s, dtype=np.uint64))))
    for n in [*range(9, 60), 99, 150, 380, 1000] * 10:
        pool = r.permutation(np.unique(r.integers(0, 1 << 63, 2 * n, dtype=np.uint64) * np.uint64(2)))
        a = np.sort(pool[:n])
        for gone in range(n // 10 + 1):
            added = (100 * (n - gone) - 90 * n) // 90  # so many new members keep 90 % of the union in common
            if added >= 0:
                b = np.sort(np.concatenate((pool[gone:n], pool[n:n + added])))
                assert np.intersect1d(tiles(a), tiles(b)).size, (n, gone, added)


def test_empty_table(spark):
    assert jaccard_join.similar_groups(table(spark, [])).count() == 0


def edited(words, r, changes):
    """The words with so many of them replaced by new ones, at even distances."""
    words, step = list(words), len(words) // changes
    for at in range(r.randrange(step), len(words), step):
        words[at] = f"{r.choice(WORDS)}{r.randrange(10**9)}"
    return " ".join(words)


def test_listed_pairs_do_not_grow_with_the_square_of_a_group(spark, monkeypatch):
    """Copies whose tiles all start with a mere relative, and long texts that share most of a passage."""
    r, listed = random.Random(5), []
    compare = jaccard_join._open_pairs
    monkeypatch.setattr(jaccard_join, "_open_pairs", lambda *args: listed.append(compare(*args).checkpoint()) or listed[-1])
    draft, passage, book = (prose(seed, length).split() for seed, length in ((71, 200), (72, 800), (73, 6000)))
    texts = [edited(draft, r, 12) for _ in range(40)] + [edited(draft, r, 1) for _ in range(60)]
    texts += [edited(passage, r, 40) for _ in range(60)] + [edited(book, r, 250) for _ in range(12)] + [edited(book, r, 20) for _ in range(3)]
    rows = [(i, text, "en", "s", 1) for i, text in enumerate(texts)]
    assert {tuple(x) for x in jaccard_join.similar_groups(table(spark, rows)).collect()} == components(rows)
    assert listed[0].count() <= len(rows)


def test_linked_large_sets_pass_in_a_shared_piece():
    """Sets of several pieces, at the very limit of the similarity, share a tile in a piece whose bitmaps let them pass."""
    r = np.random.default_rng(4)
    tiles = lambda s: jaccard_join._tiles(s, np.concatenate((np.zeros(1, np.uint64), np.cumsum(s * s, dtype=np.uint64))))

    def passing(a, b):
        shared = {int(t) % (1 << jaccard_join.PART_BITS) for t in np.intersect1d(tiles(a), tiles(b))}
        bitmaps = {part: bits for part, _, bits in jaccard_join._parts(b)}
        return [part for part, pieces, bits in jaccard_join._parts(a) if part in shared
                and 190 * pieces * int(np.bitwise_count(bits ^ bitmaps[part]).sum()) <= 10 * (len(a) + len(b))]

    for n in (1500, 2100, 3000, 7000, 20000):
        pool = r.permutation(np.unique(r.integers(0, 1 << 63, 2 * n, dtype=np.uint64) * np.uint64(2)))
        for gone in (0, n // 40, n // 20, n // 10):
            added = (100 * (n - gone) - 90 * n) // 90
            assert passing(np.sort(pool[:n]), np.sort(np.concatenate((pool[gone:n], pool[n:n + added])))), (n, gone)
        assert not passing(np.sort(pool[:n]), np.sort(pool[n // 4:n + n // 4])), n
