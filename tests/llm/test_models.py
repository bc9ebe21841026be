"""Learned operators by held-out accuracy, and packing by an exact round trip."""

from __future__ import annotations

import math
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyfold.llm import language_id, language_model, packing, quality
from tests.llm.texts import SCHEMA, odd_rows, prose, table


def two_languages(n: int) -> list[tuple]:
    """Two invented languages with different letters."""
    r = random.Random(3)
    words = {"aa": ["lomi", "ranto", "sube", "taki"], "bb": ["wyrzg", "hujq", "fexy", "dwuc"]}
    return [(i, " ".join(r.choice(words[lang]) for _ in range(30)), lang, "s", 1) for i in range(n) for lang in [("aa", "bb")[i % 2]]]


def test_language_id_on_held_out_texts(spark):
    docs = table(spark, two_languages(200) + odd_rows())
    got = {r.id: r for r in language_id.identify_languages(docs, docs.where("doc_id < 100")).collect()}
    assert all(got[i].lang_pred == ("aa", "bb")[i % 2] and got[i].score > 0.5 for i in range(100, 200))
    assert [got[i].lang_pred for i in (900, 901, 902, 905)] == ["und"] * 4
    nothing = language_id.identify_languages(docs, docs.where("false"))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_characters_are_code_points():
    texts = ["Aé 1漢🙂z", "", "я"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    characters, at = language_id._characters(data, offsets)
    assert characters.tolist() == [ord(c) for c in "aé  漢🙂zя"] and at.tolist() == [0, 7, 7, 8]


def test_language_id_tells_letter_pairs_of_one_alphabet(spark):
    """Both invented languages use the same four letters, in other pairs."""
    words = {"aa": ["жщ", "фю"], "bb": ["жю", "фщ"]}
    rows = [(i, " ".join(words[("aa", "bb")[i % 2]][(i >> k) & 1] for k in range(1, 12)), ("aa", "bb")[i % 2], "s", 1) for i in range(400)]
    docs = table(spark, rows)
    got = language_id.identify_languages(docs.where("doc_id >= 200"), docs.where("doc_id < 200")).collect()
    assert all(x.lang_pred == ("aa", "bb")[x.id % 2] for x in got)


def test_language_id_learns_beside_a_text_repeated_often(spark):
    rows = two_languages(200)
    copies = spark.range(300_000).select(F.col("id") + 10_000, F.lit("ooo iii"), F.lit("bb"), F.lit("s"), F.lit(7).cast("long"))
    docs = spark.createDataFrame(rows, SCHEMA)
    got = language_id.identify_languages(docs.where("doc_id >= 100"), docs.where("doc_id < 100").union(copies)).collect()
    assert len(got) == 100 and all(x.lang_pred == ("aa", "bb")[x.id % 2] for x in got)


def test_quality_on_held_out_texts(spark):
    rows = [(i, prose(i, 60) if i % 2 else prose(i, 60).replace(" ", "### "), "en", "s", 1) for i in range(200)]
    docs = table(spark, rows + odd_rows())
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(900, None), (901, 1)], "doc_id long, quality int")
    got = {r.id: r.score for r in quality.quality_scores(docs, labels).collect()}
    assert all((got[i] >= 0.5) == bool(i % 2) for i in range(100, 200))
    assert all(0 <= s <= 1 for s in got.values())
    assert {r.score for r in quality.quality_scores(docs, labels.where("false")).collect()} == {0.5}


def test_isotonic_pools_neighbours():
    assert quality.isotonic(np.array([1, 0, 3, 4]), np.array([2, 2, 4, 4])).tolist() == [0.25, 0.25, 0.75, 1.0]


def test_language_model_beats_unigrams_and_sums_to_one(spark):
    order = ["lomi", "ranto", "sube", "taki", "perun", "dolk"]
    rows = [(i, " ".join(order[(i + k) % 6] for k in range(40)), "en", "s", 1) for i in range(120)] + odd_rows()
    docs = table(spark, rows)
    scored = language_model.score_texts(docs, docs.where("doc_id < 60")).collect()
    assert len(scored) == len(rows)
    tokens = [w for r in rows if r[0] < 60 for w in [*r[1].split(), None]]
    for r in scored:
        if r.id < 120:
            base = sum(math.log10((tokens.count(w) + 1) / (len(tokens) + 7 + 1)) for w in [*rows[r.id][1].split(), None])
            assert r.base_score == pytest.approx(base) and r.n_tokens == r.n_known == 41 and r.train_tokens == len(tokens)
            assert r.score > 0.6 * r.base_score
    assert {r.n_tokens for r in scored if r.id in (900, 901, 902)} == {1}
    model = language_model.Model(np.full(256, 1 / 256))
    model.rows[:-3] += np.random.default_rng(1).normal(0, 0.3, model.rows[:-3].shape)
    for before in ([], [7], [7, 200], [3, 9, 30, 255]):  # every symbol after these ones
        texts = np.array([[*before, last] for last in range(256)])
        first = np.repeat(np.arange(256) * texts.shape[1], texts.shape[1])
        logs = model.log10_of(texts.ravel(), first).reshape(texts.shape)[:, -1]
        assert logs.std() > 0.1 and (10.0 ** logs).sum() == pytest.approx(1, abs=1e-3)
    assert language_model.score_texts(docs, docs.where("false")).count() == len(rows)


def test_language_model_learns_the_contexts_of_rare_words(spark):
    """Of 200 pairs of rare words with one ending, each first word foretells its second."""
    r = random.Random(6)
    common = " ".join(f"c{i}o" for i in range(250))
    pair = lambda i, k: f"a{i}na b{(i + k) % 200}na"
    rows = [(i, common + " " + " ".join(pair(r.randrange(200), 0) for _ in range(20)), "en", "s", 1) for i in range(300)]
    rows += [(1000 + k, " ".join(pair(i, k) for i in range(200)), "en", "s", 1) for k in (0, 7)]
    docs = table(spark, rows)
    got = {x.id: x for x in language_model.score_texts(docs.where("doc_id >= 1000"), docs.where("doc_id < 1000")).collect()}
    assert got[1000].base_score == pytest.approx(got[1007].base_score)
    assert got[1000].score > got[1007].score + 5


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [r for r in odd_rows() if r[0] != 904] + [(i, prose(i, 20 + 9 * i), "en", "s", 1) for i in range(60)]
    rows += [(951, "a" + " " * 2_000_000 + "b\n", "en", "s", 1), (952, "\n" * 1_100_000, "en", "s", 1)]
    rows += [(950, "a  b\n\n été ², кот <|endoftext|> 漢字 ", "en", "s", 1)]
    got = packing.pack(table(spark, rows), packing.default_tokenizer()).orderBy("id", "piece").collect()
    ids = {r[0]: [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0] for r in rows}
    places, covered = {}, {}
    for p in got:
        piece = np.array(ids[p.id][p.start:p.start + p.length], "<u4")
        assert len(piece) == p.length and zlib.crc32(piece.tobytes()) == p.ids_crc32
        assert p.start == covered.get(p.id, 0) and (p.piece == 0 or p.length == 2048)
        covered[p.id] = p.start + p.length
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert covered == {i: len(v) for i, v in ids.items()}
    for pieces in places.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert ends[-1] <= 2048 and [o for o, _ in sorted(pieces)] == [0, *ends[:-1]]
    assert len(places) <= math.ceil(sum(map(len, ids.values())) / 2048) + 1


def test_local_search_empties_bins():
    sizes = np.array([6, 6, 5, 5, 4, 4, 3, 3, 2, 2])
    start = np.array([0, 1, 2, 3, 4, 4, 5, 5, 6, 6])
    better = packing.empty_bins(sizes, start, 10)
    assert np.bincount(better, sizes).max() <= 10 and better.max() + 1 <= 5 < start.max() + 1


def test_local_search_exchanges_pairs_of_large_bins():
    """One bin of 12 small items has room once two of them give way to a larger one."""
    sizes = np.array([*[7] * 10, 5, 4, 12, 88])
    start = np.array([0] * 12 + [1, 2])
    better = packing.empty_bins(sizes, start, 100)
    assert np.bincount(better, sizes).max() <= 100 and better.max() == 1
    r = np.random.default_rng(2)
    for _ in range(30):
        sizes = r.integers(1, 40, 200)
        start = packing.best_fit(r.permutation(sizes), 100)
        start = start[np.argsort(np.argsort(sizes, kind="stable"), kind="stable")] if np.bincount(start, sizes).max() <= 100 else np.arange(200)
        better = packing.empty_bins(sizes, start, 100)
        assert np.bincount(better, sizes).max() <= 100 and better.max() <= start.max()


def test_models_on_empty_tables(spark):
    none = table(spark, [])
    assert language_id.identify_languages(none, none).count() == 0
    assert quality.quality_scores(none, none.select("doc_id", F.lit(1).alias("quality"))).count() == 0
    assert language_model.score_texts(none, none).count() == 0
    assert packing.pack(none, packing.default_tokenizer()).count() == 0
