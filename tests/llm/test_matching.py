"""Benchmark overlap, secrets and surrogates against brute force and their promises."""

from __future__ import annotations

import re

from keyfold.llm import decontamination, secret_scan, surrogates
from tests.llm.texts import odd_rows, prose, table

# Made up for the tests: none of these credentials or persons exist.
KEY, TOKEN, HOST = "AKIA" + "Q7" * 8, "aB3/" * 10, "https://db.example.org"
PEOPLE = ("Write to ann.lee@mail.example.com or Ann.Lee@mail.example.com, call +1 (366) 555-9807 or 366-555-9807. "
          "Card 4111 1111 1111 1111, host 43.68.120.102. Frau Müller met Mr Smith. Госпожа Иванова")


def test_overlaps_match_brute_force(spark):
    items = [(0, prose(50, 40)), (1, prose(51, 13)), (2, "ramina suto lok"), (3, None), (4, ""), (5, prose(50, 40)[60:])]
    text = {i: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower()) for i, t in items}
    shared = items[0][1].replace(" ", ", ")
    rows = odd_rows() + [(1, prose(60, 30) + " " + shared + " " + prose(61, 30), "en", "s", 1), (2, items[1][1], "en", "s", 1),
                         (3, "x Ramina SUTO lok y", "en", "s", 1), (4, " ".join(items[0][1].split()[5:17]), "en", "s", 1)]
    got = decontamination.contamination(table(spark, rows), spark.createDataFrame(items, "item_id int, text string")).collect()
    assert len(got) == len(rows)
    for r in got:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (dict((x[0], x[1]) for x in rows)[r.doc_id] or "").lower())
        hit, found = set(), set()
        for i, item in text.items():
            n = min(13, len(item))
            windows = {tuple(item[k:k + n]) for k in range(len(item) - n + 1)} if n else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found.add(str(i))
        assert (r.n_words, r.n_hit, sorted(r["items"]), r.contaminated) == (
            len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))


def test_secrets_alone_and_linked(spark):
    far = " filler" * 60
    rows = odd_rows() + [
        (1, f"é😀 password = 'hunter22' {KEY}", "en", "s", 1), (2, f"{TOKEN} {HOST}", "en", "s", 1),
        (3, f"{KEY} then {TOKEN} at {HOST}", "en", "s", 1), (4, f"{KEY}{far} {TOKEN}{far} {HOST}", "en", "s", 1),
        (5, "token=abc secret: " + "0f" * 12, "en", "s", 1)]
    got = {r.id: [(s.kind, s.first, s.end) for s in r.spans] for r in secret_scan.find_secrets(table(spark, rows)).collect()}
    text = {r[0]: r[1] for r in rows}
    place = lambda doc, kind, part: (kind, text[doc].index(part), text[doc].index(part) + len(part))
    assert got[1] == [place(1, "assign", "password = 'hunter22"), place(1, "access", KEY)]
    assert got[2] == []
    assert got[3] == [place(3, "access", KEY), place(3, "key", TOKEN), place(3, "endpoint", HOST)]
    assert got[4] == [place(4, "access", KEY)]
    assert got[5] == [place(5, "assign", "secret: " + "0f" * 12), place(5, "hex", "0f" * 12)]
    assert all(got[i] == [] for i in range(900, 907))


def test_surrogates_are_consistent_and_distinct(spark):
    rows = odd_rows() + [(1, PEOPLE, "en", "s", 1), (2, "Again: ann.lee@mail.example.com", "en", "s", 1)]
    got = {r.doc_id: r for r in surrogates.pseudonymize(table(spark, rows), b"k").collect()}
    before, after = list(surrogates.entities(PEOPLE)), list(surrogates.entities(got[1].text))
    assert [e[2] for e in before] == [e[2] for e in after] and got[1].replaced == len(before) == 9
    pairs = {(b[2], b[3], a[3]) for b, a in zip(before, after, strict=True)}
    assert len(pairs) == len({p[:2] for p in pairs}) == len({p[2] for p in pairs}) == 7
    assert not {b[3] for b in before} & {a[3] for a in after}
    assert after[0][3] in got[2].text and re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", got[1].text)
    assert got[900].text is None and got[901].text == "" and got[906].text == odd_rows()[-1][1]
    assert surrogates.pseudonymize(table(spark, []), b"k").count() == 0


# Made up for the test: people who are announced once, then named again without a title.
LETTERS = {
    "Frau Anna Berger kam. Berger lachte, und Anna ging. Ein Bergersteig blieb.": ["Anna", "Berger", "Berger", "Anna"],
    "My name is Tom Reed. Regards, Tom": ["Tom", "Reed", "Tom"],
    "Lee Ann wrote, then Ann Lee (ann.lee@mail.example.com) left. Bob Lee stayed.":
        ["Lee", "Ann", "Ann", "Lee", "ann.lee@mail.example.com", "Lee"],
    "Меня зовут Олег. Олег здесь.": ["Олег", "Олег"],
    "The Big House of Anna Berger": [], "Mr": [], "my name is": [],
}


def test_names_are_found_without_a_title():
    for letter, names in LETTERS.items():
        found = list(surrogates.entities(letter))
        assert [e[3] for e in found] == names, letter
        assert all(letter[a:b] == entity for a, b, _, entity in found)
        assert len({surrogates.surrogate(b"k", kind, entity) for _, _, kind, entity in found}) == len(set(names))


def test_surrogate_key_comes_from_the_session(spark, tmp_path):
    table(spark, [(1, PEOPLE, "en", "s", 1)]).write.parquet(f"{tmp_path}/documents.parquet")

    def text():
        return surrogates.pseudonymized_documents(spark, str(tmp_path)).first().text

    assert text() != text()
    spark.conf.set(surrogates.KEY_SETTING, "a secret made up for the test")
    try:
        assert text() == text()
    finally:
        spark.conf.unset(surrogates.KEY_SETTING)


# Made up for the test: numbers and addresses in each layout, grouped by whom they belong to.
CONTACTS = {
    "phone": [["+15551234567", "1-555-123-4567", "(555) 123-4567"], ["+49 30 1234567", "+49 (0)30 1234567", "0049 30 1234567"],
              ["+33 6 12 34 56 78", "06 12 34 56 78", "06.12.34.56.78", "+33612345678"], ["030 1234567", "030/1234567"],
              ["0171 2345678"], ["8 (912) 345-67-89", "+7 912 345-67-89"], ["612 34 56 78", "612 345 678", "+34 612 345 678"],
              ["+44 20 7946 0958"], ["+358 40 1234567"]],
    "card": [["2223003122003222", "2223 0031 2200 3222"], ["3782 822463 10005", "378282246310005"]],
    "email": [["josé.garcia@example.com", "Jose\u0301.garcia@example.com"], ["иван@почта.example"], ["_ann@example.org"]],
}


def test_every_layout_of_contacts_is_replaced():
    for kind, owners in CONTACTS.items():
        for forms in owners:
            found = [list(surrogates.entities(f"Kontakt: {form}, danke")) for form in forms]
            assert [[(e[0], e[1], e[2]) for e in f] for f in found] == [[(9, 9 + len(form), kind)] for form in forms], forms
            assert len({f[0][3] for f in found}) == 1, forms
            made = surrogates.surrogate(b"k", kind, found[0][0][3])
            assert made != found[0][0][3]
            for form in forms:
                new = made if kind == "email" else surrogates._laid_out(form, made)
                assert [e[2:] for e in surrogates.entities(f"Kontakt: {new}, danke")] == [(kind, made)], (form, new)
    assert not list(surrogates.entities("Nr. 2223003122003223 von 2021, 12345678 Stück"))


def test_surrogate_collisions_are_drawn_again(spark, monkeypatch):
    """Twelve entities that first draw one of two stand-ins all end with their own."""
    plain = surrogates.surrogate
    monkeypatch.setattr(surrogates, "surrogate", lambda key, kind, e, draw=0: f"{len(e) % 2}" if draw == 0 else plain(key, kind, e, draw))
    known = spark.createDataFrame([("email", f"user{i}{'x' * i}@a.example") for i in range(12)], "kind string, entity string")
    draws = {r.entity: r.draw for r in surrogates._draws(known, b"k").collect()}
    assert len(draws) == 10 and set(draws.values()) == {1}
