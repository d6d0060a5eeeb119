"""Fill-in-middle texts, vector codes and licence notices against plain Python."""

import hashlib
import re

import numpy as np
import pytest

from panelwise.llm import fill_middle, licenses, queries, vector_codes

TEXTS = [None, "", "a", "ab", "a <P> b", "<", "<P", "S><M", "é😀 ñ\n\n" * 40, "word " * 60_000, "word " * 60_000, "same", "same"]
ROW = "doc_id long, text string, form string, words string, output string"


def cut_text(doc_id, text):
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    n = len(text)
    low, high = sorted((a % (n + 1), b % (n + 1)))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 90:
        return "plain", None, None, text
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if d % 100 < 20:
        return "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_restored(spark):
    rows = [(i, t, "x", "x", "x") for i, t in enumerate(TEXTS * 12)] + [(0, None, "x", "x", "x")]
    docs = spark.createDataFrame(rows, ROW)
    found = fill_middle.restore(fill_middle.fill_in_middle(docs)).collect()
    assert len(found) == len(rows)
    forms = set()
    for row in found:
        text = TEXTS[row["doc_id"] % len(TEXTS)] or ""
        form, prefix, middle, output = cut_text(row["doc_id"], text)
        assert (row["n"], row["form"], row["prefix_chars"], row["middle_chars"]) == (len(text), form, prefix, middle)
        assert (row["output"], row["restored"]) == (output, text)
        assert row["output_sha256"] == hashlib.sha256(output.encode()).hexdigest()
        forms.add(form)
    assert forms == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(docs.where("false")).count() == 0


def test_pieces_cut_across_buffers():
    table = fill_middle.PieceTable((("abcdef", 1, 4), ("xyz", 0, 3))).cut(0, 2, 2, 5, 6)
    assert [b[s:e] for b, s, e in table.pieces] == ["", "bc", "", "d", "xy", "z", ""]
    assert table.sha256() == hashlib.sha256(b"bcdxyz").hexdigest()


def plain_codes(vectors, parts, entries, rounds):
    """The same rules with every distance worked out anew."""
    kept = [(i, np.floor(np.float32(v).astype("f8") * 1024).astype("i8").reshape(parts, -1)) for i, v, _ in vectors]
    start = {}
    for i, v in sorted(kept, key=lambda r: r[0]):
        start.setdefault(i, v)
    books = np.stack([v for _, v in sorted(start.items())][:entries], axis=1)
    for turn in range(rounds + 1):
        away = np.stack([((v[:, None] - books) ** 2).sum(axis=2) for _, v in kept])
        codes = away.argmin(axis=2)
        for k in range(parts if turn < rounds else 0):
            for e in range(books.shape[1]):
                own = [v[k] for (_, v), c in zip(kept, codes, strict=True) if c[k] == e]
                if own:
                    books[k, e] = np.sum(own, axis=0) // len(own)
    return codes, away.min(axis=2), books


def test_codes_equal_full_scans(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((30, 8)) / 4
    vectors = [(i, (base[i % 30] + 0.1 * rng.standard_normal(8)).tolist(), [None, 1, 2][i % 3]) for i in range(600)]
    vectors += [(700 + i, vectors[0][1], 1) for i in range(50)] + [vectors[3], vectors[3]]
    odd = [(900, None, 1), (901, [None] * 8, 1), (902, [float("nan")] * 8, 1), (903, [], 1)]
    rows = spark.createDataFrame([(*v, "x") for v in [*vectors, *odd, (904, [1.0, 2.0], None)]],
                                 "vec_id long, embedding array<float>, label int, codes string").repartition(5)
    found = vector_codes.compress(rows, entries=40)
    codes, away, books = plain_codes(vectors, 4, 40, 4)
    assert (found.codebooks == books).all()
    expected = sorted((v[0], bytes(c.astype("u1")), d.tolist()) for v, c, d in zip(vectors, codes, away, strict=True))
    got = found.rows.collect()
    assert sorted((r["vec_id"], bytes(r["codes"]), r["distances"]) for r in got if r["vec_id"] != 904) == expected
    assert [r["codes"] for r in got if r["vec_id"] == 904] == [None]
    assert vector_codes.compress(rows.where("false")).rows.count() == 0


def test_only_moved_entries_are_compared(monkeypatch):
    rng = np.random.default_rng(1)
    parts, entries = rng.integers(-9, 9, (500, 3)).astype("f8"), rng.integers(-9, 9, (60, 3)).astype("f8")
    codes, away = vector_codes.nearest_entries(parts, entries)
    moved = np.zeros(60, bool)
    moved[[4, 30, 59]] = True
    after = entries.copy()
    after[moved] = entries[[30, 8, 4]]
    expected, sizes, scan = vector_codes.nearest_entries(parts, after), [], vector_codes.nearest_entries
    monkeypatch.setattr(vector_codes, "nearest_entries", lambda p, e: sizes.append((len(p), len(e))) or scan(p, e))
    found = vector_codes.reassign(parts, after, moved, codes, away)
    assert all((a == b).all() for a, b in zip(found, expected, strict=True))
    lost = int(moved[codes].sum())
    assert sizes == [(lost, 60), (500 - lost, 3)]


def plain_places(text, phrases):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(at, label) for phrase, label in phrases for at in range(len(words))
              if words[at:at + len(phrase.split())] == phrase.split()]
    return len(words), places


def test_licence_phrases_stand_in_a_row(spark):
    rng = np.random.default_rng(8)
    phrases = [(t.words, t.label) for t in licenses.PHRASES]
    pieces = [p for p, _ in phrases] + ["GNU", "general", "License", "mit", "by", "cc", "Apache-License", "é", "Kelvin", "x", ",", "\n"]
    texts = [" ".join(rng.choice(pieces, int(n))) for n in rng.integers(0, 200, 150)]
    texts += [None, "", "mit license " * 40_000, texts[0], "a " * 63 + "gnu general public license"]
    rows = [(i, t, "x", "x", "x") for i, t in enumerate(texts)] + [(0, texts[0], "x", "x", "x")]
    found = queries.license_rows(spark.createDataFrame(rows, ROW)).collect()
    assert len(found) == len(rows)
    for row in found:
        n, places = plain_places(texts[row["doc_id"]], phrases)
        at = [a for a, _ in places]
        assert (row["n_words"], row["n_base"]) == (n, len(places))
        assert (row["first_word"], row["last_word"]) == ((min(at), max(at)) if at else (None, None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(row["base_labels"].split(",")) <= set(row["labels"].split(",")) | {""}
        assert 0 <= row["score"] <= 1


@pytest.mark.parametrize("step", [5, 64])
def test_notices_with_enough_words_are_found(spark, step):
    notice = licenses.Template("own", "one two three four five six seven eight nine ten")
    texts = ["x " * 70 + "ten one TWO, three: four five six seven y", "one two three four five six seven",
             "y " * 64 + notice.words + " " + notice.words, None, "ten " * 30]
    rows = spark.createDataFrame([(i, t, "x", "x", "x") for i, t in enumerate(texts)], ROW)
    found = {r["doc_id"]: [f["share"] for f in r["found"]] for r in licenses.find_licenses(rows, [notice], step=step).collect()}
    assert {i: max(s, default=0) for i, s in found.items()} == {0: 0.8, 1: 0, 2: 1.0, 3: 0, 4: 0}
    assert licenses.find_licenses(rows.where("false")).count() == 0
