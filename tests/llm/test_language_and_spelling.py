"""Fill-in-middle, spelling variants and language identification on rows made up here."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from opslens.llm import infill, languages, spelling

DOCS = "doc_id long, text string, lang string, n long, word string, form string, gram long, held_out string, output string"


def frame(spark, rows):
    """Documents with further columns whose names the jobs use themselves."""
    return spark.createDataFrame([(i, t, lang, 7, "w", "f", 1, "h", "o") for i, t, lang in rows], DOCS)


ODD_TEXTS = ["", None, "a", "ab", "é漢🙂", "<", "x <P> y", "a<S", "<M>", "P><S<M", "\0\n\0", "🙂" * 3000, "lorem ipsum " * 20_000]


def test_middles_move_and_come_back(spark):
    rows = [(i, t, None) for i, t in enumerate(ODD_TEXTS * 20)] + [(None, "no id", None), (3, "repeated id", None), (3, "repeated id", None)]
    moved = infill.fill_in_middle(frame(spark, rows))
    restored = infill.restore(moved.withColumn("kept", F.col("output")))
    forms = Counter()
    found = Counter()
    for r in restored.collect():
        text = r["text"]
        found[r["doc_id"], text] += 1
        forms[r["form"]] += 1
        assert r["n"] == len(text)
        h = [int(hashlib.sha256(f"1:{'' if r['doc_id'] is None else r['doc_id']}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            assert (r["form"], r["prefix_chars"], r["middle_chars"], r["kept"]) == ("plain", None, None, text)
            continue
        a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        assert (r["prefix_chars"], r["middle_chars"]) == (a, b - a)
        if h[3] % 100 < 20:
            assert (r["form"], r["kept"]) == ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            assert (r["form"], r["kept"]) == ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    assert found == Counter((i, t or "") for i, t, _ in rows)
    assert min(forms["plain"], forms["psm"], forms["spm"]) > 5
    assert infill.restore(infill.fill_in_middle(frame(spark, []))).count() == 0


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


@pytest.mark.parametrize("block", [3, 5_000])
def test_near_words_equal_a_comparison_of_all(spark, block):
    r = random.Random(5)
    words = {"".join(r.choice("abé") for _ in range(r.randrange(4, 9))) for _ in range(700)} | {"aaaa", "aaaaa", "aaaaaa", "abababab"}
    table = spark.createDataFrame([(w, i + 1) for i, w in enumerate(sorted(words))], "word string, n long")
    got = {(x["word"], x["near"]) for x in spelling.near_pairs(table, block).collect()}
    assert got == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_variants_point_to_their_common_form(spark):
    text = "Meridian " * 200 + "meridiam " * 20 + "merídiam " * 2 + "MERIDIANS " * 2 + "once lonesome short short ÀLONGWORD ÀLONGWORD àlongword "
    rows = [(1, text, None), (1, text, None), (None, None, None), (2, "", None), (3, "1 2 --", None)]
    got = {r["word"]: tuple(r)[1:] for r in spelling.group_variants(frame(spark, rows)).collect()}
    assert got == {
        "meridian": (None, "meridian", 400, 2, None),
        "meridiam": ("meridian", "meridian", 40, 2, 400),
        "merídiam": ("meridiam", "meridian", 4, 1, 40),
        "meridians": ("meridian", "meridian", 4, 1, 400),
        "lonesome": (None, "lonesome", 2, 0, None),
        "Àlongword": (None, "Àlongword", 4, 1, None),
        "àlongword": (None, "àlongword", 2, 1, None),
    }
    assert spelling.group_variants(frame(spark, [])).count() == 0
    with pytest.raises(ValueError):
        spelling.group_variants(frame(spark, []), min_length=3)


def made_up_text(lang: str, r: random.Random, n: int) -> str:
    """Words of an invented language, which differ from the others' in letters and endings."""
    parts = {"aa": ("ka", "lo", "ter", "ung"), "bb": ("mi", "lo", "que", "os"), "cc": ("жи", "ло", "тер", "ый")}[lang]
    return " ".join("".join(r.choice(parts) for _ in range(r.randrange(1, 4))) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    r = random.Random(3)
    rows = [(i, made_up_text(lang, r, r.randrange(5, 80)), lang) for i, lang in enumerate(("aa", "bb", "cc") * 60)]
    odd = [(500, None, "aa"), (501, "", "bb"), (502, "12 -- !", "cc"), (None, made_up_text("bb", r, 40), None), (503, made_up_text("cc", r, 40), None)]
    docs = frame(spark, rows + odd)
    got = {x["doc_id"]: x for x in languages.identify(docs, F.crc32(F.col("doc_id").cast("string")) % 3 == 1).collect()}
    right = [got[i]["lang_pred"] == lang for i, _, lang in rows if got[i]["held_out"]]
    assert len(right) > 30 and sum(right) >= 0.95 * len(right)
    assert {got[i]["lang_pred"] for i in (500, 501, 502)} == {"und"}
    assert (got[None]["lang_pred"], got[503]["lang_pred"]) == ("bb", "cc")
    assert all(0 <= x["score"] <= 1 for x in got.values())


def test_without_labels_every_text_is_undetermined(spark):
    got = languages.identify(frame(spark, [(1, "some words", None), (2, None, "en")]), F.lit(False)).collect()
    assert [x["lang_pred"] for x in got] == ["und", "und"]
    assert languages.identify(frame(spark, []), F.lit(False)).count() == 0


def test_long_texts_are_counted_part_by_part(monkeypatch):
    text = "Ein Äpfel--baum, 12 und  noch\n\nein Baum " * 9
    whole = languages.gram_counts(text)
    monkeypatch.setattr(languages, "PART", 7)
    parts = languages.gram_counts(text)
    assert [list(x) for x in whole] == [list(x) for x in parts]
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    want = Counter(f" {w} "[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) + 3 - n))
    del want[" "]
    code = lambda gram: sum(ord(c) << 21 * i for i, c in enumerate(reversed(gram)))
    assert dict(zip(*whole, strict=True)) == {code(g): n for g, n in want.items()}
