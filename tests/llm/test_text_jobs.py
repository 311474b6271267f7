"""Text jobs against brute force, the tokenizer libraries and exact round trips, on rows made up here."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from opslens.llm import (
    bpe, components, fertility, html_layout, kneser_ney, line_chunks, minhash, packing, simhash, token_counts, url_filter,
)

DOCS = "doc_id long, text string, lang string, row string, code string"
BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def words(seed: int, n: int) -> str:
    """Made-up prose of n words."""
    r = random.Random(seed)
    return " ".join("".join(r.choice(("ka", "lo", "mi", "ter", "un")) for _ in range(r.randrange(1, 4))) for _ in range(n))


ODD = [
    (1, words(1, 60)), (2, words(1, 60)), (3, words(1, 59) + " end."), (4, None), (5, ""), (6, " \n\t "), (7, words(7, 3000)),
    (8, "a<|endoftext|>b  \x85 \x1c c\n\n 漢字🙂 é́"), (8, "a<|endoftext|>b  \x85 \x1c c\n\n 漢字🙂 é́"), (None, words(9, 30)), (10, "Ab\0 cd."),
    (2**60 + 1, words(11, 8)),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None if i == 3 else "en", "r", "c") for i, t in ODD], DOCS)


def tokenizer(path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def rows(df, *keys):
    return sorted((tuple(r[k] for k in keys) for r in df.collect()), key=repr)


def test_bpe_ids_and_decoded_text_equal_the_library(docs):
    t, sha = tokenizer(BYTE_BPE), lambda x: hashlib.sha256(x.encode()).hexdigest()
    want = []
    for i, text in ODD:
        ids = t.encode(text or "", add_special_tokens=False).ids
        want.append((i, len(ids), sha(",".join(map(str, ids))), sha(t.decode(ids, skip_special_tokens=False))))
    assert rows(bpe.encode_and_decode(docs, BYTE_BPE), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted(want, key=repr)


def test_token_counts_equal_the_library(docs):
    t = tokenizer(BYTE_BPE)
    counted = [(i, len((x or "").encode()), len(t.encode(x or "", add_special_tokens=False).ids)) for i, x in ODD]
    got = token_counts.token_counts(docs, BYTE_BPE, frequent=20)
    assert rows(got, "doc_id", "n_bytes", "n_tokens", "over_limit") == sorted(((*c, c[2] > 1024) for c in counted), key=repr)


def test_words_shared_by_chunks_give_the_same_ids():
    from opslens.llm.chunks import WordEncoder

    vocabulary = open(WORD_BPE, encoding="utf-8").read()
    texts = [t or "" for _, t in ODD] + ["Kalo, kalo. KALO...\nkalo\tKalo.,. ÄPFEL, Äpfel. İstanbul. <|ENDOFTEXT|>Word. a<|endoftext|>.", "x.y, 3. ,. it's. ΣΑΣ."]
    encoder = WordEncoder(vocabulary, list, most=50)
    assert encoder.bare
    for text, chunks in zip(texts, encoder.encode(texts), strict=True):
        assert [i for ids in chunks for i in ids] == tokenizer(WORD_BPE).encode(text, add_special_tokens=False).ids


def test_windows_end_inside_a_sentence_only_if_it_exceeds_them():
    enders = np.array([False, True])
    r = random.Random(6)
    tokens = np.array([int(r.random() < 0.02) for _ in range(6000)] + [0] * 700 + [1] * 5)
    ends, penalties = packing._candidates(tokens, np.array([3000, 6000, 6705]), enders, 256)
    natural = {3000, 6000, 6705, *(np.flatnonzero(tokens) + 1).tolist()}
    inside = sorted(set(ends.tolist()) - natural)
    assert inside and all(penalties[ends.tolist().index(x)] == packing.BREAK_COST for x in inside)
    for x in inside:
        assert min(n for n in natural if n > x) - max(n for n in natural | {0} if n < x) > 256
    assert np.diff(ends, prepend=0).max() <= 256 and np.diff(ends).min() > 0


@pytest.mark.parametrize("window", [64, 4096])
def test_packing_places_every_token_once(docs, window):
    t, end = tokenizer(WORD_BPE), 2
    pieces = packing.pack(docs.coalesce(1).where("doc_id is not null and doc_id != 8"), WORD_BPE, end, window).collect()
    placed, windows = defaultdict(list), defaultdict(list)
    for p in pieces:
        placed[p["doc_id"]].append(p)
        windows[p["sequence_id"]].append((p["offset"], p["length"]))
    for doc, text in ODD:
        if doc in (None, 8):
            continue
        ids, at = np.array([*t.encode(text or "", add_special_tokens=False).ids, end], "<u4"), 0
        for p in sorted(placed[doc], key=lambda p: p["start"]):
            assert p["start"] == at and p["doc_tokens"] == len(ids)
            assert p["ids_crc32"] == zlib.crc32(ids[at : at + p["length"]].tobytes())
            at += p["length"]
        assert at == len(ids)
    for spans in windows.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= window


def test_cuts_cost_no_more_than_any_other_choice():
    r = random.Random(5)
    for _ in range(30):
        ends = np.cumsum([r.randrange(1, 5) for _ in range(12)])
        penalties = np.array([r.randrange(0, 9) for _ in ends])
        cost = {0: 0.0}
        for i, end in enumerate(ends.tolist()):
            options = []
            for start, before in cost.items():
                if 0 < (size := end - start) <= 8:
                    options.append(before + (0 if size & (size - 1) == 0 else 8 - size) + penalties[i] + packing.WINDOW_COST)
            cost[end] = min(options)
        cuts, total, start = packing.choose_cuts(ends, penalties, 8), 0.0, 0
        for cut in cuts:
            size = cut - start
            total += (0 if size & (size - 1) == 0 else 8 - size) + penalties[ends.tolist().index(cut)] + packing.WINDOW_COST
            start = cut
        assert total == cost[int(ends[-1])]


def test_repeated_passages_stay_in_the_first_document(spark):
    passage = "\n".join(words(k, 9) for k in range(12))
    paragraph = words(99, 60)
    made = [
        (1, f"{words(21, 5)}\n{passage}\n{words(22, 5)}"), (2, f"{words(23, 5)}\n{words(24, 6)}\n{passage}\n{words(25, 5)}"),
        (3, f"{words(26, 7)}\n{paragraph}"), (4, f"{paragraph}\n{words(27, 7)}"), (5, None), (6, "one\ntwo"), (None, passage),
    ]
    got = {r["doc_id"]: r for r in line_chunks.remove_repeated_chunks(spark.createDataFrame([(i, t, "en", "r", "c") for i, t in made], DOCS)).collect()}
    before = dict(made)
    assert all(got[i]["text"] == before[i] for i in (1, 3, 5, 6, None))
    assert got[4]["text"] == words(27, 7)
    assert len(got[2]["text"]) < len(before[2]) - len(passage) / 2
    assert got[2]["text"].startswith(words(23, 5)) and got[2]["text"].endswith(words(25, 5))
    assert got[1]["row"] == "r"


def test_simhash_groups_equal_brute_force(spark):
    r, made = random.Random(3), []
    for k in range(40):
        base = words(k, 200).split()
        for _ in range(4):
            copy = list(base)
            for _ in range(r.randrange(0, 3)):
                copy[r.randrange(200)] = "changed"
            made.append((len(made), " ".join(copy)))
    made += [(500, ""), (501, None), (502, "Short one"), (503, "short  ONE")]

    def code(text):
        w = (text or "").lower().split()
        shingles = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    codes = {i: code(t) for i, t in made}
    group = {i: i for i in codes}
    for i in codes:
        for j in codes:
            if (codes[i] ^ codes[j]).bit_count() <= 3 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    for dense in (64, 2):
        df = spark.createDataFrame([(i, t, "en", "r", "c") for i, t in made], DOCS)
        got = simhash.near_duplicate_groups(df).collect()
        assert {x["doc_id"]: (x["code"] % 2**64, x["component_id"]) for x in got} == {i: (codes[i], group[i]) for i in codes}
        linked = simhash.links(df.sparkSession.createDataFrame([(c - 2**64 if c >> 63 else c,) for c in codes.values()], "code long"), 3, dense)
        assert all(((x["src"] ^ x["dst"]) % 2**64).bit_count() <= 3 for x in linked.collect())
    assert simhash.near_duplicate_groups(df.limit(0)).count() == 0


def test_a_long_path_takes_few_rounds(spark, monkeypatch):
    labels, store = [], components.stored
    monkeypatch.setattr(components, "stored", lambda df, label: labels.append(label) or store(df, label))
    links = [(k, k + 1) for k in range(1000)] + [(2000, 2001), (2002, 2001), (3000, 3000)]
    found = defaultdict(set)
    for row in components.components(spark.createDataFrame(links, "src long, dst long")).collect():
        found[row["root"]].add(row["node"])
    assert sorted(map(sorted, found.values())) == [list(range(1001)), [2000, 2001, 2002]]
    assert labels.count("parents") < 25


def test_the_next_document_is_found_however_ids_are_spread(spark):
    ids = [*range(300), *range(10**9, 10**9 + 50), 2**62, -(2**62), 7, 7]
    df = spark.createDataFrame([(i, f"t{k}") for k, i in enumerate(ids)] + [(None, f"n{k}") for k in range(40)], "doc_id long, text string")
    ranges = df.where("doc_id is not null").select(minhash._range_of(F.col("doc_id"), [-5, 10, 299, 10**9]).alias("r")).groupBy("r").count()
    assert dict(map(tuple, ranges.collect())) == {0: 1, 1: 13, 2: 289, 3: 1, 4: 50}
    ordered = sorted((i, f"t{k}") for k, i in enumerate(ids))
    want = {text: ordered[(k + 1) % len(ordered)][1] for k, (_, text) in enumerate(ordered)}
    for group_rows in (5, 4000):
        got = minhash.with_next(df, {}, group_rows).collect()
        assert len(got) == len(ids) + 40
        assert {r["text"]: r["next_text"] for r in got if r["doc_id"] is not None} == want


def test_fingerprint_likeness_follows_shared_shingles(spark):
    made = [(i, words(i, 800)) for i in range(12)] + [(12, ""), (13, None)]
    df = spark.createDataFrame([(i, t, "en", "r", "c") for i, t in made], DOCS)
    got = {r["doc_id"]: r for r in minhash.compare_with_edits(df).collect()}
    shingles = lambda t: {tuple(t.split()[i : i + 5]) for i in range(max(1, len(t.split()) - 4))}
    off = []
    for k, (doc, text) in enumerate(made):
        text, following = text or "", made[(k + 1) % len(made)][1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert got[doc]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        if text:
            a, b = shingles(text), shingles(edited)
            off.append(abs(len(a & b) / len(a | b) - got[doc]["near_edited"]))
    assert np.mean(off) < 0.06 and got[12]["near_next"] == 1.0 and got[12]["fingerprint"] == got[13]["fingerprint"]


def test_pages_are_laid_out_as_read():
    page = """<head><title>no</title></head><h1>Head  line</h1>text <b>bold<p>para &amp; one<br>two</b> more
    <ul><li>a<li>b<ol start=3><li>x<li>y</ol></ul><table><tr><th>Name<th>Age<tr><td>Bob<td>3<tr><td rowspan=2>A<td>1<tr><td>2</table>
    <div hidden>no</div><p style="color:red; display:none">no</p><script>"</p>no"</script><pre>\n a  b\n   c</pre>a < b<!-- no -->"""
    assert html_layout.visible_text(page).split("\n") == [
        "Head line", "", "text bold", "", "para & one", "two more", "", "- a", "- b", "  3. x", "  4. y", "",
        "Name  Age", "Bob   3", "A     1", "      2", "", " a  b", "   c", "", "a < b",
    ]
    assert html_layout.visible_text(None) == html_layout.visible_text("<p>") == ""
    assert html_layout.visible_text("<div>" * 3000 + "deep" + "<a href='" * 500) == "deep"


def test_open_heads_formulas_and_drawings_keep_their_text():
    text = html_layout.visible_text
    assert text("<html><head><title>no</title><meta charset=utf-8>\n<style>no</style><p>one<p>two") == "one\n\ntwo"
    assert text("<head><title>no</title> plain <b>text</b>") == "plain text"
    assert text("<head><noscript><img>no</noscript></head>yes") == "yes"
    assert text("if <math><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac><annotation>no</annotation></math>") == "if x= 1 2"
    drawing = "<svg><title>no</title><defs/><g>no<path d='M0'/><text x=1>Sales</text><text>2020</text></g><defs><text>no</text></defs></svg>"
    assert text(f"see{drawing}here") == "see Sales 2020 here"
    assert text("a<svg><path/></svg>b <svg><foreignObject><p>c</p></foreignObject></svg><svg><script/><path><div>d</div><svg><div>e") == "ab\n\nc\n\nd\ne"


def test_url_verdicts_equal_plain_rules(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/de/", "block")]
    hosts = ["a.example.org", "example.org", "notexample.org", "x.com", "bad.net", "sub.bad.net", "notbad.net", "EXAMPLE.org"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/es/1", "/de/", "/de?x", "?/es/", "#a", "/es")] + [None, "", "no scheme/x"]
    urls += [f"https://h{k}.net/p" for k in range(3000)]
    blocked = {"bad.net"} | {f"h{k}.net" for k in range(0, 3000, 7)}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit(1))
    got = url_filter.judge_urls(pages, rules, spark.createDataFrame([(h,) for h in blocked], "host string"))
    for r in got.collect():
        url = urls[r["page_id"]] or ""
        rest = url.partition("://")[2].partition("#")[0].partition("?")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = [x for x in rules if ("." + host).endswith("." + x[0]) and path.startswith(x[1])] if host else []
        best = max(fits, key=lambda x: len(x[0] + x[1]), default=None)
        listed = any(host == b or host.endswith("." + b) for b in ({"bad.net"} | ({host} & blocked)))
        want = (best[0] + best[1], best[2]) if best else (None, "block" if listed else "allow")
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, *want), url


def test_quality_counts_and_verdicts(spark):
    junk = " ".join(hashlib.sha256(str(k).encode()).hexdigest() for k in range(60))
    made = [(k, words(k, 200)) for k in range(40)] + [(50, junk), (51, "too short"), (52, None), (53, (words(1, 9) + "\n") * 9)]
    df = spark.createDataFrame([(i, t, "en", "r", "c") for i, t in made], DOCS)
    got = {r["doc_id"]: r for r in fertility.judge(df, PIECES).collect()}
    for doc, text in made:
        w = (text or "").split()
        runs = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        repeated = {i + k for i in range(len(w) - 7) if runs[tuple(w[i : i + 8])] > 1 for k in range(8)}
        assert (got[doc]["n_words"], got[doc]["n_repeat_words"], got[doc]["word_chars"]) == (len(w), len(repeated), sum(map(len, w)))
        assert got[doc]["kept"] == (doc < 50)
    assert got[53]["n_dup_lines"] == 8
    kept = fertility.keep_good(df, PIECES)
    assert kept.columns == df.columns and kept.count() == 40


def test_clean_texts_are_kept_whatever_their_length(spark):
    made = [(k, words(k, 200)) for k in range(40)] + [(50, words(50, 20_000)), (51, words(51, 200_000))]
    df = spark.createDataFrame([(i, t, "en", "r", "c") for i, t in made], DOCS)
    assert fertility.judge(df, PIECES).where("kept").count() == len(made)


def test_short_texts_full_of_symbols_are_rejected(spark):
    common = """a about after all and any as at be been but by can come day do down each find first for from get go good
    great had has have he her him his how if in into is it know like little long look made make man many may me more most
    my new no not now of old on one only or other our out over people see she so some than that the their them then there
    they this time to two up us use very was water way we were what when where which who will with word work would you"""

    def text(seed, after=("",)):  # made-up prose, and debris with a symbol run after every other word
        r = random.Random(seed)
        return " ".join(r.choice(common.split()) + r.choice(after) for _ in range(60 + seed % 200))

    made = [(k, text(k)) for k in range(400)] + [(1000 + k, text(k, ("", "----"))) for k in range(10)]
    df = spark.createDataFrame([(i, t, "en", "r", "c") for i, t in made], DOCS)
    kept = [r["doc_id"] for r in fertility.judge(df, PIECES).where("kept").collect()]
    assert max(kept) < 1000 and len(kept) >= 396


def test_language_model_is_a_distribution_and_beats_word_counts(spark):
    text = lambda k: " ".join(f"w{(k * 7 + j * j) % 11} then{(k * 7 + j * j) % 11}" for j in range(50))
    made = [(k, text(k)) for k in range(60)] + [(60, None), (61, ""), (61, "Unseen WORDS then1")]
    df = spark.createDataFrame([(i, t, "en", "r", "c") for i, t in made], DOCS)
    got = kneser_ney.score_texts(df, F.col("doc_id") % 5 == 1).collect()
    counts = Counter(w for i, t in made if i % 5 != 1 for w in [*(t or "").lower().split(), None])
    total, different = sum(counts.values()), len(counts)
    for r in got:
        assert r["train_tokens"] == total and r["held_out"] == (r["doc_id"] % 5 == 1)
        if r["doc_id"] < 61:
            tokens = [*(made[r["doc_id"]][1] or "").lower().split(), None]
            base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (different + 1))) for w in tokens)
            assert (r["n_tokens"], r["n_known"]) == (len(tokens), sum(counts[w] > 0 for w in tokens))
            assert r["base_score"] == pytest.approx(base)
    held = [r for r in got if r["held_out"] and r["doc_id"] < 60]
    assert sum(r["score"] for r in held) > 0.8 * sum(r["base_score"] for r in held)

    scorer = kneser_ney.Scorer(kneser_ney.train(df.select(F.coalesce("text", F.lit("")).alias("text"))))
    seen = sorted({w for _, t in made for w in (t or "").lower().split()})
    one = lambda t: scorer.score([t])[0][3]

    assert all(one(w) < 0 for w in seen)


def test_pairs_beyond_32_bits_keep_their_counts(tmp_path):
    keys, firsts = np.array([5, 9], np.uint64), np.array([1, 2], np.uint64)
    packed = [kneser_ney.pack(keys, firsts, np.array([3_000_000_000, 7], np.uint32))] * 2
    kneser_ney.merge_pairs(pa.table({"part": pa.array([0, 0], pa.int32()), "packed": packed}), str(tmp_path), 1)
    scorer = kneser_ney.Scorer(kneser_ney.Model(str(tmp_path), 1, kneser_ney.Totals()))
    assert scorer.pair_counts(np.array([4, 5, 9], np.uint64)).tolist() == [0, 6_000_000_000, 14]


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    for result in (
        bpe.encode_and_decode(none, BYTE_BPE), token_counts.token_counts(none, BYTE_BPE), packing.pack(none, WORD_BPE),
        line_chunks.remove_repeated_chunks(none), minhash.compare_with_edits(none), fertility.judge(none, PIECES),
        kneser_ney.score_texts(none, F.lit(False)), html_layout.extract_text(none, "doc_id", "text"),
        url_filter.judge_urls(none, [("org", "/", "allow")], None, "doc_id", "text"),
    ):
        assert result.count() == 0
