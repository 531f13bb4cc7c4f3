"""Exact operators against brute force, on small made-up texts with nulls, repeats and odd columns."""

import hashlib
import os
import random
import re

import numpy as np
import pandas as pd
import pytest
import zstandard

from caseflow.llm import bpe, decontamination, fingerprints, near_dedup, pii, substring_dedup, warc

SCHEMA = "doc_id long, text string, block string, id string, slot int"  # names that the operators use inside


def frame(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "b", "i", 1) for i, t in zip(ids, texts)], SCHEMA).coalesce(2)


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


def test_token_ids_equal_the_library(spark):
    import tiktoken

    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    library = tiktoken.Encoding("t", pat_str=bpe.PATTERN, mergeable_ranks=bpe._tokens(ranks), special_tokens={})
    texts = [None, "", "a", "It's  two\n\n lines <|endoftext|>", "naïve 東京 \U0001f600 1234", "x" * 5000, "It's", "It's", " \t "]
    ids = [0, 1, None, 3, 4, 5, 6, 6, 8]
    found = bpe.decode(bpe.encode(frame(spark, texts, ids), ranks), ranks).collect()
    want = sorted((str(i), library.encode_ordinary(t or ""), (t or "").encode()) for i, t in zip(ids, texts))
    assert sorted((str(r["doc_id"]), r["ids"], bytes(r["decoded"])) for r in found) == want
    assert bpe.encode(frame(spark, texts).limit(0), ranks).count() == 0


def without_seen_windows(rows):
    """What is left of each text, by a set of all 100-byte strings seen so far."""
    seen, out = set(), []
    for doc_id, text in rows:
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - 99):
            window = data[k:k + 100]
            if window in seen:
                gone.update(range(k, k + 100))
            seen.add(window)
        out.append((doc_id, len(data), len(gone), sum(k - 1 not in gone for k in gone),
                    bytes(c for k, c in enumerate(data) if k not in gone)))
    return out


def test_repeated_substrings(spark):
    rng = random.Random(5)
    passage, other = prose(rng, 40), prose(rng, 30)
    texts = [None, "", passage[:99], "ab" * 300, passage, f"{prose(rng, 20)} {passage[7:180]}é{other}", other + passage,
             *(f"{prose(rng, 15)} {passage} {other[5:]}" for _ in range(12)), "x" * 100, "x" * 101]
    found = substring_dedup.without_repeats(frame(spark, texts)).collect()
    assert sorted((*r[:4], bytes(r[4])) for r in found) == sorted(without_seen_windows(enumerate(texts)))
    assert substring_dedup.without_repeats(frame(spark, texts).limit(0)).count() == 0


def test_repeated_substrings_around_very_common_anchors(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "COMMON", 2)
    rng = random.Random(8)
    passage = prose(rng, 60)
    texts = [f"{prose(rng, 5)} {passage[k:250 + k]} {prose(rng, 5)}" for k in range(40)] + ["-" * 400, passage]
    found = substring_dedup.without_repeats(frame(spark, texts)).collect()
    assert sorted((*r[:4], bytes(r[4])) for r in found) == sorted(without_seen_windows(enumerate(texts)))


def test_text_inside_copies_is_not_sent_for_comparison():
    rng = random.Random(9)
    passage = prose(rng, 3000).encode()
    texts = [prose(rng, 20).encode() + passage + prose(rng, 20).encode() for _ in range(4)]
    blocks = pd.DataFrame({"block": range(4), "ids": [[k] for k in range(4)], "lengths": [[len(t)] for t in texts],
                           "data": [zstandard.compress(t) for t in texts]})
    listed = pd.concat(substring_dedup._listed(1)(iter([blocks])))
    fates = substring_dedup._sorted_out(substring_dedup.COMMON)(listed)
    sent = [substring_dedup._surroundings(1)(blocks[k: k + 1], fates[fates["block"] == k]) for k in range(4)]
    assert sum(len(d) for d in pd.concat(sent)["data"]) < len(passage) / 4


def test_suffixes_that_part_late(monkeypatch):
    rng = np.random.default_rng(6)
    texts = rng.integers(0, 2, 4000, np.uint8)
    texts[1000:1150] = texts[:150]
    texts[2000:2099] = texts[:99]
    starts = np.arange(3900)
    first = {}
    want = [first.setdefault(texts[s:s + 100].tobytes(), s) for s in starts]
    assert substring_dedup.first_places(texts, starts, starts.copy()).tolist() == want


def test_near_duplicates(spark):
    rng = random.Random(7)
    base, words = prose(rng, 300), None
    words = base.split()
    near = " ".join([*words[:100], "other", *words[101:]])
    far = " ".join(w if k % 4 else "changed" for k, w in enumerate(words))
    texts = [base, near, far, base, None, "", "one two", "one two", prose(rng, 300)]
    docs = frame(spark, texts, [0, 1, 2, 3, 4, 5, 6, 6, None])
    classes = {(r["doc_id"], r["class_id"], r["class_size"]) for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert classes == {(0, 0, 3), (1, 0, 3), (3, 0, 3), (2, 2, 1), (4, 4, 2), (5, 4, 2), (6, 6, 2), (None, None, 1)}
    kept = near_dedup.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["0", "2", "4", "6", "None"]
    assert near_dedup.near_duplicate_classes(docs.limit(0)).count() == 0


def test_texts_unlike_their_pivots_still_meet(spark):
    rng = random.Random(11)
    texts = []
    for _ in range(4):
        base = prose(rng, 120).split()
        for _ in range(50):
            own = list(base)
            for k in rng.sample(range(120), 2):
                own[k] = prose(rng, 1) + "x"
            texts.append(" ".join(own))
    sequences = [near_dedup.shingles(t).astype("<u4") for t in texts]
    want = list(range(len(texts)))
    for k, a in enumerate(sequences):
        for other in range(k):
            if want[k] != want[other] and near_dedup.similarity(a, sequences[other]):
                low, high = sorted((want[k], want[other]))
                want = [low if w == high else w for w in want]
    found = near_dedup.near_duplicate_classes(frame(spark, texts)).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == dict(enumerate(want))


@pytest.mark.parametrize("words", [8, 9, 10, 14, 23, 24, 28])
def test_short_texts_with_one_word_more_share_a_sketch(words):
    rng = random.Random(words)
    for _ in range(200):
        text = near_dedup.shingles(prose(rng, words + 1))
        assert near_dedup.similarity(text, text[1:]) and near_dedup.similarity(text, text[:-1])
        assert all(np.isin(near_dedup.sketches(text), near_dedup.sketches(part)).any() for part in (text[1:], text[:-1]))


def test_bitmaps_never_rule_out_a_similar_text():
    rng = np.random.default_rng(12)
    for size in (4, 30, 300, 3000):
        a = rng.integers(0, size, size).astype(np.uint32)
        texts = [np.delete(a, rng.integers(0, size, rng.integers(0, size // 4 + 1))) for _ in range(20)]
        bits, sizes = np.array([near_dedup.bitmap(t) for t in texts]), np.array([len(t) for t in texts])
        near = near_dedup.may_be_alike(bits, bits, sizes, sizes, 0.8)
        assert all(near[i, k] for i, x in enumerate(texts) for k, y in enumerate(texts) if near_dedup.similarity(x, y))


def test_alignment_needs_order():
    a = np.arange(200, dtype=np.uint32)
    assert near_dedup.similarity(a, a) == 1
    assert near_dedup.similarity(a, np.delete(a, range(50, 60))) == pytest.approx(190 / 200)
    assert near_dedup.similarity(a, np.roll(a, 100)) == 0


def test_fingerprints_of_edited_texts(spark):
    rng = random.Random(8)
    texts = [None, "", "é", *(prose(rng, rng.randint(1, 300)) for _ in range(30)), "same text", "same text"]
    ids = [3, None, 40, *range(100, 130), 7, 7]
    rows = sorted(zip(ids, texts), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    want = []
    for (i, t), (_, n) in zip(rows, rows[1:] + rows[:1]):
        t, n = t or "", n or ""
        edited = t[:len(t) - len(t) // 2] + n[:len(t) // 2]
        want.append((str(i), len(t), hashlib.sha256(edited.encode()).hexdigest(), fingerprints.written(fingerprints.sketch(t))))
    found = fingerprints.compared_with_edits(frame(spark, texts, ids)).collect()
    assert sorted((str(r["doc_id"]), r["n_chars"], r["edited_sha256"], r["fingerprint"]) for r in found) == sorted(want)
    long, part = fingerprints.sketch(texts[5] * 40 + prose(rng, 9000)), fingerprints.sketch(texts[5])
    assert fingerprints.containment(part, long) > 0.9
    assert fingerprints.compared_with_edits(frame(spark, texts).limit(0)).count() == 0


def test_plain_identifiers_equal_the_patterns():
    rng = random.Random(9)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(3000):
        t = "".join(rng.choice("a1.@- +25") for _ in range(rng.randint(0, 30)))
        spans = pii.plain_spans(t)
        assert spans["email"] == [m.span() for m in email.finditer(t)]
        assert spans["ip"] == [m.span() for m in ip.finditer(t) if all(int(p) <= 255 for p in m[0].split("."))]


@pytest.mark.parametrize("text, spans, masked", [  # made-up identifiers in disguise
    ("ask jo (at) web (dot) org now", "email:4:25", "ask [EMAIL] now"),
    ("jo at web dot org", "email:0:17", "[EMAIL]"), ("ask john at example.com", "email:4:23", "ask [EMAIL]"), ("jο@ехample.com", "email:0:14", "[EMAIL]"),
    ("call plus one five five five one two three four five six seven ok", "phone:5:62", "call [PHONE] ok"),
    ("host one nine two dot one six eight dot one dot one up", "ip:5:51", "host [IP] up"),
    ("call +49 170 five five five one two three now", "phone:5:41", "call [PHONE] now"),
    ("card 4111 1111 1111 one one one one, thanks", "card:5:35", "card [CARD], thanks"),
    ("４１１１ 1111 1111 1111", "card:0:19", "[CARD]"), ("we met at noon on the dot", "", "we met at noon on the dot"),
    ("starts at 9.30 pm", "", "starts at 9.30 pm"), ("born at 3.5 kg", "", "born at 3.5 kg"),
    ("Read more at nytimes.com", "", "Read more at nytimes.com"), ("contact us at nytimes.com", "", "contact us at nytimes.com"),
    ("look at this point in time", "", "look at this point in time"), ("look at this dot in blue", "", "look at this dot in blue"),
    ("e-mail: jo at web.org", "email:8:21", "e-mail: [EMAIL]"), ("jo at mail dot web dot org", "email:0:26", "[EMAIL]"),
    (None, "", None), ("", "", ""),
])
def test_disguised_identifiers(text, spans, masked):
    assert pii.find(text) == ("", spans) and pii.masked(text) == masked


def test_cards_and_phones_equal_the_patterns():
    rng = random.Random(15)
    card, phone = re.compile(r"[0-9]([\x20-]?[0-9])+"), re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

    def luhn(digits):
        doubled = [sum(divmod(2 * int(d), 10)) if k % 2 else int(d) for k, d in enumerate(digits[::-1])]
        return sum(doubled) % 10 == 0

    cards = phones = 0
    for _ in range(5000):  # made-up numbers
        t = "".join(rng.choice("0123456789" * 3 + " -+(.x") for _ in range(rng.randint(8, 60)))
        spans, digits = pii.plain_spans(t), lambda m: re.sub("[^0-9]", "", m[0])
        assert spans["card"] == [m.span() for m in card.finditer(t) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
        assert spans["phone"] == [m.span() for m in phone.finditer(t) if 9 <= len(digits(m)) <= 15]
        cards, phones = cards + len(spans["card"]), phones + len(spans["phone"])
    assert cards > 50 and phones > 50


def test_merged_fingerprints_equal_those_of_all_texts():
    rng = random.Random(16)
    limit, shares = fingerprints.LIMIT, []
    for _ in range(300):
        texts = [prose(rng, rng.randint(1, 12)) for _ in range(3)]
        parts = [fingerprints.sketch(t) for t in texts]
        kept = np.unique(np.concatenate([p[p < limit] for p in parts]))
        merged = fingerprints.merged(parts)
        assert merged.tolist() == (kept.tolist() or [min(p[0] for p in parts)])
        whole = fingerprints.sketch(" ".join(texts))
        if len(texts[0]) >= fingerprints.SHINGLE:  # a contained text is wholly contained, or too short to tell
            shares.append(fingerprints.containment(parts[0], whole))
    assert set(np.array(shares)[~np.isnan(shares)]) == {1.0}


def test_shortcut_changes_no_result(monkeypatch):
    rng = random.Random(13)
    words = "jo web.org a-b.de at AT arroba chez dot punkt (at) [dot] . , one seven 5 41 plus +49".split()
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 14))) for _ in range(5000)]  # made-up identifiers
    short = [pii.find(t) for t in texts]
    for hint in [name for name in vars(pii) if name.startswith("HINT_")]:
        monkeypatch.setattr(pii, hint, re.compile(""))
    assert [pii.find(t) for t in texts] == short


def test_benchmark_leaks(spark):
    rng = random.Random(10)
    items = [prose(rng, 30) for _ in range(20)]
    edited = items[3][:40] + "Z" + items[3][41:90] + items[3][91:]
    texts = [None, "", prose(rng, 200), f"{prose(rng, 50)}. {items[2].upper()}!", f"é {prose(rng, 9)} {edited} end", items[4][:60]]
    table = spark.createDataFrame([*enumerate(items), (None, None), (77, "tiny")], "item_id long, text string")
    docs = frame(spark, texts)
    found = [(r["doc_id"], x["item_id"], x["edits"], texts[r["doc_id"]][x["start"]:x["end"]])
             for r in decontamination.with_leaks(docs, table).collect() for x in r["leaks"]]
    assert sorted(found) == [(3, 2, 0, items[2].upper()), (4, 3, 2, edited)]
    clean = decontamination.without_leaks(docs, table)
    assert clean.columns == docs.columns and sorted(r["doc_id"] for r in clean.collect()) == [0, 1, 2, 5]
    assert decontamination.without_leaks(docs, table.limit(0)).count() == len(texts)


def test_copies_without_an_ascii_blank_before_them():
    rng = random.Random(14)
    words, signs = prose(rng, 9)[:45].strip(), "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(30))
    index = decontamination.Index([(1, words.encode()), (2, signs.encode())])
    texts = [f"{prose(rng, 9)} {before}{words}{after} {prose(rng, 9)}" for before, after in ("“”", "——", "\u00a0\u00a0", "«»", "\u3000。")]
    texts.append("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(25)) + signs + "的" + words)
    found = [{(x["item_id"], t[x["start"]:x["end"]], x["edits"]) for x in row} for t, row in zip(texts, decontamination.leaks(texts, index))]
    assert found == [{(1, words, 0)}] * 5 + [{(1, words, 0), (2, signs, 0)}]


def test_archives_of_both_versions(spark, tmp_path):
    source, page = tmp_path / "arc", "p" * 150
    source.mkdir()
    for version, keys in ((1, [(5, page), (2, page), (None, page)]), (2, [(9, "short"), (8, "short"), (7, "")])):
        extra = " 200 - - 0 a.arc" if version == 2 else ""
        about = f"{version} 0 x\n{' '.join(warc.ARC_FIELDS[version])}\n"
        out = f"filedesc://a.arc 0.0.0.0 20240101000000 text/plain{extra} {len(about)}\n{about}\n"
        for key, body in keys:
            block = "HTTP/1.1 200 OK\r\n" + (f"X-Id: {key}\r\n" if key else "") + f"\r\n{body}"
            out += f"http://a.example/a b 192.0.2.1 20240102030405 text/html{extra} {len(block)}\n{block}\n"
        (source / f"part-0000{version}").write_text(out, newline="")
    warc.convert(spark, str(source), str(tmp_path / "warc"), "X-Id")
    rows = {r["key"]: r for r in warc.read_warc(spark, str(tmp_path / "warc"), "X-Id").collect()}
    assert {k: (r["record_type"], r["payload_bytes"], r["refers_to"]) for k, r in rows.items()} == {
        2: ("response", 150, None), 5: ("revisit", 150, 2), None: ("revisit", 150, 2),
        9: ("response", 5, None), 8: ("response", 5, None), 7: ("response", 0, None)}
    assert {rows[k]["payload_digest"] for k in (2, 5, None)} == {hashlib.sha256(page.encode()).hexdigest()}
