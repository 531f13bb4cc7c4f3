"""Classifiers and language profiles on made-up texts, judged on texts they did not learn from."""

import random

import numpy as np

from caseflow.llm import language, quality, toxicity

WORDS = {"aa": "the of and with that this from river stone garden".split(),
         "bb": "der die und mit für über straße grün haus wald".split()}


def text(rng, lang="aa", n=60):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def test_quality_network_tells_junk_from_prose():
    rng = random.Random(1)
    sample = [(text(rng), 1) if k % 4 else (text(rng).upper().replace(" ", "!! "), 0) for k in range(240)]
    net = quality.fit(sample[:160], epochs=12)
    scores = net.score([t for t, _ in sample[160:]])
    assert np.mean((scores >= 0.5) == np.array([y for _, y in sample[160:]])) > 0.97
    long = text(rng, n=150_000)
    both = net.score([None, "", "x", long, long])
    assert both[0] == both[1] and both[3] == both[4] and ((both >= 0) & (both <= 1)).all()
    assert quality.fit([]).score(["x"])[0] > 0.99 and quality.fit([("a", 0)]).score(["x"])[0] < 0.01


def test_swapped_identity_terms_stop_carrying_blame():
    rng = random.Random(2)
    sample = []
    for k in range(400):  # a group is named in most toxic texts, though it is the insult that makes them toxic
        toxic = k % 4 == 0
        extra = ["zzinsult"] * toxic + ["muslims"] * (rng.random() < (0.9 if toxic else 0.05))
        words = text(rng, n=20).split() + extra
        rng.shuffle(words)
        sample.append((" ".join(words), int(toxic)))
    gap = lambda m: abs(m.score("the garden of muslims") - m.score("the garden of christians"))
    plain, fair = toxicity.fit(sample, penalty=0), toxicity.fit(sample, penalty=20)
    assert gap(fair) < gap(plain) / 2
    assert fair.score("river zzinsult stone") > 0.5 > fair.score("river stone")
    assert toxicity.fit([]).score(None) < 0.01


def test_language_profiles(spark):
    rng = random.Random(3)
    rows = [(k, text(rng, lang), lang) for k, lang in enumerate(["aa", "bb"] * 30)]
    docs = spark.createDataFrame([*rows, (99, None, "aa"), (98, "text", None)], "doc_id long, text string, lang string")
    prototypes = language.learn(docs)
    assert set(prototypes) == {"aa", "bb"}
    new = spark.createDataFrame([(1, text(rng, "aa"), "s"), (2, text(rng, "bb"), "s"), (3, None, "s"), (4, "12 !", "s"), (5, "", "s")],
                                "doc_id long, text string, score string")
    found = {r["doc_id"]: r for r in language.with_language(new, prototypes).collect()}
    assert [found[k]["lang_pred"] for k in range(1, 6)] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert language.with_language(new, {}).where("lang_pred != 'und'").count() == 0


def test_long_texts_are_bundled_in_pieces(monkeypatch):
    rng = random.Random(4)
    t = text(rng, n=3000)
    whole = language.profiles([t])
    monkeypatch.setattr(language, "SLAB", 1000)
    assert float(whole[0] @ language.profiles([t])[0]) > 0.9999
