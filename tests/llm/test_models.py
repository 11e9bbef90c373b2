"""Held-out accuracy of the learned operators on invented texts, and their odd cases."""

import pickle
import random

import numpy as np

from postlens.llm.language import fit_language_model, identify_languages
from postlens.llm.toxicity import fit_toxicity_index, score_toxicity
from tests.llm.rows import ODD_TEXTS, documents

SYLLABLES = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "ein", "ver"], "cc": ["é", "ou", "eau", "ç"]}
FOREIGN = [  # paragraphs made up for the tests
    "В небольшом городе на берегу реки жил старый часовщик. Каждое утро он открывал свою мастерскую, ставил ча"
    "йник и садился к окну. Соседи приносили ему сломанные часы, а вместе с ними рассказывали новости о погоде"
    ", урожае и детях, которые уехали учиться в столицу.",
    "川のほとりの小さな町に、年老いた時計職人が住んでいました。毎朝、彼は店を開け、やかんを火にかけ、窓辺に座りました。近所の"
    "人々は壊れた時計を持ってきて、天気や収穫、都会へ出て行った子供たちの話をしていきました。",
    "في بلدة صغيرة على ضفة النهر عاش صانع ساعات عجوز. كان يفتح ورشته كل صباح ويضع إبريق الشاي على النار ويجلس "
    "قرب النافذة. وكان الجيران يحضرون إليه ساعاتهم المعطلة ويحكون له أخبار الطقس والحصاد والأطفال الذين سافروا"
    " للدراسة في العاصمة.",
    "W małym miasteczku nad brzegiem rzeki mieszkał stary zegarmistrz. Każdego ranka otwierał swój warsztat, s"
    "tawiał czajnik i siadał przy oknie. Sąsiedzi przynosili mu zepsute zegarki, a przy okazji opowiadali nowi"
    "ny o pogodzie, zbiorach i dzieciach, które wyjechały na studia do stolicy.",
    "Pienessä kaupungissa joen rannalla asui vanha kelloseppä. Joka aamu hän avasi verstaansa, pani kahvipannu"
    "n tulelle ja istuutui ikkunan ääreen. Naapurit toivat hänelle rikkinäisiä kelloja ja kertoivat samalla uu"
    "tisia säästä, sadosta ja lapsista, jotka olivat lähteneet pääkaupunkiin opiskelemaan.",
]


def text(rng, lang, n=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n))


def test_languages(spark):
    rng = random.Random(2)
    rows = [(i, text(rng, lang), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 40)]
    odd = [(500, None, "aa"), (501, "...", "bb"), (None, "x", "cc"), (502, text(rng, "aa"), None)]
    model = fit_language_model(spark.createDataFrame(rows + odd, "doc_id int, text string, lang string"))
    fresh = [text(rng, lang) for lang in ["aa", "bb", "cc"] * 10]
    docs = documents(spark, [*fresh, *ODD_TEXTS, "日本語 日本語"])
    got = {r.doc_id: r for r in identify_languages(docs, model, ["doc_id"]).collect()}
    assert [got[i].lang_pred for i in range(30)] == ["aa", "bb", "cc"] * 10
    assert not any(got[i].rejected for i in range(30))
    letterless = {30 + i for i, t in enumerate(ODD_TEXTS) if not any(c.isalpha() for c in t or "")}
    assert {i for i, r in got.items() if r.lang_pred == "und"} == letterless
    assert got[30 + len(ODD_TEXTS)].rejected and all(0 <= r.score <= 1 for r in got.values())
    assert model.nearest(["½ ²", "Ⅷ", "①", "½ ka"])[0] == ["und"] * 3 + ["aa"]  # number signs are no letters
    none = fit_language_model(spark.createDataFrame([], "doc_id int, text string, lang string"))
    assert {r.lang_pred for r in identify_languages(docs, none, ["doc_id"]).collect()} == {"und"}


def test_unlearned_languages_are_rejected(spark):
    rng = random.Random(3)
    rows = [(i, text(rng, lang, rng.choice([5, 20, 60, 300])), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 100)]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    known = [text(rng, lang, n) for n in (5, 20, 60, 300) for lang in ["aa", "bb", "cc"] * 5]
    found = identify_languages(documents(spark, [*known, *FOREIGN]), model, ["doc_id"]).collect()
    assert {r.doc_id for r in found if r.rejected} == set(range(len(known), len(known) + len(FOREIGN)))


def test_toxicity(spark):
    rng = random.Random(4)
    bad = ["grobian", "grobianisch", "schuft", "schuftig"]  # stand-ins for insults

    def sample(toxic):
        words = text(rng, rng.choice(["aa", "bb"])).split()
        for _ in range(toxic * 3):
            words.insert(rng.randrange(len(words)), rng.choice(bad))
        return " ".join(words)

    rows = [(i, sample(i % 5 == 0), int(i % 5 == 0)) for i in range(400)] + [(900, None, 0), (None, "x", 1), (901, "y", None)]
    index = fit_toxicity_index(spark.createDataFrame(rows, "doc_id int, text string, toxic int"))
    docs = documents(spark, [*(sample(i % 2) for i in range(60)), *ODD_TEXTS])
    got = {r.id: r.score for r in score_toxicity(docs, index).collect()}
    assert all((got[i] >= 0.7) == (i % 2 == 1) for i in range(60))
    assert all(0 <= s < 0.3 for i, s in got.items() if i >= 60)
    # plain vectors of all examples give the same neighbours
    def vectors(texts):
        out = np.zeros((len(texts), len(index.terms)))
        for row, (terms, often) in zip(out, index.counts(texts), strict=True):
            row[terms] = (1 + np.log(often)) * index.idf[terms]
        return out / np.linalg.norm(out, axis=1)[:, None]

    held = {str(i): t for i, t, toxic in rows if i is not None and t and toxic is not None}
    asked = [sample(i % 2) for i in range(20)]
    every = vectors(asked) @ vectors([held[str(k)] for k in index.keys]).T
    best, cosine = pickle.loads(pickle.dumps(index)).nearest(index.counts(asked))
    assert abs(-np.sort(-every)[:, :16] - cosine).max() < 1e-11
    assert abs(np.take_along_axis(every, best, axis=1) - cosine).max() < 1e-11
    none = fit_toxicity_index(spark.createDataFrame([], "doc_id int, text string, toxic int"))
    assert score_toxicity(docs, none).count() == 60 + len(ODD_TEXTS)


def test_short_and_rare_toxic_words_count(spark):
    rng = random.Random(5)
    bad = ["zq", "xö", *(f"w{'abcdefghij'[i]}ruk" for i in range(10))]  # stand-ins for insults, most of them in few texts

    def sample(word):
        return f"{text(rng, 'aa', 30)} {word} {word} {text(rng, 'aa', 5)}"

    rows = [(i, sample(bad[i // 4 % 12] if i % 4 == 0 else "mi"), int(i % 4 == 0)) for i in range(480)]
    index = fit_toxicity_index(spark.createDataFrame(rows, "doc_id int, text string, toxic int"))
    docs = documents(spark, [sample(w) for w in [*bad, *["mi"] * 12]])
    got = {r.id: r.score for r in score_toxicity(docs, index).collect()}
    assert min(got[i] for i in range(12)) > max(got[i] for i in range(12, 24))
