import numpy as np

from civicledger.llm import language


def test_held_out_accuracy(spark, sf_mid):
    known = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages(spark, sf_mid).join(known, "doc_id").filter("lang IS NOT NULL AND held_out").collect()
    assert len(rows) > 100 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_gradients_agree_with_differences():
    draws = np.random.default_rng(0)
    samples = [(name, bytes(draws.integers(0, 256, 6, np.uint8))) for name in ("a", "b", "c")]
    steps, language.STEPS = language.STEPS, 1
    net = language.train(samples)
    language.STEPS = steps
    for f in ("inputs", "recurrent", "bias", "output", "offset"):
        setattr(net, f, getattr(net, f).astype(np.float64))
    windows = np.stack([np.frombuffer(d, np.uint8) for _, d in samples], 1)
    answers = np.array([0, 1, 2])

    def loss():
        found = language.position_probabilities(net, windows)
        return -np.log(found[answers, :, np.arange(3)]).mean()

    for weights, slope in zip(net.weights(), language.gradients(net, windows, answers)):
        for at in np.argsort(-np.abs(slope), axis=None)[:5]:
            place, before = np.unravel_index(at, slope.shape), loss()
            weights[place] += 1e-2
            rise = loss() - before
            weights[place] -= 1e-2
            assert abs(rise / 1e-2 - slope[place]) < 0.1 * abs(slope[place]) + 2e-3


def test_odd_rows(odd_documents):
    net = language.fit(odd_documents)
    got = {r.doc_id: r.found for r in odd_documents.select("doc_id", language.predict(net).alias("found")).collect()}
    assert all(got[i].lang == "und" and got[i].score == 0 for i in (1, 2, 3, 8))
    assert got[7].lang == "en"
    assert {r.doc_id for r in language.keep_identified(odd_documents).collect()} == {4, 5, 6, 7, None}
    assert language.keep_identified(odd_documents.limit(0)).count() == 0


def test_short_texts_are_learned_from(table):
    """Made-up texts of under 64 bytes in two languages."""
    words = {"en": ["the house", "with them", "this week", "which way"], "pl": ["że się", "był już", "nie może", "są też"]}
    rows = [(i, f"{words[lang][i % 4]} {words[lang][i // 4 % 4]}", lang, "a") for i in range(80) for lang in [("en", "pl")[i % 3 % 2]]]
    documents = table(rows)
    found = documents.select("lang", language.predict(language.fit(documents))["lang"].alias("found")).collect()
    assert np.mean([r.lang == r.found for r in found]) > 0.95


def test_texts_stay_if_no_language_is_known(table):
    documents = table([(1, "some words", None, "a"), (2, "12 !?", None, "a"), (3, None, None, "a"), (4, "слова", None, "a")])
    assert {r.doc_id for r in language.keep_identified(documents).collect()} == {1, 4}
