"""Held-out accuracy on made-up sentences of real languages."""

import random

from skyroster.llm.language_id import UNDETERMINED, identify, train

COMMON = {
    "en": "the and of to in that is was he for it with as his on be at by this had not are but from",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden",
    "nl": "de van het een en in is dat op te zijn met voor niet aan er om ook als dan maar bij hij door",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más pero sus le ya",
}


def _rows(count, seed):
    draw = random.Random(seed)
    rows = []
    for language, words in COMMON.items():
        rows += [(" ".join(draw.choices(words.split(), k=draw.choice([8, 20, 60]))).capitalize() + ".", language) for _ in range(count)]
    return [(seed * 10_000 + i, text, language) for i, (text, language) in enumerate(rows)]


def test_languages_of_texts_not_learned_from(spark):
    columns = "doc_id long, text string, lang string"
    odd = [(1, None, "en"), (2, "some text", None), (3, "", "fr"), (4, "123 ...", "fr")]
    model = train(spark.createDataFrame(_rows(60, 1) + odd, columns))
    assert set(model.languages) == set(COMMON)
    held_out = spark.createDataFrame(_rows(40, 2) + odd, columns).withColumnRenamed("lang", "score")
    found = {r.doc_id: r for r in identify(held_out, model).collect()}
    truth = {row[0]: row[2] for row in _rows(40, 2)}
    assert sum(found[i].lang_pred == language for i, language in truth.items()) >= 0.95 * len(truth)
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [found[i].lang_pred for i in (1, 3, 4)] == [UNDETERMINED] * 3


def test_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([(1, "words", None)], "doc_id long, text string, lang string")
    model = train(rows)
    assert [(r.lang_pred, r.score) for r in identify(rows, model).collect()] == [(UNDETERMINED, 0.0)]
    assert identify(rows.limit(0), model).collect() == []
