"""Classifiers on texts made up for the tests, judged on texts they have not seen."""

from __future__ import annotations

import math
import random

import numpy as np

from meterbook.llm import language, ordinal_quality

SYLLABLES = {"north": "ka lu min sor eth", "south": "zi bo ran tep oul", "west": "fja gry hyl dve nork"}


def made_up(pick: random.Random, kind: str, words: int) -> str:
    return " ".join("".join(pick.choices(SYLLABLES[kind].split(), k=pick.randint(1, 4))) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    pick = random.Random(1)
    rows = [(k, made_up(pick, kind := pick.choice(sorted(SYLLABLES)), pick.randint(20, 60)), kind) for k in range(400)]
    odd = [(900, None, "north"), (901, "", None), (902, "12 !?", "south"), (903, made_up(pick, "west", 20_000), None), (903, "fjagry hyldve norkfja grynork", None)]
    schema = "doc_id long, text string, lang string"
    model = language.learn_languages(spark.createDataFrame([*rows[:200], *odd], schema))
    found = language.identify_languages(spark.createDataFrame([*rows[200:], *odd], schema), model).collect()
    by = {r.doc_id: r for r in found if r.doc_id < 900}
    assert sum(by[k].lang_pred == kind for k, _, kind in rows[200:]) >= 196
    assert sorted((r.doc_id, r.lang_pred) for r in found if r.doc_id >= 900) == [(900, "und"), (901, "und"), (902, "und"), (903, "west"), (903, "west")]
    assert all(0 <= r.score <= 1 for r in found)
    nothing = language.learn_languages(spark.createDataFrame([], schema))
    assert {r.lang_pred for r in language.identify_languages(spark.createDataFrame(rows[:3], schema), nothing).collect()} == {"und"}


def test_phrases_are_the_longest_known_ones():
    pick = random.Random(2)
    learned = np.array(pick.choices([3, 4, 5], k=60))
    table, known = language.suffix_automaton(learned, 7), bytes(learned.tolist())
    for n in range(1, 30):
        text, at, phrases = bytes(pick.choices([3, 4, 5, 6], k=n)), 0, 0
        while at < n:
            end = at + 1
            while end < n and text[at : end + 1] in known and text[at:end] in known:
                end += 1
            at, phrases = end, phrases + 1
        assert language.count_phrases(table, np.frombuffer(text, np.uint8)[None, :])[0] == phrases


def test_grades_of_unseen_texts_come_in_order(spark):
    pick = random.Random(4)
    marks = {0: ["awful", "rotten"], 1: ["dull", "plain"], 2: ["lucid", "sound"]}
    rows = []
    for k in range(1200):
        grade = pick.randrange(3)
        rows.append((k, made_up(pick, "north", 30) + " " + " ".join(pick.choices(marks[grade], k=4)), grade))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(5000, None), (5001, "")], "doc_id long, text string")
    ratings = spark.createDataFrame([(k, g) for k, _, g in rows[:800]] + [(5000, None), (9999, 1)], "doc_id long, grade int")
    model = ordinal_quality.fit_on_ratings(docs, ratings)
    found = {r.doc_id: r.rating for r in ordinal_quality.score_quality(docs, model).collect()}
    assert (np.diff(model.thresholds) > 0).all()
    assert all(1 >= r.reaches[0] >= r.reaches[1] >= 0 and abs(sum(r.reaches) - r.expected_grade) < 1e-9 for r in found.values())
    assert np.mean([round(found[k].expected_grade) == g for k, _, g in rows[800:]]) > 0.95
    assert found[5000] == found[5001]


def test_a_model_without_ratings_rates_all_alike(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    model = ordinal_quality.fit_on_ratings(docs, spark.createDataFrame([], "doc_id long, grade int"))
    assert len({r.rating.expected_grade for r in ordinal_quality.score_quality(docs, model).collect()}) == 1
    assert ordinal_quality.keep_likely(docs, model, grade=2).count() == 2


def test_fit_is_the_most_likely_one():
    pick = random.Random(5)
    rows = [(x := pick.randrange(2), y := pick.randrange(3), min(2, max(0, x + pick.randrange(2) + (y == 2) - pick.randrange(2)))) for _ in range(150)]
    pairs = [(np.array([0, 3]), np.array([x, y], np.float32)) for x, y, _ in rows]
    model = ordinal_quality.OrdinalModel.fit(pairs, [g for *_, g in rows], buckets=4, least_z=0, steps=4000)

    def loss(p):
        if p[2] >= p[3]:
            return math.inf
        reach = lambda z: 1 / (1 + math.exp(-z))
        total = (p[0] ** 2 + p[1] ** 2) / 2
        for x, y, grade in rows:
            tails = [1, *(reach(p[0] * x + p[1] * y - cut) for cut in p[2:]), 0]
            total -= math.log(tails[grade] - tails[grade + 1])
        return total

    best, step = [0.0, 0.0, -1.0, 1.0], 1.0
    while step > 1e-4:  # search along each parameter
        near = min(([*best[:k], best[k] + d, *best[k + 1 :]] for k in range(4) for d in (step, -step)), key=loss)
        best, step = (near, step) if loss(near) < loss(best) else (best, step / 2)
    assert np.allclose([*model.weights[[0, 3]], *model.thresholds], best, atol=0.02)


def test_documents_keep_their_own_columns(spark):
    docs = spark.createDataFrame([(k, "good" if k % 2 else "bad", "own", k) for k in range(200)] + [(None, None, None, None)], "doc_id long, text string, rating string, hashed int")
    model = ordinal_quality.fit_on_ratings(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 AS int) AS grade", "text"))
    kept = ordinal_quality.keep_likely(docs, model, grade=1)
    assert kept.schema == docs.schema and {(r.text, r.rating) for r in kept.where("doc_id IS NOT NULL").collect()} == {("good", "own")}
    assert kept.where("doc_id IS NOT NULL").count() == 100
    assert ordinal_quality.score_quality(docs, model, rating_col="graded").columns == [*docs.columns, "graded"]
