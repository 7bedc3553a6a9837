"""Language of long and short texts, on made-up languages."""

from __future__ import annotations

import random

from sparktext.llm.language_id import keep_identified, predicted_languages

LETTERS = {"aa": "aeioulmnr", "bb": "aeiutkspz", "cc": "oöüäskvjh", None: "bcdfgqwxy"}  # the last has no label


def text(lang, seed, characters):
    r = random.Random(seed)
    return " ".join("".join(r.choice(LETTERS[lang]) for _ in range(r.randint(2, 8))) for _ in range(characters // 6))


def test_long_texts_of_learned_languages_stay(spark):
    rows = [(i, text(lang, i, 60 + i * 3), lang) for i in range(240) for lang in [list(LETTERS)[i % 3]]]
    rows += [(1000 + k, text(lang, k, size), None) for k, (lang, size) in enumerate(
        [("aa", 1_000_000), ("cc", 300_000), (None, 300_000), ("bb", 20_000), (None, 2_000), ("bb", 30)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in keep_identified(docs).collect()}
    assert kept == {r[0] for r in rows} - {1002, 1004}
    got = {r.doc_id: (r.lang_pred, r.score) for r in predicted_languages(docs).collect()}
    assert [got[k][0] for k in (1000, 1001, 1003)] == ["aa", "cc", "bb"] and min(got[k][1] for k in (1000, 1001, 1003)) > 0.7
