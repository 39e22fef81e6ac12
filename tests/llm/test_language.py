"""Languages here are made up: each joins syllables of its own, all in one alphabet."""

import numpy as np

from ledgerlens.llm.language import fit_languages, identify_languages

SYLLABLES = {"aa": "the ing and ion ent her tha ere ate his", "bb": "ich sch ein und der cht ung gen lic ver",
             "cc": "ska ond tje het oor ijn aan nde sel wij"}


def _text(lang, seed, words):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(SYLLABLES[lang].split(), rng.integers(1, 4))) for _ in range(words))


def test_a_language_that_was_not_learned(spark):
    train = [(i, _text(lang, i, 3 + i % 60), lang) for i in range(300) for lang in ("aa", "bb")] + [(900, "It.", "aa"), (901, "Von.", "bb")]
    model = fit_languages(spark.createDataFrame(train, "doc_id long, text string, lang string"))
    asked = [(i, _text(lang, 1000 + i, words), lang) for i in range(50) for lang in SYLLABLES for words in (3, 60)]
    got = identify_languages(spark.createDataFrame(asked, "doc_id long, text string, lang string"), model).collect()
    known = [r.accepted and r.lang == r.lang_pred for r in got if r.lang != "cc"]
    unknown = [r.accepted for r in got if r.lang == "cc" and r.text.count(" ") == 59]
    assert np.mean(known) >= 0.99 and not any(unknown)
