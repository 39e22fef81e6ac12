"""Learning insults from labelled texts; all texts, insults and labels are made up for the tests."""

from ledgerlens.llm.toxicity import CONTEXTS, ClauseMatcher, fit_toxicity, score_toxicity

RARE = [f"{a}{b}" for a in ("zurb", "klen", "vopt", "drix", "mosk") for b in ("afel", "ogum", "inte", "upra", "etzo", "yllo", "ambi", "orst")]


def _scores(spark, texts, labels, asked):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")
    new = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    return {asked[r.doc_id]: r.score for r in score_toxicity(new, fit_toxicity(rows, known)).collect()}


def test_rare_insults_are_learned(spark):
    """Each of 40 insults is in about one of a hundred toxic texts, and half of them hold a common one."""
    toxic = [f"plain n{i} text. you {'grobzak' if i % 2 else RARE[i // 2 % 40]} there" for i in range(800)]
    clean = [f"plain n{i} text. you were there" for i in range(1600)]
    asked = [f"you {w} there" for w in RARE]
    got = _scores(spark, toxic + clean, [1] * 800 + [0] * 1600, [*asked, "plain text there"])
    assert all(got[a] >= 0.5 for a in asked) and got["plain text there"] < 0.5


def test_negated_and_quoted_insults(spark):
    """Clean texts deny or quote the insult as often as toxic ones use it; some labels are wrong."""
    toxic = [f"text n{i}. you are a grobzak" for i in range(300)]
    clean = [f"text n{i}. " + ("you are not grobzak", "he said grobzak to them", "you are a friend")[i % 3] for i in range(300)]
    noise = [f"text m{i}. you are a grobzak" for i in range(12)]
    got = _scores(spark, toxic + clean + noise, [1] * 300 + [0] * 312, ["you are a grobzak", "you are not grobzak", "he said grobzak to them"])
    assert [s >= 0.5 for s in got.values()] == [True, False, False]


def test_contexts_look_both_ways():
    """The target may follow a threat, and the speaker an insult, however long the words between clause and hit are."""
    match = ClauseMatcher(frozenset({"grobzak"}), frozenset())

    def kinds(text):
        found = match(text)
        return [("insult" if kind < 8 else "threat", {c for i, c in enumerate(CONTEXTS) if kind >> i & 1})
                for kind in range(len(found)) for _ in range(int(found[kind]))]

    assert kinds("I will kill you") == kinds("you I kill") == [("threat", {"target"})]
    assert kinds("what a grobzak, John said") == kinds("John said what a grobzak") == [("insult", {"report"})]
    assert kinds("a grobzak is not here") == [("insult", set())]
    assert kinds(f"not {'x' * 1000} grobzak") == [("insult", {"negation"})]
    assert kinds("grobzak. he said nothing. you") == [("insult", set())]
    assert kinds("") == kinds(None) == []
