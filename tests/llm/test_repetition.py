"""Repetition measures against a plain version that looks at every run; all texts are made up."""

import random
import re

from pyspark.sql import functions as F

from tripmarts.llm import repetition

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words = WORD.findall(text or "")
    sizes = list(map(len, words))

    def inside(width, first):
        runs, marked = [tuple(words[i:i + width]) for i in range(len(words) - width + 1)], set()
        for i, run in enumerate(runs):
            if run in runs[:i] or first and run in runs[i + 1:]:
                marked |= set(range(i, i + width))
        return marked

    lines = (text or "").split("\n")
    later = [x for i, x in enumerate(lines) if WORD.search(x) and x in lines[:i]]
    line_chars = sum(len(w) for x in later for w in WORD.findall(x))
    runs = [sum(sizes[i] for i in inside(width, False)) for width in repetition.RUN_LIMITS]
    limits = repetition.RUN_LIMITS.values()
    return (len(words), sum(sizes), len(re.findall(r"[#*$%&|<>]", text or "")), len(later), len(inside(8, True)), line_chars, runs,
            any(r > limit * sum(sizes) for r, limit in zip(runs, limits)) or line_chars > repetition.LINE_LIMIT * sum(sizes))


def texts():
    pick = random.Random(5)
    made = [" ".join(pick.choice(["a", "bé", "cc#", "d\n", "e\te", " x", "👍"]) for _ in range(pick.randrange(80))) for _ in range(60)]
    line = "one line that is found again and again here"
    return made + [None, "", " \n\t ", "word", "x " * 40, "\n".join([line] * 3), f"{line}\n{line} \n\n\n{line}\r", line + " " + " ".join(
        map(str, range(60))) + " " + line, " ".join(map(str, range(30_000))), "a b c d e f g h a b c d e f g h"]


def test_measures_equal_the_plain_version(spark):
    rows = [(2**60 + i if i % 7 else None, t, "taken") for i, t in enumerate(texts()) if len(t or "") < 10_000]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, n_words string")
    found = repetition.with_repetition(docs)
    assert found.columns[:3] == ["doc_id", "text", "n_words"] and dict(found.dtypes)["n_words"] == "bigint"
    got = sorted((str(r["doc_id"]), str(r["text"]), tuple(r)[2:]) for r in found.collect())
    assert got == sorted((str(i), str(t), plain(t)) for i, t, _ in rows + rows[:3])
    assert repetition.with_repetition(docs.limit(0)).count() == 0


def test_texts_measured_together_and_alone_are_alike():
    together = repetition.measured(texts()).to_dict("records")
    alone = [repetition.measured([t]).to_dict("records")[0] for t in texts()]
    assert [str(r) for r in together] == [str(r) for r in alone]


def test_only_short_and_repetitive_documents_go(spark, tmp_path):
    plain_text = " ".join(map(str, range(50)))
    rows = [(1, plain_text), (2, "too short"), (3, "spam ham " * 40), (4, None), (5, "\n".join(["the same six words once more", plain_text] * 2))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in repetition.document_quality(spark, str(tmp_path)).select(
        "doc_id", F.col("base_failed"), "kept").collect()}
    assert got == {1: (False, True), 2: (True, False), 3: (True, False), 4: (True, False), 5: (True, False)}
