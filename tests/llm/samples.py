"""Small document tables with awkward rows, made up for the tests."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, lang string, n_words string, size string, row_key string"


def prose(n: int, seed: int, vocabulary: int = 400) -> str:
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(n))


def rows() -> list[tuple]:
    """Copies, near copies, shared passages, nulls, blanks, long texts, ties and repeated rows."""
    passage = prose(60, 99)
    texts = [prose(120 + i, i) for i in range(30)]
    texts += [texts[0], texts[0], texts[1] + " more", texts[1].replace("w7 ", "w8 "), texts[2].upper()]
    texts += [f"{texts[3]}\n{passage}\t{texts[4]}", f"{passage} {texts[5]}", passage, f"{passage} {passage}"]
    texts += [None, None, "", "", " \n\t ", "one", "One", "one two", "éè \U0001f600 \x1c x", prose(30_000, 7, 9), "same " * 90]
    out = [(i, t, (None, "b", "a", "é")[i % 4], "en", "clash", "clash", "clash") for i, t in enumerate(texts)]
    return [*out, out[3], out[3], (None, "a text without an id", None, None, None, None, None), (-5, texts[6], "a", None, None, None, None)]


def table(spark, data=None):
    return spark.createDataFrame(rows() if data is None else data, SCHEMA)
