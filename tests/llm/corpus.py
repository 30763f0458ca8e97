"""Small corpora for the tests. All texts are made up."""

import random
import re

SPACE = "\x20\x09-\x0D"
SCHEMA = "doc_id long, text string, source string, lang string, n_chars long"


def words(text):
    return re.findall(f"[^{SPACE}]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def prose(seed, n, vocabulary=400):
    rnd = random.Random(seed)
    return " ".join(f"{rnd.choice('bcdfgklmnprst')}{rnd.choice('aeiou')}{rnd.randrange(vocabulary)}" for _ in range(n))


def rows():
    """Documents with copies, near copies, shared passages, and odd values."""
    out = [prose(i, 60 + 7 * i) for i in range(30)]
    passage = prose(99, 50)
    out += [f"{prose(100 + i, 20)}\n{passage} {prose(200 + i, 20)}" for i in range(8)]
    near = prose(300, 300).split()
    for i in range(12):
        copy = list(near)
        copy[10 * i + 3] = "changed"
        out.append(" ".join(copy))
    out += [out[3], out[3].replace(" ", "  \n"), out[5].upper(), "", None, "   \n\t", "one two", "one two", "é ü 🎉 x" * 30]
    out += ["a b " * 60, "z " * 35, "w" * 3000, prose(400, 4000), "line one here\n" * 30, "end<|endoftext|> don't 12 34\r\n\r\n  x"]
    full = [(i, t, None if i % 11 == 0 else f"s{i % 5}", None if i % 7 == 0 else "en", None if t is None else len(t)) for i, t in enumerate(out)]
    return full + [full[2], full[36]]


def frame(spark, data=None):
    return spark.createDataFrame(rows() if data is None else data, SCHEMA)
