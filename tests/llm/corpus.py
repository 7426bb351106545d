"""Small corpora made up for the tests."""

import random

WORDS = [a + b for a in ("ta", "re", "mi", "so", "lu", "ne", "ki") for b in ("n", "rd", "", "st", "la", "vo")]
# Rows that every operator must take: nulls, no words, no letters, one word, wide characters, a repeated row.
ODD = [(900, None), (901, ""), (902, " \t\n "), (903, "?! ... 7"), (904, "word"), (905, "Éclair naïve 漢字 😀 é"), (904, "word"), (None, "ta re mi so lu"), (None, None)]


def sentences(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "."]) for _ in range(n))


def mixed_corpus(seed: int = 1, docs: int = 60) -> list[tuple]:
    """Texts of all lengths that share passages, with copies, small edits and odd rows."""
    rng = random.Random(seed)
    shared = [sentences(rng, 30) for _ in range(4)]
    rows = []
    for i in range(docs):
        text = sentences(rng, rng.choice([3, 12, 40, 200]))
        if i % 3 == 0:
            text = f"{text} {rng.choice(shared)} {sentences(rng, 9)}"
        if i % 7 == 0 and rows:
            text = rows[rng.randrange(len(rows))][1]
        if i % 11 == 0 and rows:
            text = rows[rng.randrange(len(rows))][1] + " more"
        rows.append((i * 3 % 101, text))
    return rows + ODD


def documents(spark, rows):
    """A documents table with columns whose names operators might use themselves."""
    full = [(i, t, "en", "src", None if t is None else len(t), "x", 1, "y") for i, t in rows]
    return spark.createDataFrame(full, "doc_id bigint, text string, lang string, source string, n_chars bigint, term string, copies int, segment string")
