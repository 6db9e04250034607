"""Small tables with odd rows for the corpus operators, and plain readings of the word rules.  All texts are made up."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "tu") for b in ("ren", "sop", "vel") for c in ("", "a", "is", "um")]


def prose(words: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(VOCABULARY) + draw.choice(["", "", "", ",", "."]) for _ in range(words))


PASSAGE = prose(70, 1)
ODD_TEXTS = [
    (1, PASSAGE + " " + prose(90, 2)),
    (2, prose(40, 3) + "\n" + PASSAGE + "\n" + prose(35, 4)),
    (3, PASSAGE + " " + prose(90, 2)),
    (4, (PASSAGE + " " + prose(90, 2)).upper()),
    (5, None),
    (6, ""),
    (7, " \n\t "),
    (8, "one"),
    (9, "Ünïcode wörds — 日本語     and emoji 👩‍👩‍👧 !!"),
    (10, "a b c a b c a b c " * 20),
    (11, "same line\nsame line\nother\n\nsame line"),
    (12, prose(30_000, 5)),
    (13, "x" * 200_000),
    (14, " ".join([PASSAGE] * 3)),
    (-15, prose(49, 6)),
    (16, "<|endoftext|> # $ % & | < > * and\r\nlines\x0bwith\x0codd\x1fspaces  \n\n  end "),
]
SCHEMA = "doc_id bigint, text string, hash bigint, words string, n_words int, n_chars bigint"


def odd_documents(spark, texts=None):
    """Documents with further columns whose names clash with those that operators use."""
    rows = [(doc_id, text, 1, "w", 2, None) for doc_id, text in (ODD_TEXTS if texts is None else texts)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}
