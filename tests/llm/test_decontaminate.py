"""Benchmark questions planted in documents, also with other numbers and names.  All questions are made up."""

import random

from affinity.llm import decontaminate
from tests.llm.samples import ODD_TEXTS, odd_documents, prose

QUESTIONS = [
    (1, "A train leaves the old station at 9 with Maria and travels 120 km in 3 hours. How fast does the train of Maria travel?"),
    (2, "Which river flows through the largest valley of the northern province before it reaches the sea?"),
    (3, None),
    (4, ""),
    (5, "Name the capital."),
]
CHANGED = "A train leaves the old station at 7 with Peter and travels 450 km in 5 hours. How fast does the train of Peter travel?"
MIXED = "A train leaves the old station at 7 with Peter and travels 7 km in 7 hours. How fast does the train of Laura travel?"


def found(spark, texts, questions=QUESTIONS):
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in questions], "item_id bigint, text string, doc_id string")
    return {(r.doc_id, r.item_id) for r in decontaminate.contaminated(odd_documents(spark, texts), benchmark).collect()}


def test_finds_copies_and_questions_with_other_values(spark):
    texts = [
        (101, f"{prose(300, 1)} {QUESTIONS[0][1]} {prose(100, 2)}"),
        (102, f"{prose(33, 3)} {CHANGED} {prose(10, 4)}"),
        (103, f"{prose(33, 3)}\n{QUESTIONS[1][1].upper()}\n{prose(10, 4)}"),
        (104, f"{prose(33, 3)} {MIXED}"),
        (105, QUESTIONS[1][1]),
    ]
    assert found(spark, texts + ODD_TEXTS) == {(101, 1), (102, 1), (103, 2), (105, 2)}


def test_finds_long_passages_and_values_of_other_lengths(spark):
    question = "Every morning the baker Maria carries 1000 small loaves from her oven to the market where the buyer Jonas takes 2000 of them home before the bells of the church ring."
    changed = question.replace("Maria", "Anna Maria").replace("1000", "1 000").replace("Jonas", "Jonas Peter Holm").replace("2000", "3 500")
    inserted = question.replace("from her", "straight from her own").replace("takes", "gladly takes")
    long = f"{question} {prose(80, 21)}"
    texts = [
        (101, f"{prose(50, 1)} {changed} {prose(50, 2)}"),
        (102, f"{prose(50, 3)} {' '.join(long.split()[2:18])} {prose(50, 4)}"),
        (103, f"{prose(50, 5)} {' '.join(long.split()[7:16])} {prose(50, 6)}"),
        (104, f"{prose(50, 7)} {inserted} {prose(50, 8)}"),
    ]
    assert found(spark, texts, [(1, question), (2, long)]) == {(101, 1), (102, 1), (102, 2), (104, 1)}


def test_single_conflicting_values_do_not_hide_a_question(spark):
    fives = "A farmer puts 5 apples into the red basket and 5 pears into the blue basket. How many pieces of fruit are there?"
    other = "The old clock of the village rings 3 times at noon and 5 times when the sun goes down behind the hills."
    texts = [
        (101, f"{prose(50, 1)} {fives.replace('5 apples', '3 apples').replace('5 pears', '4 pears')}"),
        (102, f"{other.replace('3', '4').replace('5', '4')} {prose(50, 2)}"),
        (103, f"{prose(50, 3)} {QUESTIONS[0][1].replace('of Maria', 'of Laura')}"),
    ]
    assert found(spark, texts, [QUESTIONS[0], (7, fives), (8, other)]) == {(101, 7), (102, 8), (103, 1)}


def test_clean_documents_stay_with_their_columns(spark):
    docs = odd_documents(spark, [*ODD_TEXTS, (101, QUESTIONS[1][1]), (None, prose(60, 4)), (101, "repeated id")])
    benchmark = spark.createDataFrame(QUESTIONS, "item_id bigint, text string")
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([*(i for i, _ in ODD_TEXTS), None], key=str)


def test_short_items_leave_ordinary_documents_alone(spark):
    items = [(1, "42"), (2, "Yes"), (3, "Sort these numbers: 5 3 9 1 7 2 8 6 4 12 11 10"), (4, "What is the capital of Sweden?")]
    numbers = " ".join(str(k * 7 % 100) for k in range(60))
    texts = [
        (101, f"{prose(80, 1)} Yes 42 {numbers} {prose(20, 2)}"),
        (102, f"Yes\n42\n{prose(60, 3)}"),
        (103, " ".join(map(str, range(1, 40)))),
        (104, f"{prose(20, 4)} what is the capital of Norway? {prose(20, 5)}"),
        (105, f"{prose(20, 6)}\n what is the Capital of Sweden \n{prose(20, 7)}"),
        (106, f"Sort these numbers: 5 3 9 1 7 2 8 6 4 12 11 10\n{prose(20, 8)}"),
        (107, " yes! "),
    ]
    assert found(spark, texts + ODD_TEXTS, items) == {(105, 4), (106, 3), (107, 2)}


def test_a_lower_cased_question_full_of_names_is_found(spark):
    names = "Anna Berg, Carl Dahl, Eva Falk, Gustav Holm, Ida Jansson, Karl Lind, Maria Nord and Olof Palm meet. Who sits beside Eva Falk?"
    texts = [(101, f"{prose(50, 1)} {names.lower()} {prose(50, 2)}"), (102, f"{prose(50, 1)} {names.upper()}"), (103, prose(90, 3))]
    assert found(spark, texts, [(1, names)]) == {(101, 1), (102, 1)}


def test_joined_windows_find_what_a_comparison_of_all_pairs_finds(spark, data_dir):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").collect()] + QUESTIONS
    draw = random.Random(5)
    texts = list(ODD_TEXTS)
    for k in range(150):
        words = draw.choice(items)[1] or "empty"
        words = words.split(" ")
        low = draw.randrange(len(words))
        part = [draw.choice([word, word, word, word, word, "17", "Nora", word.lower()]) for word in words[low : low + draw.randint(5, 60)]]
        texts.append((1000 + k, f"{prose(20, k)}{draw.choice([' ', chr(10)])}{' '.join(part)} {prose(15, k + 500)}"))
    finder, wanted = decontaminate.Finder(), [(i, t) for i, t in items if t]
    expected = {(doc_id, hit[0]) for doc_id, text in texts for hit in finder.found_in((text or "").encode(), wanted)}
    assert len(expected) > 20
    assert found(spark, texts, items) == expected


def test_empty_tables(spark):
    assert found(spark, []) == set()
    assert found(spark, ODD_TEXTS, [(3, None)]) == set()
