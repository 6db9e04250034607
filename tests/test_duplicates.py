"""Planted second registrations are found, and different people stay apart.  All changes are made up by the test."""

import random

from pyspark.sql import functions as F

from affinity.operators.clusters import linked_groups
from affinity.operators.duplicates import duplicate_patron_clusters
from tests.conftest import rows


def misspelt(text, draw):
    at = draw.randrange(len(text))
    return text[:at] + draw.choice(["", text[at] * 2, draw.choice("abcdefghijklmnopqrstuvwxyz")]) + text[at + 1 :]


def test_recall_and_precision_on_planted_copies(spark, data_dir):
    patron = spark.read.parquet(f"{data_dir}/sf0.01/patron.parquet")
    people = {row.customer_id: row for row in patron.collect()}
    draw, copies, made = random.Random(6), {}, []
    for number, original in enumerate(draw.sample(sorted(people), len(people) // 10)):
        row = people[original].asDict()
        name = draw.choice([n for n in ("first_name", "last_name") if row[n]])
        row[name] = misspelt(row[name], draw)
        row["email"] = row["email"] and misspelt(row["email"], draw)
        for field in ("first_name", "last_name", "email"):
            row[field] = row[field] and draw.choice([str, str.upper, lambda text: f"  {text} "])(row[field])
        copies[-1 - number] = original
        made.append(tuple({**row, "customer_id": -1 - number}.values()))
    exact = [{**people[k].asDict(), "customer_id": 10**15 + k} for k in list(people)[:50]]
    exact = [row for row in exact if row["first_name"] and row["email"]]
    table = patron.unionByName(spark.createDataFrame(made + [tuple(row.values()) for row in exact], patron.schema))
    found = dict(rows(duplicate_patron_clusters(table)))
    assert found.keys() == {*people, *copies, *(row["customer_id"] for row in exact)}
    assert sum(found[copy] == found[original] for copy, original in copies.items()) >= 0.9 * len(copies)
    assert all(found[row["customer_id"]] == found[row["customer_id"] - 10**15] for row in exact)
    groups = {}
    for customer_id in people:
        groups.setdefault(found[customer_id], []).append(people[customer_id])
    wrong = {a.customer_id for group in groups.values() for a in group for b in group if a.last_name != b.last_name and a.email != b.email}
    assert len(wrong) <= 0.01 * len(people)


def test_a_shared_address_does_not_make_one_person(spark):
    from affinity.schemas import INPUT_SCHEMAS

    names = [("Ada", "Birch"), ("Bo", "Cedar"), ("Cy", "Dale"), ("Ada", "Birch"), (None, "Elm"), (None, None)]
    people = [(k, 1, first, last, "shared@example.org", 1, None, None) for k, (first, last) in enumerate(names, 1)]
    people += [(100 + k, 1, f"First{k * 7919}", f"Last{k * 104729}", f"p{k * 1299709}@example.org", 1, None, None) for k in range(300)]
    found = dict(rows(duplicate_patron_clusters(spark.createDataFrame(people, INPUT_SCHEMAS["patron"]))))
    assert found[1] == found[4] == 1
    assert len({found[k] for k in (1, 2, 3)}) == 3


def test_no_patrons(spark, edge):
    assert duplicate_patron_clusters(edge.patron.limit(0)).count() == 0
    assert duplicate_patron_clusters(edge.patron).count() == edge.patron.count()


def test_groups_follow_chains(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + F.when(F.col("id") % 20 == 0, 0).otherwise(1)).alias("b"))
    assert dict(rows(linked_groups(links))) == {k: (k - 1) // 20 * 20 + 1 for k in range(1, 61)}
