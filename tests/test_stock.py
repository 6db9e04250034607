"""Stock-outs and return times on small made-up stores with hand-worked results."""

import datetime as dt
import random
import re
from dataclasses import replace

from pyspark.sql import functions as F

from affinity.operators import stock
from affinity.schemas import INPUT_SCHEMAS
from tests.conftest import STAMP, make_inputs, rows
from tests.test_plans import plan

START = dt.datetime(2024, 3, 30)


def at(minutes):
    return None if minutes is None else START + dt.timedelta(minutes=minutes)


def rented(spark, inputs, rentals, inventory=None):
    """``inputs`` with rentals of (copy, minute out, minute back)."""
    made = [(k, at(out), copy, 1, at(back), 2, STAMP) for k, (copy, out, back) in enumerate(rentals)]
    rental = spark.createDataFrame(made, INPUT_SCHEMAS["rental"])
    return replace(inputs, rental=rental, inventory=inventory or inputs.inventory)


def test_hand_worked_periods(spark, edge):
    # Copies 4020 and 824 now belong to one film; copy 3 is the only one of another.
    inventory = edge.inventory.withColumn("film_id", F.when(F.col("inventory_id").isin(4020, 824), 1).otherwise(F.col("film_id")))
    inputs = rented(spark, edge, [
        (4020, 0, 10), (824, 5, 8), (824, 8, 20), (4020, 15, 18), (4020, 30, None), (4020, 40, 50), (824, 35, None),
        (3, 7, 7), (3, 9, 6), (3, 60, 61), (3, 60, 61), (999, 0, None), (None, 0, None),
    ], inventory)
    assert rows(stock.stock_out_periods(inputs)) == [
        (1, at(5), at(10), 2), (1, at(15), at(18), 2), (1, at(35), at(50), 2), (3, at(60), at(61), 1)
    ]


def test_periods_match_a_count_of_every_minute(spark, edge):
    draw, span = random.Random(2), 400
    rentals = []
    for _ in range(260):
        out = draw.randrange(span)
        rentals.append((draw.choice([4020, 824, 3, 4, 5]), out, draw.choice([None, out - 3, out, *(out + draw.randint(1, 60) for _ in range(9))])))
    film = {4020: 1, 824: 1, 3: 1, 4: 4, 5: 5}
    inputs = rented(spark, edge, rentals, edge.inventory.where(F.col("inventory_id").isin(*film)).withColumn(
        "film_id", F.when(F.col("inventory_id").isin(4020, 824, 3), 1).otherwise(F.col("film_id"))
    ))
    ends = []
    for copy, out, back in rentals:
        later = [other for same, other, _ in rentals if same == copy and other > out]
        ends.append((copy, out, back if back is not None else min(later, default=10**6)))
    expected = set()
    for number in set(film.values()):
        copies = {copy for copy, of in film.items() if of == number}
        gone = lambda minute: {copy for copy, out, back in ends if copy in copies and out <= minute < back} == copies
        for minute in range(0, span + 100):
            if gone(minute):
                expected.add((number, minute))
    found = set()
    for film_id, out_from, out_until, copies in rows(stock.stock_out_periods(inputs)):
        low = int((out_from - START).total_seconds() // 60)
        high = span + 100 if out_until is None else int((out_until - START).total_seconds() // 60)
        found |= {(film_id, minute) for minute in range(low, high)}
        assert copies == sum(of == film_id for of in film.values())
    assert found == expected


def test_missing_dates_and_repeated_rows(spark, edge):
    rentals = [(3, None, None), (3, None, None), (3, None, 4), (3, 10, 20), (4, None, None), (824, 5, None), (824, 5, None), (824, 5, 6), (824, 9, 12)]
    inputs = rented(spark, edge, rentals * 2)
    expected = [(2, at(5), at(12), 1), (3, at(10), at(20), 1), (4, None, None, 1)]
    assert rows(stock.stock_out_periods(inputs)) == expected
    twice = replace(inputs, inventory=inputs.inventory.unionByName(inputs.inventory))
    assert [(film_id, copies) for film_id, _, _, copies in rows(stock.stock_out_periods(twice))] == [(2, 2), (3, 2), (4, 2)]
    assert rows(stock.stock_out_periods(rented(spark, edge, []))) == []


def test_rentals_are_shuffled_by_copy_alone(spark, edge):
    text = plan(stock.times_out(rented(spark, edge, [(3, 1, 2)])), "simple")
    by = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", text)
    assert by and all(re.fullmatch(r"inventory_id#\d+L", keys) for keys in by)


def test_copies_still_out_raise_the_share_at_risk_only(spark, edge):
    day = 24 * 60
    inputs = rented(spark, edge, [(824, 0, day), (824, 0, 3 * day), (824, 2 * day, None), (824, 0, 3 * day + 5), (824, 4 * day, None), (824, 5, 4)])
    curve = rows(stock.return_time_curves(inputs))
    # The last date is day 4: one copy has been out for 2 days, one for none.
    assert curve == [("Classics", 1, 4, 1, 0.25), ("Classics", 3, 2, 2, 1.0)]
