"""Customers reached, estimated from stored summaries, against exact counts."""

import os

import duckdb

from affinity import jobs
from affinity.operators import reach
from affinity.plans.append import append_rentals, literal_rentals
from affinity.plans.reach import MONTHLY_REACH, update_monthly_reach
from tests.conftest import rows


def test_estimates_stay_close_to_exact_numbers(spark, data_dir):
    folder, con = f"{data_dir}/sf0.01", duckdb.connect()
    for name in os.listdir(folder):
        con.execute(f"create view {name[:-8]} as select * from read_parquet('{folder}/{name}')")
    exact = {row[:2]: row[2] for row in con.execute(reach.YEARLY_REACH_SQL).fetchall()}
    found = {(row.year, row.name): row.customers_approx for row in jobs.monthly_reach_sketches(spark, folder).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - exact[key]) <= 0.05 * exact[key] for key in exact)


def test_appended_rentals_add_their_own_summaries_only(spark, edge, tmp_path):
    from affinity.plans.build import attach_inputs
    from affinity.plans.store import TableStore
    from tests.conftest import write_inputs

    store = TableStore(spark, str(tmp_path / "store"))
    attach_inputs(store, write_inputs(edge, str(tmp_path / "inputs")))
    first = update_monthly_reach(store)
    assert update_monthly_reach(store).number == first.number
    append_rentals(store, literal_rentals(spark, [(824, 1, 2), (824, 5, 2), (824, 5, 2)]))
    second = update_monthly_reach(store)
    assert second.tables[MONTHLY_REACH][:-1] == first.tables[MONTHLY_REACH]
    total = reach.customers_reached(store.read(MONTHLY_REACH), ["name"])
    assert dict(rows(total))["Classics"] == 2
    doubled = store.read(MONTHLY_REACH).unionByName(store.read(MONTHLY_REACH))
    assert rows(reach.customers_reached(doubled, ["name"])) == rows(total)
