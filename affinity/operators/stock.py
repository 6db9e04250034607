"""How long rented copies stay out, and when a film has none left."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.operators.labelling import LABELLED_RENTALS_CTE, known_facts
from affinity.operators.running import running_sum
from affinity.sources.inputs import Inputs

FOREVER = dt.datetime(9999, 12, 31)


def microseconds(time: Column) -> Column:
    """A TIMESTAMP_NTZ as microseconds since 1970, whatever the session's time zone."""
    seconds = F.datediff(time.cast("date"), F.lit(dt.date(1970, 1, 1))).cast("bigint") * 86_400 + F.hour(time) * 3600 + F.minute(time) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("bigint")


def times_out(inputs: Inputs) -> DataFrame:
    """``(film_id, inventory_id, out_from, out_until)``: the unbroken times in which a known copy is out.

    A copy that was never returned is out until its next rental with a later date,
    or for ever.  Times that touch or overlap are one.
    """
    copies = inputs.inventory.select("inventory_id", "film_id").where(F.col("film_id").isNotNull())
    rented = inputs.rental.where(F.col("inventory_id").isNotNull()).select("inventory_id", F.col("rental_date").alias("out_from"), "return_date")
    of_copy = Window.partitionBy("inventory_id").orderBy("out_from")
    # Of the open rentals of one date the last comes just before the next date; the others keep nothing out.
    open_last = Window.partitionBy("inventory_id").orderBy("out_from", F.col("return_date").asc_nulls_last())
    following = F.expr(f"lead(out_from, 1, timestamp_ntz'{FOREVER}')").over(open_last)
    until = rented.withColumn("out_until", F.coalesce("return_date", following))
    times = until.where("coalesce(out_until > out_from, return_date is null and out_until is not null)")
    # A copy is out anew where all earlier times have ended, and until the latest of their ends.
    before = F.max("out_until").over(of_copy.rowsBetween(Window.unboundedPreceding, -1)).alias("before")
    last = F.max("out_until").over(Window.partitionBy("inventory_id")).alias("last")
    anew = times.select("*", before, last, F.lead("out_from").over(of_copy).alias("next")).where("before is null or before < out_from")
    # A time without a start that runs into the next one begins with that.
    start = F.coalesce("out_from", F.when(F.col("next") <= F.col("out_until"), F.col("next")))
    end = F.coalesce(F.lead("before").over(of_copy), "last")
    whole = anew.select("inventory_id", start.alias("out_from"), end.alias("out_until"))
    return whole.join(copies, "inventory_id").select("film_id", "inventory_id", "out_from", "out_until")


def stock_out_periods(inputs: Inputs) -> DataFrame:
    """``(film_id, out_from, out_until, copies)``: each unbroken period in which all copies of a film were out.

    Sweeps over the moments at which a film's copies leave or return, with a running
    count of those left.  The count is kept by ranges of time, so a film with a large
    share of all rentals is counted by many tasks.  ``out_until`` is NULL when the
    period has no end.
    """
    leave = F.struct(F.col("out_from").alias("time"), F.lit(-1).cast("bigint").alias("change"))
    back = F.struct(F.col("out_until").alias("time"), F.lit(1).cast("bigint").alias("change"))
    moves = times_out(inputs).select("film_id", F.inline(F.array(leave, back)))
    moves = moves.where((F.col("change") < 0) | (F.col("time") < F.lit(FOREVER).cast("timestamp_ntz")))
    copies = inputs.inventory.where(F.col("film_id").isNotNull()).groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    # Before any time, which sorts first, all copies are there.
    stock = copies.select("film_id", F.lit(None).cast("timestamp_ntz").alias("time"), F.col("copies").alias("change"))
    changes = moves.unionByName(stock).groupBy("film_id", "time").agg(F.sum("change").alias("change")).where("change <> 0 or time is null")
    moments = changes.select("film_id", microseconds(F.col("time")).alias("position"), "change").checkpoint()
    counted = running_sum(moments, ["film_id"], "position", "change", "left")
    # Only the ends of the periods are left to be paired.
    none_left, none_before = F.col("left") == 0, F.col("left") == F.col("change")
    time = F.expr("timestampadd(MICROSECOND, position, timestamp_ntz'1970-01-01')").alias("time")
    ends = counted.where(none_left | none_before).select("film_id", time, none_left.alias("begins"))
    until = F.lead("time").over(Window.partitionBy("film_id").orderBy("time"))
    periods = ends.withColumn("out_until", until).where("begins").select("film_id", F.col("time").alias("out_from"), "out_until")
    return periods.join(copies, "film_id")


def return_time_curves(inputs: Inputs) -> DataFrame:
    """``(name, day, at_risk, returned, share_back)``: the share of a category's copies that are back after so many days.

    Copies still out count as out for at least the days seen so far (a Kaplan-Meier
    estimate).  Rentals shrink to one row per category and day first.
    """
    last = inputs.rental.agg(F.greatest(F.max("rental_date"), F.max("return_date"))).scalar()
    facts = known_facts(inputs, ("rental_date", "return_date")).where(F.col("name").isNotNull())
    length = microseconds(F.coalesce("return_date", last)) - microseconds(F.col("rental_date"))
    lengths = facts.select("name", F.col("return_date").isNotNull().alias("back"), length.alias("length")).where("length >= 0")
    day = F.expr("cast(length div 86400000000 as int)").alias("day")
    days = lengths.groupBy("name", day).agg(F.count(F.lit(1)).alias("rentals"), F.count_if("back").alias("returned"))
    of_name = Window.partitionBy("name").orderBy("day")
    at_risk = F.sum("rentals").over(of_name.rowsBetween(0, Window.unboundedFollowing))
    curve = days.withColumn("at_risk", at_risk).where("returned > 0")
    still_out = F.product(1 - F.col("returned") / F.col("at_risk")).over(of_name.rowsBetween(Window.unboundedPreceding, 0))
    return curve.select("name", "day", "at_risk", "returned", (1 - still_out).alias("share_back"))


# When all copies of a film are out, told moment by moment from the copies' rentals.
STOCK_OUT_PERIODS_SQL = """with rented as (
  select distinct r.inventory_id, i.film_id, r.rental_date as t0, coalesce(r.return_date,
    (select min(n.rental_date) from rental n where n.inventory_id = r.inventory_id and n.rental_date > r.rental_date),
    timestamp '9999-12-31') as t1
  from rental r join inventory i on r.inventory_id = i.inventory_id),
stays as (select * from rented where t1 > t0),
held as (select film_id, count(*) as copies from inventory group by film_id),
moments as (select film_id, t0 as t from stays union select film_id, t1 from stays),
states as (
  select m.film_id, m.t, h.copies,
    count(distinct case when s.t0 <= m.t and m.t < s.t1 then s.inventory_id end) = h.copies as after,
    count(distinct case when s.t0 < m.t and m.t <= s.t1 then s.inventory_id end) = h.copies as before
  from moments m join held h using (film_id) join stays s using (film_id) group by m.film_id, m.t, h.copies),
turns as (select *, lead(t) over (partition by film_id order by t) as next_turn from states where after <> before)
select film_id, t as out_from, nullif(next_turn, timestamp '9999-12-31') as out_until, copies from turns where after"""

RETURN_TIME_CURVES_SQL = "with " + LABELLED_RENTALS_CTE.replace("r.rental_date,", "r.rental_date, r.return_date,") + """,
horizon as (select greatest(max(rental_date), max(return_date)) as last from rental),
lengths as (
  select name, return_date is not null as back,
    epoch_us(coalesce(return_date, last)) - epoch_us(rental_date) as length
  from labelled, horizon where name is not null),
days as (
  select name, cast(length // 86400000000 as integer) as day, count(*) as rentals, count(*) filter (back) as returned
  from lengths where length >= 0 group by 1, 2),
risks as (
  select *, sum(rentals) over (partition by name order by day desc) as at_risk from days)
select name, day, cast(at_risk as bigint) as at_risk, returned,
  1 - product(1 - returned / at_risk) over (partition by name order by day) as share_back
from risks where returned > 0"""
