"""Analyses of customer preferences built on the labelled rentals.

Most of them start from the long count table ``(customer_id, name,
rentals)`` (:func:`affinity.operators.preference.label_counts`), which is
already pre-aggregated map-side, so none of them shuffles the rental table
more than once.
"""

from __future__ import annotations

import datetime as dt
import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.functions.columns import fold_label, fold_text, normalise_email
from affinity.operators.labelling import copy_labels, keep_known_customers, known_facts, labelled_facts
from affinity.operators.preference import favourite_expr, favourite_struct, favourites, label_counts, ranked_labels
from affinity.operators.reports import detailed_report, summary_report
from affinity.operators.topk import top_k_per_group
from affinity.schemas import REPORT_LABELS, SUMMARY_LIMITS
from affinity.sources.inputs import Inputs

LABELS = [label for label, _ in REPORT_LABELS]


def customer_category_matrix(inputs: Inputs) -> DataFrame:
    """Per customer: the sixteen exact-label counts, ``other_labels`` and ``unlabelled`` (all 64-bit)."""
    counts = label_counts(inputs)
    name, n = F.col("name"), F.col("rentals")
    aggs = [F.sum(F.when(name == label, n).otherwise(0)).alias(col) for label, col in REPORT_LABELS]
    aggs.append(F.sum(F.when(name.isNotNull() & ~name.isin(LABELS), n).otherwise(0)).alias("other_labels"))
    aggs.append(F.sum(F.when(name.isNull(), n).otherwise(0)).alias("unlabelled"))
    return counts.groupBy("customer_id").agg(*aggs)


def category_rental_totals(inputs: Inputs) -> DataFrame:
    """Per exact label (NULL its own group): labelled rentals and distinct renting customers."""
    return label_counts(inputs).groupBy("name").agg(
        F.sum("rentals").alias("rentals"), F.count("customer_id").alias("customers")
    )


def favourite_category_distribution(summary: DataFrame) -> DataFrame:
    """Customers per (favourite, readable status), NULLs forming their own groups."""
    return summary.groupBy("preferred_category", "status").agg(F.count(F.lit(1)).alias("customers"))


def tied_favourites(inputs: Inputs) -> DataFrame:
    """Customers whose top count is shared by two or more labels, with all tied labels."""
    counts = label_counts(inputs).where(F.col("name").isNotNull())
    top = counts.withColumn("_top", F.max("rentals").over(Window.partitionBy("customer_id")))
    tied = top.where(F.col("rentals") == F.col("_top"))
    grouped = tied.groupBy("customer_id").agg(
        F.max("rentals").alias("top_rentals"),
        F.sort_array(F.collect_list("name")).alias("labels"),
    )
    return grouped.where(F.size("labels") >= 2).withColumn("chosen", F.col("labels")[0])


def top3_categories_per_customer(inputs: Inputs, k: int = 3) -> DataFrame:
    """Each customer's ``k`` most rented labels, ranked by count then name."""
    ranked = ranked_labels(label_counts(inputs)).where(F.col("rank") <= k)
    return ranked.select("customer_id", F.col("rank").cast("int").alias("rank"), "name", "rentals")


def win_back_list(summary: DataFrame) -> DataFrame:
    """Inactive customers with a usable email (trimmed, lower-cased) and a known favourite."""
    email = normalise_email(F.col("email"))
    return summary.where(
        (F.col("status") == "Inactive") & F.col("preferred_category").isNotNull() & (F.length(email) > 0)
    ).select("customer_id", "first_name", "last_name", email.alias("email"), "preferred_category")


def new_release_mailing(inputs: Inputs, summary: DataFrame, release_year: int | None = None) -> DataFrame:
    """Active customers with an email, paired with their favourite category's films of one release year."""
    film = inputs.film
    if release_year is None:
        release_year = film.agg(F.max("release_year")).first()[0]
    films = (
        film.where(F.col("release_year") == release_year)
        .select("film_id", "title")
        .join(inputs.film_category.select("film_id", "category_id"), "film_id")
        .join(inputs.category.select("category_id", F.col("name").alias("preferred_category")), "category_id")
        .select("film_id", "title", "preferred_category")
        .dropDuplicates(["film_id", "preferred_category"])
    )
    customers = summary.where((F.col("status") == "Active") & F.col("email").isNotNull()).select(
        "customer_id", "preferred_category"
    )
    return customers.join(films, "preferred_category").select(
        "customer_id", "film_id", "title", "preferred_category"
    )


def favourite_by_store(inputs: Inputs) -> DataFrame:
    """Customers per home store and favourite category."""
    pref = favourites(label_counts(inputs), out="favourite")
    return (
        pref.join(inputs.patron.select("customer_id", "store_id"), "customer_id")
        .groupBy("store_id", "favourite")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def favourite_by_signup_cohort(inputs: Inputs) -> DataFrame:
    """Customers per sign-up year and favourite category."""
    pref = favourites(label_counts(inputs), out="favourite")
    cohort = inputs.patron.select("customer_id", F.year("create_date").alias("cohort_year"))
    return pref.join(cohort, "customer_id").groupBy("cohort_year", "favourite").agg(
        F.count(F.lit(1)).alias("customers")
    )


def customer_category_diversity(inputs: Inputs) -> DataFrame:
    """Distinct labels per customer, labelled total and the favourite's share of it."""
    counts = label_counts(inputs).where(F.col("name").isNotNull())
    return counts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("distinct_labels"),
        F.sum("rentals").alias("total"),
        (F.max("rentals") / F.sum("rentals")).cast("double").alias("favourite_share"),
    )


def validate_summary_limits(summary: DataFrame) -> DataFrame:
    """One row per customer and summary column whose value exceeds its declared length."""
    entries = F.array(*[
        F.struct(
            F.lit(column).alias("column_name"),
            F.length(F.col(column)).cast("int").alias("value_length"),
            F.lit(limit).cast("int").alias("max_length"),
        )
        for column, limit in SUMMARY_LIMITS.items()
    ])
    exploded = summary.select("customer_id", F.explode(entries).alias("e"))
    return exploded.select("customer_id", "e.*").where(F.col("value_length") > F.col("max_length"))


def unlisted_favourites(inputs: Inputs) -> DataFrame:
    """Customers whose favourite is not exactly one of the sixteen report labels, with its count.

    The favourite and its count come out of one aggregation (the winning
    ``(-count, name)`` struct), so the counts are not joined back.
    """
    best = label_counts(inputs).groupBy("customer_id").agg(favourite_struct().alias("best"))
    pref = best.select(
        "customer_id", F.col("best.label").alias("favourite"), (-F.col("best.neg")).alias("favourite_rentals")
    )
    return pref.where(F.col("favourite").isNotNull() & ~F.col("favourite").isin(LABELS))


def unknown_status_customers(report: DataFrame) -> DataFrame:
    """Report customers whose status code is NULL or neither 0 nor 1."""
    status = F.col("status")
    return report.where(status.isNull() | ~status.isin(0, 1)).select(
        "customer_id", status.alias("status_code"), "total_rentals"
    )


def shared_email_patrons(patron: DataFrame) -> DataFrame:
    """Normalised emails shared by two or more patrons, with the patrons' ids in ascending order."""
    emails = patron.where(F.col("email").isNotNull()).select("customer_id", normalise_email(F.col("email")).alias("email"))
    shared = emails.groupBy("email").agg(F.count(F.lit(1)).alias("patrons")).where(F.col("patrons") >= 2)
    return emails.join(shared, "email").groupBy("email", "patrons").agg(
        F.sort_array(F.collect_list("customer_id")).alias("customer_ids")
    )


def _label_fold_map():
    pairs = []
    for label in LABELS:
        pairs += [F.lit(fold_text(label)), F.lit(label)]
    return F.create_map(*pairs)


def normalised_categories(category: DataFrame) -> DataFrame:
    """Category rows with ``report_label``: the report label a name folds onto, else NULL."""
    folded = fold_label(F.col("name"))
    return category.withColumn("report_label", _label_fold_map()[folded])


def category_label_variants(inputs: Inputs) -> DataFrame:
    """Category rows that match a report label only loosely, with their labelled rentals."""
    variants = normalised_categories(inputs.category).where(
        F.col("report_label").isNotNull() & (F.col("name") != F.col("report_label"))
    ).select("category_id", "name", "report_label")
    labels = copy_labels(inputs, with_category_id=True).join(
        variants.select("category_id"), "category_id", "left_semi"
    )
    facts = inputs.rental.select("customer_id", "inventory_id").join(labels, "inventory_id")
    per_customer = facts.groupBy("customer_id", "category_id").agg(F.count(F.lit(1)).alias("n"))
    per_category = keep_known_customers(per_customer, inputs).groupBy("category_id").agg(
        F.sum("n").alias("labelled_rentals")
    )
    return variants.join(per_category, "category_id", "left").select(
        "category_id", "name", "report_label",
        F.coalesce(F.col("labelled_rentals"), F.lit(0)).cast("bigint").alias("labelled_rentals"),
    )


def preferred_category_normalised(inputs: Inputs) -> DataFrame:
    """Favourite after folding label variants into their report label (folding the small category table)."""
    category = normalised_categories(inputs.category).select(
        "category_id", F.coalesce(F.col("report_label"), F.col("name")).alias("name"), "last_update"
    )
    from dataclasses import replace

    return favourites(label_counts(replace(inputs, category=category)))


def copies_in_category(inputs: Inputs, name: str = "Sports") -> DataFrame:
    """For one exact label, the copies rented in it: rentals and distinct customers per copy."""
    facts = labelled_facts(inputs).where(F.col("name") == name)
    per_customer = facts.groupBy("inventory_id", "film_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    known = keep_known_customers(per_customer, inputs)
    return known.groupBy("inventory_id", "film_id").agg(
        F.sum("n").alias("rentals"), F.count(F.lit(1)).alias("customers")
    )


def preferred_category_as_of(inputs: Inputs, cutoff: dt.datetime = dt.datetime(2024, 1, 1)) -> DataFrame:
    """Favourites counting only rentals dated before ``cutoff`` (dimensions as they are now)."""
    before = inputs.rental.where(F.col("rental_date") < F.lit(cutoff).cast("timestamp_ntz"))
    return favourites(label_counts(inputs.with_rental(before)))


def monthly_category_rentals(inputs: Inputs) -> DataFrame:
    """Labelled rentals and distinct customers per calendar month and exact label."""
    months = inputs.rental.withColumn("month", F.trunc(F.col("rental_date").cast("date"), "month"))
    counts = label_counts(inputs.with_rental(months), keys=("month",))
    return counts.groupBy("month", "name").agg(F.sum("rentals").alias("rentals"), F.count(F.lit(1)).alias("customers"))


def film_popularity_by_category(inputs: Inputs, k: int = 10) -> DataFrame:
    """The ``k`` most rented films per non-NULL label, by rentals then film id."""
    facts = known_facts(inputs).where(F.col("name").isNotNull())
    per_film = facts.groupBy("name", "film_id").agg(F.count(F.lit(1)).alias("rentals"))
    top = top_k_per_group(
        per_film, ["name"], [F.col("rentals").desc(), F.col("film_id").asc()], k, salt_of=F.col("film_id")
    )
    titles = inputs.film.select("film_id", "title")
    return top.join(titles, "film_id").select("name", "rank", "film_id", "title", "rentals")


def rentals_per_customer_histogram(report: DataFrame) -> DataFrame:
    """Customers and rentals per power-of-two bucket of ``total_rentals`` (0 is its own bucket)."""
    t = F.col("total_rentals").cast("bigint")
    bucket = F.when(t == 0, F.lit(0).cast("bigint")).otherwise(
        F.expr("shiftleft(1L, length(bin(cast(total_rentals as bigint))) - 1)")
    )
    return report.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum(t).alias("rentals")
    )


def house_account_share(report: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` heaviest customers with their share of all labelled rentals.

    The per-customer totals are computed once and kept by a reliable
    checkpoint (``spark.checkpoint.dir``), one row per customer; the top rows
    come from a distributed take-ordered over them (each partition keeps its
    best ``k``), and the grand total from a one-row aggregate; both are
    combined in a final window over at most ``k + 1`` rows.
    """
    totals = report.select("customer_id", "total_rentals").checkpoint()
    top = totals.orderBy(
        F.col("total_rentals").desc(), F.col("customer_id").asc()
    ).limit(k).withColumn("_grand", F.lit(None).cast("bigint"))
    grand = totals.agg(F.sum("total_rentals").cast("bigint").alias("_grand")).select(
        F.lit(None).cast("bigint").alias("customer_id"), F.lit(None).cast("int").alias("total_rentals"), "_grand"
    )
    everything = Window.partitionBy(F.lit(0))
    ordered = Window.partitionBy(F.lit(0)).orderBy(F.col("total_rentals").desc(), F.col("customer_id").asc())
    both = top.unionByName(grand).withColumn("_grand", F.max("_grand").over(everything))
    ranked = both.where(F.col("customer_id").isNotNull()).withColumn("rank", F.row_number().over(ordered).cast("int"))
    return ranked.select("rank", "customer_id", "total_rentals", (F.col("total_rentals") / F.col("_grand")).alias("share"))


def category_pair_affinity(inputs: Inputs) -> DataFrame:
    """Per unordered pair of exact labels, customers renting both, and customers renting each.

    A customer's labels are distinct, so the category table bounds them and the
    pairs they form; pairs are counted map-side before the shuffle.
    """
    held = label_counts(inputs).where(F.col("name").isNotNull()).select("customer_id", "name")
    labels = held.groupBy("customer_id").agg(F.sort_array(F.collect_list("name")).alias("labels"))
    first = labels.select(F.posexplode("labels").alias("at", "name_a"), "labels")
    pairs = first.select("name_a", F.explode(F.slice("labels", F.col("at") + 2, F.size("labels"))).alias("name_b"))
    counted = pairs.groupBy("name_a", "name_b").agg(F.count(F.lit(1)).alias("customers"))
    per_label = held.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    a = per_label.select(F.col("name").alias("name_a"), F.col("n").alias("customers_a"))
    b = per_label.select(F.col("name").alias("name_b"), F.col("n").alias("customers_b"))
    return counted.join(a, "name_a").join(b, "name_b").select("name_a", "name_b", "customers", "customers_a", "customers_b")


def yearly_favourite_snapshots(inputs: Inputs) -> DataFrame:
    """Each customer's favourite and labelled total as at every year end of the history.

    One pass over the per-(customer, year, label) counts: a running sum per
    (customer, label) ordered by year gives the label's count at each year
    with rentals, and that count holds until the label's next such year (or
    the last year of the history).  Each window partition holds one label of
    one customer, at most one row per year.
    """
    rental = inputs.rental.withColumn("year", F.year("rental_date"))
    bounds = inputs.rental.agg(F.year(F.max("rental_date")).alias("hi")).first()
    if bounds["hi"] is None:
        return rental.sparkSession.createDataFrame([], "customer_id bigint, year int, total_rentals bigint, favourite string")
    last_year = int(bounds["hi"])
    yearly = label_counts(inputs.with_rental(rental), keys=("year",))
    by_label = Window.partitionBy("customer_id", "name").orderBy("year")
    held = yearly.select(
        "customer_id", "name", "year",
        F.sum("rentals").over(by_label.rowsBetween(Window.unboundedPreceding, 0)).alias("rentals"),
        F.lead("year").over(by_label).alias("next_year"),
    )
    spread = held.select(
        "customer_id", "name", "rentals",
        F.explode(F.sequence(F.col("year"), F.coalesce(F.col("next_year") - 1, F.lit(last_year)))).alias("year"),
    )
    return spread.groupBy("customer_id", "year").agg(
        F.sum(F.when(F.col("name").isNotNull(), F.col("rentals")).otherwise(0)).cast("bigint").alias("total_rentals"),
        favourite_expr().alias("favourite"),
    ).select("customer_id", F.col("year").cast("int").alias("year"), "total_rentals", "favourite")


def approx_customers_per_category(inputs: Inputs, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per exact label (HyperLogLog++, relative error ``rsd``)."""
    return keep_known_customers(labelled_facts(inputs), inputs).groupBy("name").agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers_approx")
    )


QUANTILE_PROBABILITIES = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def approx_total_rentals_quantiles(report: DataFrame, probabilities: Sequence[float] = tuple(QUANTILE_PROBABILITIES)) -> DataFrame:
    """Approximate quantiles of ``total_rentals`` (Greenwald-Khanna sketch, rank error 1/10000)."""
    q = report.agg(F.percentile_approx("total_rentals", list(probabilities), 10000).alias("q"))
    zipped = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"), F.col("q").alias("value"))
    return q.select(F.explode(zipped).alias("z")).select(
        F.col("z.p").cast("double").alias("p"), F.col("z.value").cast("bigint").alias("value")
    )


def sampled_detailed_report(inputs: Inputs, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Each report customer kept independently with probability ``fraction``.

    Customers are drawn by a seeded hash of their id, so the rentals of all
    others are dropped before the joins.
    """
    seed = random.getrandbits(31) if seed is None else seed
    drawn = F.pmod(F.xxhash64("customer_id", F.lit(seed)), F.lit(1_000_000)) < fraction * 1_000_000
    return detailed_report(inputs.with_rental(inputs.rental.where(drawn))).select(
        "customer_id", "total_rentals", "preferred_film_category"
    )


def approx_film_heavy_hitters(inputs: Inputs, support: float = 0.002) -> DataFrame:
    """Films rented in at least about ``support`` of all joined rentals, with their counts.

    Counts are exact (map-side combined per film, one pass over the
    rentals, kept by a reliable checkpoint so the total and the filter read
    the same per-film rows); films at or above ``0.75 * support`` of the
    total are reported, which includes every film at ``support`` and
    excludes every film below half of it.
    """
    joined = inputs.rental.select("inventory_id").join(inputs.inventory.select("inventory_id", "film_id"), "inventory_id")
    per_film = joined.groupBy("film_id").agg(F.count(F.lit(1)).alias("rentals_approx")).checkpoint()
    total = per_film.agg(F.sum("rentals_approx")).scalar()
    return per_film.where(F.col("rentals_approx") >= total * (0.75 * support))


def detailed_report_deduplicated(inputs: Inputs) -> DataFrame:
    """Detailed report with repeated rental rows counted once.

    Rows that share a ``rental_id`` are copies of one another, so keeping one
    row per ``rental_id`` equals keeping one row per distinct row, and only
    the id and the two join keys are shuffled.
    """
    once = inputs.rental.select("rental_id", "customer_id", "inventory_id").dropDuplicates(["rental_id"])
    return detailed_report(inputs.with_rental(once))


def summary_from_inputs(inputs: Inputs) -> DataFrame:
    return summary_report(detailed_report(inputs))


# SQL (DuckDB dialect) stating what the analyses above return.
def _with_favourites(rental_source: str = "rental") -> str:
    from affinity.operators.labelling import LABELLED_RENTALS_CTE
    from affinity.operators.preference import FAVOURITE_CTES

    cte = LABELLED_RENTALS_CTE.replace("from rental r", f"from {rental_source} r")
    return "with " + cte + "," + FAVOURITE_CTES


def _with_summary() -> str:
    from affinity.operators.reports import SUMMARY_REPORT_SQL

    return "with summary as (" + SUMMARY_REPORT_SQL + ")\n"


def _with_report() -> str:
    from affinity.operators.reports import DETAILED_REPORT_SQL

    return "with report as (" + DETAILED_REPORT_SQL + ")\n"


_LABEL_LIST = ", ".join(f"'{label}'" for label in LABELS)

CUSTOMER_CATEGORY_MATRIX_SQL = _with_favourites() + "select customer_id, " + ", ".join(
    f"count(*) filter (where name = '{label}') as \"{col}\"" for label, col in REPORT_LABELS
) + f""", count(*) filter (where name is not null and name not in ({_LABEL_LIST})) as other_labels,
  count(*) filter (where name is null) as unlabelled
from labelled group by customer_id"""

CATEGORY_RENTAL_TOTALS_SQL = _with_favourites() + """select name, count(*) as rentals, count(distinct customer_id) as customers
from labelled group by name"""

FAVOURITE_CATEGORY_DISTRIBUTION_SQL = _with_summary() + """select preferred_category, status, count(*) as customers
from summary group by preferred_category, status"""

TIED_FAVOURITES_SQL = _with_favourites() + """, tops as (select customer_id, max(rentals) as top from counts where name is not null group by customer_id)
select c.customer_id, t.top as top_rentals, list_sort(list(c.name)) as labels, min(c.name) as chosen
from counts c join tops t on c.customer_id = t.customer_id and c.rentals = t.top
where c.name is not null group by c.customer_id, t.top having count(*) >= 2"""

TOP3_CATEGORIES_PER_CUSTOMER_SQL = _with_favourites() + """select customer_id, cast(rk as integer) as rank, name, rentals
from ranked where rk <= 3"""

WIN_BACK_LIST_SQL = _with_summary() + """select customer_id, first_name, last_name, lower(trim(email)) as email, preferred_category
from summary where status = 'Inactive' and preferred_category is not null and length(trim(email)) > 0"""

NEW_RELEASE_MAILING_SQL = _with_summary() + """, films as (
  select distinct f.film_id, f.title, c.name
  from film f join film_category fc on f.film_id = fc.film_id join category c on fc.category_id = c.category_id
  where f.release_year = (select max(release_year) from film))
select distinct s.customer_id, f.film_id, f.title, s.preferred_category
from summary s join films f on f.name = s.preferred_category
where s.status = 'Active' and s.email is not null"""

FAVOURITE_BY_STORE_SQL = _with_favourites() + """select p.store_id, f.mode as favourite, count(*) as customers
from favourite f join patron p on f.customer_id = p.customer_id group by p.store_id, f.mode"""

FAVOURITE_BY_SIGNUP_COHORT_SQL = _with_favourites() + """select cast(year(p.create_date) as integer) as cohort_year, f.mode as favourite, count(*) as customers
from favourite f join patron p on f.customer_id = p.customer_id group by 1, 2"""

CUSTOMER_CATEGORY_DIVERSITY_SQL = _with_favourites() + """select customer_id, count(*) as distinct_labels, cast(sum(rentals) as bigint) as total,
  cast(max(rentals) as double) / sum(rentals) as favourite_share
from counts where name is not null group by customer_id"""

VALIDATE_SUMMARY_LIMITS_SQL = _with_summary() + " union all ".join(
    f"select customer_id, '{col}' as column_name, cast(length({col}) as integer) as value_length, "
    f"{limit} as max_length from summary where length({col}) > {limit}\n"
    for col, limit in SUMMARY_LIMITS.items()
)

UNLISTED_FAVOURITES_SQL = _with_favourites() + f"""select f.customer_id, f.mode as favourite, c.rentals as favourite_rentals
from favourite f join counts c on c.customer_id = f.customer_id and c.name = f.mode
where f.mode not in ({_LABEL_LIST})"""

UNKNOWN_STATUS_CUSTOMERS_SQL = _with_report() + """select customer_id, status as status_code, total_rentals
from report where status is null or status not in (0, 1)"""

SHARED_EMAIL_PATRONS_SQL = """select lower(trim(email)) as email, count(*) as patrons, list_sort(list(customer_id)) as customer_ids
from patron where email is not null group by 1 having count(*) >= 2"""

_FOLD = "strip_accents(lower(trim({x})))"

CATEGORY_LABEL_VARIANTS_SQL = _with_favourites() + f""", labels(report_label) as (values {", ".join(f"('{label}')" for label in LABELS)}),
variants as (
  select c.category_id, c.name, l.report_label from category c join labels l
  on {_FOLD.format(x="c.name")} = {_FOLD.format(x="l.report_label")} where c.name <> l.report_label)
select v.category_id, v.name, v.report_label, count(x.category_id) as labelled_rentals
from variants v left join labelled x on x.category_id = v.category_id
group by v.category_id, v.name, v.report_label"""

PREFERRED_CATEGORY_NORMALISED_SQL = _with_favourites(
).replace(
    "join category c on fc.category_id = c.category_id",
    f"""join (select c0.category_id, coalesce(l.report_label, c0.name) as name from category c0
           left join (values {", ".join(f"('{label}')" for label in LABELS)}) l(report_label)
           on {_FOLD.format(x="c0.name")} = {_FOLD.format(x="l.report_label")}) c on fc.category_id = c.category_id""",
) + "select customer_id, mode from favourite"

COPIES_IN_CATEGORY_SQL = _with_favourites() + """select inventory_id, film_id, count(*) as rentals, count(distinct customer_id) as customers
from labelled where name = 'Sports' group by inventory_id, film_id"""

PREFERRED_CATEGORY_AS_OF_SQL = _with_favourites(
    "(select * from rental where rental_date < timestamp '2024-01-01 00:00:00')"
) + "select customer_id, mode from favourite"

MONTHLY_CATEGORY_RENTALS_SQL = _with_favourites() + """select cast(date_trunc('month', rental_date) as date) as month, name,
  count(*) as rentals, count(distinct customer_id) as customers
from labelled group by 1, 2"""

FILM_POPULARITY_BY_CATEGORY_SQL = _with_favourites() + """, per_film as (select name, film_id, count(*) as rentals from labelled where name is not null group by name, film_id),
top as (select *, row_number() over (partition by name order by rentals desc, film_id) as rk from per_film)
select t.name, cast(t.rk as integer) as rank, t.film_id, f.title, t.rentals
from top t join film f on f.film_id = t.film_id where t.rk <= 10"""

RENTALS_PER_CUSTOMER_HISTOGRAM_SQL = _with_report() + """select cast(case when total_rentals = 0 then 0 else 1 << (length(bin(total_rentals)) - 1) end as bigint) as bucket,
  count(*) as customers, cast(sum(total_rentals) as bigint) as rentals
from report group by 1"""

HOUSE_ACCOUNT_SHARE_SQL = _with_report() + """, ranked as (
  select customer_id, total_rentals, row_number() over (order by total_rentals desc, customer_id) as rk,
         total_rentals / sum(total_rentals) over () as share from report)
select cast(rk as integer) as rank, customer_id, total_rentals, share from ranked where rk <= 20"""

CATEGORY_PAIR_AFFINITY_SQL = _with_favourites() + """, sets as (select distinct customer_id, name from labelled where name is not null),
per_label as (select name, count(*) as n from sets group by name)
select a.name as name_a, b.name as name_b, count(*) as customers, pa.n as customers_a, pb.n as customers_b
from sets a join sets b on a.customer_id = b.customer_id and a.name < b.name
join per_label pa on pa.name = a.name join per_label pb on pb.name = b.name
group by a.name, b.name, pa.n, pb.n"""

YEARLY_FAVOURITE_SNAPSHOTS_SQL = _with_favourites() + """, years as (select unnest(range(year(min(rental_date)), year(max(rental_date)) + 1)) as y from rental),
snap as (select y.y as year, l.customer_id, l.name, count(*) as n
  from years y join labelled l on l.rental_date < make_timestamp(cast(y.y + 1 as bigint), 1, 1, 0, 0, 0)
  group by 1, 2, 3),
ranked_snap as (select *, row_number() over (partition by customer_id, year order by n desc, name) as rk
  from snap where name is not null)
select k.customer_id, cast(k.year as integer) as year,
  cast(coalesce(sum(k.n) filter (where k.name is not null), 0) as bigint) as total_rentals,
  max(r.name) as favourite
from snap k left join ranked_snap r on r.customer_id = k.customer_id and r.year = k.year and r.rk = 1
group by k.customer_id, k.year"""
