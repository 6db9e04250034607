"""Patrons who registered several times under different spellings.

Patrons meet if their e-mail addresses, or their full names, are within one edit of each
other: each is looked up whole and with every single letter left out.  Those who meet are
compared field by field.  A field adds evidence for one person by how much likelier its
outcome is for two registrations of one person than for two people (Fellegi and Sunter).
The second is counted on pairs of a sample; the first is learned by
expectation-maximisation from the outcomes of all pairs that met.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.functions.columns import fold_label_udf
from affinity.operators.clusters import linked_groups

FIELDS = ("first_name", "last_name", "email")
#: Outcomes of a comparison; a missing value is no evidence.
MISSING, DIFFERENT, ONE_EDIT, EQUAL = range(4)
SAMPLE_PATRONS = 5000
ROUNDS = 30
#: Expected share of patrons with a second registration.
DUPLICATED = 0.05
#: In a group that meets, each is compared with the first and with so many before it in order of name.
NEIGHBOURS = 3


def _variants(value: Column) -> Column:
    """Hashes of a text and of it with each letter left out; texts within one edit share one."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(value)), lambda at: F.concat(F.substring(value, F.lit(1), at - 1), F.substring(value, at + 1, F.length(value))))
    return F.transform(F.array_append(shorter, value), lambda text: F.xxhash64(text))


def _outcome(one: Column, other: Column) -> Column:
    near = F.levenshtein(one, other, 1) >= 0
    return F.when(one.isNull() | other.isNull(), MISSING).when(one == other, EQUAL).when(near, ONE_EDIT).otherwise(DIFFERENT)


def _met(people: DataFrame) -> DataFrame:
    """Pairs of people who share a variant of their address or full name, with the outcome of each field."""
    row = F.struct("person", *FIELDS)
    by_email = people.where("email is not null").select(F.explode(_variants(F.col("email"))).alias("key"), row.alias("one"))
    name = F.concat_ws(" ", "first_name", "last_name")
    by_name = people.where("first_name is not null and last_name is not null").select(
        F.explode(_variants(name)).alias("key"), row.alias("one")
    )
    # An address and a name are never alike, so one kind of key needs no mark to keep it from the other.
    keyed = by_email.unionByName(by_name)
    order = Window.partitionBy("key").orderBy("one.last_name", "one.first_name", "one.person")
    before = F.array(F.first("one").over(order), *(F.lag("one", k).over(order) for k in range(1, NEIGHBOURS + 1)))
    near = keyed.select("one", F.array_distinct(before).alias("near"))
    pairs = near.select("one", F.explode("near").alias("other")).where("one.person <> other.person")
    ends = F.greatest("one.person", "other.person").alias("a"), F.least("one.person", "other.person").alias("b")
    return pairs.select(*ends, *(_outcome(F.col(f"one.{name}"), F.col(f"other.{name}")).alias(name) for name in FIELDS)).distinct()


def chance_outcomes(values: list[str | None]) -> np.ndarray:
    """Probability of each outcome for the values of two different people, from all pairs of a sample."""
    known = [value for value in values if value is not None]
    pairs = max(1, len(known) * (len(known) - 1) // 2)
    equal = sum(n * (n - 1) // 2 for n in Counter(known).values())
    variants = Counter(shorter for value in set(known) for shorter in {value, *(value[:k] + value[k + 1 :] for k in range(len(value)))})
    near = sum(n * (n - 1) // 2 for n in variants.values())
    counts = np.array([0, pairs, near + 1, equal + 1], float)
    return counts / counts.sum()


def learn_outcomes(patterns: np.ndarray, times: np.ndarray, chance: np.ndarray, prior: float) -> np.ndarray:
    """Probability of each outcome for two registrations of one person, by expectation-maximisation.

    ``patterns`` has one row of outcomes per pattern, seen ``times`` times among pairs
    that met.  A few imagined pairs keep rare outcomes possible.
    """
    imagined = np.array([0.0, 1.0, 3.0, 16.0])
    same = np.tile(imagined / imagined.sum(), (len(FIELDS), 1))
    for _ in range(ROUNDS):
        likely = 1 / (1 + 2.0 ** -evidence(patterns, same, chance, prior))
        for field in range(len(FIELDS)):
            seen = np.bincount(patterns[:, field], times * likely, 4) * (np.arange(4) != MISSING) + imagined
            same[field] = seen / seen.sum()
    return same


def evidence(patterns: np.ndarray, same: np.ndarray, chance: np.ndarray, prior: float) -> np.ndarray:
    """Base-2 logarithm of the odds that each pattern comes from one person."""
    bits = np.zeros(len(patterns)) + np.log2(prior)
    for field in range(len(FIELDS)):
        weight = np.zeros(4)
        weight[1:] = np.log2(same[field, 1:] / chance[field, 1:])
        bits += weight[patterns[:, field]]
    return bits


def duplicate_patron_clusters(patron: DataFrame) -> DataFrame:
    """``(customer_id, cluster_id)``: the smallest id of all registrations judged to be the same person.

    Case, outer spaces and accents are no difference.  Equal registrations with both names
    and an address are one from the start, so they cost nothing further on.
    """
    folded = patron.select("customer_id", *(F.nullif(fold_label_udf(name), F.lit("")).alias(name) for name in FIELDS))
    whole = F.when(F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("email").isNotNull(), F.lit(0)).otherwise(F.col("customer_id"))
    told = folded.withColumn("own", whole).checkpoint()
    people = told.groupBy("own", *FIELDS).agg(F.min("customer_id").alias("person")).checkpoint()
    met = _met(people).checkpoint()

    count = people.count()
    share = min(1.0, 1.2 * SAMPLE_PATRONS / max(1, count))
    sample = people.where(F.pmod(F.xxhash64("person"), F.lit(1 << 30)) < int(share * (1 << 30))).select(*FIELDS).limit(SAMPLE_PATRONS).toPandas()
    chance = np.array([chance_outcomes([None if pd.isna(v) else v for v in sample[name]]) for name in FIELDS])
    seen = np.array(met.groupBy(*FIELDS).count().collect(), np.int64).reshape(-1, len(FIELDS) + 1)
    patterns, prior = seen[:, :-1], 2 * DUPLICATED / max(1, count)
    bits = evidence(patterns, learn_outcomes(patterns, seen[:, -1], chance, prior), chance, prior)
    same = [tuple(pattern) for pattern, own in zip(patterns.tolist(), bits) if own > 0]
    judged = F.array(*(F.col(name) for name in FIELDS))
    links = met.where(F.array_contains(F.array(*(F.array(*map(F.lit, pattern)) for pattern in same)), judged)) if same else met.limit(0)

    roots = linked_groups(links.select("a", "b"))
    named = people.join(roots, people["person"] == roots["node"], "left").select("own", *FIELDS, F.coalesce("root", "person").alias("cluster_id"))
    alike = [told[name].eqNullSafe(named[name]) for name in ("own", *FIELDS)]
    return told.join(named, alike).select(told["customer_id"], "cluster_id")
