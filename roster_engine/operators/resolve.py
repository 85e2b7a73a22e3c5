"""One volunteer behind several person ids.

A person id is a hash of what somebody typed, so a new spelling gives a new id. Ids belong
together if they share a first name and an email address, or a first name and a phone number,
directly or through other ids. They are connected components of a graph whose
links run from ids to shared values, never between all ids of a value: a phone number that
thousands have typed gives thousands of links, not millions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roster_engine.config import NO_EMAIL
from roster_engine.functions.text import fold_case
from roster_engine.session import materialize

# A value's ids are linked in groups, and the groups with each other, so that no join meets one huge value.
GROUPS = 64


def _written(df: DataFrame) -> DataFrame:
    return materialize(df, "people")


def person_links(signups: DataFrame) -> DataFrame:
    """Pairs of ids (a, b) that belong together, enough of them to connect all that do.

    First names and emails are compared without case and outer spaces, phone numbers by their digits.
    Blank values and the 'no email' mark link nobody.
    """
    plain = lambda c: F.trim(fold_case(F.col(c)))
    email, phone = plain("email"), F.regexp_replace("phone", "[^0-9]", "")
    values = F.array(
        F.when((email != "") & (email != NO_EMAIL.lower()), F.struct(F.lit("email").alias("kind"), email.alias("value"))),
        F.when(phone != "", F.struct(F.lit("phone").alias("kind"), phone.alias("value"))),
    )
    named = signups.select("id", plain("first_name").alias("name"), F.explode(F.array_compact(values)).alias("shared"))
    typed = named.where("name <> ''").distinct().withColumn("part", F.pmod(F.hash("id"), F.lit(GROUPS)))
    group = ["name", "shared", "part"]
    firsts = _written(typed.groupBy(*group).agg(F.min("id").alias("first"), F.count("*").alias("ids")))
    within = typed.join(firsts.where("ids > 1"), group).select(F.col("id").alias("a"), F.col("first").alias("b"))
    leaders = firsts.groupBy("name", "shared").agg(F.collect_set("first").alias("firsts"))  # GROUPS ids at most
    between = leaders.select(F.explode("firsts").alias("a"), F.array_min("firsts").alias("b"))
    return within.union(between).where("a <> b").distinct()


def connected_ids(links: DataFrame) -> DataFrame:
    """Each linked id with `person_id`, the smallest id that it reaches.

    Every round gives an id the smallest label next to it and then that label's own label, so a chain
    of n links takes about log n rounds. Each round's labels are written, so a lost executor
    repeats one round at most.
    """
    both = _written(links.union(links.select("b", "a")))
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("person_id"))
    labels = _written(labels)
    changed = True
    while changed:
        seen = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id"))
        near = labels.join(seen.agg(F.min("person_id").alias("near")), "id").select(
            "id", F.col("person_id").alias("old"), F.least("person_id", "near").alias("next")
        )
        jumps = labels.select(F.col("id").alias("next"), "person_id")
        moved = _written(near.join(jumps, "next").select("id", "person_id", "old"))
        changed = not moved.where("person_id <> old").isEmpty()
        labels = moved.drop("old")
    return labels


def resolved_people(signups: DataFrame) -> DataFrame:
    """Every person id with the smallest id of the same volunteer, and how many ids the volunteer has."""
    labels = connected_ids(person_links(signups))
    found = signups.select("id").distinct().join(labels, "id", "left")
    people = _written(found.select("id", F.coalesce("person_id", "id").alias("person_id")))
    return people.join(people.groupBy("person_id").agg(F.count("*").alias("ids")), "person_id").select("id", "person_id", "ids")
