"""Stable person identifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def person_text(email: Column, who: Column, first_name: Column, last_name: Column) -> Column:
    """'email:who:first_name:last_name', the text that a person id is the hash of. It tells people apart as the id does."""
    return F.concat_ws(":", email, who, first_name, last_name)


def person_id(email: Column, who: Column, first_name: Column, last_name: Column) -> Column:
    """Lower-case hex SHA-256 of 'email:who:first_name:last_name' in UTF-8.

    Inputs are taken as they are (after the blank-name and no-email fills):
    case, spaces and Unicode form all count, so the same four values give the
    same id in every run and on every executor.
    """
    return F.sha2(person_text(email, who, first_name, last_name), 256)


def with_person_id(signups: DataFrame) -> DataFrame:
    """Add the `id` of cleaned sign-ups again, which were moved without it: no codec shortens a hash."""
    return signups.withColumn("id", person_id(*[F.col(c) for c in ("email", "who", "first_name", "last_name")]))


def packed_id(person: Column) -> Column:
    """A person id as its 32 bytes, half of its text, for rows that are shuffled. They sort as the texts do."""
    return F.unhex(person)


def unpacked_id(packed: Column) -> Column:
    """The person id that `packed_id` was given."""
    return F.lower(F.hex(packed))
