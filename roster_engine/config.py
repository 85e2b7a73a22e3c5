"""Run settings shared by the readers, the cleaning steps and the reports."""

from __future__ import annotations

from dataclasses import dataclass, field

# Texts that spreadsheet exports use for a missing value. A cell equal to one
# of these, exactly (case and spaces count), is read as null.
NULL_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

DEFAULT_EVENT = "Club Tournament Season"

# Sentinels written in place of missing person fields before the person id is
# hashed; they are part of the id, so they must not change between runs.
BLANK_NAME = " "
NO_EMAIL = "NONE"

@dataclass(frozen=True)
class RunConfig:
    """Parameters of one staffing run.

    `priority` names the sign-up columns that decide who gets a slot of an overbooked shift. None is
    the usual order, by task and first name; `assign.FIRST_COME` goes by sign-up time.
    """

    event: str = DEFAULT_EVENT
    null_tokens: tuple[str, ...] = field(default=NULL_TOKENS)
    strict: bool = True
    priority: tuple[str, ...] | None = None
