"""Text normalisation used by cleaning and by the shift key."""

from __future__ import annotations

import sys
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal number, surrounding white space allowed.
NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\z"

# Plain digits that always fit an int, as nearly all counts are written.
SHORT_INT_PATTERN = r"^[0-9]{1,9}\z"

# Letters that have case (upper, lower, title). Title-casing works on runs of
# these: the first letter of a run is upper-cased and the rest lower-cased.
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
CASED_RUNS_PATTERN = rf"[{_CASED}]+|[^{_CASED}]+"
CASED_START_PATTERN = rf"^[{_CASED}]"

# Runs of non-white-space characters, the tokens of a sign-up timestamp.
TOKEN_PATTERN = r"\S+"


def null_if_token(text: Column, tokens: Iterable[str], value: Column | None = None) -> Column:
    """Null when the text equals one of the null tokens, exactly; else `value`, by default the text.

    The byte length is compared first: it is stored with the text, so long
    texts (descriptions, comments) skip the set lookup, which would hash them.
    """
    values, value = list(tokens), text if value is None else value
    if not values:
        return value
    longest = max(len(v.encode("utf-8")) for v in values)
    is_token = (F.octet_length(text) <= F.lit(longest)) & text.isin(values)
    return F.when(is_token, F.lit(None)).otherwise(value)


def to_double(text: Column) -> Column:
    """Decimal text as a double; anything that is not a decimal number is null."""
    # Other texts give an empty group, which is no number either.
    return F.regexp_extract(text, NUMBER_PATTERN, 1).try_cast("double")


def to_int(text: Column) -> Column:
    """Decimal text with an integral value as an int; otherwise null."""
    value = to_double(text)
    integral = (value == F.floor(value)) & (F.abs(value) <= F.lit(2147483647.0))
    return F.when(text.rlike(SHORT_INT_PATTERN), text.try_cast("int")).when(integral, value.cast("int"))


@cache
def case_fold_tables() -> tuple[dict[str, str], dict[str, str]]:
    """Characters that full case folding changes beyond lower-casing.

    Derived from the Unicode data of the running Python: every character that
    lower-casing leaves alone but case folding maps elsewhere ('ß' to 'ss',
    'ς' to 'σ', lower-case Cherokee to upper-case). Returned as one map of
    one-character results and one of longer results.
    """
    single: dict[str, str] = {}
    multi: dict[str, str] = {}
    for cp in range(sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        folded = ch.casefold()
        if folded != ch and ch.lower() == ch:
            (single if len(folded) == 1 else multi)[ch] = folded
    return single, multi


def fold_case(text: Column) -> Column:
    """Full Unicode case folding, so that 'Straße', 'STRASSE' and 'strasse' agree.

    Lower-cases, then applies the characters whose folding goes further than
    their lower case. ASCII text has none, so it is only lower-cased. Nothing
    is trimmed, so spacing differences stay visible.
    """
    single, multi = case_fold_tables()
    folded = F.translate(F.lower(text), "".join(single), "".join(single.values()))
    # A loop over 'character, replacement' texts: written out, a hundred replacements are too much code to be compiled.
    longer = F.split(F.lit(",".join(ch + repl for ch, repl in multi.items())), ",")
    folded = F.aggregate(longer, folded, lambda done, pair: F.replace(done, F.substring(pair, 1, 1), F.substring(pair, 2, 9)))
    return F.when(text.rlike(r"^[\x00-\x7F]*\z"), F.lower(text)).otherwise(folded)


def title_case(text: Column) -> Column:
    """Upper-case each cased letter that follows a non-cased character.

    Every other cased letter is lower-cased and other characters stay, so
    'meadow fields' gives 'Meadow Fields', "o'neil-park" gives "O'Neil-Park"
    and '2nd field' gives '2Nd Field'.
    """
    runs = F.regexp_extract_all(text, F.lit(CASED_RUNS_PATTERN), 0)
    titled = F.transform(
        runs,
        lambda run: F.when(
            run.rlike(CASED_START_PATTERN),
            F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substring(run, 2, 2147483647))),
        ).otherwise(run),
    )
    plain = text.rlike(r"^[A-Za-z ]*\z")  # Spark's own function parts words at spaces only
    return F.when(plain, F.initcap(text)).when(text.isNotNull(), F.array_join(titled, ""))


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def timestamp_token_count(text: Column) -> Column:
    """Number of white-space separated tokens; 0 for null."""
    return F.coalesce(F.size(_tokens(text)), F.lit(0)).cast("int")


def timestamp_token(text: Column, index: int) -> Column:
    """The index-th (0-based) white-space separated token, null if missing."""
    # Matches once at most, at the start, so later tokens are not looked for.
    place = rf"^\s*+(?:\S++\s++){{{index}}}(\S++)"
    return F.get(F.regexp_extract_all(text, F.lit(place), 1), 0)


def has_two_tokens(text: Column) -> Column:
    """Whether there are two white-space separated tokens or more; false for null."""
    return F.coalesce(text.rlike(r"\S\s++\S"), F.lit(False))
