"""Text expressions: header-name normalisation and rider-class harmonisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of characters that are not Unicode letters, digits or underscore.
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"
OUTER_SPACE = r"^\s+|\s+$"
OUTER_UNDERSCORES = r"^_+|_+$"

# Rider vocabularies: the pre-2023 `Subscriber`/`Customer` and the later `member`/`casual`.
MEMBER_WORDS = ("member", "subscriber")
CASUAL_WORDS = ("casual", "customer")


def strip_space(c: Column) -> Column:
    """Remove outer white space of any kind (Spark's ``trim`` only removes blanks)."""
    return F.regexp_replace(c, "(?U)" + OUTER_SPACE, "")


def normalize_name(c: Column) -> Column:
    """Trim, lower-case, turn each run of non-word characters into ``_``, strip outer ``_``.

    Unicode letters and digits are word characters; inner underscores are not collapsed,
    so normalising twice equals normalising once.
    """
    lowered = F.lower(strip_space(c))
    return F.regexp_replace(F.regexp_replace(lowered, NON_WORD_RUN, "_"), OUTER_UNDERSCORES, "")


def rider_class(member_type: Column) -> Column:
    """One rider class over both vocabularies; anything unrecognised is NULL."""
    word = F.lower(strip_space(member_type))
    return (
        F.when(word.isin(*MEMBER_WORDS), F.lit("member"))
        .when(word.isin(*CASUAL_WORDS), F.lit("casual"))
        .otherwise(F.lit(None).cast("string"))
    )
