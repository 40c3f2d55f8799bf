"""Payment validation: blacklist on both parties, positive amount, renaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Party ids whose payments are refused, on either side (exact text).
BLACKLIST = ("666", "123", "234")


def listed(col: str, blacklist: Sequence[str] = BLACKLIST) -> Column:
    """True when ``col`` is exactly one of ``blacklist``; a null party is not."""
    return F.coalesce(F.col(col).isin(list(blacklist)), F.lit(False))


def passes(blacklist: Sequence[str] = BLACKLIST) -> Column:
    """The validation rule: no listed party, amount present and above zero."""
    return (~listed("user_id", blacklist) & ~listed("payee", blacklist)
            & F.col("amount").isNotNull() & (F.col("amount") > 0))


def rejection_reason(blacklist: Sequence[str] = BLACKLIST) -> Column:
    """The first rule a payment breaks, or null when it passes."""
    return (F.when(listed("user_id", blacklist), "blacklisted_payer")
            .when(listed("payee", blacklist), "blacklisted_payee")
            .when(F.col("amount").isNull(), "null_amount")
            .when(F.col("amount") <= 0, "not_positive"))


def validate(payments: DataFrame, blacklist: Sequence[str] = BLACKLIST) -> DataFrame:
    """Payments that pass, renamed to the validated form (payer becomes ``id``)."""
    return payments.where(passes(blacklist)).select(
        "*", F.col("user_id").alias("id")).drop("user_id")


def exclude_listed_parties(payments: DataFrame, blacklist: DataFrame,
                           id_col: str = "id") -> DataFrame:
    """Blacklist check against a table of ids instead of a fixed list.

    One anti join per party; a null party never matches, so it is kept.
    """
    ids = blacklist.select(F.col(id_col).alias("__listed")).distinct()
    out = payments.join(ids, payments["user_id"] == ids["__listed"], "left_anti")
    return out.join(ids, out["payee"] == ids["__listed"], "left_anti")
