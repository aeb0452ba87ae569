"""Identifiers held by several people or cases, and cases that are one person.

Both look for rows that agree on a cleaned identifier. A placeholder number may
be held by a large share of all cases, so holders are never paired with each
other: counts combine before the shuffle, and each case is linked to one case
of its group only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodylink.functions.columns import blank_to_null
from custodylink.operators.components import component_roots

KINDS = {"PNC": "pnc_number", "CRO": "cro_number", "NOMS": "noms_number"}


def _held(table: DataFrame, holder: str, kinds: list[str]) -> DataFrame:
    """``holder``, ``date_of_birth``, ``kind`` and cleaned ``value``: one row per identifier a row holds."""
    entries = F.array(*[
        F.struct(F.lit(kind).alias("kind"), blank_to_null(F.col(KINDS[kind])).alias("value")) for kind in kinds
    ])
    return table.select(F.col(holder).alias("holder"), "date_of_birth", F.inline(entries)).filter(F.col("value").isNotNull())


def shared_identifiers(prisoners: DataFrame, cases: DataFrame) -> DataFrame:
    """PNC and CRO numbers held by at least two offender numbers or two cases.

    Counts the ``offenders`` and ``cases`` that hold each, and the different
    ``birth_dates`` among them: more than one hints at a placeholder or a typing
    error. Matching returns every case that holds such a number.
    """
    none = F.lit(None).cast("string")
    held = (
        _held(prisoners, "offender_no", ["PNC", "CRO"]).withColumns({"offender": F.col("holder"), "crn": none})
        .unionByName(_held(cases, "crn", ["PNC", "CRO"]).withColumns({"offender": none, "crn": F.col("holder")}))
    )
    return held.groupBy("kind", "value").agg(
        F.count_distinct("offender").alias("offenders"), F.count_distinct("crn").alias("cases"),
        F.count_distinct("date_of_birth").alias("birth_dates"),
    ).filter((F.col("offenders") >= 2) | (F.col("cases") >= 2))


def duplicate_case_groups(cases: DataFrame) -> DataFrame:
    """Groups of cases that are probably one person, so that they can be merged.

    Cases belong together when they agree on the birth date and on a PNC, CRO or
    offender number, directly or through other cases. One row per case of a
    group: ``group_crn`` (the smallest of the group), how many ``cases`` it has
    and how many different ``offender_numbers`` they hold.
    """
    held = _held(cases, "crn", list(KINDS)).filter(F.col("date_of_birth").isNotNull())
    first = held.groupBy("kind", "value", "date_of_birth").agg(F.min("holder").alias("b"), F.max("holder").alias("last"))
    links = held.join(first.filter("b != last"), ["kind", "value", "date_of_birth"]).select(F.col("holder").alias("a"), "b")
    roots = component_roots(links)
    members = roots.select(F.col("node").alias("crn"), F.col("root").alias("group_crn")).unionByName(
        roots.select(F.col("root").alias("crn"), F.col("root").alias("group_crn")).distinct()
    )
    numbered = members.join(cases.select("crn", blank_to_null(F.col("noms_number")).alias("number")), "crn")
    sizes = numbered.groupBy("group_crn").agg(
        F.count_distinct("crn").alias("cases"), F.count_distinct("number").alias("offender_numbers")
    )
    return members.join(sizes, "group_crn").select("crn", "group_crn", "cases", "offender_numbers")
