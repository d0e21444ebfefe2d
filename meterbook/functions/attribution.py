"""Rule tables as column expressions.

Attribution rules are small, ordered and fixed per site, so they compile to ``CASE``
chains and map lookups that run inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterbook.config import DEFAULT_SITE, Site


def contains_home_any_case(c: Column, site: Site = DEFAULT_SITE) -> Column:
    """Organisation or e-mail containing the home word in any case."""
    return F.lower(c).contains(site.home_word.lower())


def contains_home_exact(c: Column, site: Site = DEFAULT_SITE) -> Column:
    """E-mail containing the home word exactly as written (case-sensitive)."""
    return c.contains(site.home_word)


def department_faculty(department: Column, site: Site = DEFAULT_SITE) -> Column:
    """Lower-cased department: an exact alias wins, else the first substring rule found,
    else Unknown. NULL stays NULL."""
    d = F.lower(department)
    aliases = F.create_map(*itertools.chain.from_iterable((F.lit(k), F.lit(v)) for k, v in site.department_aliases))
    chain = None
    for sub, fac in site.department_substrings:
        chain = F.when(d.contains(sub), F.lit(fac)) if chain is None else chain.when(d.contains(sub), F.lit(fac))
    by_rule = chain.otherwise(F.lit("Unknown"))
    return F.when(d.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.try_element_at(aliases, d), by_rule)
    )


def department_number_bin(number: Column, site: Site = DEFAULT_SITE) -> Column:
    """Faculty of one department number by its first three characters; Other if not binned."""
    head = F.substring(number, 1, 3)
    n = F.when(F.length(head) == 3, head.try_cast("int"))
    chain = F.when(n.isNull() | (n < F.lit(site.department_number_floor)), F.lit("Other"))
    for bound, fac in site.department_number_bins:
        chain = chain.when(n < bound, F.lit(fac))
    return chain.otherwise(F.lit("Other"))


def department_numbers_faculties(numbers: Column, site: Site = DEFAULT_SITE) -> Column:
    """Distinct bins of a list of department numbers, in order of first appearance; [] for NULL."""
    return F.array_distinct(F.transform(F.coalesce(numbers, F.array().cast("array<string>")),
                                        lambda x: department_number_bin(x, site)))


def for_code_faculty(code: Column, site: Site = DEFAULT_SITE) -> Column:
    """Faculty of a field-of-research code: first matching prefix rule; else Unknown."""
    chain = None
    for fac, prefixes in site.for_code_prefixes:
        for p in prefixes:
            cond = code.startswith(p)
            chain = F.when(cond, F.lit(fac)) if chain is None else chain.when(cond, F.lit(fac))
    return F.when(code.isNull() | (code == ""), F.lit("Unknown")).otherwise(chain.otherwise(F.lit("Unknown")))


def dominant_pick(p1: Column, p2: Column, p3: Column) -> Column:
    """Which of three research codes has the largest percentage: ties go to 2, then 3;
    any NULL percentage gives 1."""
    return (
        F.when(p1.isNull() | p2.isNull() | p3.isNull(), F.lit(1))
        .when((p2 >= p1) & (p2 >= p3), F.lit(2))
        .when((p3 >= p1) & (p3 >= p2), F.lit(3))
        .otherwise(F.lit(1))
    )


def dominant_code(c1: Column, c2: Column, c3: Column, pick: Column) -> Column:
    return F.when(pick == 2, c2).when(pick == 3, c3).otherwise(c1)


def suborg_label(suborg: Column, labels: tuple[str, ...]) -> Column:
    """Sub-organisation code 1..n -> its label; NULL outside."""
    chain = None
    for i, lab in enumerate(labels, start=1):
        chain = F.when(suborg == i, F.lit(lab)) if chain is None else chain.when(suborg == i, F.lit(lab))
    return chain


def email_key(c: Column) -> Column:
    """Normalised e-mail for lookups and distinct counts."""
    return F.lower(F.trim(c))
