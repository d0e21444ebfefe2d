"""Site configuration: the constants that tie the jobs to one institution.

Every job takes a ``Site``; nothing below is read from the data. A different
institution builds its own ``Site`` with its own patterns, cells and rule tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# The thirteen organisational units that cloud and HPC reports are broken down by.
FACULTIES: tuple[str, ...] = (
    "ABP", "External", "FBE", "FoA", "FoS", "MDHS", "MGSE", "MLS", "MSE", "Other", "Unknown", "VAS", "VCAMCM",
)

# Exact department aliases (lower case) -> faculty.
DEPARTMENT_ALIASES: tuple[tuple[str, str], ...] = (
    ("biochemistry", "MDHS"),
    ("chemistry", "FoS"),
    ("school of chemistry", "FoS"),
    ("faculty of arts", "FoA"),
    ("arts", "FoA"),
    ("economics", "FBE"),
    ("law school", "MLS"),
    ("architecture", "ABP"),
    ("optometry", "MDHS"),
    ("botany", "FoS"),
    ("zoology", "FoS"),
)

# Ordered substring rules for departments; the first substring found wins.
DEPARTMENT_SUBSTRINGS: tuple[tuple[str, str], ...] = (
    ("engineering", "MSE"),
    ("computing", "MSE"),
    ("medicine", "MDHS"),
    ("health", "MDHS"),
    ("veterinary", "VAS"),
    ("education", "MGSE"),
    ("physics", "FoS"),
    ("science", "FoS"),
    ("biochem", "FoS"),
)

# Department-number bins: (upper bound exclusive, faculty), applied to the first three digits
# from 100 upwards; anything outside [100, 900) or not numeric is Other.
DEPARTMENT_NUMBER_BINS: tuple[tuple[int, str], ...] = (
    (250, "FoA"),
    (300, "VAS"),
    (400, "FBE"),
    (460, "MSE"),
    (500, "MGSE"),
    (600, "MDHS"),
    (700, "FoS"),
    (730, "ABP"),
    (750, "MLS"),
    (780, "VCAMCM"),
    (900, "MDHS"),
)
DEPARTMENT_NUMBER_FLOOR = 100

# Field-of-research prefix rules in order; the first matching prefix wins.
FOR_CODE_PREFIXES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("MDHS", ("11", "0304", "0604", "0606", "0903", "1004", "1701", "1702")),
    ("MSE", ("01", "02", "06", "08", "09", "10")),
    ("MGSE", ("13",)),
    ("FoS", ("03", "04", "05")),
    ("FoA", ("19", "20", "22")),
    ("VAS", ("07",)),
    ("ABP", ("12",)),
    ("FBE", ("14", "1501", "1502")),
)

# Storage sub-organisation codes 1..11 of the home institution, in code order.
SUBORG_LABELS: tuple[str, ...] = (
    "ABP", "FBE", "FoA", "MGSE", "MSE", "MLS", "MDHS", "FoS", "VAS", "VCAMCM", "services",
)
# Labels of storage faculties for the by-faculty daily tables.
STORAGE_FACULTY_LABELS: tuple[str, ...] = ("external",) + SUBORG_LABELS + ("unknown",)

# Expected storage product labels.
EXPECTED_PRODUCT_LABELS: tuple[str, ...] = (
    "Computational.Home", "Market.Home", "Vault.Home.Object", "Market.Home.Mediastore",
    "Market.Home.Cluster", "Market.Partner.File", "Vault.Partner",
)


@dataclass(frozen=True)
class Site:
    """Constants of one institution."""

    home_word: str = "northgate"
    home_cells: tuple[str, ...] = ("cloud!hub", "cloud!hub-np", "cloud!hub-b", "cloud!hub-priv")
    private_cell: str = "cloud!hub-priv"
    expected_cells: tuple[str, ...] = (
        "cloud!hub", "cloud!hub-np", "cloud!hub-b", "cloud!hub-priv", "cloud!west-01", "cloud!west-02",
        "cloud!north", "cloud!south-a", "cloud!south-b", "cloud!isle", "cloud!central", "NULL",
    )
    cell_aliases: tuple[str, ...] = ("hub", "hub-np", "hub-b", "hub-priv")
    # storage product classes
    product_classes: tuple[tuple[str, tuple[int, ...]], ...] = (
        ("computational", (1,)),
        ("market", (4, 23, 24)),
        ("vault", (10,)),
    )
    capacity_contributors: tuple[str, ...] = ("national", "home", "co-funded")
    home_institution_id: int = 2
    chief_investigator_role: int = 293
    undated_ledger_day: dt.date = dt.date(2014, 11, 14)
    first_report_day: dt.date = dt.date(2012, 1, 1)
    faculties: tuple[str, ...] = FACULTIES
    department_aliases: tuple[tuple[str, str], ...] = DEPARTMENT_ALIASES
    department_substrings: tuple[tuple[str, str], ...] = DEPARTMENT_SUBSTRINGS
    department_number_bins: tuple[tuple[int, str], ...] = DEPARTMENT_NUMBER_BINS
    department_number_floor: int = DEPARTMENT_NUMBER_FLOOR
    for_code_prefixes: tuple[tuple[str, tuple[str, ...]], ...] = FOR_CODE_PREFIXES
    suborg_labels: tuple[str, ...] = SUBORG_LABELS
    expected_product_labels: tuple[str, ...] = EXPECTED_PRODUCT_LABELS
    mdhs_user_ids: tuple[int, ...] = ()  # HPC users missing in the roster who belong to MDHS

    @property
    def home_products(self) -> tuple[int, ...]:
        return tuple(p for _, ps in self.product_classes for p in ps)

    @property
    def storage_faculty_labels(self) -> tuple[str, ...]:
        return ("external",) + self.suborg_labels + ("unknown",)


DEFAULT_SITE = Site()
