"""Which faculty owns a person, project or research code.

Every look-up is a join or a column expression, never a per-row call: the directory
snapshot is reduced once to one row per normalised e-mail, and every rule set compiles to
a CASE chain or a map literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.config import DEFAULT_SITE, Site
from meterbook.functions import attribution as R
from meterbook.sources.tables import Extracts



def department_faculty(ex: Extracts, site: Site = DEFAULT_SITE) -> DataFrame:
    """Each distinct non-NULL department of the HPC people with its faculty."""
    return (
        ex.hpc_person.select("department").where(F.col("department").isNotNull()).distinct()
        .select("department", R.department_faculty(F.col("department"), site).alias("faculty"))
    )


def person_faculty_expr(email: Column, department: Column, site: Site = DEFAULT_SITE) -> Column:
    """Outsiders are External, blank departments Unknown, else the department's faculty."""
    return (
        F.when(email.isNull() | ~R.contains_home_exact(email, site), F.lit("External"))
        .when(department.isNull() | (F.trim(department) == ""), F.lit("Unknown"))
        .otherwise(R.department_faculty(department, site))
    )


def person_faculty(ex: Extracts, site: Site = DEFAULT_SITE) -> DataFrame:
    """Faculty of every HPC person from e-mail and department."""
    p = ex.hpc_person
    return p.select("user_id", person_faculty_expr(F.col("email"), F.col("department"), site).alias("faculty"))


def department_number_faculty(ex: Extracts, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per directory entry, its binned department numbers in first-seen order."""
    facs = R.department_numbers_faculties(F.col("department_numbers"), site)
    return ex.staff_directory.select(
        "entry_no",
        facs.alias("faculties"),
        F.coalesce(F.try_element_at(facs, F.lit(1)), F.lit("Unknown")).alias("first_faculty"),
    )


def directory_index(directory: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """One row per normalised directory mail: ``mail_key``, ``dir_faculties`` (distinct bins of
    all department numbers of all its entries, in entry and list order; may be empty) and
    ``dir_display_name`` (first display name of the first entry).

    Entries are never collected per mail: the numbers are binned first and only the distinct
    faculties of a mail (at most one per bin) are gathered, so a mail with very many entries
    costs no more memory than any other."""
    d = directory.select(
        R.email_key(F.col("mail")).alias("mail_key"), "entry_no", "department_numbers",
        F.try_element_at(F.col("display_names"), F.lit(1)).alias("first_name"),
    )
    # Entries without numbers are kept (faculty NULL) so their display names still count.
    nums = d.select(
        "mail_key", "entry_no", "first_name", F.posexplode_outer("department_numbers").alias("pos", "number")
    ).select(
        "mail_key", "entry_no", "first_name", F.struct("entry_no", "pos").alias("at"),
        F.when(F.col("number").isNotNull(), R.department_number_bin(F.col("number"), site)).alias("faculty"),
    )
    per_faculty = nums.groupBy("mail_key", "faculty").agg(
        F.min("at").alias("at"), F.min(F.struct("entry_no", "first_name")).alias("first_entry")
    )
    return per_faculty.groupBy("mail_key").agg(
        F.sort_array(F.collect_list(F.when(F.col("faculty").isNotNull(), F.struct("at", "faculty")))).alias("_f"),
        F.min("first_entry").alias("_e"),
    ).select(
        "mail_key",
        F.col("_f.faculty").alias("dir_faculties"),
        F.col("_e.first_name").alias("dir_display_name"),
    )


def with_directory_faculty(
    df: DataFrame, email: str, index: DataFrame, prefix: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Add ``{prefix}faculties``, ``{prefix}faculty`` and ``{prefix}display_name`` for e-mail column
    ``email``: NULL -> [Unknown]; not a home address -> [External]; no directory entry or no
    department numbers -> [Unknown]; else the directory's faculties."""
    key = f"_{prefix}key"
    # The index is joined as it is (not renamed), so several look-ups in one plan share
    # one build of it.
    j = df.withColumn(key, R.email_key(F.col(email))).join(index, F.col(key) == index["mail_key"], "left")
    e = F.col(email)
    home = e.isNotNull() & R.contains_home_exact(e, site)
    facs = (
        F.when(e.isNull(), F.array(F.lit("Unknown")))
        .when(~home, F.array(F.lit("External")))
        .when(F.coalesce(F.size("dir_faculties"), F.lit(0)) == 0, F.array(F.lit("Unknown")))
        .otherwise(F.col("dir_faculties"))
    )
    return (
        j.withColumn(f"{prefix}faculties", facs)
        .withColumn(f"{prefix}faculty", F.element_at(F.col(f"{prefix}faculties"), 1))
        .withColumn(f"{prefix}display_name", F.when(home, F.col("dir_display_name")))
        .drop(key, "mail_key", "dir_faculties", "dir_display_name")
    )


def directory_faculty(ex: Extracts, site: Site = DEFAULT_SITE) -> DataFrame:
    """Faculty and display name of each distinct cloud account e-mail."""
    emails = ex.cloud_account.select("email").where(F.col("email").isNotNull()).distinct()
    out = with_directory_faculty(emails, "email", directory_index(ex.staff_directory, site), "", site)
    return out.select("email", "faculties", "faculty", "display_name")


def dominant_research_code(ex: Extracts) -> DataFrame:
    """Per allocation revision, which of its three research codes dominates."""
    r = ex.allocation_revision
    return _with_dominant(r).select("id", "pick", "for_code")


def _with_dominant(r: DataFrame) -> DataFrame:
    pick = R.dominant_pick(F.col("for_percentage_1"), F.col("for_percentage_2"), F.col("for_percentage_3"))
    return r.withColumn("pick", pick).withColumn(
        "for_code",
        R.dominant_code(F.col("field_of_research_1"), F.col("field_of_research_2"), F.col("field_of_research_3"),
                        F.col("pick")),
    )


def for_code_faculty(ex: Extracts, site: Site = DEFAULT_SITE) -> DataFrame:
    """Faculty of each revision's dominant research code."""
    return _with_dominant(ex.allocation_revision).select(
        "id", "for_code", R.for_code_faculty(F.col("for_code"), site).alias("faculty")
    )


REVISION_COLUMNS = (
    "project_id", "id", "parent_request_id", "project_name", "contact_email", "chief_investigator", "submit_date",
    "modified_time", "end_date", "field_of_research_1", "field_of_research_2", "field_of_research_3",
    "for_percentage_1", "for_percentage_2", "for_percentage_3",
)


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """The revision in force per project: greatest ``modified_time`` (NULL lowest), ties to the
    greater id. A max over a struct: partial aggregation keeps a project with a very long
    history from landing whole in one task."""
    r = revisions.where(F.col("project_id").isNotNull() & (F.col("project_id") != ""))
    order = F.struct(
        F.col("modified_time").isNotNull().alias("_has"),
        F.col("modified_time").alias("_mt"),
        F.col("id").alias("_id"),
        F.struct(*[c for c in REVISION_COLUMNS if c != "project_id"]).alias("_row"),
    )
    return (
        r.groupBy("project_id").agg(F.max(order).alias("_m"))
        .select("project_id", "_m._row.*")
        .select(*REVISION_COLUMNS)
    )


def latest_allocation_revision(ex: Extracts) -> DataFrame:
    return latest_revisions(ex.allocation_revision)


def owner_fallback_faculty(ex: Extracts, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per allocated project: the chief investigator's faculty and name, else the contact's."""
    alloc = latest_revisions(ex.allocation_revision).select("project_id", "chief_investigator", "contact_email")
    idx = directory_index(ex.staff_directory, site)
    j = with_directory_faculty(alloc, "chief_investigator", idx, "ci_", site)
    j = with_directory_faculty(j, "contact_email", idx, "ct_", site)
    ci_ok = F.col("chief_investigator").isNotNull() & (F.col("ci_faculty") != "Unknown")
    ct_ok = F.col("ct_faculty") != "Unknown"
    return j.select(
        "project_id",
        F.when(ci_ok, F.col("ci_faculty")).when(ct_ok, F.col("ct_faculty")).otherwise(F.lit("Unknown")).alias("faculty"),
        F.when(ci_ok, F.col("ci_display_name")).when(ct_ok, F.col("ct_display_name")).alias("name"),
        F.when(ci_ok, F.lit("ci")).when(ct_ok, F.lit("contact")).otherwise(F.lit("none")).alias("source"),
    )


def home_projects(projects: DataFrame, site: Site = DEFAULT_SITE, personal: bool | None = False) -> DataFrame:
    """Projects whose organisation names the home institution; ``personal=False`` keeps only
    non-personal ones, ``None`` keeps both."""
    cond = R.contains_home_any_case(F.col("organisation"), site)
    if personal is not None:
        cond = cond & (F.col("personal") == F.lit(personal))
    return projects.where(cond)


def pick_faculty(candidates: Column, for_faculty: Column) -> Column:
    """One faculty from several candidates: the research-code faculty if among them; else,
    without Other, MDHS if present, else the last; the last candidate if only Other remained."""
    no_other = F.array_remove(candidates, "Other")
    several = (
        F.when(F.array_contains(candidates, for_faculty), for_faculty)
        .when(F.array_contains(no_other, "MDHS"), F.lit("MDHS"))
        .when(F.size(no_other) > 0, F.element_at(no_other, -1))
        .otherwise(F.element_at(candidates, -1))
    )
    return F.when(F.size(candidates) == 1, F.element_at(candidates, 1)).otherwise(several)


def _attributed(ex: Extracts, revisions: DataFrame, site: Site) -> DataFrame:
    """``revisions`` of non-personal home projects with ``description``, ``for_code`` and the
    ``faculty`` that their own investigator, contact and research code give (see ``pick_faculty``)."""
    alloc = _with_dominant(revisions).withColumn("for_faculty", R.for_code_faculty(F.col("for_code"), site))
    proj = home_projects(ex.cloud_project, site).select(F.col("id").alias("project_id"), "description")
    j = proj.join(alloc, "project_id", "inner")
    idx = directory_index(ex.staff_directory, site)
    j = with_directory_faculty(j, "chief_investigator", idx, "ci_", site)
    j = with_directory_faculty(j, "contact_email", idx, "ct_", site)
    ci = F.array_remove(F.col("ci_faculties"), "Unknown")
    ct = F.array_remove(F.col("ct_faculties"), "Unknown")
    cands = F.when(F.size(ci) > 0, ci).when(F.size(ct) > 0, ct).otherwise(F.array(F.col("for_faculty")))
    return j.withColumn("faculty", pick_faculty(cands, F.col("for_faculty")))


def attribute_projects(ex: Extracts, site: Site = DEFAULT_SITE) -> DataFrame:
    """Faculty of each non-personal home project with an allocation (see ``pick_faculty``)."""
    return _attributed(ex, latest_revisions(ex.allocation_revision), site).select(
        "project_id", "chief_investigator", "contact_email", "description", "for_code", "faculty"
    )


def project_faculty_changes(ex: Extracts, site: Site = DEFAULT_SITE) -> DataFrame:
    """Amendments that would give a project another faculty than the revision before them.
    Stored attributions never change by themselves, so these are what to look at."""
    dated = ex.allocation_revision.where(F.col("modified_time").isNotNull())
    history = Window.partitionBy("project_id").orderBy("modified_time", "id")
    revised = _attributed(ex, dated, site).withColumn("old_faculty", F.lag("faculty").over(history))
    return revised.where("old_faculty != faculty").select(
        "id", "project_id", F.col("modified_time").alias("changed_at"), "old_faculty", F.col("faculty").alias("new_faculty")
    )


def project_faculty_map(ex: Extracts, site: Site = DEFAULT_SITE) -> DataFrame:
    """(project_id, faculty) for joining usage to faculties."""
    return attribute_projects(ex, site).select("project_id", "faculty")
