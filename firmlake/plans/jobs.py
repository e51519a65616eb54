"""Named registry jobs.

Each job takes a SparkSession and the folder holding the raw extract tables
as Parquet (``company_extract``, ``branch_extract``, ``partner_extract``,
``activity_codes``, ``municipality_codes``, ``legal_nature_codes``,
``lookup_requests``, ``archive_files``) and returns a lazy DataFrame. The
keyword parameters are the job's report settings.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.operators import (
    activity_model,
    approx,
    changes,
    dossier,
    establishments,
    id_repair,
    nearest_names,
    owners,
    partner_graph,
    quality,
    register,
    requests,
    search,
    stats,
    survival,
    unfit_links,
)
from firmlake.plans import ingest
from firmlake.plans.registry import registry_from_tables
from firmlake.sources import archives
from firmlake.session import fresh_dir
from firmlake.sources.extracts import read_extract_table
from firmlake.sources.registry_store import replace_table


def _requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_extract_table(spark, source_dir, "lookup_requests")


# Cleaned tables -------------------------------------------------------------


def load_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned companies, one row per raw row of every lot."""
    return registry_from_tables(spark, source_dir).companies


def load_branches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned establishments (nine fields), one row per raw row."""
    return registry_from_tables(spark, source_dir).branches


def load_partners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned partners (company, name, role), one row per raw row."""
    return registry_from_tables(spark, source_dir).partners


def load_activity_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return registry_from_tables(spark, source_dir).activities


def load_municipality_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return registry_from_tables(spark, source_dir).municipalities


def load_legal_nature_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return registry_from_tables(spark, source_dir).legal_natures


# Search ----------------------------------------------------------------------


def search_companies(spark, source_dir, tax_id="99.912.300/0001-00", name="super", limit=50) -> DataFrame:
    """Companies matching a tax-id term and a name-prefix term, capped."""
    return search.search_companies(registry_from_tables(spark, source_dir), tax_id, name, limit)


def search_by_tax_id(spark, source_dir, tax_id="99.912.300/0001-00", limit=50) -> DataFrame:
    """The company whose base id is the first eight digits of a formatted tax id."""
    return search.search_companies(registry_from_tables(spark, source_dir), tax_id, None, limit)


def search_by_name_prefix(spark, source_dir, name="padaria", limit=50) -> DataFrame:
    """Up to ``limit`` companies whose legal name starts with ``name``, ignoring case."""
    return search.search_companies(registry_from_tables(spark, source_dir), None, name, limit)


def search_unfiltered(spark, source_dir, limit=50) -> DataFrame:
    """A search with no active term: the first ``limit`` company rows."""
    return search.search_companies(registry_from_tables(spark, source_dir), "", None, limit)


def search_batch(spark, source_dir, limit=50) -> DataFrame:
    """The search of every search request in the request log."""
    reg = registry_from_tables(spark, source_dir)
    return search.search_batch(reg, _requests(spark, source_dir), limit)


def resolve_requests(spark, source_dir, limit=50) -> DataFrame:
    """Outcome of every logged request."""
    reg = registry_from_tables(spark, source_dir)
    return requests.resolve_requests(reg, _requests(spark, source_dir), limit)


def request_outcome_summary(spark, source_dir, limit=50) -> DataFrame:
    reg = registry_from_tables(spark, source_dir)
    return requests.request_outcome_summary(reg, _requests(spark, source_dir), limit)


def request_lists(spark, source_dir, limit=50) -> DataFrame:
    reg = registry_from_tables(spark, source_dir)
    return requests.request_lists(reg, _requests(spark, source_dir), limit)


def dossier_batch(spark, source_dir, limit=50) -> DataFrame:
    reg = registry_from_tables(spark, source_dir)
    return requests.dossier_batch(reg, _requests(spark, source_dir), limit)


# Dossiers ---------------------------------------------------------------------


def company_branches(spark, source_dir) -> DataFrame:
    return dossier.company_branches(registry_from_tables(spark, source_dir))


def branches_by_state(spark, source_dir, state=" sp ") -> DataFrame:
    return dossier.company_branches(registry_from_tables(spark, source_dir), state=state)


def branches_by_municipality_name(spark, source_dir, municipality="nova") -> DataFrame:
    return dossier.company_branches(registry_from_tables(spark, source_dir), municipality=municipality)


def branches_by_status(spark, source_dir, status="03") -> DataFrame:
    return dossier.company_branches(registry_from_tables(spark, source_dir), status=status)


def branches_by_activity(spark, source_dir, activity=" 0000000 ") -> DataFrame:
    return dossier.company_branches(registry_from_tables(spark, source_dir), activity=activity)


def branches_all_filters(spark, source_dir, state=" sp", municipality="NOVA", status="02", activity="") -> DataFrame:
    reg = registry_from_tables(spark, source_dir)
    return dossier.company_branches(reg, state=state, municipality=municipality, status=status, activity=activity)


def company_partners(spark, source_dir) -> DataFrame:
    return dossier.company_partners(registry_from_tables(spark, source_dir))


def company_headers(spark, source_dir) -> DataFrame:
    return dossier.company_headers(registry_from_tables(spark, source_dir))


def dossiers(spark, source_dir) -> DataFrame:
    return dossier.dossiers(registry_from_tables(spark, source_dir))


def chosen_company_dossiers(spark, source_dir, state=" sp", municipality="nova", status="02", activity=None) -> DataFrame:
    """Dossiers of the companies that requests name as their target, under branch filters."""
    ids = _requests(spark, source_dir).select(F.col("target_id").alias("company_id"))
    return dossier.dossiers(registry_from_tables(spark, source_dir), ids, state, municipality, status, activity)


def branch_dossier_by_tax_id(spark, source_dir) -> DataFrame:
    """The establishment behind each full tax id that was typed."""
    lookups = read_extract_table(spark, source_dir, "tax_id_lookups")
    return establishments.branch_dossiers(registry_from_tables(spark, source_dir), lookups)


def partner_companies(spark, source_dir) -> DataFrame:
    return stats.partner_companies(registry_from_tables(spark, source_dir))


def lot_changes(spark, source_dir) -> DataFrame:
    """Company records that differ from one lot to the next, re-extracts included."""
    extracts = read_extract_table(spark, source_dir, "company_extract")
    return changes.lot_changes(extracts.unionByName(read_extract_table(spark, source_dir, "company_updates")))


def dossier_counts(spark, source_dir) -> DataFrame:
    return dossier.dossier_counts(registry_from_tables(spark, source_dir))


def branch_labels(spark, source_dir) -> DataFrame:
    return dossier.branch_labels(registry_from_tables(spark, source_dir))


def company_labels(spark, source_dir) -> DataFrame:
    return dossier.company_labels(registry_from_tables(spark, source_dir))


# Audits -------------------------------------------------------------------------


def duplicate_lookup_codes(spark, source_dir) -> DataFrame:
    return quality.duplicate_lookup_codes(registry_from_tables(spark, source_dir))


def repeated_company_ids(spark, source_dir) -> DataFrame:
    reg = registry_from_tables(spark, source_dir, keep_lot=True)
    return quality.repeated_company_ids(reg.companies)


def collapsed_branch_copies(spark, source_dir) -> DataFrame:
    return quality.collapsed_branch_copies(registry_from_tables(spark, source_dir))


def capital_parse_failures(spark, source_dir) -> DataFrame:
    return quality.capital_parse_failures(read_extract_table(spark, source_dir, "company_extract"))


def validate_extracts(spark, source_dir) -> DataFrame:
    return quality.validate_extracts(
        read_extract_table(spark, source_dir, "company_extract"),
        read_extract_table(spark, source_dir, "branch_extract"),
        read_extract_table(spark, source_dir, "partner_extract"),
    )


def orphan_branches(spark, source_dir) -> DataFrame:
    return quality.orphan_branches(registry_from_tables(spark, source_dir))


def orphan_partners(spark, source_dir) -> DataFrame:
    return quality.orphan_partners(registry_from_tables(spark, source_dir))


def companies_without_branches(spark, source_dir) -> DataFrame:
    return quality.companies_without_branches(registry_from_tables(spark, source_dir))


def unknown_activity_codes(spark, source_dir) -> DataFrame:
    return quality.unknown_activity_codes(registry_from_tables(spark, source_dir))


def unknown_municipality_codes(spark, source_dir) -> DataFrame:
    return quality.unknown_municipality_codes(registry_from_tables(spark, source_dir))


def unknown_legal_nature_codes(spark, source_dir) -> DataFrame:
    return quality.unknown_legal_nature_codes(registry_from_tables(spark, source_dir))


# Statistics -----------------------------------------------------------------------


def largest_companies_by_branches(spark, source_dir, n=100) -> DataFrame:
    return stats.largest_companies_by_branches(registry_from_tables(spark, source_dir), n)


def branch_counts_by_state_status(spark, source_dir) -> DataFrame:
    return stats.branch_counts_by_state_status(registry_from_tables(spark, source_dir))


def branch_counts_by_municipality(spark, source_dir) -> DataFrame:
    return stats.branch_counts_by_municipality(registry_from_tables(spark, source_dir))


def branch_counts_by_activity(spark, source_dir) -> DataFrame:
    return stats.branch_counts_by_activity(registry_from_tables(spark, source_dir))


def companies_by_legal_nature(spark, source_dir) -> DataFrame:
    return stats.companies_by_legal_nature(registry_from_tables(spark, source_dir))


def partners_by_role(spark, source_dir) -> DataFrame:
    return stats.partners_by_role(registry_from_tables(spark, source_dir))


def most_connected_partners(spark, source_dir, n=100) -> DataFrame:
    return stats.most_connected_partners(registry_from_tables(spark, source_dir), n)


# Approximate statistics and the partner graph ---------------------------------


def approx_distinct_partners_by_state(spark, source_dir) -> DataFrame:
    return approx.approx_distinct_partners_by_state(registry_from_tables(spark, source_dir))


def approx_capital_quantiles_by_legal_nature(spark, source_dir) -> DataFrame:
    return approx.approx_capital_quantiles_by_legal_nature(registry_from_tables(spark, source_dir))


def approx_top_trade_names(spark, source_dir, n=20) -> DataFrame:
    return approx.approx_top_trade_names(registry_from_tables(spark, source_dir), n)


def companies_sharing_partners(spark, source_dir) -> DataFrame:
    return partner_graph.companies_sharing_partners(registry_from_tables(spark, source_dir))


def partner_linked_groups(spark, source_dir) -> DataFrame:
    return partner_graph.partner_linked_groups(registry_from_tables(spark, source_dir))


# Stored registry ------------------------------------------------------------------


def registry_roundtrip(spark, source_dir) -> DataFrame:
    """The companies table after a write to and read from a fresh snapshot folder."""
    return ingest.registry_roundtrip(spark, source_dir)


# Downloaded archives ----------------------------------------------------------


def audit_archives(spark, source_dir) -> DataFrame:
    """Status of every expected download archive in the ``archive_files`` table."""
    files = read_extract_table(spark, source_dir, "archive_files")
    return archives.audit_archives(files, archives.expected_archives())


def archives_to_refetch(spark, source_dir) -> DataFrame:
    files = read_extract_table(spark, source_dir, "archive_files")
    return archives.archives_to_refetch(files, archives.expected_archives())


def activity_code_from_trade_name(spark, source_dir) -> DataFrame:
    """Suggested main activity code for establishments whose code is missing or unknown."""
    return activity_model.activity_code_from_trade_name(registry_from_tables(spark, source_dir))


def activity_suggestion_accuracy(spark, source_dir) -> DataFrame:
    """How often suggested codes are right on new filings, per code."""
    filings = read_extract_table(spark, source_dir, "branch_filings")
    return activity_model.suggestion_accuracy(filings, read_extract_table(spark, source_dir, "activity_codes"))


# Establishments, each once --------------------------------------------------------


def establishment_register(spark, source_dir, table_dir=None) -> DataFrame:
    """Publish the wide table of all establishments and return its new content.

    ``table_dir`` defaults to a new folder under the work folder.
    """
    names = ("branch_extract", "company_extract", "activity_codes", "municipality_codes", "legal_nature_codes")
    rows = register.establishment_register(*[read_extract_table(spark, source_dir, name) for name in names])
    return replace_table(rows, table_dir or fresh_dir(spark, "establishment-register"))


def branch_stock_by_month(spark, source_dir) -> DataFrame:
    return register.branch_stock_by_month(read_extract_table(spark, source_dir, "branch_extract"))


def activity_pairs(spark, source_dir) -> DataFrame:
    return register.activity_pairs(read_extract_table(spark, source_dir, "branch_extract"))


def repair_branch_ids(spark, source_dir, table_dir=None) -> DataFrame:
    """Store the cleaned establishments with repaired ids, and report all ids that aren't valid.

    ``table_dir`` defaults to a new folder under the work folder.
    """
    branches = read_extract_table(spark, source_dir, "branch_extract")
    replace_table(id_repair.repaired_branches(branches), table_dir or fresh_dir(spark, "repaired-branches"))
    return id_repair.unsound_branch_ids(branches, read_extract_table(spark, source_dir, "company_extract"))


def company_owners(spark, source_dir) -> DataFrame:
    return owners.company_owners(read_extract_table(spark, source_dir, "partner_extract"))


def links_to_unfit_companies(spark, source_dir) -> DataFrame:
    """How few links of partners or ownership lead from each company to one declared unfit."""
    branches, partners = (read_extract_table(spark, source_dir, name) for name in ("branch_extract", "partner_extract"))
    return unfit_links.links_to_unfit_companies(registry_from_tables(spark, source_dir), branches, partners)


def establishment_survival(spark, source_dir, as_of=date(2026, 12, 31)) -> DataFrame:
    return survival.establishment_survival(read_extract_table(spark, source_dir, "branch_extract"), as_of)


def nearest_company_names(spark, source_dir) -> DataFrame:
    """Companies to suggest for every name search that found nothing."""
    return nearest_names.nearest_company_names(registry_from_tables(spark, source_dir), _requests(spark, source_dir))
