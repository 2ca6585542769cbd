"""Every report and table computed straight from a landing folder.

Each function takes ``(spark, folder)``: the folder holds the landed tables
(``register_raw``, ``responses``, ``change_pages``, ``fx_files``,
``share_prices``, ``issuers``, ``filing_files``, ``county_codes``).  Derived
tables (entities, sample, ledger, accounts, roles, filing years, fx rates)
are built lazily from them with the same operators the load jobs use, so
one query plan runs from the landed files to the answer and Catalyst prunes
and pushes down across the whole chain.  Production jobs read the stored
tables instead and call the same report functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reglens import DEFAULT_NOW
from reglens.operators import changes as ch
from reglens.operators import harvest as hv
from reglens.operators import names
from reglens.operators.ledger import due_for_fetch as _due_for_fetch
from reglens.operators.ledger import fold_ledger
from reglens.operators.ledger import ledger_failure_ages as _ledger_failure_ages
from reglens.operators.ledger import ledger_summary as _ledger_summary
from reglens.operators.ledger import permanent_failures as _permanent_failures
from reglens.operators.maintenance import empty_table
from reglens.operators.register import distinct_documents, entities_from_dump, keyed_documents
from reglens.operators.responses import ACCOUNTS, classify_responses as _classify
from reglens.operators.sampling import population_counts as _population_counts
from reglens.operators.sampling import profiling_strata as _profiling_strata
from reglens.operators.sampling import sample_sizes as _sample_sizes
from reglens.operators.sampling import stratified_sample
from reglens.plans import accounts_reports as ar
from reglens.plans import company_reports as cr
from reglens.plans import filing_reports as fr
from reglens.plans import fx_reports as fxr
from reglens.plans import price_reports as pr
from reglens.plans import probes as pb
from reglens.plans import register_reports as rr
from reglens.plans import roles_reports as ro
from reglens.plans import schema_reports as sr
from reglens.session import shared_dir
from reglens import schemas
from reglens.sources.filings import catalog_filings as _catalog_filings
from reglens.sources.fx_csv import apply_fx
from reglens.sources.landed import read_landed

AS_OF = DEFAULT_NOW.date()


# ------------------------------------------------------------------ derived tables

def entities(spark: SparkSession, folder: str) -> DataFrame:
    """The entities a register load produces from the landed dump (lazy; no load checks)."""
    return entities_from_dump(read_landed(spark, folder, "register_raw"))


def counties(spark: SparkSession, folder: str) -> DataFrame:
    """The county dimension."""
    return read_landed(spark, folder, "county_codes")


def responses(spark: SparkSession, folder: str) -> DataFrame:
    """The landed harvest responses."""
    return read_landed(spark, folder, "responses")


def outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Classified outcomes, materialised once in the shared checkpoint folder.

    The ledger fold reads them in three branches; without the checkpoint
    every branch would parse all response bodies again.
    """
    shared_dir(spark)
    return _classify(responses(spark, folder)).checkpoint()


def entities_once(spark: SparkSession, folder: str) -> DataFrame:
    """The entities materialised once, for queries that use them more than once, without their documents.

    ``named_site`` keeps the one thing that profiling reads from a document.
    """
    shared_dir(spark)
    return entities(spark, folder).withColumn("named_site", pb.named_site()).drop("raw").checkpoint()


def sample(spark: SparkSession, folder: str, ents: DataFrame | None = None) -> DataFrame:
    """The harvest sample; its capped and uncapped rules read the entities twice, so they are materialised."""
    return stratified_sample(ents if ents is not None else entities_once(spark, folder))


def ledger(spark: SparkSession, folder: str, ents: DataFrame | None = None) -> DataFrame:
    """The fetch ledger folded from every landed response."""
    return fold_ledger(outcomes(spark, folder), ents if ents is not None else entities(spark, folder))


def accounts(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """The accounts table; with ``columns`` only those (and the key) are kept through the upsert."""
    return hv.apply_accounts(empty_table(spark, schemas.ACCOUNTS), responses(spark, folder), columns)


def roles(spark: SparkSession, folder: str) -> DataFrame:
    """All role slices from the landed roles responses."""
    return hv.roles_from_slices(hv.role_slices(responses(spark, folder)))


def filing_years(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's filing years from its last ok list."""
    return hv.filing_year_rows(hv.filing_year_winners(responses(spark, folder)))


def fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The daily rate history from the landed exchange-rate files."""
    return apply_fx(empty_table(spark, schemas.FX_RATES), read_landed(spark, folder, "fx_files"))


def change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each change event of the landed pages once."""
    return ch.read_changes(read_landed(spark, folder, "change_pages"))


def strata(spark: SparkSession, folder: str, ents: DataFrame | None = None) -> DataFrame:
    """The profiling strata; like the sample, they read the entities twice, so they are materialised."""
    return _profiling_strata(ents if ents is not None else entities_once(spark, folder))


# ------------------------------------------------------------------ register

def entities_with_county(spark, folder):
    return rr.entities_with_county(entities(spark, folder), counties(spark, folder))


def entities_per_county(spark, folder):
    return rr.entities_per_county(entities(spark, folder), counties(spark, folder))


def register_kpis(spark, folder):
    return rr.register_kpis(entities(spark, folder))


def top_legal_forms(spark, folder):
    return rr.top_legal_forms(entities(spark, folder))


def age_buckets(spark, folder):
    return rr.age_buckets(entities(spark, folder), AS_OF)


def top_industries(spark, folder):
    return rr.top_industries(entities(spark, folder))


def employee_buckets(spark, folder):
    return rr.employee_buckets(entities(spark, folder))


def registrations_per_year(spark, folder):
    return rr.registrations_per_year(entities(spark, folder))


def register_completeness(spark, folder):
    return rr.register_completeness(entities(spark, folder))


def population_counts(spark, folder):
    return _population_counts(entities(spark, folder))


def search_entities(spark, folder):
    return names.search_entities(entities(spark, folder), name="fisk", legal_forms=["AS", "ASA"], min_emp=10)


def link_issuers(spark, folder):
    return names.link_issuers(read_landed(spark, folder, "issuers"), entities_once(spark, folder))


def register_key_paths(spark, folder):
    return sr.register_key_paths(keyed_documents(read_landed(spark, folder, "register_raw")))


def accounts_field_coverage(spark, folder):
    return sr.accounts_field_coverage(responses(spark, folder))


def register_field_coverage(spark, folder):
    return sr.field_coverage(distinct_documents(read_landed(spark, folder, "register_raw")))


# ------------------------------------------------------------------ sampling and profiling

def sample_build_view(spark, folder):
    return sample(spark, folder)


def sample_sizes(spark, folder):
    return _sample_sizes(sample(spark, folder))


def profiling_strata(spark, folder):
    return strata(spark, folder).orderBy("stratum", "org_id")


def capped_strata(spark, folder):
    return pb.capped_strata(strata(spark, folder)).orderBy("stratum", "org_id")


def profile_entities(spark, folder):
    ents = entities_once(spark, folder)
    return pb.profile_entities(strata(spark, folder, ents), ents).orderBy("stratum", "org_id")


def stratum_profile(spark, folder):
    ents = entities_once(spark, folder)
    return pb.stratum_profile(pb.profile_entities(strata(spark, folder, ents), ents))


def accounts_probe(spark, folder):
    return pb.accounts_probe(strata(spark, folder), responses(spark, folder)).orderBy("stratum", "org_id")


def _accounts_probe(spark, folder):
    return pb.accounts_probe(strata(spark, folder), responses(spark, folder))


def accounts_hit_rates(spark, folder):
    return pb.accounts_hit_rates(_accounts_probe(spark, folder))


def reconciliation_summary(spark, folder):
    return pb.reconciliation_summary(_accounts_probe(spark, folder))


def statements_per_response(spark, folder):
    return pb.statements_per_response(_accounts_probe(spark, folder))


def probe_layout_counts(spark, folder):
    return pb.probe_layout_counts(_accounts_probe(spark, folder))


def probe_key_figure_coverage(spark, folder):
    return pb.probe_key_figure_coverage(_accounts_probe(spark, folder))


def _roles_probe(spark, folder):
    return pb.roles_probe(strata(spark, folder), responses(spark, folder))


def roles_probe(spark, folder):
    return _roles_probe(spark, folder).orderBy("stratum", "org_id")


def roles_hit_rates(spark, folder):
    return pb.roles_hit_rates(_roles_probe(spark, folder))


def top_role_combinations(spark, folder):
    return pb.top_role_combinations(_roles_probe(spark, folder))


def birth_date_coverage(spark, folder):
    return pb.birth_date_coverage(_roles_probe(spark, folder))


def _filings_probe(spark, folder):
    return pb.filings_probe(strata(spark, folder), responses(spark, folder))


def filings_probe(spark, folder):
    return _filings_probe(spark, folder).orderBy("stratum", "org_id")


def filings_by_stratum(spark, folder):
    return pb.filings_by_stratum(_filings_probe(spark, folder))


# ------------------------------------------------------------------ harvest state

def classify_responses(spark, folder):
    return outcomes(spark, folder).orderBy("attempt_id")


def due_for_fetch(spark, folder):
    ents = entities_once(spark, folder)
    return _due_for_fetch(sample(spark, folder, ents), ledger(spark, folder, ents), ents, ACCOUNTS, DEFAULT_NOW)


def permanent_failures(spark, folder):
    ents = entities_once(spark, folder)
    return _permanent_failures(ledger(spark, folder, ents), ents)


def ledger_summary(spark, folder):
    return _ledger_summary(ledger(spark, folder))


def harvest_coverage(spark, folder):
    ents = entities_once(spark, folder)
    return ar.harvest_coverage(sample(spark, folder, ents), ledger(spark, folder, ents))


def status_by_stratum(spark, folder):
    ents = entities_once(spark, folder)
    return ar.status_by_stratum(sample(spark, folder, ents), ledger(spark, folder, ents))


# ------------------------------------------------------------------ accounts

def accounts_enriched(spark, folder):
    ents = entities_once(spark, folder)
    enriched = ar.accounts_enriched(accounts(spark, folder, ["assets", "balance_gap", "balance_flag", "currency"]),
                                     sample(spark, folder, ents), ents)
    return enriched.select(
        "org_id", "fiscal_year", "accounts_type", "assets", "balance_gap", "balance_flag", "currency",
        "stratum", "rule", "name", "industry_code", "legal_form",
    ).orderBy(*hv.ACCOUNTS_KEY)


def accounts_kpis(spark, folder):
    return ar.accounts_kpis(accounts(spark, folder, ["balance_flag", "currency"]))


def revenue_magnitudes(spark, folder):
    return ar.revenue_magnitudes(accounts(spark, folder, ["revenue"]))


def equity_ratio_histogram(spark, folder):
    return ar.equity_ratio_histogram(accounts(spark, folder, ["equity", "assets"]))


def accounts_per_year(spark, folder):
    return ar.accounts_per_year(accounts(spark, folder, []))


def result_magnitudes(spark, folder):
    return ar.result_magnitudes(accounts(spark, folder, ["net_result"]))


def currency_counts(spark, folder):
    return ar.value_counts(accounts(spark, folder, ["currency"]), "currency")


def accounting_rules_counts(spark, folder):
    return ar.value_counts(accounts(spark, folder, ["accounting_rules"]), "accounting_rules")


def balance_outliers(spark, folder):
    ents = entities_once(spark, folder)
    return ar.balance_outliers(
        ar.accounts_enriched(accounts(spark, folder, ["assets", "balance_gap", "balance_flag", "currency"]),
                            sample(spark, folder, ents), ents)
    )


def refetch_candidates(spark, folder):
    ents = entities_once(spark, folder)
    return ar.refetch_candidates(sample(spark, folder, ents), ents, accounts(spark, folder, []))


def accounts_in_nok(spark, folder):
    return ar.accounts_in_nok(accounts(spark, folder, ["currency", "period_end", "assets", "revenue", "net_result"]),
                              fx_rates(spark, folder)).orderBy(*hv.ACCOUNTS_KEY)


# ------------------------------------------------------------------ roles

def snapshot_dates(spark, folder):
    return ro.snapshot_dates(roles(spark, folder))


def role_kpis(spark, folder):
    return ro.role_kpis(roles(spark, folder))


def role_type_counts(spark, folder):
    return ro.role_type_counts(roles(spark, folder))


def role_holder_kinds(spark, folder):
    return ro.role_holder_kinds(roles(spark, folder))


def board_sizes(spark, folder):
    return ro.board_sizes(roles(spark, folder))


def roles_per_company(spark, folder):
    return ro.roles_per_company(roles(spark, folder), sample(spark, folder))


def role_history(spark, folder):
    return ro.role_history(roles(spark, folder))


def holder_company_links(spark, folder):
    return ro.holder_company_links(roles(spark, folder), entities(spark, folder))


# ------------------------------------------------------------------ filings

def filing_matrix(spark, folder):
    return fr.filing_matrix(filing_years(spark, folder), sample(spark, folder))


def filing_kpis(spark, folder):
    return fr.filing_kpis(filing_years(spark, folder), sample(spark, folder))


def filing_years_of(spark, folder):
    return fr.filing_years_of(filing_years(spark, folder), "800000017")


def companies_with_filings(spark, folder):
    ents = entities_once(spark, folder)
    return fr.companies_with_filings(sample(spark, folder, ents), filing_years(spark, folder), ents)


def catalog_filings(spark, folder):
    return _catalog_filings(read_landed(spark, folder, "filing_files")).orderBy("path")


# ------------------------------------------------------------------ fx and prices

def latest_fx(spark, folder):
    return fxr.latest_fx(fx_rates(spark, folder))


def fx_extent(spark, folder):
    return fxr.fx_extent(fx_rates(spark, folder))


def fx_series(spark, folder):
    return fxr.fx_series(fx_rates(spark, folder), ["USD", "EUR"], 2020, 2024)


def prices_clean(spark, folder):
    return pr.prices_clean(read_landed(spark, folder, "share_prices")).orderBy("ticker", "trade_date")


def series_quality(spark, folder):
    return pr.series_quality(read_landed(spark, folder, "share_prices"), read_landed(spark, folder, "issuers"))


# ------------------------------------------------------------------ change feed

def change_type_counts(spark, folder):
    return ch.change_type_counts(change_events(spark, folder))


# ------------------------------------------------------------------ further views

def api_error_companies(spark, folder):
    """Accounts-probe companies whose latest answer was an HTTP error, for follow-up."""
    return pb.api_error_companies(_accounts_probe(spark, folder))


def filing_matrix_wide(spark, folder):
    """The filing matrix pivoted to one column per fiscal year, as a dashboard shows it."""
    return fr.filing_matrix_wide(filing_years(spark, folder), sample(spark, folder)).orderBy("stratum")


def registers_by_county(spark, folder):
    """Entities per county with their shares in the VAT and business registers."""
    return rr.registers_by_county(entities(spark, folder), counties(spark, folder))


def accounts_history_depth(spark, folder):
    """How many fiscal years of statements have accumulated per sampled company."""
    ents = entities_once(spark, folder)
    return ar.accounts_history_depth(sample(spark, folder, ents), accounts(spark, folder, []))


def role_turnover(spark, folder):
    """Roles that began and ended on each snapshot date, against each company's previous snapshot."""
    return ro.role_turnover(roles(spark, folder))


def roles_over_time(spark, folder):
    """Role figures in force on every snapshot date."""
    return ro.roles_over_time(roles(spark, folder))


def accounts_revisions(spark, folder):
    """Every version of each statement's figures, also those that later harvests overwrote."""
    return ar.accounts_revisions(hv.accounts_rows(responses(spark, folder)))


def company_overview(spark, folder):
    """One record per registered company with what every source knows about it."""
    ents = entities_once(spark, folder)
    nok = ar.accounts_in_nok(accounts(spark, folder, ["currency", "period_end", "assets", "revenue", "net_result"]),
                             fx_rates(spark, folder))
    changes = ch.change_state_by_company(ch.read_changes(read_landed(spark, folder, "change_pages")))
    return cr.company_overview(rr.with_county(ents, counties(spark, folder)), sample(spark, folder, ents), nok,
                               roles(spark, folder), filing_years(spark, folder), changes)


def filing_gaps(spark, folder):
    """Per sampled company with filings: its span and the years missing inside it."""
    return fr.filing_gaps(filing_years(spark, folder), sample(spark, folder))


def change_feed_lag(spark, folder):
    """Per change type: how long events took from their time to the first fetch of their page."""
    return ch.change_feed_lag(read_landed(spark, folder, "change_pages"))


def ledger_failure_ages(spark, folder):
    """Failed ledger rows per source by days since their last success."""
    return _ledger_failure_ages(ledger(spark, folder), DEFAULT_NOW)


def accounts_currency_mix(spark, folder):
    """Per stratum and currency: statements and the share with a NOK rate at the period end."""
    ents = entities_once(spark, folder)
    in_nok = ar.accounts_in_nok(accounts(spark, folder, ["currency", "period_end", "assets", "revenue", "net_result"]),
                                fx_rates(spark, folder))
    return ar.accounts_currency_mix(sample(spark, folder, ents), in_nok)


def accounts_growth(spark, folder):
    """Change in revenue and assets of every statement against the company's previous stored year."""
    return ar.accounts_growth(accounts(spark, folder, ["revenue", "assets", "currency"])).orderBy(
        "org_id", "accounts_type", "fiscal_year")


def industry_benchmarks(spark, folder):
    """Typical revenue, equity ratio and share with a loss per industry and fiscal year."""
    figures = ["balance_flag", "currency", "period_end", "revenue", "net_result", "assets", "equity"]
    return ar.industry_benchmarks(accounts(spark, folder, figures), entities(spark, folder),
                                  fx_rates(spark, folder)).orderBy("nace2", "fiscal_year")


def listed_company_panel(spark, folder):
    """Annual accounts in NOK of each listed company beside its share price at the period end."""
    return pr.listed_company_panel(
        link_issuers(spark, folder), accounts(spark, folder, ["currency", "period_end", "revenue", "net_result"]),
        fx_rates(spark, folder), read_landed(spark, folder, "share_prices")).orderBy("ticker", "fiscal_year")


def company_groups(spark, folder):
    """Groups of companies joined by roles they hold in one another."""
    return ro.company_groups(roles(spark, folder)).orderBy("org_id")


def filings_to_fetch(spark, folder):
    """Filings that the archive offers but that have not landed with content."""
    return fr.filings_to_fetch(filing_years(spark, folder), _catalog_filings(read_landed(spark, folder, "filing_files")))


def entity_lifecycle(spark, folder):
    """New and deleted companies per month and legal form."""
    return ch.entity_lifecycle(change_events(spark, folder), entities(spark, folder))
