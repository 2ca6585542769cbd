"""Filing-availability reports: which companies have annual filings for which years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reglens.operators.harvest import FILING_YEARS_SQL
from reglens.operators.register import ENTITIES_SQL
from reglens.operators.sampling import SAMPLE_CTE
from reglens.sources.filings import CATALOG_FILINGS_SQL


def filing_matrix(filing_years: DataFrame, sample: DataFrame) -> DataFrame:
    """Share of each stratum's sampled companies with a filing per fiscal year, in long form.

    Cells without a filer are absent (NULL in a pivoted view, never 0);
    filers outside the sample are ignored.
    """
    sizes = sample.groupBy("stratum").agg(F.count(F.lit(1)).alias("_size"))
    filers = filing_years.select("org_id", "fiscal_year").join(sample.select("org_id", "stratum"), "org_id", "inner")
    cells = filers.groupBy("stratum", "fiscal_year").agg(F.count_distinct("org_id").alias("_n"))
    return (
        cells.join(sizes, "stratum", "inner")
        .select("stratum", "fiscal_year", (F.col("_n") / F.col("_size")).alias("share"))
        .orderBy("stratum", "fiscal_year")
    )


def filing_matrix_wide(filing_years: DataFrame, sample: DataFrame) -> DataFrame:
    """The same matrix pivoted to one column per fiscal year."""
    return filing_matrix(filing_years, sample).groupBy("stratum").pivot("fiscal_year").agg(F.first("share"))


def filing_kpis(filing_years: DataFrame, sample: DataFrame) -> DataFrame:
    """One row: companies with filings (not limited to the sample), ratio to sample size, depth, oldest year."""
    fy = filing_years.agg(
        F.count_distinct("org_id").alias("n_companies"),
        F.count(F.lit(1)).alias("_rows"),
        F.min("fiscal_year").alias("oldest"),
    )
    size = sample.agg(F.count(F.lit(1)).alias("_sample"))
    both = fy.crossJoin(size)
    return both.select(
        "n_companies",
        F.try_divide(F.col("n_companies").cast("double"), F.nullif(F.col("_sample"), F.lit(0)).cast("double"))
        .alias("share_of_sample"),
        F.try_divide(F.col("_rows").cast("double"), F.nullif(F.col("n_companies"), F.lit(0)).cast("double"))
        .alias("mean_years"),
        "oldest",
    )


def filing_years_of(filing_years: DataFrame, org_id: str) -> DataFrame:
    """One company's filing years, newest first."""
    return filing_years.where(F.col("org_id") == org_id).select("fiscal_year").orderBy(F.desc("fiscal_year"))


def companies_with_filings(sample: DataFrame, filing_years: DataFrame, entities: DataFrame) -> DataFrame:
    """Sampled companies with a filing year, with display name (falling back to the id)."""
    having = sample.select("org_id").join(filing_years.select("org_id"), "org_id", "left_semi")
    named = having.join(entities.select("org_id", "name"), "org_id", "left")
    return named.select("org_id", F.coalesce(F.col("name"), F.col("org_id")).alias("name")).orderBy("name", "org_id")


def filing_gaps(filing_years: DataFrame, sample: DataFrame) -> DataFrame:
    """Per sampled company with filings: its span and the years missing inside it.

    The year list of one company is bounded by its span, so collecting it per
    company is bounded.
    """
    per = filing_years.join(sample.select("org_id"), "org_id", "left_semi").groupBy("org_id").agg(
        F.min("fiscal_year").cast("int").alias("first_year"), F.max("fiscal_year").cast("int").alias("last_year"),
        F.collect_set(F.col("fiscal_year").cast("int")).alias("_years"),
    )
    missing = F.array_sort(F.array_except(F.sequence("first_year", "last_year"), F.col("_years")))
    return per.select(
        "org_id", "first_year", "last_year", F.size("_years").alias("n_years"),
        F.size(missing).alias("n_missing"), missing.alias("missing_years"),
    ).orderBy("org_id")


def filings_to_fetch(filing_years: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Filings that the archive offers but of which no file with content has landed, for an outside fetcher."""
    landed = catalogue.groupBy("org_id", F.col("fiscal_year").cast("smallint").alias("fiscal_year")).agg(
        F.max("n_bytes").alias("_largest"))
    return (
        filing_years.select("org_id", "fiscal_year").join(landed, ["org_id", "fiscal_year"], "left")
        .where(F.coalesce("_largest", F.lit(0)) <= 0)
        .select("org_id", "fiscal_year", F.col("_largest").isNotNull().alias("has_empty_file"))
        .orderBy("org_id", F.desc("fiscal_year"))
    )


# ------------------------------------------------------------------ reference SQL
# DuckDB SQL over the landed tables stating what the filing reports return.

_WITH_ALL = ENTITIES_SQL + SAMPLE_CTE + FILING_YEARS_SQL.replace("WITH fy_resp", ", fy_resp", 1)

FILING_MATRIX_SQL = _WITH_ALL + """
, sizes AS (SELECT stratum, count(*) AS size FROM sample GROUP BY stratum),
cells AS (
  SELECT s.stratum, f.fiscal_year, count(DISTINCT f.org_id) AS n
  FROM filing_years f JOIN sample s USING (org_id) GROUP BY ALL)
SELECT c.stratum, c.fiscal_year, c.n / z.size AS share FROM cells c JOIN sizes z USING (stratum)
ORDER BY c.stratum, c.fiscal_year
"""

FILING_KPIS_SQL = _WITH_ALL + """
, fy AS (SELECT count(DISTINCT org_id) AS n, count(*) AS rows, min(fiscal_year) AS oldest FROM filing_years),
sz AS (SELECT count(*) AS size FROM sample)
SELECT n::BIGINT AS n_companies, n / nullif(size, 0) AS share_of_sample, rows / nullif(n, 0) AS mean_years, oldest
FROM fy, sz
"""

FILING_YEARS_OF_SQL = FILING_YEARS_SQL + """
SELECT fiscal_year FROM filing_years WHERE org_id = '800000017' ORDER BY fiscal_year DESC
"""

COMPANIES_WITH_FILINGS_SQL = _WITH_ALL + """
SELECT s.org_id, coalesce(e.name, s.org_id) AS name
FROM sample s LEFT JOIN entities e USING (org_id)
WHERE s.org_id IN (SELECT org_id FROM filing_years) ORDER BY name, s.org_id
"""

FILING_GAPS_SQL = _WITH_ALL + """
, per AS (
  SELECT org_id, min(fiscal_year)::INTEGER AS first_year, max(fiscal_year)::INTEGER AS last_year,
         list(DISTINCT fiscal_year::INTEGER) AS years
  FROM filing_years WHERE org_id IN (SELECT org_id FROM sample) GROUP BY org_id),
gaps AS (
  SELECT *, list_sort(list_filter(range(first_year, last_year + 1), lambda y: NOT list_contains(years, y))) AS missing
  FROM per)
SELECT org_id, first_year, last_year, len(years)::INTEGER AS n_years, len(missing)::INTEGER AS n_missing,
       missing AS missing_years
FROM gaps ORDER BY org_id
"""

FILING_MATRIX_WIDE_SQL = _WITH_ALL + """
, sizes AS (SELECT stratum, count(*) AS size FROM sample GROUP BY stratum),
cells AS (
  SELECT s.stratum, f.fiscal_year, count(DISTINCT f.org_id) AS n
  FROM filing_years f JOIN sample s USING (org_id) GROUP BY ALL),
long AS (SELECT c.stratum, c.fiscal_year, c.n / z.size AS share FROM cells c JOIN sizes z USING (stratum))
SELECT * FROM (PIVOT long ON fiscal_year USING first(share) GROUP BY stratum) ORDER BY stratum
"""

FILINGS_TO_FETCH_SQL = FILING_YEARS_SQL + ", files AS (" + CATALOG_FILINGS_SQL.replace("ORDER BY path", "") + """)
SELECT y.org_id, y.fiscal_year, count(f.path) > 0 AS has_empty_file
FROM filing_years y LEFT JOIN files f ON f.org_id = y.org_id AND f.fiscal_year = y.fiscal_year
GROUP BY ALL HAVING coalesce(sum(f.n_bytes), 0) = 0 ORDER BY y.org_id, y.fiscal_year DESC
"""
