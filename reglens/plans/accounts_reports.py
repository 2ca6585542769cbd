"""Accounts reports: harvest coverage, quality figures and distributions of statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reglens.functions.lenient import share
from reglens.operators.harvest import ACCOUNTS_SQL, DEFAULT_ACCOUNTS_TYPE
from reglens.operators.register import ENTITIES_SQL
from reglens.operators.responses import ACCOUNTS, OK
from reglens.operators.sampling import SAMPLE_CTE
from reglens.sources.fx_csv import FX_RATES_SQL

#: Display labels of revenue orders of magnitude (floor of log10 of NOK), before " kr".
REVENUE_LABELS = {
    0: "1–10", 1: "10–100", 2: "0,1–1 k", 3: "1–10 k", 4: "10–100 k",
    5: "0,1–1 mill.", 6: "1–10 mill.", 7: "10–100 mill.", 8: "0,1–1 mrd.",
    9: "1–10 mrd.", 10: "10–100 mrd.", 11: "100–1000 mrd.",
}

NOT_ATTEMPTED = "not attempted"
PERMANENT_FAILURE = "permanent failure"
#: The figures whose change makes a new version of a statement.
VERSION_FIGURES = ["currency", "assets", "equity", "debt", "revenue", "net_result"]


def accounts_enriched(accounts: DataFrame, sample: DataFrame, entities: DataFrame) -> DataFrame:
    """Accounts with sample stratum and rule and entity name, industry and form.

    Both joins are left joins on org_id, so accounts of companies no longer
    sampled (or no longer registered) keep their rows.
    """
    s = sample.select("org_id", "stratum", "rule")
    e = entities.select("org_id", "name", "industry_code", "legal_form")
    return accounts.join(s, "org_id", "left").join(e, "org_id", "left")


def _ledger_of(sample: DataFrame, ledger: DataFrame, source: str) -> DataFrame:
    state = ledger.where(F.col("source") == source).select("org_id", "status", "permanent")
    return sample.join(state, "org_id", "left")


def harvest_coverage(sample: DataFrame, ledger: DataFrame, source: str = ACCOUNTS) -> DataFrame:
    """One row: sample size, share fetched ok, and permanent failures; never-tried companies count."""
    joined = _ledger_of(sample, ledger, source)
    return joined.agg(
        F.count(F.lit(1)).alias("n"),
        share(F.col("status") == OK).alias("share_ok"),
        F.count_if(F.coalesce(F.col("permanent"), F.lit(False))).alias("n_permanent"),
    )


def accounts_kpis(accounts: DataFrame) -> DataFrame:
    """One row: statements, share flagged for a balance break, share not exactly in NOK."""
    return accounts.agg(
        F.count(F.lit(1)).alias("n"),
        share(F.col("balance_flag")).alias("share_flagged"),
        share(~F.col("currency").eqNullSafe("NOK")).alias("share_non_nok"),
    )


def status_by_stratum(sample: DataFrame, ledger: DataFrame, source: str = ACCOUNTS) -> DataFrame:
    """Harvest status of every sampled company, counted per stratum."""
    joined = _ledger_of(sample, ledger, source)
    status = (
        F.when(F.coalesce(F.col("permanent"), F.lit(False)), F.lit(PERMANENT_FAILURE))
        .otherwise(F.coalesce(F.col("status"), F.lit(NOT_ATTEMPTED)))
    )
    return (
        joined.groupBy("stratum", status.alias("status")).agg(F.count(F.lit(1)).alias("n"))
        .orderBy("stratum", "status")
    )


def revenue_magnitudes(accounts: DataFrame) -> DataFrame:
    """Statements by floor(log10(revenue)) with display labels; currencies are mixed as stored."""
    mag = F.floor(F.log10("revenue")).cast("int")
    labels = F.create_map(*[x for k, v in REVENUE_LABELS.items() for x in (F.lit(k), F.lit(v))])
    counted = (
        accounts.where(F.col("revenue") > 0).groupBy(mag.alias("magnitude"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    label = F.coalesce(
        F.element_at(labels, F.col("magnitude")),
        F.concat(F.lit("10^"), F.col("magnitude").cast("string")),
    )
    return counted.select("magnitude", F.concat(label, F.lit(" kr")).alias("label"), "n").orderBy("magnitude")


def equity_ratio_histogram(accounts: DataFrame, bins: int = 50, lo: float = -1.0, hi: float = 1.5) -> DataFrame:
    """Histogram of equity / assets clipped to [lo, hi] in equal bins; the last bin is closed.

    Bin ``b`` covers ``[lo + w (b - 1), lo + w b)``; the bin index from
    floor division is corrected by one where floating-point rounding puts a
    value on the wrong side of an edge computed that way.
    """
    width = (hi - lo) / bins
    ratio = F.least(F.greatest(F.col("equity") / F.col("assets"), F.lit(lo)), F.lit(hi))
    rows = accounts.where(
        F.col("equity").isNotNull() & F.col("assets").isNotNull() & (F.col("assets") > 0)
    ).select(ratio.alias("ratio"))
    guess = F.least(F.greatest(F.floor((F.col("ratio") - F.lit(lo)) / F.lit(width)) + 1, F.lit(1)), F.lit(bins))
    edge_lo = F.lit(lo) + F.lit(width) * (F.col("_b") - 1)
    edge_hi = edge_lo + F.lit(width)
    fixed = (
        F.when((F.col("ratio") < edge_lo) & (F.col("_b") > 1), F.col("_b") - 1)
        .when((F.col("ratio") >= edge_hi) & (F.col("_b") < bins), F.col("_b") + 1)
        .otherwise(F.col("_b"))
    )
    binned = rows.withColumn("_b", guess.cast("int")).select(fixed.cast("int").alias("bin"))
    counted = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    low = F.lit(lo) + F.lit(width) * (F.col("bin") - 1)
    return counted.select("bin", low.alias("lo"), (low + F.lit(width)).alias("hi"), "n").orderBy("bin")


def accounts_per_year(accounts: DataFrame) -> DataFrame:
    """Stored statements per fiscal year."""
    return accounts.groupBy("fiscal_year").agg(F.count(F.lit(1)).alias("n")).orderBy("fiscal_year")


def result_magnitudes(accounts: DataFrame) -> DataFrame:
    """Statements by signed floor(log10(|net result|)) where |net result| >= 1000."""
    sign = F.when(F.col("net_result") >= 0, F.lit(1)).otherwise(F.lit(-1))
    mag = (sign * F.floor(F.log10(F.abs("net_result")))).cast("int")
    return (
        accounts.where(F.col("net_result").isNotNull() & (F.abs("net_result") >= 1000))
        .groupBy(mag.alias("magnitude")).agg(F.count(F.lit(1)).alias("n"))
        .orderBy("magnitude")
    )


def value_counts(df: DataFrame, column: str, keep_null: bool = False) -> DataFrame:
    """Rows per distinct value, largest first; NULL dropped unless ``keep_null`` (then sorted last)."""
    src = df if keep_null else df.where(F.col(column).isNotNull())
    return (
        src.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc_nulls_last(column))
    )


def balance_outliers(enriched: DataFrame) -> DataFrame:
    """Statements flagged for a balance break, largest absolute gap first."""
    return (
        enriched.where(F.col("balance_flag"))
        .select("org_id", "name", "stratum", "fiscal_year", "accounts_type", "assets", "balance_gap", "currency")
        .orderBy(F.desc(F.abs("balance_gap")), "org_id", "fiscal_year", "accounts_type")
    )


def refetch_candidates(sample: DataFrame, entities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sampled companies whose register reports a newer filed year than the newest stored statement."""
    stored = accounts.groupBy("org_id").agg(F.max("fiscal_year").alias("stored_year"))
    reg = entities.where(F.col("last_accounts_year").isNotNull()).select("org_id", "last_accounts_year")
    joined = sample.select("org_id").join(reg, "org_id", "inner").join(stored, "org_id", "left")
    return (
        joined.where(F.col("stored_year").isNull() | (F.col("stored_year") < F.col("last_accounts_year")))
        .select("org_id", "last_accounts_year", "stored_year")
        .orderBy("org_id")
    )


def accounts_history_depth(sample: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per sampled company: stored fiscal years (all accounts types), first and last year; 0 when none."""
    per = accounts.groupBy("org_id").agg(
        F.count_distinct("fiscal_year").alias("_years"),
        F.min("fiscal_year").alias("first_year"), F.max("fiscal_year").alias("last_year"),
    )
    return (
        sample.select("org_id", "stratum").join(per, "org_id", "left")
        .select("org_id", "stratum", F.coalesce(F.col("_years"), F.lit(0)).cast("int").alias("n_years"),
                "first_year", "last_year")
        .orderBy("org_id")
    )


def accounts_currency_mix(sample: DataFrame, in_nok: DataFrame) -> DataFrame:
    """Per sample stratum and currency: statements and the share that has a NOK rate at the period end."""
    joined = in_nok.join(sample.select("org_id", "stratum"), "org_id", "inner")
    return (
        joined.groupBy("stratum", "currency")
        .agg(F.count(F.lit(1)).alias("n"), share(F.col("rate_nok").isNotNull()).alias("share_with_rate"))
        .orderBy("stratum", F.desc("n"), F.asc_nulls_last("currency"))
    )


def rate_calendar(fx_rates: DataFrame) -> DataFrame:
    """(currency, day, rate_date, rate_nok): the rate in force on every day of each currency's span.

    Its size is currencies x days in the span, bounded by the calendar and
    not by the number of statements, which is what lets the as-of lookup
    below broadcast it.
    """
    w = Window.partitionBy("currency").orderBy("date")
    spans = fx_rates.select(
        "currency", "date", "rate_nok", F.lead("date").over(w).alias("_next")
    )
    days = F.sequence(F.col("date"), F.coalesce(F.date_sub("_next", 1), F.col("date")))
    return spans.select("currency", F.explode(days).alias("day"), F.col("date").alias("rate_date"), "rate_nok")


def with_nok_rate(accounts: DataFrame, fx_rates: DataFrame, base: str = "NOK") -> DataFrame:
    """Statements with the NOK rate in force at the period end and that rate's date.

    An as-of lookup written as an equi-join on (currency, day) against the
    rate calendar, plus the latest rate for period ends after a currency's
    last stored date.  Statements in exactly ``base`` use rate 1.
    """
    calendar = rate_calendar(fx_rates)
    last = fx_rates.groupBy("currency").agg(
        F.max("date").alias("_last_date"), F.max_by("rate_nok", "date").alias("_last_rate")
    )
    cal = calendar.select(
        F.col("currency").alias("_c"), F.col("day").alias("_d"),
        F.col("rate_date").alias("_cal_date"), F.col("rate_nok").alias("_cal_rate"),
    )
    foreign = F.col("currency") != F.lit(base)
    joined = (
        accounts.join(
            F.broadcast(cal), foreign & (F.col("currency") == F.col("_c")) & (F.col("period_end") == F.col("_d")), "left"
        )
        .join(F.broadcast(last), "currency", "left")
    )
    after_last = foreign & (F.col("period_end") > F.col("_last_date"))
    rate_date = (
        F.when(F.col("currency") == base, F.col("period_end"))
        .when(after_last, F.col("_last_date"))
        .otherwise(F.col("_cal_date"))
    )
    rate = (
        F.when(F.col("currency") == base, F.lit(1.0))
        .when(after_last, F.col("_last_rate"))
        .otherwise(F.col("_cal_rate"))
    )
    return joined.select(*accounts.columns, rate_date.alias("rate_date"), rate.alias("rate_nok"))


def accounts_in_nok(accounts: DataFrame, fx_rates: DataFrame, base: str = "NOK") -> DataFrame:
    """Statement amounts converted to NOK; NULL where no rate is known for the period end."""
    return with_nok_rate(accounts, fx_rates, base).select(
        "org_id", "fiscal_year", "accounts_type", "currency", "rate_date", "rate_nok",
        (F.col("assets") * F.col("rate_nok")).alias("assets_nok"),
        (F.col("revenue") * F.col("rate_nok")).alias("revenue_nok"),
        (F.col("net_result") * F.col("rate_nok")).alias("net_result_nok"),
    )


def _where_figures_change(statements: DataFrame, keys: list[str]) -> DataFrame:
    """The first statement of each key, and those whose figures differ from the one before."""
    figures = F.struct(*VERSION_FIGURES)
    before = F.lag(figures).over(Window.partitionBy(*keys).orderBy("fetched_at", "attempt_id"))
    return statements.withColumn("_before", before).where(
        F.col("_before").isNull() | ~F.col("_before").eqNullSafe(figures)).drop("_before")


def accounts_revisions(statements: DataFrame) -> DataFrame:
    """Every version of each statement's figures with the time in which it held.

    ``statements`` are all dated statements of all harvests, with their write
    order (see :func:`reglens.operators.harvest.accounts_rows`).  Figures that
    come back after others are a new version.

    Repeats are left out within each month first, so that of a company fetched
    over and over only the months' first statements and the changes meet.
    """
    keys = ["org_id", "fiscal_year", "accounts_type"]
    once = statements.groupBy(*keys, "fetched_at", "attempt_id").agg(
        F.max_by(F.struct(*VERSION_FIGURES), "pos").alias("f")).select(*keys, "fetched_at", "attempt_id", "f.*")
    monthly = _where_figures_change(once.withColumn("_month", F.trunc("fetched_at", "month")), [*keys, "_month"])
    versions = _where_figures_change(monthly.drop("_month"), keys)
    in_order = Window.partitionBy(*keys).orderBy("fetched_at", "attempt_id")
    return versions.select(
        *keys, F.row_number().over(in_order).alias("version"), F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_order).alias("valid_to"), *VERSION_FIGURES)


def accounts_growth(accounts: DataFrame, factor: float = 10.0) -> DataFrame:
    """Change in revenue and assets of every statement against the company's previous stored year.

    Amounts in different currencies are not compared.  ``jump`` marks
    statements where revenue or assets moved by more than ``factor`` times in
    either direction, which in accumulated history mostly means a misread
    unit.  A statement without a readable year has no previous one.  A window
    holds one company's statements of one type: one row a year.
    """
    by_year = Window.partitionBy("org_id", "accounts_type", F.col("fiscal_year").isNull()).orderBy("fiscal_year")
    before = F.lag(F.struct("fiscal_year", "revenue", "assets", F.upper("currency").alias("currency"))).over(by_year)
    paired = accounts.withColumn("_before", F.when(F.col("fiscal_year").isNotNull(), before))
    comparable = F.col("_before").isNotNull() & F.upper("currency").eqNullSafe(F.col("_before.currency"))

    def change(amount: str) -> F.Column:
        old = F.col(f"_before.{amount}")
        return F.when(comparable & (old > 0), (F.col(amount) - old) / old)

    def jumped(amount: str) -> F.Column:
        new, old = F.col(amount), F.col(f"_before.{amount}")
        return F.coalesce((new > 0) & (old > 0) & ((new > factor * old) | (old > factor * new)), F.lit(False))

    return paired.select(
        "org_id", "accounts_type", "fiscal_year", F.col("_before.fiscal_year").alias("previous_year"),
        "revenue", "assets", change("revenue").alias("revenue_change"), change("assets").alias("assets_change"),
        (comparable & (jumped("revenue") | jumped("assets"))).alias("jump"),
    )


def industry_benchmarks(accounts: DataFrame, entities: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Typical revenue in NOK, equity ratio and share with a loss per two-digit industry and fiscal year.

    Only company accounts whose balance adds up count.  The medians are exact;
    a group holds at most one statement per company of an industry, as values
    with their counts.
    """
    reliable = accounts.where((F.col("accounts_type") == DEFAULT_ACCOUNTS_TYPE) & ~F.col("balance_flag"))
    industry = entities.where(F.col("industry_code").isNotNull()).select(
        "org_id", F.substring("industry_code", 1, 2).alias("nace2"))
    rows = with_nok_rate(reliable, fx_rates).join(industry, "org_id")
    return rows.groupBy("nace2", "fiscal_year").agg(
        F.count(F.lit(1)).alias("n"),
        F.median(F.col("revenue") * F.col("rate_nok")).alias("median_revenue_nok"),
        F.median(F.when(F.col("assets") > 0, F.col("equity") / F.col("assets"))).alias("median_equity_ratio"),
        F.avg((F.col("net_result") < 0).cast("double")).alias("share_loss"),
    )


# ------------------------------------------------------------------ reference SQL
# DuckDB SQL over the landed tables stating what the accounts reports return.

_WITH_ACCOUNTS = ACCOUNTS_SQL
_WITH_ALL = ENTITIES_SQL + SAMPLE_CTE + ACCOUNTS_SQL.replace("WITH acc_resp", ", acc_resp", 1)

ACCOUNTS_KPIS_SQL = _WITH_ACCOUNTS + """
SELECT count(*)::BIGINT AS n, avg(CASE WHEN balance_flag THEN 1.0 ELSE 0.0 END)::DOUBLE AS share_flagged,
       avg(CASE WHEN currency IS NOT DISTINCT FROM 'NOK' THEN 0.0 ELSE 1.0 END)::DOUBLE AS share_non_nok
FROM accounts
"""

REVENUE_MAGNITUDES_SQL = _WITH_ACCOUNTS + """
, m AS (SELECT CAST(floor(log10(revenue)) AS INTEGER) AS magnitude FROM accounts WHERE revenue > 0)
SELECT magnitude,
  CASE magnitude WHEN 0 THEN '1–10' WHEN 1 THEN '10–100' WHEN 2 THEN '0,1–1 k' WHEN 3 THEN '1–10 k'
    WHEN 4 THEN '10–100 k' WHEN 5 THEN '0,1–1 mill.' WHEN 6 THEN '1–10 mill.' WHEN 7 THEN '10–100 mill.'
    WHEN 8 THEN '0,1–1 mrd.' WHEN 9 THEN '1–10 mrd.' WHEN 10 THEN '10–100 mrd.' WHEN 11 THEN '100–1000 mrd.'
    ELSE '10^' || magnitude END || ' kr' AS label,
  count(*)::BIGINT AS n
FROM m GROUP BY magnitude ORDER BY magnitude
"""

EQUITY_RATIO_HISTOGRAM_SQL = _WITH_ACCOUNTS + """
, r AS (SELECT least(greatest(equity / assets, -1.0::DOUBLE), 1.5::DOUBLE) AS ratio FROM accounts
        WHERE equity IS NOT NULL AND assets IS NOT NULL AND assets > 0),
g AS (SELECT ratio, CAST(least(greatest(floor((ratio + 1.0::DOUBLE) / 0.05::DOUBLE) + 1, 1), 50) AS INTEGER) AS b
      FROM r),
e AS (SELECT ratio, b, -1.0::DOUBLE + 0.05::DOUBLE * (b - 1) AS edge FROM g),
f AS (SELECT CASE WHEN ratio < edge AND b > 1 THEN b - 1
                  WHEN ratio >= edge + 0.05::DOUBLE AND b < 50 THEN b + 1 ELSE b END AS bin FROM e)
SELECT bin, -1.0::DOUBLE + 0.05::DOUBLE * (bin - 1) AS lo, -1.0::DOUBLE + 0.05::DOUBLE * (bin - 1) + 0.05::DOUBLE AS hi,
       count(*)::BIGINT AS n
FROM f GROUP BY bin ORDER BY bin
"""

ACCOUNTS_PER_YEAR_SQL = _WITH_ACCOUNTS + """
SELECT fiscal_year, count(*)::BIGINT AS n FROM accounts GROUP BY fiscal_year ORDER BY fiscal_year
"""

RESULT_MAGNITUDES_SQL = _WITH_ACCOUNTS + """
SELECT CAST((CASE WHEN net_result >= 0 THEN 1 ELSE -1 END) * floor(log10(abs(net_result))) AS INTEGER) AS magnitude,
       count(*)::BIGINT AS n
FROM accounts WHERE net_result IS NOT NULL AND abs(net_result) >= 1000 GROUP BY 1 ORDER BY 1
"""

CURRENCY_COUNTS_SQL = _WITH_ACCOUNTS + """
SELECT currency, count(*)::BIGINT AS n FROM accounts WHERE currency IS NOT NULL GROUP BY currency
ORDER BY n DESC, currency
"""

ACCOUNTING_RULES_COUNTS_SQL = _WITH_ACCOUNTS + """
SELECT accounting_rules, count(*)::BIGINT AS n FROM accounts WHERE accounting_rules IS NOT NULL
GROUP BY accounting_rules ORDER BY n DESC, accounting_rules
"""

ACCOUNTS_ENRICHED_SQL = _WITH_ALL + """
SELECT a.org_id, a.fiscal_year, a.accounts_type, a.assets, a.balance_gap, a.balance_flag, a.currency,
       s.stratum, s.rule, e.name, e.industry_code, e.legal_form
FROM accounts a LEFT JOIN sample s USING (org_id) LEFT JOIN entities e USING (org_id)
ORDER BY a.org_id, a.fiscal_year, a.accounts_type
"""

BALANCE_OUTLIERS_SQL = _WITH_ALL + """
SELECT a.org_id, e.name, s.stratum, a.fiscal_year, a.accounts_type, a.assets, a.balance_gap, a.currency
FROM accounts a LEFT JOIN sample s USING (org_id) LEFT JOIN entities e USING (org_id)
WHERE a.balance_flag ORDER BY abs(a.balance_gap) DESC, a.org_id, a.fiscal_year, a.accounts_type
"""

REFETCH_CANDIDATES_SQL = _WITH_ALL + """
, stored AS (SELECT org_id, max(fiscal_year) AS stored_year FROM accounts GROUP BY org_id)
SELECT s.org_id, e.last_accounts_year, st.stored_year
FROM sample s JOIN entities e USING (org_id) LEFT JOIN stored st USING (org_id)
WHERE e.last_accounts_year IS NOT NULL AND (st.stored_year IS NULL OR st.stored_year < e.last_accounts_year)
ORDER BY s.org_id
"""

ACCOUNTS_IN_NOK_SQL = FX_RATES_SQL + ACCOUNTS_SQL.replace("WITH acc_resp", ", acc_resp", 1) + """
, matched AS (
  SELECT a.org_id, a.fiscal_year, a.accounts_type, a.currency, a.assets, a.revenue, a.net_result, a.period_end,
         (SELECT max(f.date) FROM fx_rates f WHERE f.currency = a.currency AND f.date <= a.period_end) AS fx_date
  FROM accounts a),
rated AS (
  SELECT m.*, CASE WHEN m.currency = 'NOK' THEN m.period_end ELSE m.fx_date END AS rate_date,
         CASE WHEN m.currency = 'NOK' THEN 1.0 ELSE f.rate_nok END AS rate_nok
  FROM matched m LEFT JOIN fx_rates f ON f.currency = m.currency AND f.date = m.fx_date)
SELECT org_id, fiscal_year, accounts_type, currency, rate_date, rate_nok, assets * rate_nok AS assets_nok,
       revenue * rate_nok AS revenue_nok, net_result * rate_nok AS net_result_nok
FROM rated ORDER BY org_id, fiscal_year, accounts_type
"""

ACCOUNTS_REVISIONS_SQL = ACCOUNTS_SQL + """
, once AS (
  SELECT org_id, fiscal_year, accounts_type, fetched_at, attempt_id,
    {'c': currency, 'a': assets, 'e': equity, 'd': debt, 'r': revenue, 'n': net_result} AS f
  FROM acc_keyed
  QUALIFY row_number() OVER (PARTITION BY org_id, fiscal_year, accounts_type, attempt_id ORDER BY pos DESC) = 1),
changed AS (
  SELECT * FROM once QUALIFY f IS DISTINCT FROM lag(f) OVER (
    PARTITION BY org_id, fiscal_year, accounts_type ORDER BY fetched_at, attempt_id))
SELECT org_id, fiscal_year, accounts_type, CAST(row_number() OVER w AS INT) AS version, fetched_at AS valid_from,
  lead(fetched_at) OVER w AS valid_to, f.c AS currency, f.a AS assets, f.e AS equity, f.d AS debt, f.r AS revenue,
  f.n AS net_result
FROM changed WINDOW w AS (PARTITION BY org_id, fiscal_year, accounts_type ORDER BY fetched_at, attempt_id)
"""

ACCOUNTS_HISTORY_DEPTH_SQL = _WITH_ALL + """
, per AS (SELECT org_id, count(DISTINCT fiscal_year) AS n, min(fiscal_year) AS first_year,
                 max(fiscal_year) AS last_year FROM accounts GROUP BY org_id)
SELECT s.org_id, s.stratum, CAST(coalesce(p.n, 0) AS INTEGER) AS n_years, p.first_year, p.last_year
FROM sample s LEFT JOIN per p USING (org_id) ORDER BY s.org_id
"""

ACCOUNTS_CURRENCY_MIX_SQL = (
    ENTITIES_SQL + SAMPLE_CTE + FX_RATES_SQL.replace("WITH files", ", files", 1)
    + ACCOUNTS_SQL.replace("WITH acc_resp", ", acc_resp", 1)
    + """
, nok_matched AS (
  SELECT a.org_id, a.currency,
         (SELECT max(f.date) FROM fx_rates f WHERE f.currency = a.currency AND f.date <= a.period_end) AS fx_date,
         a.period_end
  FROM accounts a),
nok_rated AS (
  SELECT m.org_id, m.currency, CASE WHEN m.currency = 'NOK' THEN 1.0 ELSE f.rate_nok END AS rate_nok
  FROM nok_matched m LEFT JOIN fx_rates f ON f.currency = m.currency AND f.date = m.fx_date)
SELECT s.stratum, r.currency, count(*)::BIGINT AS n,
       avg(CASE WHEN r.rate_nok IS NOT NULL THEN 1.0 ELSE 0.0 END)::DOUBLE AS share_with_rate
FROM nok_rated r JOIN sample s USING (org_id)
GROUP BY ALL ORDER BY s.stratum, n DESC, r.currency NULLS LAST
"""
)

ACCOUNTS_GROWTH_SQL = _WITH_ACCOUNTS + """
, pairs AS (
  SELECT a.*, b.fiscal_year AS previous_year, b.revenue AS old_revenue, b.assets AS old_assets,
         b.fiscal_year IS NOT NULL AND upper(a.currency) IS NOT DISTINCT FROM upper(b.currency) AS same
  FROM accounts a LEFT JOIN accounts b
    ON b.org_id = a.org_id AND b.accounts_type = a.accounts_type
   AND b.fiscal_year = (SELECT max(c.fiscal_year) FROM accounts c WHERE c.org_id = a.org_id
                        AND c.accounts_type = a.accounts_type AND c.fiscal_year < a.fiscal_year))
SELECT org_id, accounts_type, fiscal_year, previous_year, revenue, assets,
  CASE WHEN same AND old_revenue > 0 THEN revenue / old_revenue - 1 END AS revenue_change,
  CASE WHEN same AND old_assets > 0 THEN assets / old_assets - 1 END AS assets_change,
  same AND (coalesce(least(revenue, old_revenue) > 0 AND revenue IS NOT NULL AND old_revenue IS NOT NULL
                     AND greatest(revenue, old_revenue) > 10 * least(revenue, old_revenue), false)
         OR coalesce(least(assets, old_assets) > 0 AND assets IS NOT NULL AND old_assets IS NOT NULL
                     AND greatest(assets, old_assets) > 10 * least(assets, old_assets), false)) AS jump
FROM pairs
"""

INDUSTRY_BENCHMARKS_SQL = (
    ENTITIES_SQL + ACCOUNTS_IN_NOK_SQL.replace("WITH files", ", files", 1)
    .rsplit("SELECT org_id, fiscal_year, accounts_type, currency", 1)[0]
    + """
SELECT left(e.industry_code, 2) AS nace2, a.fiscal_year, count(*) AS n, median(r.revenue * r.rate_nok) AS median_revenue_nok,
       median(CASE WHEN a.assets > 0 THEN a.equity / a.assets END) AS median_equity_ratio,
       count(*) FILTER (WHERE a.net_result < 0) / nullif(count(a.net_result), 0) AS share_loss
FROM accounts a JOIN entities e USING (org_id)
JOIN rated r ON r.org_id = a.org_id AND r.accounts_type = a.accounts_type
            AND r.fiscal_year IS NOT DISTINCT FROM a.fiscal_year
WHERE a.accounts_type = 'SELSKAP' AND NOT a.balance_flag AND e.industry_code IS NOT NULL
GROUP BY ALL ORDER BY nace2, fiscal_year
"""
)
