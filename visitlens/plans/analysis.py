"""Conversion analysis jobs over the sessions and hits tables.

Every job starts from the same inputs: sessions deduplicated to their first
stored row and labelled as converted when any of their hits is a target action.
Each job reads only the columns it needs, and all work is aggregates, semi-joins
and top-k, so the plans stay a handful of stages at any scale.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.columns import contains_any, device_code, in_list, page_type, percent
from visitlens.operators import breakdown, journeys, profile, stats
from visitlens.operators.dedup import dedup_sessions_keep_first as dedup, duplicate_key_count
from visitlens.operators.labels import product_viewer_ids, target_sessions as _targets
from visitlens.operators.segments import FLAG_INPUTS, FLAG_NAMES, flag_columns, time_columns
from visitlens.plans.inputs import Inputs, MaterialisedInputs
from visitlens.schemas import SESSION_COLUMNS
from visitlens.workspace import new_run_dir

def _inputs(spark: SparkSession, data_dir: str, inputs: Inputs | None) -> Inputs:
    return inputs if inputs is not None else Inputs(spark, data_dir)


HYPOTHESES = [("organic", "is_organic"), ("mobile", "is_mobile"), ("presence_city", "is_presence_city")]
CORRELATION_VARIABLES = ["visit_number", "device_code", "is_organic", "is_presence_city", "converted"]


# Traffic overview -----------------------------------------------------------------


def visits_by_month(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Visits per calendar month ('yyyy-MM') of the visit date, ascending."""
    s = _inputs(spark, data_dir, inputs).sessions(["session_id", "visit_date"])
    month = F.date_format("visit_date", "yyyy-MM").alias("visit_month")
    return (
        s.where(F.col("visit_date").isNotNull())
        .groupBy(month)
        .agg(F.count(F.lit(1)).alias("visits"))
        .orderBy("visit_month")
    )


def device_distribution(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Visits per device category, exactly as stored; null left out."""
    return breakdown.value_counts(_inputs(spark, data_dir, inputs).sessions(["session_id", "device_category"]), "device_category")


def medium_distribution(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Visits per traffic medium, exactly as stored; null left out."""
    return breakdown.value_counts(_inputs(spark, data_dir, inputs).sessions(["session_id", "utm_medium"]), "utm_medium")


def top_sources(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """The ten traffic sources with the most visits."""
    s = _inputs(spark, data_dir, inputs).sessions(["session_id", "utm_source"])
    return breakdown.top_k(breakdown.value_counts(s, "utm_source"), "visits", "utm_source", 10)


def top_cities(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """The fifteen cities with the most visits."""
    s = _inputs(spark, data_dir, inputs).sessions(["session_id", "geo_city"])
    return breakdown.top_k(breakdown.value_counts(s, "geo_city"), "visits", "geo_city", 15)


def top_mediums_share(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Share of each of the six most frequent mediums within those six."""
    s = _inputs(spark, data_dir, inputs).sessions(["session_id", "utm_medium"])
    return breakdown.top_k_share(s, "utm_medium", 6)


# Conversion by segment ------------------------------------------------------------


def cr_by_device(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Visits and conversion rate (%) per device category."""
    labelled = _inputs(spark, data_dir, inputs).labelled(["session_id", "device_category"])
    b = breakdown.conversion_breakdown(labelled, "device_category")
    return b.select("device_category", "visits", "cr").orderBy(F.desc("visits"), "device_category")


def cr_organic_vs_paid(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Visits and conversion rate (%) of organic against paid traffic."""
    inputs = _inputs(spark, data_dir, inputs)
    labelled = inputs.labelled(["session_id", "utm_medium"])
    return breakdown.segment_rates(labelled, flag_columns(inputs.lists)["is_organic"], "organic", "paid")


def cr_presence_vs_other(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Visits and conversion rate (%) of presence cities against other regions."""
    inputs = _inputs(spark, data_dir, inputs)
    labelled = inputs.labelled(["session_id", "geo_city"])
    flag = flag_columns(inputs.lists)["is_presence_city"]
    return breakdown.segment_rates(labelled, flag, "presence_city", "other_region")


def _conversion_by(spark: SparkSession, data_dir: str, dim: str, k: int | None, inputs: Inputs | None) -> DataFrame:
    labelled = _inputs(spark, data_dir, inputs).labelled(["session_id", dim])
    b = breakdown.conversion_breakdown(labelled, dim)
    if k is None:
        return b.orderBy(F.desc("visits"), dim)
    return breakdown.top_k(b, "visits", dim, k)


def conversion_by_source(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Visits, conversions and rate of the ten sources with the most visits."""
    return _conversion_by(spark, data_dir, "utm_source", 10, inputs)


def conversion_by_device(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Visits, conversions and rate of every device category, by visits."""
    return _conversion_by(spark, data_dir, "device_category", None, inputs)


def conversion_by_city(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Visits, conversions and rate of the ten cities with the most visits."""
    return _conversion_by(spark, data_dir, "geo_city", 10, inputs)


def conversion_by_campaign(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Visits, conversions and rate of the ten campaigns with the most visits."""
    return _conversion_by(spark, data_dir, "utm_campaign", 10, inputs)


def classify_page_types(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Hits and distinct sessions on car cards and on other pages (null paths left out)."""
    inputs = _inputs(spark, data_dir, inputs)
    markers = inputs.lists.product_page_marker
    typed = inputs.hits().where(F.col("hit_page_path").isNotNull()).select(
        page_type("hit_page_path", markers).alias("page_type"), "session_id"
    )
    return typed.groupBy("page_type").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("session_id").alias("sessions")
    )


def product_view_campaigns(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Top ten campaigns by visits among sessions that viewed a car card."""
    inputs = _inputs(spark, data_dir, inputs)
    labelled = inputs.labelled(["session_id", "utm_campaign"])
    viewers = product_viewer_ids(inputs.hits(), inputs.lists.product_page_marker)
    viewed = labelled.join(viewers, "session_id", "left_semi")
    return breakdown.top_k(breakdown.conversion_breakdown(viewed, "utm_campaign"), "visits", "utm_campaign", 10)


def car_demand(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Visits, conversions and rate of every car model, over the sessions that viewed one of its pages."""
    inputs = _inputs(spark, data_dir, inputs)
    viewed = journeys.viewed_cars(inputs.hits()).join(inputs.labelled(["session_id"]), "session_id")
    demand = viewed.groupBy("brand", "model").agg(F.count(F.lit(1)).alias("visits"), F.count_if("converted").alias("conversions"))
    return demand.withColumn("cr", percent("conversions", "visits"))


def conversion_journeys(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Where each converting session entered, what it did just before, and after how many hits it converted."""
    inputs = _inputs(spark, data_dir, inputs)
    return journeys.conversion_journeys(inputs.hits(), inputs.lists.target_action)


def social_comparison(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Social-network traffic against the rest, and whether more social presence is advised."""
    inputs = _inputs(spark, data_dir, inputs)
    labelled = inputs.labelled(["session_id", "utm_source"])
    return breakdown.social_comparison(labelled, flag_columns(inputs.lists)["is_social"])


def conversion_by_visit_hour(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Visits, conversions and rate per hour of the visit (unreadable times count as hour 12)."""
    labelled = _inputs(spark, data_dir, inputs).labelled(["session_id", "visit_time"])
    hours = labelled.select(time_columns()["visit_hour"].alias("visit_hour"), "converted")
    return breakdown.conversion_breakdown(hours, "visit_hour").orderBy("visit_hour")


def new_vs_returning(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """First visits against returning visits: visits, conversions, rate, and the Yates test between them.

    Both rows come from one 2×2 table, so the test columns repeat on each; a
    null visit number counts as returning. Segments without visits are left out.
    """
    inputs = _inputs(spark, data_dir, inputs)
    flagged = _flagged(inputs, ["is_first_visit"])
    test = stats.chi_square_tests(stats.contingency_tables(flagged, [("new_visitor", F.col("is_first_visit"))]))
    rows = F.array(
        F.struct(F.lit("new").alias("segment"), (F.col("a") + F.col("b")).alias("visits"), F.col("a").alias("conversions")),
        F.struct(F.lit("returning").alias("segment"), (F.col("c") + F.col("d")).alias("visits"), F.col("c").alias("conversions")),
    )
    out = test.select(F.explode(rows).alias("r"), "chi2", "p_value", "significant")
    return out.select(
        "r.segment",
        F.col("r.visits").cast("long").alias("visits"),
        F.col("r.conversions").cast("long").alias("conversions"),
        percent("r.conversions", "r.visits").alias("cr"),
        "chi2",
        "p_value",
        "significant",
    ).where(F.col("visits") > 0)


# Statistics ----------------------------------------------------------------------


def _flagged(inputs: Inputs, names: list[str], extra: list[str] | None = None) -> DataFrame:
    cols = sorted({FLAG_INPUTS[n] for n in names} | set(extra or []))
    labelled = inputs.labelled(["session_id"] + cols)
    flags = flag_columns(inputs.lists)
    return labelled.select("*", *[flags[n].alias(n) for n in names])


def contingency_tables(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Converted-by-group 2×2 tables for organic traffic, mobile devices and presence cities."""
    inputs = _inputs(spark, data_dir, inputs)
    flagged = _flagged(inputs, [f for _, f in HYPOTHESES])
    tables = stats.contingency_tables(flagged, [(h, F.col(f)) for h, f in HYPOTHESES])
    return tables.orderBy("pos").drop("pos")


def _hypothesis_suite(inputs: Inputs) -> DataFrame:
    flagged = _flagged(inputs, [f for _, f in HYPOTHESES])
    tables = stats.contingency_tables(flagged, [(h, F.col(f)) for h, f in HYPOTHESES])
    return stats.chi_square_tests(tables)


def hypothesis_suite(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Yates-corrected chi-square test of conversion for each of the three groupings."""
    tests = _hypothesis_suite(_inputs(spark, data_dir, inputs)).orderBy("pos")
    return tests.select("hypothesis", "cr1", "cr2", "chi2", "p_value", "cramers_v", "significant")


def hit_funnel_by_page_type(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Conversion of sessions that viewed a car card against all others, with the Yates test on both rows."""
    inputs = _inputs(spark, data_dir, inputs)
    viewers = product_viewer_ids(inputs.hits(), inputs.lists.product_page_marker).withColumn("viewed", F.lit(True))
    sessions = inputs.labelled(["session_id"]).join(viewers, "session_id", "left")
    viewed = F.coalesce(F.col("viewed"), F.lit(False))
    test = stats.chi_square_tests(stats.contingency_tables(sessions, [("viewed_car_card", viewed)]))
    rows = F.array(
        F.struct(F.lit(True).alias("viewed_car_card"), F.col("a").alias("converted"), F.col("b").alias("not_converted")),
        F.struct(F.lit(False).alias("viewed_car_card"), F.col("c").alias("converted"), F.col("d").alias("not_converted")),
    )
    out = test.select(F.inline(rows), "chi2", "p_value", "cramers_v", "significant")
    cr = percent("converted", F.col("converted") + F.col("not_converted")).alias("cr")
    return out.select("viewed_car_card", "converted", "not_converted", cr, "chi2", "p_value", "cramers_v", "significant")


def correlation_matrix(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Pearson correlations among visit number, device, organic, presence city and conversion."""
    inputs = _inputs(spark, data_dir, inputs)
    flagged = _flagged(inputs, ["is_organic", "is_presence_city"], ["visit_number", "device_category"])
    variables = flagged.select(
        F.col("visit_number").cast("double").alias("visit_number"),
        device_code("device_category").cast("double").alias("device_code"),
        F.col("is_organic").cast("double").alias("is_organic"),
        F.col("is_presence_city").cast("double").alias("is_presence_city"),
        F.col("converted").cast("double").alias("converted"),
    )
    return stats.correlation_matrix(variables, CORRELATION_VARIABLES)


def summary_of(tests: DataFrame) -> DataFrame:
    """Fold the three test rows into the one-row summary.

    Every test row carries the same session and conversion totals, since each
    2×2 table splits all labelled sessions.
    """
    folded = tests.agg(
        F.max(F.col("a") + F.col("b") + F.col("c") + F.col("d")).cast("long").alias("total_sessions"),
        F.max(F.col("a") + F.col("c")).cast("long").alias("total_conversions"),
        F.max(F.when(F.col("pos") == 0, F.col("significant"))).alias("h1"),
        F.max(F.when(F.col("pos") == 1, F.col("significant"))).alias("h2"),
        F.max(F.when(F.col("pos") == 2, F.col("significant"))).alias("h3"),
    )
    return folded.select(
        F.coalesce("total_sessions", F.lit(0)).cast("long").alias("total_sessions"),
        F.coalesce("total_conversions", F.lit(0)).cast("long").alias("total_conversions"),
        percent("total_conversions", "total_sessions").alias("overall_CR"),
        F.coalesce("h1", F.lit(False)).alias("hypothesis_1_significant"),
        F.coalesce("h2", F.lit(False)).alias("hypothesis_2_significant"),
        F.coalesce("h3", F.lit(False)).alias("hypothesis_3_significant"),
    )


def conversion_summary(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """One row: sessions, conversions, overall rate (%) and the three test verdicts."""
    return summary_of(_hypothesis_suite(_inputs(spark, data_dir, inputs)))


# Data quality --------------------------------------------------------------------


def table_shape(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Row and column counts of the sessions and hits tables as loaded."""
    inputs = _inputs(spark, data_dir, inputs)
    return profile.table_shape(inputs.raw_sessions(), "ga_sessions").unionByName(
        profile.table_shape(inputs.hits(), "ga_hits")
    )


def duplicate_session_count(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Session rows beyond the first for each session_id."""
    return duplicate_key_count(_inputs(spark, data_dir, inputs).raw_sessions().select("session_id"), "session_id")


def dedup_sessions_keep_first(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """The first stored row of every session_id."""
    return _inputs(spark, data_dir, inputs).sessions()


def missing_value_profile(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Percent of nulls per session column after deduplication, where above zero."""
    return profile.missing_profile(_inputs(spark, data_dir, inputs).sessions(), SESSION_COLUMNS)


def orphan_hits(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Hits whose session is not in the sessions table, per session_id; nothing is rejected."""
    inputs = _inputs(spark, data_dir, inputs)
    per_session = (
        inputs.hits()
        .where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.min("hit_date").alias("first_hit_date"),
            F.max("hit_date").alias("last_hit_date"),
        )
    )
    known = inputs.raw_sessions().select("session_id")
    return per_session.join(known, "session_id", "left_anti")


def preview_rows(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """A few columns of the three stored sessions with the smallest session_id."""
    inputs = _inputs(spark, data_dir, inputs)
    columns = ["session_id", "visit_date", "utm_source", "device_category"]
    smallest = [r[0] for r in inputs.raw_sessions().select("session_id").distinct().orderBy("session_id").limit(3).collect()]
    # Only the rows of these keys are read in full and deduplicated.
    found = dedup(inputs.raw_sessions().where(F.col("session_id").isin(smallest)), columns)
    return found.orderBy("session_id")


# Labels and flags ----------------------------------------------------------------


def label_sessions(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Every deduplicated session with ``converted``: some hit is a target action."""
    return _inputs(spark, data_dir, inputs).labelled(["session_id"])


def session_hit_counts(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """All hits and target hits of every deduplicated session (0 when it has none)."""
    t = _inputs(spark, data_dir, inputs).with_hit_totals(["session_id"])
    return t.select("session_id", "total_events", "target_events", "has_hits")


def target_sessions(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Distinct sessions of the hits table with a target hit, and their number of target hits."""
    inputs = _inputs(spark, data_dir, inputs)
    return _targets(inputs.hits(), inputs.lists.target_action)


def session_flags(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """The never-null traffic, location, device and visit flags of every deduplicated session."""
    inputs = _inputs(spark, data_dir, inputs)
    cols = sorted(set(FLAG_INPUTS.values()))
    s = inputs.sessions(["session_id"] + cols)
    flags = flag_columns(inputs.lists)
    return s.select("session_id", *[flags[n].alias(n) for n in FLAG_NAMES])


def visit_time_features(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Hour (12 when unreadable), weekday (Monday 0), month, weekend and log visit number."""
    s = _inputs(spark, data_dir, inputs).sessions(["session_id", "visit_date", "visit_time", "visit_number"])
    t = time_columns()
    return s.select(
        "session_id",
        *[t[n].alias(n) for n in ["visit_hour", "visit_dayofweek", "visit_month", "is_weekend", "visit_number_log"]],
    )


# Approximate distinct counts -------------------------------------------------------

# Relative standard deviation of the HyperLogLog++ sketches; a 5% error bound is
# then five standard deviations away.
APPROX_RSD = 0.01


def approx_target_session_count(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Estimated number of distinct sessions with a target-action hit (orphans included)."""
    inputs = _inputs(spark, data_dir, inputs)
    hits = inputs.hits().where(
        F.col("session_id").isNotNull() & in_list("event_action", inputs.lists.target_action)
    )
    return hits.agg(F.approx_count_distinct("session_id", APPROX_RSD).cast("double").alias("approx_sessions"))


def approx_product_viewer_count(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Estimated number of distinct sessions that viewed a car card."""
    inputs = _inputs(spark, data_dir, inputs)
    hits = inputs.hits().where(
        F.col("session_id").isNotNull() & contains_any("hit_page_path", inputs.lists.product_page_marker)
    )
    return hits.agg(F.approx_count_distinct("session_id", APPROX_RSD).cast("double").alias("approx_sessions"))



# The whole analysis ------------------------------------------------------------------

# Reports submitted to Spark at the same time during a full analysis run.
REPORT_THREADS = 4

# Reports of a full analysis run, each written under its own name.
ANALYSIS_REPORTS = {
    "duplicate_session_count": duplicate_session_count,
    "missing_value_profile": missing_value_profile,
    "visits_by_month": visits_by_month,
    "device_distribution": device_distribution,
    "medium_distribution": medium_distribution,
    "top_sources": top_sources,
    "top_cities": top_cities,
    "top_mediums_share": top_mediums_share,
    "cr_by_device": cr_by_device,
    "cr_organic_vs_paid": cr_organic_vs_paid,
    "cr_presence_vs_other": cr_presence_vs_other,
    "correlation_matrix": correlation_matrix,
    "conversion_by_source": conversion_by_source,
    "conversion_by_device": conversion_by_device,
    "conversion_by_city": conversion_by_city,
    "conversion_by_campaign": conversion_by_campaign,
    "product_view_campaigns": product_view_campaigns,
    "social_comparison": social_comparison,
    "contingency_tables": contingency_tables,
    "hypothesis_suite": hypothesis_suite,
}


def conversion_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole conversion analysis, ending in the one-row summary.

    Labelled sessions are written once; every report is computed from that
    table and written under ``out_dir/reports/<name>``; the summary is also
    written as a headed CSV file without an index column. Nothing is
    overwritten: give each run its own ``out_dir``.
    """
    out = out_dir or new_run_dir(spark, "conversion_analysis")
    base = Inputs(spark, data_dir)
    base.with_hit_totals().write.parquet(f"{out}/labelled_sessions")
    inputs = MaterialisedInputs(spark, data_dir, spark.read.parquet(f"{out}/labelled_sessions"), base.lists)
    # The reports are independent small jobs over one written table; submitting
    # them together lets the scheduler run their tasks side by side.
    def write_report(item):
        name, job = item
        job(spark, data_dir, inputs).write.parquet(f"{out}/reports/{name}")

    with ThreadPoolExecutor(max_workers=REPORT_THREADS) as pool:
        list(pool.map(write_report, ANALYSIS_REPORTS.items()))
    summary = summary_of(_hypothesis_suite(inputs))
    summary.coalesce(1).write.option("header", True).csv(f"{out}/summary_statistics")
    return summary
