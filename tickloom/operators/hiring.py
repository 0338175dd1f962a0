"""Company and employer hiring metrics derived from visa filings."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lead,
    lit,
    lower,
    months_between,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    substring,
    translate,
    trim,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from tickloom.functions.text import normalize_code, null_if_empty, normalize_title
from tickloom.functions.times import HOUR, SECOND, add_seconds, utc_date
from tickloom.operators.asof import join_as_of
from tickloom.operators.cases import get_first_records, get_latest_records
from tickloom.operators.components import connected_components
from tickloom.operators.rows import (
    evaluate_once,
    join_aggregate_skew_safe,
    top_n_per_key,
)
from tickloom.operators.ticks import get_closing_prices
from tickloom.workspace import materialize

# A HyperLogLog sketch of 2 ** 14 registers has a standard error under 1% and takes 16 KiB at most.
_SKETCH_BITS = 14

# Per-task title sketches are first merged into this many buckets, so that no single task merges them all.
_SKETCH_LANES = 1024


def count_quarterly_filings(applications: DataFrame) -> DataFrame:
    """Count cases and denials per company and quarter, including empty quarters, with year-over-year growth."""
    company_window = Window.partitionBy("company").orderBy("quarter_start")
    months_to_next = months_between(
        lead("quarter_start").over(company_window), "quarter_start"
    ).cast("int")
    has_filings = col("months_on") == 0
    return (
        get_latest_records(applications, "company", "received_date", "case_status")
        .dropna(subset=["company", "received_date"])
        .groupBy("company", trunc("received_date", "quarter").alias("quarter_start"))
        .agg(
            count("*").alias("cases"),
            count_if(normalize_code("case_status") == "denied").alias("denied"),
        )
        .withColumn("empty_months", coalesce(months_to_next - 3, lit(0)))
        .withColumn("months_on", explode(sequence(lit(0), "empty_months", lit(3))))
        .select(
            "company",
            add_months("quarter_start", "months_on").alias("quarter_start"),
            *(
                when(has_filings, col(name)).otherwise(0).alias(name)
                for name in ("cases", "denied")
            ),
        )
        .withColumn("denial_rate", try_divide("denied", "cases"))
        .withColumn("cases_year_before", lag("cases", 4).over(company_window))
        .withColumn("growth_ratio", try_divide("cases", "cases_year_before"))
    )


def get_top_titles(applications: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each company's most frequent normalised job titles, with their share of its cases."""
    counts = (
        get_latest_records(applications, "company", "job_title")
        .groupBy("company", normalize_title("job_title").alias("title"))
        .agg(count("*").alias("cases"))
        .filter(col("company").isNotNull() & col("title").isNotNull())
    )
    totals = counts.groupBy("company").agg(F.sum("cases").alias("all_cases"))
    return (
        top_n_per_key(counts, ["company"], [desc("cases"), "title"], top_n)
        .join(totals, "company")
        .select(
            "company",
            "place",
            "title",
            "cases",
            (col("cases") / col("all_cases")).alias("case_share"),
        )
    )


def count_active_positions(applications: DataFrame) -> DataFrame:
    """Count each company's active certified positions on every date that a position starts or expires."""
    running_window = Window.partitionBy("company").orderBy("change_date")
    return (
        get_latest_records(
            applications, "company", "case_status", "begin_date", "end_date"
        )
        .filter(
            (normalize_code("case_status") == "certified") & col("company").isNotNull()
        )
        .filter(col("begin_date") <= col("end_date"))
        .select(
            "company",
            posexplode(array("begin_date", date_add("end_date", 1))).alias(
                "end", "change_date"
            ),
        )
        .groupBy("company", "change_date")
        .agg(
            count_if(col("end") == 0).alias("begun"),
            count_if(col("end") == 1).alias("lapsed"),
        )
        .withColumn("active", F.sum(col("begun") - col("lapsed")).over(running_window))
    )


def get_price_at_arrival(
    applications: DataFrame, ticks: DataFrame, horizon_seconds: int = HOUR
) -> DataFrame:
    """Return the company's stock price when each case was first seen and `horizon_seconds` later."""
    symbols = materialize(
        applications.select(col("company").alias("symbol")).distinct()
    )
    prices = (
        get_closing_prices(ticks, SECOND)
        .join(symbols, "symbol", "left_semi")
        .withColumnRenamed("symbol", "company")
    )
    probes = get_first_records(applications, "company").select(
        "case_number",
        "company",
        "arrived_at",
        posexplode(
            array("arrived_at", add_seconds("arrived_at", horizon_seconds))
        ).alias("probe", "ts"),
    )
    at_arrival = col("probe") == 0
    return (
        join_as_of(probes, prices, key="company", time="ts")
        .groupBy("case_number", "company", "arrived_at")
        .agg(
            F.max(when(at_arrival, col("latest.ts"))).alias("price_time"),
            F.max(when(at_arrival, col("latest.last_px"))).alias("arrival_px"),
            F.max(when(~at_arrival, col("latest.last_px"))).alias("later_px"),
        )
        .withColumn("price_ratio", col("later_px") / col("arrival_px"))
    )


def find_employer_families(applications: DataFrame) -> DataFrame:
    """Group employers that share a worksite, directly or transitively. The minimum employer name labels each family."""
    employer = null_if_empty(trim(translate(lower("employer_name"), ",.", "")))
    address = normalize_code("worksite_address")
    postal_code = substring("worksite_postal_code", 1, 5)
    site = when(
        (address != "") & (postal_code != ""),
        struct(address.alias("address"), postal_code.alias("code")),
    )
    employer_sites = applications.select(
        employer.alias("employer"), site.alias("site")
    ).dropna(subset="employer")
    deduped = materialize(employer_sites.distinct())
    # Linking each employer to one hub per site connects them all without generating every pair.
    edges = join_aggregate_skew_safe(
        deduped, deduped.groupBy("site").agg(F.min("employer").alias("hub")), ["site"]
    )
    members = connected_components(edges.select("employer", "hub")).toDF(
        "employer", "family"
    )
    employers = (
        deduped.groupBy("employer")
        .agg(count("site").alias("sites"))
        .join(members, "employer", "left")
        .withColumn("family", coalesce("family", "employer"))
    )
    family_sizes = members.groupBy("family").agg((count("*") + 1).alias("family_size"))
    return join_aggregate_skew_safe(employers, family_sizes, ["family"], "left").select(
        "employer",
        "family",
        coalesce("family_size", lit(1)).alias("family_size"),
        "sites",
    )


def build_daily_case_sketches(applications: DataFrame) -> DataFrame:
    """Return the record count and a HyperLogLog sketch of case numbers per company and arrival date."""
    return (
        applications.filter(col("company").isNotNull() & col("case_number").isNotNull())
        .groupBy("company", utc_date("arrived_at").alias("arrival_date"))
        .agg(
            count("*").alias("records"),
            # Hash the case number first because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("case_number"), _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_cases(sketches: DataFrame) -> DataFrame:
    """Estimate each company's daily and cumulative distinct case counts from daily sketches."""
    running_window = Window.partitionBy("company").orderBy("arrival_date")
    return sketches.select(
        "company",
        "arrival_date",
        "records",
        hll_sketch_estimate("sketch").alias("day_cases"),
        hll_sketch_estimate(hll_union_agg("sketch").over(running_window)).alias(
            "cases_so_far"
        ),
    )


def find_frequent_titles(applications: DataFrame, share: float = 0.01) -> DataFrame:
    """Return every normalised title with a relative frequency of at least `share`, and none below `share / 2`.

    Each task emits one frequent-items sketch, so the long tail of titles is never shuffled. The sketches
    are merged in two stages and sized to keep the frequency error below `share / 10`.
    """
    top_k = lit(math.ceil(2 / share))
    max_tracked = lit(math.ceil(100 / share))
    sketch = call_function("approx_top_k_accumulate", col("title"), max_tracked)
    top = call_function(
        "approx_top_k_estimate",
        call_function("approx_top_k_combine", "sketch", max_tracked),
        top_k,
    )
    return (
        evaluate_once(applications, title=normalize_title("job_title"))
        .filter(col("title").isNotNull())
        .withColumn("lane", spark_partition_id() % _SKETCH_LANES)
        .groupBy("lane")
        .agg(sketch.alias("sketch"), count("*").alias("records"))
        .groupBy(lit("all"))
        .agg(top.alias("top"), F.sum("records").alias("total_records"))
        .select(inline("top").alias("title", "estimated_records"), "total_records")
        .filter(col("estimated_records") >= 0.75 * share * col("total_records"))
    )
