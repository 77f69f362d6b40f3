"""Analyses over the arrival fact and its dimensions.

Inputs are the surviving arrival rows with decoded dates (``facts``: one row
per ``cic_id``, every renamed column) and code lookups keyed by ``code_num``.
Where a result groups by decoded labels, rows are first counted per raw code
and only the small per-code aggregate is joined to the lookup, then grouped
again by label: codes that share a label fall into one group, and the join
never touches one row per arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.functions.dates import mmddyyyy_date, sas_date, yyyymmdd_date
from portolan.operators.dedup import latest_per_key
from portolan.operators.joins import lookup_join, small_side
from portolan.plans.model import SURVIVOR_ORDER, fact_columns
from portolan.sources.labels import numeric_lookup


def decode(
    df: DataFrame, code_col: str, lookup: DataFrame, label: str, out: str | None = None, checked: bool = False
) -> DataFrame:
    """Left-join ``code_col`` to ``lookup(code_num, label)``; adds ``out`` (default ``label``).

    ``checked`` says the lookup already went through :func:`small_side`, so
    its size is not counted again.
    """
    out = out or label
    side = lookup.select(F.col("code_num").alias("_code_num"), F.col(label).alias(out))
    if checked:
        return df.join(side, F.col(code_col) == side["_code_num"], "left").drop("_code_num")
    joined = lookup_join(df, F.col(code_col), side, "_code_num", "left")
    return joined.drop("_code_num")


def arrivals_by_country(facts: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Arrivals per (year, month, country of residence); unknown countries form a NULL group."""
    per_code = facts.groupBy("year", "month", "res").agg(F.count(F.lit(1)).alias("n"))
    decoded = decode(per_code, "res", country_codes, "country")
    return decoded.groupBy("year", "month", "country").agg(
        F.sum("n").cast("bigint").alias("number_of_arrivals")
    )


def arrivals_by_country_preview(by_country: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` groups ordered by year, month and country, NULL country last."""
    return by_country.orderBy(
        F.col("year").asc_nulls_last(),
        F.col("month").asc_nulls_last(),
        F.col("country").asc_nulls_last(),
    ).limit(n)


ARRIVALS_BY_COUNTRY_STATEMENT = """
SELECT f.year, f.month, c.country, COUNT(f.cic_id) AS number_of_arrivals
FROM {fact_immigration} AS f
JOIN {dim_immigrants} AS di ON f.cic_id = di.cic_id
JOIN (
    SELECT TRY_CAST(code AS DOUBLE) AS code_num, MIN_BY(country, code) AS country
    FROM {dim_countries}
    WHERE TRY_CAST(code AS DOUBLE) IS NOT NULL
    GROUP BY TRY_CAST(code AS DOUBLE)
) AS c ON di.res = c.code_num
GROUP BY f.year, f.month, c.country
"""


def arrivals_by_country_sql(
    spark: SparkSession, fact: DataFrame, immigrants: DataFrame, countries: DataFrame
) -> DataFrame:
    """The country count as one SQL statement over the lake tables, which it takes as arguments.

    Inner joins drop arrivals whose residence is NULL or unknown.
    """
    return spark.sql(
        ARRIVALS_BY_COUNTRY_STATEMENT, fact_immigration=fact, dim_immigrants=immigrants, dim_countries=countries
    )


def arrivals_by_month(fact: DataFrame) -> DataFrame:
    """Arrivals per (month, year); rows missing either key are dropped."""
    return (
        fact.where(F.col("month").isNotNull() & F.col("year").isNotNull())
        .groupBy("month", "year")
        .agg(F.count("cic_id").alias("number_of_arrivals"))
    )


def arrivals_by_birth_and_residence(facts: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Arrivals per (country of citizenship, country of residence), both decoded.

    The lookup's size is checked once and the checked side serves both joins.
    """
    per_pair = facts.groupBy("cit", "res").agg(F.count(F.lit(1)).alias("n"))
    codes = small_side(country_codes)
    decoded = decode(per_pair, "cit", codes, "country", "birth_country", checked=True)
    decoded = decode(decoded, "res", codes, "country", "residence_country", checked=True)
    return decoded.groupBy("birth_country", "residence_country").agg(
        F.sum("n").cast("bigint").alias("n_arrivals")
    )


def arrivals_by_port(facts: DataFrame, cities: DataFrame) -> DataFrame:
    """Arrivals per (year, month, port of entry) with the port's city and state."""
    per_port = facts.groupBy("year", "month", "port").agg(
        F.count(F.lit(1)).alias("number_of_arrivals")
    )
    side = cities.select(F.col("code").alias("_code"), "city", "state")
    joined = lookup_join(per_port, F.col("port"), side, "_code", "left")
    return joined.select("year", "month", "port", "city", "state", "number_of_arrivals")


def arrivals_by_visa_and_mode(facts: DataFrame, visas: DataFrame, modes: DataFrame) -> DataFrame:
    """Arrivals per (year, month, visa category, travel mode), codes decoded by the label file."""
    per_code = facts.groupBy("year", "month", "visa", "mode").agg(F.count(F.lit(1)).alias("n"))
    decoded = decode(per_code, "visa", visas, "visa_category")
    decoded = decode(decoded, "mode", modes, "travel_mode")
    return decoded.groupBy("year", "month", "visa_category", "travel_mode").agg(
        F.sum("n").cast("bigint").alias("number_of_arrivals")
    )


def top_airlines_by_month(facts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` airlines with most arrivals per (year, month); ties by airline text."""
    per_airline = (
        facts.where(F.col("airline").isNotNull())
        .groupBy("year", "month", "airline")
        .agg(F.count(F.lit(1)).alias("number_of_arrivals"))
    )
    w = Window.partitionBy("year", "month").orderBy(
        F.col("number_of_arrivals").desc(), F.col("airline").asc()
    )
    ranked = per_airline.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select(
        "year", "month", "rank", "airline", "number_of_arrivals"
    )


def arrivals_by_day(fact: DataFrame) -> DataFrame:
    """Arrivals per calendar day of arrival; a NULL date is its own group."""
    return fact.groupBy("arrival_date").agg(F.count(F.lit(1)).alias("number_of_arrivals"))


def _stays(facts: DataFrame) -> DataFrame:
    valid = (
        F.col("arrival_date").isNotNull()
        & F.col("departure_date").isNotNull()
        & (F.col("departure_date") >= F.col("arrival_date"))
    )
    return facts.where(valid).withColumn(
        "stay", F.datediff("departure_date", "arrival_date")
    )


def stay_length_by_country(facts: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Number, mean and longest stay in days per country of residence."""
    per_code = _stays(facts).groupBy("res").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stay").alias("s"), F.max("stay").alias("m")
    )
    decoded = decode(per_code, "res", country_codes, "country")
    return decoded.groupBy("country").agg(
        F.sum("n").cast("bigint").alias("n_stays"),
        (F.sum("s") / F.sum("n")).cast("double").alias("mean_stay_days"),
        F.max("m").cast("int").alias("max_stay_days"),
    )


def stay_percentiles_by_country(
    facts: DataFrame, country_codes: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile stay per country of residence.

    Each arrival is decoded through the broadcast lookup (no shuffle), then
    one partial/final aggregate builds a quantile summary per country.
    """
    stays = decode(_stays(facts).select("res", "stay"), "res", country_codes, "country")
    pct = F.percentile_approx(F.col("stay").cast("double"), [0.5, 0.9], accuracy)
    return stays.groupBy("country").agg(pct.alias("_p")).select(
        "country",
        F.col("_p")[0].alias("p50_stay_days"),
        F.col("_p")[1].alias("p90_stay_days"),
    )


def overstays(facts: DataFrame) -> DataFrame:
    """Arrivals who left after, or had not left by, their admitted-until date.

    ``as_of`` is the latest arrival date, evaluated once as a scalar subquery.
    """
    as_of = facts.select(F.max("arrival_date")).scalar()
    stay_to = mmddyyyy_date("max_stay_date")
    dep = F.col("departure_date")
    over = stay_to.isNotNull() & (
        (dep.isNotNull() & (dep > stay_to)) | (dep.isNull() & (stay_to < as_of))
    )
    return facts.where(over).select(
        "cic_id",
        stay_to.alias("max_stay_date"),
        "departure_date",
        F.datediff(F.coalesce(dep, as_of), stay_to).cast("int").alias("days_over"),
    )


def _overstay_flags(facts: DataFrame):
    """``(admitted_until, overstayed)`` column expressions, with ``as_of`` the latest arrival."""
    as_of = facts.select(F.max("arrival_date")).scalar()
    stay_to = mmddyyyy_date("max_stay_date")
    dep = F.col("departure_date")
    return stay_to, (dep.isNotNull() & (dep > stay_to)) | (dep.isNull() & (stay_to < as_of))


def overstays_by_visa_type(facts: DataFrame) -> DataFrame:
    """Overstay counts and rates per visa type and month of arrival.

    Over arrivals whose admitted-until date reads as a date; the month is the
    first day of the arrival date's month (NULL arrival dates form their own
    group).  Rules as in :func:`overstays`.
    """
    stay_to, over = _overstay_flags(facts)
    return (
        facts.where(stay_to.isNotNull())
        .groupBy("visatype", F.trunc("arrival_date", "month").alias("arrival_month"))
        .agg(F.count(F.lit(1)).alias("n_admitted"), F.count_if(over).alias("n_overstays"))
        .withColumn("overstay_rate", F.col("n_overstays") / F.col("n_admitted"))
    )


def overstay_rate_by_country(facts: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Share of arrivals with an admitted-until date who overstayed it, per country of residence.

    ``n_admitted`` counts arrivals whose admitted-until date reads as a
    date; ``n_overstays`` those among them that :func:`overstays` reports.
    Counted per residence code first, then decoded; unknown countries form
    the NULL group.
    """
    stay_to, over = _overstay_flags(facts)
    per_code = (
        facts.where(stay_to.isNotNull())
        .groupBy("res")
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if(over).alias("_o"))
    )
    decoded = decode(per_code, "res", country_codes, "country")
    return decoded.groupBy("country").agg(
        F.sum("_n").cast("bigint").alias("n_admitted"),
        F.sum("_o").cast("bigint").alias("n_overstays"),
    ).withColumn("overstay_rate", F.col("n_overstays") / F.col("n_admitted"))


def departure_before_arrival(fact: DataFrame) -> DataFrame:
    """Arrival records whose departure precedes their arrival, with the gap in days."""
    return fact.where(F.col("departure_date") < F.col("arrival_date")).select(
        "cic_id",
        "arrival_date",
        "departure_date",
        F.datediff("arrival_date", "departure_date").cast("int").alias("days_early"),
    )


def arrivals_by_gender_age_band(immigrants: DataFrame) -> DataFrame:
    """Arrivals per gender (as given) and ten-year age band (``floor(age/10)*10``)."""
    age = F.col("age")
    band = F.when(F.abs(age) < 2**31, (F.floor(age / 10) * 10).try_cast("int"))
    return immigrants.groupBy("gender", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("number_of_arrivals")
    )


def repeated_arrival_versions(raw: DataFrame) -> DataFrame:
    """Record ids found on several rows, with their row and distinct-version counts.

    Rows are first counted per distinct 28-column value (NULL equals NULL and
    NaN equals NaN in Spark's grouping), then per id.
    """
    per_version = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_version.groupBy("cicid").agg(
        F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )
    return per_id.where(F.col("n_rows") > 1).select(
        F.col("cicid").alias("cic_id"), "n_rows", "n_versions"
    )


def flight_passenger_counts(facts: DataFrame) -> DataFrame:
    """Passengers per (airline, flight number, arrival day), exact texts."""
    return (
        facts.where(F.col("airline").isNotNull() & F.col("flight_number").isNotNull())
        .groupBy("airline", "flight_number", "arrival_date")
        .agg(F.count(F.lit(1)).alias("n_passengers"))
    )


def unknown_country_codes(facts: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Citizenship and residence codes that no country code matches, with arrival counts."""
    codes = small_side(country_codes.select("code_num"))
    parts = []
    for role in ("res", "cit"):
        per_code = (
            facts.where(F.col(role).isNotNull())
            .groupBy(F.col(role).alias("code"))
            .agg(F.count(F.lit(1)).alias("n_arrivals"))
        )
        unknown = per_code.join(codes, per_code["code"] == codes["code_num"], "left_anti")
        parts.append(unknown.select(F.lit(role).alias("role"), "code", "n_arrivals"))
    return parts[0].unionByName(parts[1])


def arrivals_by_state_demographics(facts: DataFrame, city_totals: DataFrame) -> DataFrame:
    """Arrivals per US state of address beside the state's city population and foreign-born totals."""
    per_state = facts.groupBy(F.upper("address").alias("state_code")).agg(
        F.count(F.lit(1)).alias("n_arrivals")
    )
    states = city_totals.groupBy(F.col("state_code").alias("_state")).agg(
        F.sum("total_population").cast("bigint").alias("population"),
        F.sum("foreign_born").cast("bigint").alias("foreign_born"),
    )
    joined = per_state.join(states, per_state["state_code"] == states["_state"], "left")
    pop = F.col("population")
    return joined.select(
        "state_code",
        "n_arrivals",
        "population",
        "foreign_born",
        F.when(pop.isNotNull() & (pop != 0), F.col("n_arrivals") * 100000.0 / pop).alias(
            "arrivals_per_100k"
        ),
    )


def arrivals_year_over_year(by_country: DataFrame) -> DataFrame:
    """Known-country monthly arrivals beside the same month a year earlier and the relative change.

    A left self-join of the small per-(year, month, country) aggregate; the
    change is NULL when the earlier month has no arrivals from that country.
    """
    known = by_country.where(F.col("country").isNotNull())
    prior = known.select(
        (F.col("year") + 1).alias("_year"),
        F.col("month").alias("_month"),
        F.col("country").alias("_country"),
        F.col("number_of_arrivals").alias("prior_year_arrivals"),
    )
    cond = (
        (known["year"] == prior["_year"])
        & (known["month"] == prior["_month"])
        & (known["country"] == prior["_country"])
    )
    joined = known.join(prior, cond, "left")
    return joined.select(
        "year",
        "month",
        "country",
        "number_of_arrivals",
        "prior_year_arrivals",
        ((F.col("number_of_arrivals") - F.col("prior_year_arrivals")) / F.col("prior_year_arrivals")).alias(
            "change"
        ),
    )


def arrival_record_history(renamed: DataFrame) -> DataFrame:
    """Every logged version of each arrival record, with the days from and up to which it was valid.

    Rows of a record that were logged on the same day are one version, the
    first in the survivor order.  Rows without a readable date come first.
    """
    logged = renamed.withColumn("valid_from", yyyymmdd_date("date_logged"))
    versions = latest_per_key(logged, ["cic_id", "valid_from"], [], SURVIVOR_ORDER)
    in_time = Window.partitionBy("cic_id").orderBy(F.asc_nulls_first("valid_from"))
    return versions.select(
        "cic_id",
        F.row_number().over(in_time).alias("version"),
        "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
        *fact_columns()[1:],
    )


def late_delivery_profile(renamed: DataFrame) -> DataFrame:
    """How many arrival records each delivery month brings, by months between arrival and delivery.

    ``lag_months`` is the delivery month minus the arrival month (NULL when
    the arrival day count does not decode); ``share`` is the part of the
    delivery month's records.  Late records are what make monthly loads
    touch earlier arrival months.
    """
    arrival = sas_date("arrival_date")
    lag = (F.col("year") * 12 + F.col("month")) - (F.year(arrival) * 12 + F.month(arrival))
    counts = renamed.groupBy("year", "month", lag.try_cast("int").alias("lag_months")).agg(
        F.count(F.lit(1)).alias("n_records")
    )
    totals = Window.partitionBy("year", "month")
    return counts.withColumn("share", F.col("n_records") / F.sum("n_records").over(totals))


def arrivals_by_country_from_lake(fact: DataFrame, immigrants: DataFrame, countries: DataFrame) -> DataFrame:
    """The country count read from written lake tables, as the lake's users run it.

    The fact is joined to the immigrant dimension on ``cic_id`` (a left join,
    so arrivals without a dimension row stay), counted per residence code,
    and only then decoded.  Only ``cic_id, year, month`` and ``cic_id, res``
    are read from the two large tables.
    """
    per_arrival = fact.select("cic_id", "year", "month").join(
        immigrants.select("cic_id", "res"), "cic_id", "left"
    )
    return arrivals_by_country(per_arrival, numeric_lookup(countries, "country"))


def visitors_present_by_day(facts: DataFrame) -> DataFrame:
    """Arrivals, departures and visitors present per US state of address and day with either.

    Rows without an arrival date, or that depart before they arrive, don't
    count; a row without a departure stays present.  Events are summed per
    state and day first, so the running total sees one row for each.
    """
    stays = facts.where(
        F.col("arrival_date").isNotNull()
        & (F.col("departure_date").isNull() | (F.col("departure_date") >= F.col("arrival_date")))
    )
    events = stays.select(
        F.upper("address").alias("state_code"),
        F.explode(
            F.array(
                F.struct(F.col("arrival_date").alias("day"), F.lit(1).alias("came"), F.lit(0).alias("left")),
                F.struct(F.col("departure_date").alias("day"), F.lit(0).alias("came"), F.lit(1).alias("left")),
            )
        ).alias("e"),
    ).where("e.day is not null")
    per_day = events.groupBy("state_code", F.col("e.day").alias("day")).agg(
        F.sum("e.came").alias("n_arrived"), F.sum("e.left").alias("n_departed")
    )
    so_far = Window.partitionBy("state_code").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("n_present", F.sum(F.col("n_arrived") - F.col("n_departed")).over(so_far))


def return_visits(facts: DataFrame) -> DataFrame:
    """Each arrival in its traveller's history: visit number, visit before, days away in between.

    Visits of one admission number are ordered by arrival date (NULL last),
    then by record id.
    """
    history = Window.partitionBy("admission_number").orderBy(F.col("arrival_date").asc_nulls_last(), "cic_id")
    return facts.select(
        "cic_id",
        "admission_number",
        F.row_number().over(history).alias("visit_number"),
        F.lag("cic_id").over(history).alias("previous_cic_id"),
        F.date_diff("arrival_date", F.lag("departure_date").over(history)).alias("days_away"),
    )
