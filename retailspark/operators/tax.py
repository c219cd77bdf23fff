"""Provincial tax figures: top rate per province and per-country statistics.

The tax and geography tables are fixed reference data (a few hundred rows), so
these aggregates are small; they are joined to the monthly report by country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailspark.functions.columns import ratio_rounded


def province_max_tax(tax_rates: DataFrame, provinces: DataFrame) -> DataFrame:
    """Highest rate of each province that has a tax rate row, with its country.

    Rates naming a missing province drop out; a province whose rates are all
    NULL keeps a NULL maximum.  ``rate_count`` counts its rate rows.
    """
    return (
        tax_rates.select("province_id", "tax_rate")
        .join(provinces.select("province_id", "country_code"), "province_id")
        .groupBy("province_id", "country_code")
        .agg(F.max("tax_rate").alias("max_tax_rate"), F.count(F.lit(1)).alias("rate_count"))
    )


def country_tax_stats(tax_rates: DataFrame, provinces: DataFrame) -> DataFrame:
    """Per country with a taxed province: mean of provincial maxima (1 place)
    and the share of its provinces that have a rate row (2 places).

    The mean covers non-NULL maxima only; a province whose only rate is NULL
    counts as covered.  The share is a fraction computed in exact decimals.
    """
    covered = (
        province_max_tax(tax_rates, provinces)
        .groupBy("country_code")
        .agg(
            F.round(F.avg("max_tax_rate"), 1).cast("double").alias("mean_tax_rate"),
            F.count(F.lit(1)).alias("_covered"),
        )
    )
    all_provinces = provinces.groupBy("country_code").agg(F.count(F.lit(1)).alias("_provinces"))
    return covered.join(all_provinces, "country_code").select(
        "country_code",
        "mean_tax_rate",
        ratio_rounded("_covered", "_provinces", 2).alias("taxed_province_share"),
    )


def provinces_per_country(provinces: DataFrame, tax_rates: DataFrame, countries: DataFrame) -> DataFrame:
    """Provinces and taxed provinces per country code, codes without any included."""
    taxed_ids = tax_rates.select("province_id").distinct().withColumn("_taxed", F.lit(1))
    per_code = (
        provinces.select("province_id", "country_code")
        .join(taxed_ids, "province_id", "left")
        .groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("province_count"), F.count("_taxed").alias("taxed_count"))
    )
    return (
        countries.select("country_code", "country_name")
        .join(per_code, "country_code", "full")
        .select(
            "country_code",
            "country_name",
            F.coalesce("province_count", F.lit(0)).cast("bigint").alias("province_count"),
            F.coalesce("taxed_count", F.lit(0)).cast("bigint").alias("taxed_count"),
        )
    )
