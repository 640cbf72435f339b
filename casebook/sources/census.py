"""Parish populations from a census extract.

The extract holds many areas, variables, years and surveys.  The population
table keeps one survey's total population of each parish (county) of one
state, named as in the extract (``De Soto Parish``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.bands import population_band

TOTAL_POPULATION = "B01003_001"


def clean_census_names(census: DataFrame) -> DataFrame:
    """Lower-case the extract's column names (``GEOID`` becomes ``geoid``)."""
    return census.toDF(*[c.lower() for c in census.columns])


def yearly_population(
    census: DataFrame,
    variable: str = TOTAL_POPULATION,
    survey: str = "acs5",
    state: str = "LA",
    geography: str = "county",
) -> DataFrame:
    """``geoid, parish, estimate, year`` for the chosen variable, survey and state, in every year.

    ``name`` is split at ``", "``: the part before it is the parish; a name with
    more than two parts is an error.
    """
    df = clean_census_names(census).where(
        (F.col("variable") == variable)
        & (F.col("survey") == survey)
        & (F.col("state_code") == state)
        & (F.col("geography") == geography)
    )
    parts = F.split(F.col("name"), ", ", -1)
    parish = F.when(
        F.size(parts) > 2, F.raise_error(F.concat(F.lit("unexpected area name: "), F.col("name")))
    ).otherwise(F.get(parts, 0))
    return df.select(
        F.col("geoid"), parish.cast("string").alias("parish"), F.col("estimate").cast("long"), "year"
    )


def population_extract(
    census: DataFrame,
    variable: str = TOTAL_POPULATION,
    year: int = 2023,
    survey: str = "acs5",
    state: str = "LA",
    geography: str = "county",
) -> DataFrame:
    """``geoid, parish, estimate`` for the chosen variable, year, survey and state."""
    of_year = clean_census_names(census).where(F.col("year") == year)
    return yearly_population(of_year, variable, survey, state, geography).drop("year")


def parish_population_bands(population: DataFrame) -> DataFrame:
    """Population rows with their size band label and order."""
    label, order = population_band("estimate")
    return population.withColumns({"pop_estimate_cat": label, "pop_estimate_order": order})
