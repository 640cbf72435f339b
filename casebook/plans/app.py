"""Start-up of the cohort tool.

The tool builds the enriched sentence table once, derives the filter's
choices and default ranges from it, and answers the default question.  The
enriched table is cached because every later question scans it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from casebook.operators import cohort
from casebook.operators.enrich import enriched_sentences


@dataclass
class CohortApp:
    enriched: DataFrame
    bounds: DataFrame
    parish_choices: DataFrame
    charge_choices: DataFrame
    default: cohort.CohortRequest
    default_shares: DataFrame

    def ask(self, request: cohort.CohortRequest) -> DataFrame:
        """Answer one question as included/excluded shares."""
        return cohort.cohort_shares(self.enriched, request)

    def close(self) -> None:
        """Release the cached sentence table."""
        self.enriched.unpersist()


def cohort_app(sentences: DataFrame, population: DataFrame, as_of=None) -> CohortApp:
    """Build enriched sentences once, then choices, bounds and the default answer."""
    enriched = enriched_sentences(sentences, population, as_of).cache()
    bounds = cohort.filter_bounds(enriched)
    known = bounds.first()
    default = cohort.CohortRequest(
        age_lo=known.age_min, age_hi=known.age_max, years_lo=known.years_min, years_hi=known.years_max, as_of=as_of
    )
    return CohortApp(
        enriched=enriched,
        bounds=bounds,
        parish_choices=cohort.parish_choices(enriched),
        charge_choices=cohort.charge_choices(enriched),
        default=default,
        default_shares=cohort.cohort_shares(enriched, default),
    )
