"""Length of stay and readmission reports for a single procedure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.quoting import literal
from wardlight.operators.joins import lookup_join
from wardlight.plans.roles import ROLES
from wardlight.reports.definitions import MEAN_LENGTH_OF_STAY, OUTCOMES
from wardlight.schema import KNEE_REPLACEMENT
from wardlight.sources.tables import Source, open_tables


def procedure_deep_dive(
    spark: SparkSession, source: Source, *, code: str = KNEE_REPLACEMENT
) -> DataFrame:
    """Return one procedure's volume, mean length of stay and readmission rate by month and facility name."""
    measures = {
        "encounters": "encounters",
        "avg_los": "avg_los",
        "readmit_pct": "readmission_rate",
    }
    filters = ["dated", f"primary_procedure_code = {literal(code)}"]
    return OUTCOMES.query(
        open_tables(spark, source), ["month", "facility_name"], measures, filters
    )


def procedure_avg_los(
    spark: SparkSession,
    source: Source,
    *,
    code: str = KNEE_REPLACEMENT,
    search_term: str = "knee replacement",
) -> DataFrame:
    """Return mean length of stay for procedures matched by ``code`` and by ``search_term``, one row each.

    The search is a case-insensitive substring match on the description. It can match several procedures,
    which are aggregated together; comparing the two rows shows the effect.
    """
    tables = open_tables(spark, source)
    join_key = "primary_procedure_code"
    totals = OUTCOMES.totals(
        tables,
        [join_key],
        {"encounters": "encounters", "avg_los": MEAN_LENGTH_OF_STAY.rounded(2)},
    )
    joined_df = lookup_join(
        totals.condense([join_key]).rows,
        ROLES["procedure"].rows(tables),
        join_key,
        "left",
        keys_from=tables.fact,
    )
    cases = {
        "code": F.expr(f"{join_key} = {literal(code)}"),
        "description": F.expr(
            f"contains(lower(procedure_description), lower({literal(search_term)}))"
        ),
    }
    return totals.with_rows(joined_df).by_case("chosen_by", cases)
