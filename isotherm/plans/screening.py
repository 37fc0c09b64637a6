"""Input validation that writes valid and quarantined rows to separate tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from isotherm.errors import LoadReconciliationError
from isotherm.operators.landing_checks import classify_lines
from isotherm.operators.quality import with_rule_violations
from isotherm.sources.landing import parse_lines
from isotherm.sources.tables import overwrite_table
from isotherm.workspace import persisted


class ScreeningResult(NamedTuple):
    """The output tables of a validation run: valid rows (``sound``) and invalid rows (``quarantine``)."""

    sound: DataFrame
    quarantine: DataFrame


def screen_observations(observations: DataFrame, output_dir: str) -> ScreeningResult:
    """Write the observations that pass all quality rules, and quarantine the rest with their ``reasons``."""
    validated = with_rule_violations(observations)
    is_valid = col("reasons") == ""
    return ScreeningResult(
        sound=overwrite_table(
            validated.filter(is_valid).drop("reasons"), f"{output_dir}/sound"
        ),
        quarantine=overwrite_table(
            validated.filter(~is_valid), f"{output_dir}/quarantine"
        ),
    )


def screen_landing_lines(lines: DataFrame, output_dir: str) -> ScreeningResult:
    """Write valid lines as typed records, and quarantine lines with parse or type errors along with their raw text.

    Raises ``LoadReconciliationError`` unless the valid, quarantined and blank counts add up to the input count.
    """
    status = col("verdict")
    lineage_cols = [name for name in lines.columns if name != "line_text"]
    is_invalid = status.isin("unreadable", "mistyped")
    classified = classify_lines(parse_lines(lines)).withColumn(
        "line_text", when(is_invalid, col("line_text"))
    )
    with persisted(classified) as cached:
        quarantine = cached.filter(is_invalid).select(
            *lineage_cols, status.alias("reason"), "bad_fields", "line_text"
        )
        result = ScreeningResult(
            sound=overwrite_table(
                cached.filter(status == "sound").select(*lineage_cols, "record.*"),
                f"{output_dir}/sound",
            ),
            quarantine=overwrite_table(quarantine, f"{output_dir}/quarantine"),
        )
        actual_count = (
            result.sound.count()
            + result.quarantine.count()
            + cached.filter(status == "blank").count()
        )
    expected_count = lines.count()
    if actual_count != expected_count:
        raise LoadReconciliationError(
            f"Sound, quarantined and blank lines add up to {actual_count}, not {expected_count}"
        )
    return result
