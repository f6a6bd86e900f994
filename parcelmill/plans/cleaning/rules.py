"""Business rules for cleaning, and row-level validation of raw shipments."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trim, upper

from parcelmill import schemas, statuses
from parcelmill.functions.conditions import is_in, is_missing
from parcelmill.functions.dates import AmbiguousDateOrder
from parcelmill.operators import cleaning
from parcelmill.operators.duplicates import ascending


@dataclass(frozen=True)
class CleaningRules:
    """Configuration for validating and standardising shipments.

    Attributes:
        id_prefix: Required id prefix, restored where it is missing.
        id_lengths: Valid id lengths, including the prefix.
        status_labels: Mapping from source status code to standard label.
        dated_statuses: Statuses that require a delivery date.
        missing_dates: Placeholder strings for a missing delivery date, matched exactly.
        trim_status: Whether to trim a status before mapping it to its Silver label.
        ambiguous_dates: How to parse a delivery date whose day and month order is ambiguous.
    """

    id_prefix: str = "S"
    id_lengths: tuple[int, ...] = (8, 9)
    status_labels: Mapping[str, str] = field(default_factory=statuses.BY_CODE.copy)
    dated_statuses: tuple[str, ...] = statuses.OUTCOMES
    missing_dates: tuple[str, ...] = ("", "UNKNOWN", "NULL")
    trim_status: bool = False
    ambiguous_dates: AmbiguousDateOrder = AmbiguousDateOrder.MONTH_FIRST

    @property
    def undated_statuses(self) -> list[str]:
        return [
            label
            for label in self.status_labels.values()
            if label not in self.dated_statuses
        ]

    @property
    def dated_codes(self) -> list[str]:
        labels = self.status_labels.items()
        return [code.upper() for code, label in labels if label in self.dated_statuses]


STANDARD_RULES = CleaningRules()

# Fixes three issues in the standard rules: rows with padded statuses are dropped, returns (which
# seldom have a date) are rejected, and `dd-MM-yyyy` dates up to the 12th are parsed month first.
REVISED_RULES = CleaningRules(
    trim_status=True,
    dated_statuses=(statuses.DELIVERED, statuses.FAILED),
    ambiguous_dates=AmbiguousDateOrder.DAY_FIRST_UNLESS_SLASHED,
)


def apply_rules(raw_df: DataFrame, rules: CleaningRules = STANDARD_RULES) -> DataFrame:
    """Add derived columns and validation flags, leaving the raw columns unchanged.

    `repaired_id` and `id_format` describe the id, and `invalid_id` is true if it is malformed.
    `missing_date` is true if the status requires a delivery date and there is none.
    `status_label` is the standard status; the row is `eligible` for Silver if its status is known
    and any required delivery date is present.
    """
    status = col("status")
    has_date = ~is_missing(col("delivery_date"), rules.missing_dates)
    requires_date = is_in(upper(trim(status)), rules.dated_codes)

    df = cleaning.repair_ids(raw_df, "shipment_id", rules.id_prefix, into="repaired_id")
    df = cleaning.flag_id_format(
        df, "repaired_id", rules.id_prefix, rules.id_lengths, into="id_format"
    )
    df = cleaning.flag_missing_required(
        df, "delivery_date", requires_date, rules.missing_dates, into="missing_date"
    )
    df = df.withColumns(
        {
            "invalid_id": col("id_format") == cleaning.INVALID_FORMAT,
            "status_label": trim(status) if rules.trim_status else status,
        }
    )
    df = cleaning.standardize_labels(df, "status_label", rules.status_labels)
    return cleaning.flag_eligible(
        df,
        "status_label",
        rules.undated_statuses,
        rules.dated_statuses,
        has_date,
        "eligible",
    )


def is_usable() -> Column:
    """Return whether a row from `apply_rules` is eligible for Silver and has a valid id."""
    return col("eligible") & ~col("invalid_id")


def dedup_order() -> list[Column]:
    """Return the deduplication sort order: earliest shipment date, then the other raw columns."""
    tiebreakers = [name for name in schemas.BRONZE.names if name != "shipment_date"]
    return ascending("shipment_date", *tiebreakers)
