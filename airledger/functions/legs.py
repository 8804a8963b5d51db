"""Values derived from the columns of a raw leg."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

from airledger.functions.numbers import coalesce_zero

SHEET_KEY_COLUMNS = ["log_year", "ac", "fl_serial"]
_SEPARATOR = "_"


def sheet_key() -> Column:
    """Return the key ``<year>_<registration>_<page>``, or null if any part is null."""
    separator = F.lit(_SEPARATOR)
    return F.concat(
        F.col("log_year").cast("string"), separator, "ac", separator, "fl_serial"
    )


def split_sheet_key(key: Column | str) -> dict[str, Column]:
    """Extract the aircraft registration and page number from a sheet key.

    The key is split at every underscore, so ``2025_A_B_7`` gives ``A`` and ``B``.
    """
    padded_key = F.concat(key, F.lit(2 * _SEPARATOR))

    def extract_part(position: int) -> Column:
        # split_part is equivalent, but compiles a regular expression for every row.
        return F.substring_index(
            F.substring_index(padded_key, _SEPARATOR, position), _SEPARATOR, -1
        )

    return {
        "aircraft_registration": extract_part(2),
        "raw_serial_number": extract_part(3),
    }


def passenger_count() -> Column:
    """Sum the adults, children and infants on board, treating null counts as 0."""
    return (
        coalesce_zero("adult").cast("long")
        + coalesce_zero("child")
        + coalesce_zero("infant")
    )


def fuel_burn() -> Column:
    """Return the fuel used on the leg, or null if either reading is null."""
    return F.col("fuel_depart") - F.col("fuel_return")


def row_hash(column_types: Mapping[str, DataType]) -> Column:
    """Compute a SHA-256 hash of the given columns. Rows with equal values get the same hash."""
    # Adding zero normalizes -0.0 to 0.0; the two are equal but serialize differently.
    normalized_cols = [
        (F.col(name) + 0.0).alias(name) if data_type == DoubleType() else name
        for name, data_type in column_types.items()
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*normalized_cols)), 256))
