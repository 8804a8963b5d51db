"""Schema validation and type casting for source data."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    NullType,
    NumericType,
    TimestampType,
)

from airledger.schemas import BIGINT, DOUBLE, INT, TIMESTAMP_NTZ, Table

# Source types that may be cast to each declared type.
_CASTABLE_TYPES = {
    INT: (IntegralType, BooleanType),
    BIGINT: (IntegralType,),
    DOUBLE: (NumericType,),
    TIMESTAMP_NTZ: (TimestampType,),
}


class SchemaError(ValueError):
    """Raised when a source is missing a required column or has a column of an incompatible type."""


def resolve_source_columns(table: Table, source_columns: list[str]) -> dict[str, str]:
    """Map table columns to source columns by name or alias, ignoring case and missing columns."""
    by_lower_name = {name.lower(): name for name in source_columns}
    resolved = {
        column: by_lower_name.get(column)
        or by_lower_name.get(table.aliases.get(column))
        for column in table.columns
    }
    return {column: name for column, name in resolved.items() if name}


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast ``df`` to the table's schema, null-filling missing optional columns and dropping extras.

    Raises:
        SchemaError: If required columns are missing or types are incompatible. Lists all errors.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    source_names = resolve_source_columns(table, list(source_types))
    errors = [
        f"{column} is missing"
        for column in table.columns
        if column not in source_names and column not in table.optional
    ] + [
        f"{column} is {source_types[name].simpleString()}, not {table.types[column].simpleString()}"
        for column, name in source_names.items()
        if not _can_cast(source_types[name], table.types[column])
    ]
    if errors:
        raise SchemaError(f"Cannot read {table.name}: {'; '.join(errors)}")

    def build_cast_expr(column: str, dtype: DataType) -> str:
        source = f"`{source_names[column]}`" if column in source_names else "NULL"
        expr = f"CAST({source} AS {dtype.simpleString()})"
        if table.nan_is_null and dtype == DOUBLE:
            expr = f"nanvl({expr}, NULL)"
        return f"{expr} AS `{column}`"

    return df.selectExpr(
        *(build_cast_expr(column, dtype) for column, dtype in table.types.items())
    )


def _can_cast(source_type: DataType, target_type: DataType) -> bool:
    if isinstance(source_type, DecimalType) and source_type.scale == 0:
        source_type = BIGINT
    accepted_types = (
        type(target_type),
        NullType,
        *_CASTABLE_TYPES.get(target_type, ()),
    )
    return isinstance(source_type, accepted_types)
