"""A compact notation for flat schemas."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DECIMAL = DecimalType(38, 9)
DATE = DateType()
TIME = TimestampType()
BOOLEAN = BooleanType()
BINARY = BinaryType()

INGESTED_AT = "_ingested_at"


def schema(*column_groups: tuple[DataType, str]) -> StructType:
    """Build a schema from ``(data type, space-separated column names)`` pairs, preserving column order."""
    return StructType(
        [
            StructField(name, data_type)
            for data_type, names in column_groups
            for name in names.split()
        ]
    )
