"""Schema definitions for layoff reports and the delivery and correction feeds."""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(columns: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The nine report columns, in table order. All are nullable.
_REPORT_FIELDS = {
    "company": StringType(),
    "location": StringType(),
    "industry": StringType(),
    "total_laid_off": IntegerType(),
    "percentage_laid_off": StringType(),
    "date": StringType(),
    "stage": StringType(),
    "country": StringType(),
    "funds_raised_millions": IntegerType(),
}
_DELIVERY_FIELDS = {
    "delivery_id": LongType(),
    "reported_at": TimestampType(),
} | _REPORT_FIELDS

REPORT_COLUMNS = tuple(_REPORT_FIELDS)
MEASURE_COLUMNS = ("total_laid_off", "percentage_laid_off")
EVENT_KEY = ("company", "location", "date")
PARTIAL_DUPLICATE_KEY = ("company", "industry", "total_laid_off", "date")
CATEGORY_COLUMNS = ("industry", "stage", "country")
LABEL_COLUMNS = ("company", "location", *CATEGORY_COLUMNS)

RAW_REPORT_SCHEMA = _build_schema(_REPORT_FIELDS)
NUMBERED_REPORT_SCHEMA = _build_schema(_REPORT_FIELDS | {"row_num": IntegerType()})
CLEAN_REPORT_SCHEMA = _build_schema(_REPORT_FIELDS | {"date": DateType()})
DELIVERY_SCHEMA = _build_schema(_DELIVERY_FIELDS)
TYPED_DELIVERY_SCHEMA = _build_schema(_DELIVERY_FIELDS | {"date": DateType()})
CORRECTION_SCHEMA = _build_schema(
    {"correction_id": LongType(), "issued_at": TimestampType()}
    | {name: _REPORT_FIELDS[name] for name in EVENT_KEY + MEASURE_COLUMNS}
)
