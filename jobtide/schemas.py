"""Explicit schemas for the vacancy record and the input tables. Schemas are never inferred."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_struct(*bases: StructType, **fields: DataType) -> StructType:
    """Merge ``bases`` into a struct of nullable fields, then add or override with ``fields``."""
    base_fields = {field.name: field.dataType for base in bases for field in base}
    return StructType(
        [StructField(name, dtype) for name, dtype in (base_fields | fields).items()]
    )


LABEL = build_struct(id=STRING, name=STRING)
LINK = build_struct(LABEL, url=STRING)

VACANCY = build_struct(
    id=LONG,
    name=STRING,
    salary=build_struct(**{"from": LONG, "to": LONG, "currency": STRING}),
    area=LINK,
    experience=LABEL,
    schedule=LABEL,
    employment=LABEL,
    description=STRING,
    key_skills=ArrayType(build_struct(name=STRING)),
    employer=LINK,
    created_at=STRING,
)
CONTENT_FIELDS = [name for name in VACANCY.names if name != "id"]

# A vacancy with the sequence number of its source response or update.
SAVED_VACANCY = build_struct(VACANCY, seq=LONG)

# ``seq`` is the arrival order. Rows with the same ``seq`` are duplicates of one record.
ARRIVAL = build_struct(seq=LONG, fetched_at=TIMESTAMP)

# Results are paginated per search and day.
SEARCH_DAY = build_struct(search_id=LONG, keyword=STRING, date_from=DATE)

INPUT_TABLES = {
    "vacancies": VACANCY,
    "vacancy_updates": build_struct(ARRIVAL, VACANCY),
    "searches": build_struct(search_id=LONG, keyword=STRING, as_of=DATE),
    "raw_pages": build_struct(ARRIVAL, SEARCH_DAY, page=INT, body=STRING),
    "raw_details": build_struct(ARRIVAL, body=STRING),
    "vacancy_export": build_struct(line_no=LONG, doc=STRING),
}
