import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    CharType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
    VariantType,
)

from bipush import SchemaError, wire_columns
from bipush.functions.wire_types import wire_type, wire_type_from_name
from bipush.sources.tables import create_local_table
from tests.helpers import collect_tuples

SUPPORTED_TYPES = {
    ByteType(): "Int64",
    ShortType(): "Int64",
    IntegerType(): "Int64",
    LongType(): "Int64",
    FloatType(): "Double",
    DoubleType(): "Double",
    DecimalType(38, 18): "Double",
    StringType(): "String",
    CharType(3): "String",
    VarcharType(40): "String",
    BooleanType(): "Boolean",
    DateType(): "Datetime",
    TimestampType(): "Datetime",
    TimestampNTZType(): "Datetime",
}
UNSUPPORTED_TYPES = [
    ArrayType(IntegerType()),
    ArrayType(DecimalType(12, 2)),
    MapType(StringType(), IntegerType()),
    StructType([StructField("int", IntegerType())]),
    BinaryType(),
    DayTimeIntervalType(),
    NullType(),
    VariantType(),
]


def test_wire_columns_preserves_names_and_order():
    schema = StructType(
        [StructField(f"c{i}", data_type) for i, data_type in enumerate(SUPPORTED_TYPES)]
    )
    assert wire_columns(schema) == tuple(zip(schema.names, SUPPORTED_TYPES.values()))


def test_collated_string_maps_to_string():
    assert wire_type(StringType("UTF8_LCASE")) == "String"


@pytest.mark.parametrize("kind", UNSUPPORTED_TYPES, ids=DataType.simpleString)
def test_unsupported_type_error_includes_type_name(kind):
    with pytest.raises(SchemaError) as exc_info:
        wire_columns(StructType().add("id", "long").add("odd", kind))
    assert str(exc_info.value) == f"Unsupported type {kind.simpleString()}"


def test_rejects_duplicate_column_names_case_sensitively():
    schema = StructType().add("a", "long").add("A", "long")
    assert len(wire_columns(schema)) == 2
    with pytest.raises(SchemaError, match="Repeated column names: a"):
        wire_columns(schema.add("a", "string"))


def test_type_name_mapping_matches_data_type_mapping(spark):
    expected = {
        data_type.simpleString(): wire_name
        for data_type, wire_name in SUPPORTED_TYPES.items()
    }
    expected |= dict.fromkeys(
        [data_type.simpleString() for data_type in UNSUPPORTED_TYPES]
    )
    expected |= dict.fromkeys(
        ["", "int\n", " int", "integer", "decimal", "char()", None]
    )
    type_names_df = create_local_table(
        spark, [(name,) for name in expected], "name string"
    )
    assert (
        dict(
            collect_tuples(
                type_names_df.select("name", wire_type_from_name(col("name")))
            )
        )
        == expected
    )
