"""Pre-write profiling of values that lose information when serialized to the wire format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    count,
    count_if,
    date_part,
    floor,
    inline,
    length,
    lit,
    replace,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    DoubleType,
    FloatType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from bipush.functions.columns import rename_by_position
from bipush.functions.numbers import is_finite

# A double preserves any decimal number with up to this many significant digits.
_DOUBLE_DIGITS = 15

_REPORT_SCHEMA = "column_name string, loss string, n_values bigint, n_affected bigint"


def profile_conversion_losses(df: DataFrame, id_column: str) -> DataFrame:
    """Return one row per column with a potentially lossy type, computed in a single pass.

    The ``loss`` is 'not_finite' for floats, 'precision' for decimals and 'fraction' for
    timestamps. ``example_id`` is the lowest ``id_column`` among the affected rows.
    """
    renamed_df, columns = rename_by_position(df)
    row_id, id_field = columns[df.columns.index(id_column)]
    flags, column_stats = {}, []
    for value, field in columns:
        if type(field.dataType) in _LOSS_CHECKS:
            loss_type, is_affected = _LOSS_CHECKS[type(field.dataType)]
            flag = f"affected{len(flags)}"
            flags[flag] = is_affected(value)
            agg_exprs = count(flag), count_if(flag), F.min(when(col(flag), row_id))
            column_stats.append(struct(lit(field.name), lit(loss_type), *agg_exprs))
    report_type = ArrayType(
        StructType.fromDDL(_REPORT_SCHEMA).add("example_id", id_field.dataType)
    )
    summary_df = renamed_df.withColumns(flags).agg(
        array(*column_stats).cast(report_type).alias("findings")
    )
    return summary_df.select(inline("findings"))


def _is_not_finite(value: Column) -> Column:
    return ~is_finite(value)


def _exceeds_double_precision(value: Column) -> Column:
    digits = replace(substring_index(value.cast("string"), "E", 1), lit("."))
    return length(btrim(digits, lit("-0"))) > _DOUBLE_DIGITS


def _has_fraction(value: Column) -> Column:
    seconds = date_part(lit("SECOND"), value)
    return seconds != floor(seconds)


_LOSS_CHECKS = {
    FloatType: ("not_finite", _is_not_finite),
    DoubleType: ("not_finite", _is_not_finite),
    DecimalType: ("precision", _exceeds_double_precision),
    TimestampType: ("fraction", _has_fraction),
    TimestampNTZType: ("fraction", _has_fraction),
}
