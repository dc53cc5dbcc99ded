"""User-defined dimensions and measures for the metrics table.

Each definition is stored in its column's metadata. All jobs read definitions from the schema, so
rebuilding or compacting states never drops a column that was added later.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructField, StructType

from shoptally import schemas
from shoptally.functions import payload

_RESERVED_NAMES = {
    *schemas.QUARANTINE.names,
    *schemas.ARCHIVE.names,
    *schemas.STORED_STATES.names,
    payload.PARSED,
    "event_month",
    "write_id",
    "total_refund_state",
}
_METRIC_SUFFIXES = ("_state", "_sketch", "_count", "_sum", "_ratio")


def _validate_extension(column: str, field_path: str) -> None:
    if not re.fullmatch(r"[a-z][a-z0-9_]*", column) or column in _RESERVED_NAMES:
        raise ValueError(f"{column!r} is taken, or is not a lower-case column name")
    payload.to_bracket_path(field_path)


@dataclass(frozen=True)
class Dimension:
    """A custom grouping column ``name``: payload ``field`` as text, or ``default`` if missing."""

    name: str
    field: str
    default: str = "N/A"

    def __post_init__(self) -> None:
        _validate_extension(self.column, self.field)
        if self.name.endswith(_METRIC_SUFFIXES):
            raise ValueError(
                f"a dimension's name may not end in any of {_METRIC_SUFFIXES}"
            )

    @property
    def column(self) -> str:
        return self.name

    def value(self) -> Column:
        return payload.label(self.field, absent=self.default)

    def stored_field(self) -> StructField:
        return StructField(self.column, schemas.STRING, metadata=dict(vars(self)))


@dataclass(frozen=True)
class Measure:
    """A custom measure, ``total_<name>_sum``, that sums the numeric values of payload ``field``."""

    name: str
    field: str

    def __post_init__(self) -> None:
        _validate_extension(self.column, self.field)

    @property
    def column(self) -> str:
        return f"total_{self.name}_state"

    def value(self) -> Column:
        return coalesce(payload.number(self.field), lit(0.0))

    def stored_field(self) -> StructField:
        return StructField(
            self.column, schemas.DOUBLE, metadata={**vars(self), "default": 0.0}
        )


Extension = Dimension | Measure


def get_extensions(schema: StructType) -> list[Extension]:
    """Return the extensions defined in a metrics table's column metadata."""
    return [
        (
            Dimension(**column.metadata)
            if column.dataType == schemas.STRING
            else Measure(column.metadata["name"], column.metadata["field"])
        )
        for column in schema
        if "field" in column.metadata
    ]
