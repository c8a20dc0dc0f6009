"""The three kinds of record that the service lists, and the tables that they feed."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SUCCESS = "SUCCESS"
FAILED = "FAILED"
CANCELLED = "CANCELLED"
SUCCESS_OR_FAILED_STATUSES = (SUCCESS, FAILED)
ACTIVE_STATUSES = ("RUNNING", "QUEUED")


class FieldKind(Enum):
    """How a JSON value is read into a column."""

    TEXT = "text"
    TIMESTAMP = "timestamp"
    NUMBER = "number"
    FLOAT = "float"
    JSON = "json"

    @property
    def data_type(self) -> DataType:
        """The column's type in a DataFrame. Nested values travel as JSON text."""
        return _CONVERTED_TYPES.get(self, StringType())

    @property
    def can_be_bad(self) -> bool:
        """Whether some JSON values cannot be read as this kind."""
        return self in _CONVERTED_TYPES


_CONVERTED_TYPES = {
    FieldKind.TIMESTAMP: TimestampNTZType(),
    FieldKind.NUMBER: DecimalType(38, 0),
    FieldKind.FLOAT: DoubleType(),
}


@dataclass(frozen=True)
class Field:
    """A column and the top-level JSON key that fills it."""

    column: str
    kind: FieldKind = FieldKind.TEXT
    from_key: str | None = None

    @property
    def key(self) -> str:
        """The case-sensitive JSON key: the column's name in camelCase, unless another was given."""
        first, *rest = self.column.split("_")
        return self.from_key or first + "".join(word.capitalize() for word in rest)


@dataclass(frozen=True)
class Entity:
    """One listing of the service and its table, whose key is ``id``."""

    name: str
    status_column: str
    fields: tuple[Field, ...]

    @property
    def label(self) -> str:
        return self.name.replace("_", " ")

    @property
    def schema(self) -> StructType:
        """The fields in order, then ``loaded_at``: when a load last saw the row."""
        columns = [
            StructField(field.column, field.kind.data_type) for field in self.fields
        ]
        return StructType([*columns, StructField("loaded_at", TimestampNTZType())])

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def json_columns(self) -> list[str]:
        return [field.column for field in self.fields if field.kind is FieldKind.JSON]

    def pick(self, *columns: str) -> list[Field]:
        """The fields of the named columns, in the order asked for."""
        by_column = {field.column: field for field in self.fields}
        return [by_column[column] for column in columns]


# The columns of the three tables, in table order. They mirror the keys that the service sends.
PIPELINE_RUNS = Entity(
    name="pipeline_runs",
    status_column="run_status",
    fields=(
        Field("id"),
        Field("pipeline_id"),
        Field("pipeline_name"),
        Field("account_id"),
        Field("env_id"),
        Field("env_name"),
        Field("run_status"),
        Field("message"),
        Field("created_at", FieldKind.TIMESTAMP),
        Field("updated_at", FieldKind.TIMESTAMP),
        Field("completed_at", FieldKind.TIMESTAMP),
        Field("started_at", FieldKind.TIMESTAMP),
        Field("branch"),
        Field("commit"),
        Field("pipeline_version_number", FieldKind.NUMBER),
    ),
)

TASK_RUNS = Entity(
    name="task_runs",
    status_column="status",
    fields=(
        Field("id"),
        Field("pipeline_run_id"),
        Field("task_name"),
        Field("task_id"),
        Field("account_id"),
        Field("pipeline_id"),
        Field("integration"),
        Field("integration_job"),
        Field("status"),
        Field("message"),
        Field("external_status"),
        Field("external_message"),
        Field("platform_link"),
        Field("task_parameters", FieldKind.JSON),
        Field("run_parameters", FieldKind.JSON),
        Field("connection_id"),
        Field("number_of_attempts", FieldKind.NUMBER),
        Field("created_at", FieldKind.TIMESTAMP),
        Field("updated_at", FieldKind.TIMESTAMP),
        Field("completed_at", FieldKind.TIMESTAMP),
        Field("started_at", FieldKind.TIMESTAMP),
    ),
)

OPERATIONS = Entity(
    name="operations",
    status_column="operation_status",
    fields=(
        Field("id"),
        Field("account_id"),
        Field("pipeline_run_id"),
        Field("task_run_id"),
        Field("inserted_at", FieldKind.TIMESTAMP),
        Field("message"),
        Field("operation_name"),
        Field("operation_status"),
        Field("operation_type"),
        Field("external_status"),
        Field("external_detail"),
        Field("external_id"),
        Field("integration"),
        Field("integration_job"),
        Field("started_at", FieldKind.TIMESTAMP),
        Field("completed_at", FieldKind.TIMESTAMP),
        Field("dependencies", FieldKind.JSON),
        Field("operation_duration", FieldKind.FLOAT),
        Field("rows_affected", FieldKind.NUMBER),
    ),
)

# Parents come first, which is also the order of loading.
ENTITIES = (PIPELINE_RUNS, TASK_RUNS, OPERATIONS)
ENTITY_NAMES = tuple(entity.name for entity in ENTITIES)


def get_entity(name: str) -> Entity:
    if name not in ENTITY_NAMES:
        raise ValueError(
            f"There is no entity {name}; choose from {', '.join(ENTITY_NAMES)}."
        )
    return ENTITIES[ENTITY_NAMES.index(name)]


def distinct_fields(entities: Iterable[Entity]) -> list[Field]:
    """The distinct fields of several entities. A column that they share has one kind in all of them."""
    return list(dict.fromkeys(field for entity in entities for field in entity.fields))
