"""Definitions of the source tables whose change events are published to topics.

An ``Entity`` drives decoding, encoding, keyed tables and joins, so ingesting a new table only requires
a new definition.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql.types import StructType

FIELD_TYPES = ("string", "int", "bigint", "double", "boolean")
# CDC metadata columns. All other internal columns start with an underscore, which field names cannot.
RESERVED_COLUMNS = frozenset(
    {"topic", "seq", "logged_at", "op", "row_kind", "step_no", "skipped"}
)


@dataclass(frozen=True)
class Field:
    """A field of a row image: its JSON name, its SQL type and whether it is required.

    ``column`` defaults to the JSON name in snake case.
    """

    member: str
    type: str
    required: bool = True
    column: str = ""

    def __post_init__(self) -> None:
        snake_case = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", self.member).lower()
        object.__setattr__(self, "column", self.column or snake_case)
        for name in (self.member, self.column):
            if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
                raise ValueError(f"field name {name!r} is not a plain identifier")
        if self.type not in FIELD_TYPES:
            raise ValueError(
                f"field {self.member} has type {self.type}; expected one of {FIELD_TYPES}"
            )


@dataclass(frozen=True)
class Entity:
    """A source table and its CDC topic.

    ``key`` lists the primary key columns and is empty if the table has no primary key. ``order`` lists the
    columns used to pick the latest row per key. ``label`` is the name under which jobs write the
    table's changes, and ``table`` is the name of the stored topic; both are derived from ``topic``
    by default.
    """

    topic: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ("seq",)
    label: str = ""
    table: str = ""

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", self.topic):
            raise ValueError(f"{self.topic!r} is not a valid topic name")
        if len(set(self.columns)) < len(self.fields):
            raise ValueError(f"{self.topic} declares a column twice: {self.columns}")
        if conflicts := RESERVED_COLUMNS.intersection(self.columns):
            raise ValueError(
                f"{self.topic} uses column names that change rows need: {sorted(conflicts)}"
            )
        required_columns = {field.column for field in self.fields if field.required}
        if not required_columns:
            raise ValueError(f"{self.topic} needs at least one required field")
        if not required_columns.issuperset(self.key):
            raise ValueError(
                f"the key {self.key} of {self.topic} must consist of required columns"
            )
        object.__setattr__(self, "label", self.label or self.topic.capitalize())
        object.__setattr__(self, "table", self.table or f"{self.topic}_topic")

    @classmethod
    def from_ddl(
        cls,
        topic: str,
        ddl: str,
        *,
        key: Sequence[str] = (),
        order: Sequence[str] = ("seq",),
        label: str = "",
        table: str = "",
        rename: Mapping[str, str] | None = None,
    ) -> Entity:
        """Create an entity from a DDL schema string such as ``clientId BIGINT NOT NULL, note STRING``.

        ``rename`` maps old column names to new ones; ``key`` and ``order`` use the new names. Requires an
        active Spark session to parse the DDL.
        """
        fields = (
            Field(
                column.name,
                column.dataType.simpleString(),
                required=not column.nullable,
            )
            for column in StructType.fromDDL(ddl)
        )
        return cls(
            topic,
            _rename_fields(tuple(fields), rename or {}),
            tuple(key),
            tuple(order),
            label,
            table,
        )

    def renamed(self, **renames: str) -> Entity:
        """Return a copy with renamed columns, for example to avoid a name collision in a join."""
        key, order = (
            tuple(renames.get(column, column) for column in columns)
            for columns in (self.key, self.order)
        )
        return replace(
            self, fields=_rename_fields(self.fields, renames), key=key, order=order
        )

    def extended(self, *fields: Field) -> Entity:
        """Return a copy with extra optional fields. It can resume from existing state, where they are null."""
        if any(field.required for field in fields):
            raise ValueError(
                f"rows of {self.topic} that are already stored cannot have a new required field"
            )
        return replace(self, fields=(*self.fields, *fields))

    @property
    def columns(self) -> list[str]:
        """All column names, in schema order."""
        return [field.column for field in self.fields]

    @property
    def values(self) -> list[str]:
        """The non-key column names, in schema order."""
        return [column for column in self.columns if column not in self.key]

    @property
    def schema(self) -> str:
        """The columns as a Spark schema string."""
        return ", ".join(f"{field.column} {field.type}" for field in self.fields)

    @property
    def slot(self) -> str:
        """The name of the column that holds this table's row in a multi-table join."""
        return re.sub(r"\W", "_", self.topic) + "_slot"


@dataclass(frozen=True)
class KeyJoin:
    """An inner join of tables on a shared primary key, with at most one row per key.

    ``columns`` lists the non-key output columns.
    """

    label: str
    entities: tuple[Entity, ...]
    columns: tuple[str, ...]

    def __post_init__(self) -> None:
        if not self.key or any(entity.key != self.key for entity in self.entities):
            raise ValueError(
                f"the tables of {self.label} must all have the same primary key"
            )
        if len({entity.slot for entity in self.entities}) < len(self.entities):
            raise ValueError(
                f"the tables of {self.label} must come from different topics"
            )
        for column in self.columns:
            if sum(column in entity.values for entity in self.entities) != 1:
                raise ValueError(
                    f"column {column} of {self.label} must come from exactly one table; rename it"
                )

    @classmethod
    def of(cls, label: str, *entities: Entity) -> KeyJoin:
        """Create a join that selects all columns. With a single entity, it is equivalent to that table."""
        return cls(
            label,
            entities,
            tuple(column for entity in entities for column in entity.values),
        )

    @property
    def key(self) -> tuple[str, ...]:
        """The shared primary key."""
        return self.entities[0].key

    @property
    def schema(self) -> str:
        """The join key and output columns as a Spark schema string."""
        types = {
            field.column: field.type
            for entity in self.entities
            for field in entity.fields
        }
        return ", ".join(
            f"{column} {types[column]}" for column in (*self.key, *self.columns)
        )


def _rename_fields(
    fields: tuple[Field, ...], renames: Mapping[str, str]
) -> tuple[Field, ...]:
    if unknown_columns := renames.keys() - {field.column for field in fields}:
        raise ValueError(f"there are no columns {sorted(unknown_columns)} to rename")
    return tuple(
        replace(field, column=renames.get(field.column, field.column))
        for field in fields
    )
