"""Table schemas and constraints for the property portfolio.

These declarative definitions are the single source of truth: readers derive their schemas from
them, and validation, auditing and loading derive their constraints from them.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from enum import StrEnum

PRICE_TYPE = "decimal(19,4)"
TOTAL_TYPE = "decimal(29,4)"
KEY_LENGTH = 20
# Constraints that can be omitted at database creation and enabled later. Keys and secret columns are always unique.
OPTIONAL_RULES = ("required", "length", "parent", "phone", "contract")


class TextFormat(StrEnum):
    """Raw text formats, mapped to their storage types. Times are stored as seconds since midnight."""

    DATE = "date"
    TIME = "int"
    BIT = "boolean"


@dataclass(frozen=True)
class Field:
    """A column definition with its raw type and constraints."""

    name: str
    type: str = "string"
    required: bool = True
    max_length: int | None = None
    parent: str | None = None
    text_format: TextFormat | None = None

    @property
    def is_text(self) -> bool:
        return self.type == "string"


@dataclass(frozen=True)
class Table:
    """A table definition. The first ``key_size`` fields form the primary key.

    Attributes:
        identity: whether the key is a number that is auto-generated when an insert omits it.
        secret: a sensitive column that must be unique and is always stored encrypted.
        phone: a column that must hold a well-formed phone number.
        needs_contract: whether writing a row requires an active contract for its service.
        sorted_by: the storage sort order, which enables data skipping for lookups on its first column.
    """

    name: str
    fields: tuple[Field, ...]
    key_size: int = 1
    identity: bool = False
    secret: str | None = None
    phone: str | None = None
    needs_contract: bool = False
    sorted_by: tuple[str, ...] = ()

    @property
    def key(self) -> tuple[Field, ...]:
        return self.fields[: self.key_size]

    @property
    def foreign_keys(self) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.parent)

    @property
    def parents(self) -> set[str]:
        return {field.parent for field in self.foreign_keys}

    @property
    def raw_types(self) -> dict[str, str]:
        """Column types in the raw input."""
        return {field.name: field.type for field in self.fields}

    @property
    def stored_types(self) -> dict[str, str]:
        """Column types in storage."""
        return self.as_stored().raw_types

    def as_stored(self) -> "Table":
        """Return the storage definition: same constraints, with formatted text typed and the secret encrypted."""
        fields = []
        for field in self.fields:
            if field.name == self.secret:
                fields += [
                    Field(name, "binary") for name in encrypted_column_names(field.name)
                ]
            else:
                fields.append(
                    replace(
                        field,
                        type=str(field.text_format or field.type),
                        text_format=None,
                    )
                )
        return replace(
            self,
            fields=tuple(fields),
            secret=self.secret and encrypted_column_names(self.secret)[1],
        )

    def under(self, rules: Collection[str]) -> "Table":
        """Return a copy of the table with only the optional constraints listed in ``rules`` enabled."""
        needs_contract = self.needs_contract and "contract" in rules
        fields = tuple(
            replace(
                field,
                required=field.required and "required" in rules,
                max_length=field.max_length if "length" in rules else None,
                parent=(
                    field.parent
                    if "parent" in rules or needs_contract and field.parent == "service"
                    else None
                ),
            )
            for field in self.fields
        )
        phone = self.phone if "phone" in rules else None
        return replace(self, fields=fields, phone=phone, needs_contract=needs_contract)


def encrypted_column_names(column: str) -> tuple[str, str]:
    """Return the names of the ciphertext and fingerprint columns that replace a secret column in storage."""
    return f"{column}_cipher", f"{column}_fingerprint"


def to_ddl(column_types: dict[str, str]) -> str:
    """Format column types as a Spark DDL schema string."""
    return ", ".join(f"{name} {type_name}" for name, type_name in column_types.items())


BUILDING = Table(
    "building",
    (Field("building_id", "bigint"), Field("building_name", max_length=255)),
    identity=True,
)
APARTMENT = Table(
    "apartment",
    (
        Field("apartment_no", max_length=KEY_LENGTH),
        Field("building_id", "bigint", parent="building"),
        Field("tenant_count", "int", required=False),
    ),
)
CONTRACTOR = Table(
    "contractor",
    (
        Field("contractor_id", max_length=60),
        Field("contract_end", "date", required=False),
    ),
)
SERVICE = Table(
    "service",
    (
        Field("service_id", max_length=KEY_LENGTH),
        Field("service_name", max_length=40),
        Field("cost", PRICE_TYPE),
        Field("contractor_id", max_length=60, parent="contractor"),
    ),
)
MONTHLY_BILL = Table(
    "monthly_bill",
    (
        Field("receipt_no", "bigint"),
        Field("bill_date", "date"),
        Field("apartment_no", max_length=KEY_LENGTH, parent="apartment"),
        Field("service_id", max_length=KEY_LENGTH, parent="service"),
        Field("batch_id", "bigint"),
        Field("received_at", "timestamp_ntz"),
    ),
    identity=True,
    needs_contract=True,
    sorted_by=("apartment_no", "receipt_no"),
)
PERSON = Table(
    "person",
    (
        Field("person_id", "bigint"),
        Field("ssn", max_length=11),
        Field("person_name", max_length=255),
        Field("phone", required=False, max_length=12),
        Field("apartment_no", max_length=KEY_LENGTH, parent="apartment"),
    ),
    identity=True,
    secret="ssn",
    phone="phone",
)
COMMUNITY_EVENT = Table(
    "community_event",
    (
        Field("event_id", max_length=KEY_LENGTH),
        Field("event_name", max_length=40),
        Field("location", max_length=60),
        Field("event_date", text_format=TextFormat.DATE),
        Field("event_time", text_format=TextFormat.TIME),
        Field("organizer_id", "bigint", parent="person"),
    ),
)
EVENT_ATTENDEE = Table(
    "event_attendee",
    (
        Field("person_id", "bigint", parent="person"),
        Field("event_id", max_length=KEY_LENGTH, parent="community_event"),
    ),
    key_size=2,
)
GUEST_VISIT = Table(
    "guest_visit",
    (
        Field("visit_id", "bigint"),
        Field("person_id", "bigint", parent="person"),
        Field("visited_at", "timestamp_ntz", required=False),
        Field("received_at", "timestamp_ntz"),
    ),
    identity=True,
)
PARKING = Table(
    "parking",
    (
        Field("parking_id", max_length=KEY_LENGTH),
        Field("parking_type", text_format=TextFormat.BIT),
        Field("apartment_no", max_length=KEY_LENGTH, parent="apartment"),
        Field("assigned_at", "timestamp_ntz", required=False),
    ),
)
STAFF = Table(
    "staff",
    (
        Field("staff_id", "bigint"),
        Field("designation", max_length=40),
        Field("staff_name", max_length=255),
        Field("building_id", "bigint", parent="building"),
    ),
    identity=True,
)
ACTIVITY = Table(
    "activity",
    (
        Field("activity_id", max_length=KEY_LENGTH),
        Field("activity_name", max_length=60),
    ),
)

_ROOM_SLOT = (
    Field("room_no", max_length=KEY_LENGTH),
    Field("start_time", text_format=TextFormat.TIME),
    Field("end_time", text_format=TextFormat.TIME),
    Field("occupancy", "int"),
)
_ROOM_BUILDING = Field("building_id", "bigint", parent="building")
RECREATION_ROOM = Table(
    "recreation_room",
    (
        *_ROOM_SLOT,
        Field("activity_id", max_length=KEY_LENGTH, parent="activity"),
        _ROOM_BUILDING,
    ),
)
# The raw room list includes both activity columns; loading normalizes them into a separate table.
ROOM_LIST = replace(
    RECREATION_ROOM, fields=(*_ROOM_SLOT, *ACTIVITY.fields, _ROOM_BUILDING)
)

_SHARED_TABLES = (
    BUILDING,
    APARTMENT,
    CONTRACTOR,
    SERVICE,
    MONTHLY_BILL,
    PERSON,
    COMMUNITY_EVENT,
    EVENT_ATTENDEE,
    GUEST_VISIT,
    PARKING,
    STAFF,
)
RAW_TABLES = {table.name: table for table in (*_SHARED_TABLES, ROOM_LIST)}
STORED_TABLES = {
    table.name: table for table in (*_SHARED_TABLES, ACTIVITY, RECREATION_ROOM)
}

# Route planning inputs, which are read raw and never stored. Coordinates are planar, in metres.
PLANNING_TABLES = {
    "building_site": "building_id bigint, x_m int, y_m int",
    "contractor_depot": "contractor_id string, crew_size int, x_m int, y_m int",
    "work_order": "order_id bigint, apartment_no string, service_id string, work_minutes int",
}


def get_referencing_keys(
    parent: str, tables: Iterable[Table]
) -> list[tuple[Table, Field]]:
    """Return the foreign keys in ``tables`` that reference ``parent``."""
    return [
        (table, field)
        for table in tables
        for field in table.foreign_keys
        if field.parent == parent
    ]
