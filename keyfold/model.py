"""Data model: log schemas, profile fields and the slot presets of both strategies.

A *log* is a keyed change log stored as rows: key columns, payload columns,
``is_delete`` (a tombstone) and ``seq`` (arrival position; one order across all
logs, and rows sharing a ``seq`` are copies of one record), plus the producer
time ``ts``.  A *slot* is a group of profile fields that one sort of record
overwrites together.  Match conditions are SQL expressions over the merged
log (columns ``kind``, ``type``, payloads, ``is_delete``, ``seq``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Kinds of record and the table each is stored in.
EMAIL, PHONE, NAME = "email", "phone", "name"
KINDS = (EMAIL, PHONE, NAME)
LOG_TABLES = {EMAIL: "email_log", PHONE: "phone_log", NAME: "name_log"}

# Enum symbols, in declaration order (the order also gives the binary enum index).
EMAIL_TYPES = ("ALTERNATE", "HOME", "OFFICE")
PHONE_TYPES = ("CELL", "LANDLINE")

LOG_DDL = {
    EMAIL: "person_id STRING, type STRING, address STRING, is_delete BOOLEAN, seq BIGINT, ts TIMESTAMP",
    PHONE: "person_id STRING, type STRING, phone_number STRING, is_delete BOOLEAN, seq BIGINT, ts TIMESTAMP",
    NAME: "person_id STRING, first_name STRING, last_name STRING, is_delete BOOLEAN, seq BIGINT, ts TIMESTAMP",
}

# Key and payload columns of each log.
LOG_KEYS = {EMAIL: ("person_id", "type"), PHONE: ("person_id", "type"), NAME: ("person_id",)}
PAYLOADS = {EMAIL: ("address",), PHONE: ("phone_number",), NAME: ("first_name", "last_name")}
ALL_PAYLOADS = ("address", "phone_number", "first_name", "last_name")

# The merged, person-keyed log that holds all three kinds.
MERGED_COLUMNS = ("kind", "seq", "person_id", "type", *ALL_PAYLOADS, "is_delete", "ts")
MERGED_DDL = (
    "kind STRING, seq BIGINT, person_id STRING, type STRING, address STRING, phone_number STRING, "
    "first_name STRING, last_name STRING, is_delete BOOLEAN, ts TIMESTAMP"
)

# The wide profile, in output order.
PROFILE_FIELDS = ("first_name", "last_name", "cell_phone_number", "home_email", "office_email")
PROFILE_DDL = (
    "person_id STRING, first_name STRING, last_name STRING, cell_phone_number STRING, "
    "home_email STRING, office_email STRING"
)

IGNORE, CLEAR = "ignore", "clear"


@dataclass(frozen=True)
class Slot:
    """Profile fields that one sort of record overwrites together.

    ``match`` selects the records of the slot, ``fields`` maps each output
    field to the payload column it is copied from.  With ``on_delete="ignore"``
    tombstones never touch the slot; with ``"clear"`` the latest record decides
    and a tombstone empties the slot.
    """

    name: str
    match: str
    fields: dict[str, str] = field(default_factory=dict)
    on_delete: str = IGNORE


@dataclass(frozen=True)
class Preset:
    """A strategy: which records reach the slots and how the slots behave.

    ``keep`` is a SQL predicate applied before anything else.  Records that
    match no slot and are not tombstones fill a hidden, never-cleared slot when
    ``unmatched_creates_row`` holds, so they create the row without setting a
    field.
    """

    name: str
    keep: str
    slots: tuple[Slot, ...]
    unmatched_creates_row: bool = True

    @property
    def fields(self) -> tuple[str, ...]:
        out: list[str] = []
        for s in self.slots:
            out.extend(s.fields)
        return tuple(out)


def _slots(home_office_name: str, cell: str) -> tuple[Slot, ...]:
    return (
        Slot("name", "kind = 'name'", {"first_name": "first_name", "last_name": "last_name"}, home_office_name),
        Slot("cell_phone_number", "kind = 'phone' AND type = 'CELL'", {"cell_phone_number": "phone_number"}, cell),
        Slot("home_email", "kind = 'email' AND type = 'HOME'", {"home_email": "address"}, home_office_name),
        Slot("office_email", "kind = 'email' AND type = 'OFFICE'", {"office_email": "address"}, home_office_name),
    )


# Fold strategy: every record is folded in; tombstones are ignored entirely.
FOLD = Preset("fold", keep="NOT is_delete", slots=_slots(IGNORE, IGNORE))

# Join strategy: only HOME and OFFICE emails are routed (ALTERNATE ones are
# dropped before re-keying) and phone tombstones never reach the phone
# aggregate; home, office and name tables are latest-value tables where a
# tombstone deletes the key.
JOIN = Preset(
    "join",
    keep="(kind <> 'email' OR type IN ('HOME', 'OFFICE')) AND NOT (kind = 'phone' AND is_delete)",
    slots=_slots(CLEAR, IGNORE),
)

# Slots used by per-slot reports (no-op updates, validity intervals).
SLOT_OF_RECORD = (
    ("home_email", "kind = 'email' AND type = 'HOME'"),
    ("office_email", "kind = 'email' AND type = 'OFFICE'"),
    ("cell_phone_number", "kind = 'phone' AND type = 'CELL'"),
    ("name", "kind = 'name'"),
)
