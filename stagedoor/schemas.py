"""Declared schemas of the ticketing tables.

Every job reads its inputs with these schemas instead of inferring them, so a
stray file with another layout fails loudly instead of changing a result.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


LONG, TEXT, DATE, TS = LongType(), StringType(), DateType(), TimestampType()

CODE_VALUE = _struct(("code_id", LONG), ("code_set", TEXT), ("code_name", TEXT))
PERFORMER = _struct(("performer_id", LONG), ("performer_type_id", LONG), ("performer_name", TEXT))
LIVE_EVENT = _struct(("event_id", LONG), ("event_name", TEXT), ("begin_date", DATE), ("end_date", DATE))
PERFORMANCE = _struct(
    ("performance_id", LONG),
    ("event_id", LONG),
    ("performer_id", LONG),
    ("stage_id", LONG),
    ("perform_start_us", LONG),
    ("perform_end_us", LONG),
)
STAFF_GIG = _struct(("gig_id", LONG), ("event_id", LONG), ("role_id", LONG))
TICKET_SELLER = _struct(
    ("ticket_seller_id", LONG), ("ticket_seller_name", TEXT), ("ticket_seller_country", TEXT)
)
EVENT_SELLER = _struct(("event_seller_id", LONG), ("ticket_seller_id", LONG), ("event_id", LONG))
PATRON = _struct(
    ("cust_id", LONG),
    ("cust_fname", TEXT),
    ("cust_lname", TEXT),
    ("cust_dob", DATE),
    ("gender_id", LONG),
)
TICKET_ORDER = _struct(("order_id", LONG), ("cust_id", LONG), ("fee_id", LONG), ("ordered_at", TS))
TICKET = _struct(("ticket_id", LONG), ("order_id", LONG), ("event_seller_id", LONG), ("issued_at", TS))
INCIDENT = _struct(
    ("incident_id", LONG),
    ("incident_type_id", LONG),
    ("reported_at", TS),
    ("ticket_ids", ArrayType(LONG, True)),
)

PERFORMER_REQUEST = _struct(("performer_type_name", TEXT), ("performer_name", TEXT))
PERFORMANCE_REQUEST = _struct(
    ("event_name", TEXT),
    ("performer_name", TEXT),
    ("stage_name", TEXT),
    ("perform_start_us", LONG),
    ("perform_end_us", LONG),
)
EVENT_SELLER_REQUEST = _struct(
    ("event_name", TEXT),
    ("begin_date", DATE),
    ("end_date", DATE),
    ("ticket_seller_name", TEXT),
    ("ticket_seller_country", TEXT),
)
WRITE_REQUEST = _struct(
    ("request_id", LONG),
    ("request_kind", TEXT),
    ("received_at", TS),
    ("performer_request", PERFORMER_REQUEST),
    ("performance_request", PERFORMANCE_REQUEST),
    ("event_seller_request", EVENT_SELLER_REQUEST),
)

TABLES: dict[str, StructType] = {
    "code_value": CODE_VALUE,
    "performer": PERFORMER,
    "live_event": LIVE_EVENT,
    "performance": PERFORMANCE,
    "staff_gig": STAFF_GIG,
    "ticket_seller": TICKET_SELLER,
    "event_seller": EVENT_SELLER,
    "patron": PATRON,
    "ticket_order": TICKET_ORDER,
    "ticket": TICKET,
    "incident": INCIDENT,
    "write_request": WRITE_REQUEST,
}

# Primary key of each table: its first column.
KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in TABLES.items()}
