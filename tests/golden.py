"""A small, hand-made ticketing dataset whose results were worked out by hand.

All rows are made up for the tests. Times are written HH:MM:SS and stored as
microseconds since midnight.
"""

from __future__ import annotations

import datetime as dt

from stagedoor import schemas
from stagedoor.sources.tables import Tables

AS_OF = dt.date(2025, 2, 28)
D = dt.date.fromisoformat
T0 = dt.datetime(2024, 6, 1, 12, 0, tzinfo=dt.timezone.utc)


def us(clock: str) -> int:
    h, m, s = (int(x) for x in clock.split(":"))
    return ((h * 60 + m) * 60 + s) * 1_000_000


CODE_VALUE = [
    (1, "performer_type", "Musician"), (2, "performer_type", "Singer"), (3, "performer_type", "Orchestra"),
    (4, "performer_type", "Comedian"),
    (11, "stage", "Main"), (12, "stage", "Tent"),
    (21, "staff_role", "Security"), (22, "staff_role", "Usher"),
    (31, "fee", "VVIP"), (32, "fee", "VIP"), (33, "fee", "General"),
    (41, "gender", "Male"), (42, "gender", "Female"), (43, "gender", "Nonbinary"), (44, "gender", None),
    (51, "incident_type", "Injury"), (52, "incident_type", "Theft"), (53, "incident_type", "Noise"),
    (54, "incident_type", "Fire"),
]
PERFORMER = [(1, 1, "Ash"), (2, 2, "Bo"), (3, 3, "City Phil"), (4, 4, "Dee"), (5, 1, "Ash"), (6, 2, "Fin")]
LIVE_EVENT = [
    (1, "Spring", D("2009-04-01"), D("2009-04-02")), (2, "Spring", D("2010-01-01"), D("2010-01-02")),
    (3, "Fall", D("2009-10-01"), D("2009-10-01")), (4, "Winter", D("2012-12-01"), D("2012-12-02")),
]
PERFORMANCE = [
    (1, 2, 1, 11, us("18:00:00"), us("19:00:00")), (2, 1, 2, 11, us("12:00:00"), us("13:00:00")),
    (3, 1, 2, 12, us("15:00:00"), us("16:00:00")), (4, 1, 3, 11, us("10:00:59"), us("10:01:00")),
    (5, 2, 3, 11, us("20:00:00"), us("21:30:00")), (6, 2, 3, 12, us("09:00:00"), us("09:30:00")),
    (7, 4, 3, 11, us("23:30:00"), us("00:30:00")), (8, 4, 5, 11, us("14:00:00"), us("15:00:00")),
    (9, 1, 4, 12, us("16:30:00"), us("17:00:00")), (10, 1, 4, 12, us("19:00:00"), us("19:30:00")),
]
STAFF_GIG = [(g, 1, 21) for g in range(1, 7)] + [(g, 2, 21) for g in range(7, 14)] + [(14, 4, 22)]
TICKET_SELLER = [(1, "TixCo", "US"), (2, "TixCo", "CA"), (3, "Gate", "US")]
EVENT_SELLER = [(1, 1, 1), (2, 2, 2), (3, 1, 3)]
# Ticket 2 is delivered twice, as the feed does with re-deliveries.
TICKET = [
    (1, 1, 1, T0), (2, 2, 1, T0), (3, 2, 1, T0), (4, 3, 2, T0), (5, 4, 2, T0), (6, 5, 3, T0), (7, 4, 3, T0),
    (2, 2, 1, T0),
]
TICKET_ORDER = [(1, 1, 31, T0), (2, 2, 32, T0), (3, 3, 32, T0), (4, 4, 33, T0), (5, 5, 32, T0)]
PATRON = [
    (1, "A", "One", D("1980-05-05"), 41), (2, "B", "Two", D("2004-02-29"), 43),
    (3, "C", "Three", D("2004-03-01"), 43), (4, "D", "Four", D("2010-06-01"), 44), (5, "E", "Five", None, 42),
]
INCIDENT = [(1, 51, T0, [1, 2]), (2, 51, T0, [4]), (3, 52, T0, [1]), (4, 53, T0, [5])]


def _performer_req(rid, type_name, name):
    return (rid, "performer", T0, (type_name, name), None, None)


def _performance_req(rid, event, performer, stage):
    return (rid, "performance", T0, None, (event, performer, stage, us("10:00:00"), us("11:00:00")), None)


def _event_seller_req(rid, event, begin, end, seller, country):
    return (rid, "event_seller", T0, None, None, (event, begin, end, seller, country))


WRITE_REQUEST = [
    _performer_req(1, "singer ", "Bo"),
    _performer_req(2, "Juggler", "Max"),
    _performer_req(3, None, "Nil"),
    _performance_req(10, "Fall", "Bo", "Tent"),
    _performance_req(11, "Spring", "Bo", "Tent"),
    _performance_req(12, "Fall", "Ash", "Tent"),
    _performance_req(13, "Fall", "Bo", "Roof"),
    _performance_req(14, "Nope", "Ash", "Roof"),
    _performance_req(15, "Winter", "Ash ", "Main"),
    _performance_req(16, "winter ", "Ash", "Main"),
    _performance_req(17, "Winter", "Fin", "Main"),
    _performance_req(18, "Winter", "Ash", "Main"),
    _event_seller_req(20, "Fall", D("2009-10-01"), D("2009-10-01"), "TixCo", "US"),
    _event_seller_req(21, "Spring", D("2010-01-01"), D("2010-01-02"), "TixCo", "CA"),
    _event_seller_req(22, "Spring", D("2010-01-01"), D("2010-01-02"), "Gate", "CA"),
    _event_seller_req(23, "Spring", D("2011-01-01"), D("2011-01-02"), "tixco ", "us"),
    _event_seller_req(24, "Fall", D("2009-10-01"), D("2009-10-01"), "TixCo", "US"),
]

ROWS = {
    "code_value": CODE_VALUE, "performer": PERFORMER, "live_event": LIVE_EVENT, "performance": PERFORMANCE,
    "staff_gig": STAFF_GIG, "ticket_seller": TICKET_SELLER, "event_seller": EVENT_SELLER, "ticket": TICKET,
    "ticket_order": TICKET_ORDER, "patron": PATRON, "incident": INCIDENT, "write_request": WRITE_REQUEST,
}


def golden_tables(spark) -> Tables:
    frames = {name: spark.createDataFrame(rows, schemas.TABLES[name]) for name, rows in ROWS.items()}
    return Tables(spark, None, frames)


def write_golden(spark, folder: str) -> None:
    """Write the golden tables as Parquet tables ``folder/name``."""
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.parquet(f"{folder}/{name}")
