"""Mended tables, clashing acts and age reviews on rows whose results follow from their own rules."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from golden import golden_tables
from stagedoor import schemas
from stagedoor.functions.time import today_utc
from stagedoor.operators import cleaning, lineups, reviews, rules
from stagedoor.operators.events import vip_tickets_per_event
from stagedoor.operators.integrity import CHECKED_TABLES, key_integrity_report
from stagedoor.plans import jobs
from stagedoor.plans.runs import RunTables
from stagedoor.session import fresh_folder
from stagedoor.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_every_reference_of_the_intact_tables_holds(spark, data_dir):
    tables, t = RunTables(spark, fresh_folder(spark, "cleaning")), Tables.from_folder(spark, data_dir)
    broken = jobs.quarantine_broken_references(spark, data_dir, tables)
    intact = Tables(spark, frames={
        name: tables.read(f"{name}_intact", schemas.TABLES[name]) for name in CHECKED_TABLES})
    assert key_integrity_report(intact).where("num_rows > 0").isEmpty()
    for name in CHECKED_TABLES:
        held = tables.read(f"{name}_quarantined", schemas.TABLES[name])
        key = schemas.KEYS[name]
        assert intact[name].count() + held.count() == t[name].select(key).distinct().count()
        named = broken.where((F.col("table_name") == name) & (F.col("column_name") != "ticket_ids"))
        assert rows(held.select(key)) == rows(named.select("row_id").distinct())
    first = rows(broken)
    assert rows(jobs.quarantine_broken_references(spark, data_dir, tables)) == first


def test_merged_codes_leave_no_ambiguous_name_and_change_no_count(spark, data_dir):
    t = Tables.from_folder(spark, data_dir)
    merged = t
    for name, frame in cleaning.merged_code_tables(t).items():
        assert frame.columns == t[name].columns
        merged = merged.with_table(name, frame)
        assert name == "code_value" or frame.count() == t[name].count()
    assert cleaning.natural_key_collisions(merged).where("key_kind IN ('performer_type', 'stage')").isEmpty()
    assert rows(vip_tickets_per_event(merged)) == rows(vip_tickets_per_event(t))
    assert cleaning.merge_duplicate_codes(merged).where("code_id <> kept_code_id").isEmpty()


def test_clashes_equal_those_of_all_pairs(spark):
    """Made-up acts on few stages and times, so that many touch, repeat or have no length."""
    draw = random.Random(6)
    acts = [(i, draw.choice([1, 1, 2]), draw.choice([None, 1, 2]), draw.choice([None, 7, 8]),
             draw.choice([None, *range(8)]), draw.choice(range(8))) for i in range(300)]
    day = dt.date(2024, 5, 1)
    t = Tables(spark, frames={
        "performance": spark.createDataFrame(acts, schemas.PERFORMANCE),
        "live_event": spark.createDataFrame([(1, "a", day, day), (2, "b", day, day + dt.timedelta(1))], schemas.LIVE_EVENT)})
    judged = [(i, performer, stage, b, e + (lineups.DAY_US if e < b else 0))
              for i, event, performer, stage, b, e in acts if event == 1 and b is not None]
    want = []
    for i, performer, stage, b, e in judged:
        met = [other for other in judged if other[0] != i and other[3] < e and b < other[4]]
        found = (sum(stage is not None and o[2] == stage for o in met),
                 sum(performer is not None and o[1] == performer for o in met))
        if any(found):
            want.append((i, 1, *found))
    assert want and rows(lineups.lineup_clashes(t)) == sorted(want, key=repr)


def test_changes_turn_the_earlier_findings_into_the_later_ones(spark, data_dir):
    t = Tables.from_folder(spark, data_dir)
    since, as_of = dt.date(2012, 2, 29), dt.date(2019, 7, 1)
    changes = reviews.age_violation_changes(t, as_of, since)

    def found(day):
        by_then = t.with_table("ticket_order", t.ticket_order.where(F.to_date("ordered_at") <= F.lit(day))).with_table(
            "ticket", t.ticket.where(F.to_date("issued_at") <= F.lit(day)))
        return {("vip_min_age", r.order_id) for r in rules.rule_vip_min_age(by_then, day).collect()} | {
            ("customer_min_age", r.order_id) for r in rules.rule_customer_min_age(by_then, day).collect()} | {
            ("seller_sold_to_minor", r.ticket_seller_id) for r in rules.rule_seller_sold_to_minor(by_then, day).collect()}

    told = {change: {(r.rule, r.host_id) for r in changes.where(F.col("change") == change).collect()}
            for change in ("opened", "closed")}
    before, after = found(since), found(as_of)
    assert told == {"opened": after - before, "closed": before - after} and after


def test_ages_are_measured_today_unless_a_date_is_given(spark):
    t = golden_tables(spark)
    birth = today_utc().replace(day=1)
    patrons = spark.createDataFrame(
        [(1, "Young", "One", birth.replace(year=birth.year - 17), None), (2, "Old", "Two", birth.replace(year=birth.year - 18), None)],
        schemas.PATRON)
    assert [r.cust_id for r in rules.rule_customer_min_age(t.with_table("patron", patrons)).collect()] == [1]
    assert reviews.year_before(dt.date(2024, 2, 29)) == dt.date(2023, 2, 28)
