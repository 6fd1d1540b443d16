"""Many nights of requests at once, against a plain loop over the nights."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from stagedoor.plans import jobs, nightly, writes
from stagedoor.plans.runs import RunTables
from stagedoor.session import fresh_folder
from stagedoor.sources.tables import Tables

fold = lambda name: None if name is None else name.rstrip(" ").lower()


def night_after_night(t):
    """Outcome of each request, worked out one night at a time on plain lists."""
    codes = t.code_value.collect()
    of_set = lambda name: [(c.code_id, fold(c.code_name)) for c in codes if c.code_set == name]
    musicians = {c.code_id for c in codes if fold(c.code_name) == "musician"}
    guards = {i for i, name in of_set("staff_role") if name == "security"}
    gigs = defaultdict(int)
    for g in t.staff_gig.collect():
        gigs[g.event_id] += g.role_id in guards
    events, sellers = t.live_event.collect(), t.ticket_seller.collect()
    performers = [(p.performer_id, fold(p.performer_name), p.performer_type_id) for p in t.performer.collect()]
    high = {kind: max((row[0] for row in t[kind].collect()), default=0) for kind in ("performer", "performance", "event_seller")}
    nights, found = defaultdict(list), {}
    for r in t.write_request.withColumn("night", F.to_date("received_at")).collect():
        nights[r.night].append(r)

    def failure(*lookups):
        return next((f"{name}_{'missing' if not ids else 'ambiguous'}" for name, ids in lookups if len(ids) != 1), None)

    for date in sorted(nights):
        new = []
        for r in sorted(nights[date], key=lambda r: r.request_id):
            q = r[f"{r.request_kind}_request"] if r.request_kind in high else None
            match = lambda rows, *wanted: [row[0] for row in rows if None not in wanted and tuple(row[1:]) == wanted]
            if r.request_kind == "performer":
                types = match(of_set("performer_type"), fold(q.performer_type_name))
                reason = failure(("performer_type", types))
                if reason is None:
                    new.append((high["performer"] + 1, fold(q.performer_name), types[0]))
            elif r.request_kind == "performance":
                event = match([(e.event_id, fold(e.event_name)) for e in events], fold(q.event_name))
                act = match([p[:2] for p in performers], fold(q.performer_name))
                reason = failure(("event", event), ("performer", act), ("stage", match(of_set("stage"), fold(q.stage_name))))
                if reason is None and gigs[event[0]] < 7 and any(p[0] == act[0] and p[2] in musicians for p in performers):
                    reason = "musician_security"
            elif r.request_kind == "event_seller":
                seller = match([(s.ticket_seller_id, fold(s.ticket_seller_name), fold(s.ticket_seller_country)) for s in sellers],
                               fold(q.ticket_seller_name), fold(q.ticket_seller_country))
                event = match([(e.event_id, fold(e.event_name), e.begin_date, e.end_date) for e in events],
                              fold(q.event_name), q.begin_date, q.end_date)
                reason = failure(("ticket_seller", seller), ("event", event))
            else:
                reason = "unknown_kind"
            if reason is None:
                high[r.request_kind] += 1
            found[r.request_id] = (date, r.request_kind, reason, None if reason else high[r.request_kind])
        performers += new
    return found


def test_nights_at_once_equal_nights_in_turn(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    t = Tables.from_folder(spark, data_dir)
    outcome = lambda frame: {r.request_id: (r.run_date, r.request_kind, r.reason, r.new_id) for r in frame.collect()}
    expected = night_after_night(t)
    at_once = RunTables(spark, fresh_folder(spark, "nights"))
    assert outcome(jobs.nightly_write_runs(spark, data_dir, at_once)) == expected

    in_turn = RunTables(spark, fresh_folder(spark, "nights"))
    middle = sorted(found[0] for found in expected.values())[len(expected) // 2]
    first = outcome(jobs.nightly_write_runs(spark, data_dir, in_turn, until=middle - dt.timedelta(1)))
    for _ in range(2):
        second = outcome(jobs.nightly_write_runs(spark, data_dir, in_turn, since=middle))
        assert first | second == expected
    for table in ("performer", "performance", "event_seller"):
        rows = [sorted(map(repr, writes.table_with_added(tables, t, table).collect())) for tables in (at_once, in_turn)]
        assert rows[0] == rows[1]


def test_each_night_is_written_by_few_tasks(spark):
    nights = F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") % 100).cast("int"))
    rows = spark.range(0, 4000, numPartitions=8).select(F.col("id").alias("request_id"), nights.alias("run_date"))
    tables = RunTables(spark, fresh_folder(spark, "nights"))
    nightly._write_nights(tables, rows, "judged")
    written = tables.read_runs("judged", rows.select("request_id").schema)
    assert written.count() == 4000
    assert written.select("run").distinct().count() == 100
    assert len(written.inputFiles()) <= 100 + int(spark.conf.get("spark.sql.shuffle.partitions"))
