"""Jobs on tables that last from one run to the next."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stagedoor import schemas
from stagedoor.operators import rules
from stagedoor.operators.performers import performer_totals
from stagedoor.plans import jobs, writes
from stagedoor.plans.runs import RunTables
from stagedoor.session import fresh_folder
from stagedoor.sources.tables import Tables


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def new_tables(spark):
    return RunTables(spark, fresh_folder(spark, "lasting"))


def table(spark, data_dir, tables, name):
    return writes.table_with_added(tables, Tables.from_folder(spark, data_dir), name)


def test_a_repeated_load_gives_the_same_ids_and_a_later_one_keeps_its_rows(spark, data_dir):
    tables = new_tables(spark)
    first = rows(jobs.load_write_requests(spark, data_dir, tables, run="monday"))
    size = table(spark, data_dir, tables, "performer").count()
    assert rows(jobs.load_write_requests(spark, data_dir, RunTables(spark, tables.root), run="monday")) == first
    assert table(spark, data_dir, tables, "performer").count() == size
    jobs.load_performers(spark, data_dir, tables, run="tuesday")
    performers = table(spark, data_dir, tables, "performer")
    assert performers.count() > size
    assert performers.groupBy("performer_id").count().filter("count > 1").isEmpty()
    both = rows(performers)
    assert rows(jobs.load_write_requests(spark, data_dir, tables, run="monday")) == first
    assert rows(table(spark, data_dir, tables, "performer")) == both


def test_loads_and_gates_of_several_nights_keep_each_others_rows(spark, data_dir):
    tables, sizes = new_tables(spark), []
    for job, run in ((jobs.load_performances, "monday"), (jobs.enforce_performance_rules, "monday"),
                     (jobs.load_performances, "tuesday"), (jobs.enforce_performance_rules, "monday")):
        accepted = job(spark, data_dir, tables, run=run).filter("status = 'accepted'").count()
        performances = table(spark, data_dir, tables, "performance")
        assert performances.groupBy("performance_id").count().filter("count > 1").isEmpty()
        sizes.append((performances.count(), accepted))
    before = spark.read.parquet(f"{data_dir}/performance.parquet").count()
    assert sizes[0][0] == before + sizes[0][1]
    assert sizes[1][0] == sizes[0][0] + sizes[1][1]
    assert sizes[2][0] == sizes[1][0] + sizes[2][1]
    assert sizes[3] == (sizes[2][0], sizes[1][1])


def test_publishing_again_replaces_the_first_version(spark, data_dir):
    tables = new_tables(spark)
    first = rows(jobs.enrich_performers(spark, data_dir, tables))
    again = jobs.enrich_performers(spark, data_dir, tables)
    assert rows(tables.read("performer_enriched", again.schema)) == first


def test_the_order_gate_keeps_the_existing_orders(spark, data_dir):
    tables = new_tables(spark)
    verdict = jobs.enforce_order_rules(spark, data_dir, tables)
    rejected = verdict.filter("status = 'rejected'").count()
    assert 0 < rejected < verdict.count()
    judged = tables.read("ticket_order_added", writes.added_schema("ticket_order"))
    assert judged.count() == verdict.count()
    assert judged.filter("status = 'rejected' AND reason IS NOT NULL").count() == rejected


def test_table_gates_write_a_batch_only_if_no_row_breaks_the_rule(spark, data_dir):
    for as_of, status in ((jobs.AS_OF, "rejected"), (dt.date(2200, 1, 1), "accepted")):
        tables = new_tables(spark)
        verdict = jobs.enforce_ticket_seller_rules_global(spark, data_dir, tables, as_of=as_of)
        assert {r.status for r in verdict.collect()} == {status}
        added = tables.read("ticket_seller_added", writes.added_schema("ticket_seller")).count()
        assert added == (verdict.count() if status == "accepted" else 0)
    for limit, status in ((0, "rejected"), (10 ** 9, "accepted")):
        verdict = jobs.enforce_event_rules_global(spark, data_dir, new_tables(spark), limit=limit)
        assert {r.status for r in verdict.collect()} == {status}


def test_gates_judge_by_kept_totals_without_the_tickets(spark, data_dir):
    t = Tables.from_folder(spark, data_dir)
    tables = new_tables(spark)
    jobs.kept_sales(tables, t, jobs.AS_OF)
    no_tickets = Tables(spark, frames={name: t[name] for name in t if name not in ("ticket", "ticket_order", "patron")})
    kept = jobs.kept_sales(tables, no_tickets, jobs.AS_OF)
    assert rows(rules.sellers_to_minors(no_tickets, kept)) == rows(rules.rule_seller_sold_to_minor(t, jobs.AS_OF))
    assert rows(rules.names_over_limit(no_tickets, kept)) == rows(rules.rule_attendance_threshold(t))


def test_sellers_who_sold_to_minors_get_no_further_event(spark, data_dir):
    loaded = {r.request_id: r for r in jobs.load_event_sellers(spark, data_dir).filter("status = 'accepted'").collect()}
    barred = {r.ticket_seller_id for r in jobs.rule_seller_sold_to_minor(spark, data_dir).collect()}
    verdicts = jobs.enforce_event_seller_rules(spark, data_dir).collect()
    assert {r.request_id for r in verdicts} == set(loaded)
    for r in verdicts:
        assert (r.event_seller_id, r.ticket_seller_id) == (
            loaded[r.request_id].event_seller_id, loaded[r.request_id].ticket_seller_id)
        assert (r.status == "rejected") == (r.ticket_seller_id in barred) == (r.reason == "seller_sold_to_minor")


def test_a_repeated_run_replaces_only_its_own_partition(spark):
    tables = new_tables(spark)
    schema = spark.range(0).schema
    assert tables.read("numbers", schema).count() == 0
    tables.write(spark.range(3), "numbers", "a=1/b")
    tables.write(spark.range(10, 12), "numbers", "2024-01-02")
    assert rows(tables.write(spark.range(5, 6), "numbers", "a=1/b")) == [(5,)]
    assert rows(tables.read("numbers", schema)) == [(10,), (11,), (5,)]


def test_a_batch_that_is_run_again_finds_the_state_before_it(spark):
    tables, schema = new_tables(spark), spark.range(0).schema
    for batch_id in (0, 1, 2, 2):
        before = tables.read_state("total", schema, batch_id - 1)
        tables.write_state(before.union(spark.range(batch_id, batch_id + 1)), "total", batch_id)
    assert rows(tables.read_state("total", schema)) == [(0,), (1,), (2,)]


def test_the_vip_age_rule_reads_the_orders_once(spark, data_dir):
    frame = rules.rule_vip_min_age(Tables.from_folder(spark, data_dir), jobs.AS_OF)
    assert frame._jdf.queryExecution().optimizedPlan().collectLeaves().toString().count("order_id") == 1


def test_one_hot_event_counts_every_performance(spark):
    performances = spark.range(1000).select(
        F.col("id").alias("performance_id"), F.lit(1).cast("long").alias("event_id"),
        (F.col("id") % 2).alias("performer_id"))
    t = Tables(spark, frames={"performance": performances, "live_event": spark.range(1, 2).toDF("event_id")})
    totals = performer_totals(t, spark.createDataFrame([(1, 3)], "event_id long, num_tickets long"))
    assert rows(totals) == [(0, 500, 1500), (1, 500, 1500)]
