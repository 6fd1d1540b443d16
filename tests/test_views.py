"""Tables and reports as temporary views: SQL over them gives the reports' rows."""

import os

from compare import spark_rows
from stagedoor.operators import performers
from stagedoor.plans.views import REPORT_VIEWS, register_views
from stagedoor.sources.tables import Tables


def test_views_answer_sql_with_the_report_rows(spark, data_root):
    t = Tables.from_folder(spark, os.path.join(data_root, "sf0.001"))
    names = register_views(t)
    assert set(REPORT_VIEWS) <= set(names) and "ticket" in names
    assert spark_rows(spark.sql("SELECT * FROM performer_ticket_rank")) == spark_rows(performers.performer_ticket_rank(t))


def test_a_view_over_views(spark, data_root):
    t = Tables.from_folder(spark, os.path.join(data_root, "sf0.001"))
    register_views(t)
    spark.sql("""
        CREATE OR REPLACE TEMPORARY VIEW top_three AS
        SELECT r.performer_id, r.num_of_ticket, c.num_of_event
        FROM performer_ticket_rank r JOIN performer_event_counts c USING (performer_id)
        WHERE r.performer_ticket_rank <= 3""")
    ranked = performers.performer_ticket_rank(t).where("performer_ticket_rank <= 3")
    assert spark_rows(spark.sql("SELECT * FROM top_three")) == spark_rows(
        ranked.select("performer_id", "num_of_ticket", "num_of_event"))
