"""Streaming jobs over feeds split into many files: copies, late rows, restarts and replayed batches.

Each feed is the table's rows in shuffled order (so old rows arrive after newer
ones), written as several files, with copies of earlier rows delivered again
in later files. Files are streamed one per trigger; the stream is stopped and
restarted half-way, and some tests then make the last micro-batch run again by
removing its commit marker, as happens when a driver dies after writing a
batch but before recording it. Every result must equal the batch job over the
whole table.
"""

import os
import random
import shutil

import pyarrow.parquet as pq
import pytest
from stagedoor.operators.tickets import distinct_tickets
from stagedoor.plans import jobs
from stagedoor.plans.jobs import AS_OF
from stagedoor.sources.tables import Tables

SF = "sf0.01"


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, SF)


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return Tables.from_folder(spark, data_dir)


def split_feed(source: str, folder, parts: int, seed: int, copies: float = 0.0) -> list[str]:
    """Write a table's rows as ``parts`` files in shuffled order, re-delivering a share of earlier rows."""
    table = pq.read_table(source)
    rng = random.Random(seed)
    order = list(range(table.num_rows))
    rng.shuffle(order)
    chunks = [order[i::parts] for i in range(parts)]
    for i in range(1, parts):
        earlier = [row for chunk in chunks[:i] for row in chunk]
        chunks[i] = chunks[i] + rng.sample(earlier, int(len(earlier) * copies / i))
    os.makedirs(folder)
    paths = []
    for i, rows in enumerate(chunks):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.take(rows), path)
        paths.append(path)
    return paths


def forget_last_commit(checkpoint: str) -> None:
    """Remove the newest batch's commit marker, so a restart runs that batch again."""
    commits = os.path.join(checkpoint, "commits")
    last = max((name for name in os.listdir(commits) if name.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    marker_crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(marker_crc):
        os.remove(marker_crc)


def test_distinct_tickets_is_the_stream_dedupe_key(t):
    assert distinct_tickets(t.ticket).count() == t.ticket.select("ticket_id").distinct().count()
