"""Stage log of restartable jobs, kept as a ledger beside the database's tables.

It lives at a fixed path, so a restarted job in a new process (even with an
in-memory catalog) still finds which stages finished and which table versions
they wrote.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from custflow.sources.ledger import append_ledger, ledger_path, read_ledger
from custflow.sources.tables import create_database, location_of, qualified


class StageLog:
    """Finished stages of one run of a job, with the table versions each stage wrote.

    ``run`` executes a stage only if the log has no entry for it under the
    same job and run key. The entry is written after the stage's tables are
    replaced, so a stop part-way repeats at most the interrupted stage; a
    skipped stage re-registers the table versions it recorded. ``finish`` ends
    the run: the next one under the same key starts afresh.
    """

    FINISHED = "finished"
    SCHEMA = "job string, run_key string, stage string, table_name string, location string, at_ns long"

    def __init__(self, spark: SparkSession, database: str, job: str, run_key: str):
        self.spark, self.database, self.job, self.run_key = spark, database, job, run_key
        create_database(spark, database)
        self.path = ledger_path(spark, database, "job_stage_log")

    def entries(self) -> dict[str, list[tuple[str, str]]]:
        rows = read_ledger(self.spark, self.path, self.SCHEMA).where(
            (F.col("job") == self.job) & (F.col("run_key") == self.run_key)).collect()
        finished = max((r["at_ns"] for r in rows if r["stage"] == self.FINISHED), default=0)
        rows = [r for r in rows if r["at_ns"] > finished]
        out: dict[str, list[tuple[str, str]]] = {}
        for r in rows:
            out.setdefault(r["stage"], [])
            if r["table_name"]:
                out[r["stage"]].append((r["table_name"], r["location"]))
        return out

    def run(self, stage: str, action: Callable[[], object], tables: tuple[str, ...] = ()) -> bool:
        done = self.entries()
        if stage in done:
            for name, location in done[stage]:
                if not self.spark.catalog.tableExists(name):
                    self.spark.catalog.createTable(name, path=location, source="parquet")
            return False
        action()
        rows = [(self.job, self.run_key, stage, None, None, time.time_ns())]
        for t in tables:
            name = qualified(t, self.database)
            rows.append((self.job, self.run_key, stage, name, location_of(self.spark, name), time.time_ns()))
        append_ledger(self.spark, self.path, rows, self.SCHEMA)
        return True

    def finish(self) -> None:
        self.run(self.FINISHED, lambda: None)
