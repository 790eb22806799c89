"""Current-version merge and CSV import against brute-force computations."""

from __future__ import annotations

import csv
import io
import math


def test_replaced_flight_log_gives_new_answers(spark, small_dir, tmp_path):
    from contrail.plans import batch_models, dashboard

    log = spark.read.parquet(f"{small_dir}/flight_log.parquet")
    path = f"{tmp_path}/flight_log.parquet"

    def answers():
        return dashboard.clean_flights(spark, str(tmp_path)).count(), batch_models.dummy_encode(spark, str(tmp_path)).count()

    log.write.parquet(path)
    before = answers()
    log.union(log).write.mode("overwrite").parquet(path)
    assert answers() == tuple(2 * n for n in before)
