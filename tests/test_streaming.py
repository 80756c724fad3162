"""Streaming jobs on small made-up arrivals with hand-computed answers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

from starmart.sources.schemas import DELIVERIES_SCHEMA, SURVEY_SCHEMA
from starmart.streaming import survey as S


def _answer(rid: int, when: dt.datetime):
    # Invented answers; only the id and the submission time matter here.
    return (rid, when, "Developer", "25-34", None, "Remote", None, "3", None, None, None, "Aland", "EUR", None, None, None, None, None)


def _deliver(spark, landing, part, rows):
    path = os.path.join(landing, f"part={part}")
    spark.createDataFrame(rows, DELIVERIES_SCHEMA).write.parquet(path)


def test_late_arrivals_are_flagged_against_earlier_drops_across_restarts(spark):
    day, hour = dt.timedelta(days=1), dt.timedelta(hours=1)
    start = dt.datetime(2026, 6, 1, 12)
    # Invented deliveries: id, answer, submission, arrival.
    first = [(1, 1, start, start + 4 * day), (2, 2, start + 3 * day, start + 4 * day)]
    # The watermark of the second drop is start + 3 days - 1 day.
    first += [(3, 3, start + 1 * day, start + 6 * day), (4, 4, start + 2 * day + hour, start + 6 * day), (5, 5, start + 5 * day, start + 6 * day)]
    # That of the third is start + 5 days - 1 day, also when it comes after a restart.
    second = [(6, 6, start + 4 * day - hour, start + 7 * day), (7, 7, start + 4 * day + hour, start + 7 * day)]
    root = tempfile.mkdtemp(prefix="starmart-late-")
    landing, out, progress = (os.path.join(root, n) for n in ("landing", "out", "progress"))
    for part, rows in enumerate([first, second]):
        _deliver(spark, landing, part, rows)
        S.flag_late_arrivals(spark, landing + "/part=*", out, progress)
    got = {r.response_id: r.is_late for r in S.read_late_arrivals(spark, out).collect()}
    assert got == {1: False, 2: False, 3: True, 4: False, 5: False, 6: True, 7: False}


def test_daily_counts_keep_late_answers_in_their_own_day(spark):
    day = dt.datetime(2026, 6, 1, 8, 0, 0)
    batches = [
        [_answer(1, day), _answer(2, day + dt.timedelta(days=9))],
        [_answer(3, day + dt.timedelta(hours=5)), _answer(1, day)],
    ]
    root = tempfile.mkdtemp(prefix="starmart-daily-")
    landing = os.path.join(root, "landing")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SURVEY_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"part={i}"))
        time.sleep(1.1)
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    S.daily_counts(spark, landing + "/part=*", out, ckpt, files_per_batch=1)
    got = {r.day: r.n_responses for r in S.read_daily_counts(spark, out).collect()}
    assert got == {dt.date(2026, 6, 1): 2, dt.date(2026, 6, 10): 1}


def test_country_counts_resume_after_a_restart(spark):
    from starmart.sources.schemas import COST_SCHEMA, MASTER_SCHEMA, RULES_SCHEMA
    from starmart.sources.tables import RawSources

    # Invented countries and rules.
    src = RawSources(
        survey=spark.createDataFrame([], SURVEY_SCHEMA),
        master=spark.createDataFrame(
            [("Aland", "AA", "XAA", "001", "Europe", "North", None), ("Bland", "BB", "XBB", "002", "Asia", "East", None)],
            MASTER_SCHEMA,
        ),
        cost=spark.createDataFrame([], COST_SCHEMA),
        rules=spark.createDataFrame(
            [(1, "survey", "alias", "Republic of Aland", "Aland"), (2, "survey", "deny", "Nowhere", None)], RULES_SCHEMA
        ),
    )
    day = dt.datetime(2026, 6, 1)

    def answer(rid, country, comp):
        row = list(_answer(rid, day))
        row[11], row[14] = country, comp
        return tuple(row)

    first = [answer(1, "Aland", 10.0), answer(2, " Republic of Aland ", None), answer(3, "Bland", 5.0)]
    second = [answer(3, "Bland", 5.0), answer(4, "Nowhere", 1.0), answer(5, "Cland", 1.0), answer(6, "Bland", None)]
    root = tempfile.mkdtemp(prefix="starmart-counts-")
    landing, out, ckpt = (os.path.join(root, n) for n in ("landing", "out", "ckpt"))
    spark.createDataFrame(first, SURVEY_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, "part=0"))
    S.country_counts(spark, src, landing + "/part=*", out, ckpt)
    spark.createDataFrame(second, SURVEY_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, "part=1"))
    # A second run on the same checkpoint picks up only the new file.
    S.country_counts(spark, src, landing + "/part=*", out, ckpt)
    got = {r.country_name: (r.n_responses, r.n_with_compensation) for r in S.read_country_counts(spark, out).collect()}
    assert got == {"Aland": (2, 1), "Bland": (2, 1)}
