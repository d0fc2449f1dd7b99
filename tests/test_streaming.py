"""Streams replayed in chunks with restarts equal their batch results (made-up logs)."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from candlewick.operators import rewards as rw
from candlewick.schemas import REWARD_LOG
from candlewick.streaming import rewards as st


def test_reward_stream_equals_batch_after_restarts(spark):
    rnd = random.Random(4)
    rows = []
    for run in (1, 2):
        for step in range(1, 80):
            rows.append((run, step, round(rnd.uniform(-1, 1), 3), rnd.random() < 0.1,
                         dt.datetime(2026, 1, 1) + dt.timedelta(seconds=step + rnd.randint(-3, 3))))
    rows += rnd.sample(rows, 20)
    rows.sort(key=lambda r: r[4])
    base = tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir"))
    src, out, ckpt = f"{base}/src", f"{base}/out", f"{base}/ckpt"
    for i in range(4):
        chunk = rows[i * len(rows) // 4:(i + 1) * len(rows) // 4]
        spark.createDataFrame(chunk, REWARD_LOG).write.mode("append").parquet(src)
        stream = spark.readStream.schema(REWARD_LOG).option("maxFilesPerTrigger", 1).parquet(src)
        st.start(stream, out, ckpt).awaitTermination()
    got = {(r[0], r[1]): (r[2], round(r[3], 9)) for r in st.read_totals(spark, out).collect()}
    batch = rw.episode_totals(spark.createDataFrame(rows, REWARD_LOG))
    want = {(r[0], r[1]): (r[2], round(r[3], 9)) for r in batch.collect()}
    assert got == want and got


def test_ledger_stream_with_late_weights_equals_batch(spark):
    from candlewick.operators import portfolio as px
    from candlewick.schemas import TARGET_WEIGHTS
    from candlewick.streaming import ledger as st_ledger

    rnd = random.Random(9)
    d0 = dt.date(2025, 1, 1)
    days = [d0 + dt.timedelta(days=i) for i in range(40)]
    split = spark.createDataFrame(
        [("U", d, "test", k, 100.0 + rnd.uniform(-5, 5), 50.0 + rnd.uniform(-3, 3), "A", "B")
         for k, d in enumerate(days)],
        "universe_id string, date date, split string, k int, a0_close double, a1_close double, "
        "sym0 string, sym1 string")
    decisions = px.evaluation_rows(split)
    unis = spark.createDataFrame([("U", "A", 0), ("U", "B", 1)],
                                 "universe_id string, symbol string, position int")
    # Made-up weights for two strategies; a few legs missing, one null.
    rows = []
    for sid in ("s1", "s2"):
        for d in days[5:38]:
            w = [rnd.random() for _ in range(3)]
            for sym, x in zip(("A", "B", "CASH"), w):
                if rnd.random() > 0.05:
                    rows.append((sid, "U", d, sym, None if rnd.random() < 0.02 else x / sum(w)))
    rnd.shuffle(rows)
    base = tempfile.mkdtemp(prefix="ledger-", dir=spark.conf.get("spark.checkpoint.dir"))
    src, out, ckpt = f"{base}/src", f"{base}/out", f"{base}/ckpt"
    for i in range(3):
        chunk = rows[i * len(rows) // 3:(i + 1) * len(rows) // 3]
        spark.createDataFrame(chunk, TARGET_WEIGHTS).write.mode("append").parquet(src)
        stream = spark.readStream.schema(TARGET_WEIGHTS).option("maxFilesPerTrigger", 1).parquet(src)
        st_ledger.start(stream, unis, decisions, out, ckpt).awaitTermination()
    got = st_ledger.current_ledger(spark, out)
    want = px.ledger(px.decision_grid(spark.createDataFrame(rows, TARGET_WEIGHTS), unis, decisions))
    want = want.select(*px.LEDGER_COLUMNS)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0
