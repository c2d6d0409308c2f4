"""Numbered files: published whole and once, also with readers and several writers at work."""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor

from ledgerwatch.plans import storage


def test_a_polling_reader_always_finds_a_version(spark, tmp_path):
    root, stop, seen = f"file:{tmp_path}", threading.Event(), []
    storage.commit_version(spark, root, "v-0")

    def poll():
        while not stop.is_set():
            seen.append(storage.current_version(spark, root))

    reader = threading.Thread(target=poll)
    reader.start()
    for k in range(1, 100):
        storage.commit_version(spark, root, f"v-{k}")
    stop.set()
    reader.join()
    order = [int(v.rsplit("-", 1)[1]) for v in seen]
    assert order == sorted(order)
    assert storage.current_version(spark, root).endswith("v-99")


def test_one_of_many_writers_gets_a_number(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        won = list(pool.map(lambda k: storage.publish_next(spark, str(tmp_path), 0, str(k)), range(8)))
    assert won.count(True) == 1
    assert storage.latest(spark, str(tmp_path)) == (1, str(won.index(True)))


def test_reserved_ranges_do_not_meet(spark, tmp_path):
    rows = spark.range(10).repartition(3)
    with ThreadPoolExecutor(6) as pool:
        first = sorted(pool.map(lambda _: storage.reserve_ids(spark, str(tmp_path), rows), range(6)))
    assert first == [1 + k * (3 << 33) for k in range(6)]
