"""Shipping the package to Python workers."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

from timelines.session import ship_package


def test_parallel_jobs_ship_the_package_once():
    shipped = []

    def add(path):
        time.sleep(0.05)
        shipped.append(path)

    spark = SimpleNamespace(sparkContext=SimpleNamespace(applicationId="application of this test", addPyFile=add))
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda _: ship_package(spark), range(8)))
    assert len(shipped) == 1
