"""The paged data source: any slicing reads every document exactly once, filters
reach the requests, and a restarted stream asks only for what is new."""

from __future__ import annotations

import datetime as dt
import json
import os
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tiffin.sources import paged_api

# A made-up service holding 237 deliveries and 61 couriers, one page at a time.
SERVICE = textwrap.dedent(
    """
    import datetime as dt

    DELIVERIES = [
        {"delivery_id": f"d{i:04d}", "delivery_ts": (dt.datetime(2022, 1, 1) + dt.timedelta(hours=7 * i)).isoformat(sep=" ")}
        for i in range(237)
    ]
    COURIERS = [{"_id": f"c{i:03d}", "name": f"Name{i} Surname{i}"} for i in range(61)]

    def fetch(params):
        if params["entity"] == "couriers":
            docs = sorted(COURIERS, key=lambda d: d["_id"])
        else:
            lo, hi = params["from"], params["to"]
            docs = sorted((d for d in DELIVERIES if lo <= d["delivery_ts"] < hi), key=lambda d: d["delivery_ts"])
        off, lim = int(params["offset"]), int(params["limit"])
        return docs[off:off + lim]
    """
)


def test_slices_read_everything_once(spark, scratch):
    path = os.path.join(scratch, "made_up_service.py")
    with open(path, "w") as f:
        f.write(SERVICE)
    spark.sparkContext.addPyFile(path)
    paged_api.register(spark)
    deliveries = (
        spark.read.format("paged_api")
        .option("entity", "deliveries").option("fetch", "made_up_service:fetch").option("key", "delivery_id")
        .option("from", "2022-01-01 00:00:00").option("to", "2022-05-01 00:00:00")
        .option("slices", "5").option("limit", "7").load()
    )
    ids = [r.object_id for r in deliveries.collect()]
    assert len(ids) == len(set(ids)) == 237
    couriers = (
        spark.read.format("paged_api")
        .option("entity", "couriers").option("fetch", "made_up_service:fetch")
        .option("slices", "3").option("limit", "4").load()
    )
    rows = couriers.withColumn("task", F.spark_partition_id()).collect()
    docs = [json.loads(r.object_value) for r in rows]
    assert sorted(d["_id"] for d in docs) == [f"c{i:03d}" for i in range(61)]
    assert max(Counter(r.task for r in rows).values()) <= 61 / 3 + 4  # no task reads over a page more than its share


# A made-up service whose documents lie in a file and whose requests are written to another.
GROWING = textwrap.dedent(
    """
    import json

    def fetch(params):
        with open(params["requests"], "a") as f:
            f.write(json.dumps(params) + "\\n")
        with open(params["documents"]) as f:
            docs = [json.loads(line) for line in f]
        field = params["sort_field"]
        lo, hi = params.get("from"), params.get("to")
        docs = [d for d in docs if (lo is None or d[field] >= lo) and (hi is None or d[field] < hi)]
        docs.sort(key=lambda d: d[field], reverse=params["sort_direction"] == "desc")
        off, lim = int(params["offset"]), int(params["limit"])
        return docs[off:off + lim]
    """
)


class GrowingService:
    def __init__(self, spark, folder: str, name: str):
        self.documents, self.requests = os.path.join(folder, "documents"), os.path.join(folder, "requests")
        path = os.path.join(folder, f"{name}.py")
        with open(path, "w") as f:
            f.write(GROWING)
        open(self.documents, "w").close()
        spark.sparkContext.addPyFile(path)
        paged_api.register(spark)
        self.options = {"fetch": f"{name}:fetch", "param.documents": self.documents, "param.requests": self.requests, "slices": "3", "limit": "4"}

    def add(self, numbers) -> None:
        with open(self.documents, "a") as f:
            for i in numbers:
                time = dt.datetime(2022, 1, 1) + dt.timedelta(hours=i)
                f.write(json.dumps({"_id": f"d{i:04d}", "delivery_ts": time.isoformat(sep=" ")}) + "\n")

    def asked(self) -> list[dict]:
        """The requests since the last call."""
        with open(self.requests, "r+") as f:
            found = [json.loads(line) for line in f]
            f.truncate(0)
        return found


def test_filters_on_the_time_reach_the_requests(spark, scratch):
    service = GrowingService(spark, scratch, "filtered_service")
    service.add(range(50))
    read = spark.read.format("paged_api").options(**service.options, entity="deliveries", time_field="delivery_ts").load()
    for condition, hours in [
        ("delivery_ts >= timestamp_ntz'2022-01-02 06:00:00'", range(30, 50)),
        ("delivery_ts > timestamp_ntz'2022-01-02 06:00:00' and delivery_ts <= timestamp_ntz'2022-01-02 12:00:00'", range(31, 37)),
        ("delivery_ts = timestamp_ntz'2022-01-02 06:00:00'", [30]),
        ("delivery_ts > timestamp_ntz'2022-01-03' and delivery_ts < timestamp_ntz'2022-01-02'", []),
    ]:
        assert sorted(r.object_id for r in read.where(condition).collect()) == [f"d{i:04d}" for i in hours], condition
        assert all(r["from"] >= "2022-01-02 06:00:00" for r in service.asked()), condition


@pytest.mark.parametrize("by_time", [True, False])
def test_a_restarted_stream_asks_only_for_new_pages(spark, scratch, by_time):
    service = GrowingService(spark, scratch, f"growing_service_{by_time}".lower())
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    options = service.options | {"entity": "deliveries"} | ({"time_field": "delivery_ts"} if by_time else {})

    def run() -> list[str]:
        stream = spark.readStream.format("paged_api").options(**options).load()
        query = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(once=True).start(out)
        query.awaitTermination()
        return sorted(r.object_id for r in spark.read.schema(stream.schema).parquet(out).collect())

    service.add(range(37))
    assert run() == [f"d{i:04d}" for i in range(37)]
    service.asked()
    service.add(range(37, 60))
    assert run() == [f"d{i:04d}" for i in range(60)]
    pages = [r for r in service.asked() if int(r["limit"]) > 1]
    assert pages and all(r["from"] > "2022-01-02 12:00:00" if by_time else int(r["offset"]) >= 37 for r in pages)
    assert run() == [f"d{i:04d}" for i in range(60)]
    assert not [r for r in service.asked() if int(r["limit"]) > 1]
