"""Parallel reads from a paged HTTP interface, as a Spark Python data source.

The delivery service hands out couriers and deliveries in pages: a request
names a sort field and direction, an offset and a page size, and deliveries
also a lower time bound (``from``). Instead of one loader walking pages one
after another, the read is split into slices that tasks page through on
their own:

- deliveries: the [from, to) delivery-time range is cut into equal time
  slices, each paged from offset 0 until a short page;
- couriers (no time field), and deliveries without an upper bound: the tasks
  take turns, so task i of n reads the pages i, i + n, i + 2n and so on until
  a short page.

With the option ``time_field`` the documents' time becomes a column of that
name, and filters on it reach the requests as ``from`` and ``to``.

``spark.readStream`` follows the service. Its offset is a time where
``time_field`` is set, and a number of documents otherwise, so a restarted
query asks only for what came after its last committed batch. Documents that
the service takes in late, with an older time, are read if their time is at
most ``overlap`` seconds before that; the overlap is read again each time, so
the documents should be merged by their key, as staging does.

The HTTP call itself is injected as ``fetch``: "module:function", a function
``fetch(params) -> list[dict]`` importable on the executors (ship it with
``SparkContext.addPyFile``). It receives entity, sort_field, sort_direction,
offset, limit and, where times are bounded, from and to (text 'YYYY-MM-DD
HH:MM:SS', with a fraction where there is one; ``to`` is exclusive). An error
raised by fetch fails the task, and Spark retries it.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceStreamReader, EqualTo, Filter, GreaterThan, GreaterThanOrEqual, InputPartition, LessThan, LessThanOrEqual,
)

SCHEMA = "entity STRING, object_id STRING, object_value STRING, loaded_at TIMESTAMP_NTZ"
TICK = dt.timedelta(microseconds=1)


@dataclass
class Slice(InputPartition):
    start: str | None  # time bounds, or None where there are none
    end: str | None
    offset: int
    step: int  # from the offset of one page to that of the next
    stop: int | None = None  # the offset to stop before; None: read until a short page


class PagedApiSource(DataSource):
    """``spark.read`` and ``spark.readStream`` over the delivery service's pages, as format "paged_api"."""

    def __init__(self, options: dict):
        super().__init__(options)
        self.path = list(sys.path)

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        field = self.options.get("time_field")
        return f"{SCHEMA}, `{field}` TIMESTAMP_NTZ" if field else SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedApiReader(dict(self.options))

    def streamReader(self, schema) -> DataSourceStreamReader:
        # Spark plans a stream's batches in a process of its own, which does not look for modules among the files shipped with addPyFile.
        sys.path.extend(p for p in self.path if p not in sys.path)
        return PagedApiStreamReader(dict(self.options))


def _text(time: dt.datetime) -> str:
    return time.isoformat(sep=" ")


def _time(value) -> dt.datetime | None:
    """A document's time; None if it has none that can be read."""
    try:
        return dt.datetime.fromisoformat(value).replace(tzinfo=None)
    except (TypeError, ValueError):
        return None


class Pages:
    """Options, requests and rows, for batch and streaming reads alike."""

    def __init__(self, options: dict):
        self.entity = options["entity"]
        self.fetch_name = options["fetch"]
        self.key = options.get("key", "_id")
        self.time_field = options.get("time_field")
        self.sort_field = options.get("sort_field", self.time_field or "_id")
        self.sort_direction = options.get("sort_direction", "asc")
        self.limit = int(options.get("limit", "50"))
        self.slices = int(options.get("slices", "8"))
        self.time_from = options.get("from")
        self.time_to = options.get("to")
        self.offset = int(options.get("offset", "0"))
        self.overlap = dt.timedelta(seconds=float(options.get("overlap", "0")))
        self.loaded_at = options.get("loaded_at")
        # Options named "param.<name>" are passed to fetch as extra request
        # parameters (base URL, credentials reference, and the like).
        self.extra = {k[len("param."):]: v for k, v in options.items() if k.startswith("param.")}

    def page(self, offset: int, limit: int, start: str | None = None, end: str | None = None, **changes) -> list[dict]:
        module, func = self.fetch_name.split(":")
        params = {
            **self.extra,
            "entity": self.entity,
            "sort_field": self.sort_field,
            "sort_direction": self.sort_direction,
            "offset": offset,
            "limit": limit,
            **changes,
        }
        bounds = {"from": start, "to": end}
        return getattr(importlib.import_module(module), func)(params | {k: v for k, v in bounds.items() if v is not None})

    def time_slices(self, start: dt.datetime, end: dt.datetime) -> list[Slice]:
        step = (end - start) / self.slices
        bounds = [_text(start + step * i) for i in range(self.slices)] + [_text(end)]
        return [Slice(a, b, 0, self.limit) for a, b in zip(bounds, bounds[1:])]

    def turns(self, first: int, stop: int | None = None) -> list[Slice]:
        starts = [first + i * self.limit for i in range(self.slices)]
        step = self.slices * self.limit
        return [Slice(self.time_from, self.time_to, s, step, stop) for s in starts if stop is None or s < stop]

    def read(self, partition: Slice) -> Iterator[tuple]:
        loaded_at = (
            dt.datetime.fromisoformat(self.loaded_at) if self.loaded_at else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        )
        offset, stop = partition.offset, partition.stop
        while stop is None or offset < stop:
            limit = self.limit if stop is None else min(self.limit, stop - offset)
            page = self.page(offset, limit, partition.start, partition.end)
            for doc in page:
                row = (self.entity, str(doc.get(self.key)), json.dumps(doc, ensure_ascii=False), loaded_at)
                yield (*row, _time(doc.get(self.time_field))) if self.time_field else row
            if len(page) < limit:
                break
            offset += partition.step


class PagedApiReader(Pages, DataSourceReader):
    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Narrow the requested times; Spark still applies every filter to the rows."""
        for f in filters:
            value = getattr(f, "value", None)
            if getattr(f, "attribute", None) == (self.time_field,) and isinstance(value, dt.datetime):
                value = value.replace(tzinfo=None)
                if isinstance(f, (GreaterThan, GreaterThanOrEqual, EqualTo)):
                    known = _time(self.time_from)
                    self.time_from = _text(max(known, value) if known else value)
                if isinstance(f, (LessThan, LessThanOrEqual, EqualTo)):
                    known, value = _time(self.time_to), value if isinstance(f, LessThan) else value + TICK
                    self.time_to = _text(min(known, value) if known else value)
            yield f

    def partitions(self) -> list[Slice]:
        start, end = _time(self.time_from), _time(self.time_to)
        if start and end:
            return self.time_slices(start, max(start, end))
        return self.turns(self.offset)


class PagedApiStreamReader(Pages, DataSourceStreamReader):
    def __init__(self, options: dict):
        super().__init__(options)
        self.seen = self.offset  # so many documents are known to exist

    def _edge(self, direction: str) -> dt.datetime | None:
        """The time of the service's first or last document."""
        found = self.page(0, 1, self.time_from or _text(dt.datetime.min), sort_field=self.time_field, sort_direction=direction)
        return _time(found[0].get(self.time_field)) if found else None

    def _size(self) -> int:
        """The number of documents, from a few one-document requests: steps that double, then halves."""
        step = 1
        while self.page(self.seen + step - 1, 1):
            self.seen, step = self.seen + step, step * 2
        while step > 1:
            step //= 2
            if self.page(self.seen + step - 1, 1):
                self.seen += step
        return self.seen

    def initialOffset(self) -> dict:
        if not self.time_field:
            return {"offset": self.offset}
        return {"from": self.time_from or _text(self._edge("asc") or dt.datetime.min)}

    def latestOffset(self) -> dict:
        if not self.time_field:
            return {"offset": self._size()}
        last = self._edge("desc")
        return {"from": _text(last + TICK)} if last else self.initialOffset()

    def partitions(self, start: dict, end: dict) -> list[Slice]:
        if not self.time_field:
            return self.turns(start["offset"], end["offset"])
        first, last = _time(start["from"]), _time(end["from"])
        if first >= last:
            return []
        return self.time_slices(max(first, dt.datetime.min + self.overlap) - self.overlap, last)


def register(spark) -> None:
    """Make the format known to the session, and let Spark hand its filters to Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(PagedApiSource)
