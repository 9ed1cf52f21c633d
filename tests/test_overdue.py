"""Overdue alerts: one per order, the same however files are cut into batches and after a stop."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from starloom.schemas import BRONZE, EXTRACT_LINES
from starloom.sources.warehouse import Warehouse
from starloom.streaming import extracts as streams
from starloom.streaming import overdue

START = dt.date(2014, 1, 1)
HEADER = ",".join(BRONZE["crm_sales_details"].fieldNames())


def _number(day):
    return "" if day is None else f"{day:%Y%m%d}"


def _files(rng):
    """Made-up sales files of two weeks, several on some days and none on others."""
    files, lines = {}, []
    for n, day in enumerate(sorted(rng.choices(range(14), k=9))):
        date = START + dt.timedelta(days=day)
        own = []
        for _ in range(12):
            due = rng.choice([None, *[date + dt.timedelta(days=i) for i in range(-3, 9)]])
            ship = rng.choice([None, due, date, date + dt.timedelta(days=5)])
            own.append((f"SO{rng.randrange(40)}", ship, due))
        name = f"sales_details_{date:%Y%m%d}_{n:06d}.csv"
        files[name] = [HEADER, *[f"{o},P,1,{_number(date)},{_number(s)},{_number(d)},10,1,10" for o, s, d in own]]
        lines += [(date, *line) for line in own]
    return files, lines


def _expected(lines):
    """Moves the clock from file date to file date and looks at all lines that have come by then."""
    alerts = {}
    for clock in sorted({date for date, *_ in lines}):
        for date, order, ship, due in lines:
            if order not in alerts and date <= clock and due and due < clock and (ship is None or ship > due):
                alerts[order] = clock
    return alerts


@pytest.mark.parametrize("per_batch", [1, 4, 100])
def test_alerts_equal_watching_every_day(spark, tmp_path, monkeypatch, per_batch):
    files, lines = _files(random.Random(9))
    for i, (name, own) in enumerate(sorted(files.items())):
        rows = [(name, n, line) for n, line in enumerate(own, 1)]
        spark.createDataFrame(rows, EXTRACT_LINES).coalesce(1).write.parquet(str(tmp_path / "landing" / f"{i:04d}"))
    wh = Warehouse(spark, str(tmp_path / "wh"))

    def run(store):
        stream = streams.extract_line_stream(spark, str(tmp_path / "landing" / "*"), max_files_per_trigger=per_batch)
        overdue.start_overdue_stream(stream, store, str(tmp_path / "ck")).awaitTermination()

    # The first batch stops after its alerts are written and before the waiting orders are.
    def stop(*args):
        raise RuntimeError("stopped")
    with monkeypatch.context() as broken:
        broken.setattr(wh, "replace", stop)
        with pytest.raises(Exception, match="stopped"):
            run(wh)
    run(Warehouse(spark, str(tmp_path / "wh")))
    run(Warehouse(spark, str(tmp_path / "wh")))  # nothing new
    found = overdue.overdue_shipments(Warehouse(spark, str(tmp_path / "wh"))).collect()
    assert len(found) == len({r.order_number for r in found})
    assert {r.order_number: r.alert_date for r in found} == _expected(lines) != {}
    late = {(o, d) for _, o, s, d in lines if d and (s is None or s > d)}
    assert all((r.order_number, r.due_date) in late and r.due_date < r.alert_date for r in found)
