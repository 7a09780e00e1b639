"""The page-landing stream: incremental runs, retried pages counted once, exactly once."""

from __future__ import annotations

import datetime as dt
import json
import os

from roadfit.streaming.landing import PAGE_FILE_SCHEMA, land_pages_stream


def _page(page_id: int, layer: str, features: list[tuple[int, str]], minute: int):
    # Made-up API pages for the test.
    body = {"type": "FeatureCollection", "exceededTransferLimit": False, "features": [
        {"type": "Feature", "id": fid, "geometry": {"type": "Point", "coordinates": [-87.3, 36.3]},
         "properties": {"MstrRecNbr": rec, "CollisionD": 1577836800000, "Year": "2020"}} for fid, rec in features]}
    return (page_id, layer, page_id, dt.datetime(2024, 1, 1, 0, minute), json.dumps(body))


def _landed(spark, out):
    return sorted((r["layer"], r["feature_id"], r["record_no"]) for r in spark.read.parquet(out).collect())


def test_stream_lands_new_pages_once(spark, scratch_dir):
    landing, out, ckpt = (os.path.join(scratch_dir, d) for d in ("landing", "landed", "ckpt"))
    first = [_page(1, "crashes_2020", [(1, "A"), (2, "B")], 0), _page(2, "crashes_2010_2019", [(3, "C")], 1)]
    spark.createDataFrame(first, PAGE_FILE_SCHEMA).write.mode("append").parquet(landing)
    land_pages_stream(spark, landing, out, ckpt).awaitTermination()
    assert _landed(spark, out) == [("crashes_2010_2019", 3, "C"), ("crashes_2020", 1, "A"), ("crashes_2020", 2, "B")]

    # Page 2 saved again after a retry, and a new page with a feature repeated in its body.
    later = [_page(2, "crashes_2010_2019", [(3, "C")], 1), _page(3, "crashes_2020", [(4, "D"), (4, "D")], 5)]
    spark.createDataFrame(later, PAGE_FILE_SCHEMA).write.mode("append").parquet(landing)
    land_pages_stream(spark, landing, out, ckpt).awaitTermination()
    assert _landed(spark, out) == [("crashes_2010_2019", 3, "C"), ("crashes_2020", 1, "A"), ("crashes_2020", 2, "B"),
                                   ("crashes_2020", 4, "D"), ("crashes_2020", 4, "D")]
    # A rerun with nothing new writes nothing.
    land_pages_stream(spark, landing, out, ckpt).awaitTermination()
    assert len(_landed(spark, out)) == 5


def test_late_pages_and_late_copies(spark, scratch_dir):
    landing, out, ckpt = (os.path.join(scratch_dir, d) for d in ("landing", "landed", "ckpt"))

    def arrive(page_id: int, day: int, record: str) -> None:
        page = _page(page_id, "crashes_2020", [(page_id, record)], 0)
        page = (*page[:3], dt.datetime(2024, 1, day), page[4])
        spark.createDataFrame([page], PAGE_FILE_SCHEMA).write.mode("append").parquet(landing)
        land_pages_stream(spark, landing, out, ckpt).awaitTermination()

    arrive(1, 10, "A")
    arrive(2, 5, "B")   # fetched five days before the newest page
    arrive(1, 12, "A")  # saved again two days later
    assert [r[2] for r in _landed(spark, out)] == ["A", "B"]
