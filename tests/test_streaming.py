import os

import pytest

from feedspark.plans import quality
from feedspark.plans.payables import feed_records


def test_file_past_the_watermark_is_dropped(spark, small, workdir):
    from pyspark.sql import functions as F

    from feedspark.plans.payables import payables_layout
    from feedspark.streaming import feeds

    layout = payables_layout(spark, small)
    some = feed_records(spark, small).filter(F.octet_length("record_bytes") == 150).limit(5).collect()
    # Made-up arrivals, one batch each: the fourth comes nine hours late, the last closes all earlier hours.
    for i, arrival in enumerate(["05-10.15", "05-20.00", "05-21.00", "05-10.45", "06-10.00"]):
        uri = f"file:/feeds/partn_key_yr_hr=2026030510/A_FileDt_20260305_TfrDt_2026-03-{arrival}.00.000000.bin"
        rows = [(uri, r.record_index, r.record_bytes) for r in some]
        spark.createDataFrame(rows, feeds.FEED_SCHEMA).coalesce(1).write.parquet(f"{workdir}/landing/part{i}")
        stream = feeds.feed_stream(spark, f"{workdir}/landing", pattern="part*/*.parquet")
        feeds.finalized_hourly_query(stream, layout, f"{workdir}/sink", f"{workdir}/checkpoint").awaitTermination()
    found = spark.read.parquet(f"{workdir}/sink").select(F.hour("window_start"), "records").collect()
    # US Central is six hours behind UTC in early March.
    assert sorted(map(tuple, found)) == [(2, 5), (3, 5), (16, 5)]


@pytest.fixture
def many_files(spark, small, workdir):
    """The small tables with the feed in four parquet files."""
    for name in ("feed_records", "record_layouts", "job_params"):
        table = spark.read.parquet(f"{small}/{name}.parquet")
        table.repartition(4 if name == "feed_records" else 1).write.parquet(f"{workdir}/{name}.parquet")
    return workdir
