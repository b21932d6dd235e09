"""The command-line runner passes parameters and writes results to a new folder."""

import tempfile

from auctionlake.__main__ import main
from auctionlake.sources.tables import read_table


def test_runner_writes_job_output(spark, sf001):
    out = tempfile.mkdtemp(prefix="cli-") + "/prices"
    main(["price_range_filter", sf001, "--param", "max_price=0", "--out", out])
    written = spark.read.parquet(out)
    expected = read_table(spark, sf001, "catalog_lots").filter("price <= 0").count()
    assert written.columns == ["id", "price"] and written.count() == expected
