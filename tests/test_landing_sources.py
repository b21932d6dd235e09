"""Landing folders and pages with unusual names, addresses and bodies. All rows are made up for the test."""

import datetime as dt
import subprocess
import sys

from pyspark.sql import functions as F

from auctionlake import schemas
from auctionlake.sources import landed
from auctionlake.sources.html import  parse_page
from auctionlake.sources.tables import read_table

NOW = dt.datetime(2026, 3, 1)


def test_partitioned_landing_reads_like_a_flat_one(spark, sf001, tmp_path):
    flat = read_table(spark, sf001, "catalog_pages")
    flat.write.partitionBy("run_id").parquet(str(tmp_path / "catalog_pages.parquet"))
    split = read_table(spark, str(tmp_path), "catalog_pages")
    assert split.schema == flat.schema
    assert split.exceptAll(flat).isEmpty() and flat.exceptAll(split).isEmpty()
    some = flat.agg(F.min("run_id")).first()[0]
    plan = split.filter(F.col("run_id") == some)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run_id" in plan


def test_a_bare_angle_bracket_does_not_split_text():
    html = '<div class="product-essential"><div class="product-name"><h1>A < B</h1></div></div>'
    assert parse_page("https://lots.example/", html)["title_pieces"] == ["A < B"]


def test_only_one_json_object_is_accepted(spark):
    body = '{"status": "OK", "results": []}'
    bodies = [body, f" {body}\n", body + body, body + "}", body + " xx}", f"{body},{body}", f"[{body}]"]
    answers = spark.createDataFrame([(str(i), b, NOW) for i, b in enumerate(bodies)],
                                    schemas.TABLE_SCHEMAS["geocode_responses"])
    found = {r.address: r.status for r in landed.decode_geocodes(answers).collect()}
    assert found == {"0": "OK", "1": "OK"} | {str(i): None for i in range(2, len(bodies))}


def test_pages_are_parsed_when_python_starts_in_another_folder(sf001, tmp_path):
    import auctionlake

    root = auctionlake.__path__[0].rsplit("/", 1)[0]
    code = (f"import sys; sys.path.insert(0, {root!r})\n"
            "from auctionlake.session import build_session\nfrom auctionlake.plans import website\n"
            f"print('pages', website.extract_property_pages(build_session('local[2]'), {sf001!r}).count())")
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, capture_output=True, text=True, timeout=200)
    assert "pages " in done.stdout, done.stderr[-2000:]
