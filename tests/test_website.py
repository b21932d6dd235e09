"""Website extraction on small pages built here; all names, prices and hosts are made up."""

import datetime as dt
from auctionlake.sources.html import parse_page

HOST = "https://www.example.test"
SCHEMA = "page_id bigint, url string, html string, fetched_at timestamp_ntz"


def detail(rows, name='<h1 class="product-name"> Rumah <span> Tinggal </span> x <b> &amp;Co </b></h1>',
           price='<div class="product-price">Rp 1.250.000,50 <i>ignored</i></div>', extra=""):
    cells = "".join("<tr>" + "".join(f"<td><b>{c}</b></td>" if i == 0 else f"<td>{c}</td>"
                                     for i, c in enumerate(r)) + "</tr>" for r in rows)
    return (f"<html><body><div class='product-essential'>{name}{price}"
            f"<table class='table table-striped'>{cells}</table></div>{extra}</body></html>")


GOOD_ROWS = [("Cara Penawaran", ""), ("Cara Penawaran", " X "), ("Jaminan", "Rp 50.000.000"),
             ("Batas Akhir Jaminan", "4 Agustus 2023"),
             ("Batas Akhir Penawaran", "5 Agustus 2023 jam 09:30 WIB"),
             ("Penyelenggara", "Office&nbsp;1"), ("Pelaksanaan Lelang", "5 Agustus 2023"),
             ("Kode Lot Lelang", "AB12CD")]


_FULL = detail([("Jaminan", "Rp 7")])
TRUNCATED = _FULL[:_FULL.index("Rp 7") + 4]


def pages(spark, items):
    rows = [(i, url, html, dt.datetime(2026, 1, 1) + dt.timedelta(hours=i)) for i, (url, html) in enumerate(items)]
    return spark.createDataFrame(rows, SCHEMA)


def test_parser_pieces():
    r = parse_page(HOST + "/lot-lelang/detail/1/x/", detail(GOOD_ROWS))
    assert r["has_essential"] and r["title_pieces"] == [" Tinggal ", " &Co "]
    assert r["price_texts"] == ["Rp 1.250.000,50 "]
    assert r["rows"][5]["cells"] == ["Penyelenggara", "Office\xa01"]


def test_table_must_lie_inside_the_block():
    html = ("<table class='table'><tr><td><div class='product-essential'><table>"
            "<tr><td>Jaminan</td><td>Rp 1</td></tr></table></div></td></tr></table>")
    rows = parse_page(HOST + "/lot-lelang/detail/1/x/", html)["rows"]
    assert [(r["row"], r["in_table"]) for r in rows] == [(1, False)]
