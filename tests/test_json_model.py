"""The VARIANT-based checks agree with a plain-Python model on every landed body."""

import json

import pytest

from auctionlake.sources import landed
from auctionlake.sources.tables import read_table

REQUIRED = ["id", "lotLelangId", "namaLotLelang", "nilaiLimit", "uangJaminan"]
OPTIONAL = ["tanggalBatasJaminan", "namaLokasi", "unitKerjaId", "namaUnitKerja", "tglMulaiLelang",
            "tglSelesaiLelang", "status", "caraPenawaran"]
ITEM = ["nama", "buktiKepemilikan", "buktiKepemilikanNo", "alamat", "luas", "stnk", "nomorRangka",
        "nopol", "tahun", "warna"]


class Problems:
    def __init__(self):
        self.missing = self.wrong = False

    def field(self, obj, name, kind, required=False):
        value = obj.get(name)
        if value is None:
            self.missing |= required
            return None
        ok = {"str": isinstance(value, str),
              "uint": type(value) is int and 0 <= value <= 4294967295,
              "obj": isinstance(value, dict), "arr": isinstance(value, list)}[kind]
        self.wrong |= not ok
        return value if ok else None


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _parse(body):
    try:
        obj = json.loads(body, object_pairs_hook=_no_duplicates)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _record(p, r, extra=()):
    for f in REQUIRED:
        p.field(r, f, "str", True)
    for f in OPTIONAL + list(extra):
        p.field(r, f, "str")
    p.field(r, "version", "uint")


def page_reason(body):
    obj = _parse(body)
    if obj is None:
        return "bad_json"
    p = Problems()
    p.field(obj, "code", "uint", True)
    p.field(obj, "message", "str", True)
    for f in ("page", "perPage", "totalPage", "totalItem"):
        p.field(obj, f, "uint")
    for r in p.field(obj, "data", "arr", True) or []:
        if isinstance(r, dict):
            _record(p, r)
        else:
            p.wrong = True
    return "missing_field" if p.missing else "wrong_type" if p.wrong else None


def response_reason(body):
    if body is None:
        return "failed_fetch"
    obj = _parse(body)
    if obj is None:
        return "bad_json"
    p = Problems()
    p.field(obj, "code", "uint", True)
    p.field(obj, "message", "str", True)
    data = p.field(obj, "data", "obj", True)
    if data is not None:
        _record(p, data, ["permohonanId", "kodeLot"])
        p.field(data, "views", "uint")
        content = p.field(data, "content", "obj")
        if content is not None:
            for item in p.field(content, "barangs", "arr") or []:
                if not isinstance(item, dict):
                    p.wrong = True
                    continue
                p.field(item, "id", "str", True)
                for f in ITEM:
                    p.field(item, f, "str")
                for k in ("jenisBarang", "jenisObjek"):
                    kind = p.field(item, k, "obj")
                    if kind is not None:
                        p.field(kind, "id", "str", True)
                        p.field(kind, "nama", "str", True)
            for k in ("seller", "organizer"):
                part = p.field(content, k, "obj")
                if part is not None:
                    names = (["namaPenjual", "namaOrganisasiPenjual", "nomorTelepon", "alamat", "namaKota",
                              "namaProvinsi"] if k == "seller" else
                             ["namaUnitKerja", "namaBank", "nomorTelepon", "alamat"])
                    for f in names:
                        p.field(part, f, "str")
            p.field(content, "attachments", "arr")
    return "missing_field" if p.missing else "wrong_type" if p.wrong else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_reasons_match_model(spark, data_root, folder):
    pages = read_table(spark, f"{data_root}/{folder}", "catalog_pages")
    expected = {(r.run_id, r.scope_seq, r.page): page_reason(r.body) for r in pages.collect()}
    got = {(r.run_id, r.scope_seq, r.page): r.reason
           for r in landed.assess_catalog_pages(pages).select("run_id", "scope_seq", "page", "reason").collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_response_reasons_match_model(spark, data_root, folder):
    responses = read_table(spark, f"{data_root}/{folder}", "detail_responses")
    expected = {(r.run_id, r.seq): response_reason(r.body) for r in responses.collect()}
    got = {(r.run_id, r.seq): r.reason
           for r in landed.assess_detail_responses(responses).select("run_id", "seq", "reason").collect()}
    assert got == expected
