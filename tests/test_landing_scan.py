"""The landing scan: fixed schema, one header per file, which files are read."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from loglake.operators.cleaning import clean
from loglake.operators.lake import pending_files
from loglake.schema import Zones
from loglake.sources.landing import scan_keys, scan_landing
from loglake.sources.listing import list_objects

# Made-up log lines for the test, with deliberate defects: a blank line, a
# repeated header, short and long lines, unparseable fields.
EDGE_CASES = """log_id,timestamp,user_id,action,status_code
e01,2024-01-01 10:00:00,u1,LOGIN,200
e02,2024-01-01T10:00:00Z,u1,Login,399
e03,2024-01-01T10:00:00-03:00,u2,BUY,400
e04,2024-01-01,u2,AÇÃO,500
e05,2024-01-01 10:00:00,,view,404
e06,2024-01-01 10:00:00,"",view,200
e07,2024-01-01 10:00:00," ",view,200
e08,2024-01-01 10:00:00,NULL,view,200
e09,2024-01-01 10:00:00,u3,,200
e10,2024-01-01 10:00:00,u3,view,
e11,2024-01-01 10:00:00,u3,view,abc
e12,2024-01-01 10:00:00,u3,view,404.0
e13,2024-01-01 10:00:00,u3,view, 404
e14,01/02/2024 10:00,u4,view,503
,2024-01-01 10:00:00,u4,view,200
e16,2024-01-01 10:00:00,u4
e17,2024-01-01 10:00:00,u5,view,201,extra
e18,2024-01-01 10:00:00,u5," A,B ",999
e01,2024-01-01 10:00:00,u1,LOGIN,200

e20,2024-01-01 10:00:00,u6,view,-1
log_id,timestamp,user_id,action,status_code
"""


def write(root: str, key: str, text: str) -> None:
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_edge_cases_raw_and_clean(spark, lake_root):
    zones = Zones(lake_root)
    write(lake_root, "raw/logs/edge.csv", EDGE_CASES)
    raw = scan_landing(spark, zones)
    rows = raw.collect()
    assert len(rows) == 21
    cleaned = {}
    for r in clean(raw).collect():
        cleaned.setdefault(r.log_id, []).append(r)
    assert sum(len(v) for v in cleaned.values()) == 19
    assert sum(r.is_error for v in cleaned.values() for r in v) == 4

    assert [r.action for r in cleaned["e01"]] == ["login", "login"]
    assert not cleaned["e02"][0].is_error and not cleaned["e20"][0].is_error
    assert cleaned["e03"][0].is_error and cleaned["e03"][0].timestamp == dt.datetime(2024, 1, 1, 13, 0)
    assert cleaned["e04"][0].action == "ação" and cleaned["e04"][0].timestamp == dt.datetime(2024, 1, 1)
    assert "e05" not in cleaned and "e06" not in cleaned
    assert cleaned["e07"][0].user_id == " " and cleaned["e08"][0].user_id == "NULL"
    assert cleaned["e09"][0].action is None
    for name in ("e10", "e11", "e12", "e13"):
        assert cleaned[name][0].status_code is None and not cleaned[name][0].is_error
    assert cleaned["e14"][0].is_error and cleaned["e14"][0].timestamp is None
    assert cleaned[None][0].user_id == "u4"
    assert cleaned["e16"][0].action is None and cleaned["e16"][0].status_code is None
    assert cleaned["e17"][0].status_code == 201
    assert cleaned["e18"][0].is_error and cleaned["e18"][0].action == " a,b "
    header = cleaned["log_id"][0]
    assert header.user_id == "user_id" and header.timestamp is None and header.status_code is None


def test_header_binds_by_position_and_headerless_file_loses_a_line(spark, lake_root):
    zones = Zones(lake_root)
    write(lake_root, "raw/logs/swapped.csv", "log_id,timestamp,action,user_id,status_code\ns1,2024-01-01,u1,view,200\n")
    write(lake_root, "raw/logs/bare.csv", "b1,2024-01-01,u1,view,200\nb2,2024-01-01,u2,view,500\n")
    rows = {r.log_id: r for r in scan_landing(spark, zones).collect()}
    assert rows["s1"].user_id == "u1" and rows["s1"].action == "view"
    assert "b1" not in rows and rows["b2"].status_code == 500


def test_quoted_fields_with_quotes_round_trip(spark, lake_root):
    zones = Zones(lake_root)
    write(lake_root, "raw/logs/q.csv", 'log_id,timestamp,user_id,action,status_code\nq1,2024-01-01,u1,"say ""hi""",200\n')
    assert scan_landing(spark, zones).first().action == 'say "hi"'


LISTING_CASES = {
    "raw/logs/a.csv": "log_id,timestamp,user_id,action,status_code\na1,2024-01-01,u1,view,200\n",
    "raw/logs/sp ace.csv": "log_id,timestamp,user_id,action,status_code\nsp1,2024-01-01,u1,view,200\n",
    "raw/logs/br[1].csv": "log_id,timestamp,user_id,action,status_code\nbr1,2024-01-01,u1,view,200\n",
    "raw/logs/sub/n.csv": "log_id,timestamp,user_id,action,status_code\nn1,2024-01-01,u1,view,200\n",
    "raw/logs/hdr.csv": "log_id,timestamp,user_id,action,status_code\n",
    "raw/logs/zero.csv": "",
    "raw/logs/_h.csv": "log_id,timestamp,user_id,action,status_code\nh1,2024-01-01,u1,view,200\n",
    "raw/logs/.d.csv": "log_id,timestamp,user_id,action,status_code\nd1,2024-01-01,u1,view,200\n",
    "raw/logs/b.CSV": "log_id,timestamp,user_id,action,status_code\nB1,2024-01-01,u1,view,200\n",
    "raw/logs/x.txt": "log_id,timestamp,user_id,action,status_code\nx1,2024-01-01,u1,view,200\n",
}


def test_flat_scan_and_manifest_select_the_right_files(spark, lake_root):
    zones = Zones(lake_root)
    for key, text in LISTING_CASES.items():
        write(lake_root, key, text)
    ids = sorted(r.log_id for r in scan_landing(spark, zones).collect())
    assert ids == ["a1", "br1", "sp1"]
    listing = list_objects(spark, zones, zones.raw_prefix)
    manifest = sorted(r.key for r in pending_files(listing).collect())
    assert manifest == ["raw/logs/a.csv", "raw/logs/br[1].csv", "raw/logs/hdr.csv",
                        "raw/logs/sp ace.csv", "raw/logs/sub/n.csv"]
    sizes = {r.key: r.size_bytes for r in pending_files(listing).collect()}
    assert sizes["raw/logs/sp ace.csv"] == len(LISTING_CASES["raw/logs/sp ace.csv"])
    exact = sorted(r.log_id for r in scan_keys(spark, zones, manifest).collect())
    assert exact == ["a1", "br1", "n1", "sp1"]


def test_missing_landing_zone_lists_empty(spark, lake_root):
    zones = Zones(lake_root)
    assert list_objects(spark, zones, zones.raw_prefix).count() == 0


def test_empty_glob_raises(spark, lake_root):
    zones = Zones(lake_root)
    os.makedirs(os.path.join(lake_root, "raw/logs"), exist_ok=True)
    with pytest.raises(Exception, match="PATH_NOT_FOUND|Path does not exist"):
        scan_landing(spark, zones).collect()


def test_crlf_line_ends_and_a_byte_order_mark(spark, lake_root):
    zones = Zones(lake_root)
    # made-up lines for the test, written the way a Windows exporter would
    text = "\ufeff" "log_id,timestamp,user_id,action,status_code\r\nw1,2024-03-01 10:00:00,u1,VIEW,404\r\nw2,2024-03-01,u2,view,200\r\n"
    path = os.path.join(lake_root, "raw/logs/win.csv")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    rows = {r.log_id: r for r in clean(scan_landing(spark, zones)).collect()}
    assert set(rows) == {"w1", "w2"}
    assert rows["w1"].status_code == 404 and rows["w1"].is_error
    assert rows["w2"].status_code == 200 and rows["w2"].timestamp == dt.datetime(2024, 3, 1)
