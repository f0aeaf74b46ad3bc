"""Dimension lookups and reply flattening on small made-up inputs."""

from __future__ import annotations

import http.client
import time
from types import SimpleNamespace

import pytest
from tidemark.operators.service import http_fetcher
from tidemark.plans.dimension import current_names, name_events
from tidemark.streaming.lookup import read_jdbc


def test_lookup_picks_latest_version_and_keeps_rows(spark):
    dim = spark.createDataFrame([
        ("pv", "view", 1), ("buy", "order", 1), ("buy", "purchase", 2), ("cart", None, 1), ("cart", "basket", 0),
        ("PV", "view (legacy)", 1), ("cart ", "add to cart", 1)], "action string, action_name string, version int")
    names = {r.action: (r.action_name, r.version) for r in current_names(dim).collect()}
    assert names == {"pv": ("view", 1), "buy": ("purchase", 2), "cart": (None, 1), "PV": ("view (legacy)", 1),
                     "cart ": ("add to cart", 1)}
    events = spark.createDataFrame([(i, a) for i, a in enumerate(["pv", "PV", "buy", "cart", "fav", "", "pv"])],
                                   "log_offset long, action string")
    named = name_events(events, current_names(dim))
    assert named.columns == ["log_offset", "action", "action_name"]
    got = {r.log_offset: r.action_name for r in named.collect()}
    assert got == {0: "view", 1: "view (legacy)", 2: "purchase", 3: None, 4: "", 5: "", 6: "view"}


# Made-up service replies, one per failure kind.
REPLIES = [
    (1, 200, '{"status":0,"result":{"title":"A","location":{"lng":116.5,"lat":39.9}}}'),
    (2, 200, '{"result":{"title":"B","location":{"lng":"116.25","lat":"-39.5"}}}'),
    (3, 200, '{"result":{"location":{"lng":null}}}'),
    (4, 404, '{"result":{"title":"C","location":{"lng":1,"lat":2}}}'),
    (5, None, None),
    (6, 200, '<html>busy</html>'),
    (7, 200, '{"status":347,"message":"no match"}'),
    (8, 200, '{"result":{"title":"D","location":"116,39"}}'),
    (9, 200, '{"result":{"title":"E","location":{"lng":"east","lat":2}}}'),
    (10, 200, '{"result":{"title":"F","location":{"lng":1'),
    (11, 200, '{"result":{"title":"\\u5317","location":{"lng":1,"lat":2}}}'),
]


def test_fetcher_keeps_its_connection_and_one_deadline(monkeypatch):
    opened, asked = [], []

    class Connection:
        """A made-up server: closes the connection after two requests; the path /slow trickles for ever."""

        sock = None

        def __init__(self, place):
            self.left = 2
            opened.append(place)

        def request(self, method, target):
            if not self.left:
                raise http.client.RemoteDisconnected("closed")
            self.left -= 1
            self.target = target
            asked.append(target)

        def getresponse(self):
            parts = iter([b"o", b"k", b""])

            def read1(size):
                if "slow" in self.target:
                    time.sleep(0.02)
                    return b"."
                return next(parts)

            return SimpleNamespace(status=200, read1=read1)

        def close(self):
            self.left = 0

    monkeypatch.setattr(http.client, "HTTPConnection", Connection)
    fetch = http_fetcher("http://service.example:81/find?q={query}&n=1")()
    assert [fetch(q, 1.0) for q in ("a b", "&", "", None, "c")] == [(200, "ok")] * 5
    assert asked == ["/find?q=a%20b&n=1", "/find?q=%26&n=1", "/find?q=&n=1", "/find?q=&n=1", "/find?q=c&n=1"]
    assert opened == ["service.example:81"] * 3
    start = time.monotonic()
    with pytest.raises(TimeoutError):
        fetch("slow", 0.2)
    assert time.monotonic() - start < 1
    assert fetch("d", 1.0) == (200, "ok") and len(opened) == 4


@pytest.mark.parametrize("low, high, want", [(1, 100, (1, 101, 4)), (5, 6, (5, 7, 2)), (7, 7, (7, 8, 1)), (-3, 2**63 - 1, (-3, 2**63 - 1, 4))])
def test_database_table_is_shared_among_readers(low, high, want):
    calls = []

    def jdbc(url, table, **options):
        calls.append((table, options))
        return SimpleNamespace(first=lambda: (low, high))

    read_jdbc(SimpleNamespace(read=SimpleNamespace(jdbc=jdbc)), "jdbc:made:up", "customer", {}, "c_custkey", readers=4)
    assert calls[0][0] == "(SELECT MIN(c_custkey) AS lowest, MAX(c_custkey) AS highest FROM customer) bounds"
    table, options = calls[1]
    assert (table, options["column"]) == ("customer", "c_custkey")
    assert (options["lowerBound"], options["upperBound"], options["numPartitions"]) == want
