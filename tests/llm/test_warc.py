import hashlib
import base64
import gzip
import random
import tempfile

from civicledger.llm import warc


def page_table(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, digest string")


def test_round_trip_with_revisits(spark):
    rows = [(1, "http://a/ü", "same", None), (2, None, "same", None), (3, "http://b\r\nX: y", None, None),
            (4, "http://c", "", "x"), (5, "http://d", "ß" * 3000, None), (6, "http://d", "same", None),
            (6, "http://d", "same", None)]
    got = warc.read_archives(warc.write_archives(page_table(spark, rows), f"file://{tempfile.mkdtemp()}")).collect()
    assert all(r.problem is None for r in got)
    found = {(r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in got}
    digest = lambda t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode()
    name = lambda i: f"urn:page:{i}"
    assert len(got) == 7
    assert found == {
        (name(1), "revisit", name(6), 4, digest("same")), (name(2), "revisit", name(6), 4, digest("same")),
        (name(3), "revisit", name(4), 0, digest("")), (name(4), "response", None, 0, digest("")),
        (name(5), "response", None, 6000, digest("ß" * 3000)), (name(6), "response", None, 4, digest("same"))}
    assert {bytes(r.payload).decode() for r in got if r.record_type == "response"} == {"", "same", "ß" * 3000}


def test_address_longer_than_a_stretch(spark):
    rows = [(1, "data:text/plain," + "é" * 40_000, "long", None), (2, "http://a", "next", None)]
    got = warc.read_archives(warc.write_archives(page_table(spark, rows), f"file://{tempfile.mkdtemp()}")).collect()
    assert {(r.record_id, r.problem) for r in got} == {("urn:page:1", None), ("urn:page:2", None)}
    assert max(len(r.uri) for r in got) == 16 + 6 * 40_000


def test_empty_table(spark):
    files = warc.write_archives(page_table(spark, []), f"file://{tempfile.mkdtemp()}")
    assert files.count() == 0 and warc.read_archives(files).count() == 0


def plain_record(number: int) -> bytes:
    return (f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <plain:{number}>\r\n"
            f"Content-Length: 5\r\n\r\nhello\r\n\r\n").encode()


def test_salvage_goes_on_after_damage():
    """Deliberately damaged archives: every other record is read, every byte accounted for."""
    draws = random.Random(1)
    pages = [bytes(draws.choices(range(256), k=900 * (i % 4 + 1))) for i in range(12)]
    members = [warc.record_bytes(i, None, p, warc.sha1_base32(p), len(p), None) for i, p in enumerate(pages)]
    members[5:5] = [plain_record(0), plain_record(1)]
    starts = [sum(map(len, members[:i])) for i in range(len(members) + 1)]
    damage = {2: lambda m: m[:40] + b"\0\0\0" + m[43:], 6: lambda m: m.replace(b"Length: 5", b"Length: 9"),
              9: lambda m: m[:-30], 13: lambda m: m[:100]}
    data = b"".join(damage.get(i, bytes)(m) for i, m in enumerate(members))
    path = f"{tempfile.mkdtemp()}/damaged.warc.gz"
    with open(path, "wb") as out:
        out.write(b"noise" + data)
    rows = list(warc.salvage(f"file://{path}"))
    assert sum(r["length"] for r in rows) == len(data) + 5
    assert [r["offset"] for r in rows] == [sum(x["length"] for x in rows[:i]) for i in range(len(rows))]
    good = [r["record_id"] for r in rows if "record_id" in r]
    assert good == [f"urn:page:{i}" for i in (0, 1, 3, 4)] + ["plain:0"] + [f"urn:page:{i}" for i in (5, 6, 8, 9, 10)]
    assert len([r for r in rows if r.get("problem")]) == 5 and starts[1] + 5 == rows[2]["offset"]


def test_member_with_many_records(monkeypatch):
    """An archive compressed as a whole, with one deliberately damaged record."""
    monkeypatch.setattr(warc, "MEMBER_BYTES", 100)
    records = [plain_record(i) for i in range(5)]
    records[2] = records[2].replace(b"Length: 5", b"Length: 9")
    data, path = gzip.compress(b"".join(records)), f"{tempfile.mkdtemp()}/whole.warc.gz"
    with open(path, "wb") as out:
        out.write(data)
    rows = list(warc.salvage(f"file://{path}"))
    assert [r.get("record_id") for r in rows] == ["plain:0", "plain:1", None, "plain:3", "plain:4"]
    assert [r["inner_length"] for r in rows] == [len(r) for r in records]
    assert all((r["offset"], r["length"]) == (0, len(data)) for r in rows)
