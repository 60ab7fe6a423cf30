"""URL judgements and WARC files on small tables that the tests make up."""

from __future__ import annotations

import gzip
import hashlib
import io
import os

from pyspark.sql import functions as F

from crashlens.llm import url_templates, warc

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("shop.org/item/a", "block")]


def test_url_rules_and_parts(spark):
    urls = {1: ("http://A.Example.COM/en/1?x#y", "a.example.com", "/en/1", "example.com/en/", "block"),
            2: ("https://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
            3: ("x://example.com?/en/", "example.com", "", None, "allow"),
            4: ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
            5: ("no scheme", "", "", None, "allow"), 6: (None, "", "", None, "allow"),
            7: ("http://É.com/a\nb?c", "É.com", "/a\nb", "com/", "allow"), 8: ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow")}
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in urls.items()] + [(1, urls[1][0], "x")], "page_id long, url string, host string")
    found = url_templates.judge_urls(pages, RULES).collect()
    assert len(found) == 9
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == {i: u[1:] for i, u in urls.items()}


def test_unlabelled_urls_follow_their_template(spark):
    """Items a0 to a59 are blocked by a rule; other items of the same template follow, other templates do not."""
    urls = [f"http://shop.org/item/a{i}" for i in range(60)] + ["http://shop.org/item/b1", "http://shop.org/item/b2"]
    urls += [f"http://shop.org/help/{i}" for i in range(30)] + ["http://else.org/item/b1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_templates.judge_urls(pages, RULES).collect()}
    assert {r.template for i, r in found.items() if i < 62} == {"/item/*/"}
    assert sorted(i for i, r in found.items() if r.rule is None and r.verdict == "block") == [60, 61]


def test_clean_sections_stay_whatever_the_size_of_their_host(spark):
    """Two of 25 equal sections are blocked by rule; the others are not, nor are small ones beside many blocked ones."""
    rules = [("net/es/", "block"), ("net/fr/", "block"), *((f"small.net/s{i}/", "block") for i in range(10, 30))]
    sections = ["es", "fr", *(f"part{i}" for i in range(23))]
    urls = [f"http://host{pages}.net/{s}/{i}" for pages in (1, 3, 40) for s in sections for i in range(pages)]
    urls += [f"http://small.net/s{i}/{j}" for i in range(10, 99) for j in range(2)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_templates.judge_urls(pages, rules).collect()
    assert [r for r in found if (r.verdict == "block") != (r.rule is not None)] == []


def test_repeated_pages_follow_their_template(spark):
    """A page that was fetched several times is still one URL of its template."""
    urls = [f"http://shop.org/item/a{i}" for i in range(60)] + ["http://shop.org/item/b1"] * 5
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert {r.verdict for r in url_templates.judge_urls(pages, RULES).collect()} == {"block"}


def test_rules_for_deep_paths_do_not_reach_their_siblings(spark):
    urls = [f"http://a.org/a/b/c/d/{s}/{i}" for s in ("ads", "news") for i in range(20)] + ["http://a.org/1/2/3/4/5/6/7/8/9/10/11/12"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_templates.judge_urls(pages, [("a.org/a/b/c/d/ads/", "block")]).collect()
    assert sorted(r.page_id for r in found if r.verdict == "block") == list(range(20)) and len(found) == 41


def test_empty_pages(spark):
    assert url_templates.judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0


def test_warc_round_trip_in_small_ranges(spark, tmp_path):
    body = "<p>made up</p>" * 20
    pages = [(i, f"http://a/{i} x\r\n", f"{i}{body}" * (i % 7)) for i in range(200)]
    pages += [(200, None, None), (201, "http://b", body), (202, "http://b", body), (203, "http://b", "short"), (204, "http://b", "short"),
              (205, "http://c", "\x1f\x8b\x08" * 3000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, payload string").withColumn("payload", F.col("payload").cast("binary"))
    files = warc.write_warc(warc.mark_revisits(frame).repartition(3), str(tmp_path / "warc"))
    for split in (50, 1000, 1 << 20):
        found = {r.record_id: r for r in warc.read_warc(files, split).collect()}
        assert len(found) == len(pages) == warc.read_warc(files, split).count()
        for i, _, payload in pages:
            r = found[f"<urn:page:{i}>"]
            assert r.record_type == ("revisit" if i == 202 else "response")
            assert bytes(r.payload) == (b"" if i == 202 else (payload or "").encode())
        assert found["<urn:page:202>"].refers_to == "<urn:page:201>"
    for name in os.listdir(tmp_path / "warc"):  # any gzip reader can read them
        if name.endswith(".gz"):
            assert gzip.decompress((tmp_path / "warc" / name).read_bytes()).startswith(b"WARC/1.1\r\n")


def test_reader_goes_on_after_a_damaged_record():
    records = [warc.warc_record(i, None, os.urandom(3000), None, "2024-01-01T00:00:00Z") for i in range(5)]
    records[2] = records[2][:1500] + bytes(500) + records[2][2000:]  # damaged on purpose
    data = b"".join(records)
    found = [r["record_id"] for r in warc.records_between(io.BufferedReader(io.BytesIO(data)), 0, len(data))]
    assert found == [f"<urn:page:{i}>" for i in (0, 1, 3, 4)]


def test_records_of_other_writers():
    """Made-up records: lower-case names, no space after the colon, a value over two lines, and one that is not HTTP."""
    heads = ["warc-type: response\r\nwarc-record-id: <a>\r\ncontent-type: application/http\r\ncontent-length: 23",
             "WARC-Type:response\r\nWARC-Record-ID:<b>\r\nContent-Type:application/http\r\nWARC-Target-URI: http://x/\r\n\ty\r\nContent-Length:23",
             "WARC-Type: warcinfo\r\nWARC-Record-ID: <c>\r\nContent-Type: application/warc-fields\r\nContent-Length: 23"]
    block = b"HTTP/1.1 200 \r\n\r\nabcde"[:23].ljust(23, b"!")
    data = b"".join(gzip.compress(f"WARC/1.0\r\n{h}\r\n\r\n".encode() + block + b"\r\n\r\n") for h in heads)
    found = list(warc.records_between(io.BufferedReader(io.BytesIO(data)), 0, len(data)))
    body = block.partition(b"\r\n\r\n")[2]
    assert [(r["record_id"], r["record_type"], r["payload"]) for r in found] == [
        ("<a>", "response", body), ("<b>", "response", body), ("<c>", "warcinfo", block)]
    assert found[1]["target_uri"] == "http://x/ y"


def test_warc_query(spark, odd):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    found = warc.run_warc_round_trip(spark, odd).collect()
    assert len(found) == spark.read.parquet(f"{odd}/pages.parquet").count()
    for r in found:
        data = (pages[r.page_id] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
