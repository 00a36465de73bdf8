"""The mix with columns that are named like its own working columns, and the archives' time stamps."""

from __future__ import annotations

import datetime as dt
import gzip
import glob
import re

from loanlens.llm import source_mixing, web_archives


def test_mix_keeps_columns_of_any_name(spark):
    names = ["part", "whole", "seed", "of", "row", "copy", "size", "target"]
    rows = [(k, "a b c " * (k % 5), "xyz"[k % 3], *(f"{n}{k}" for n in names)) for k in range(60)]
    schema = "doc_id long, text string, source string, " + ", ".join(f"`{n}` string" for n in names)
    docs = spark.createDataFrame(rows, schema)
    mixed = source_mixing.mix_sources(docs).collect()
    plain = source_mixing.mix_sources(docs.select("doc_id", "text", "source")).collect()
    assert sorted((r.doc_id, r.copy) for r in mixed) == sorted((r.doc_id, r.copy) for r in plain)
    assert all(r[n] == f"{n}{r.doc_id}" for r in mixed for n in names if n != "copy")


def test_archive_dates_are_in_utc(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        pages = spark.createDataFrame([(1, "http://example.org", "x")], "page_id long, url string, html string")
        web_archives.write_archives(pages, str(tmp_path / "archives"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    text = "".join(gzip.open(f, "rt").read() for f in glob.glob(f"{tmp_path}/archives/*.gz"))
    written = dt.datetime.fromisoformat(re.search(r"WARC-Date: (\S+)Z", text)[1]).replace(tzinfo=dt.timezone.utc)
    assert abs(dt.datetime.now(dt.timezone.utc) - written) < dt.timedelta(minutes=10)
