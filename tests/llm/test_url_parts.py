"""Host and path of made-up odd URLs."""

from __future__ import annotations

from starmart.llm.urls import host_and_path


def test_host_and_path_of_odd_urls(spark):
    want = {
        "http://A.com/x\0y/z?q": ("a.com", "/x\0y/z"),
        "a://b://c/d": ("b:", "//c/d"),
        "x://": ("", ""),
        "no scheme/": ("", ""),
        "s://Host#f/g": ("host", ""),
        None: ("", ""),
    }
    urls = spark.createDataFrame([(u,) for u in want], "url string")
    assert {r[0]: tuple(r)[1:] for r in urls.select("url", *host_and_path(urls["url"])).collect()} == want
