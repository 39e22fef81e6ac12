"""Long pages that share a page_id, or have none; all pages are made up."""

from ledgerlens.llm.warc import read_archives, write_archives


def test_long_pages_without_an_id_of_their_own(spark, tmp_path):
    rows = [(i, f"http://made.up/{n}", c * size) for i in (None, 7) for n, (c, size) in
            enumerate([("a", 5000), ("b", 5000), ("c", 9000), ("c", 9000), ("d", 10)])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archives(pages, f"{tmp_path}/warc", least_revisit_bytes=100_000, segment_bytes=1000)
    got = read_archives(spark, f"{tmp_path}/warc").collect()
    assert sorted((str(r.page_id), r.url, r.payload.decode()) for r in got) == sorted((str(i), u, h) for i, u, h in rows)
