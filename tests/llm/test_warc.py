"""Archives of pages whose ids repeat or are missing; all pages are made up here."""

from landfall.llm import warc


def test_repeated_ids_keep_their_own_payloads(spark, scratch):
    long, other = "long " * 300, "other " * 300
    # The last column carries a name that the operator uses itself.
    rows = [(1, long, "r"), (1, other, "r"), (1, other, "r"), (2, long, "r"), (None, long, "r"), (None, "x", "r"), (3, "", "r")]
    pages = spark.createDataFrame([(i, "http://a/", h, r) for i, h, r in rows],
                                  "page_id long, url string, html string, revisit string")
    warc.write_archives(pages, f"{scratch}/out", segment_bytes=200)
    got = warc.read_archives(spark, f"{scratch}/out").collect()
    assert all(r.intact for r in got)
    assert sorted((r.page_id or "", r.record_type, r.refers_to or "", r.payload_bytes) for r in got) == sorted([
        ("1", "revisit", "2", len(long)), ("1", "response", "", len(other)), ("1", "response", "", len(other)),
        ("2", "response", "", len(long)), ("", "response", "", len(long)), ("", "response", "", 1), ("3", "response", "", 0)])


def test_an_empty_table_gives_an_empty_archive(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/out")
    assert warc.read_archives(spark, f"{scratch}/out").count() == 0
