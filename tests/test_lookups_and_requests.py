import time

from pyspark.sql import functions as F

from gleaner.operators.keys import salted_lookup
from gleaner.sources.live import LiveTransport


def test_rows_that_do_not_ask_are_spread_over_the_shuffle(spark):
    rows = spark.range(2000).select(F.lit(None).cast("string").alias("url"), "id").union(spark.sql("SELECT 'a', 5000L UNION ALL SELECT 'b', 5001L"))
    table = spark.createDataFrame([("a", 1), ("-7", 2)], "url string, status int")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = salted_lookup(rows, table, ["url"], F.col("id") != 5001)
        assert joined.columns == ["url", "id", "status"]
        found = joined.withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r.id for r in found if r.status] == [5000] and len(found) == 2002
    sizes = [sum(r.part == p for r in found) for p in {r.part for r in found}]
    assert len(sizes) == 8 and max(sizes) < 600


def service():
    """A made-up file service: /n redirects n times before it answers."""

    def send(url, params, headers, timeout):
        left = int(url.rsplit("/", 1)[1])
        return (302, {"Location": f"/{left - 1}"}, b"") if left else (200, {}, b"done")

    return send


def test_redirects_malformed_urls_and_pauses(spark):
    urls = ["http://h.example/30", "http://h.example/31", "http://[x/f", *(f"http://h.example/{i}" for i in range(10))]
    requests = spark.createDataFrame([(u, "http://h.example") for u in urls], "download_url string, base_url string")
    live = LiveTransport(requester_factory=service, pause_seconds=5)
    began = time.time()
    found = {r.download_url: (r.http_status, r.responded) for r in live.files(requests).collect()}
    assert time.time() - began < 30  # thirteen files of one host, without the pause between search pages
    assert found[urls[0]] == (200, True) and found[urls[1]] == found[urls[2]] == (None, False)
