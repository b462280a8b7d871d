"""Web archives read back whole, secrets told from look-alikes, and the stages of the pipeline."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from partsyard.llm import secret_scan, web_archive

from tests.llm.conftest import prose


def test_archives_give_back_every_page(spark, tmp_path):
    pages = [(1, "http://a.test/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b.test/ x", None), (4, "u", ""), (5, "u", "\r\n\r\n" * 9), (None, "u", "alone")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    manifest = web_archive.write_archives(web_archive.with_revisits(df), f"file://{tmp_path}")
    got = {r["page_id"]: r for r in web_archive.read_archives(manifest).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        row = got[page_id]
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row["record_type"] == "revisit" or row["payload"] == payload
    assert {i: r["refers_to"] for i, r in got.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None, None: None}
    none = web_archive.write_archives(web_archive.with_revisits(df.limit(0)), f"file://{tmp_path}/none")
    assert web_archive.read_archives(none).count() == 0


def test_equal_pages_spread_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        pages = spark.range(200).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.lit("<p>same</p>").alias("html"))
        rows = web_archive.with_revisits(pages).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len({r["task"] for r in rows}) > 1 and len(rows) == 200
    assert {r["refers_to"] for r in rows if r["page_id"] < 199} == {199}


def test_archives_of_other_writers(spark, tmp_path):
    # records as crawlers write them, made up for the test
    def record(kind, number, block, *more):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{number}>", *more, f"content-length:{len(block)}"]
        return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    http, target = "Content-Type: application/http; msgtype=response", "WARC-Target-URI: http://a.test/"
    page = b"<p>page</p>\r\n\r\nmore"
    digest = "WARC-Payload-Digest: sha256:" + hashlib.sha256(page).hexdigest()
    records = [
        record("warcinfo", 1, b"software: a crawler\r\n", "Content-Type: application/warc-fields"),
        record("request", 2, b"GET / HTTP/1.1\r\nHost: a.test\r\n\r\n", "Content-Type: application/http; msgtype=request", target),
        record("response", 3, b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + page, http, target, digest),
        record("revisit", 4, b"HTTP/1.1 200 OK\r\n\r\n", http, target, "WARC-Refers-To: <urn:uuid:3>"),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(records))
    manifest = spark.createDataFrame([(f"file://{tmp_path}/crawl.warc.gz",)], "path string")
    rows = web_archive.read_archives(manifest).collect()
    assert [(r["record_type"], r["page_id"], r["record_id"]) for r in rows] == [
        (kind, None, f"<urn:uuid:{i}>") for i, kind in enumerate(("warcinfo", "request", "response", "revisit"), 1)
    ]
    assert bytes(rows[2]["payload"]) == page and rows[2]["payload_bytes"] == len(page) and rows[2]["url"] == "http://a.test/"
    assert rows[3]["payload"] is None and rows[3]["payload_digest"] is None and rows[3]["refers_to_record"] == "<urn:uuid:3>"


def test_broken_archives_are_reported():
    # deliberately damaged records, made up for the test
    record = web_archive._record(1, "u", b"payload", hashlib.sha1(b"payload").hexdigest(), None, "1970-01-01T00:00:00Z")
    assert len(list(web_archive.archive_records(io.BytesIO(record * 3)))) == 3
    with pytest.raises(ValueError, match="ends within"):
        list(web_archive.archive_records(io.BytesIO(record[:-9])))
    changed = gzip.compress(gzip.decompress(record).replace(b"payload", b"payl0ad"))
    with pytest.raises(ValueError, match="digest"):
        [web_archive._row(*r) for r in web_archive.archive_records(io.BytesIO(changed))]


def _with_secrets(spark, n: int, seed: int):
    """Texts with made-up keys, and with long words, paths and numbers that are none."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "".join(rng.choice("0123456789abcdefXYZ") for _ in range(32))
        odd = [f'api_key = "{key}"', f"see http://host.test/files/{key}/page", "unbelievablylongword" + "s" * (i % 5), str(10**17 + i)][i % 4]
        rows.append((i, f"{prose(seed + i, 12)} {odd} {prose(seed - i, 5)}", i % 4 == 0, key))
    return spark.createDataFrame(rows, "doc_id long, text string, secret boolean, key string")


def test_secrets_are_told_from_look_alikes(spark):
    trained = secret_scan.scan(_with_secrets(spark, 200, 1000))
    labels = trained.withColumn("label", F.when(F.col("before").contains("api_key"), 1.0).otherwise(0.0))
    fresh = _with_secrets(spark, 100, 5000)
    found = secret_scan.scan(fresh, labels.drop("probability", "is_secret"))
    right = found.join(fresh, F.col("id") == F.col("doc_id")).where(F.col("is_secret") == F.col("secret")).count()
    assert right >= 0.95 * found.count() and found.count() == 100
    clean = secret_scan.redacted(fresh, found)
    assert clean.columns == fresh.columns and clean.count() == 100
    assert clean.where("secret and contains(text, key)").count() == 0
    assert clean.exceptAll(fresh).count() == found.where("is_secret").count()


def test_names_in_front_of_secrets_are_seen(spark):
    # made-up keys, each assigned to a name in another way
    key = "9fK2xQ7/vB4m/T8zL1nW"
    texts = [f'AWS_SECRET_ACCESS_KEY = "{key}"', f"API_TOKEN={key}==", f"see https://host.test/a?id=7&access_token={key} there", f"path/to/x=my_password={key}"]
    found = secret_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    keys = found.where(F.col("value").startswith(key))
    assert {r["id"]: (r["label"], r["credential_words"] > 0) for r in keys.collect()} == dict.fromkeys(range(4), (1.0, True))
    many = " ".join(f"{i:016d}" for i in range(200))
    one = secret_scan.candidates(secret_scan.keyed_texts(spark.createDataFrame([(1, many)], "doc_id long, text string")))
    assert all(r["before"] == many[: 17 * r["nth"]][-60:] for r in one.collect()) and one.count() == 200


def test_short_and_quoted_secrets_are_found(spark):
    # made-up passwords
    texts = {
        'password = "Winter2024!" here': "Winter2024!", "pwd=a#1, next": "a#1", "{'db_passwd': 'two w0rds, one'}": "two w0rds, one",
        "http://host.test/?token=ab-12&page=3": "ab-12", "Authorization: Bearer q1.w2": "q1.w2", 'os.environ["API_KEY"] = "é7"': "é7",
        "MY_LONG_SERVICE_PASSWORD=s3cr&t": "s3cr&t", "author: Someone4": None, "nothing = 'a1!'": None, 'password = ""': None, "pwd: 7": "7",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.scan(docs)
    rows = {r["id"]: r for r in found.where("length < 16").collect()}
    assert {i: rows[i]["value"] if i in rows else None for i in range(len(texts))} == dict(enumerate(texts.values()))
    clear = [i for i, v in enumerate(texts.values()) if v and v != "7"]
    assert all(rows[i]["label"] == 1 for i in clear)
    left = {r["doc_id"]: r["text"] for r in secret_scan.redacted(docs, found.withColumn("is_secret", F.col("label") == 1)).collect()}
    assert left[0] == 'password = "<SECRET>" here' and left[3] == "http://host.test/?token=<SECRET>&page=3"


def test_copies_do_not_make_a_key_a_word(spark):
    # a made-up key of letters only, in many copies of one text
    docs = spark.range(30).select(F.col("id").alias("doc_id"), F.lit('token = "qwhzkvbnmtrplkjhgw"').alias("text"))
    assert secret_scan.scan(docs).where("label = 1 and dictionary = 0 and is_secret").count() == 30


def test_words_that_occur_once_count_for_transitions(spark):
    found = secret_scan.scan(spark.createDataFrame([(1, "some different words, unbelievablylongword")], "doc_id long, text string"))
    assert found.first()["transition"] > -4


def test_scan_of_odd_tables(odd_documents, no_documents):
    found = secret_scan.scan(odd_documents)
    assert found.where("is_secret").count() == 0
    assert secret_scan.redacted(odd_documents, found).exceptAll(odd_documents).count() == 0
    assert secret_scan.scan(no_documents).count() == 0


@pytest.mark.parametrize("source", ["odd_documents", "no_documents"])
def test_pipeline_stages(spark, request, source):
    docs = request.getfixturevalue(source)
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before = docs.count()
        docs = corpus_pipeline.materialize(stage(spark, docs, ""), "stage")
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
        assert (docs.count() > 0) == (before > 0)
