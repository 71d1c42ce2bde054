"""Web archives (WARC): write pages as records, read records, and join them into captures.

Each page is written as three records: the request, the response (or a revisit, if another page has the same
payload) and metadata. Request and metadata name the response they belong to by WARC-Concurrent-To; reading
joins them again into one nested row per capture.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.llm.workspace import new_folder, stored

END_OF_RECORD = "\r\n\r\n"
START_OF_RECORD = "WARC/1."
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SMALLEST_REVISIT = 1000
FIELDS = {"WARC-Record-ID": "record_id", "WARC-Type": "record_type", "WARC-Target-URI": "target_uri",
          "WARC-Date": "date", "WARC-Concurrent-To": "concurrent_to", "WARC-Refers-To": "refers_to",
          "WARC-Payload-Digest": "payload_digest"}
RECORD_SCHEMA = ", ".join(f"{name} string" for name in FIELDS.values()) + ", http_header string, payload binary"


def lines(*pairs: tuple[str, Column]) -> Column:
    """Header lines of the pairs whose value is not null."""
    return F.concat(*(F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in pairs))


def record(kind: str, block: Column, *header: tuple[str, Column]) -> Column:
    return F.concat(F.lit("WARC/1.1\r\n"), lines(
        ("WARC-Type", F.lit(kind)), *header, ("Content-Length", F.octet_length(block).cast("string"))), F.lit("\r\n"), block)


def write_pages(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                html_col: str = "html", smallest_revisit: int = SMALLEST_REVISIT) -> None:
    """Write every page to gzipped archives below ``path``.

    Of pages with equal payloads of at least ``smallest_revisit`` bytes the one with the largest id is the
    response that the others revisit. A null payload is empty, a null url or id is left out of the records.
    Repeated rows are captures of their own; pages without an id only revisit.
    """
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    landed = stored(pages.select(
        F.col(id_col).alias("page_id"), F.regexp_replace(F.col(url_col), r"[\x00-\x20\x7F]", "%20").alias("url"),
        payload.alias("payload"), F.sha2(payload, 256).alias("content"), F.monotonically_increasing_id().alias("capture"),
    ), "warc-pages")
    size = F.octet_length("payload")
    newest = F.max(F.struct(F.col("page_id").isNotNull().alias("has_id"), "page_id", "capture"))["capture"]
    repeated = stored(landed.where(size >= smallest_revisit).groupBy("content").agg(
        newest.alias("original"), F.count("*").alias("copies")).where("copies > 1").drop("copies"), "warc-originals")
    run = uuid.uuid4().hex
    name = lambda kind, capture: F.concat(F.lit(f"<urn:capture:{run}:{kind}:"), capture.cast("string"), F.lit(">"))
    captures = landed.join(repeated, "content", "left").withColumns({
        "revisit": F.coalesce(F.col("original") != F.col("capture"), F.lit(False)),
        "sha1": F.concat(F.lit("sha1:"), F.sha1("payload")), "date": F.date_format(
            F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")})
    shared = (("WARC-Target-URI", F.col("url")), ("WARC-Date", F.col("date")))
    answer = name("response", F.col("capture"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), lines(
        ("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", size.cast("string"))), F.lit("\r\n"))
    of_http = lambda message: ("Content-Type", F.lit(f"application/http; msgtype={message}"))
    digest = ("WARC-Payload-Digest", F.col("sha1"))
    get = F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n"))
    records = F.array(
        record("request", get, ("WARC-Record-ID", name("request", F.col("capture"))), *shared,
               ("WARC-Concurrent-To", answer), of_http("request")),
        F.when(F.col("revisit"), record(
            "revisit", http, ("WARC-Record-ID", answer), *shared, ("WARC-Refers-To", name("response", F.col("original"))),
            ("WARC-Profile", F.lit(REVISIT_PROFILE)), digest, of_http("response"),
        )).otherwise(record("response", F.concat(http, "payload"), ("WARC-Record-ID", answer), *shared, digest,
                            of_http("response"))),
        record("metadata", lines(("page-id", F.col("page_id").cast("string"))),
               ("WARC-Record-ID", name("metadata", F.col("capture"))), *shared, ("WARC-Concurrent-To", answer),
               ("Content-Type", F.lit("application/warc-fields"))))
    captures.select(F.explode(records)).write.option("lineSep", END_OF_RECORD).option("compression", "gzip").text(path)


def parse(text: bytes) -> tuple[dict, bytes] | None:
    """Fields of the first record in ``text`` and what follows it, or None if the text ends before the record does."""
    header, _, rest = text.partition(b"\r\n\r\n")
    fields = {}
    for line in header.split(b"\r\n")[1:]:
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    length = int(fields.get("content-length", len(rest) + 1))
    if len(rest) < length:
        return None
    found = {column: fields.get(name.lower()) for name, column in FIELDS.items()}
    http, block = "", rest[:length]
    if fields.get("content-type", "").startswith("application/http"):
        head, _, block = block.partition(b"\r\n\r\n")
        http = head.decode("utf-8", "replace")
    return {**found, "http_header": http, "payload": block}, rest[length:].strip(b"\r\n")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzipped archives below ``path``, one row each.

    Each archive is read from start to end by one task. A payload may itself contain what looks like the start
    of a record: pieces are joined until they have the length that the record states.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {**dict.fromkeys([*FIELDS.values(), "http_header"], pa.string()), "payload": pa.binary()}
        schema, pending = pa.schema(list(kinds.items())), b""
        for batch in batches:
            found = []
            for value in batch.column(0):
                pending += START_OF_RECORD.encode() * bool(pending) + value.as_py()
                while pending and (parsed := parse(pending)):
                    fields, pending = parsed
                    found.append(fields)
            yield pa.RecordBatch.from_pylist(found, schema)
        if pending:
            raise ValueError("an archive ends within a record")

    text = spark.read.schema("value string").option("lineSep", START_OF_RECORD).text(path)
    return text.select(F.col("value").cast("binary")).mapInArrow(read, RECORD_SCHEMA)


def digested(records: DataFrame) -> DataFrame:
    """The records with size and SHA-1 of their payload; only metadata keeps the payload itself."""
    return records.withColumns({
        "payload_bytes": F.octet_length("payload").cast("long"), "payload_sha1": F.sha1("payload"),
        "payload": F.when(F.col("record_type") == "metadata", F.col("payload"))})


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: its response or revisit, and the requests and metadata recorded along with it.

    ``response`` is null where an archive lacks it. A capture's records are few, so groups are small.
    """
    fields = F.struct(*records.columns)
    of = lambda kind: F.collect_list(F.when(F.col("record_type") == kind, fields))
    answer = F.when(F.col("record_type").isin("response", "revisit"), fields)
    return records.where(F.col("record_type").isin("request", "response", "revisit", "metadata")).groupBy(
        F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        F.first(answer, ignorenulls=True).alias("response"), of("request").alias("requests"), of("metadata").alias("metadata"))


def page_captures(captures: DataFrame) -> DataFrame:
    """From captures of digested records, per written page: page_id, payload size and SHA-1, record type, and the page whose payload a revisit repeats."""
    answer = F.col("response")
    pages = captures.where("response IS NOT NULL").select(
        "capture_id", answer["refers_to"].alias("original"),
        F.regexp_extract(F.try_element_at("metadata", F.lit(1))["payload"].cast("string"), r"page-id: ([^\r\n]+)", 1)
        .try_cast("long").alias("page_id"),
        F.regexp_extract(answer["http_header"], r"(?i)content-length: *(\d+)", 1).try_cast("long").alias("stated_bytes"),
        answer["payload_bytes"].alias("read_bytes"), answer["payload_sha1"].alias("read_sha1"),
        F.regexp_replace(answer["payload_digest"], "^sha1:", "").alias("stated_sha1"), answer["record_type"].alias("record_type"))
    pages = stored(pages, "warc-captures")
    originals = pages.where("record_type = 'response'").select(
        F.col("capture_id").alias("original"), F.col("page_id").alias("refers_to"))
    # Only revisits have an original, so only they are joined.
    revisits = pages.where("record_type = 'revisit'").join(originals, "original", "left").select(
        "page_id", F.col("stated_bytes").alias("payload_bytes"), F.col("stated_sha1").alias("payload_digest"), "record_type", "refers_to")
    return pages.where("record_type <> 'revisit'").select(
        "page_id", F.col("read_bytes").alias("payload_bytes"), F.col("read_sha1").alias("payload_digest"), "record_type",
        F.lit(None).cast("bigint").alias("refers_to")).unionByName(revisits)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the whole pages table, read the archives back and list the captures."""
    path = new_folder(spark, "warc")
    write_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return page_captures(assemble_captures(digested(read_records(spark, path))))
