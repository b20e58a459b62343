"""Writing web pages as WARC archives, and indexing archives of any size.

A record's length stands only in its header, so a task that reads the middle of
an archive cannot tell a record from a payload that looks like one. Every place
with the format's magic line is therefore a candidate that names its successor's
offset. Where a candidate's successor is simply the next candidate, nothing is
left to decide; the others are followed from the file's start by pointer
jumping, and candidates that this chain skips are payload.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.session import checkpoint_dir, output_dir
from sparkmine.sources.tables import read_table

MAGIC = "WARC/1.0\r\n"
BLANK = "\r\n\r\n"
BROADCAST_ROWS = 1_000_000


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32, as archives write it: 5 bytes give 8 digits."""
    hexadecimal = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(hexadecimal, 10 * k + 1, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a record per page (page_id, url, html) into archives under ``path``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    smallest page_id is a response and the others are revisits that refer to it
    and carry no payload. A null html is an empty payload. Rows that share the
    smallest id are all responses, and so are pages without any id to refer to.
    """
    spark = pages.sparkSession
    checkpoint_dir(spark)
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), base32_sha1(html).alias("digest"))
    long = pages.where(F.octet_length("html") >= least_bytes).select("page_id", "digest")
    first = long.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = long.join(first, "digest").where("not (page_id <=> first)").distinct().checkpoint()
    if revisits.count() <= BROADCAST_ROWS:
        revisits = F.broadcast(revisits)
    revisits = revisits.withColumnsRenamed({"page_id": "id", "digest": "of"})
    pages = pages.join(revisits, F.col("page_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("of")), "left")

    again = F.col("first").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html"), F.lit(BLANK))
    block = F.concat(http, F.when(again, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit(MAGIC + "WARC-Type: "),
        F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: "),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", r"\s", "%20")), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">")), F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block),
        F.lit(BLANK),
        block,
    )
    pages.select(record.alias("value")).write.option("lineSep", BLANK).text(path)


def _header(name: str, text: str = "header") -> Column:
    found = F.regexp_extract(text, rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def _candidates(spark: SparkSession, path: str) -> DataFrame:
    """A row for every magic line: file, start, next candidate's start, header, and what follows the header."""
    parts = (
        spark.read.option("lineSep", MAGIC)
        .text(path)
        .select(
            "value",
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
        )
        .withColumn("header", F.substring_index("value", BLANK, 1))
        .withColumn("body", F.expr("substring(cast(value as binary), octet_length(header) + 5)"))
        .withColumn("length", _header("Content-Length").cast("long"))
        .withColumn("block", F.expr("substring(body, 1, cast(length as int))"))
    )
    small = parts.select(
        "file", "split", "place", F.octet_length("value").alias("size"), "header", "length",
        F.xxhash64("value").alias("text"), *_payload(F.col("block")),
    )
    before = F.coalesce(F.sum(F.col("size") + len(MAGIC)).over(Window.partitionBy("file").orderBy("split", "place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        small.withColumn("start", before - len(MAGIC))
        .where("start >= 0")
        .withColumn("next", F.col("start") + len(MAGIC) + F.col("size"))
        .withColumn("successor", F.col("start") + len(MAGIC) + F.octet_length("header") + F.col("length") + 2 * len(BLANK))
        .drop("split", "place")
    )


def _payload(block: Column) -> list[Column]:
    """Size and digest of what follows the HTTP header, and the size that this header names."""
    http = F.substring_index(F.decode(F.substring(block, 1, 65536), "ISO-8859-1"), BLANK, 1)
    payload = F.substr(block, F.length(http) + len(BLANK) + 1)
    return [
        F.octet_length(payload).alias("payload_bytes"),
        base32_sha1(payload).alias("payload_digest"),
        F.regexp_extract(http, r"(?i)\r\nContent-Length:[ \t]*(\d+)", 1).try_cast("long").alias("named_bytes"),
    ]


def _skipped(candidates: DataFrame) -> DataFrame:
    """Candidates at which the chain from a file's start leaps over others: file, start, successor.

    Only candidates whose successor is not the next one are nodes of the chain
    here. Each points to the next such node at or after its successor; doubling
    these pointers reaches all nodes in as many rounds as their count has digits
    in base 2. A node without a true successor ends its file.
    """
    leaps = candidates.where("not (successor <=> next)").select("file", "start", "successor")
    real = candidates.select("file", F.col("start").alias("successor"), F.lit(True).alias("real"))
    ends = candidates.groupBy("file").agg(F.max("next").alias("successor")).withColumn("real", F.lit(True))
    leaps = leaps.join(real.unionByName(ends), ["file", "successor"], "left")
    leaps = leaps.select("file", "start", F.when(F.col("real") & (F.col("successor") > F.col("start")), F.col("successor")).alias("successor")).checkpoint()
    if leaps.isEmpty():
        return leaps
    after = Window.partitionBy("file").orderBy("at", F.desc("asks")).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    asked = (
        leaps.select("file", F.col("start").alias("node"), F.col("successor").alias("at"), F.lit(True).alias("asks"))
        .unionByName(candidates.where("start = 0").select("file", F.lit(-1).alias("node"), F.lit(0).alias("at"), F.lit(True).alias("asks")))
        .unionByName(leaps.select("file", F.lit(None).cast("long").alias("node"), F.col("start").alias("at"), F.lit(False).alias("asks")))
        .withColumn("to", F.min(F.when(~F.col("asks"), F.col("at"))).over(after))
        .where("asks and at is not null and to is not null")
        .select("file", "node", "to")
        .checkpoint()
    )
    reached, jump = asked.where("node = -1").select("file", F.col("to").alias("node")), asked.where("node >= 0")
    count = reached.count()
    while True:
        reached = reached.unionByName(reached.join(jump, ["file", "node"]).select("file", F.col("to").alias("node"))).distinct().checkpoint()
        if (now := reached.count()) == count:
            return leaps.join(reached.withColumnRenamed("node", "start"), ["file", "start"])
        count = now
        further = jump.select("file", F.col("node").alias("to"), F.col("to").alias("further"))
        jump = jump.join(further, ["file", "to"]).select("file", "node", F.col("further").alias("to")).checkpoint()


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the uncompressed archives under ``path``.

    Columns: file, start, record_type, record_id, target, refers_to,
    payload_bytes, payload_digest. Size and digest are those of the payload as
    read; a revisit carries none, so its row has what its headers name. Magic
    lines inside payloads are no records. A file that does not start with a
    record has none, and a record that is cut short is the last of its file.
    """
    checkpoint_dir(spark)
    candidates = _candidates(spark, path).checkpoint()
    leaps = _skipped(candidates)
    order = Window.partitionBy("file").orderBy("start")
    past = F.max(F.when(F.col("leap"), F.coalesce("successor", F.lit(2**62)))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = candidates.join(leaps.select("file", "start", F.lit(True).alias("leap")), ["file", "start"], "left")
    marked = marked.withColumn("real", F.coalesce(F.col("start") >= past, F.lit(True))).withColumn(
        "record", F.max(F.when(F.col("real"), F.col("start"))).over(order)
    )
    whole = marked.where("real and leap is null and start is not null")
    broken = _rejoin(spark, path, marked) if not leaps.isEmpty() else None
    found = whole if broken is None else whole.unionByName(broken, allowMissingColumns=True)
    revisit = _header("WARC-Type") == "revisit"
    return found.select(
        "file",
        "start",
        _header("WARC-Type").alias("record_type"),
        _header("WARC-Record-ID").alias("record_id"),
        _header("WARC-Target-URI").alias("target"),
        _header("WARC-Refers-To").alias("refers_to"),
        F.when(revisit, F.col("named_bytes")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.regexp_replace(_header("WARC-Payload-Digest"), "^sha1:", "")).otherwise(F.col("payload_digest")).alias("payload_digest"),
    )


def _rejoin(spark: SparkSession, path: str, marked: DataFrame) -> DataFrame:
    """Records whose payload holds magic lines, put together again from their parts."""
    split = marked.where("leap").select("file", F.col("start").alias("record"))
    parts = marked.join(split, ["file", "record"]).select("file", "record", "start", "text")
    texts = spark.read.option("lineSep", MAGIC).text(path).select("value", F.xxhash64("value").alias("text"))
    texts = texts.join(parts.select("text").distinct(), "text").dropDuplicates(["text"])
    whole = (
        parts.join(texts, "text")
        .groupBy("file", "record")
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("start", "value"))), lambda x: x.value), MAGIC).alias("value"))
        .withColumn("header", F.substring_index("value", BLANK, 1))
        .withColumn("length", _header("Content-Length").cast("int"))
        .withColumn("block", F.expr("substring(cast(value as binary), octet_length(header) + 5, length)"))
    )
    return whole.select("file", F.col("record").alias("start"), "header", *_payload(F.col("block")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and list what they hold for each page.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to.
    """
    path = output_dir(spark, f"archives-{uuid.uuid4().hex}")
    write_archives(read_table(spark, data_dir, "pages"), path)
    page = lambda name: F.regexp_extract(name, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return index_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
