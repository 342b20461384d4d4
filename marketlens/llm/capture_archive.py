"""Web captures as WARC archives, and one index in global order merged from their sorted runs.

Every archive file is written by one task in the order of URL key and capture
time, so it is a sorted run. To build the index, each range of keys receives its
part of every run and merges the parts with a loser tree, which finds the next of
k runs with about log2(k) comparisons. The ranges follow one another, so the
whole index is in order and each URL's history stands together.

Captures with a payload that another capture also has are written as revisits,
without the payload. Spark writes and reads the files, so they can lie in any
store that Spark reaches.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read_table
from marketlens.session import work_dir, written

#: An archive holds so many records at most, and about so many bytes: a reader unpacks it whole.
RECORDS_PER_FILE, FILE_BYTES = 5000, 64 << 20
LINE = "\r\n"
FIRST_CAPTURE = 1_600_000_000


def base32_sha1(payload: Column) -> Column:
    """Upper-case base-32 SHA-1 of a binary column."""
    digest = F.sha1(payload)
    pieces = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*pieces), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: Column) -> Column:
    """Key that sorts captures by site: host labels reversed, without www, then path and query. Empty for a null URL."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:www\d*\.)?([^/?#:]*)", 1))
    path = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path), F.lit(""))


def _record_id(page_id: Column) -> Column:
    digits = F.lower(F.lpad(F.hex(page_id.cast("long")), 16, "0"))
    return F.concat(F.lit("<urn:uuid:00000000-0000-0000-"), F.substring(digits, 1, 4), F.lit("-"),
                    F.substring(digits, 5, 12), F.lit(">"))


def write_archives(captures: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write captures (page_id, url, html, captured_at) as compressed WARC files in the new folder ``path``.

    A null html counts as empty. Of captures with equal payloads of at least
    ``min_revisit_bytes``, the one with the largest page_id holds the payload and
    the others refer to it. Line breaks in a URL are written as %0A and %0D.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = captures.select("page_id", "url", "captured_at", payload.alias("payload"),
                           base32_sha1(payload.cast("binary")).alias("digest"))
    holders = written(rows.filter(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
                      .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).filter("n > 1").drop("n"), "shared-payloads")
    revisit = F.col("holder").isNotNull() & (F.col("holder") != F.col("page_id"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                    F.octet_length("payload"), F.lit(LINE + LINE), F.when(revisit, "").otherwise(F.col("payload")))
    url = F.regexp_replace(F.regexp_replace("url", "\n", "%0A"), "\r", "%0D")
    line = lambda name, value: F.coalesce(F.concat(F.lit(name + ": "), value, F.lit(LINE)), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1" + LINE), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id(F.col("page_id"))), line("WARC-Target-URI", url),
        line("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("WARC-Refers-To", F.when(revisit, _record_id(F.col("holder")))),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit(f"Content-Type: application/http; msgtype=response{LINE}Content-Length: "), F.octet_length("http"), F.lit(LINE + LINE))
    mean = captures.agg(F.avg(F.coalesce(F.octet_length("html"), F.lit(0)) + 1000)).first()[0] or 1
    most = max(1, min(RECORDS_PER_FILE, int(FILE_BYTES / mean)))
    (rows.join(holders, "digest", "left").withColumn("http", http)
     .sortWithinPartitions(url_key(F.col("url")), "captured_at", "page_id").select(F.concat(head, "http"))
     .write.option("lineSep", LINE + LINE).option("compression", "gzip").option("maxRecordsPerFile", most).text(path))


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], memoryview]]:
    """WARC headers, HTTP headers and payload of each record in a WARC file."""
    def headers(at: int) -> tuple[dict[str, str], int]:
        end = archive.index(b"\r\n\r\n", at)
        pairs = (x.split(": ", 1) for x in archive[at:end].decode().split(LINE)[1:])
        return {name: value for name, value in pairs}, end + 4

    at, view = 0, memoryview(archive)
    while at < len(archive):
        warc, block = headers(at)
        http, payload = headers(block)
        end = block + int(warc["Content-Length"])
        yield warc, http, view[payload:end]
        at = end + 4


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """The records of all archives in a folder.

    Returns run (the file), place (the record's number in it), page_id, url,
    captured_at, payload_bytes, payload_digest, record_type and refers_to; with
    ``with_payload`` also html, null for revisits. Fails on a payload that
    doesn't match its digest.
    """
    schema = ("run string, place long, page_id long, url string, captured_at string, payload_bytes long, payload_digest string, "
              "record_type string, refers_to long") + ", html string" * with_payload
    names = [c.split()[0] for c in schema.split(", ")]
    number = lambda record_id: int.from_bytes(bytes.fromhex(record_id[-18:-1].replace("-", "")), "big", signed=True)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = []
                for place, (warc, http, payload) in enumerate(parse_records(zlib.decompress(content.as_py(), 31))):
                    digest, revisit = warc["WARC-Payload-Digest"][5:], warc["WARC-Type"] == "revisit"
                    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"{run}, record {place}: the payload doesn't match its digest")
                    size = int(http["Content-Length"]) if revisit else len(payload)
                    row = (run, place, number(warc["WARC-Record-ID"]), warc.get("WARC-Target-URI"), warc.get("WARC-Date"), size,
                           digest, warc["WARC-Type"], number(warc["WARC-Refers-To"]) if revisit else None)
                    rows.append(row + ((None if revisit else bytes(payload).decode(),) if with_payload else ()))
                if not rows:
                    continue  # the only archive of an empty table
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if n in ("place", "page_id", "payload_bytes", "refers_to")
                                                           else pa.string()) for n, c in zip(names, zip(*rows))], names=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content").filter("length > 0")
    return files.mapInArrow(parse, schema).withColumn("captured_at", F.to_timestamp("captured_at"))


def merge_runs(runs: Sequence[Sequence[tuple]]) -> Iterator[tuple]:
    """All items of sorted runs in order, by a loser tree.

    Each inner node remembers the loser of the match played there. After the
    winner's run moves on, only the matches on its way to the root are replayed.
    """
    k = len(runs)
    places, heads = [0] * k, [run[0] if run else None for run in runs]
    beats = lambda a, b: heads[b] is None or (heads[a] is not None and (heads[a], a) < (heads[b], b))
    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    top = winners[1] if k > 1 else 0
    while k and heads[top] is not None:
        yield heads[top]
        places[top] += 1
        heads[top] = runs[top][places[top]] if places[top] < len(runs[top]) else None
        node = (top + k) // 2
        while node:
            if beats(losers[node], top):
                top, losers[node] = losers[node], top
            node //= 2


def merged_index(records: DataFrame) -> DataFrame:
    """Index of all records, ordered by URL key, capture time and page_id from partition to partition."""
    keyed = records.select(url_key(F.col("url")).alias("url_key"), F.coalesce("captured_at", F.timestamp_seconds(F.lit(0))).alias("at"),
                           *records.columns)
    order = ["url_key", "at", "page_id"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        runs: dict[str, list[tuple]] = {}
        for row, (run, *key) in enumerate(zip(*(table[c].to_pylist() for c in ("run", *order)))):
            runs.setdefault(run, []).append((*key, row))
        yield from table.take(pa.array([item[-1] for item in merge_runs(list(runs.values()))])).combine_chunks().to_batches()

    return (keyed.repartitionByRange(*order).sortWithinPartitions("run", "place").mapInArrow(merge, keyed.schema).drop("at"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back and return the merged index.

    The pages carry no capture time; they are stamped one second apart in the order of
    their ids, and start over after a billion seconds.
    """
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", "html", F.timestamp_seconds(F.pmod("page_id", F.lit(10 ** 9)) + FIRST_CAPTURE).alias("captured_at"))
    path = work_dir(spark, "archives")
    write_archives(pages, path)
    return merged_index(read_archives(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")
