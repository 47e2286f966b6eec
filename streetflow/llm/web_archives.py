"""WARC archives of web pages, and their index in the order of URL and time.

Pages are written as WARC records; a page whose content another one has already
stored becomes a revisit record without it.  Each archive read back gives one
sorted run of index entries.  The runs are split into ranges of URL keys, and in
each range a loser tree merges them, so the index lists every URL's captures in
order without a second sort.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import math
import os
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetflow.llm.store import read_table
from streetflow.session import run_dir

CRLF = "\r\n"
ARCHIVE_BYTES = 32 << 20
RANGE_ENTRIES = 20_000
# Smaller contents aren't worth a reference.
MIN_REVISIT_BYTES = 1000
ENTRY = ("url_key string, captured string, page_id long, payload_bytes long, payload_digest string, "
         "record_type string, refers_to long, archive string")


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> None:
    """Write a WARC record for every row of ``pages`` into gzipped files under ``path``.

    Of the pages with one content of at least MIN_REVISIT_BYTES, that with the
    largest id keeps it and the others refer to it, repeated rows included.
    Rows without an id keep theirs if none of the pages has one.  A null content
    is empty.  ``pages`` is read twice and must give its rows in the same order
    each time, as stored tables do.
    The id stands in for the capture time, as seconds from the year 2000.
    """
    page = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(html_col, F.lit("")).alias("payload"), F.monotonically_increasing_id().alias("row"))
    page = page.select("*", F.octet_length("payload").alias("bytes"), F.sha1(F.col("payload").cast("binary")).alias("digest"))
    # One row of each id first: the choice is then the same whenever it is made again.
    shared = (page.where(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy(F.col("digest").alias("shared"), "id")
              .agg(F.min("row").alias("row"), F.count("*").alias("n")).groupBy("shared")
              .agg(F.max("id").alias("first"), F.max_by("row", "id").alias("first_row"), F.sum("n").alias("n"))
              .where("n > 1").drop("n"))
    page = page.join(shared, F.col("digest") == F.col("shared"), "left")
    revisit = F.col("first").isNotNull() & (F.col("row") != F.col("first_row"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("bytes").cast("string"), F.lit(CRLF * 2))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    fields = [("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
              ("WARC-Record-ID", name(F.col("id"))),
              ("WARC-Date", F.date_format(F.timestamp_seconds(F.lit(946684800) + F.coalesce("id", F.lit(0))),
                                          "yyyy-MM-dd'T'HH:mm:ss'Z'")),
              ("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20")),
              ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
              ("WARC-Refers-To", F.when(revisit, name(F.col("first")))),
              ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
              ("Content-Type", F.lit("application/http; msgtype=response")),
              ("Content-Length", F.octet_length(block).cast("string"))]
    head = F.concat_ws(CRLF, F.lit("WARC/1.1"), *[F.concat(F.lit(f"{k}: "), v) for k, v in fields])
    mean = page.agg(F.avg("bytes")).first()[0] or 0
    # Two line ends close a record, so they serve as the separator of rows.
    (page.select(F.concat(head, F.lit(CRLF * 2), block).alias("value")).write
     .option("lineSep", CRLF * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", max(1, int(ARCHIVE_BYTES / (mean + 600)))).text(path))


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split(CRLF)[1:])
    return {k.lower(): v.strip() for k, _, v in pairs}


def read_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """(WARC header, HTTP header, payload) of each record."""
    while line := archive.readline():
        if not line.strip():
            continue
        lines = [line]
        while (line := archive.readline()).strip():
            lines.append(line)
        header = _fields(b"".join(lines))
        http, _, payload = archive.read(int(header["content-length"])).partition(b"\r\n\r\n")
        yield header, _fields(http), payload


def url_key(url: str) -> str:
    """The URL with its host's parts reversed, so that one site's pages sort together."""
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:
        return url.lower()
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def index_archive(path: str, content: bytes) -> list[tuple]:
    """The sorted index entries of one archive; digests of stored contents are computed anew."""
    found = []
    for header, http, payload in read_records(io.BytesIO(content)):
        revisit = header["warc-type"] == "revisit"
        found.append((url_key(header["warc-target-uri"]), header["warc-date"], _page(header["warc-record-id"]),
                      int(http["content-length"]) if revisit else len(payload),
                      header["warc-payload-digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest(),
                      header["warc-type"], _page(header.get("warc-refers-to")), os.path.basename(path)))
    return sorted(found, key=_order)


def _order(entry: tuple) -> tuple:
    return entry[0], entry[1], entry[2] if entry[2] is not None else -1


def merge_runs(runs: Iterable[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: one comparison a level for each entry."""
    sources = [iter(r) for r in runs]
    heads = [next(s, None) for s in sources]
    k = len(sources)
    before = lambda a, b: heads[b] is None or heads[a] is not None and (_order(heads[a]), a) <= (_order(heads[b]), b)
    # Node i has the children 2i and 2i + 1; leaf k + j is run j.  Inner nodes keep
    # the loser of their match and pass the winner up.
    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if before(a, b) else (b, a)
    winner = winners[1] if k > 1 else 0
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(sources[winner], None)
        node = (winner + k) // 2
        while node:
            if before(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def index_archives(spark: SparkSession, path: str, entries: int) -> DataFrame:
    """The index of all archives under ``path``, in the order of URL key and capture time.

    ``entries`` is about how many records there are; it sets the number of ranges.
    """

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                found = index_archive(archive, gzip.decompress(content))
                rows = pd.DataFrame(found, columns=[c.split()[0] for c in ENTRY.split(", ")])
                yield rows.astype({"page_id": "Int64", "refers_to": "Int64"}).assign(place=range(len(rows)))

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_archive: dict[str, list[tuple]] = {}
        for batch in batches:
            batch = batch.drop(columns="place").astype({"page_id": "Int64", "refers_to": "Int64"}).astype(object)
            for entry in batch.where(batch.notna(), None).itertuples(index=False, name=None):
                by_archive.setdefault(entry[-1], []).append(entry)
        merged = pd.DataFrame(merge_runs(by_archive.values()), columns=[c.split()[0] for c in ENTRY.split(", ")])
        yield merged.astype({"page_id": "Int64", "refers_to": "Int64"})

    archives = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
    ranges = max(1, math.ceil(entries / RANGE_ENTRIES))
    return (archives.mapInPandas(runs, ENTRY + ", place int")
            .repartitionByRange(ranges, "url_key", "captured", "page_id")
            .sortWithinPartitions("archive", "place").mapInPandas(merge, ENTRY))


def run_page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and list the captures in order."""
    pages = read_table(spark, data_dir, "pages")
    path = os.path.join(run_dir(spark, "archives"), "warc")
    write_archives(pages, path)
    return index_archives(spark, path, pages.count()).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured", "archive")
