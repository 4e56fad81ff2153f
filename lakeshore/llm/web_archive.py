"""Derivatives of web-archive responses: for each, a metadata record and a plain-text
conversion record that refer to it.

The metadata record describes the response in JSON: status, source headers, title and
links. The conversion record holds the page's text. Both keep the target address, the
date and the digest of the source payload, and carry a digest of their own block.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts of a page that are not text, tags that end a line, and all other tags.
HIDDEN = re.compile(r"<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)", re.S | re.I)
BLOCK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|header|footer|nav|title|pre|blockquote)\b[^<>]*>", re.I)
TAG = re.compile(r"</?[a-zA-Z!?][^<>]*>")
TITLE = re.compile(r"<title\b[^<>]*>([^<]*)", re.I)
LINK = re.compile(r"""<a\s[^<>]*?href\s*=\s*(?:"([^"<>]*)"|'([^'<>]*)'|([^\s"'<>]+))""", re.I)
SPACES = re.compile(r"[^\S\n]+")

RECORD = ("warc_type string, record_id string, refers_to string, target_uri string, date string, content_type string, "
          "source_digest string, block_digest string, content_length long, block string")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def plain_text(page: str) -> str:
    """The visible text of a page, a line for each block; empty lines are left out."""
    text = html.unescape(TAG.sub("", BLOCK.sub("\n", HIDDEN.sub("", page))))
    return "\n".join(line for part in text.split("\n") if (line := SPACES.sub(" ", part).strip()))


def split_response(block: str) -> tuple[str, list[tuple[str, str]], str]:
    """Status line, headers and payload of an HTTP response; a block that does not
    start with a status line is all payload."""
    if not block.startswith("HTTP/"):
        return "", [], block
    head, _, payload = block.partition("\r\n\r\n")
    status, *lines = head.split("\r\n")
    return status, [(name.strip(), value.strip()) for name, _, value in (line.partition(":") for line in lines)], payload


def _derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for source in batch.to_pylist():
            status, headers, payload = split_response(source["block"] or "")
            visible = HIDDEN.sub("", payload)
            title = TITLE.search(visible)
            description = {
                "status": status, "headers": headers, "title": html.unescape(title[1]).strip() if title else None,
                "links": [html.unescape(next(filter(None, found), "")) for found in LINK.findall(visible)]}
            if source["archive_headers"] is not None:
                description["archive_headers"] = source["archive_headers"]
            of_payload = source["source_digest"] or digest(payload.encode())
            for kind, content_type, block in (
                    ("metadata", "application/json", json.dumps(description, ensure_ascii=False)),
                    ("conversion", "text/plain", plain_text(payload))):
                data = block.encode()
                name = uuid.uuid5(uuid.NAMESPACE_URL, f"{kind} {source['record_id']}")
                rows.append((kind, f"<urn:uuid:{name}>", source["record_id"], source["target_uri"], source["date"],
                             content_type, of_payload, digest(data), len(data), block))
        names = [field.split()[0] for field in RECORD.split(", ")]
        types = [pa.int64() if name == "content_length" else pa.string() for name in names]
        columns = zip(*rows, strict=True) if rows else [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def derivatives(responses: DataFrame) -> DataFrame:
    """Two records for each row of ``responses``: ``metadata`` and ``conversion``.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` and ``block``, the HTTP
    response as text. It may have ``source_digest``, the digest of the payload's own
    bytes, and ``archive_headers``, the header lines of its archive record as text. Both
    are carried over unchanged, the headers in the metadata record. Where no digest is
    given, that of the payload in UTF-8 is taken. New record ids depend on the source's id and the kind alone, so a
    repeated run gives the same ones; repeated rows give repeated records. A null or
    empty block gives a description without status and an empty text. Nulls in other
    columns are kept. Other columns are ignored.
    """
    given = [F.col(name) if name in responses.columns else F.lit(None).cast("string").alias(name)
             for name in ("source_digest", "archive_headers")]
    return responses.select("record_id", "target_uri", "date", "block", *given).mapInArrow(_derive, RECORD)


def archive_text(records: DataFrame) -> DataFrame:
    """Each record in the archive format, as one text that ends with a line feed short
    of its closing blank lines: written as lines of text, the records form valid files."""
    def header(name: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")

    fields = {"WARC-Type": "warc_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to",
              "WARC-Target-URI": "target_uri", "WARC-Date": "date", "WARC-Source-Payload-Digest": "source_digest",
              "WARC-Block-Digest": "block_digest", "Content-Type": "content_type", "Content-Length": "content_length"}
    head = F.concat(*(header(name, F.col(column).cast("string")) for name, column in fields.items()))
    return records.select(F.concat(F.lit("WARC/1.1\r\n"), head, F.lit("\r\n"), "block", F.lit("\r\n\r")).alias("value"))


def write_archive(records: DataFrame, folder: str) -> None:
    """Write records as gzip-compressed archive files, one for each partition."""
    archive_text(records).write.option("compression", "gzip").text(folder)
