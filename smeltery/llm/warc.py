"""Write web pages as WARC 1.1 records, deduplicating large payloads, and list the pages in an archive."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.tasks import to_utf8
from smeltery.llm.warc_records import LINE_END, RECORD_END
from smeltery.runtime import materialize

# Below this size a revisit record would save little or nothing.
DEFAULT_REVISIT_BYTES = 1000

# The standard WARC profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_NO_URL = "about:blank"


def _format_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header, including its terminating blank line. Null fields are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(
        F.concat_ws(LINE_END, F.lit(start_line), *lines), F.lit(RECORD_END)
    ).cast("binary")


def _record_id(page: Column) -> Column:
    """Derive a deterministic UUID from a page's id, URL and payload, so that a revisit can reference its response."""
    digest = F.md5(F.to_json(F.struct(page.alias("page"), "content_key")))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _escape_url_whitespace(url: Column) -> Column:
    """Percent-encode whitespace so that a URL cannot terminate its header line."""
    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(F.nullif(url, F.lit("")), F.lit(_NO_URL))


def _record(fetched_at: datetime) -> Column:
    page = F.col("page")
    original = F.col("original")
    payload = F.col("payload")
    is_revisit = original["id"].isNotNull() & ~page["id"].eqNullSafe(original["id"])
    date = F.lit(fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length(payload),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    body = F.when(is_revisit, F.lit(b"")).otherwise(payload)
    revisit_fields = {
        "WARC-Profile": F.lit(REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(original),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["id"],
    }
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1(payload)),
        "Page-ID": page["id"],
        **{name: F.when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    return F.concat(_format_header("WARC/1.1", fields), http_header, body).cast(
        "string"
    )


def write_warc(
    pages: DataFrame,
    path: str,
    fetched_at: datetime,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    revisit_bytes: int = DEFAULT_REVISIT_BYTES,
) -> None:
    """Write one WARC record per row to the new directory ``path``. The payload is the UTF-8 encoded HTML.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id is a response and
    the others are revisits. Spark's built-in writer commits the files, so task retries do not create duplicates.

    Null HTML becomes an empty payload, and a missing URL becomes ``about:blank``. Null ids sort lowest and are omitted
    from the header. Rows that tie for the largest id are all responses. Other columns are ignored.
    """
    payload = to_utf8(html_column)
    page = F.struct(
        F.col(id_column).alias("id"),
        _escape_url_whitespace(F.col(url_column)).alias("url"),
    )
    hashed = pages.select(page, payload, F.unhex(F.sha2(payload, 256))).toDF(
        "page", "payload", "content_key"
    )
    large_pages = hashed.filter(F.length("payload") >= revisit_bytes)
    groups = large_pages.groupBy("content_key").agg(
        F.max("page").alias("original"), F.count("*").alias("copies")
    )
    duplicates = materialize(groups.filter(F.col("copies") > 1).drop("copies"))
    hashed.join(duplicates, "content_key", "left").select(
        _record(fetched_at)
    ).write.text(path, lineSep=RECORD_END)


def archived_pages(records: DataFrame, id_type: str = "long") -> DataFrame:
    """Return the response and revisit records from ``read_warc``, with their payload size and SHA-1 digest.

    For responses, both are computed from the payload. For revisits, they come from headers describing the original.
    """
    fields = F.col("fields")
    record_type = fields["warc-type"]
    is_response = fields["warc-type"] == "response"
    declared_size = F.col("http_fields")["content-length"].try_cast("long")
    declared_digest = F.substring_index(fields["warc-payload-digest"], ":", -1)
    return records.filter(record_type.isin("response", "revisit")).select(
        fields["page-id"].try_cast(id_type).alias("page_id"),
        F.when(is_response, F.length("payload"))
        .otherwise(declared_size)
        .alias("payload_bytes"),
        F.when(is_response, F.sha1("payload"))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        record_type.alias("record_type"),
        fields["refers-to-page-id"].try_cast(id_type).alias("refers_to"),
        fields["warc-target-uri"].alias("url"),
    )
