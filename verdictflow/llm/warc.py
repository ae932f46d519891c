"""Write pages to WARC archives and read them back, reassembling segmented records.

All file I/O uses Spark's text data source, so any storage that Spark supports works, failed tasks
leave no partial files, and an archive is never loaded into memory in full.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from verdictflow.llm import warc_format
from verdictflow.llm.batches import SLICE_BYTES, map_text_batches, slices, whole_text
from verdictflow.llm.frames import add_lookup_column, settings, stored
from verdictflow.operators.joins import lookup_join
from verdictflow.runtime import folders

_CONTENT_SCHEMA = "status int, payload binary, problem string"
_RAW_RECORD_SCHEMA = f"archive string, fields map<string, string>, {_CONTENT_SCHEMA}"
_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_HTML_HEADERS = {"Content-Type": "text/html; charset=utf-8"}

# A gzip member ends with its uncompressed size as four little-endian bytes. Below 16 MiB the last
# byte is zero, so the text writer can supply it as the line separator it appends to every row.
_LAST_BYTE, _MOST_SEGMENT_BYTES = "\0", 2**23
# Every header line has a carriage return, so splitting on it yields no chunk longer than a record.
_CHUNK_DELIMITER = "\r"


@dataclass(frozen=True)
class WarcLayout:
    """Options for writing pages as WARC records."""

    segment_bytes: int = 2**20
    """Blocks larger than this are split into a response record and continuation records."""
    chunk_bytes: int = 2**13
    revisit_bytes: int = 1_000
    """Payloads of at least this size are deduplicated using revisit records."""
    gzip_level: int = 3
    captured_at: datetime = field(default_factory=partial(datetime.now, UTC))

    def __post_init__(self) -> None:
        if not 0 < self.segment_bytes <= _MOST_SEGMENT_BYTES or self.chunk_bytes < 1:
            raise ValueError(
                "segments must have 1 byte to 8 MiB, and chunks at least 1 byte"
            )


def write_warc(pages: DataFrame, path: str, layout: WarcLayout | None = None) -> None:
    """Write ``pages`` (page_id, url, html) as ``.warc.gz`` files to a new directory at ``path``.

    Each page becomes a response record with its UTF-8 html as a chunked HTTP body. Payloads of at
    least ``revisit_bytes`` are deduplicated: the page with the largest ``page_id`` is stored and
    the rest become revisit records. The directory appears only once all files are complete.

    Null html becomes an empty payload and a null url becomes ``about:blank``. Spaces and control
    characters in urls are percent-encoded. A null ``page_id`` sorts lowest. Duplicate rows are all
    written, with the same record id. Other columns are ignored. Empty input produces no records.
    """
    spark = pages.sparkSession
    layout = layout or WarcLayout()
    path = path.rstrip("/")
    if folders.exists(spark, path):
        raise FileExistsError(f"{path} exists")
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.when(F.isnull("url"), "about:blank")
        .otherwise(whole_text("url"))
        .alias("url"),
        whole_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    staging_path = f"{path}.unfinished-{uuid.uuid4().hex}"
    with folders.scratch_scope(spark):
        revisits = _find_revisits(
            captures.where(F.length("payload") >= layout.revisit_bytes)
        )
        (
            add_lookup_column(
                captures, "original", F.struct("page_id", "digest"), revisits
            )
            .mapInArrow(partial(_encode_batches, layout), "member binary")
            .select(F.col("member").cast("string"))
            .write.text(staging_path, compression="none", lineSep=_LAST_BYTE)
        )
    for name in folders.list_child_names(spark, staging_path):
        folders.move(
            spark, f"{staging_path}/{name}", f"{staging_path}/{name[:-4]}.warc.gz"
        )
    folders.move(spark, staging_path, path)


def read_warc(spark: SparkSession, path: str, max_bytes: int = 2**27) -> DataFrame:
    """Read the ``.warc.gz`` and ``.warc`` files under ``path``, one row per logical record.

    The columns are ``archive``, ``record_id``, ``record_type``, ``url``, ``date``, ``page_id``,
    the HTTP ``status``, the transfer-decoded ``payload``, ``payload_bytes``, ``payload_digest``
    (SHA-1), and ``problem``. A revisit has no payload. It takes its size, digest and
    ``original_page_id`` from the record identified by ``refers_to``.

    Segments may be spread across files, out of order or duplicated; the reassembled record is
    returned once per copy of its first segment. Corrupt records are kept, with a null payload and
    a ``problem`` of ``bad_length``, ``missing_segment``, ``conflicting_segments``,
    ``wrong_total_length``, ``too_large`` (over ``max_bytes``), ``bad_http``, ``bad_chunks``,
    ``bad_coding``, ``wrong_digest`` or ``missing_original``. Records overrun by another's incorrect
    length are recovered, unless that length exceeds ``max_bytes`` or ends at a blank line.
    """
    with settings(spark, _get_no_split_conf(spark, path)):
        raw_records = stored(
            _read_raw_records(spark, path, max_bytes), partition_by=["segmented"]
        )
    reassembled = stored(
        _reassemble_segments(raw_records.where("segmented = 1"), max_bytes)
    )
    records = (
        raw_records.where("segmented = 0")
        .select(reassembled.columns)
        .union(reassembled)
        .select(
            "header.*",
            "status",
            "payload",
            "payload_bytes",
            "payload_digest",
            "problem",
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    digest_error = F.expr("if(declared_digest <> payload_digest, 'wrong_digest', NULL)")
    non_revisits = records.where(~is_revisit).withColumn(
        "problem", F.coalesce("problem", digest_error)
    )
    payload_columns = ("payload", "payload_bytes", "payload_digest")
    non_revisits = non_revisits.withColumns(
        {c: F.when(F.isnull("problem"), F.col(c)) for c in payload_columns}
    )
    revisits = _resolve_revisits(
        records.where(is_revisit).drop(*payload_columns), non_revisits
    )
    return non_revisits.unionByName(revisits, allowMissingColumns=True).drop(
        "declared_digest"
    )


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Map each page with a duplicate payload to the original page that stores it."""
    digests = stored(captures.drop("payload"))
    originals = stored(
        digests.groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("pages"),
        )
        .where("pages > 1")
    )
    return stored(
        lookup_join(digests, originals, "digest", "inner", spread_by=["page_id"])
        .where("NOT page_id <=> original.page_id")
        .select(F.struct("page_id", "digest").alias("page"), "original")
        .distinct()
    )


def _encode_batches(
    layout: WarcLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, payloads in slices(batch["payload"]):
            pages = batch[row_slice].drop_columns("payload").to_pylist()
            members = [
                warc_format.encode_record(fields, block, layout.gzip_level)
                for page, payload in zip(pages, payloads)
                for fields, block in _build_page_records(layout, payload, **page)
            ]
            if any(member[-1] for member in members):
                raise ValueError("a record's header is longer than 8 MiB")
            yield pa.record_batch({"member": [member[:-1] for member in members]})


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _escape_uri(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7F]", lambda match: f"%{ord(match[0]):02X}", url)


def _build_page_records(
    layout: WarcLayout,
    payload: bytes,
    page_id: int | None,
    url: str,
    digest: str,
    original: dict | None,
) -> Iterator[tuple[dict, bytes]]:
    common_fields = {
        "WARC-Date": f"{layout.captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": _escape_uri(url),
    }
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page_id, url, digest),
        **common_fields,
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": _HTTP_RESPONSE_CONTENT_TYPE,
    }
    if original:
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        fields["WARC-Refers-To"] = _make_record_id(
            original["page_id"], original["url"], digest
        )
        fields["WARC-Refers-To-Target-URI"] = _escape_uri(original["url"])
        yield fields, warc_format.encode_header("HTTP/1.1 200 OK", _HTML_HEADERS)
        return

    block = warc_format.encode_header(
        "HTTP/1.1 200 OK", {**_HTML_HEADERS, "Transfer-Encoding": "chunked"}
    )
    block += warc_format.chunked(payload, layout.chunk_bytes)
    offsets = range(0, len(block), layout.segment_bytes)
    origin_id = fields["WARC-Record-ID"]
    for segment_number, offset in enumerate(offsets, 1):
        if segment_number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _make_record_id(origin_id, segment_number),
                **common_fields,
                "WARC-Segment-Origin-ID": origin_id,
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(offsets) else None
                ),
            }
        fields["WARC-Segment-Number"] = segment_number if len(offsets) > 1 else None
        yield fields, block[offset : offset + layout.segment_bytes]


def _make_file_reader(spark: SparkSession, pattern: str) -> DataFrameReader:
    return spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)


def _get_no_split_conf(spark: SparkSession, path: str) -> dict[str, str]:
    """Return Spark settings that prevent uncompressed archives from being split mid-record."""
    uncompressed_files = _make_file_reader(spark, "*.warc").load(path, "binaryFile")
    max_file_bytes = uncompressed_files.agg(F.max("length")).first()[0]
    conf_keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    return dict.fromkeys(conf_keys, str(max_file_bytes)) if max_file_bytes else {}


def _read_raw_records(spark: SparkSession, path: str, max_bytes: int) -> DataFrame:
    """Read records without reassembling segments. A segment's ``payload`` is its raw block."""
    chunk = F.when(
        F.col("_metadata.file_block_start") == 0,
        F.concat("value", F.lit(_CHUNK_DELIMITER)),
    )
    chunk = chunk.otherwise(F.raise_error("an archive was split between tasks")).cast(
        "binary"
    )
    return (
        _make_file_reader(spark, "*.{warc,warc.gz}")
        .text(path, lineSep=_CHUNK_DELIMITER)
        .select(F.col("_metadata.file_path").alias("archive"), chunk.alias("piece"))
        .mapInArrow(
            partial(
                _decode_batches,
                to_arrow_type(StructType.fromDDL(_RAW_RECORD_SCHEMA)),
                max_bytes,
            ),
            _RAW_RECORD_SCHEMA,
        )
        .selectExpr(
            """struct(
                archive,
                fields['warc-record-id'] AS record_id,
                fields['warc-type'] AS record_type,
                fields['warc-target-uri'] AS url,
                fields['warc-date'] AS date,
                try_cast(fields['warc-page-id'] AS long) AS page_id,
                fields['warc-refers-to'] AS refers_to,
                fields['content-type'] AS content_type,
                fields['sha1'] AS declared_digest
            ) AS header""",
            "coalesce(fields['warc-segment-origin-id'], fields['warc-record-id'], '') AS origin",
            "try_cast(fields['warc-segment-number'] AS int) AS number",
            "try_cast(fields['warc-segment-total-length'] AS long) AS total_length",
            "status",
            "payload",
            "bigint(length(payload)) AS payload_bytes",
            "sha1(payload) AS payload_digest",
            "problem",
            "int(map_contains_key(fields, 'warc-segment-number')) AS segmented",
        )
    )


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield (archive, chunk) pairs. A task reads each file sequentially, so chunks are in order."""
    for batch in batches:
        runs = pc.run_end_encode(batch["archive"])
        ends = runs.run_ends.to_pylist()
        for archive, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            for _, chunks in slices(batch["piece"][start:end]):
                yield archive, b"".join(chunks)


def _decode_batches(
    layout: pa.StructType, max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for archive, chunks in groupby(_pieces(batches), itemgetter(0)):
        for fields, block, problem in warc_format.iter_records(
            map(itemgetter(1), chunks), max_bytes
        ):
            is_unsegmented = "warc-segment-number" not in fields
            parse_http = is_unsegmented and _is_http_response(
                fields.get("warc-type"), fields.get("content-type")
            )
            content = (
                (None, None, problem)
                if problem
                else _decode_block(block, parse_http, max_bytes)
            )
            fields["sha1"] = warc_format.sha1_hex(fields.get("warc-payload-digest", ""))
            rows.append((archive, list(fields.items()), *content))
            buffered_bytes += len(block) + 64 * (1 + len(fields))
            if buffered_bytes > SLICE_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(rows, layout))
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, layout))


def _is_http_response(record_type: str | None, content_type: str | None) -> bool:
    return record_type == "response" and (content_type or "").lower().startswith(
        "application/http"
    )


def _decode_block(block: bytes, parse_http: bool, max_bytes: int) -> tuple:
    if not parse_http:
        return None, block, None
    try:
        return *warc_format.parse_http_response(block, max_bytes), None
    except warc_format.CorruptBlockError as error:
        return None, None, str(error)


def _decode_blocks(
    max_bytes: int, blocks: Sequence[bytes], *types: pa.Array
) -> list[tuple]:
    http_flags = map(_is_http_response, *(column.to_pylist() for column in types))
    return [
        _decode_block(block, is_http, max_bytes)
        for block, is_http in zip(blocks, http_flags)
    ]


def _reassemble_segments(segments: DataFrame, max_bytes: int) -> DataFrame:
    """Concatenate each origin's segments in segment-number order and decode the resulting block.

    Segment numbers and lengths are validated first. Blocks are collected only for valid origins,
    so a task never holds more than ``max_bytes`` of one record in memory.
    """
    origins = stored(
        segments.groupBy("origin", "number")
        .agg(
            F.expr("min(header) AS header"),
            F.expr("count(*) AS copies"),
            F.expr("min(payload_digest) <> max(payload_digest) AS conflict"),
            F.expr("max(payload_bytes) AS bytes"),
            F.expr("max(total_length) AS total_length"),
            F.expr("max(problem) AS problem"),
        )
        .groupBy("origin")
        .agg(
            F.expr("min_by(header, struct(number IS NULL, number)) AS header"),
            F.expr("int(max(if(number = 1, copies, 1))) AS copies"),
            F.expr(f"""CASE
                WHEN max(problem) IS NOT NULL THEN max(problem)
                WHEN bool_or(conflict) THEN 'conflicting_segments'
                WHEN count(number) < count(*) OR min(number) <> 1 OR max(number) <> count(*)
                    OR max_by(total_length, number) IS NULL THEN 'missing_segment'
                WHEN sum(bytes) <> max_by(total_length, number) THEN 'wrong_total_length'
                WHEN sum(bytes) > {max_bytes} THEN 'too_large'
            END AS problem"""),
        )
    )
    # Joining strings takes linear time, unlike folding over binaries, and the casts are lossless.
    sorted_payloads_sql = (
        "sort_array(collect_list(struct(number, string(payload) AS piece))).piece"
    )
    content = map_text_batches(
        partial(_decode_blocks, max_bytes),
        _CONTENT_SCHEMA,
        F.col("block"),
        F.col("header.record_type"),
        F.col("header.content_type"),
    )
    valid_origins = origins.where("problem IS NULL")
    decoded = (
        segments.select("origin", "number", "payload")
        .distinct()
        .join(valid_origins, "origin", "left_semi")
        .groupBy("origin")
        .agg(F.expr(f"array_join({sorted_payloads_sql}, '') AS block"))
        .join(valid_origins, "origin")
        .select("header", "copies", content.alias("content"))
        .select("header", "copies", "content.*")
    )
    corrupt_records = origins.where("problem IS NOT NULL").drop("origin")
    return (
        decoded.unionByName(corrupt_records, allowMissingColumns=True)
        .selectExpr(
            "*", "bigint(length(payload)) payload_bytes", "sha1(payload) payload_digest"
        )
        .withColumn("copies", F.explode(F.sequence(F.lit(1), "copies")))
        .drop("copies")
    )


def _resolve_revisits(revisits: DataFrame, non_revisits: DataFrame) -> DataFrame:
    """Enrich each revisit with the size, digest and page id of the valid record it refers to."""
    original = F.struct(
        F.col("page_id").alias("original_page_id"), "payload_bytes", "payload_digest"
    )
    originals = stored(
        non_revisits.where("problem IS NULL")
        .select(F.col("record_id").alias("refers_to"), original.alias("original"))
        .join(revisits.select("refers_to").distinct(), "refers_to", "left_semi")
        .groupBy("refers_to")
        .agg(F.max("original").alias("original"))
    )
    missing_original_error = F.when(F.isnull("original"), "missing_original")
    return (
        lookup_join(revisits, originals, "refers_to", spread_by=["record_id"])
        .withColumn("problem", F.coalesce("problem", missing_original_error))
        .select(*revisits.columns, "original.*")
    )
