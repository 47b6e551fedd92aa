"""Read WARC archives in parallel by verifying the chain of record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Each task therefore emits
only candidate offsets in its section and the offsets they link to. The real records are those reachable from the
start of the file, and pointer jumping finds them in O(log n) steps, first within each section and then across
sections. Only offsets are shuffled; payloads are read from the file by the task that returns them.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm.tasks import Batches, map_batches
from smeltery.llm.warc_records import Section, open_archive, parse_record
from smeltery.runtime import materialize

DEFAULT_SECTION_BYTES = 16 << 20

RECORD_SCHEMA = "path string, offset long, fields map<string, string>, http_fields map<string, string>, payload binary"

_SECTIONS_PER_TASK = 8
_RECORDS_PER_BATCH = 256


class BrokenArchiveError(ValueError):
    """Raised when an archive is truncated or corrupt, so its record chain ends before the end of the file."""


def find_chain_exits(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """For each candidate, return the first offset in its chain that is not a candidate. ``offsets`` must be sorted."""
    next_indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    pointers = np.where(
        offsets[next_indices] == successors, next_indices, np.arange(len(offsets))
    )
    while not np.array_equal(next_pointers := pointers[pointers], pointers):
        pointers = next_pointers
    return successors[pointers]


def _load_sections(
    batches: Batches, section_bytes: int
) -> Iterator[tuple[str, int, Section]]:
    """For each (path, offset), load the byte range from the offset to the end of its section."""
    for path, offset in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        with open_archive(path) as archive:
            yield path, offset, Section(
                archive, offset, (offset // section_bytes + 1) * section_bytes
            )


def _find_candidate_links(section_bytes: int, batches: Batches) -> Iterator[tuple]:
    """Yield each candidate whose chain exits its section, along with the exit offset."""
    for path, _, section in _load_sections(batches, section_bytes):
        offsets, successors = (
            np.array(list(section.candidates()), np.int64).reshape(-1, 2).T
        )
        exit_offsets = find_chain_exits(offsets, successors)
        exits_section = exit_offsets >= section.stop
        yield [path] * exits_section.sum(), offsets[exits_section], exit_offsets[
            exits_section
        ]


def _find_reachable_offsets(
    starts: DataFrame, links: DataFrame, max_chain_length: int
) -> DataFrame:
    """Return each (path, offset) reachable from ``starts`` via ``links``. Each iteration doubles the jump length."""
    join_keys = ["path", "offset"]
    targets = links.select("path", F.col("target").alias("offset")).distinct()
    jumps = links.join(starts.unionByName(targets), join_keys, "left_semi")
    reachable = starts
    for _ in range(max_chain_length.bit_length()):
        jumps = materialize(jumps)
        reachable = materialize(
            reachable.union(reachable.join(jumps, join_keys).select("path", "target"))
        )
        next_jumps = jumps.toDF("path", "target", "further")
        jumps = jumps.join(next_jumps, ["path", "target"]).select(
            *join_keys, F.col("further").alias("target")
        )
    return reachable


def _iter_section_records(
    path: str, offset: int, section: Section, strict: bool
) -> Iterator[tuple]:
    while offset < section.stop:
        record, next_offset = section.record_at(offset)
        if next_offset is None:
            if strict:
                raise BrokenArchiveError(
                    f"{path} holds no whole record at offset {offset}."
                )
            return
        yield path, offset, *parse_record(record)
        offset = next_offset


def _read_record_batches(
    section_bytes: int, strict: bool, batches: Batches
) -> Iterator[tuple]:
    for path, start_offset, section in _load_sections(batches, section_bytes):
        records = _iter_section_records(path, start_offset, section, strict)
        while rows := list(islice(records, _RECORDS_PER_BATCH)):
            yield tuple(zip(*rows, strict=True))


def read_warc(
    spark: SparkSession,
    path: str,
    section_bytes: int = DEFAULT_SECTION_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read the archives under ``path``, uncompressed or gzipped per record, into a DataFrame with ``RECORD_SCHEMA``.

    Records embedded in a payload are never returned as rows. Empty files and directories produce no rows. A truncated
    or corrupt file raises ``BrokenArchiveError``; if ``strict`` is false, the records before the error are returned.
    """
    files = spark.read.format("binaryFile").load(path).filter(F.col("length") > 0)
    sections = files.select(
        "path",
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(section_bytes)).alias(
            "offsets"
        ),
    )
    sections = materialize(
        sections.select("path", F.explode("offsets").alias("offset"))
    )
    n_sections, last_offset = sections.agg(
        F.count("*"), F.coalesce(F.max("offset"), F.lit(0))
    ).first()
    n_tasks = max(
        min(n_sections, spark.sparkContext.defaultParallelism),
        n_sections // _SECTIONS_PER_TASK,
        1,
    )

    find_links = partial(_find_candidate_links, section_bytes)
    links = materialize(
        map_batches(
            sections.repartition(n_tasks),
            find_links,
            "path string, offset long, target long",
        )
    )
    offsets = _find_reachable_offsets(
        sections.filter(F.col("offset") == 0), links, last_offset // section_bytes + 1
    )
    return map_batches(
        offsets.repartition(n_tasks),
        partial(_read_record_batches, section_bytes, strict),
        RECORD_SCHEMA,
    )
