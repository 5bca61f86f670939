"""Extract files from downloaded archives.

Each archive is first verified in a streaming pass, since any corruption invalidates the whole archive. Workbooks are
then extracted one at a time, so task memory does not depend on the archive's total uncompressed size.
"""

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from posixpath import splitext

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length, sha2

from sheetmill.formats.archives import ArchiveMember, rar_members, zip_members
from sheetmill.rules import LEGACY, Rules
from sheetmill.sources.expand import try_read, expand_rows
from sheetmill.sources.routing import (
    ARCHIVE_EXTENSIONS,
    WORKBOOK_EXTENSIONS,
    route_detail,
    route_files,
)

# Sentinel index for a row that describes an entire download, workbook or sheet rather than one of its parts.
CONTAINER_IDX = -1

_CHUNK_BYTES = 2**20
# Spark's size limit for a binary value. A larger workbook could not be downloaded as a standalone file either.
_MAX_VALUE_BYTES = 2**31 - 2**25


def expand_archives(
    downloads: DataFrame, keys: Sequence[str], *extensions: str
) -> DataFrame:
    """Return one row per archive member, optionally only for archives with the given `extensions`.

    The output columns are `keys`, `member_idx`, `readable`, `member_name`, `is_folder`, `size_bytes` and `sha256`.
    Nested archives are not extracted. An unreadable archive produces a single row at `CONTAINER_IDX`.
    """
    routed_df = route_files(downloads)
    archives = routed_df.filter(
        (routed_df.route == "archive")
        & routed_df.extension.isin(*(extensions or ARCHIVE_EXTENSIONS))
    )
    output_schema = "member_idx int, readable boolean, member_name string, is_folder boolean, size_bytes long, sha256 string"
    return expand_rows(
        archives.select(*keys, "extension", "body"),
        ["extension", "body"],
        _describe_members,
        output_schema,
    )


def extract_workbooks(
    responses: DataFrame, keys: Sequence[str], rules: Rules = LEGACY
) -> DataFrame:
    """Return one row per workbook, whether standalone or at any folder depth in an archive.

    The output columns are `keys`, `member_idx`, `member_name`, `content`, `problem` and `detail`. Other archive
    members are discarded within the task. A standalone workbook has `member_idx` 0. An unusable response produces
    a single row at `CONTAINER_IDX`, with its body and the problem `failed`, `rejected`, `bad_archive` or `no_workbook`.
    """
    input_cols = ["route", "route_detail", "extension", "file_name", "body"]
    return expand_rows(
        route_files(responses, rules)
        .withColumn("route_detail", route_detail())
        .select(*keys, *input_cols),
        input_cols,
        partial(_iter_workbooks, rules),
        "member_idx int, member_name string, content binary, problem string, detail string",
        weigh=lambda member: len(member[2] or b""),
    )


def size_and_digest(content: Column | str) -> list[Column]:
    """Return the `size_bytes` and `sha256` expressions for a binary column."""
    return [
        octet_length(content).cast("bigint").alias("size_bytes"),
        sha2(content, 256).alias("sha256"),
    ]


def _describe_members(extension: str, body: bytes) -> list[tuple]:
    members, error = try_read(_verify_members, extension, body)
    if error:
        return [(CONTAINER_IDX, False, None, None, None, None)]
    return [
        (idx, True, name, name.endswith("/"), *metadata)
        for idx, ((name, _), *metadata) in enumerate(members)
    ]


def _iter_workbooks(
    rules: Rules, route: str, detail: str, extension: str, file_name: str, body: bytes
) -> Iterator[tuple]:
    if route != "archive":
        yield (
            (0, file_name, body, None, None)
            if route == "workbook"
            else (CONTAINER_IDX, file_name, body, route, detail)
        )
        return
    members, error = try_read(_verify_members, extension, body)
    workbooks = [
        (idx, *member, size)
        for idx, (member, size, _) in enumerate(members or [])
        if _is_workbook_member(member, rules)
    ]
    if not workbooks:
        problem = "bad_archive" if error else "no_workbook"
        yield CONTAINER_IDX, file_name, body, problem, error or "the archive holds no workbook"
    for idx, name, open_member, size in workbooks:
        if size > _MAX_VALUE_BYTES:
            yield idx, name, None, "bad_workbook", "the workbook is larger than a Spark value can be"
            continue
        with open_member() as stream:
            yield idx, name, stream.read(), None, None


def _verify_members(
    extension: str, body: bytes
) -> list[tuple[ArchiveMember, int, str]]:
    """Read each member in full and return it with its size and SHA-256 digest."""
    verified = []
    for name, open_member in (zip_members if extension == ".zip" else rar_members)(
        body
    ):
        size, digest = 0, hashlib.sha256()
        with open_member() as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                size += len(chunk)
                digest.update(chunk)
        verified.append(((name, open_member), size, digest.hexdigest()))
    return verified


def _is_workbook_member(member: ArchiveMember, rules: Rules) -> bool:
    name, _ = member
    return (
        splitext(name.lower() if rules.recover_names else name)[1]
        in WORKBOOK_EXTENSIONS
    )
