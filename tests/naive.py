"""Row-by-row reference implementations of archive and compressed-object processing that SQL cannot express."""

import csv
import hashlib
import io
import re
import zipfile
import zlib
from collections import defaultdict
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tickyard.schema import SORT_KEY, TICK_SCHEMA


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def group_rows(rows, *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def feed_id_to_date(feed_id: int) -> date:
    return np.busday_offset("2025-03-14", feed_id - 5898).astype(date)


def unzip(payload: bytes | None) -> dict[str, bytes] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload or b""))
        members = [
            (entry.filename, archive.read(entry)) for entry in archive.infolist()
        ]
    except (zipfile.BadZipFile, zlib.error):
        return None
    files = {}
    for name, content in members:
        path = "/".join(
            part for part in name.split("/") if part.strip(".") or len(part) > 2
        )
        if path and not name.endswith("/"):
            files[path] = content
    return files


def decompress_zstd(payload: bytes) -> bytes | None:
    try:
        return (
            pa.CompressedInputStream(pa.BufferReader(payload), "zstd").read()
            if payload
            else None
        )
    except OSError:
        return None


def _parse_value(text: str, type_name: str):
    if type_name == "string":
        return text or None
    if type_name == "int":
        return (
            int(text)
            if re.fullmatch(r"[-+]?\d+", text) and -(2**31) <= int(text) < 2**31
            else None
        )
    try:
        if type_name == "date":
            return date(
                *map(int, re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", text).groups())
            )
        return (
            float(np.float32(text))
            if text == "NaN" or set(text) <= set("0123456789+-.eE")
            else None
        )
    except (AttributeError, ValueError):
        return None


def read_ticks(content: bytes) -> list[dict]:
    lines = [line for line in re.split("\r?\n", content.decode()) if line.strip(" \t")]
    padded = (next(csv.reader([line])) + [""] * 10 for line in lines[1:])
    return [
        {
            f.name: _parse_value(text, f.dataType.simpleString())
            for f, text in zip(TICK_SCHEMA, row)
        }
        for row in padded
    ]


def read_archive_ticks(files: dict[str, bytes]) -> list[dict]:
    return [
        row
        for path, content in files.items()
        if path.endswith(".csv")
        for row in read_ticks(content)
    ]


def read_compressed_ticks(data_dir: str) -> dict[str, list[dict] | None]:
    """Map each compressed tick file directly under the landing directory to its rows, or None if it is corrupt."""
    path_pattern = re.compile(r"landing/[^/]*\.csv\.zst")
    objects = (
        o
        for o in table(data_dir, "packed_objects")
        if path_pattern.fullmatch(o["object_path"])
    )
    contents = {o["object_path"]: decompress_zstd(o["payload"]) for o in objects}
    return {
        path: None if content is None else read_ticks(content)
        for path, content in contents.items()
    }


def totals(rows: list[dict]) -> dict:
    volumes = [row["volume"] for row in rows if row["volume"] is not None]
    return {"n_ticks": len(rows), "total_volume": sum(volumes) if volumes else None}


def totals_by_sort_key(rows: list[dict]) -> list[dict]:
    return [
        dict(zip(SORT_KEY, key)) | totals(group)
        for key, group in group_rows(rows, *SORT_KEY).items()
    ]


def is_within_timeout(response: dict) -> bool:
    return (response["wait_ms"] or 0) <= 10000


class ReplayFeed:
    """Replay recorded feed responses by URL and attempt number."""

    def __init__(self, data_dir: str):
        self.responses = sorted(
            table(data_dir, "feed_responses"),
            key=lambda r: (r["served_at"], r["response_id"]),
        )
        self.by_url = {
            url: responses
            for (url,), responses in group_rows(self.responses, "url").items()
        }

    def attempt(
        self, url: str, attempt_number: int = 1
    ) -> tuple[str, dict[str, bytes]]:
        """Return the outcome and extracted files for a URL's nth attempt."""
        response = self.by_url.get(url, [{"http_status": 404}])[:attempt_number][-1]
        if (
            response["http_status"] is None
            or 400 <= response["http_status"] < 600
            or not is_within_timeout(response)
        ):
            return "fetch_failed", {}
        files = unzip(response["payload"])
        return ("unzip_failed", {}) if files is None else ("landed", files)

    def cause(self, url: str, attempt_number: int) -> str | None:
        """Return the failure cause for a URL's nth attempt, or None if it succeeds."""
        response = self.by_url.get(url, [{"http_status": 404, "wait_ms": 0}])[
            :attempt_number
        ][-1]
        fetch_error = (
            "timeout"
            if not is_within_timeout(response)
            else "connection" if response["http_status"] is None else "http"
        )
        return {"fetch_failed": fetch_error, "unzip_failed": "unzip", "landed": None}[
            self.attempt(url, attempt_number)[0]
        ]
