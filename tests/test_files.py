"""CSV and image files written by the test, with awkward fields and damaged files, read back."""

from __future__ import annotations

import csv
import os
import struct
import tempfile
import zlib

import pytest

from featurelake.sources.csv_files import ingest_passenger_csv, read_passenger_csv
from featurelake.sources.image_files import ingest_images
from featurelake.sources.tables import CSV_COLUMNS

# Made-up fields, each awkward in its own way.
FIELDS = [
    "plain", " outer spaces ", "a,b", 'say "hi"', '"', '""', '"quoted"', 'ends with "', "\\", 'back\\"slash', "\\n", "x\\", "line\nbreak",
    "line\r\nbreak", "line\rbreak", "\n", "\r", "#no comment", "é ü ", "\U0001f600", "NULL", "'", "\t", ";", "a" * 70_000,
]


def _write_csv(path, rows, header=CSV_COLUMNS):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        out = csv.writer(f, lineterminator="\n")
        out.writerow(header)
        out.writerows([["" if v is None else v for v in row] for row in rows])


def test_csv_fields_come_back_exactly_and_a_rerun_replaces_the_table(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    n = len(FIELDS)
    first = [tuple(FIELDS[(i * 7 + j * 3) % n] for j in range(13)) for i in range(3 * n)]
    second = [(None,) * 13, ("1",) + (None,) * 12, (None,) * 12 + ("True",), ("x",) * 13, ("x",) * 13]
    names = ["2026-01-05/part one+two.csv", "a=b/100%.csv"]
    for name, rows in zip(names, (first, second)):
        _write_csv(f"{root}/{name}", rows)
    _write_csv(f"{root}/only-a-header.csv", [])
    table = tempfile.mkdtemp(prefix="bronze-") + "/bronze"
    for _ in range(2):
        got = [tuple(r) for r in ingest_passenger_csv(spark, root, table).collect()]
        key = lambda r: tuple(v or "" for v in r)
        assert sorted(got, key=key) == sorted([(*r, names[0]) for r in first] + [(*r, names[1]) for r in second], key=key)


def test_csv_with_other_columns_is_an_error(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    _write_csv(f"{root}/swapped.csv", [("x",) * 13], header=CSV_COLUMNS[::-1])
    with pytest.raises(Exception, match="(?i)header|column"):
        read_passenger_csv(spark, root).collect()


def _png(height, width, kind, pixels):
    line = len(pixels) // height
    part = lambda name, body: struct.pack(">I", len(body)) + name + body + struct.pack(">I", zlib.crc32(name + body))
    rows = b"".join(b"\0" + pixels[i : i + line] for i in range(0, len(pixels), line))
    head = struct.pack(">IIBBBBB", width, height, 8, kind, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + part(b"IHDR", head) + part(b"IDAT", zlib.compress(rows)) + part(b"IEND", b"")


def test_images_decode_and_damaged_files_are_set_aside(spark):
    root = tempfile.mkdtemp(prefix="images-")
    grey, colour, alpha = bytes(range(0, 240, 40)), bytes(range(18)), bytes(range(100, 124))
    sound = _png(2, 3, 2, colour)
    files = {
        "1.png": _png(2, 3, 0, grey), "2.PNG": sound, "3": _png(2, 3, 6, alpha), "4.png": b"no image", "5.png": b"", "6.png": sound[:60],
        "7.png": sound[:45] + b"\xff" * 9 + sound[54:], "name.png": sound,
    }
    for name, data in files.items():
        with open(f"{root}/{name}", "wb") as f:
            f.write(data)
    tables = tempfile.mkdtemp(prefix="decoded-")
    for _ in range(2):
        got = {r["upload_id"]: (r["height"], r["width"], r["n_channels"], bytes(r["data"])) for r in ingest_images(spark, root, tables).collect()}
        swap = lambda p, c: b"".join(p[i : i + 3][::-1] + p[i + 3 : i + c] for i in range(0, len(p), c))
        assert got == {1: (2, 3, 1, grey), 2: (2, 3, 3, swap(colour, 3)), 3: (2, 3, 4, swap(alpha, 4))}
        bad = spark.read.parquet(f"{tables}/quarantine").collect()
        assert sorted((r["upload_id"] or 0, os.path.basename(r["path"])) for r in bad) == [
            (0, "name.png"), (4, "4.png"), (5, "5.png"), (6, "6.png"), (7, "7.png"),
        ]
