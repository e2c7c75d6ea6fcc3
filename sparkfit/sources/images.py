"""Labelled image collections stored as ``path, length, modification_time, content`` rows.

A path is ``<split>/<class folder>/<file name>``, as a binary-file listing of the
collection gives it.  Path parts come from Spark's string functions; pixel decoding
runs in Arrow batches on the executors, one batch of files at a time.
"""

from __future__ import annotations

import struct

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfit.sources.png import NotAnImage, decode_png
from sparkfit.session import image_batches, ship_package

DECODED_SCHEMA = "path string, length bigint, readable boolean, height int, width int, data binary"


def path_parts(path: Column | str = "path") -> dict[str, Column]:
    """split, label, file_name, stem and lower-case extension of a collection path."""
    p = F.col(path) if isinstance(path, str) else path
    parts = F.split(p, "/")
    name = F.element_at(parts, -1)
    has_dot = F.instr(name, ".") > 0
    return {
        "split": F.element_at(parts, 1),
        "label": F.element_at(parts, 2),
        "file_name": name,
        "stem": F.when(has_dot, F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name),
        "extension": F.when(has_dot, F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit("")),
    }


def folder_index(files: DataFrame) -> DataFrame:
    """One row per file: path, split, label, file_name, stem, extension, length."""
    parts = path_parts()
    return files.select(
        "path", parts["split"].alias("split"), parts["label"].alias("label"),
        parts["file_name"].alias("file_name"), parts["stem"].alias("stem"),
        parts["extension"].alias("extension"), "length",
    )


def _decode_batches(batches):
    import pyarrow as pa

    for b in image_batches(batches):
        paths = b.column("path")
        lengths = b.column("length")
        contents = b.column("content").to_pylist()
        ok, hs, ws, data = [], [], [], []
        for raw in contents:
            try:
                px = decode_png(raw or b"")
                ok.append(True)
                hs.append(px.shape[0])
                ws.append(px.shape[1])
                data.append(px.tobytes())
            except (NotAnImage, ValueError, struct.error):
                ok.append(False)
                hs.append(None)
                ws.append(None)
                data.append(None)
        yield pa.RecordBatch.from_arrays(
            [paths, lengths, pa.array(ok), pa.array(hs, pa.int32()),
             pa.array(ws, pa.int32()), pa.array(data, pa.binary())],
            names=["path", "length", "readable", "height", "width", "data"],
        )


def decode_all(files: DataFrame) -> DataFrame:
    """Every file with ``readable`` and, when readable, height, width and BGR pixels."""
    ship_package(files.sparkSession)
    return files.select("path", F.col("length").cast("bigint").alias("length"), "content").mapInArrow(
        _decode_batches, DECODED_SCHEMA
    )


def decoded_images(files: DataFrame) -> DataFrame:
    """Readable files only: path, label, height, width, channels = 3, data (BGR bytes)."""
    dec = decode_all(files).where(F.col("readable"))
    return dec.select(
        "path", path_parts()["label"].alias("label"), "height", "width",
        F.lit(3).alias("channels"), "data",
    )


def unreadable_files(files: DataFrame) -> DataFrame:
    """Files that are not one complete image: path, length, reason ('empty' or 'undecodable')."""
    return decode_all(files).where(~F.col("readable")).select(
        "path", "length",
        F.when(F.col("length") == 0, F.lit("empty")).otherwise(F.lit("undecodable")).alias("reason"),
    )


def pixels_array(data: bytes, height: int, width: int) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(height, width, 3)
