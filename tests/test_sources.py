"""Manifest CSV parsing and PNG/image handling on inputs built here."""

import csv
import os
import random
import struct
import time
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from sparkfit.sources.files import csv_scan
from sparkfit.sources.png import NotAnImage, decode_png, encode_png
from sparkfit.sources.staging import StagedFiles, publish, put_all, staging_folder

# Made-up manifest files for the test, one line for each parsing case.
HEADER = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
MADE_UP_LINES = [
    '101,1,2,"comma, and ""quotes""",female,7.5,2,2,T-1,12,D1 D2,Q',
    "102,0,1,nothing quoted,male,,0,3,T-2,0,,C",
    "",  # blank
    "103,0",  # cut short
    "104,NA,1,one field more,f,8,0,0,T-4,5,,Q,tail",
    '105,1,1,"never closed,m,8,0,0,T-5,5,,Q',
    "106,1,1.5,half a class,m,8,0,0,T-6,5,,Q",
]
FILES = [
    (1, "crlf-and-byte-order-mark.csv", "\ufeff" + "\r\n".join([HEADER, *MADE_UP_LINES])),
    (2, "other-order.csv", "Embarked, Fare, Ticket, Parch, SibSp, Age, Pclass, PassengerId, Sex, Name\n"
                           'C,NA,T-7,1,1,NA,1,107,female," edge spaces "\n'
                           "q ,0.5,T-8,0,0,0.25,3,108,m,Żółw\n"),
]


def _png(pixels, colour, depth=8, filters=(0,), palette=None, cut=0):
    """Encode a PNG with the given filter types per row (a tiny encoder for tests)."""
    h, w = pixels.shape[:2]
    raw = pixels.reshape(h, -1).astype(np.uint8)
    bpp = max(1, pixels.shape[2] if pixels.ndim == 3 else 1)
    out, prev = [], np.zeros(raw.shape[1], np.int32)
    for r in range(h):
        kind = filters[r % len(filters)]
        cur = raw[r].astype(np.int32)
        left = np.concatenate([np.zeros(bpp, np.int32), cur[:-bpp]])
        up_left = np.concatenate([np.zeros(bpp, np.int32), prev[:-bpp]])
        if kind == 0:
            f = cur
        elif kind == 1:
            f = cur - left
        elif kind == 2:
            f = cur - prev
        elif kind == 3:
            f = cur - (left + prev) // 2
        else:
            p = left + prev - up_left
            pa, pb, pc = abs(p - left), abs(p - prev), abs(p - up_left)
            f = cur - np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prev, up_left))
        out.append(bytes([kind]) + (f % 256).astype(np.uint8).tobytes())
        prev = cur

    def chunk(t, b):
        return struct.pack(">I", len(b)) + t + b + struct.pack(">I", zlib.crc32(t + b) & 0xFFFFFFFF)

    data = b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, depth, colour, 0, 0, 0))
    if palette is not None:
        data += chunk(b"PLTE", palette.astype(np.uint8).tobytes())
    data += chunk(b"IDAT", zlib.compress(b"".join(out))) + chunk(b"IEND", b"")
    return data[: len(data) - cut] if cut else data


@pytest.mark.parametrize("filters", [(0,), (1,), (2,), (3,), (4,), (0, 1, 2, 3, 4)])
def test_png_decode_every_filter(filters):
    rng = np.random.default_rng(len(filters))
    rgb = rng.integers(0, 256, (7, 5, 3))
    got = decode_png(_png(rgb, 2, filters=filters))
    assert np.array_equal(got, rgb[:, :, ::-1])


def test_large_png_decodes_quickly():
    rgb = np.random.default_rng(1).integers(0, 256, (1000, 1000, 3))
    data, start = _png(rgb, 2, filters=(4,)), time.process_time()
    assert np.array_equal(decode_png(data), rgb[:, :, ::-1])
    assert time.process_time() - start < 3  # about half a second; a loop over pixels takes tens


def test_png_grey_alpha_palette_and_round_trip():
    rng = np.random.default_rng(9)
    grey = rng.integers(0, 256, (4, 6, 1))
    assert np.array_equal(decode_png(_png(grey, 0, filters=(4,))), np.repeat(grey, 3, axis=2))
    rgba = rng.integers(0, 256, (3, 3, 4))
    assert np.array_equal(decode_png(_png(rgba, 6, filters=(1, 4))), rgba[:, :, 2::-1])
    pal = rng.integers(0, 256, (4, 3))
    idx = rng.integers(0, 4, (5, 2, 1))
    assert np.array_equal(decode_png(_png(idx, 3, palette=pal)), pal[idx[:, :, 0]][:, :, ::-1])
    rgb = rng.integers(0, 256, (9, 4, 3)).astype(np.uint8)
    assert np.array_equal(decode_png(encode_png(rgb)), rgb[:, :, ::-1])


@pytest.mark.parametrize("payload", [b"", b"not an image", _png(np.zeros((4, 4, 3)), 2, cut=5),
                                     _png(np.zeros((4, 4, 3)), 2) + b"junk"])
def test_png_rejects_incomplete_files(payload):
    with pytest.raises(NotAnImage):
        decode_png(payload)


def files_under(folder):
    return [os.path.relpath(os.path.join(d, f), folder) for d, _, names in os.walk(folder) for f in names]


def test_staged_files_of_a_failed_attempt_vanish(spark, scratch):
    target, folder = str(scratch / "out"), staging_folder(str(scratch / "out"))
    batch = pa.RecordBatch.from_pydict({"name": ["aa/1", "aa/2"], "content": [b"one", b"two"]})

    def stops_midway():
        yield batch.slice(0, 1)
        raise OSError("disk lost")

    with pytest.raises(OSError):
        list(put_all(folder)(stops_midway()))
    with StagedFiles(folder).store.open_output_stream(f"{folder}/attempts/killed") as half:
        half.write(b"o")  # what a killed task leaves
    assert not os.path.exists(target)
    list(put_all(folder)([batch]))  # the task's next attempt
    chosen = spark.createDataFrame([("aa/1", "x/1.txt")], "name string, dst string")
    assert publish(chosen, folder, target) == 1
    assert files_under(scratch) == ["out/x/1.txt"] and (scratch / "out/x/1.txt").read_bytes() == b"one"

    again = staging_folder(target)  # into a target that exists
    list(put_all(again)([pa.RecordBatch.from_pydict({"name": ["aa/1", "aa/2"], "content": [b"new", b"two"]})]))
    publish(spark.createDataFrame([("aa/1", "x/1.txt"), ("aa/2", "y.txt")], "name string, dst string"), again, target)
    assert sorted(files_under(scratch)) == ["out/x/1.txt", "out/y.txt"] and (scratch / "out/x/1.txt").read_bytes() == b"new"


def test_csv_scan_types_and_missing_values(spark, scratch):
    # Columns made up for the test, named for what they hold.
    lines = ["whole,broken,mixed,quoted,gap", '1,0.5,1,"a, ""b""",', "2,3,x,plain,NA", "", "-3,,2,NA,9"]
    (scratch / "m.csv").write_text("\n".join(lines))
    frame = csv_scan(spark, str(scratch / "m.csv"))
    assert dict(frame.dtypes) == {"whole": "bigint", "broken": "double", "mixed": "string", "quoted": "string", "gap": "bigint"}
    rows = sorted(map(tuple, frame.collect()))
    assert rows == [(-3, None, "2", None, 9), (1, 0.5, "1", 'a, "b"', None), (2, 3.0, "x", "plain", None)]


@pytest.mark.parametrize("block", [64, 700, 1 << 20])
def test_csv_records_with_line_breaks_equal_pandas(spark, scratch, block):
    draw = random.Random(block)
    texts = ["plain", "a\nb", "x\r\ny\n", '"', 'say ""\n""', ",", "\n" * 40, " edge ", "back\\slash", "é\u2028ü", "\r", "long\n" * 60]
    for name in ("a.csv", "b.csv"):
        with open(scratch / name, "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, lineterminator="\n")
            writer.writerow(["key", "text", "other\nname"])
            writer.writerows([f"{name}{i}", draw.choice(texts), draw.choice(texts)] for i in range(80))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        frame = csv_scan(spark, str(scratch))
        got = sorted(map(tuple, frame.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    read = [pd.read_csv(scratch / name, keep_default_na=False, lineterminator="\n") for name in ("a.csv", "b.csv")]
    assert frame.columns == list(read[0].columns)
    assert got == sorted(map(tuple, pd.concat(read).to_numpy().tolist()))
