"""Audio header reader: MP3 (ID3v2.3 / 2.4) and M4A byte layouts built in the test."""

from __future__ import annotations

import struct

from tracksmith.sources.audio_header import parse_header


def _synchsafe(n: int) -> bytes:
    return bytes([(n >> 21) & 0x7F, (n >> 14) & 0x7F, (n >> 7) & 0x7F, n & 0x7F])


def _frame(fid: str, payload: bytes, v4: bool) -> bytes:
    size = _synchsafe(len(payload)) if v4 else struct.pack(">I", len(payload))
    return fid.encode() + size + b"\x00\x00" + payload


def _mp3(frames: list[bytes], v4: bool, xing_frames: int | None) -> bytes:
    body = b"".join(frames)
    tag = b"ID3" + bytes([4 if v4 else 3, 0, 0]) + _synchsafe(len(body)) + body
    header = b"\xff\xfb\x90\x64" + b"\x00" * 32
    if xing_frames is not None:
        header += b"Xing" + struct.pack(">II", 1, xing_frames)
    return tag + header


def _box(kind: bytes, payload: bytes) -> bytes:
    return struct.pack(">I", 8 + len(payload)) + kind + payload


def _data(text: bytes, dtype: int = 1) -> bytes:
    return _box(b"data", struct.pack(">II", dtype, 0) + text)


def test_id3v23_latin1_and_utf16():
    frames = [
        _frame("TIT2", b"\x00Sue\xf1o", False),
        _frame("TPE1", b"\x01" + "Ana、Bo".encode("utf-16"), False),
        _frame("TYER", b"\x002024", False),
        _frame("TBPM", b"\x00120", False),
        _frame("TXXX", b"\x00beaTunes_COLOR\x00a1b2c3", False),
    ]
    tags, err = parse_header(_mp3(frames, v4=False, xing_frames=1000), 5_000_000)
    assert err is None
    assert tags["title"] == "Sueño" and tags["tag_artist"] == "Ana、Bo"
    assert tags["release_date"] == "2024" and tags["bpm"] == "120" and tags["color"] == "a1b2c3"
    assert abs(tags["duration_seconds"] - 1000 * 1152 / 44100) < 1e-9


def test_id3v24_multi_value_and_constant_bit_rate():
    frames = [_frame("TDRC", b"\x032003-04-22\x001999", True), _frame("TCON", b"\x03Pop\x00Rock", True)]
    data = _mp3(frames, v4=True, xing_frames=None)
    tags, err = parse_header(data, 1_000_000)
    assert err is None and tags["release_date"] == "2003-04-22" and tags["genre"] == "Pop"
    audio_start = data.index(b"\xff\xfb")
    assert abs(tags["duration_seconds"] - (1_000_000 - audio_start) * 8 / 128000) < 1e-9


def test_m4a_atoms_freeform_latin1_and_duration():
    ilst = _box(
        b"ilst",
        _box(b"\xa9nam", _data("Café".encode()))
        + _box(b"tmpo", _data(struct.pack(">H", 97), 21))
        + _box(b"----", _box(b"mean", b"\x00" * 4 + b"com.apple.iTunes") + _box(b"name", b"\x00" * 4 + b"Tuning") + _data(b"-1.5"))
        + _box(b"----", _box(b"mean", b"\x00" * 4 + b"com.apple.iTunes") + _box(b"name", b"\x00" * 4 + b"beaTunes_SPECTRUM") + _data(b"caf\xe9;")),
    )
    meta = _box(b"meta", b"\x00" * 4 + _box(b"hdlr", b"\x00" * 8 + b"mdir" + b"\x00" * 12) + ilst)
    mdhd = _box(b"mdhd", b"\x00" * 12 + struct.pack(">II", 44100, 44100 * 200))
    hdlr = _box(b"hdlr", b"\x00" * 8 + b"soun" + b"\x00" * 12)
    moov = _box(b"moov", _box(b"mvhd", b"\x00" * 100) + _box(b"trak", _box(b"mdia", mdhd + hdlr)) + _box(b"udta", meta))
    data = _box(b"ftyp", b"M4A \x00\x00\x02\x00") + moov
    tags, err = parse_header(data, 9_000_000)
    assert err is None
    assert tags["title"] == "Café" and tags["bpm"] == "97" and tags["tuning"] == "-1.5"
    assert tags["spectrum"] == "café;" and tags["duration_seconds"] == 200.0
    untagged = _box(b"ftyp", b"M4A ") + _box(b"moov", _box(b"trak", _box(b"mdia", mdhd + hdlr)))
    tags, err = parse_header(untagged, 100)
    assert err is None and tags["duration_seconds"] == 200.0 and "title" not in tags


def test_rejects():
    assert parse_header(b"", 0)[1] == "zero bytes"
    assert parse_header(b"\xff\xd8\xff\xe0\x00\x10JFIF", 10)[1].startswith("starts with neither")
    full = _mp3([_frame("TIT2", b"\x00x" * 50, False)], v4=False, xing_frames=10)
    assert "runs past" in parse_header(full[:40], 1000)[1]
    no_frame = b"ID3\x03\x00\x00" + _synchsafe(12) + _frame("TIT2", b"\x00a", False)
    assert "no MPEG frame" in parse_header(no_frame, 100)[1]
    truncated_moov = _box(b"ftyp", b"M4A ") + struct.pack(">I", 5000) + b"moov" + b"\x00" * 20
    assert "runs past" in parse_header(truncated_moov, 100)[1]
