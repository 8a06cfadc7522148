"""Reader for the leading bytes of MP3 and M4A files.

Only what the track table needs is decoded: text frames of ID3v2.2-2.4
tags, the first MPEG audio frame (and its Xing/Info frame count) for the
duration of an MP3, and for an MP4 the ``ilst`` metadata atoms plus the
sound track's ``mdhd`` time scale and duration. Anything the bytes do not
support is reported as a reason instead of raising, so one bad file never
fails a task. Formats are recognised by content, not by file extension.

The functions here are plain Python over ``bytes`` and are called once per
file inside an Arrow-batched pandas UDF (see :mod:`tracksmith.sources.audio`).
"""

from __future__ import annotations

import struct

# ID3 frame ids (v2.3/2.4 and their v2.2 three-letter forms) -> tag field.
ID3_TEXT_FRAMES = {
    "TIT2": "title", "TT2": "title",
    "TPE1": "tag_artist", "TP1": "tag_artist",
    "TALB": "album", "TAL": "album",
    "TPE2": "tag_album_artist", "TP2": "tag_album_artist",
    "TCON": "genre", "TCO": "genre",
    "TDRC": "release_date",
    "TYER": "release_date_year", "TYE": "release_date_year",
    "TBPM": "bpm", "TBP": "bpm",
}
# MP4 ilst atoms -> tag field.
MP4_ATOMS = {
    b"\xa9nam": "title",
    b"\xa9ART": "tag_artist",
    b"\xa9alb": "album",
    b"aART": "tag_album_artist",
    b"\xa9gen": "genre",
    b"\xa9day": "release_date",
    b"tmpo": "bpm",
}
# User-defined text fields (ID3 TXXX description / MP4 freeform name) -> tag field.
CUSTOM_FIELDS = {
    "beaTunes_tempo_COLOR": "tempo_color",
    "beaTunes_SPECTRUM": "spectrum",
    "beaTunes_COLOR": "color",
    "beaTunes_tempo_timbre_COLOR": "tempo_timbre_color",
    "MOOD_DANCEABILITY": "danceability",
    "Tuning": "tuning",
}

TAG_FIELDS = [
    "title", "tag_artist", "album", "tag_album_artist", "genre", "release_date", "bpm",
    "tempo_color", "spectrum", "color", "tempo_timbre_color", "danceability", "tuning",
]

# MPEG-1 layer III bit rates (kbit/s) by index and sample rates (Hz) by version.
_L3_BITRATES = [0, 32, 40, 48, 56, 64, 80, 96, 112, 128, 160, 192, 224, 256, 320]
_SAMPLE_RATES = {3: [44100, 48000, 32000], 2: [22050, 24000, 16000], 0: [11025, 12000, 8000]}
# Bit rate assumed for an MP3 without a Xing frame count (constant 128 kbit/s).
CBR_BITS_PER_SECOND = 128000
SAMPLES_PER_FRAME = 1152
XING_SAMPLE_RATE = 44100


class Unreadable(Exception):
    """The bytes are not a supported audio header."""


def decode_freeform(raw: bytes) -> str:
    """User text stored as bytes: UTF-8 when valid, else Latin-1."""
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError:
        return raw.decode("latin-1")


def _synchsafe(b: bytes) -> int:
    return (b[0] & 0x7F) << 21 | (b[1] & 0x7F) << 14 | (b[2] & 0x7F) << 7 | (b[3] & 0x7F)


def _id3_text(payload: bytes) -> list[str]:
    """Values of an ID3 text frame (NUL separates multiple values)."""
    if not payload:
        return []
    enc, data = payload[0], payload[1:]
    if enc == 0:
        text = data.decode("latin-1")
    elif enc == 1:
        text = data.decode("utf-16") if data[:2] in (b"\xff\xfe", b"\xfe\xff") else data.decode("utf-16-le", "replace")
    elif enc == 2:
        text = data.decode("utf-16-be", "replace")
    elif enc == 3:
        text = data.decode("utf-8", "replace")
    else:
        raise Unreadable(f"unknown ID3 text encoding {enc}")
    return [value.removeprefix("\ufeff") for value in text.rstrip("\x00").split("\x00")]  # each may have its own byte-order mark


def _mpeg_frame_at(buf: bytes, i: int) -> tuple[int, int] | None:
    """(version id, sample rate) when a valid MPEG audio frame header starts at i."""
    if i + 4 > len(buf) or buf[i] != 0xFF or (buf[i + 1] & 0xE0) != 0xE0:
        return None
    version = (buf[i + 1] >> 3) & 0x03
    layer = (buf[i + 1] >> 1) & 0x03
    bitrate_idx = (buf[i + 2] >> 4) & 0x0F
    sr_idx = (buf[i + 2] >> 2) & 0x03
    if version == 1 or layer == 0 or bitrate_idx == 15 or sr_idx == 3:
        return None
    return version, _SAMPLE_RATES[version][sr_idx]


def _find_mpeg_frame(buf: bytes, start: int) -> int | None:
    i = buf.find(b"\xff", start)
    while i != -1:
        if _mpeg_frame_at(buf, i):
            return i
        i = buf.find(b"\xff", i + 1)
    return None


def _xing_frames(buf: bytes, frame: int) -> int | None:
    """Frame count of a Xing/Info header inside the first MPEG frame."""
    channel_mode = (buf[frame + 3] >> 6) & 0x03 if frame + 3 < len(buf) else 0
    offsets = (21, 36) if channel_mode == 3 else (36, 21)
    for off in offsets + (13,):
        p = frame + off
        if buf[p:p + 4] in (b"Xing", b"Info") and p + 12 <= len(buf):
            flags = struct.unpack(">I", buf[p + 4:p + 8])[0]
            if flags & 0x1:
                return struct.unpack(">I", buf[p + 8:p + 12])[0]
            return None
    return None


def _mp3_duration(buf: bytes, frame: int, length: int) -> float:
    frames = _xing_frames(buf, frame)
    if frames is not None:
        return frames * SAMPLES_PER_FRAME / XING_SAMPLE_RATE
    return max(length - frame, 0) * 8 / CBR_BITS_PER_SECOND


def _parse_id3(buf: bytes, length: int) -> dict:
    if len(buf) < 10:
        raise Unreadable("ID3 header truncated")
    major, flags = buf[3], buf[5]
    if major not in (2, 3, 4):
        raise Unreadable(f"unsupported ID3v2.{major}")
    size = _synchsafe(buf[6:10])
    end = 10 + size
    if end > len(buf):
        raise Unreadable("ID3 tag size runs past the stored bytes")
    # An unsynchronised tag has a zero byte after each FF: up to version 2.3 throughout, later in the frames' contents.
    tag = buf[10:end].replace(b"\xff\x00", b"\xff") if flags & 0x80 and major < 4 else buf[10:end]
    pos = 0
    if flags & 0x40 and major in (3, 4):
        ext = struct.unpack(">I", tag[:4])[0] if major == 3 else _synchsafe(tag[:4])
        pos += ext + (4 if major == 3 else 0)
    out: dict = {}
    id_len, hdr_len = (3, 6) if major == 2 else (4, 10)
    while pos + hdr_len <= len(tag):
        fid_raw = tag[pos:pos + id_len]
        if fid_raw[0] == 0:
            break  # padding
        if major == 2:
            fsize = int.from_bytes(tag[pos + 3:pos + 6], "big")
        elif major == 4:
            fsize = _synchsafe(tag[pos + 4:pos + 8])
        else:
            fsize = struct.unpack(">I", tag[pos + 4:pos + 8])[0]
        body_start = pos + hdr_len
        if body_start + fsize > len(tag):
            raise Unreadable(f"ID3 frame {fid_raw!r} runs past the tag")
        payload = tag[body_start:body_start + fsize]
        if major == 4:
            if tag[pos + 9] & 0x01:
                payload = payload[4:]  # the length that the content has when decoded
            if flags & 0x80 or tag[pos + 9] & 0x02:
                payload = payload.replace(b"\xff\x00", b"\xff")
        fid = fid_raw.decode("latin-1")
        if fid in ("TXXX", "TXX"):
            values = _id3_text(payload)
            if len(values) >= 2:
                field = CUSTOM_FIELDS.get(values[0])
                if field and field not in out:
                    out[field] = values[1]
        elif fid in ID3_TEXT_FRAMES:
            field = ID3_TEXT_FRAMES[fid]
            values = _id3_text(payload)
            if values and field not in out:
                out[field] = values[0]
        pos = body_start + fsize
    year = out.pop("release_date_year", None)
    if "release_date" not in out and year is not None:
        out["release_date"] = year
    frame = _find_mpeg_frame(buf, end)
    if frame is None:
        raise Unreadable("no MPEG frame header after the ID3 tag")
    out["duration_seconds"] = _mp3_duration(buf, frame, length)
    return out


def _boxes(buf: bytes, start: int, end: int):
    """Yield (type, payload start, box end) for the boxes in [start, end)."""
    pos = start
    while pos + 8 <= end:
        size, kind = struct.unpack(">I4s", buf[pos:pos + 8])
        hdr = 8
        if size == 1:
            if pos + 16 > end:
                raise Unreadable("MP4 box header truncated")
            size = struct.unpack(">Q", buf[pos + 8:pos + 16])[0]
            hdr = 16
        elif size == 0:
            size = end - pos
        if size < hdr or pos + size > end:
            raise Unreadable(f"MP4 box {kind!r} runs past the stored bytes")
        yield kind, pos + hdr, pos + size
        pos += size
    if pos != end and end - pos < 8 and any(buf[pos:end]):
        raise Unreadable("MP4 box header truncated")


def _find(buf: bytes, start: int, end: int, kind: bytes):
    for k, s, e in _boxes(buf, start, end):
        if k == kind:
            return s, e
    return None


def _ilst_data(buf: bytes, start: int, end: int) -> tuple[int, bytes] | None:
    for k, s, e in _boxes(buf, start, end):
        if k == b"data" and e - s >= 8:
            return struct.unpack(">I", buf[s:s + 4])[0] & 0xFFFFFF, buf[s + 8:e]
    return None


def _parse_ilst(buf: bytes, start: int, end: int, out: dict) -> None:
    for kind, s, e in _boxes(buf, start, end):
        if kind == b"----":
            name = None
            data = None
            for k2, s2, e2 in _boxes(buf, s, e):
                if k2 == b"name":
                    name = buf[s2 + 4:e2].decode("utf-8", "replace")
                elif k2 == b"data" and data is None and e2 - s2 >= 8:
                    data = buf[s2 + 8:e2]
            field = CUSTOM_FIELDS.get(name or "")
            if field and data is not None and field not in out:
                out[field] = decode_freeform(data)
            continue
        field = MP4_ATOMS.get(kind)
        if field is None or field in out:
            continue
        got = _ilst_data(buf, s, e)
        if got is None:
            continue
        dtype, payload = got
        if kind == b"tmpo" or dtype == 21:
            if len(payload) in (1, 2, 4, 8):
                out[field] = str(int.from_bytes(payload, "big", signed=dtype == 21))
            continue
        out[field] = payload.decode("utf-8", "replace")


def _meta_children_start(buf: bytes, s: int, e: int) -> int:
    """``meta`` is a full box (4 bytes of version/flags) in MP4, a plain box in QuickTime."""
    if s + 8 <= e and buf[s + 4:s + 8] in (b"hdlr", b"ilst", b"free"):
        return s
    return s + 4


def _parse_mp4(buf: bytes) -> dict:
    out: dict = {}
    moov = None
    for kind, s, e in _boxes(buf, 0, len(buf)):
        if kind == b"moov":
            moov = (s, e)
            break
    if moov is None:
        raise Unreadable("no moov box in the stored bytes")
    duration = None
    for kind, s, e in _boxes(buf, *moov):
        if kind == b"trak":
            mdia = _find(buf, s, e, b"mdia")
            if mdia is None:
                continue
            hdlr = _find(buf, *mdia, b"hdlr")
            mdhd = _find(buf, *mdia, b"mdhd")
            if hdlr is None or mdhd is None or buf[hdlr[0] + 8:hdlr[0] + 12] != b"soun":
                continue
            ms = mdhd[0]
            if buf[ms] == 1:
                timescale, dur = struct.unpack(">IQ", buf[ms + 20:ms + 32])
            else:
                timescale, dur = struct.unpack(">II", buf[ms + 12:ms + 20])
            if duration is None and timescale:
                duration = dur / timescale
        elif kind == b"udta":
            meta = _find(buf, s, e, b"meta")
            if meta is None:
                continue
            ilst = _find(buf, _meta_children_start(buf, *meta), meta[1], b"ilst")
            if ilst is not None:
                _parse_ilst(buf, *ilst, out)
    out["duration_seconds"] = duration
    return out


def parse_header(buf: bytes | None, length: int | None) -> tuple[dict | None, str | None]:
    """Parse leading file bytes; returns (tags, None) or (None, reason)."""
    if buf is None or len(buf) == 0:
        return None, "zero bytes"
    length = len(buf) if length is None else int(length)
    try:
        if buf[:3] == b"ID3":
            return _parse_id3(buf, length), None
        if _mpeg_frame_at(buf, 0):
            return {"duration_seconds": _mp3_duration(buf, 0, length)}, None
        if len(buf) >= 8 and buf[4:8] in (b"ftyp", b"moov", b"free", b"skip", b"wide", b"mdat"):
            return _parse_mp4(buf), None
        return None, "starts with neither an ID3v2 header, an MPEG frame sync nor an MP4 box"
    except Unreadable as e:
        return None, str(e)
    except (struct.error, IndexError, ValueError, UnicodeDecodeError) as e:
        return None, f"malformed header: {type(e).__name__}"
