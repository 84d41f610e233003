"""A plain-Python decoder of captured frames, written straight from the rules,
used as a brute-force reference for the Spark jobs on small tables."""

from __future__ import annotations

import datetime as dt
import re
import struct
import zoneinfo

import pyarrow.parquet as pq

BS, TAB, VT = "\x08", "\t", "\x0b"
IDLE = "&nbsp;\x0b \x0b"
LA = zoneinfo.ZoneInfo("America/Los_Angeles")
UTC = dt.timezone.utc
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
TIME = re.compile(r"([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\.([0-9]{1,9}) ([A-Za-z]{3}) ([0-9]{1,2})")
WS = "\t\n\x0b\x0c\r \u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000\ufeff"
NUM = r"[+-]?(?:Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
LEAD = re.compile(rf"[{re.escape(WS)}]*({NUM})")
WHOLE = re.compile(rf"[{re.escape(WS)}]*({NUM})[{re.escape(WS)}]*")
INT = re.compile(r"[ \t\n\x0b\x0c\r]*([+-]?[0-9]+)[ \t\n\x0b\x0c\r]*")


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def split_frame(body: str):
    if BS not in body:
        return None
    parts = body.split(BS)
    active, items = parts[0], parts[1].split(TAB)
    acts = [] if IDLE in active else active.split(TAB)
    done = items[1:]
    short = any(len(r.split(VT)) < 8 for r in acts + done)
    return items[0], acts, done, short


def call_time(text: str, fetched: dt.datetime, roll: bool = False):
    m = TIME.fullmatch(text)
    if not m or m.group(5).lower() not in MONTHS:
        return None
    h, mi, s, frac, mon, d = m.groups()
    month = MONTHS.index(mon.lower()) + 1
    ms = int((frac + "00")[:3])
    offset_f = fetched.astimezone(LA).utcoffset()

    def instant(year):
        try:
            local = dt.datetime(year, month, int(d), int(h), int(mi), int(s), ms * 1000)
        except ValueError:
            return None
        cands = []
        for fold in (0, 1):
            c = local.replace(tzinfo=LA, fold=fold).astimezone(UTC)
            if c.astimezone(LA).replace(tzinfo=None) == local and c not in cands:
                cands.append(c)
        if len(cands) == 2:
            for c in cands:
                if c.astimezone(LA).utcoffset() == offset_f:
                    return c
            return min(cands)
        return cands[0] if cands else local.replace(tzinfo=LA).astimezone(UTC)

    year = fetched.astimezone(LA).year
    value = instant(year)
    if roll and value is not None and (value - fetched) > dt.timedelta(days=1):
        value = instant(year - 1)
    return value


def dmr_id(label: str):
    m = re.search(r"[0-9]{4,}", label)
    if not m:
        return -1
    v = int(m.group(0))
    return v if v <= 2147483647 else None


def lenient(text: str):
    m = LEAD.match(text)
    return float(m.group(1)) if m else float("nan")


def loss(text: str):
    return lenient(text.replace("%", "", 1))


def duration(text: str):
    m = WHOLE.fullmatch(text)
    if not m:
        return None
    value = float(m.group(1))
    try:
        return struct.unpack("f", struct.pack("f", value))[0]
    except OverflowError:
        return float("inf") if value > 0 else float("-inf")


def int32(text):
    if text is None:
        return None
    m = INT.fullmatch(text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -2147483648 <= v <= 2147483647 else None


# Texts replaced in destinations and the names that listeners know, in order.
ALIASES = [
    ("Audio Test 2", "Audio Test"),
    ("BC 1", "BC"),
    ("Bridge 2", "Bridge"),
    ("California 1", "California"),
    ("Cascades 1", "Cascades"),
    ("I.84", "I-84 2"),
    ("Idaho 1", "Idaho"),
    ("Inland 1", "Inland"),
    ("Oregon 1", "Oregon"),
    ("PNWR 2", "PNWR"),
    ("Parrot 1", "Parrot"),
    ("SoCal 2", "SoCal"),
]


def talkgroup(dest: str) -> str:
    out = re.sub(r"(~2)?(-[0-9]+|\.CC(\..*)?)\Z", "", dest, count=1, flags=re.I | re.S)
    for old, new in ALIASES:
        out = out.replace(old, new)
    return out


def decode(frames: list[dict]):
    """Returns (rejects, calls, frame rows) following the feed rules."""
    rejects, calls, accepted = [], [], []
    for f in frames:
        sp = split_frame(f["body"])
        if sp is None:
            rejects.append((f["cbridge"], f["fetched_at"], None, "no_separator", f["body"]))
            continue
        cursor, acts, done, short = sp
        if short:
            rejects.append((f["cbridge"], f["fetched_at"], None, "short_record", f["body"]))
            continue
        accepted.append((f, cursor, acts, done))
        for pos, rec in enumerate(done):
            p = rec.split(VT)
            t = call_time(p[0], f["fetched_at"])
            dur = duration(p[1])
            peer, radio = dmr_id(p[2]), dmr_id(p[3])
            reason = "bad_time" if t is None else "bad_duration" if dur is None else "id_overflow" if (peer is None or radio is None) else None
            if reason:
                rejects.append((f["cbridge"], f["fetched_at"], pos, reason, rec))
                continue
            calls.append({
                "cbridge": f["cbridge"], "fetched_at": f["fetched_at"], "update_number": cursor, "pos": pos,
                "time": t, "duration": dur, "source_peer": p[2], "peer_id": peer, "source_radio": p[3],
                "radio_id": radio, "dest_group": p[4], "talkgroup": talkgroup(p[4]), "site": p[6],
                "rssi": lenient(p[5]), "loss_rate": loss(p[7]),
            })
    return rejects, calls, accepted
