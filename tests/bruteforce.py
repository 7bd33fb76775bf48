"""Plain-Python restatements of the history rules, used as brute-force checks.

They read whole tables into memory and loop over rows, which is fine for
the small test tables and keeps them independent of the Spark code.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from collections import defaultdict
from decimal import Decimal, InvalidOperation
from html.parser import HTMLParser

WS = re.compile(r"^\s+|\s+$")
ALL_WS = re.compile(r"\s")


def trim(s):
    return None if s is None else WS.sub("", s)


def decode(content: bytes):
    try:
        text = content.decode("utf-8")
        enc = "utf-8-bom" if content.startswith(b"\xef\xbb\xbf") else "utf-8"
        return enc, text.lstrip("﻿") if text.startswith("﻿") else text
    except UnicodeDecodeError:
        try:
            return "cp950", content.decode("cp950")
        except UnicodeDecodeError:
            return None, None


def header_positions(header):
    def first(pred):
        for i, h in enumerate(header):
            if h is not None and pred(h):
                return i
        return None
    d = first(lambda h: "date" in h.lower())
    return {
        "date": 0 if d is None else d,
        "band": first(lambda h: "持股" in h or "級" in h),
        "holders": first(lambda h: "人數" in h or "股東" in h),
        "shares": first(lambda h: "股數" in h and "比例" not in h),
        "pct": first(lambda h: "比例" in h),
        "seq": first(lambda h: "序" in h),
        "code": first(lambda h: h == "stock_id"),
    }


def _num(text, whole: bool):
    if text is None:
        return None
    t = text.replace(",", "")
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    if whole:
        return int(d) if d == d.to_integral_value() else None
    q = d.quantize(Decimal("0.01")) if d == d.quantize(Decimal("0.01")) else None
    return q


def parse_date(text):
    if text is None:
        return None
    for pat, fmt in ((r"\d{8}", "%Y%m%d"), (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d")):
        if re.fullmatch(pat, text):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                return None
    return None


def load(files):
    """files: list of (path, written_at, content) -> (rows, problems, profiles)."""
    rows, problems, profiles = [], {}, {}
    for path, written_at, content in files:
        enc, text = decode(bytes(content))
        if text is None:
            problems[path] = "undecodable"
            profiles[path] = (None, None, None)
            continue
        lines = re.split(r"\r?\n", text)
        ending = "crlf" if re.match(r"^[^\n]*\r\n", text) else "lf"
        body = [ln for ln in lines[1:] if ln != ""]
        profiles[path] = (enc, ending, len(body))
        header = [trim(h) for h in next(csv.reader(io.StringIO(lines[0])))] if lines[0] else [""]
        pos = header_positions(header)
        if pos["band"] is None or pos["holders"] is None or pos["pct"] is None:
            problems[path] = "missing_column"
            continue
        for n, line in enumerate(body, start=1):
            fields = next(csv.reader(io.StringIO(line)), [])

            def cell(k):
                i = pos[k]
                if i is None or i >= len(fields):
                    return None
                return trim(fields[i])
            date_text = cell("date")
            code = cell("code")
            rows.append({
                "path": path, "line_no": n, "stock_id": code if code else None,
                "date": parse_date(date_text), "date_text": date_text if date_text else None,
                "seq": _num(cell("seq"), True), "band_label": cell("band"),
                "holders": _num(cell("holders"), True), "shares": _num(cell("shares"), True),
                "pct": _num(cell("pct"), False), "written_at": written_at,
            })
    return rows, problems, profiles


def lower_bound(label):
    if label is None:
        return 0
    t = label.replace(",", "").split("以上")[0].split("-")[0]
    t = trim(t)
    return int(t) if re.fullmatch(r"[+-]?\d{1,18}", t or "") else 0


def is_summary(label, as_written=False):
    if label is None:
        return False
    t = label if as_written else ALL_WS.sub("", label)
    return "合計" in t or "調整" in t


def in_main(path):
    return re.search(r"(^|/)history/[^/]+$", path) is not None


def metrics(rows, as_written=False):
    """(stock_id, date) -> dict of the seven metrics plus the raw tier sums."""
    seen = set()
    groups = defaultdict(list)
    for r in rows:
        if r["date"] is None or is_summary(r["band_label"], as_written):
            continue
        key = (r["stock_id"], r["date"], r["band_label"], r["holders"], r["pct"])
        if key in seen:
            continue
        seen.add(key)
        groups[(r["stock_id"], r["date"])].append(r)
    bounds = {"100": 100001, "400": 400001, "1000": 1000001}
    hb = {"100": 10, "400": 12, "1000": 15} if as_written else bounds
    out = {}
    for k, rs in groups.items():
        lbs = [lower_bound(r["band_label"]) for r in rs]
        if not any(lb >= 100001 for lb in lbs):
            continue
        raw = {}
        for t, b in bounds.items():
            vals = [float(r["pct"] or 0) for r, lb in zip(rs, lbs) if lb >= b]
            raw[t] = float(sum(Decimal(str(v)) for v in vals)) if vals else None
        total = sum(r["holders"] or 0 for r in rs)
        capped = {t: (None if v is None else min(v, 100.0)) for t, v in raw.items()}
        if capped["400"] is not None and capped["1000"] is not None and capped["400"] < capped["1000"]:
            capped["400"] = capped["1000"]
        if capped["100"] is not None and capped["400"] is not None and capped["100"] < capped["400"]:
            capped["100"] = capped["400"]
        hp = {}
        for t, b in hb.items():
            h = sum(r["holders"] or 0 for r, lb in zip(rs, lbs) if lb >= b)
            hp[t] = h / total * 100 if total else 0.0
        out[k] = {"pct_100": capped["100"], "pct_400": capped["400"], "pct_1000": capped["1000"],
                  "holder_pct_100": hp["100"], "holder_pct_400": hp["400"], "holder_pct_1000": hp["1000"],
                  "total_holders": total, "raw": raw}
    return out


# ---- pages --------------------------------------------------------------------

class _Page(HTMLParser):
    """Tables as rows of (tag, text) cells, and the dates that the page's date list offers."""

    def __init__(self, html):
        super().__init__()
        self.tables, self.offers = [], []
        self._cell = self._dates = False
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        attrs = dict(attrs)
        if tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables and self.tables[-1]:
            self.tables[-1][-1].append([tag, ""])
            self._cell = True
        elif tag == "select":
            self._dates = attrs.get("id") == "scaDate"
        elif tag == "option" and self._dates:
            self.offers.append(attrs.get("value") or "")

    def handle_endtag(self, tag):
        if tag in ("td", "th", "tr", "table"):
            self._cell = False
        elif tag == "select":
            self._dates = False

    def handle_data(self, data):
        if self._cell:
            self.tables[-1][-1][-1][1] += data


def _texts(row, tag):
    return [trim(text.replace("\xa0", " ")) for kind, text in row if kind == tag]


def page_rows(pages):
    """pages: list of (page_id, stock_id, query_date, html) -> list of row dicts."""
    words = {"seq": "序", "band_label": "級", "holders": "人數", "shares": "股數", "pct": "比例"}
    out = []
    for page_id, stock_id, query_date, html in pages:
        table = next((t for t in _Page(html).tables if len(t) > 10), None)
        header = _texts(table[0], "th") if table else []
        if not header:
            continue
        place = {k: next((i for i, name in enumerate(header) if w in name), None) for k, w in words.items()}
        full = [cells for cells in (_texts(r, "td") for r in table[1:]) if len(cells) >= len(header)]
        for n, cells in enumerate(full, 1):
            out.append({"page_id": page_id, "row_no": n, "stock_id": stock_id, "date": parse_date(query_date),
                        **{k: None if i is None else cells[i] for k, i in place.items()}})
    return out


def page_dates(pages):
    offers = {(page_id, value) for page_id, _, _, html in pages for value in _Page(html).offers}
    dates = {(page_id, parse_date(v)) for page_id, v in offers if re.fullmatch(r"\d{8}", v)}
    return {(page_id, d) for page_id, d in dates if d is not None}
