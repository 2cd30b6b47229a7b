"""Pure-Python brute-force versions of the catalog and rating analyses.

Written from the rules alone (no Spark), for comparing against the Spark jobs
on small inputs.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

OTHER = "其它"
REPORTS = ("actor", "director", "territory", "release_time", "type", "feature", "on_line_time",
           "user_rate", "territory_show", "type_show", "user_rate_show")


def tokens(s: str) -> list[str]:
    if s == "":
        return [""]
    rest = s.rstrip(",")
    if rest == "":
        return []
    return rest.split(",")


def territory(t):
    if not t:
        return None
    return OTHER if t[0] == "" else t[0]


def release_year(t, years):
    return t[1] if len(t) > 2 and t[1] in years else OTHER


def feature(t, features):
    return t[-1] if len(t) > 2 and t[-1] in features else OTHER


def runtime_bucket(p):
    rest = p.rstrip(":")
    parts = rest.split(":")
    if len(parts) < 2:
        return None
    return parts[0] + ":" + parts[1]


def popularity(hot):
    m = re.fullmatch(r"([+-]?)([0-9]+)(?:\.([0-9]+))?([万亿]?)", hot)
    if not m or "\n" in hot:
        return None
    sign, whole, frac, unit = m.group(1), m.group(2), m.group(3) or "", m.group(4)
    shift = {"万": 4, "亿": 8}.get(unit, 0)
    v = int(whole + (frac + "0" * 8)[:shift]) if shift else int(whole)
    v = -v if sign == "-" else v
    return v if -(2**63) <= v < 2**63 else None


def trunc_div(s, n):
    q = abs(s) // n
    return q if s >= 0 else -q


def reports(records, vocab):
    """records: list of dicts with the twelve fields (complete records only)."""
    genres, features, years = vocab
    counts = {r: Counter() for r in REPORTS}
    sums = {r: defaultdict(lambda: [0, 0]) for r in REPORTS}
    extra = {r: defaultdict(lambda: [0, 0]) for r in ("actor_show", "director_show", "release_time_show", "feature_show", "on_line_time_show")}
    for rec in records:
        t = tokens(rec["tags"])
        pop = popularity(rec["hot"])
        for a in tokens(rec["stars"]):
            counts["actor"][a] += 1
            if pop is not None:
                extra["actor_show"][a][0] += pop
                extra["actor_show"][a][1] += 1
        for d in tokens(rec["director"]):
            counts["director"][d] += 1
            if pop is not None:
                extra["director_show"][d][0] += pop
                extra["director_show"][d][1] += 1
        terr = territory(t)
        if terr is not None:
            counts["territory"][terr] += 1
        ry = release_year(t, years)
        counts["release_time"][ry] += 1
        g = [x for x in t if x in genres]
        for x in g:
            counts["type"][x] += 1
        fe = feature(t, features)
        counts["feature"][fe] += 1
        rb = runtime_bucket(rec["play_time"])
        if rb is not None:
            counts["on_line_time"][rb] += 1
        counts["user_rate"][rec["score"]] += 1
        if pop is not None:
            if terr is not None:
                sums["territory_show"][terr][0] += pop
                sums["territory_show"][terr][1] += 1
            for x in g:
                sums["type_show"][x][0] += pop
                sums["type_show"][x][1] += 1
            sums["user_rate_show"][rec["score"]][0] += pop
            sums["user_rate_show"][rec["score"]][1] += 1
            for name, key in (("release_time_show", ry), ("feature_show", fe), ("on_line_time_show", rb)):
                if key is not None:
                    extra[name][key][0] += pop
                    extra[name][key][1] += 1
    out = {}
    for r in REPORTS:
        if r.endswith("_show"):
            out[r] = {k: trunc_div(s, n) for k, (s, n) in sums[r].items()}
        else:
            out[r] = dict(counts[r])
    for r, d in extra.items():
        out[r] = {k: trunc_div(s, n) for k, (s, n) in d.items()}
    return out
