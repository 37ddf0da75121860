"""A sequential, pure-Python replay of the payroll rules, used only as a test oracle.

It processes operation rows one at a time in processing order, as the
rules describe it, on inputs small enough for a test.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

LIMITS = {"Diurno": 8, "Vespertino": 7, "Nocturno": 6}


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def r2(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def minutes(entry, exit_):
    if entry is None or exit_ is None:
        return None
    a = entry.replace(second=0, microsecond=0)
    b = exit_.replace(second=0, microsecond=0)
    return int((b - a).total_seconds() // 60)


def micro(mins):
    if mins is None:
        return None
    q = abs(mins) * 1_000_000 // 60
    return q if mins >= 0 else -q


def greedy(dates):
    weeks = []
    for d in sorted(dates):
        if not weeks or d > weeks[-1] + dt.timedelta(days=6):
            weeks.append(d)
    return weeks


class Replay:
    def __init__(self, folder: str, all_days: bool = False):
        self.folder = folder
        self.t = {n: load(folder, n) for n in (
            "positions", "shift_types", "holidays", "deduction_types", "app_users", "hire_ops",
            "removal_ops", "deduction_ops", "shift_ops", "clock_marks")}
        self.run(all_days)

    def run(self, all_days: bool):
        t = self.t
        wages = {p["position_name"]: p["hourly_wage"] for p in t["positions"]}
        users = {u["username"] for u in t["app_users"]}

        def order(r):
            return r["op_date"], r["source_file"], r["seq"]

        # hires
        self.hires = []
        docs, emps = set(), {}
        for h in sorted(t["hire_ops"], key=order):
            if h["position_name"] not in wages:
                reason = "unknown_position"
            elif h["user_type"] is None:
                reason = "missing_user_type"
            elif h["doc"] is None or h["username"] is None:
                reason = "missing_key"
            elif h["doc"] in docs:
                reason = "duplicate_doc"
            elif h["username"] in users:
                reason = "duplicate_username"
            else:
                reason = None
                docs.add(h["doc"])
                users.add(h["username"])
                emps[h["doc"]] = {"hired_on": h["op_date"], "wage": wages[h["position_name"]],
                                  "removed_on": None, "position": h["position_name"]}
            self.hires.append((h["source_file"], h["op_date"], h["seq"], h["doc"], h["username"],
                               reason is None, reason))
        for r in sorted(t["removal_ops"], key=order):
            e = emps.get(r["doc"])
            if e and e["hired_on"] <= r["op_date"] and e["removed_on"] is None:
                e["removed_on"] = r["op_date"]
        self.emps = emps
        # deductions
        types = {d["deduction_name"]: d for d in t["deduction_types"]}
        assoc = {}
        for doc, e in emps.items():
            for d in t["deduction_types"]:
                if d["is_mandatory"]:
                    assoc[(doc, d["deduction_type_id"])] = [e["hired_on"], None, d["rate"] * 100, True]
        for r in sorted(t["deduction_ops"], key=lambda r: (r["op_date"], r["action"] != "attach",
                                                           r["source_file"], r["seq"])):
            e = emps.get(r["doc"])
            ty = types.get(r["deduction_name"])
            if r["action"] == "attach":
                if e and e["hired_on"] <= r["op_date"] and ty and r["fixed_amount"] is not None:
                    key = (r["doc"], ty["deduction_type_id"])
                    if key not in assoc:
                        assoc[key] = [r["op_date"], None, r["fixed_amount"], False]
            elif r["action"] == "detach" and ty:
                a = assoc.get((r["doc"], ty["deduction_type_id"]))
                if a and a[1] is None and r["op_date"] >= a[0]:
                    a[1] = r["op_date"]
        self.assoc = assoc
        # commitment fixed point, literally as specified
        nodes = set()
        for n in ("hire_ops", "removal_ops", "deduction_ops", "shift_ops", "clock_marks"):
            nodes |= {(r["source_file"], r["op_date"]) for r in t[n]}

        def emp_ok(r):
            e = emps.get(r["doc"])
            return (r["doc"] is not None and r["entry_time"] is not None and e is not None
                    and e["hired_on"] <= r["op_date"] and (e["removed_on"] is None or e["removed_on"] > r["op_date"]))

        clocks = t["clock_marks"]
        failed = set() if all_days else {(r["source_file"], r["op_date"]) for r in clocks if not emp_ok(r)}
        while True:
            weeks = greedy({d for (_, d) in nodes - failed})
            wk = {ws + dt.timedelta(days=i): ws for ws in weeks for i in range(7)}
            new = set()
            for r in clocks:
                node = (r["source_file"], r["op_date"])
                if node in failed or not emp_ok(r):
                    continue
                ws = wk.get(r["entry_time"].date())
                if ws is None or ws > r["op_date"]:
                    new.add(node)
            if not new or all_days:
                break
            failed |= new
        self.failed, self.weeks, self.week_of = failed, weeks, wk
        self.admitted = []
        for r in clocks:
            node = (r["source_file"], r["op_date"])
            if node not in failed and emp_ok(r):
                ws = wk.get(r["entry_time"].date())
                if ws is not None and ws <= r["op_date"]:
                    self.admitted.append(dict(r, week_start=ws))
        # shifts (counting rows in processing order)
        shift_names = {s["shift_name"] for s in t["shift_types"]}
        self.shift_rows = []
        for r in sorted(t["shift_ops"], key=order):
            node = (r["source_file"], r["op_date"])
            e = emps.get(r["doc"])
            if node in failed or not e or e["hired_on"] > r["op_date"] or (
                    e["removed_on"] is not None and e["removed_on"] <= r["op_date"]):
                continue
            if r["shift_name"] not in shift_names or r["week_start"] is None:
                continue
            ws = wk.get(r["week_start"])
            if ws is None or ws > r["op_date"]:
                continue
            self.shift_rows.append((r["doc"], ws, r["shift_name"], r["op_date"]))
        final = {}
        for doc, ws, name, d in self.shift_rows:
            final[(doc, ws)] = name
        self.final_shift = final
        # closes
        committed_dates = {d for (_, d) in nodes - failed}
        first = min((r["op_date"] for r in self.admitted), default=None)
        self.closes = [] if first is None else sorted(
            c for c in committed_dates if c.isoweekday() == 4 and c >= first)
        hol = {h["holiday_date"] for h in t["holidays"]}
        self.weekly = {}
        for c in self.closes:
            W = wk[c]
            asof = {}
            for doc, ws, name, d in self.shift_rows:
                if ws == W and d <= c:
                    asof[doc] = name
            sums = defaultdict(lambda: [0, 0, 0])
            for r in self.admitted:
                if r["week_start"] != W or r["op_date"] > c or r["doc"] not in asof:
                    continue
                uh = micro(minutes(r["entry_time"], r["exit_time"]))
                lim = LIMITS.get(asof[r["doc"]], 8) * 1_000_000
                h = uh or 0
                s = sums[r["doc"]]
                if r["entry_time"].date() in hol:
                    s[2] += h
                else:
                    s[0] += min(h, lim)
                    s[1] += max(h - lim, 0)
            for doc, (o, x, hh) in sums.items():
                w = emps[doc]["wage"]
                m = Decimal(1_000_000)
                gross_e = Decimal(o) / m * w + Decimal(x) / m * w * Decimal("1.5") + Decimal(hh) / m * w * 2
                gross, ccss = r2(gross_e), r2(gross_e * Decimal("0.1067"))
                vol = Decimal(0)
                lines = [("ccss", 1, ccss)]
                for (d2, ty), (a, dis, v, _) in self.assoc.items():
                    if d2 == doc and a <= c and (dis is None or dis > c):
                        amt = v if v > 1 else gross * v
                        vol += amt
                        lines.append(("voluntary", ty, r2(amt)))
                self.weekly[(doc, W)] = dict(
                    close_date=c, shift_name=asof[doc],
                    hours=tuple(int(r2(Decimal(v) / m)) for v in (o, x, hh)),
                    gross=gross, ccss=ccss, total=r2(ccss + vol), net=r2(gross - ccss - vol), lines=lines)
        # month closes: sequential fold
        self.monthly = {}
        month_closes = [c for c in self.closes if (c + dt.timedelta(days=1)).month != c.month]
        credits = defaultdict(int)
        for m in month_closes:
            for (doc, W), row in sorted(self.weekly.items(), key=lambda kv: kv[1]["close_date"]):
                pair = (doc, W.replace(day=1))
                if row["close_date"] <= m and pair not in self.monthly:
                    rows = [r for (d2, W2), r in self.weekly.items()
                            if d2 == doc and W2.replace(day=1) == pair[1] and r["close_date"] <= m]
                    self.monthly[pair] = dict(rolled_on=m, gross=sum(r["gross"] for r in rows),
                                              total=sum(r["total"] for r in rows), net=sum(r["net"] for r in rows),
                                              weeks=len(rows))
            for doc, e in emps.items():
                if (e["removed_on"] is None or e["removed_on"] > m) and any(
                        p[0] == doc and v["rolled_on"] <= m for p, v in self.monthly.items()):
                    credits[doc] += 1
        self.credits = credits
