"""Plain-Python versions of every job, written straight from the definitions.

They read the Parquet tables with pyarrow, loop over rows and use exact arithmetic where a
decision depends on it. They are slow and only meant for the small test tables; the Spark
jobs are compared against them.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
import string
import unicodedata
from collections import Counter, defaultdict
from datetime import date, datetime, timezone
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq

TOKEN = re.compile(r"""[.,!?;"]|[#@]?[a-z0-9_-]+(?:'[a-z]{1,3})?""")
AZ = string.ascii_lowercase


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


# ---------------------------------------------------------------- statistics helpers


def pop_stats(values):
    vals = [v for v in values if v is not None]
    n = len(vals)
    if n == 0:
        return n, None, None
    m = math.fsum(vals) / n
    return n, m, math.sqrt(math.fsum((v - m) ** 2 for v in vals) / n)


def _betacf(a, b, x):
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc(a, b, x):
    """Regularized incomplete beta I_x(a, b) by its continued fraction."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1) / (a + b + 2):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbt) * _betacf(b, a, 1 - x) / b


def t_pvalue(t, dof):
    if t is None or dof is None or dof <= 0 or (isinstance(t, float) and math.isnan(t)):
        return None
    if math.isinf(t):
        return 0.0
    if t * t >= dof:
        return betainc(dof / 2.0, 0.5, dof / (dof + t * t))
    return 1.0 - betainc(0.5, dof / 2.0, t * t / (dof + t * t))


# ---------------------------------------------------------------- text


def word_count(texts):
    c = Counter()
    for t in texts:
        if t is not None:
            c.update(t.lower().split())
    return {w: n for w, n in c.items()}


def text_word_count(folder):
    return word_count(r["text"] for r in rows(folder, "text_records"))


def review_word_count(folder):
    return word_count(r["review_text"] for r in rows(folder, "reviews"))


def whitespace_tokens(folder):
    out = {}
    for r in rows(folder, "text_records"):
        if r["text"] is not None:
            for i, w in enumerate(r["text"].lower().split()):
                out[(r["doc_id"], i)] = w
    return out


def review_tokens(folder):
    out = {}
    for r in rows(folder, "reviews"):
        if r["review_text"] is not None:
            for i, w in enumerate(TOKEN.findall(r["review_text"].lower())):
                out[(r["review_id"], i)] = w
    return out


def token_count(folder):
    c = Counter()
    for r in rows(folder, "reviews"):
        if r["review_text"] is not None:
            c.update(TOKEN.findall(r["review_text"].lower()))
    return dict(c)


def vocabulary(folder, k=1000):
    counts = token_count(folder)
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:k]
    return {i + 1: (w, n) for i, (w, n) in enumerate(top)}


def is_letter(ch):
    return unicodedata.category(ch).startswith("L")


def letter_counts(folder, fill=AZ):
    out = {}
    for r in rows(folder, "text_records"):
        if r["text"] is None:
            continue
        c = Counter(ch for ch in r["text"].lower() if is_letter(ch))
        for f in fill:
            c.setdefault(f, 0)
        for letter, n in c.items():
            out[(r["doc_id"], letter)] = n
    return out


def letter_stats(folder, fill=AZ, by_source=False):
    src = {r["doc_id"]: r["source"] for r in rows(folder, "text_records")}
    groups = defaultdict(list)
    for (doc, letter), n in letter_counts(folder, fill).items():
        key = (src[doc], letter) if by_source else letter
        groups[key].append(n)
    return {k: pop_stats(v) for k, v in groups.items()}


def merge_moments(folder):
    seen = {}
    for r in rows(folder, "partial_moments"):
        seen[r["summary_id"]] = r
    groups = defaultdict(list)
    for r in seen.values():
        groups[r["grp"]].append(r)
    out = {}
    for g, parts in groups.items():
        live = [p for p in parts if p["n"] > 0 and p["mean"] is not None and p["std"] is not None]
        N = sum(p["n"] for p in live)
        if N == 0:
            out[g] = (0, None, None)
            continue
        m = math.fsum(p["n"] * p["mean"] for p in live) / N
        ss = math.fsum(p["n"] * (p["std"] ** 2 + (p["mean"] - m) ** 2) for p in live)
        out[g] = (N, m, math.sqrt(ss / N))
    return out


# ---------------------------------------------------------------- transactions


def h60(key: str) -> int:
    return int(hashlib.md5(key.encode("utf-8")).hexdigest()[:15], 16)


def bucket(key: str) -> int:
    return h60(key) % 1_000_000


def txns(folder):
    return rows(folder, "transactions")


def moments(folder):
    return pop_stats(r["amount"] for r in txns(folder))


def per_user_moments(folder):
    g = defaultdict(list)
    for r in txns(folder):
        g[r["user_id"]].append(r["amount"])
    return {u: pop_stats(v) for u, v in g.items()}


def standardize_amounts(folder):
    stats = per_user_moments(folder)
    out = []
    for r in txns(folder):
        n, m, s = stats[r["user_id"]]
        z = None
        if r["amount"] is not None and s is not None and s > 0:
            z = (r["amount"] - m) / s
        out.append((r["txn_id"], r["user_id"], r["amount"], z))
    return out


def distinct_keys(folder):
    n, ids = Counter(), defaultdict(set)
    for r in txns(folder):
        n[r["user_id"]] += 1
        ids[r["user_id"]].add(r["txn_id"])
    return {u: (n[u], len(ids[u])) for u in n}


def exact_keys(keys, fraction):
    keys = sorted(set(keys), key=lambda k: (h60(k), k.encode()))
    return keys[: int(math.floor(fraction * len(keys)))]


def hash_keys(keys, fraction):
    t = int(round(fraction * 1_000_000))
    return {k for k in set(keys) if bucket(k) < t}


def sample_stats(rows_, keys):
    keys = set(keys)
    vals = [r["amount"] for r in rows_ if r["user_id"] in keys]
    present = {r["user_id"] for r in rows_ if r["user_id"] in keys}
    return present, pop_stats(vals)


def exact_sample_stats(folder, fraction=0.01):
    rs = txns(folder)
    keys = exact_keys([r["user_id"] for r in rs], fraction)
    _, st = sample_stats(rs, keys)
    return (len(keys),) + st


def hash_sample_stats(folder, fraction=0.01):
    rs = txns(folder)
    present, st = sample_stats(rs, hash_keys([r["user_id"] for r in rs], fraction))
    return (len(present),) + st


def first_per_key(rs):
    first = {}
    for r in rs:
        cur = first.get(r["user_id"])
        if cur is None or (r["txn_time"], r["txn_id"]) < (cur["txn_time"], cur["txn_id"]):
            first[r["user_id"]] = r
    return first


def hash_sample_stats_first(folder, fraction=0.01):
    rs = txns(folder)
    keys = hash_keys([r["user_id"] for r in rs], fraction)
    first = first_per_key([r for r in rs if r["user_id"] in keys])
    return (len(first),) + pop_stats(r["amount"] for r in first.values())


def sweep(rs, fractions=(0.02, 0.005)):
    out = {}
    users = [r["user_id"] for r in rs]
    for f in fractions:
        keys = exact_keys(users, f)
        _, st = sample_stats(rs, keys)
        out[("exact", f)] = (len(keys),) + st
        present, st = sample_stats(rs, hash_keys(users, f))
        out[("hash", f)] = (len(present),) + st
    return out


def hash_sampler_spread(folder, fractions=(0.02, 0.005), seeds=range(1, 33)):
    rs = txns(folder)
    users = {r["user_id"] for r in rs}
    out = {}
    for f in fractions:
        t = int(round(f * 1_000_000))
        means, stds = [], []
        for seed in seeds:
            keys = {u for u in users if h60(f"{seed}:{u}") % 1_000_000 < t}
            _, (n, m, s) = sample_stats(rs, keys)
            if n:
                means.append(m)
                stds.append(s)
        pm, ps = pop_stats(means)[1:], pop_stats(stds)[1:]
        pop = pop_stats(r["amount"] for r in rs)
        out[f] = (len(list(seeds)), len(list(seeds)) - len(means), pm[0], pm[1],
                  min(means, default=None), max(means, default=None), ps[0], ps[1], pop[1], pop[2])
    return out


def hash_sample_daily(folder, fraction=0.02):
    """{day: (n, mean, std, sample_keys, sample_n, sample_mean, sample_std)} by UTC day."""
    t = int(round(fraction * 1_000_000))
    days = defaultdict(list)
    for r in txns(folder):
        ts = r["txn_time"]
        day = (ts.astimezone(timezone.utc) if ts.tzinfo is not None else ts).date()
        days[day].append(r)
    out = {}
    for day, rs in days.items():
        chosen = [r for r in rs if bucket(r["user_id"]) < t]
        keys = {r["user_id"] for r in chosen}
        out[day] = pop_stats(r["amount"] for r in rs) + (len(keys),) + pop_stats(r["amount"] for r in chosen)
    return out


def parse_csv_line(line):
    if line is None:
        return None
    body = line[:-1] if line.endswith("\r") else line
    f = body.split(",")
    if len(f) != 4:
        return None
    seq, day, user, amount = f
    if not re.fullmatch(r"[+-]?[0-9]+", seq):
        return None
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
        return None
    try:
        d = date.fromisoformat(day)
    except ValueError:
        return None
    user = user.strip(" ")
    if not user:
        return None
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", amount):
        return None
    return int(seq), d, user, float(amount)


def ingest_transaction_csv(folder):
    out = {}
    for r in rows(folder, "txn_lines"):
        p = parse_csv_line(r["line"])
        out[r["line_no"]] = (None, None, None, None, True) if p is None else p + (False,)
    return out


def csv_sample_stats(folder):
    good = [
        {"user_id": p[2], "amount": p[3]}
        for p in (parse_csv_line(r["line"]) for r in rows(folder, "txn_lines"))
        if p is not None
    ]
    return sweep(good)


# ---------------------------------------------------------------- sets and matrices


def set_members(folder):
    return {
        (r["set_id"], i): (r["label"], e)
        for r in rows(folder, "member_sets")
        for i, e in enumerate(r["members"])
    }


def set_difference(folder, singletons=False):
    labels = defaultdict(list)
    for r in rows(folder, "member_sets"):
        for e in r["members"]:
            if e is not None:
                labels[e].append(r["label"])
    if singletons:
        return {e for e, ls in labels.items() if len(ls) == 1 and ls[0] == "R"}
    return {e for e, ls in labels.items() if "R" in ls and all(x == "R" for x in ls)}


def to_coordinates(folder):
    out = {}
    for r in rows(folder, "dense_matrix"):
        for j, v in enumerate(r["vals"] or []):
            if v is not None and v != 0:
                out[(r["matrix"], r["row_id"], j)] = v
    return out


def matrix_row_stats(folder):
    g = defaultdict(lambda: [0, 0, 0])
    for r in rows(folder, "dense_matrix"):
        s = g[r["matrix"]]
        vals = r["vals"] or []
        s[0] += 1
        s[1] += sum(1 for v in vals if v is not None and v != 0)
        s[2] = max(s[2], len(vals))
    return {k: tuple(v) for k, v in g.items()}


# ---------------------------------------------------------------- reviews and associations


def parse_review_line(line):
    try:
        obj = json.loads(line.strip(" \t\n\r"))
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, dict):
        return None

    def typed(name, ok):
        v = obj.get(name)
        return v if v is not None and ok(v) else None

    def is_num(v):
        return isinstance(v, (int, float)) and not isinstance(v, bool)

    secs = typed("unixReviewTime", lambda v: isinstance(v, int) and not isinstance(v, bool))
    overall = typed("overall", is_num)
    return {
        "reviewer_id": typed("reviewerID", lambda v: isinstance(v, str)),
        "asin": typed("asin", lambda v: isinstance(v, str)),
        "overall": None if overall is None else float(overall),
        "verified": typed("verified", lambda v: isinstance(v, bool)),
        "review_text": typed("reviewText", lambda v: isinstance(v, str)),
        "review_time": None if secs is None else datetime.fromtimestamp(secs, tz=timezone.utc),
    }


def ingest_review_json(folder):
    out = {}
    for r in rows(folder, "review_lines"):
        p = parse_review_line(r["line"])
        out[r["line_id"]] = (p, p is None)
    return out


def association_rows(records, k=1000, match="token", vocab=None):
    """records: dicts with id, text, y, z. Returns vocab list and dense per-word arrays.

    ``vocab`` fixes the words instead of taking the k most frequent in ``records``.
    """
    if vocab is None:
        counts = Counter()
        for r in records:
            if r["text"] is not None:
                counts.update(TOKEN.findall(r["text"].lower()))
        vocab = [w for w, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:k]]
    valid = []
    for r in records:
        if r["text"] is None or r["y"] is None or r["z"] is None:
            continue
        low = r["text"].lower()
        toks = TOKEN.findall(low)
        if toks:
            valid.append((r, low, toks))
    y = np.array([float(r["y"]) for r, _, _ in valid])
    z = np.array([1.0 if r["z"] else 0.0 for r, _, _ in valid])
    xs = {}
    for w in vocab:
        if match == "token":
            xs[w] = np.array([toks.count(w) / len(toks) for _, _, toks in valid])
        else:
            xs[w] = np.array([low.count(w) / len(toks) for _, low, toks in valid])
    return vocab, valid, xs, y, z


def fit_word(x, y, z, model, variance="ols"):
    n = len(y)

    def corr(a, b):
        if np.all(a == a[0]) or np.all(b == b[0]):
            return None
        da, db = a - a.mean(), b - b.mean()
        sa, sb = math.fsum(da * da), math.fsum(db * db)
        if sa <= 0 or sb <= 0:
            return None
        return math.fsum(da * db) / math.sqrt(sa * sb)

    rxy = corr(x, y)
    z_const = np.all(z == z[0]) if n else True
    if model == "controlled" and not z_const:
        rxz, rzy = corr(x, z), corr(z, y)
        dof = n - 3
        if rxy is None or rxz is None or rzy is None:
            return None, None, dof, None
        d = 1 - rxz * rxz
        if d <= 1e-12:
            return None, None, dof, None
        beta = (rxy - rxz * rzy) / d
        r2 = (rxy * rxy + rzy * rzy - 2 * rxy * rzy * rxz) / d
        vif = 1 / d
    else:
        dof = n - 2
        if rxy is None:
            return None, None, dof, None
        beta, r2, vif = rxy, rxy * rxy, 1.0
    if dof <= 0:
        return None, None, dof, None
    if variance == "ols":
        resid = 1 - r2
        t = beta / math.sqrt(resid * vif / dof) if resid > 1e-12 else math.copysign(math.inf, beta)
    else:
        t = beta / math.sqrt(n * (1 + r2) / dof)
    return beta, t, dof, t_pvalue(t, dof)


def word_associations(records, model="simple", match="token", variance="ols", k=1000):
    vocab, valid, xs, y, z = association_rows(records, k, match)
    out = {}
    for w in vocab:
        beta, t, dof, p = fit_word(xs[w], y, z, model, variance)
        out[w] = [len(valid), beta, t, dof, p]
    m = sum(1 for v in out.values() if v[4] is not None)
    for v in out.values():
        v.append(None if v[4] is None else min(1.0, v[4] * m))
    return out


def word_associations_by_year(folder, k=1000):
    """{(year, model, word): [n, beta, t, dof, p, p_bonferroni]} with a corpus-wide vocabulary."""
    return grouped_associations(review_records(folder, with_year=True), "year", k)


def word_associations_by_category(folder, k=1000):
    """The same by product category, with a row for every word."""
    category = {r["asin"]: r["category"] for r in rows(folder, "products")}
    records = [rec | {"category": category.get(r["asin"])} for rec, r in zip(review_records(folder), rows(folder, "reviews"), strict=True)]
    return grouped_associations(records, "category", k, every_word=True)


def grouped_associations(records, by, k, every_word=False):
    vocab, _, _, _, _ = association_rows(records, k)
    out = {}
    for group in {r[by] for r in records}:
        part = [r for r in records if r[by] == group]
        _, valid, xs, y, z = association_rows(part, k, vocab=vocab)
        if not valid:
            continue
        for model in ("simple", "controlled"):
            fits = {}
            for w in vocab:
                if not every_word and not np.any(xs[w] > 0):
                    continue
                beta, t, dof, p = fit_word(xs[w], y, z, model)
                fits[w] = [len(valid), beta, t, dof, p]
            m = sum(1 for v in fits.values() if v[4] is not None)
            for w, v in fits.items():
                v.append(None if v[4] is None else min(1.0, v[4] * m))
                out[(group, model, w)] = v
    return out


def _utc_year(t):
    return (t.astimezone(timezone.utc) if t.tzinfo is not None else t).year


def review_records(folder, with_year=False):
    out = []
    for r in rows(folder, "reviews"):
        rec = {"id": r["review_id"], "text": r["review_text"], "y": r["overall"], "z": r["verified"]}
        if with_year:
            rec["year"] = _utc_year(r["review_time"])
        out.append(rec)
    return out


def line_records(folder):
    out = []
    for r in rows(folder, "review_lines"):
        p = parse_review_line(r["line"])
        if p is not None:
            out.append({"id": r["line_id"], "text": p["review_text"], "y": p["overall"], "z": p["verified"]})
    return out


# ---------------------------------------------------------------- ratings


def latest(records):
    """records: dicts with user, item, rating, order (tuple). Latest non-null rating per pair."""
    best = {}
    for r in records:
        if r["rating"] is None:
            continue
        key = (r["user"], r["item"])
        if key not in best or r["order"] > best[key]["order"]:
            best[key] = r
    return best


def _order(t, i):
    return (0 if t is None else 1, t, i)


def review_ratings(folder):
    return latest(
        {"user": r["reviewer_id"], "item": r["asin"], "rating": r["overall"],
         "order": _order(r["review_time"], r["review_id"]), "row": r}
        for r in rows(folder, "reviews")
    )


def line_ratings(folder):
    recs = []
    for r in rows(folder, "review_lines"):
        p = parse_review_line(r["line"])
        if p is None or p["reviewer_id"] is None or p["asin"] is None:
            continue
        recs.append({"user": p["reviewer_id"], "item": p["asin"], "rating": p["overall"],
                     "order": _order(p["review_time"], r["line_id"])})
    return latest(recs)


def support_filter(ratings, min_item=25, min_user=5):
    by_item = Counter(i for (_, i) in ratings)
    r1 = {k: v for k, v in ratings.items() if by_item[k[1]] >= min_item}
    by_user = Counter(u for (u, _) in r1)
    return {k: v["rating"] for k, v in r1.items() if by_user[k[0]] >= min_user}


def centred(filtered):
    items = defaultdict(dict)
    for (u, i), r in filtered.items():
        items[i][u] = Fraction(r)
    out = {}
    for i, us in items.items():
        m = sum(us.values()) / len(us)
        out[i] = {u: r - m for u, r in us.items()}
    return items, out


def similarities(filtered, targets, min_common=2, all_pairs=False):
    raw, cen = centred(filtered)
    norm2 = {i: sum(c * c for c in v.values()) for i, v in cen.items()}
    pairs = {}
    for t in targets:
        for j in cen:
            if j == t:
                continue
            common = cen[t].keys() & cen[j].keys()
            if not common:
                continue
            dot = sum(cen[t][u] * cen[j][u] for u in common)
            pairs[(t, j)] = (len(common), dot)
    sims = {}
    for (t, j), (nc, dot) in pairs.items():
        if nc >= min_common and dot > 0 and norm2[t] > 0 and norm2[j] > 0:
            sims[(t, j)] = (nc, min(1.0, float(dot) / (math.sqrt(norm2[t]) * math.sqrt(norm2[j]))))
    return raw, cen, norm2, pairs, sims


def complete(filtered, targets, keep_constant=True):
    raw, cen, norm2, _, sims = similarities(filtered, targets)
    users = {u for (u, _) in filtered}
    out = {}
    for t in targets:
        if not keep_constant and norm2[t] == 0:
            continue
        neigh = {j: s for (tt, j), (_, s) in sims.items() if tt == t}
        for u in users:
            if u in raw[t]:
                out[(t, u)] = (float(raw[t][u]), False)
                continue
            used = [(s, raw[j][u]) for j, s in neigh.items() if u in raw[j]]
            if len(used) >= 2:
                out[(t, u)] = (
                    math.fsum(s * float(r) for s, r in used) / math.fsum(s for s, _ in used),
                    True,
                    len(used),
                )
    return out


def surviving_targets(folder, filtered):
    items = {i for (_, i) in filtered}
    return sorted({r["asin"] for r in rows(folder, "targets")} & items)
