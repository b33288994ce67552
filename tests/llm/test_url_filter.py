"""Url parts, rules and learned templates on made-up pages."""

from __future__ import annotations

import math
import random
from collections import defaultdict

from cartrec.llm import jobs
from cartrec.llm.url_filter import judge_urls

RULES = [("org", "/", "allow"), ("bad.org", "/x/", "block"), ("bad.org", "/y/1", "block")]


def test_parts_and_rules(spark):
    urls = {
        "http://WWW.Bad.org/x/1?q=/a#b": ("www.bad.org", "/x/1", "bad.org/x/", "block"),
        "http://bad.org/X/1": ("bad.org", "/X/1", "org/", "allow"),
        "s://bad.org/y/12#?": ("bad.org", "/y/12", "bad.org/y/1", "block"),
        "http://notbad.org/x/": ("notbad.org", "/x/", "org/", "allow"),
        "http://bad.org?x=://": ("bad.org", "", None, None),
        "http:/bad.org/": ("", "", None, None),
        "a\nb://h.com/p": ("h.com", "/p", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    for r in judge_urls(pages, RULES).collect():
        host, path, rule, verdict = list(urls.values())[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_templates_follow_the_rules_on_their_host(spark):
    """Blocked numbered pages teach their template, also where the rule's own
    path does not fit; the host's other branch stays allowed."""
    rules = [("shop.net", "/ads/1", "block"), ("shop.net", "/news/1", "allow"), ("other.net", "/", "allow")]
    urls = [f"http://shop.net/{kind}/{n}" for kind in ("ads", "news") for n in range(100, 400)]
    urls += [f"http://other.net/p/{n}" for n in range(500)] + ["http://shop.net/ads/900", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = judge_urls(pages, rules).collect()
    assert len(found) == len(urls)
    for r in found:
        assert r.verdict == ("block" if r.path.startswith("/ads/") else "allow"), r


def test_all_pages_get_a_verdict(spark, sf_mid, odd_dir):
    for sf in (sf_mid, odd_dir):
        rows = jobs.judged_urls_job(spark, sf)
        assert rows.count() == spark.read.parquet(f"{sf}/pages.parquet").count()
        assert rows.filter("verdict IS NULL OR verdict NOT IN ('allow', 'block')").count() == 0


def test_templates_without_labels_are_allowed(spark):
    """Neither a host without a labelled page nor an unlabelled branch beside
    blocked ones is blocked."""
    urls = ["http://a.org/1", "http://a.org/2", "http://b.com/1", "http://new.net/x", None, "http://c.net/de/1", "http://c.net/en/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("org", "/", "block"), ("com", "/", "allow"), ("net", "/de/", "block")]
    found = {r.page_id: r.verdict for r in judge_urls(pages, rules).collect()}
    assert found == {0: "block", 1: "block", 2: "allow", 3: "allow", 4: "allow", 5: "block", 6: "allow"}


def plain_verdicts(pages):
    """(page_id, host, path, verdict of a rule or None) judged in plain Python."""
    parts = {}
    for i, host, path, _ in pages:
        parts[i] = ["*" if any(c in "0123456789" for c in p) else p for p in path.split("/") if p]
    places = defaultdict(list)
    for i, host, _, _ in pages:
        for depth, part in enumerate(parts[i]):
            places[host, depth].append(part)
    variable = {k for k, v in places.items() if len(v) >= 10 and len(set(v)) > len(v) / 2}
    branches = {}
    for i, host, _, _ in pages:
        template = ["*" if (host, d) in variable else p for d, p in enumerate(parts[i])]
        branches[i] = [(host, *template[:d]) for d in range(len(template) + 1)]
    counts = defaultdict(lambda: [0, 0])
    for i, _, _, verdict in pages:
        for b in branches[i] if verdict else []:
            counts[b][0] += 1
            counts[b][1] += verdict == "block"
    siblings = defaultdict(list)
    for b in counts:
        siblings[b[:-1] if len(b) > 1 else b, len(b)].append(b)
    merged = {}
    for found in siblings.values():
        steps = defaultdict(list)
        for b in found:
            steps[counts[b][1] * 64 // counts[b][0]].append(b)
        kinds, before = [], None
        for step in sorted(steps):
            n, k = (sum(counts[b][j] for b in steps[step]) for j in (0, 1))
            if before:
                share = (k + before[1]) / (n + before[0])
                if k / n - before[1] / before[0] > math.sqrt(share * (1 - share) * (1 / n + 1 / before[0])):
                    kinds.append([])
            else:
                kinds.append([])
            kinds[-1] += steps[step]
            before = n, k
        for kind in kinds:
            total = [sum(counts[b][j] for b in kind) for j in (0, 1)]
            merged |= {b: total for b in kind}
    labelled = [v for *_, v in pages if v]
    verdicts = {}
    for i, _, _, verdict in pages:
        share = labelled.count("block") / max(len(labelled), 1)
        for b in branches[i]:
            if b in merged:
                n, k = merged[b]
                if abs(k / n - share) > math.sqrt(max(share * (1 - share), 1e-6) / n):
                    share = (k + 4 * share) / (n + 4)
        verdicts[i] = verdict or ("block" if branches[i][-1] in merged and share >= 0.5 else "allow")
    return verdicts


def test_equals_plain_python(spark):
    r = random.Random(5)
    urls = [
        f"http://{r.choice(['a.org', 'b.org', 'c.net'])}/{r.choice(['x', 'y', 'z', 'w'])}/{r.choice(['', 'k/', 'm/'])}{r.choice('abcdefgh')}{r.choice(['', '1'])}"
        for _ in range(900)
    ]
    rules = [(h, f"/{a}/{b}", r.choice(["allow", "block"])) for h in ("a.org", "b.org", "net") for a in "xyz" for b in ("a", "b", "k/c", "m/d")]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    want = plain_verdicts([(x.page_id, x.host, x.path, x.verdict if x.rule else None) for x in rows])
    assert {x.page_id: x.verdict for x in rows} == want
    assert {x.verdict for x in rows if not x.rule} == {"allow", "block"}
