"""Trust and distrust against plain PageRanks over the matrix of links."""

import random

import numpy as np

from eventflow.llm import url_trust


def test_equals_plain_pagerank(spark):
    pick, n = random.Random(4), 12
    links = np.zeros((n, n))
    for _ in range(40):
        a, b = pick.sample(range(n - 2), 2)  # the last two hosts have no links
        links[a, b] += pick.randint(1, 5)
    seeds = np.array([[pick.choice([0, 0, 0.5, 1]), 0] for _ in range(n)])
    seeds[seeds[:, 0] == 0, 1] = [pick.choice([0, 1]) for _ in range((seeds[:, 0] == 0).sum())]
    walk = links / np.maximum(links.sum(axis=1, keepdims=True), 1)

    def rank(step: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Power iteration; hosts that are no seeds are judged by their links alone."""
        own = (seeds.sum(axis=1) > 0).astype(float)
        score, most = start.astype(float), np.ones(n)
        for i in range(url_trust.STEPS):
            last = i == url_trust.STEPS - 1
            score = url_trust.DAMPING * step @ score + (1 - url_trust.DAMPING) * start
            most = url_trust.DAMPING * step @ most + (1 - url_trust.DAMPING) * (own if last else 1)
        return np.divide(score, most, out=np.zeros(n), where=most > 0)

    edges = spark.createDataFrame([(str(a), str(b), int(links[a, b])) for a, b in zip(*np.nonzero(links))], "host string, target string, links long")
    hosts = spark.createDataFrame([(str(i), float(a), float(b)) for i, (a, b) in enumerate(seeds)], "host string, allowed double, blocked double")
    found = {int(r.host): (r.trust, r.distrust) for r in url_trust.spread(edges, hosts).collect()}
    expected = np.stack([rank(walk.T, seeds[:, 0]), rank(walk, seeds[:, 1])], axis=1)
    assert np.allclose([found.get(i, (0, 0)) for i in range(n)], expected)


def test_one_bad_link_among_many_does_not_block_a_host(spark):
    page = lambda *hosts: " ".join(f'<a href="https://{h}/x">' for h in hosts)
    clean = [f"clean{i}.com" for i in range(50)]
    rows = [("news.com", page(*clean, "bad.net")), ("bad.net", ""), *((c, page("clean0.com", "clean1.com")) for c in clean)]
    rows += [(f"farm{i}.com", page("bad.net")) for i in range(50)] + [("port.com:8080", ""), ("linker.com", page("port.com:8080"))]
    pages = spark.createDataFrame([(i, f"https://{host}/", html) for i, (host, html) in enumerate(rows)], "page_id long, url string, html string")
    found = {r.host: r.verdict for r in url_trust.judge_urls(pages, (("block", "net/"), ("block", "port.com:8080/"))).collect()}
    assert {h for h, verdict in found.items() if verdict == "block"} == {"bad.net", "port.com:8080", "linker.com", *(f"farm{i}.com" for i in range(50))}
