"""Brute-force graph measures for checking the distributed versions."""

from collections import deque


def build(pairs):
    adj = {}
    for a, b in pairs:
        adj.setdefault(a, set())
        adj.setdefault(b, set())
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    return adj


def bfs(adj, s):
    dist, sigma, order, preds = {s: 0}, {s: 1.0}, [], {s: []}
    q = deque([s])
    while q:
        v = q.popleft()
        order.append(v)
        for w in adj[v]:
            if w not in dist:
                dist[w] = dist[v] + 1
                sigma[w] = 0.0
                preds[w] = []
                q.append(w)
            if dist[w] == dist[v] + 1:
                sigma[w] += sigma[v]
                preds[w].append(v)
    return dist, sigma, order, preds


def closeness(adj):
    n = len(adj)
    out = {}
    for v in adj:
        dist = bfs(adj, v)[0]
        r, s = len(dist), sum(dist.values())
        out[v] = 0.0 if r <= 1 or n <= 1 else ((r - 1) / s) * ((r - 1) / (n - 1))
    return out


def betweenness(adj, sources=None):
    n = len(adj)
    bc = {v: 0.0 for v in adj}
    srcs = list(adj) if sources is None else list(sources)
    for s in srcs:
        dist, sigma, order, preds = bfs(adj, s)
        delta = {v: 0.0 for v in order}
        for w in reversed(order):
            for v in preds[w]:
                delta[v] += sigma[v] / sigma[w] * (1 + delta[w])
            if w != s:
                bc[w] += delta[w]
    scale = 0.0 if n <= 2 else 1.0 / ((n - 1) * (n - 2))
    if sources is not None and srcs:
        scale *= n / len(srcs)
    return {v: b * scale for v, b in bc.items()}


def ego(adj, center, radius):
    if center not in adj:
        return {}
    dist = bfs(adj, center)[0]
    return {v: d for v, d in dist.items() if d <= radius}
