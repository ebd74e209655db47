"""Straightforward single-process versions of the artifact and lineage queries.

They parse every body with the standard json module and walk the graph with
plain Python sets, which makes them easy to trust on small inputs.
"""

import json
from collections import deque

import pyarrow.parquet as pq

SERVICE = "demo_postgres"


def load(data_dir):
    return pq.read_table(f"{data_dir}/artifacts.parquet").to_pylist()


def parse(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def latest_ids(rows, kind):
    best = {}
    for r in rows:
        if r["artifact_kind"] == kind and parse(r["body"]) is not None:
            key = (r["generated_at"], r["artifact_id"])
            if r["project_name"] not in best or key > best[r["project_name"]]:
                best[r["project_name"]] = key
    return {v[1] for v in best.values()}


def entries(doc):
    for section in ("nodes", "sources"):
        part = doc.get(section)
        if isinstance(part, dict):
            yield from part.items()


def fqn(node):
    parts = [node.get("database"), node.get("schema"), node.get("name")]
    if any(p is None for p in parts):
        return None
    return ".".join([SERVICE, *parts])


def nodes(rows, latest_only=False):
    latest = latest_ids(rows, "manifest")
    out = []
    for r in rows:
        if r["artifact_kind"] != "manifest":
            continue
        doc = parse(r["body"])
        if doc is None or (latest_only and r["artifact_id"] not in latest):
            continue
        for key, n in entries(doc):
            out.append({
                "artifact_id": r["artifact_id"], "project_name": r["project_name"], "node_id": key,
                "resource_type": n.get("resource_type"), "database_name": n.get("database"),
                "schema_name": n.get("schema"), "node_name": n.get("name"),
                "description": n.get("description"), "tags": n.get("tags") or [],
                "meta": {k: (v if isinstance(v, str) else json.dumps(v)) for k, v in (n.get("meta") or {}).items()},
                "depends_on": (n.get("depends_on") or {}).get("nodes") or [],
                "materialized": (n.get("config") or {}).get("materialized"),
                "is_latest": r["artifact_id"] in latest, "fqn": fqn(n), "columns": n.get("columns") or {},
            })
    return out


NODE_KEYS = ["artifact_id", "project_name", "node_id", "resource_type", "database_name", "schema_name",
             "node_name", "description", "tags", "meta", "depends_on", "materialized", "is_latest"]


def catalog_columns(rows, latest_only=False):
    latest = latest_ids(rows, "catalog")
    out = []
    for r in rows:
        if r["artifact_kind"] != "catalog":
            continue
        doc = parse(r["body"])
        if doc is None or (latest_only and r["artifact_id"] not in latest):
            continue
        for key, n in entries(doc):
            for cname, c in (n.get("columns") or {}).items():
                out.append((r["artifact_id"], r["project_name"], key, cname, c.get("type"), c.get("index"),
                            r["artifact_id"] in latest))
    return out


def edges(rows):
    by_art = {}
    for n in nodes(rows, latest_only=True):
        by_art.setdefault(n["artifact_id"], {})[n["node_id"]] = n
    out = set()
    for ns in by_art.values():
        for n in ns.values():
            if n["resource_type"] != "model":
                continue
            for dep in n["depends_on"]:
                up = ns.get(dep)
                if up and up["resource_type"] in ("model", "source") and up["fqn"] and n["fqn"]:
                    out.add((up["fqn"], n["fqn"]))
    return out


def closure(edge_set):
    adj = {}
    for a, b in edge_set:
        adj.setdefault(a, set()).add(b)
    out = {}
    for start in adj:
        dist = {}
        queue = deque((b, 1) for b in adj[start])
        while queue:
            node, d = queue.popleft()
            if node in dist:
                continue
            dist[node] = d
            for nxt in adj.get(node, ()):
                if nxt not in dist:
                    queue.append((nxt, d + 1))
        for node, d in dist.items():
            out[(start, node)] = d
    return out


def is_blank(s):
    return s is None or s.strip() == ""
