"""Ingest of landed search responses, landed headline files and funding exports."""

from __future__ import annotations

import datetime as dt
import json

from venturelens.operators import funding_csv as fcsv

PAYLOAD_SCHEMA = "batch_id bigint, collector string, requested_at timestamp, http_status int, body string"
WHEN = dt.datetime(2024, 2, 1, 0, 0, 0)


def _article(title=..., description=..., **extra):
    a = {"source": {"id": None, "name": "Wire"}, "url": "https://x.example/a", "publishedAt": "2024-01-31T10:00:00Z"}
    if title is not ...:
        a["title"] = title
    if description is not ...:
        a["description"] = description
    a.update(extra)
    return a


def _payloads(spark):
    # Made-up search responses for the test, including broken and repeated ones.
    run1 = [_article(" Bitcoin slides ", None), _article("Bitcoin slides", "cloud"), _article("bitcoin slides"),
            _article(" [Removed] "), _article("[removed]"), _article("\t\n "), _article(description="x"),
            _article(None, "x"), _article("Steel mill shuts", "Moves to the cloud")]
    run2 = [_article("Bitcoin slides")]
    rows = [
        (1, "collector-001", WHEN, 200, json.dumps({"status": "ok", "articles": run1})),
        (2, "collector-001", WHEN, 200, json.dumps({"status": "ok", "articles": run2})),
        (2, "collector-001", WHEN, 200, json.dumps({"status": "ok", "articles": run2})),
        (3, "collector-002", WHEN, 429, json.dumps({"status": "error", "message": "rate limited"})),
        (4, "collector-002", WHEN, 200, '{"status": "ok", "articles": [{"title": "cut off'),
    ]
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


def test_funding_csv(spark):
    cols = ["line_no", "source_file", "name", "market", "country_code", "funding_total_usd", "founded_at",
            "founded_year", "seed", "round_a", "round_b", "round_c", "round_d"]
    rows = [
        (0, "f.csv", " Acme Labs ", " Semiconductors ", "usa ", " 1,750,000 ", "", "2009.0", "$1,000", "-", "n/a", "", None),
        (1, "f.csv", "", None, "", "1750000.00", "03/15/2011", "", "0", "0", "0", "0", "0"),
        (2, "f.csv", "Beta", "Hospitality", " GBR", "12x", "2012-07", " ", "1.5", "2", "3", "4", "5"),
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in cols))
    typed = {r.line_no: r for r in fcsv.load_funding_csv(raw).collect()}
    a = typed[0]
    assert (a.name, a.sector, a.country_code, a.funding_total_usd, a.founded_year, a.seed, a.round_a) == \
        ("Acme Labs", "Technology", "USA", 1750000.0, 2009, 1000.0, None)
    b = typed[1]
    assert (b.name, b.sector, b.country_code, b.funding_total_usd, b.founded_year) == (None, None, None, 1750000.0, 2011)
    c = typed[2]
    assert (c.sector, c.country_code, c.funding_total_usd, c.founded_year) == ("Healthcare", "GBR", None, 2012)
    rejects = sorted((r.line_no, r.column) for r in fcsv.funding_csv_rejects(raw).collect())
    assert rejects == [(0, "round_a"), (0, "round_b"), (2, "funding_total_usd")]
