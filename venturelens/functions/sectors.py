"""Keyword taxonomies and the sector classifiers built from them.

Two taxonomies exist.  The *broad* one tags headlines at ingest from title and
description; the *fine* one re-tags them at enrichment from the title alone.  In
both, the order of sectors is their priority: the first sector with any keyword in
the text wins.  A classifier compiles to one ``CASE WHEN`` chain of ``contains``
tests, which Spark evaluates in generated code and stops at the first hit.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from venturelens.functions.text import ALNUM_CLASS

Taxonomy = Sequence[tuple[str, Sequence[str]]]

# Broad sectors written at ingest, in priority order, with their keywords.
BROAD_SECTORS: Taxonomy = (
    ("Technology", ("tech", "software", "ai", "artificial intelligence", "cloud",
                    "cybersecurity", "semiconductor", "startup", "machine learning",
                    "deep learning", "saas", "api")),
    ("Fintech", ("fintech", "payments", "banking", "crypto", "blockchain", "lending",
                 "insurtech", "neobank", "defi", "bitcoin", "investment", "fund",
                 "capital", "ipo")),
    ("Healthcare", ("health", "biotech", "pharma", "medical", "clinical", "drug",
                    "hospital", "wellness", "medtech", "genomics")),
    ("Consumer & Retail", ("retail", "ecommerce", "consumer", "fashion", "food",
                           "beverage", "marketplace", "d2c", "brand")),
    ("Education", ("edtech", "education", "learning", "university", "school",
                   "training", "skills", "upskilling", "mooc")),
    ("CleanTech", ("cleantech", "climate", "solar", "renewable", "energy",
                   "sustainability", "ev", "battery", "carbon", "green")),
    ("Media & Entertainment", ("media", "entertainment", "gaming", "streaming",
                               "content", "music", "film", "podcast", "creator",
                               "metaverse")),
)
BROAD_FALLBACK = "Other"

# Fine sectors written at enrichment, in priority order, with their keywords.
FINE_SECTORS: Taxonomy = (
    ("software", ("software", "app", "saas", "code", "developer", "platform")),
    ("biotech", ("biotech", "genomics", "crispr", "therapeutics", "bio")),
    ("mobile", ("mobile", "ios", "android", "smartphone", "app")),
    ("web", ("web", "internet", "website", "online")),
    ("cleantech", ("cleantech", "solar", "wind", "climate", "sustainability", "green tech")),
    ("ecommerce", ("ecommerce", "retail", "shop", "marketplace", "d2c")),
    ("medical", ("medical", "healthcare", "healthtech", "hospital", "pharma")),
    ("enterprise", ("enterprise", "b2b", "corporate", "cloud", "infrastructure")),
)
FINE_FALLBACK = "other"


def classify(text: Column, taxonomy: Taxonomy, fallback: str, match: str = "substring") -> Column:
    """First sector of ``taxonomy`` with a keyword in ``text``, else ``fallback``.

    ``text`` must already be lower-cased.  ``match="substring"`` finds keywords
    inside words ("raises" holds "ai"); ``match="word"`` requires that no Unicode
    letter or digit touches the keyword on either side.  A NULL text gives the
    fallback.
    """
    if match not in ("substring", "word"):
        raise ValueError(f"match must be 'substring' or 'word', not {match!r}")
    safe = F.coalesce(text, F.lit(""))
    expr = None
    for sector, keywords in taxonomy:
        if match == "substring":
            hit = None
            for kw in keywords:
                test = safe.contains(kw)
                hit = test if hit is None else (hit | test)
        else:
            alternatives = "|".join(re.escape(k) for k in keywords)
            hit = safe.rlike(f"(?U)(?<!{ALNUM_CLASS})(?:{alternatives})(?!{ALNUM_CLASS})")
        expr = F.when(hit, F.lit(sector)) if expr is None else expr.when(hit, F.lit(sector))
    return expr.otherwise(F.lit(fallback))


def headline_text(title: Column, description: Column) -> Column:
    """Lower-cased ``title + ' ' + description``, a NULL part read as ''."""
    return F.lower(F.concat(F.coalesce(title, F.lit("")), F.lit(" "),
                            F.coalesce(description, F.lit(""))))


def broad_sector(title: Column, description: Column | None = None, match: str = "substring") -> Column:
    """Broad ingest sector of a headline from its title and description."""
    desc = description if description is not None else F.lit("")
    return classify(headline_text(title, desc), BROAD_SECTORS, BROAD_FALLBACK, match)


def broad_sector_of(text: Column, match: str = "substring") -> Column:
    """Broad sector of a single text, such as a market name or a bare title."""
    return classify(F.lower(text), BROAD_SECTORS, BROAD_FALLBACK, match)


def fine_sector(title: Column) -> Column:
    """Fine enrichment sector of a title alone; NULL or empty gives 'other'."""
    return classify(F.lower(title), FINE_SECTORS, FINE_FALLBACK)
