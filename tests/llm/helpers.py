"""Small documents and plain-Python versions of what the corpus operators compute."""

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def documents(spark, texts, lang="en", source="web"):
    """Texts with ids from 0, and extra columns named like the operators' own."""
    rows = [(k, t, lang, source, "x", k, [k]) for k, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, key string, component long, copy array<long>"
    return spark.createDataFrame(rows, schema)


def groups(n, linked):
    """Smallest member reachable from each of ``n`` items, given the linked pairs."""
    low = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low
