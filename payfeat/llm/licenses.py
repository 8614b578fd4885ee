"""License statements in whole texts, found by ordered signature rules.

One pass of built-in expressions. Texts are reduced to lower-cased words; wherever a word begins
some rule, the next words are cut out, joined to the rules with that first word, and tested: first
for the rule's own keyword, then against its pattern. The rules' first words are the only filter,
so no text that a rule can match is skipped. Among overlapping detections a lower priority loses an equal span, and
a detection inside a longer one is dropped.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payfeat.llm.license_rules import Rule, rules

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[0-9A-Za-z\x80-\x{10FFFF}]+"
CONTEXT_WORDS = 30


def _rule_table(df: DataFrame, listed: list[Rule]) -> DataFrame:
    """The rules as a table; its size is fixed by the rule list, so it is broadcast."""
    schema = "array<struct<priority:int,label:string,base:boolean,head:string,keyword:string,pattern:string,rule_score:double>>"
    text = json.dumps([dict(zip(("priority", "label", "base", "head", "keyword", "pattern", "rule_score"), r)) for r in listed])
    return df.sparkSession.range(1).select(F.inline(F.from_json(F.lit(text), schema)))


def license_statements(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_words``, ``n_base``, ``first_word``, ``last_word``,
    ``base_labels``, ``labels`` and ``score``.

    Words are runs of letters, digits and non-ASCII characters; a null or empty text has none.
    ``n_base`` counts the places of the base phrases, ``first_word`` and ``last_word`` are the
    smallest and largest word index at which one starts (null without any). ``labels`` adds what
    the other rules found; both label lists are distinct, sorted and joined by commas, and empty
    without a finding. ``score`` is the strength of the best finding, from 0 to 1. Rows that repeat
    an id, or have none, are scanned one by one; other columns are ignored.
    """
    listed = rules()
    head = "(?:" + "|".join(sorted({r.head for r in listed})) + ")(?![^ ])"
    raw = F.coalesce(F.col(text), F.lit(""))
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.translate(raw, _UPPER, _LOWER), _GAP, " ")))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(doc_id).alias("doc_id"),
        F.regexp_count(raw, F.lit(_WORD)).cast("long").alias("n_words"),
        words.alias("words"),
    )
    # A match consumes the space before the first word, so every piece but the first has one space less than words.
    pieces = F.transform(
        F.split("words", f" (?={head})"), lambda p, k: F.regexp_count(p, F.lit(" ")) + F.when(k > 0, 1).otherwise(0)
    )
    contexts = F.regexp_extract_all("words", F.lit(f" (?=({head}(?: [^ ]+){{0,{CONTEXT_WORDS}}}))"), 1)
    places = rows.select("row", "doc_id", "n_words", F.posexplode_outer(F.arrays_zip(pieces.alias("before"), contexts.alias("context"))))
    places = places.select("row", "doc_id", "n_words", "pos", "col.before", "col.context")
    in_order = Window.partitionBy("row").orderBy("pos")
    places = places.withColumn("start", F.sum("before").over(in_order))

    table = F.broadcast(_rule_table(docs, listed))
    hit = (F.substring_index("context", " ", 1) == F.col("head")) & F.expr("contains(context, keyword) and context rlike pattern")
    found = places.join(table, hit, "left")
    found = found.withColumn("end", F.expr("start + size(split(regexp_extract(context, pattern, 0), ' '))"))
    before = Window.partitionBy("row").orderBy("start", F.desc("end"), "priority").rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("covered", F.max("end").over(before))
    kept = F.col("base") | (F.col("end") > F.coalesce("covered", F.lit(-1)))
    labels = lambda when: F.array_join(F.array_sort(F.collect_set(F.when(when, F.col("label")))), ",")
    out = found.groupBy("row", "doc_id", "n_words").agg(
        F.count(F.when(F.col("base"), 1)).alias("n_base"),
        F.min(F.when(F.col("base"), F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("base"), F.col("start"))).cast("long").alias("last_word"),
        labels(F.col("base")).alias("base_labels"),
        labels(kept).alias("labels"),
        F.coalesce(F.max(F.when(kept, F.col("rule_score"))), F.lit(0.0)).alias("score"),
    )
    return out.drop("row")
