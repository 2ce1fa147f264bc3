"""Credentials in texts, found through a trigram index.

From each rule's regular expression follow strings that any match must contain; their trigrams
form a Boolean query. The index holds, for each trigram that some query uses, the documents in
which it occurs. Postings are intersected per rule, and only the remaining candidates are
verified with the expression itself. A rule from which no trigram follows is run on every text.
Documents are known by a hash of id and text, so a text that very many of them share is no
hot key. All steps are DataFrame expressions.
"""

from __future__ import annotations

import re._constants as ops
import re._parser as parser
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm import tables
from tabreg.llm.matching import match_spans


class Rule(NamedTuple):
    """Matches need ``shortest`` characters in all and ``least`` in their ``group``."""

    kind: str
    pattern: str
    shortest: int = 1
    group: int = 0
    least: int = 0


#: The general rules come first; the others name the issuer of a credential by its form.
RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=8),
    Rule("access", r"AKIA[A-Z0-9]+", shortest=16),
    Rule("hex", r"[0-9a-f]+", shortest=32),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("json_web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("session_key", r"ASIA[A-Z0-9]{16}"),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("code_host_fine_token", r"github_pat_[A-Za-z0-9_]{22,}"),
    Rule("repository_token", r"glpat-[A-Za-z0-9_-]{20,}"),
    Rule("chat_token", r"xox[abposr]-[A-Za-z0-9-]{10,}"),
    Rule("chat_webhook", r"https://hooks\.slack\.com/services/[A-Za-z0-9/]{20,}"),
    Rule("map_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("oauth_secret", r"GOCSPX-[A-Za-z0-9_-]{28}"),
    Rule("payment_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("mail_key", r"SG\.[A-Za-z0-9_-]{22}\.[A-Za-z0-9_-]{43}"),
    Rule("package_token", r"npm_[A-Za-z0-9]{36}"),
    Rule("index_token", r"pypi-AgEIcHlwaS5vcmc[A-Za-z0-9_-]{50,}"),
    Rule("model_token", r"hf_[A-Za-z0-9]{34}"),
    Rule("shop_token", r"shp(?:at|ca|pa|ss)_[a-fA-F0-9]{32}"),
    Rule("url_password", r"[a-z][a-z0-9+.-]{1,20}://[^\s:/@]{1,64}:[^\s:/@]{3,64}@[A-Za-z0-9.-]+"),
    Rule("bearer", r"(?i:authorization: bearer )[A-Za-z0-9._~+/-]{20,}"),
]

Query = list[list[list[str]]]
_MOST_STRINGS = 64


def trigram_query(pattern: str) -> Query:
    """What a lower-cased text must contain to match: a conjunction of clauses, each a list of
    alternatives, each a list of trigrams that occur together. Empty if nothing follows."""
    clauses: Query = []

    def close(strings: list[str]) -> None:
        if min(map(len, strings)) >= 3:
            # A string that contains another alternative adds nothing. Every third trigram and
            # the last one cover a string; the verification settles the rest.
            least = [s for s in strings if not any(o != s and o in s for o in strings)]
            clauses.append([sorted({s[i:i + 3] for i in (*range(0, len(s) - 2, 3), len(s) - 3)}) for s in least])

    def strings_of(items) -> list[str] | None:
        """All strings that a sequence can match, or None if they are many."""
        out = [""]
        for op, value in items:
            more = one_of(op, value)
            if more is None or len(more) * len(out) > _MOST_STRINGS:
                return None
            out = [a + b for a, b in product(out, more)]
        return list(dict.fromkeys(out))

    def one_of(op, value) -> list[str] | None:
        if op is ops.LITERAL:
            return [chr(value).lower()]
        if op is ops.IN and all(o is ops.LITERAL for o, _ in value):
            return list(dict.fromkeys(chr(v).lower() for _, v in value))
        if op is ops.SUBPATTERN:
            return strings_of(value[3])
        if op is ops.BRANCH:
            parts = [strings_of(x) for x in value[1]]
            return None if None in parts else sorted({s for p in parts for s in p})
        if op is ops.MAX_REPEAT and value[1] <= 4:
            once = strings_of(value[2])
            runs = [] if once is None else [
                "".join(p) for n in range(value[0], value[1] + 1) for p in product(once, repeat=n)]
            return runs if 0 < len(runs) <= _MOST_STRINGS else None
        return None

    run = [""]
    for op, value in parser.parse(pattern):
        more = one_of(op, value)
        if more is None or len(more) * len(run) > _MOST_STRINGS:
            close(run)
            run = [""] if more is None else more
        else:
            run = [a + b for a, b in product(run, more)]
    close(run)
    return clauses


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, content) of the given trigrams; ``content`` is a hash of id and text."""
    low = docs.select(F.xxhash64("doc_id", "text").alias("content"), F.lower("text").alias("low"))
    present = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains("low", t))
    return low.select(F.explode(present).alias("trigram"), "content")


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Contents that satisfy the query of at least one kind: content, kinds."""
    found = F.col("found")

    def holds(query: Query) -> Column:
        met = F.lit(True)
        for clause in query:
            any_of = F.lit(False)
            for together in clause:
                any_of |= F.size(F.array_except(F.array(*map(F.lit, together)), found)) == 0
            met &= any_of
        return met

    postings = index.groupBy("content").agg(F.collect_set("trigram").alias("found"))
    kinds = F.array_compact(F.array(*(F.when(holds(q), F.lit(kind)) for kind, q in queries.items())))
    return postings.select("content", kinds.alias("kinds")).where(F.size("kinds") > 0)


def find_secrets(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """doc_id and the credentials of every row of ``docs``: secrets, an array of
    (start, rule, kind, end) by start and then rule order.

    Positions count characters, ``end`` is exclusive. Null and empty texts have none, repeated
    rows repeat in the result, and other columns are ignored.
    """
    rules = rules or RULES
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({t for q in queries.values() for clause in q for together in clause for t in together})
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("content"))
    if queries:
        texts = texts.join(candidates(trigram_index(docs, trigrams), queries), "content", "left")
    else:
        texts = texts.withColumn("kinds", F.lit(None).cast("array<string>"))
    table = F.array(*(F.struct(F.lit(i).alias("rule"), F.lit(r.kind).alias("kind"), F.lit(r.pattern).alias("pattern"),
                               F.lit(r.shortest).alias("shortest"), F.lit(r.group).alias("group"),
                               F.lit(r.least).alias("least"), F.lit(r.kind not in queries).alias("scan"))
                      for i, r in enumerate(rules)))
    due = F.filter(table, lambda r: r["scan"] | F.coalesce(F.array_contains("kinds", r["kind"]), F.lit(False)))
    text = F.coalesce("text", F.lit(""))
    spans = F.transform(due, lambda r: F.transform(
        match_spans(text, r["pattern"], r["group"], r["shortest"], r["least"]),
        lambda s: F.struct(s["start"].alias("start"), r["rule"].alias("rule"), r["kind"].alias("kind"), s["end"].alias("end"))))
    return texts.select("doc_id", F.array_sort(F.flatten(spans)).alias("secrets"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of credentials in every document."""
    found = find_secrets(tables.documents(spark, folder))

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    general = F.filter("secrets", lambda s: s["rule"] < 3)
    return found.select("doc_id", *(number(r.kind) for r in RULES[:3]), F.sha2(listed(general), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
