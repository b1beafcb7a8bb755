"""Scan texts for leaked credentials, each distinct text and rule set once.

A text version is known by the SHA-256 of its content.  A ledger table holds the
findings of every (blob, rule version) pair scanned so far; a run scans only unseen
pairs, adds them to the ledger and joins the findings back to every row with that
content.  All of it is DataFrame operations.
"""

from __future__ import annotations

import hashlib
from dataclasses import astuple, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.session import scratch_path

SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


@dataclass(frozen=True)
class SecretRule:
    """A pattern, the group whose length counts, and that length's minimum."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0


#: A private key from its BEGIN line through its END line.  Without an END line it goes on over
#: headers and long base64 runs, and one shorter run that ends them; runs may be quoted,
#: indented or joined by escaped line ends.  Possessive repeats keep long texts off the stack.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
    r"|(?:(?:[\s\\\"'+,;>#*|/]*+(?:(?:Proc-Type|DEK-Info):\s*+\S++|[A-Za-z0-9+/\\]{16,}+={0,2}))++"
    r"(?:(?<!=)[\s\\\"'+,;>#*|/]++[A-Za-z0-9+/\\]{1,15}+={0,2}(?![^\s\"',;]))?)?)"
)

#: Order gives the rank of kinds with equal starts.
RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
    SecretRule("private_key", PRIVATE_KEY),
    SecretRule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def rule_version(rules: tuple[SecretRule, ...]) -> str:
    """Changes whenever a rule does."""
    return hashlib.sha256(repr([astuple(r) for r in rules]).encode()).hexdigest()[:16]


def _rule_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Spans of one rule: lengths of matches and of the text between them give positions."""
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else whole
    between = F.split(text, rule.pattern)
    sizes = F.arrays_zip(
        F.transform(between, F.length).alias("gap"),
        F.transform(whole, F.length).alias("size"),
        F.transform(counted, F.length).alias("counted"),
    )

    def step(state: Column, s: Column) -> Column:
        start = state["at"] + s["gap"]
        end = start + F.coalesce(s["size"], F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind")
        )
        keep = s["counted"] >= rule.shortest
        return F.struct(
            end.alias("at"), F.when(keep, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans")
        )

    none = F.array().cast(SPANS)
    found = F.aggregate(sizes, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)["spans"]
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def secret_spans(text: Column, rules: tuple[SecretRule, ...] = RULES) -> Column:
    """All spans of a text, by start, then rule order; positions count code points."""
    return F.array_sort(F.concat(*[_rule_spans(text, rule, i) for i, rule in enumerate(rules)]))


def scan_secrets(
    versions: DataFrame, ledger_path: str | None = None, rules: tuple[SecretRule, ...] = RULES
) -> DataFrame:
    """``versions`` (any columns, with ``text``) and the ``spans`` of secrets in each text.

    A column ``spans`` or ``blob_sha256`` of ``versions`` is replaced or left out.
    ``ledger_path`` names the ledger of earlier runs, to which this run's scans are
    added, or where to start one; without one a fresh ledger is written to the shared scratch folder.  Null
    texts count as empty, and empty texts have no spans.  Rows repeated in content are
    scanned once and all get the findings.
    """
    spark, version = versions.sparkSession, rule_version(rules)
    blobs = versions.drop("spans").withColumn("blob_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    unseen = blobs.select("blob_sha256", F.coalesce("text", F.lit("")).alias("text"))
    schema = f"blob_sha256 string, spans {SPANS}, rule_version string"
    if ledger_path:
        unseen = _not_in_ledger(unseen, ledger_path, schema, version)
    ledger_path = ledger_path or scratch_path(spark, "secret-ledger")
    (
        unseen.dropDuplicates(["blob_sha256"])
        .select("blob_sha256", secret_spans(F.col("text"), rules).alias("spans"), F.lit(version).alias("rule_version"))
        .write.mode("append")
        .parquet(ledger_path)
    )
    ledger = spark.read.schema(schema).parquet(ledger_path).filter(F.col("rule_version") == version)
    leaks = ledger.filter(F.size("spans") > 0).select("blob_sha256", "spans").dropDuplicates(["blob_sha256"])
    found = blobs.join(leaks, "blob_sha256", "left").drop("blob_sha256")
    return found.withColumn("spans", F.coalesce("spans", F.array().cast(SPANS)))


def _not_in_ledger(blobs: DataFrame, path: str, schema: str, version: str) -> DataFrame:
    """Blobs that these rules haven't scanned yet: all of them, if there is no ledger."""
    try:
        known = blobs.sparkSession.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return blobs
    return blobs.join(known.filter(F.col("rule_version") == version).select("blob_sha256"), "blob_sha256", "left_anti")


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with each span replaced by ``mask``; overlapping spans become one."""
    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        kept = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(fresh, F.concat(state["out"], kept, F.lit(mask))).otherwise(state["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate(
        spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    )
    return F.when(F.size(spans) == 0, text).otherwise(done)
