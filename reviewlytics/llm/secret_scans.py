"""Incremental secret scanning using only built-in Spark functions.

Each file version is content-addressed by the SHA-256 of its text (its *blob*). A ledger records
which rule versions each blob was scanned with and where they matched. A scan processes only the
(blob, rule version) pairs missing from the ledger, then joins all findings back to the input rows.
The ledger stores offsets, never the secrets themselves.
"""

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlytics.functions.arrays import bind
from reviewlytics.llm.documents import Documents, skew_safe_join
from reviewlytics.sources import files
from reviewlytics.sources.scratch import scratch_scope


class SecretRule(NamedTuple):
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    The pattern must never match the empty string. A match is dropped if its capture ``group`` is
    shorter than ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An ID derived from the rule's fields, so editing a rule reruns only that rule."""
        return (
            f"{self.kind}@{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]}"
        )


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_PRIVATE_KEY = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{11,31}-----)?"

# Generic patterns first, then the published formats of common keys and tokens.
RULES = (
    SecretRule("assign", _ASSIGNMENT, group=2, min_length=12),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule("private-key", _PRIVATE_KEY),
    SecretRule("url-password", r"://[^\s:/@]+:[^\s/@]+@"),
    SecretRule("web-token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
)

_LEDGER_SCHEMA = """
    blob binary, versions array<string>,
    findings array<struct<version string, start long, end long, byte_start long, byte_end long>>
"""


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, ledger: str | None = None
) -> DataFrame:
    """Add a ``secrets`` array of ``(kind, start, end)``, sorted by start and then by rule order.

    Offsets are in code points. ``doc_id`` can be any identifier of a file version, such as a path
    with a revision. ``ledger`` is a directory that scans read from and append to; without it, every
    run is a full scan. Ledger rows are self-contained, so interrupted or repeated scans are safe.

    Null or empty text has no secrets. Rows with identical text get identical findings, regardless
    of ID. Other columns pass through, but an existing ``secrets`` column is overwritten.
    """
    documents = Documents(docs)

    def to_span(finding: Column) -> Column:
        return F.struct(
            *(finding[name].alias(name) for name in ("kind", "start", "end"))
        )

    secrets = F.coalesce(F.transform("findings", to_span), F.array())
    return documents.restore(_with_findings(documents, rules, ledger), secrets=secrets)


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    ledger: str | None = None,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, preserving all rows and columns.

    Overlapping secrets share one mask. Null text and text without secrets are left unchanged.
    """
    documents = Documents(docs)
    findings = F.col("findings")

    def redact(data: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return data.substr((start + 1).cast("int"), (end - start).cast("int")).cast(
                "string"
            )

        mask_starts = F.filter(findings, lambda x: x["byte_start"] >= x["masked_until"])
        gaps = F.transform(
            mask_starts, lambda x: slice_text(x["masked_until"], x["byte_start"])
        )
        tail = slice_text(F.array_max(findings["byte_end"]), F.length(data))
        return F.concat_ws(mask, gaps, tail)

    text = F.when(findings.isNotNull(), bind(documents.utf8, redact)).otherwise(
        documents["text"]
    )
    rows = _with_findings(documents, rules, ledger)
    return documents.restore(documents.replace(rows, "text", text))


def _with_findings(
    documents: Documents, rules: Sequence[SecretRule], ledger: str | None
) -> DataFrame:
    """Join each row to the ``findings`` for its blob, or null if there are none."""
    if not rules:
        raise ValueError("A scan needs at least one rule")
    spark = documents.rows.sparkSession
    versions = sorted({rule.version for rule in rules})
    rows = documents.rows.withColumns(
        {
            "blob": F.unhex(F.sha2(documents.text, 256)),
            "holder": F.xxhash64(documents["doc_id"]),
        }
    )
    with scratch_scope() as scope:
        blobs = documents.save(
            rows.groupBy("blob").agg(
                F.count("*").alias("count"), F.min("holder").alias("holder")
            )
        )
        unseen = blobs.select("blob", "holder", F.lit(versions).alias("versions"))
        if ledger is not None and files.exists(spark, ledger):
            unseen = documents.save(
                _find_unscanned_blobs(
                    spark.read.schema(_LEDGER_SCHEMA).parquet(ledger), unseen
                )
            )
        texts = rows.select(
            "blob", F.col("holder").alias("own"), documents.text.alias("text")
        )
        pending = skew_safe_join(texts, unseen, ["blob"], uses=blobs, deal_by=["own"])
        entries = _scan(pending.filter("own = holder"), unseen, rules)
        if ledger is not None:
            entries.write.mode("append").parquet(ledger)
            entries = spark.read.schema(_LEDGER_SCHEMA).parquet(ledger)
        findings = documents.save(_current_findings(entries, rules))
        scope.keep(findings, blobs)
    return skew_safe_join(
        rows, findings, ["blob"], "left", uses=blobs, deal_by=["holder"]
    )


def _find_unscanned_blobs(ledger: DataFrame, requested: DataFrame) -> DataFrame:
    """Return the blobs that still need scanning, with their missing rule ``versions``."""
    scanned = ledger.groupBy("blob").agg(
        F.flatten(F.collect_set("versions")).alias("seen")
    )
    missing_versions = F.array_except("versions", F.coalesce("seen", F.array())).alias(
        "versions"
    )
    blobs = requested.join(scanned, "blob", "left").select(
        "blob", "holder", missing_versions
    )
    return blobs.filter(F.size("versions") > 0)


def _scan(
    holders: DataFrame, unseen: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Build a ledger entry for each unscanned blob from its representative row in ``holders``.

    Spark's regex functions don't return the offset of every match, so offsets are computed as
    running sums of gap and match lengths.
    """

    def apply_rule(rule: SecretRule) -> Column:
        needs_scan = F.array_contains("versions", rule.version) & F.col("text").rlike(
            rule.pattern
        )
        matches = F.when(needs_scan, _scan_matches(rule))
        return F.struct(F.lit(rule.version).alias("version"), matches.alias("steps"))

    matches = (
        holders.select("blob", F.inline(F.array(*map(apply_rule, rules))))
        .select("blob", "version", F.posexplode("steps").alias("number", "step"))
        .select("blob", "version", "number", "step.*")
        .distinct()
    )
    window = Window.partitionBy("blob", "version").orderBy("number")
    end = F.sum(F.col("gap_chars") + F.col("chars")).over(window)
    byte_end = F.sum(F.col("gap_bytes") + F.col("bytes")).over(window)
    finding = F.struct(
        "version",
        (end - F.col("chars")).alias("start"),
        end.alias("end"),
        (byte_end - F.col("bytes")).alias("byte_start"),
        byte_end.alias("byte_end"),
    )
    findings = (
        matches.repartition("blob")
        .withColumn("finding", finding)
        .filter("long_enough")
        .groupBy("blob")
        .agg(F.collect_list("finding").alias("findings"))
    )
    return unseen.select("blob", "versions").join(findings, "blob", "left")


def _scan_matches(rule: SecretRule) -> Column:
    """Return each match's length, the preceding gap's length and the ``min_length`` check."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, rule.group).alias("secret"),
    ).cast("array<struct<gap: string, match: string, secret: string>>")

    def compute_lengths(part: Column) -> Column:
        return F.struct(
            F.length(part["gap"]).alias("gap_chars"),
            F.octet_length(part["gap"]).alias("gap_bytes"),
            F.length(part["match"]).alias("chars"),
            F.octet_length(part["match"]).alias("bytes"),
            (F.length(part["secret"]) >= rule.min_length).alias("long_enough"),
        )

    return F.transform(
        F.filter(parts, lambda part: part["match"].isNotNull()), compute_lengths
    )


def _current_findings(entries: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return each blob's deduplicated, sorted findings for the given rules.

    ``masked_until`` is the maximum ``byte_end`` of the preceding findings.
    """
    rule_no = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("version")
    )
    kind = F.element_at(
        F.lit([rule.kind for rule in rules]), F.col("rule_no").cast("int")
    )
    window = Window.partitionBy("blob").orderBy("start", "rule_no")
    max_prev_end = F.max("byte_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    finding = F.struct(
        "start", "rule_no", "end", "kind", "byte_start", "byte_end", "masked_until"
    )
    return (
        entries.select("blob", F.inline("findings"))
        .withColumn("rule_no", rule_no)
        .filter("rule_no > 0")
        .repartition("blob")
        .distinct()
        .withColumns({"kind": kind, "masked_until": F.coalesce(max_prev_end, F.lit(0))})
        .groupBy("blob")
        .agg(F.sort_array(F.collect_list(finding)).alias("findings"))
    )
