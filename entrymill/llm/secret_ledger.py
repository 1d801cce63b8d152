"""Incremental secret scanning across all versions of a collection of files.

Each version is content-addressed by its SHA-256 hash. A ledger records which contents ("blobs")
have been scanned with which version of each rule, along with the findings. A scan processes only
the (blob, rule) pairs missing from the ledger, so unchanged files, copies and reverts cost one
hash, and a new or changed rule runs without rerunning the others. The ledger stores offsets, never
the secrets themselves.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from entrymill.functions.columns import column
from entrymill.llm.corpus import text_or_empty
from entrymill.llm.spans import SpanRule, find_spans, sort_spans
from entrymill.llm.staging import StageFn, staging_area
from entrymill.operators.skew import skew_aware_join
from entrymill.storage import Location, PathLike, checkpoint_dataframe, committed_folder

_ASSIGNMENT_PATTERN = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
    r"([A-Za-z0-9+/_.=-]++)"
)


def _has_long_value(assignment: Column) -> Column:
    return length(regexp_extract(assignment, _ASSIGNMENT_PATTERN, 1)) >= 6


# Generic secrets: assigned values, cloud access key IDs and long hex strings.
GENERIC_RULES = (
    SpanRule("assign", _ASSIGNMENT_PATTERN, accepts=_has_long_value),
    SpanRule("access", r"AKIA[A-Z0-9]{16,}+", hint="AKIA"),
    SpanRule("hex", r"[0-9a-f]{24,}+"),
)

# Credentials with a published format.
FORMAT_RULES = (
    SpanRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]++-----)?",
        hint="-----BEGIN",
    ),
    SpanRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}+", hint="_"),
    SpanRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}+", hint="xox"),
    SpanRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+", hint=".eyJ"),
    SpanRule("url_login", r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)", hint="://"),
)

DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES

_LEDGER_SCHEMA = (
    "blob BINARY, rules ARRAY<BIGINT>,"
    " findings ARRAY<STRUCT<rule: BIGINT, kind: STRING, start: INT, end: INT>>"
)


def rule_id(rule: SpanRule) -> int:
    """Return a 64-bit fingerprint of the rule's kind, pattern, hint and version."""
    serialized = repr((rule.kind, rule.pattern, rule.hint, rule.version)).encode()
    return int.from_bytes(hashlib.sha256(serialized).digest()[:8], signed=True)


class SecretLedger:
    """An append-only folder of scan results. Each scan is committed atomically."""

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        rules: Sequence[SpanRule] = DEFAULT_RULES,
    ):
        self.spark = spark
        self.folder = Location(spark, path).make_folder()
        self.rules = tuple(rules)

    def entries(self) -> DataFrame:
        """Return one row per blob and scan: `blob`, the IDs of the `rules` run and `findings`."""
        scan_paths = [(self.folder / name).pattern for name in self.folder.list_names()]
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(*scan_paths)

    def scan(
        self, versions: DataFrame, location_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Update the ledger for the given file versions and return the secrets found in each.

        `versions` must have a `text` column and the `location_cols` that identify its source, such
        as path and commit. Every input row, including duplicates and rows with nulls, produces one
        output row: the location columns, the hex-encoded `blob` and its `spans` (`kind`, `start`,
        `end`), sorted by start and then by rule. Null and empty texts map to the same blob, which
        has no spans. Findings from rules not configured on this instance are excluded. Long texts
        are scanned in full, and other columns are ignored.
        """
        contents = versions.select(
            struct(*map(column, location_cols)).alias("place"),
            text_or_empty("text").alias("text"),
        ).withColumns({"blob": unhex(sha2("text", 256)), "holder": xxhash64("place")})
        with staging_area(self.spark) as stage:
            blob_refs = stage(contents.drop("text")).rows
            self._scan_unseen(contents, blob_refs, stage)
            joined = skew_aware_join(
                blob_refs, self._current_findings(), ["blob"], spread_by="holder"
            )
            spans = sort_spans(
                coalesce("spans", array()), [rule.kind for rule in self.rules]
            )
            blob_hex = lower(F.hex("blob"))
            return checkpoint_dataframe(
                joined.select("place.*", blob_hex.alias("blob"), spans.alias("spans"))
            )

    def _rule_ids(self) -> Column:
        return array(*(lit(rule_id(rule)).cast("bigint") for rule in self.rules))

    def _scan_unseen(
        self, contents: DataFrame, blob_refs: DataFrame, stage: StageFn
    ) -> None:
        """Run the pending rules on each blob, using one representative location per blob."""
        applied_rules = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_set("rules")).alias("seen"))
        )
        pending_rules = array_except(self._rule_ids(), coalesce("seen", array()))
        pending_blobs = stage(
            blob_refs.groupBy("blob")
            .agg(F.min("holder").alias("holder"))
            .join(applied_rules, "blob", "left")
            .select("blob", "holder", pending_rules.alias("rules"))
            .filter(size("rules") > 0)
        )
        if not pending_blobs.count:
            return
        # Spark auto-broadcasts a small increment. An initial scan shuffles each text once.
        to_scan = contents.join(pending_blobs.rows, ["blob", "holder"])
        findings = concat(*map(_scan_if_pending, self.rules))
        scanned = to_scan.select("blob", "rules", findings.alias("findings"))
        with committed_folder(self.folder / f"scan-{uuid.uuid4().hex}") as output_dir:
            scanned.dropDuplicates(["blob"]).write.mode("append").parquet(
                output_dir.uri
            )

    def _current_findings(self) -> DataFrame:
        """Return the `spans` of each blob that has findings for the configured rules.

        Spans are deduplicated because concurrent scans may record the same finding.
        """
        return (
            self.entries()
            .select("blob", inline("findings"))
            .filter(array_contains(self._rule_ids(), col("rule")))
            .groupBy("blob")
            .agg(collect_set(struct("kind", "start", "end")).alias("spans"))
        )


def _scan_if_pending(rule: SpanRule) -> Column:
    rule_id_col = lit(rule_id(rule)).cast("bigint")

    def to_finding(span: Column) -> Column:
        return struct(
            rule_id_col.alias("rule"),
            *(span[x].alias(x) for x in ("kind", "start", "end")),
        )

    findings = transform(find_spans(col("text"), rule), to_finding)
    return when(array_contains("rules", rule_id_col), findings).otherwise(array())
