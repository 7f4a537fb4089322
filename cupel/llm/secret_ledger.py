"""Incremental secret scanning across all file versions, deduplicated by content.

Each text is identified by its SHA-256 (*blob id*), and each rule by a hash of its definition
(*version*). An append-only ledger records the scanned (blob, rule) pairs and their findings. A run
scans only the pairs missing from the ledger, then joins the findings back to every row with that
blob. Copies, reverts and reruns therefore need no scan, and changing a rule reruns only that rule.
The ledger stores offsets, never the secrets themselves.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cupel.llm.frames import BloomKeyFilter, make_temp_column_names, whole_text
from cupel.operators.joins import join_dimension
from cupel.operators.ranking import top_per_key
from cupel.operators.shapes import optimization_barrier, record
from cupel.sources.scratch import materialize
from cupel.sources.tables import Table

_FINDING_TYPE = pa.struct({"rule": pa.string(), "start": pa.int64(), "end": pa.int64()})
_LEDGER_SCHEMA = pa.schema(
    {
        "blob_id": pa.binary(),
        "rules": pa.list_(pa.string()),
        "findings": pa.list_(_FINDING_TYPE),
    }
)


@dataclass(frozen=True)
class Rule:
    """A regex rule for detecting secrets.

    It reports the leftmost non-overlapping matches whose ``group`` has at least ``min_length``
    characters. The pattern must be valid in both RE2, which prefilters the texts, and Python's
    ``re``, which finds the offsets.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and exclusive end offsets of each full match, in code points."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        ]


# Detect assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    Rule("access", "AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", "[0-9a-f]{24,}"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"),
    # A bare JWT header is matched and then discarded, to avoid rescanning the same characters.
    Rule("web_token", r"\beyJ[\w-]{8,}(\.eyJ[\w-]{8,}\.[\w-]{8,})?", group=1),
    Rule("url_login", r"://[^\s/:@]+:[^\s/@]{3,}@"),
)


def scan_versions(
    versions: DataFrame,
    ledger: Table,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    text: str = "text",
) -> DataFrame:
    """Update the ledger and add ``blob_id`` and ``findings`` columns to every row.

    The input can be any texts, such as one row per path and revision. Existing columns with those
    two names are replaced. Each finding has a ``kind``, a ``start`` and an exclusive ``end`` in
    code points. Only findings for the given ``rules`` are returned, sorted by start offset and then
    by rule order.

    Null text is treated as the empty blob, which has no findings. Texts are never truncated.
    Duplicate rows each receive the findings, and no other columns are read. Empty input produces
    empty output.
    """
    update_ledger(versions, ledger, rules, text=text)
    blob_col, findings_col = make_temp_column_names(versions, "blob", "found")
    # A blob has one ledger row for each run that scanned it with new rules.
    findings_df = (
        ledger.read()
        .where("size(findings) > 0")
        .groupBy(F.col("blob_id").alias(blob_col))
        .agg(F.flatten(F.collect_list("findings")).alias(findings_col))
    )
    joined_df = join_dimension(
        versions.withColumn(blob_col, _blob_id(whole_text(text))),
        findings_df,
        [blob_col],
    )
    new_columns = {
        "blob_id": F.lower(F.hex(blob_col)),
        "findings": _format_findings(F.col(findings_col), rules),
    }
    return joined_df.withColumns(new_columns).drop(blob_col, findings_col)


def update_ledger(
    versions: DataFrame,
    ledger: Table,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    text: str = "text",
) -> DataFrame:
    """Scan the (blob, rule) pairs missing from the ledger and return the appended rows.

    The rows are committed atomically, so an interrupted run leaves no partial results. New, unique
    texts are scanned without a shuffle. Only the remaining texts that need a scan are shuffled,
    after deduplication within each task.
    """
    ledger.gather_appends()
    texts = versions.select(whole_text(text).alias("text"))
    blobs = texts.select(
        "text", optimization_barrier(_blob_id(F.col("text"))).alias("blob_id")
    )
    status_df = _find_missing_rules(blobs, ledger.read_if_exists(), rules)
    seen_df = status_df.where("is_familiar")
    pending_df = status_df.where("size(rules) > 0")
    maybe_seen_df, new_df = BloomKeyFilter(seen_df, "blob_id").split(
        blobs, F.col("blob_id")
    )
    if ledger.exists():
        maybe_seen_df, _ = BloomKeyFilter(pending_df, "blob_id").split(
            maybe_seen_df, F.col("blob_id")
        )
    deduplicated_df = top_per_key(maybe_seen_df, ["blob_id"], ["blob_id"], 1)
    to_scan_df = (
        deduplicated_df.join(pending_df, "blob_id")
        .select("text", "blob_id", "rules")
        .unionByName(new_df.withColumn("rules", _rule_versions(rules)))
    )
    entries = to_scan_df.mapInArrow(
        lambda batches: _scan(batches, rules), from_arrow_schema(_LEDGER_SCHEMA)
    )
    return ledger.append(entries, "scan")


def _find_missing_rules(
    blobs: DataFrame, ledger_df: DataFrame | None, rules: Sequence[Rule]
) -> DataFrame:
    """Return the ``rules`` not yet applied to each blob.

    ``is_familiar`` flags blobs that are duplicated in the input or already in the ledger.
    """
    blob_counts = blobs.groupBy("blob_id").count()
    if ledger_df is None:
        blob_counts = blob_counts.withColumn("seen", F.lit(None).cast("array<string>"))
    else:
        applied_rules = ledger_df.groupBy("blob_id").agg(
            F.flatten(F.collect_list("rules")).alias("seen")
        )
        blob_counts = blob_counts.join(applied_rules, "blob_id", "left")
    missing_rules = F.array_except(
        _rule_versions(rules), F.coalesce("seen", F.array())
    ).alias("rules")
    is_duplicate_or_scanned = F.expr("count > 1 OR seen IS NOT NULL AS is_familiar")
    return materialize(
        blob_counts.select("blob_id", missing_rules, is_duplicate_or_scanned)
    )


def _scan(
    batches: Iterator[pa.RecordBatch], rules: Sequence[Rule]
) -> Iterator[pa.RecordBatch]:
    rules_by_version = {rule.version: rule for rule in rules}
    for batch in batches:
        texts, pending_rules = batch["text"], batch["rules"]
        row_indices = pc.list_parent_indices(pending_rules)
        rule_versions = pc.list_flatten(pending_rules)
        findings: list[list[tuple]] = [[] for _ in range(batch.num_rows)]
        for version, rule in rules_by_version.items():
            pending_rows = row_indices.filter(pc.equal(rule_versions, version))
            pending_texts = (
                texts if len(pending_rows) == len(texts) else texts.take(pending_rows)
            )
            for row in pending_rows.filter(
                pc.match_substring_regex(pending_texts, rule.pattern)
            ).to_pylist():
                findings[row] += (
                    (version, *span) for span in rule.spans(texts[row].as_py())
                )
        findings_array = pa.array(findings, pa.list_(_FINDING_TYPE))
        yield pa.record_batch(
            [batch["blob_id"], pending_rules, findings_array], _LEDGER_SCHEMA.names
        )


def _format_findings(findings: Column, rules: Sequence[Rule]) -> Column:
    """Filter ledger findings to ``rules``, sort them, and convert them to the output schema."""
    kinds = F.lit([rule.kind for rule in dict.fromkeys(rules)]).cast("array<string>")

    def add_rule_rank(finding: Column) -> Column:
        rank = F.array_position(_rule_versions(rules), finding["rule"]).cast("int")
        return record(start=finding["start"], rank=rank, end=finding["end"])

    def resolve_kind(finding: Column) -> Column:
        return record(
            kind=kinds[finding["rank"] - 1], start=finding["start"], end=finding["end"]
        )

    active_findings = F.filter(
        F.transform(findings, add_rule_rank), lambda finding: finding["rank"] > 0
    )
    return F.coalesce(
        F.transform(F.sort_array(active_findings), resolve_kind), F.array()
    )


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return F.lit([rule.version for rule in dict.fromkeys(rules)]).cast("array<string>")


def _blob_id(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))
