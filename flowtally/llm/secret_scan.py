"""Incremental secret scanning over every stored version of a set of texts.

Each text is a blob identified by its SHA-256. A ledger records the scan result for each (blob, rule
version) pair, including empty results. A run scans only the pairs missing from the ledger, so
duplicate and unchanged files are only hashed, and changing a rule reruns only that rule. The ledger
stores offsets, never the secrets themselves.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtally.functions.lambdas import let
from flowtally.functions.text import or_empty
from flowtally.llm.columns import packed
from flowtally.operators.ordered import window_through_current_row
from flowtally.operators.skew import lookup
from flowtally.plans.scratch import materialize, save
from flowtally.plans.sizing import fits_broadcast
from flowtally.sources.filesystem import make_folder

_LEDGER_SCHEMA = (
    "blob binary, rule_version string, spans array<struct<start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects secrets as leftmost, non-overlapping matches of a Java regex.

    ``pattern`` must not match the empty string. A match is reported if capture group
    ``value_group`` has at least ``min_length`` characters. ``keyword`` is a substring of every
    match, used as a prefilter to skip the regex search on texts that lack it.
    """

    kind: str
    pattern: str
    keyword: str = ""
    value_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]}"


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}", "AKIA"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# The published formats of private keys, signed tokens and the tokens of common services.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)?",
        "-----BEGIN",
    ),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", ".eyJ"),
    SecretRule("bearer", r"Bearer [\w.~+/-]{20,}=*", "Bearer "),
    SecretRule("url_password", r"(?<=://)[^\s:/@]+:[^\s/@]+(?=@)", "://"),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}", "_"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", "xox"),
    SecretRule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}", "_live_"),
    SecretRule("google", r"\bAIza[\w-]{35}", "AIza"),
)


def _find_matches(text: Column, rule: SecretRule) -> Column:
    """Return each match's ``gap`` from the previous match, ``length`` and ``counts`` flag.

    ``counts`` is true if the matched value meets the rule's ``min_length``.
    """

    def extract_group(index: int) -> Column:
        return F.regexp_extract_all(text, F.lit(rule.pattern), index)

    def measure_matches(full_matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(full_matches))
        values = extract_group(rule.value_group) if rule.value_group else full_matches
        match_stats = F.arrays_zip(
            F.transform(gaps, lambda gap: F.length(gap)),
            F.transform(full_matches, lambda match: F.length(match)),
            F.transform(values, lambda value: F.length(value) >= rule.min_length),
        )
        return F.when(F.size(full_matches) > 0, match_stats)

    matches = F.when(
        text.contains(rule.keyword), let(extract_group(0), measure_matches)
    )
    return matches.cast("array<struct<gap: int, length: int, counts: boolean>>")


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob with the rule versions in its ``unseen`` column and return ledger rows."""
    scans = [
        F.when(
            F.array_contains("unseen", rule.version),
            F.struct(
                F.lit(rule.version).alias("rule_version"),
                _find_matches(F.col("text"), rule).alias("matches"),
            ),
        )
        for rule in rules
    ]
    matches = blobs.select("blob", F.inline(F.array_compact(F.array(*scans)))).select(
        "blob", "rule_version", F.posexplode_outer("matches").alias("number", "match")
    )
    running_window = window_through_current_row(
        Window.partitionBy("blob", "rule_version").orderBy("number")
    )
    end = F.sum(F.col("match.gap") + F.col("match.length")).over(running_window)
    span = F.struct((F.col("end") - F.col("match.length")).alias("start"), "end")
    return (
        matches.withColumn("end", end)
        .groupBy("blob", "rule_version")
        .agg(F.collect_list(F.when(F.col("match.counts"), span)).alias("spans"))
    )


def _content_hash() -> Column:
    return F.unhex(F.sha2(or_empty("text"), 256)).alias("blob")


class BlobLedger:
    """An append-only ledger of scan results, stored as Parquet in a shared ``folder``.

    Each row is self-contained, so a failed or repeated run leaves the ledger valid.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[SecretRule] = RULES
    ):
        self._spark = spark
        self._folder = folder
        self._rules = list(dict.fromkeys(rules))
        self._versions = [rule.version for rule in self._rules]
        make_folder(spark, folder)

    def entries(self) -> DataFrame:
        """Read ``blob``, ``rule_version`` and ``spans`` for the current rule versions."""
        ledger = self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._folder)
        return ledger.filter(F.col("rule_version").isin(self._versions))

    def scan(
        self, docs: DataFrame, path_columns: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Update the ledger from the ``text`` column of ``docs`` and return findings for every row.

        The result has a ``path`` struct of the ``path_columns`` (e.g. file and commit), the
        ``blob`` hash in hexadecimal, and ``findings``. A finding holds the ``kind``, ``start`` and
        exclusive ``end`` of a full match, in code points. Findings are ordered by start, then by
        rule. Null text is treated as empty and has no findings. Rows with null or duplicate paths
        are preserved, and other columns are ignored.
        """
        paths = materialize(
            docs.select(packed(path_columns).alias("path"), _content_hash())
        )
        pending = save(self._unseen(paths))
        if pending.count:
            texts = docs.select(_content_hash(), or_empty("text").alias("text"))
            if fits_broadcast(pending.rows):
                texts = texts.join(F.broadcast(pending.rows), "blob", "semi")
            blobs = texts.dropDuplicates(["blob"]).join(pending.rows, "blob")
            _scan_blobs(blobs, self._rules).write.mode("append").parquet(self._folder)
        pending.drop()
        return lookup(paths, materialize(self._findings()), ["blob"], "left").select(
            "path",
            F.lower(F.hex("blob")).alias("blob"),
            F.coalesce("findings", F.array()).alias("findings"),
        )

    def _unseen(self, paths: DataFrame) -> DataFrame:
        seen = (
            self.entries()
            .groupBy("blob")
            .agg(F.collect_set("rule_version").alias("seen"))
        )
        unseen = F.array_except(F.lit(self._versions), F.coalesce("seen", F.array()))
        blobs = paths.select("blob").distinct().join(seen, "blob", "left")
        return blobs.select("blob", unseen.alias("unseen")).filter(F.size("unseen") > 0)

    def _findings(self) -> DataFrame:
        spans = self.entries().select(
            "blob",
            F.array_position(F.lit(self._versions), F.col("rule_version")).alias(
                "rule"
            ),
            F.inline("spans"),
        )
        kinds = F.lit([rule.kind for rule in self._rules])

        def to_finding(span: Column) -> Column:
            kind = kinds[span["rule"] - 1].alias("kind")
            return F.struct(
                kind, span["start"].alias("start"), span["end"].alias("end")
            )

        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "rule", "end")))
        return spans.groupBy("blob").agg(
            F.transform(sorted_spans, to_finding).alias("findings")
        )
