"""Secret scans over an incremental ledger of text versions, in DataFrame functions only.

Every version of a text is addressed by its SHA-256 digest. The ledger remembers which rule versions
have seen which digest and what they found. A scan reads each distinct text once, applies only the rules
that are new to it, and joins the findings back to every row that holds the text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlypanel.llm.shared import join_groups, stage


class Rule(NamedTuple):
    """A kind of secret. Matches whose ``group`` is shorter than ``shortest`` don't count."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    shortest: int = 0


#: Assignments to names such as password or token, cloud access keys, and long runs of hexadecimal digits.
RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", 1, r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", 1, r"[0-9a-f]{16,}"),
)
LEDGER = "blob binary, kind string, version int, spans array<struct<start:long,end:long>>"


def find_spans(text: Column, rule: Rule) -> Column:
    """Spans of a rule's leftmost, non-overlapping matches in code points, the end exclusive."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    none = F.array().cast("array<struct<start:long,end:long>>")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["match"]), F.lit(0))
        found = F.array_append(done["spans"], F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(F.char_length(part["value"]) >= rule.shortest, found)
                        .otherwise(done["spans"]).alias("spans"))

    spans = F.aggregate(parts, F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), step)["spans"]
    return F.when(text.rlike(rule.pattern), spans).otherwise(none)


def scan_new(texts: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows (blob, kind, version, spans) for the texts and rules that the ledger lacks.

    ``texts`` has the columns blob and text. A text without findings gets rows too, with no spans.
    """
    blobs = texts.dropDuplicates(["blob"])
    if ledger is None:
        blobs = blobs.withColumn("seen", F.array().cast("array<string>"))
    else:
        seen = ledger.groupBy("blob").agg(F.collect_set(F.concat_ws(":", "kind", "version")).alias("seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
    results = F.array(*[
        F.when(~F.array_contains("seen", f"{r.kind}:{r.version}"), F.struct(
            F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), find_spans(F.col("text"), r).alias("spans")))
        for r in rules])
    return blobs.select("blob", F.explode(F.filter(results, lambda r: r.isNotNull())).alias("r")).select("blob", "r.*")


def scan_documents(docs: DataFrame, text_col: str = "text", spread: str = "doc_id", ledger_path: str | None = None,
                   rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All columns of ``docs`` and ``secrets``: an array of (start, kind_no, end, kind), in that order.

    With ``ledger_path``, the folder's ledger is read if it exists, only what it lacks is scanned, and the
    new rows are appended. Without it the scan starts from nothing. Null texts count as empty, empty ones
    have no secrets, and repeated rows get the same findings. A column named ``secrets`` is replaced.
    ``spread`` names a column of many values, by which the rows of a common text are dealt to tasks.
    """
    spark = docs.sparkSession
    blob = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256))
    texts = docs.select(blob.alias("blob"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    if ledger_path is None:
        ledger = stage(scan_new(texts, None, rules), "secret-ledger")
    else:
        spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger_path)
        known = spark.read.schema(LEDGER).parquet(ledger_path)
        fresh = stage(scan_new(texts, known, rules), "secret-ledger")
        fresh.write.mode("append").parquet(ledger_path)
        ledger = spark.read.schema(LEDGER).parquet(ledger_path)
    number = F.create_map(*[F.lit(x) for k, r in enumerate(rules) for x in (r.kind, k)])
    current = F.concat_ws(":", "kind", "version").isin([f"{r.kind}:{r.version}" for r in rules])
    found = ledger.where(current & (F.size("spans") > 0)).withColumn("kind_no", number[F.col("kind")])
    found = found.dropDuplicates(["blob", "kind"]).groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list(F.transform(
        "spans", lambda s: F.struct(s["start"].alias("start"), F.col("kind_no"), s["end"].alias("end"), F.col("kind")))))).alias("secrets"))
    rows = docs.drop("secrets").withColumn("__blob", blob)
    return join_groups(rows, found.withColumnRenamed("blob", "__blob"), "__blob", spread).drop("__blob")


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with each found secret replaced; spans that overlap are replaced as one."""
    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int"))
        return F.when(s["start"] >= done["at"], F.struct(s["end"].alias("at"), F.concat(done["out"], gap, F.lit(mark)).alias("out"))) \
            .otherwise(F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["out"].alias("out")))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, lambda done: F.concat(
        done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.char_length(text))))).otherwise(text)
